"""Column expressions for the business rules, each defined once and evaluated in the JVM."""
