"""Analyses built on the operators. Each takes DataFrames and returns a single DataFrame."""
