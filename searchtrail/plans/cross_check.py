"""DuckDB SQL implementations of the named queries, for validating results with a second engine.

The statements use a straightforward approach, with flattened hits, windows and self-joins, so they
share no logic with the Spark plans. Each table must be registered as a view with the same name.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def cross_check_sql(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Return the SQL statement `name`, with its `-- uses:` dependencies prepended as CTEs.

    An entry `other AS part` substitutes the statement `other` wherever `part` is referenced.
    `extra_dirs` are searched before the built-in directories.
    """
    search_path = [*extra_dirs, SQL_FOLDER, SQL_FOLDER / "shared"]
    ctes: dict[str, str] = {}

    def load_sql(stem: str) -> str:
        matches = [
            path
            for sql_dir in search_path
            if (path := sql_dir / f"{stem}.sql").exists()
        ]
        if not matches:
            raise KeyError(f"there is no SQL statement named {stem}")
        sql = matches[0].read_text(encoding="utf-8")
        dependencies = " ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
        for dependency, alias in re.findall(r"(\w+)(?: AS (\w+))?", dependencies):
            if (alias or dependency) not in ctes:
                ctes[alias or dependency] = load_sql(dependency)
        return sql

    body = load_sql(name)
    if not ctes:
        return body
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM (\n{body})"
