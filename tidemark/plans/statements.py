"""Reference SQL statements, in the DuckDB dialect, for cross-checking query results.

Statements read the input tables as views with the same names and use the default arguments. A
statement declares its dependencies on other statements in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the names of all statements, including shared dependencies."""
    return sorted(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a self-contained query that computes the named result."""
    return prepend_ctes(f"SELECT * FROM {name}", name)


def prepend_ctes(query: str, *names: str) -> str:
    """Prepend the named statements and their transitive dependencies to ``query`` as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(name, sql)

    for name in names:
        add_cte(name)
    clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {clauses}\n{query}"
