"""Reference implementations of the queries in single-node DuckDB SQL.

The statements live in each package's ``sql`` directory, are named after what they compute, and
read the source tables as views. They are the readable specification the Spark jobs are tested
against. A ``-- uses: a, b`` line declares a statement's dependencies on other statements.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _read_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the transitive dependencies of ``sql`` in topological order."""
    directives = re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
    direct_deps = [name for directive in directives for name in directive.split(", ")]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_read_sql_files()[name]), name]
        )
    )


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` with its dependencies prepended as CTEs."""
    ctes = [
        f"{name} AS (\n{_read_sql_files()[name]})"
        for name in _resolve_dependencies(sql)
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )


def load_statements() -> dict[str, str]:
    """Return all statements keyed by name, with their dependencies inlined."""
    return {name: inline_dependencies(sql) for name, sql in _read_sql_files().items()}
