"""Reference implementations of the queries in plain DuckDB SQL over the raw tables.

The statements favour readability over performance, and the tests compare Spark job output with their results.
Each file is one SELECT that may reference other files in this directory as if they were tables.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    sql_files = (
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return {path.name.removesuffix(".sql"): path.read_text() for path in sql_files}


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    sql = _load_statements()[name]
    for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if dependency in _load_statements() and dependency not in resolved:
            _resolve_dependencies(dependency, resolved)
    resolved[name] = sql
    return resolved


def has_expected_sql(name: str) -> bool:
    return name in _load_statements()


def expected_sql(name: str) -> str:
    """Return the statement in `<name>.sql` as a self-contained query, with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
