"""Reference DuckDB SQL for the queries, written independently of the Spark code.

`sql/<query>.sql` references the input tables by name. It may also reference the named subqueries
in `sql/shared/`, which are prepended as common table expressions (CTEs).
"""

import re
from functools import cache
from importlib.resources import files


def equivalent_sql() -> dict[str, str]:
    """Return a self-contained SQL statement for each query that has one, keyed by query name."""
    return {
        name: prepend_shared_ctes(sql) for name, sql in _read_statements("sql").items()
    }


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    shared_ctes = _read_statements("sql/shared")
    cte_sql = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]}\n)"
        for name in _resolve_cte_dependencies(sql, shared_ctes)
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql}\n)" if cte_sql else sql


@cache
def _read_statements(folder: str) -> dict[str, str]:
    entries = sorted(files(__package__).joinpath(folder).iterdir(), key=str)
    sql_files = (file for file in entries if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in sql_files
    }


def _resolve_cte_dependencies(sql: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return a statement's direct and transitive shared CTE dependencies in topological order."""
    direct_deps = [
        name for name in shared_ctes if re.search(rf"\b(FROM|JOIN) {name}\b", sql)
    ]
    ordered_deps = (
        dep
        for name in direct_deps
        for dep in (*_resolve_cte_dependencies(shared_ctes[name], shared_ctes), name)
    )
    return list(dict.fromkeys(ordered_deps))
