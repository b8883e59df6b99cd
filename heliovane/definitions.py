"""Reference implementations of the jobs in DuckDB SQL.

Each file under ``plans/sql`` and ``streaming/sql`` defines one job's expected output, favoring simplicity over
scalability. The tests compare the jobs against these queries. A file may select from any other by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_sql_scripts() -> dict[str, str]:
    sql_dirs = (
        files("heliovane") / package / "sql" for package in ("plans", "streaming")
    )
    scripts = (
        path
        for sql_dir in sql_dirs
        for path in sql_dir.iterdir()
        if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in scripts
    }


def names() -> list[str]:
    """Return the names of all jobs and shared intermediate tables that have a SQL definition."""
    return sorted(_load_sql_scripts())


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    direct_deps = sorted(
        set(re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_scripts()[name]))
        & set(_load_sql_scripts())
    )
    return {name: direct_deps} | {
        node: deps
        for dep in direct_deps
        for node, deps in _resolve_dependencies(dep).items()
    }


def build_sql_query(name: str) -> str:
    """Build a self-contained query with its dependencies as CTEs. Input tables must be registered under their names."""
    cte_names = TopologicalSorter(_resolve_dependencies(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_scripts()[cte_name]})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
