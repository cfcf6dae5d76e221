"""Independent reference implementations of the queries in DuckDB SQL, used to verify Spark results.

Each package stores them in its `sql` directory, one file per query or shared CTE. They read an archive's tables as
views of the same names. A file declares its dependencies in a line such as `-- uses: current_claims`.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether reference SQL exists for `name`. Approximate queries and models have none."""
    return name in _SQL_FILES


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    """Map a SQL file and each of its transitive dependencies to their direct dependencies."""
    direct_deps = (
        " ".join(re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE))
        .replace(",", " ")
        .split()
    )
    return {name: direct_deps} | {
        node: deps
        for dep in direct_deps
        for node, deps in _resolve_dependencies(dep).items()
    }


def build_sql(name: str) -> str:
    """Build the complete SQL statement for a query, with its dependencies as CTEs."""
    *cte_names, _ = TopologicalSorter(_resolve_dependencies(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})" for cte_name in cte_names
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})"
        if cte_names
        else _read_sql(name)
    )
