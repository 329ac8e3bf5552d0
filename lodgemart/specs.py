"""Reference implementations of the jobs in DuckDB SQL, used as specifications and independent test oracles.

Each package has one ``sql/<name>.sql`` per job or shared view. A file can select from the input tables
and from any other file by name. The SQL favors readability over scalability; no job runs it.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")


def exists(name: str) -> bool:
    """Return whether the job or view has a SQL specification. Estimates and fitted models do not."""
    return name in _read_sql_files()


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables, with upstream views as CTEs in dependency order."""
    sql_by_name = _read_sql_files()
    dependencies = {}
    stack = [name]
    while stack:
        view = stack.pop()
        dependencies[view] = [
            relation
            for relation in _RELATION_PATTERN.findall(sql_by_name[view])
            if relation in sql_by_name
        ]
        stack += [
            relation for relation in dependencies[view] if relation not in dependencies
        ]
    ctes = [
        f"{view} AS (\n{sql_by_name[view]})"
        for view in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
