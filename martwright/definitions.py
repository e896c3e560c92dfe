"""Reference DuckDB SQL definitions for the exact queries. The tests compare the Spark results against them.

Each definition is stored in ``sql/<name>.sql`` next to its Spark implementation. It may reference the input tables
and other definitions by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def resolve_dependencies(name: str) -> list[str]:
    """Return a definition's direct and transitive dependencies in topological order."""
    tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", definitions()[name])
    direct_deps = [table for table in tables if table in definitions()]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in [*resolve_dependencies(table), table]
        )
    )


def build_standalone_sql(name: str) -> str:
    """Build one SQL statement for a definition, with its dependencies as CTEs, so it needs only the input tables."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{definitions()[cte]})"
        for cte in [*resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
