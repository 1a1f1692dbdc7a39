"""Reference SQL definitions of the datasets, in DuckDB's dialect, used to validate the Spark jobs.

Each package keeps its definitions in `sql/`, one SELECT per file. They favour clarity over
performance. A file references raw tables by name and declares its dependencies on other
definitions in a `-- uses:` line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def build_definition_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a single SQL statement for a definition. `overrides` adds or replaces definitions."""
    sql_by_name = definitions() | dict(overrides or {})

    def resolve_dependencies(current: str) -> Iterator[str]:
        for line in _USES_PATTERN.findall(sql_by_name[current]):
            for dependency in line.split(", "):
                yield from resolve_dependencies(dependency)
        yield current

    ctes = [
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in dict.fromkeys(resolve_dependencies(name))
    ]
    return _USES_PATTERN.sub("", "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}")
