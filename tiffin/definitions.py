"""Reference SQL definitions for validating job results with DuckDB.

Each `.sql` file is stored next to the job it defines and reads the source tables by name. A
`-- uses: a, b` directive includes other definitions as common table expressions (CTEs), and an
`{a}` placeholder inlines a full definition so that it can be evaluated over other inputs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_definitions() -> list[str]:
    """Return the sorted names of all definitions."""
    return sorted(_load_definitions())


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of a query's transitive dependencies in topological order."""
    dependencies = []
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in directive.split(", "):
            dependencies += [*_resolve_dependencies(_load_definitions()[name]), name]
    return list(dict.fromkeys(dependencies))


def expand_query(sql: str) -> str:
    """Prepend a query's dependencies as CTEs and inline its `{name}` placeholders."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_definitions()[name]})"
        for name in _resolve_dependencies(sql)
    )
    query = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    return re.sub(r"\{([a-z_]+)\}", lambda match: definition(match[1]), query)


def definition(name: str) -> str:
    """Return `<name>.sql` expanded into a self-contained DuckDB query."""
    return expand_query(_load_definitions()[name])
