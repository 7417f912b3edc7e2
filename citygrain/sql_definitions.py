"""Reference SQL (DuckDB dialect) that defines each query's result independently of its Spark plan.

Each statement is a ``NAME.sql`` file in the ``sql`` directory of the query's package. A ``-- uses: a, b`` line
declares the statements it depends on.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _read_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(statement: str) -> list[str]:
    dependencies = []
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            dependencies += [*_resolve_dependencies(_read_statements()[name]), name]
    return list(dict.fromkeys(dependencies))


def inline_dependencies(statement: str) -> str:
    """Prepend the transitive dependencies of ``statement`` as CTEs, so that it needs only the input tables."""
    ctes = [
        f"{name} AS (\n{_read_statements()[name]})"
        for name in _resolve_dependencies(statement)
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{statement})"])
        + "\nSELECT * FROM result"
    )


def definition(name: str) -> str:
    """Return the statement in ``NAME.sql`` with its dependencies inlined."""
    return inline_dependencies(_read_statements()[name])


def defined_names() -> set[str]:
    return set(_read_statements())
