"""Reference SQL definitions of the queries, used to validate their results with DuckDB.

Each ``<name>.sql`` file is in the ``sql`` folder of the package that computes the same rows with Spark. It is
written for clarity, not speed, and references source tables and other definitions by name.

A job that compares two states evaluates a definition twice. The macro ``RERUN(line_margins, sale_docs := early_docs)``
expands to ``line_margins`` with ``early_docs`` substituted for ``sale_docs`` in it and in all of its dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all definitions."""
    return list(_load_sql_statements())


def sql(name: str) -> str:
    """Return a definition's SQL with macros expanded. Its dependencies must exist as tables."""
    return _expand_rerun_macros(_load_sql_statements()[name])


def resolve_dependencies(name: str) -> list[str]:
    """Return a definition's direct and transitive dependencies in topological order."""
    return _read_by(_load_sql_statements()[name])


def build_standalone_sql(name: str) -> str:
    """Build a single statement for a definition that depends only on the source tables."""
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(statement: str) -> str:
    """Inline a statement's dependencies as CTEs so that it reads only the source tables."""
    return _build_cte_query(
        {dependency: sql(dependency) for dependency in _read_by(statement)}
        | {"result": _expand_rerun_macros(statement)},
        "result",
    )


def _read_by(statement: str) -> list[str]:
    dependencies: dict[str, None] = {}
    for table in re.findall(r"(?:\bFROM\s+|\bJOIN\s+|:= )(\w+)", statement):
        if table in _load_sql_statements() and table not in dependencies:
            dependencies.update(dict.fromkeys([*resolve_dependencies(table), table]))
    return list(dependencies)


def _expand_rerun_macros(statement: str) -> str:
    def expand_macro(match: re.Match) -> str:
        substitutions = {
            table: f"FROM {replacement}"
            for table, replacement in re.findall(r"(\w+) := (\w+)", match[2])
        }
        remaining_ctes = {
            name: sql(name)
            for name in [*resolve_dependencies(match[1]), match[1]]
            if name not in substitutions
        }
        return f"({_build_cte_query(substitutions | remaining_ctes, match[1])})"

    return re.sub(r"\bRERUN\((\w+)([^)]*)\)", expand_macro, statement)


def _build_cte_query(ctes: dict[str, str], result_cte: str) -> str:
    cte_list = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statement})" for name, statement in ctes.items()
    )
    return f"WITH {cte_list}\nSELECT * FROM {result_cte}"
