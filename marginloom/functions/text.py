"""SQL expressions for cleaning and searching strings."""

from __future__ import annotations

from marginloom.functions.sql import literal


def trim_to_null(expression: str) -> str:
    """Trim surrounding spaces and convert empty strings to null."""
    return f"IF(trim({expression}) <> '', trim({expression}), NULL)"


def matches(expression: str, pattern: str) -> str:
    """Return a predicate that checks whether the string contains a regex match."""
    return f"({expression} RLIKE {literal(pattern)})"


def any_contains(expressions: list[str], substring: str) -> str:
    """Return a predicate that checks whether any expression contains the literal substring, ignoring case."""
    return " OR ".join(
        f"contains(lower({expression}), lower({literal(substring)}))"
        for expression in expressions
    )


def join_with_commas(array_expr: str) -> str:
    """Join an array into a comma-separated string. A null array becomes an empty string."""
    return f"coalesce(array_join({array_expr}, ', '), '')"
