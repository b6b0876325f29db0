"""Builders for SQL literals, aliases and CASE expressions."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

Scalar = str | int | bool | Decimal | datetime.date | None


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Naive datetimes are treated as UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape ${name}: Spark substitutes config values and environment variables even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, datetime.datetime):
        timestamp = (
            value if value.tzinfo else value.replace(tzinfo=datetime.timezone.utc)
        )
        return f"TIMESTAMP '{timestamp.isoformat()}'"
    if isinstance(value, datetime.date):
        return f"DATE '{value.isoformat()}'"
    return f"{value:f}" if isinstance(value, Decimal) else str(value)


def aliased_exprs(**expressions: str) -> list[str]:
    """Return aliased SQL expressions for ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def aliased_columns(**expressions: str) -> list[Column]:
    """Return aliased Columns for ``agg``."""
    return [expr(expression) for expression in aliased_exprs(**expressions)]


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build an IN predicate over constants. It is null for a null expression, but always false for an empty list."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def case_when(conditions: Mapping[Scalar, str], otherwise: Scalar = None) -> str:
    """Build a CASE expression that returns the label of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def decode(
    expression: str, labels: Mapping[Scalar, Scalar], otherwise: Scalar = None
) -> str:
    """Build a CASE expression that maps codes to constant labels."""
    if not labels:
        return literal(otherwise)
    branches = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in labels.items()
    )
    return f"CASE {expression} {branches} ELSE {literal(otherwise)} END"


def struct(*columns: str, **expressions: str) -> str:
    """Build a struct from existing columns followed by named expressions."""
    return f"struct({', '.join([*columns, *aliased_exprs(**expressions)])})"


def array(elements: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(elements)})"


def literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Scalar]]
) -> DataFrame:
    """Create a small DataFrame of configuration rows as an inline table embedded in the query plan."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS constants({', '.join(columns)})"
    )
