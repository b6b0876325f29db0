"""Cost component codes, and helpers for building and reshaping their amount and origin columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from marginloom.functions.amounts import round_money
from marginloom.functions.sql import (
    array,
    literal,
    aliased_columns,
    aliased_exprs,
    struct,
)
from marginloom.operators.joins import BLOCK_LINE_KEY, join_on_line_key, with_line_block

COGS = "COSTO_VENDUTO"
COMMISSION = "PROVVIGIONI"
PLATFORM_FEE = "CHANNEL_ENGINE"
AGENT_COMMISSION = "PROVVIGIONI_AGENTI"
TRANSPORT = "TRASPORTO"
RETURN_FREIGHT = "TRASPORTO_RESI"
UNIT_PACKAGING = "IMBALLI"
ADVERTISING = "PUBBLICITA"
COLLECTION = "COLLECTION"
INSURANCE = "INSURANCE"
INTEREST = "INTEREST"
PACKAGING = "PACKAGING"
LOGISTICS = "LOGISTICS"
BONUS = "BONUS"
VARIABLE_RATE_COMPONENTS = (
    COLLECTION,
    INSURANCE,
    INTEREST,
    PACKAGING,
    LOGISTICS,
    BONUS,
)


def amount_column_name(code: str) -> str:
    """Return the name of a component's amount column."""
    return f"amount_{code.lower()}"


def origin_column_name(code: str) -> str:
    """Return the name of the column that describes the origin of a component's amount."""
    return f"origin_{code.lower()}"


def build_component_columns(
    code: str, amount: str, origin: str, condition: str = "true"
) -> list[str]:
    """Build a component's amount and origin expressions. The amount is null unless ``condition`` is true."""
    return aliased_exprs(
        **{
            amount_column_name(code): f"IF({condition}, {round_money(amount)}, NULL)",
            origin_column_name(code): origin,
        }
    )


def to_long_rows(priced_lines: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Unpivot to one row per line and applicable component, adding ``component``, ``amount`` and ``origin``."""
    component_structs = array(
        struct(
            component=literal(code),
            amount=amount_column_name(code),
            origin=origin_column_name(code),
        )
        for code in codes
    )
    return priced_lines.selectExpr("*", f"inline({component_structs})").filter(
        "amount IS NOT NULL"
    )


def from_long_rows(
    lines: DataFrame, long_rows: DataFrame, codes: Iterable[str]
) -> DataFrame:
    """Pivot long-format component rows into amount columns and left join them to the lines."""
    amount_aggs = {
        amount_column_name(
            code
        ): f"max(amount) FILTER (WHERE component = {literal(code)})"
        for code in codes
    }
    if not amount_aggs:
        return lines
    return join_on_line_key(
        lines,
        with_line_block(long_rows)
        .groupBy(*BLOCK_LINE_KEY)
        .agg(*aliased_columns(**amount_aggs)),
        "left",
    )
