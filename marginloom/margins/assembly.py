"""Compute margins from priced lines and build the reporting and validation views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom.functions.amounts import (
    round_money,
    sum_money_columns,
    coalesce_zero,
    quantity,
    rounded_ratio,
)
from marginloom.functions.sql import decode, aliased_columns, aliased_exprs, is_in
from marginloom.margins.pricing import amount_column_name
from marginloom.margins.registry import LEVELS, Component, get_active_components
from marginloom.sales.lines import LINE_COLUMNS, LINE_KEY

MARGIN_COLUMNS = tuple(f"mdc{level}" for level in LEVELS)


def with_margins(priced_lines: DataFrame, registry: Sequence[Component]) -> DataFrame:
    """Add the three cumulative margins and ``component_count``. Margins equal revenue for lines with no components."""
    components = get_active_components(registry)
    margin_exprs, running_margin = {}, "revenue"
    for margin_col, level in zip(MARGIN_COLUMNS, LEVELS):
        for code, component in components.items():
            if component.level == level:
                running_margin = round_money(
                    f"{running_margin} {'+' if component.sign > 0 else '-'} {coalesce_zero(amount_column_name(code))}"
                )
        margin_exprs[margin_col] = running_margin
    component_count = " + ".join(
        ["0", *(f"int({amount_column_name(code)} IS NOT NULL)" for code in components)]
    )
    return priced_lines.selectExpr(
        "*", *aliased_exprs(**margin_exprs, component_count=component_count)
    )


def build_line_statement(margins: DataFrame) -> DataFrame:
    """Select the consumer-facing margin columns and add ``mdc1_pct``, the first margin as a fraction of revenue."""
    margin_ratio = (
        f"IF(revenue = 0, {quantity('0')}, {rounded_ratio('mdc1', 'revenue', scale=4)})"
    )
    return margins.selectExpr(
        *LINE_COLUMNS, *MARGIN_COLUMNS, *aliased_exprs(mdc1_pct=margin_ratio)
    )


def add_component_metadata(
    long_rows: DataFrame, registry: Sequence[Component]
) -> DataFrame:
    """Filter to active components and add their margin level and income statement cost group."""
    levels = {
        code: component.level
        for code, component in get_active_components(registry).items()
    }
    cost_groups = {
        code: component.cost_group
        for code, component in get_active_components(registry).items()
    }
    return long_rows.filter(is_in("component", levels)).selectExpr(
        *LINE_KEY,
        "component",
        "year",
        "month",
        *aliased_exprs(
            level=decode("component", levels),
            cost_group=decode("component", cost_groups),
        ),
        "amount",
        "origin",
    )


def summarize_components(component_rows: DataFrame) -> DataFrame:
    """Compute data quality metrics per month and component to detect empty, incomplete or out-of-range components."""
    return component_rows.groupBy("year", "month", "component", "level").agg(
        *aliased_columns(
            row_count="count(*)",
            null_amounts="count_if(amount IS NULL)",
            total=round_money("sum(amount)"),
            smallest="min(amount)",
            largest="max(amount)",
        )
    )


def summarize_by_month(margins: DataFrame) -> DataFrame:
    """Aggregate line count, revenue and margins by month."""
    return margins.groupBy("year", "month").agg(
        *aliased_columns(
            line_count="count(*)", **sum_money_columns("revenue", *MARGIN_COLUMNS)
        )
    )
