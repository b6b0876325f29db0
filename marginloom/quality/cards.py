"""Per-item cost cards and kit cost diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom.costing.certification import (
    INCOMPLETE_KIT,
    MISSING_COST,
    certification_outcomes,
)
from marginloom.costing.erp_history import ITEM_MONTH
from marginloom.functions.sql import (
    array,
    literal,
    aliased_columns,
    aliased_exprs,
    struct,
)
from marginloom.operators.frames import union_by_name


def build_cost_cards(
    item_master: DataFrame,
    effective_costs: DataFrame,
    repurchase_prices: DataFrame,
    ratings: DataFrame,
    costs: DataFrame,
    components: DataFrame,
    certified_costs: DataFrame,
    years: Sequence[int],
) -> DataFrame:
    """Build one card per item and year with its valuation cost, latest rating, monthly history and any kit components."""
    explode_years_expr = f"explode({array(map(str, years))}) AS year"
    monthly_costs = ratings.join(
        costs.selectExpr(*ITEM_MONTH, "cost"), list(ITEM_MONTH), "left"
    ).selectExpr(
        *ITEM_MONTH,
        "level",
        "flags",
        *aliased_exprs(month_entry=struct("month", "closing_qty", "cost")),
    )
    december_costs = certified_costs.filter("month = 12").selectExpr(
        "item AS component", "year", "cost"
    )
    component_costs = (
        _aggregate_components(components)
        .selectExpr("*", explode_years_expr)
        .join(december_costs, ["component", "year"], "left")
        .selectExpr(
            "kit AS item",
            "year",
            *aliased_exprs(part=struct(item="component", qty="qty", cost="cost")),
        )
    )
    details = (
        union_by_name(monthly_costs, component_costs)
        .groupBy("item", "year")
        .agg(
            *aliased_columns(
                level="max_by(level, month)",
                flags="max_by(flags, month)",
                months="sort_array(collect_list(month_entry))",
                components="sort_array(collect_list(part))",
            )
        )
    )
    return (
        item_master.selectExpr("item")
        .join(
            effective_costs.selectExpr("item", "cost AS effective_cost", "source"),
            "item",
            "left",
        )
        .join(repurchase_prices.selectExpr("item", "price_eur"), "item", "left")
        .selectExpr("*", explode_years_expr)
        .join(details, ["item", "year"], "left")
        .selectExpr(
            "* EXCEPT (months, components)",
            *aliased_exprs(
                months="coalesce(months, array())",
                components="coalesce(components, array())",
            ),
        )
    )


def diagnose_kits(
    components: DataFrame, certified_costs: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """For each kit and month without a cost, list the direct components with their certified cost or failure reason."""
    outcomes = certification_outcomes(certified_costs, exceptions).withColumnRenamed(
        "item", "component"
    )
    return (
        exceptions.filter(f"exception_type = {literal(INCOMPLETE_KIT)}")
        .selectExpr("item AS kit", "year", "month")
        .join(_aggregate_components(components), "kit")
        .join(outcomes, ["component", "year", "month"], "left")
        .fillna({"outcome": MISSING_COST})
        .selectExpr("kit", "year", "month", "component", "qty", "outcome", "cost")
    )


def _aggregate_components(components: DataFrame) -> DataFrame:
    return components.groupBy("kit", "component").agg(
        *aliased_columns(qty="CAST(sum(component_qty) AS DECIMAL(18, 6))")
    )
