"""Rank items by the size of their cost changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marginloom.costing.opening import QTY_TOLERANCE
from marginloom.functions.amounts import percent_change
from marginloom.functions.periods import PERIOD, period_start_date
from marginloom.functions.sql import aliased_exprs
from marginloom.operators.ranking import top_per_group

# Supported lookback periods for each trend, in months.
ERP_LOOKBACK_MONTHS = (1, 3, 6, 12, 24)
OWN_LOOKBACK_MONTHS = (1, 2, 3, 6)
# Costs within this tolerance are treated as unchanged.
COST_TOLERANCE = 0.001


def compute_erp_cost_trend(
    erp_history: DataFrame,
    months: int = 6,
    only_in_stock: bool = False,
    limit: int = 600,
) -> DataFrame:
    """Return the largest relative changes between an item's latest ERP cost and its cost at least ``months`` earlier."""
    cost_pairs = _get_latest_and_prior_costs(
        erp_history, ["item"], months, ERP_LOOKBACK_MONTHS
    )
    changed_costs = cost_pairs.filter(
        f"abs(current_cost - earlier_cost) > {COST_TOLERANCE}"
    )
    # Rank using decimal arithmetic so that equal ratios tie exactly.
    relative_change = expr("abs(current_cost - earlier_cost) / earlier_cost")
    return (
        changed_costs.filter(f"stock > {QTY_TOLERANCE}" if only_in_stock else "true")
        .selectExpr(
            "item",
            *aliased_exprs(
                current_month=period_start_date("current_period"),
                current_cost="current_cost",
                earlier_month=period_start_date("earlier_period"),
                earlier_cost="earlier_cost",
            ),
            "stock",
            "pct",
        )
        .orderBy(relative_change.desc(), "item")
        .limit(limit)
    )


def compute_own_cost_trend(
    history: DataFrame, months: int = 3, threshold: float = 10, limit: int = 600
) -> DataFrame:
    """Return each year's largest changes in recomputed cost over ``months``, ignoring those below ``threshold`` percent."""
    abs_pct_change = "round(abs(pct), 6)"
    cost_pairs = _get_latest_and_prior_costs(
        history.withColumnRenamed("unit_cost", "cost"),
        ["year", "item"],
        months,
        OWN_LOOKBACK_MONTHS,
    )
    significant_changes = cost_pairs.filter(f"{abs_pct_change} >= {float(threshold)}")
    return top_per_group(
        significant_changes, ["year"], f"{abs_pct_change} DESC, item", limit
    ).selectExpr(
        "year",
        "item",
        "current_period % 12 + 1 AS current_month",
        "current_cost",
        "earlier_period % 12 + 1 AS earlier_month",
        "earlier_cost",
        "stock",
        "pct",
    )


def _get_latest_and_prior_costs(
    costs: DataFrame, keys: Sequence[str], months: int, allowed_lookbacks: Sequence[int]
) -> DataFrame:
    """Pair each key's latest positive cost with the most recent one that is at least ``months`` older."""
    if months not in allowed_lookbacks:
        raise ValueError(
            f"the distance must be one of {allowed_lookbacks} months, not {months}"
        )
    key_window = f"PARTITION BY {', '.join(keys)} ORDER BY period"
    lookback_window = (
        f"{key_window} RANGE BETWEEN UNBOUNDED PRECEDING AND {months} PRECEDING"
    )
    return (
        costs.filter("cost > 0")
        .selectExpr("*", *aliased_exprs(period=PERIOD))
        .selectExpr(
            *keys,
            *aliased_exprs(
                current_period="period",
                current_cost="cost",
                earlier_period=f"last(period) OVER ({lookback_window})",
                earlier_cost=f"last(cost) OVER ({lookback_window})",
                stock="closing_qty",
                next_period=f"lead(period) OVER ({key_window})",
            ),
        )
        .filter("next_period IS NULL AND earlier_period IS NOT NULL")
        .selectExpr(
            "*", *aliased_exprs(pct=percent_change("current_cost", "earlier_cost"))
        )
    )
