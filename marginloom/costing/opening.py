"""Data quality checks on a year's opening stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom.functions.amounts import (
    exceeds_tolerance,
    coalesce_zero,
    quantity,
    total,
)
from marginloom.functions.periods import PERIOD
from marginloom.functions.sql import (
    array,
    case_when,
    aliased_columns,
    aliased_exprs,
    is_in,
    struct,
)
from marginloom.operators.frames import union_by_name
from marginloom.operators.ranking import top_per_group
from marginloom.sources.masters import (
    max_last_cost_expr,
    stock_records_expr,
    sum_qty_expr,
)

# Quantities within this tolerance are treated as equal.
QTY_TOLERANCE = 0.001
# Maximum relative difference between the recomputed closing cost and the ERP's before the opening cost is flagged.
MAX_DIVERGENCE = 0.15
# Review bucket for items that have no cost but do have a usable suggested cost.
SUGGESTED = "SUGGESTED"


def remediation_candidates(
    item_master: DataFrame,
    cost_history: DataFrame,
    erp_history: DataFrame,
    overrides: DataFrame,
    year: int,
) -> DataFrame:
    """Return items with opening stock whose cost is missing (category A), divergent (category B) or overridden.

    Each row includes a suggested cost, the value impact, and the review bucket used by accountants.
    """
    balances = stock_records_expr("balances", year)
    bin_qty = sum_qty_expr(stock_records_expr("bins", year), "opening_qty")
    combined_inputs = union_by_name(
        item_master.selectExpr(
            "item",
            *aliased_exprs(
                stock=f"IF(array_size({balances}) > 0, {sum_qty_expr(balances, 'opening_qty')}, {bin_qty})",
                last_cost=max_last_cost_expr(year - 1, year),
            ),
        ),
        cost_history.filter(f"year = {year - 1} AND unit_cost > 0").selectExpr(
            "item", "month AS own_month", "unit_cost"
        ),
        erp_history.filter(f"year < {year}").selectExpr(
            "item", "year", "month", "cost"
        ),
        overrides.filter(f"year = {year}").selectExpr(
            "item", "pure_cost AS override_cost"
        ),
    )
    category = case_when(
        {
            "A": "our_cost = 0",
            "B": exceeds_tolerance("our_cost", "seed_cost", MAX_DIVERGENCE),
        }
    )
    suggested_cost = f"""CASE
        WHEN our_cost > 0 THEN our_cost
        WHEN last_cost > 0 THEN double(last_cost)
        ELSE double({coalesce_zero("december_cost")}) END"""
    review_bucket = case_when(
        {
            "CERTIFIED": "overridden",
            "DIVERGENT": "category = 'B'",
            SUGGESTED: "suggested > 0",
        },
        "TO_DEFINE",
    )
    return (
        combined_inputs.groupBy("item")
        .agg(
            *aliased_columns(
                stock="max(stock)",
                last_cost="max(last_cost)",
                our_cost="coalesce(max_by(unit_cost, own_month), 0D)",
                seed_cost=quantity(
                    coalesce_zero(f"max_by(cost, {PERIOD}) FILTER (WHERE cost > 0)")
                ),
                december_cost=f"max(cost) FILTER (WHERE year = {year - 1} AND month = 12)",
                overridden="count(override_cost) > 0",
            )
        )
        .selectExpr("*", *aliased_exprs(category=category, suggested=suggested_cost))
        .filter("stock > 0 AND (category IS NOT NULL OR overridden)")
        .selectExpr(
            "item",
            "stock",
            "our_cost",
            "seed_cost",
            "category",
            "suggested",
            *aliased_exprs(bucket=review_bucket, impact="stock * suggested"),
        )
    )


def find_opening_stock_mismatches(
    item_master: DataFrame, erp_history: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return items whose opening stock differs between the balances, the bin count and the ERP's cost history."""
    opening_quantities = array(
        struct(
            year=str(year),
            balance_qty=sum_qty_expr(
                stock_records_expr("balances", year), "opening_qty"
            ),
            bin_qty=sum_qty_expr(stock_records_expr("bins", year), "opening_qty"),
        )
        for year in years
    )
    prior_year_closings = erp_history.filter(
        f"month = 12 AND {is_in('year + 1', years)}"
    )

    def qty_differs(left: str, right: str) -> str:
        return f"abs({left} - {right}) > {QTY_TOLERANCE}"

    diagnosis_conditions = {
        "ERP_ZERO": "erp_qty = 0",
        "BALANCES_VS_BINS": qty_differs("balance_qty", "bin_qty"),
        "ERP_DIFFERS": qty_differs("balance_qty", "erp_qty"),
    }
    return (
        union_by_name(
            item_master.selectExpr("item", f"inline({opening_quantities})"),
            prior_year_closings.selectExpr(
                "item", "year + 1 AS year", "closing_qty AS erp_qty"
            ),
        )
        .groupBy("year", "item")
        .agg(
            *aliased_columns(
                **{
                    qty_col: quantity(total(qty_col))
                    for qty_col in ("balance_qty", "bin_qty", "erp_qty")
                }
            )
        )
        .filter(
            qty_differs(
                "greatest(balance_qty, bin_qty, erp_qty)",
                "least(balance_qty, bin_qty, erp_qty)",
            )
        )
        .selectExpr(
            "*", *aliased_exprs(diagnosis=case_when(diagnosis_conditions, "OTHER"))
        )
    )


def compute_opening_drift(cost_history: DataFrame, limit: int = 300) -> DataFrame:
    """Return each year's top items by absolute difference in opening stock value between ERP and recomputed cost."""
    abs_drift = "round(abs(drift), 6)"
    drifts = (
        cost_history.filter("month = 1 AND opening_qty > 0 AND erp_cost IS NOT NULL")
        .selectExpr(
            "year",
            "item",
            "opening_qty",
            "unit_cost",
            "erp_cost",
            "opening_qty * (erp_cost - unit_cost) AS drift",
        )
        .filter(f"{abs_drift} > 1")
    )
    return top_per_group(drifts, ["year"], f"{abs_drift} DESC, item", limit).drop(
        "position"
    )
