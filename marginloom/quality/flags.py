"""Data quality rules that rate each item's monthly cost green, yellow or red."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.costing.erp_history import ITEM_MONTH
from marginloom.costing.movements import IS_FOREIGN, IS_PURCHASE, explode_item_lines
from marginloom.functions.amounts import exceeds_tolerance, coalesce_zero, total
from marginloom.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    aliased_exprs,
    is_in,
)
from marginloom.review.sign_off import ACCEPTING_STATES

GREEN = "VERDE"
YELLOW = "GIALLO"
RED = "ROSSO"

# Reason codes for adjustments and internal transfers that are expected to leave total stock unchanged.
NEUTRAL_REASONS = ("KL-TRASF", "MOV-DEP", "KRETASS+", "KRETASS-")
KNOWN_REASONS = (
    codes.FULFILMENT_ARRIVAL,
    *codes.STOCK_INCREASES,
    *codes.STOCK_DECREASES,
    *NEUTRAL_REASONS,
)

# Errors that invalidate a cost: an unconverted foreign-currency purchase, and negative stock.
RED_FLAGS = {
    "Q4": "unconverted IS TRUE",
    "Q9": "closing_qty < 0",
}
# Warnings that a cost may be wrong: deviation from the ERP cost, charges dropping to zero, a sudden cost change, an
# outlier purchase price, an unknown reason code, and a latest purchase price far from the supplier's list price.
YELLOW_FLAGS = {
    "Q1": exceeds_tolerance("unit_cost", "erp_cost", 0.05),
    "Q3": "charge_cost = 0 AND recent_charge_cost > 0",
    "Q5": exceeds_tolerance("unit_cost", "previous_cost", 0.15),
    "Q6": exceeds_tolerance("landed_price", "previous_cost", 0.15),
    "Q11": "unmapped IS TRUE",
    "Q12": exceeds_tolerance("last_price", "price_eur", 0.25),
}
HAS_LARGE_ERP_DEVIATION = exceeds_tolerance("unit_cost", "erp_cost", 0.20)


def find_movement_anomalies(stock_entries: DataFrame) -> DataFrame:
    """Find item-months with a foreign purchase missing its exchange rate, or a movement with an unknown reason code."""
    is_adjustment_or_transfer = is_in(
        "movement_type", (codes.ADJUSTMENT, codes.INTERNAL_TRANSFER)
    )
    anomaly_conditions = {
        "unconverted": f"{IS_PURCHASE} AND {IS_FOREIGN} AND (fixing IS NULL OR fixing = 0)",
        "unmapped": f"{is_adjustment_or_transfer} AND NOT {is_in('reason', KNOWN_REASONS)}",
    }
    return (
        explode_item_lines(
            stock_entries.filter(" OR ".join(anomaly_conditions.values()))
        )
        .groupBy(*ITEM_MONTH)
        .agg(
            *aliased_columns(
                **{
                    name: f"count_if({condition}) > 0"
                    for name, condition in anomaly_conditions.items()
                }
            )
        )
    )


def rate_cost_quality(
    history: DataFrame, anomalies: DataFrame, repurchase_prices: DataFrame
) -> DataFrame:
    """Return the quality ``flags``, ``level`` and closing stock for each item-month in the cost history."""
    item_window = "PARTITION BY item ORDER BY year, month"
    unbounded_window = (
        f"{item_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    price_before_charges = (
        "IF(bought_qty > 0 AND pure_value > 0, double(pure_value) / bought_qty, NULL)"
    )
    comparison_exprs = aliased_exprs(
        previous_cost=f"lag(unit_cost) OVER ({item_window})",
        recent_charge_cost=f"max(charge_cost) OVER ({item_window} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)",
        last_price=f"last({price_before_charges}, true) OVER ({unbounded_window})",
        landed_price="IF(bought_qty > 0, double(pure_value + charge_value) / bought_qty, NULL)",
    )
    flags_sql = ", ".join(
        case_when({flag: condition})
        for flag, condition in {**RED_FLAGS, **YELLOW_FLAGS}.items()
    )
    level_conditions = {
        RED: " OR ".join(RED_FLAGS.values()),
        YELLOW: " OR ".join(YELLOW_FLAGS.values()),
    }
    return (
        history.join(anomalies, list(ITEM_MONTH), "left")
        .selectExpr("*", *comparison_exprs)
        .join(repurchase_prices, "item", "left")
        .selectExpr(
            *ITEM_MONTH,
            *aliased_exprs(
                flags=f"concat_ws(',', {flags_sql})",
                level=case_when(level_conditions, GREEN),
                far_off_erp=HAS_LARGE_ERP_DEVIATION,
                erp_zero=f"{coalesce_zero('erp_cost')} = 0 AND unit_cost > 0 AND closing_qty > 0",
            ),
            "closing_qty",
            "closing_value",
        )
    )


def build_scorecard(ratings: DataFrame, certifications: DataFrame) -> DataFrame:
    """Compute monthly item counts per quality level and the share of stock value with a green or accepted cost."""
    is_green = f"level = {literal(GREEN)}"
    return (
        _with_certification_state(ratings, certifications)
        .groupBy("year", "month")
        .agg(
            *aliased_columns(
                green=f"count_if({is_green})",
                yellow=f"count_if(level = {literal(YELLOW)})",
                red=f"count_if(level = {literal(RED)})",
                undecided=f"count_if(NOT {is_green} AND state IS NULL)",
                stock_value=total("closing_value", "closing_qty > 0"),
                sound_value=total(
                    "closing_value",
                    f"closing_qty > 0 AND ({is_green} OR {is_in('state', ACCEPTING_STATES)})",
                ),
            )
        )
        .selectExpr(
            "*",
            "IF(stock_value = 0, 100D, 100 * sound_value / stock_value) AS quality_index",
        )
    )


def build_review_queue(ratings: DataFrame, certifications: DataFrame) -> DataFrame:
    """List each month's red and yellow items with their current certification state, red first."""
    return (
        _with_certification_state(
            ratings.filter(f"level <> {literal(GREEN)}"), certifications
        )
        .selectExpr("*", f"level <> {literal(RED)} AS can_wait")
        .orderBy("year", "month", "can_wait", "item")
        .selectExpr(
            "year",
            "month",
            "item",
            "level",
            "flags",
            "closing_qty",
            "closing_value",
            "state",
            "note",
        )
    )


def _with_certification_state(
    ratings: DataFrame, certifications: DataFrame
) -> DataFrame:
    return ratings.join(certifications, list(ITEM_MONTH), "left")
