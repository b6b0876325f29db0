"""The ERP's monthly average cost, used to seed the recomputed cost and as a baseline for validating it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.amounts import round_money, coalesce_zero, quantity
from marginloom.functions.periods import year_and_month
from marginloom.functions.sql import aliased_exprs
from marginloom.operators.frames import max_by_key

ITEM_MONTH = ("item", "year", "month")


def deduplicate_erp_history(erp_wap: DataFrame) -> DataFrame:
    """Deduplicate the all-depot total rows to one row per item and month.

    Whitespace-padded item codes cause duplicate months. The entire row with the latest date is kept, with ties broken
    by the highest values. Its cost may still be null, zero or negative.
    """
    totals = erp_wap.filter("depot = '' AND trim(item) <> ''").selectExpr(
        "trim(item) AS item",
        *year_and_month("period_end"),
        "period_end",
        *aliased_exprs(
            opening_qty=quantity(coalesce_zero("opening_qty")),
            closing_qty=quantity(coalesce_zero("closing_qty")),
            closing_value=round_money(coalesce_zero("closing_value")),
            cost="wap_cost",
        ),
    )
    order_cols = ["period_end", "cost", "closing_qty", "closing_value", "opening_qty"]
    return max_by_key(totals, ITEM_MONTH, order_cols).selectExpr(
        *ITEM_MONTH, "opening_qty", "closing_qty", "closing_value", "cost"
    )
