"""Stock movement lines valued in euros, and their monthly totals by movement type."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.costing.erp_history import ITEM_MONTH
from marginloom.functions.amounts import (
    exact_value,
    round_money,
    coalesce_zero,
    quantity,
    total,
)
from marginloom.functions.periods import year_and_month
from marginloom.functions.sql import literal, aliased_columns, aliased_exprs, is_in
from marginloom.functions.text import trim_to_null
from marginloom.sources.masters import exclude_packaging

IS_PURCHASE = f"(movement_type = {codes.PURCHASE})"
IS_SHIPMENT = f"(movement_type = {codes.SHIPMENT})"
IS_ADJUSTMENT = f"(movement_type = {codes.ADJUSTMENT})"
IS_RETURN = f"(movement_type = {codes.RETURN_TO_STOCK})"
# Goods shipped to the marketplace's warehouse remain company inventory, so the shipment is a transfer, not a sale.
TO_FULFILMENT = f"(party <=> {literal(codes.FULFILMENT_WAREHOUSE)})"
IS_FOREIGN = "(currency NOT IN ('', 'EUR'))"
# A zero-quantity purchase line represents duties or freight, unless it is an exchange-rate adjustment for the goods.
IS_PURE_VALUE = f"(qty <> 0 OR reason <=> {literal(codes.EXCHANGE_DIFFERENCE)})"
EURO_VALUE = f"IF({IS_FOREIGN} AND fixing > 0, amount * fixing, amount)"

# SQL expressions for a stock line's contribution to each monthly total.
MOVEMENT_AMOUNTS = {
    "bought_qty": f"IF({IS_PURCHASE}, qty, NULL)",
    "pure_value": f"IF({IS_PURCHASE} AND {IS_PURE_VALUE}, {EURO_VALUE}, NULL)",
    "charge_value": f"IF({IS_PURCHASE} AND NOT {IS_PURE_VALUE}, {EURO_VALUE}, NULL)",
    "sold_qty": f"IF({IS_SHIPMENT} AND NOT {TO_FULFILMENT}, qty, NULL)",
    "returned_qty": f"IF({IS_RETURN}, qty, NULL)",
    "adjusted_qty": f"""CASE
        WHEN {is_in("reason", codes.STOCK_INCREASES)} THEN qty
        WHEN {is_in("reason", codes.STOCK_DECREASES)} THEN -qty END""",
    "transfer_qty": f"""CASE
        WHEN reason = {literal(codes.FULFILMENT_ARRIVAL)} THEN qty
        WHEN {IS_SHIPMENT} AND {TO_FULFILMENT} THEN -qty END""",
}
MOVEMENT_QUANTITIES = tuple(name for name in MOVEMENT_AMOUNTS if name.endswith("_qty"))


def explode_stock_lines(stock_entries: DataFrame) -> DataFrame:
    """Explode stock entries to one row per line, keeping the header columns. A blank ``item`` becomes null."""
    return stock_entries.selectExpr(
        "* EXCEPT (entry_lines)", "explode(entry_lines) AS line"
    ).selectExpr(
        "* EXCEPT (line)",
        *year_and_month("posting_date"),
        *aliased_exprs(
            item=trim_to_null("line.item"),
            qty=quantity(coalesce_zero("line.qty")),
            amount=round_money(coalesce_zero("line.amount")),
        ),
    )


def explode_item_lines(stock_entries: DataFrame) -> DataFrame:
    """Return the stock lines with a non-null ``item``."""
    return explode_stock_lines(stock_entries).filter("item IS NOT NULL")


def product_lines(stock_entries: DataFrame, item_master: DataFrame) -> DataFrame:
    """Return the non-packaging stock lines with their ``euro_value`` and the columns that identify the movement."""
    header_cols = (
        "entry_id",
        "posting_date",
        "year",
        "month",
        "cancelled",
        "movement_type",
        "reason",
        "party",
    )
    lines = explode_stock_lines(stock_entries).selectExpr(
        *header_cols, "item", "qty", *aliased_exprs(euro_value=EURO_VALUE)
    )
    return exclude_packaging(lines, item_master)


def monthly_movements(stock_entries: DataFrame) -> DataFrame:
    """Sum the ``MOVEMENT_AMOUNTS`` of uncancelled entries per item and posting month, with the latest creation time."""
    line_amounts = explode_item_lines(stock_entries.filter("NOT cancelled")).selectExpr(
        *ITEM_MONTH, *aliased_exprs(**MOVEMENT_AMOUNTS, last_created_at="created_at")
    )
    return aggregate_movements(line_amounts)


def aggregate_movements(partial_totals: DataFrame) -> DataFrame:
    """Sum partial movement totals per item and month."""
    sum_exprs = {
        name: (quantity if name in MOVEMENT_QUANTITIES else exact_value)(total(name))
        for name in MOVEMENT_AMOUNTS
    }
    return partial_totals.groupBy(*ITEM_MONTH).agg(
        *aliased_columns(**sum_exprs, last_created_at="max(last_created_at)")
    )


def movement_breakdown(stock_entries: DataFrame) -> DataFrame:
    """Sum quantity, amount and euro value by item, month, reason, movement type, currency and cancellation flag."""
    return (
        explode_item_lines(stock_entries)
        .groupBy(*ITEM_MONTH, "reason", "movement_type", "currency", "cancelled")
        .agg(
            *aliased_columns(
                qty=quantity("sum(qty)"),
                amount=round_money("sum(amount)"),
                euro_value=exact_value(total(EURO_VALUE)),
            )
        )
    )
