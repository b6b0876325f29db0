"""Monitors for stocked kits, negative stock and transfer discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.costing.erp_history import ITEM_MONTH
from marginloom.costing.movements import (
    IS_ADJUSTMENT,
    IS_SHIPMENT,
    TO_FULFILMENT,
    explode_item_lines,
)
from marginloom.costing.opening import QTY_TOLERANCE
from marginloom.costing.rollforward import with_unit_cost
from marginloom.functions.amounts import quantity, total
from marginloom.functions.periods import PERIOD
from marginloom.functions.sql import literal, aliased_columns, aliased_exprs


def find_stocked_kits(components: DataFrame, history: DataFrame) -> DataFrame:
    """Find kits with positive closing stock in their latest month. Only their components should ever be stocked."""
    kits = (
        components.groupBy("kit")
        .agg(*aliased_columns(component_count="int(count(*))"))
        .withColumnRenamed("kit", "item")
    )
    output_columns = {
        "year": "year",
        "month": "month",
        "stock": "closing_qty",
        "unit_cost": "unit_cost",
    }
    latest_stock = history.groupBy("item").agg(
        *aliased_columns(
            **{
                alias: f"max_by({column}, {PERIOD})"
                for alias, column in output_columns.items()
            }
        )
    )
    return latest_stock.filter(f"stock > {QTY_TOLERANCE}").join(kits, "item")


def get_negative_stock_history(erp_history: DataFrame) -> DataFrame:
    """Return the full ERP history of items whose stock was ever negative."""
    is_negative = "closing_qty < 0"
    return (
        erp_history.selectExpr(
            "* EXCEPT (closing_value)",
            *aliased_exprs(
                is_negative=is_negative,
                ever_negative=f"any({is_negative}) OVER (PARTITION BY item)",
            ),
        )
        .filter("ever_negative")
        .selectExpr(
            "* EXCEPT (ever_negative)",
            "int(count_if(is_negative) OVER (PARTITION BY item, year)) AS negative_months",
        )
    )


def count_negative_stock_by_year(erp_history: DataFrame) -> DataFrame:
    """Count items and item-months with negative stock per year, for comparison before and after a correction."""
    return (
        erp_history.groupBy("year", "item")
        .agg(*aliased_columns(negative_rows="count_if(closing_qty < 0)"))
        .groupBy("year")
        .agg(
            *aliased_columns(
                negative_items="count_if(negative_rows > 0)",
                negative_rows="sum(negative_rows)",
            )
        )
    )


def reconcile_transfers(stock_entries: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile shipments to the marketplace's warehouse with the receipts recorded there, per item and month."""
    is_outbound = f"{IS_SHIPMENT} AND {TO_FULFILMENT}"
    is_inbound = f"{IS_ADJUSTMENT} AND reason = {literal(codes.FULFILMENT_ARRIVAL)}"
    transfer_totals = (
        explode_item_lines(stock_entries.filter(f"{is_outbound} OR {is_inbound}"))
        .groupBy(*ITEM_MONTH)
        .agg(
            *aliased_columns(
                out_qty=quantity(total("qty", is_outbound)),
                in_qty=quantity(total("qty", is_inbound)),
            )
        )
        .selectExpr("*", *aliased_exprs(gap_qty=quantity("out_qty - in_qty")))
    )
    return with_unit_cost(transfer_totals, history).selectExpr(
        "* EXCEPT (unit_cost)",
        *aliased_exprs(
            gap_value="gap_qty * unit_cost",
            gap_to_date=quantity(
                "sum(gap_qty) OVER (PARTITION BY item, year ORDER BY month)"
            ),
        ),
    )
