"""Non-purchase stock movements, valued at the unit cost of the month in which they occurred."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.costing.erp_history import ITEM_MONTH
from marginloom.costing.movements import (
    IS_ADJUSTMENT,
    IS_RETURN,
    IS_SHIPMENT,
    TO_FULFILMENT,
    explode_item_lines,
)
from marginloom.costing.rollforward import with_unit_cost
from marginloom.functions.amounts import round_money, coalesce_zero, quantity
from marginloom.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    aliased_exprs,
    is_in,
)
from marginloom.links.sales import (
    FREE_REPLACEMENT,
    NO_ORDER,
    ORDER_ONLY,
    REPLACEMENT_ORDER_PREFIX,
)
from marginloom.operators.frames import union_by_name
from marginloom.sources.masters import kit_components, exclude_packaging

ADJUSTED_UP = "ADJUSTED_UP"
ADJUSTED_DOWN = "ADJUSTED_DOWN"
FLOW_CONDITIONS = {
    "SOLD": f"{IS_SHIPMENT} AND NOT {TO_FULFILMENT}",
    "RETURNED": IS_RETURN,
    ADJUSTED_UP: f"{IS_ADJUSTMENT} AND {is_in('reason', codes.STOCK_INCREASES)}",
    ADJUSTED_DOWN: f"{IS_ADJUSTMENT} AND {is_in('reason', codes.STOCK_DECREASES)}",
}

# Reasons a shipment has no matching invoice in the same month.
FREE = "FREE"
INVOICED_BEFORE = "INVOICED_BEFORE"
INVOICED_EARLIER_IN_YEAR = "INVOICED_EARLIER_IN_YEAR"
CAUSE_CONDITIONS = {
    FREE: f"mode = {literal(FREE_REPLACEMENT)} OR startswith(order_no, {literal(REPLACEMENT_ORDER_PREFIX)})",
    INVOICED_BEFORE: "year(invoice_date) < year(shipped_on)",
    INVOICED_EARLIER_IN_YEAR: "invoice_date < trunc(shipped_on, 'MONTH')",
    "NOT_INVOICED": f"mode = {literal(ORDER_ONLY)} AND order_no IS NOT NULL",
    "UNNUMBERED_ORDER": f"mode = {literal(ORDER_ONLY)}",
    "NO_ORDER": f"mode = {literal(NO_ORDER)}",
}
IS_FREE = f"cause = {literal(FREE)}"
# Shipments unmatched over the full year fall into two groups: free or included in the bridge, and orderless.
IN_YEAR_END_CUTOFF = f"{IS_FREE} OR order_no IS NOT NULL AND cause <> {literal(INVOICED_EARLIER_IN_YEAR)}"
_IS_ORDERLESS = f"NOT {IS_FREE} AND order_no IS NULL AND cause <> {literal(INVOICED_EARLIER_IN_YEAR)}"


def stock_flows(product_lines: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Aggregate quantity and value by month, reason and product for each flow in ``FLOW_CONDITIONS``."""
    flows = (
        product_lines.filter("NOT cancelled AND item IS NOT NULL")
        .selectExpr("*", *aliased_exprs(flow=case_when(FLOW_CONDITIONS)))
        .filter("flow IS NOT NULL")
        .fillna({"reason": ""})
        .groupBy("year", "month", "flow", "reason", "item")
        .agg(*aliased_columns(qty=quantity("sum(qty)")))
    )
    return with_unit_cost(flows, cost_history).selectExpr(
        *flows.columns, "qty * unit_cost AS value"
    )


def classify_shipments(shipment_links: DataFrame) -> DataFrame:
    """Return shipments that were free, invoiced in an earlier month or not invoiced.

    ``cause`` is the first match in ``CAUSE_CONDITIONS``.
    """
    columns = (
        "entry_id",
        "customer",
        "shipped_on",
        "order_no",
        "invoice_id",
        "invoice_date",
    )
    return shipment_links.selectExpr(
        *columns, *aliased_exprs(cause=case_when(CAUSE_CONDITIONS))
    ).filter("cause IS NOT NULL")


def add_shipment_values(
    shipments: DataFrame, product_lines: DataFrame, cost_history: DataFrame
) -> DataFrame:
    """Add the total ``value`` of each shipment's products at that month's unit costs."""
    shipment_lines = product_lines.filter(IS_SHIPMENT).selectExpr(
        "entry_id", *ITEM_MONTH, "qty"
    )
    return (
        with_unit_cost(shipments.join(shipment_lines, "entry_id", "left"), cost_history)
        .groupBy(*shipments.columns)
        .agg(*aliased_columns(value=coalesce_zero("sum(qty * unit_cost)")))
    )


def orderless_shipments(
    shipment_links: DataFrame,
    cost_history: DataFrame,
    stock_entries: DataFrame,
    product_lines: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return shipments without an order number that are uninvoiced or were invoiced in an earlier year.

    The bridge excludes them by default because there is no order to confirm that they were sales.
    """
    shipments = classify_shipments(shipment_links).filter(_IS_ORDERLESS)
    return (
        add_shipment_values(shipments, product_lines, cost_history)
        .join(stock_entries.selectExpr("entry_id", "doc_no", "cancelled"), "entry_id")
        .join(customers, "customer", "left")
        .selectExpr(
            "entry_id",
            "cause",
            "customer",
            "coalesce(customer_name, customer) AS customer_name",
            "doc_no",
            "shipped_on",
            "cancelled",
            "invoice_id",
            "invoice_date",
            "value",
        )
    )


def summarize_free_goods(
    cutoff_shipments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate the count and cost of free shipments by year and customer."""
    return (
        cutoff_shipments.filter(f"cause = {literal(FREE)}")
        .selectExpr("*", "year(shipped_on) AS year")
        .groupBy("year", "customer")
        .agg(*aliased_columns(shipments="count(*)", value="sum(value)"))
        .join(customers, "customer", "left")
        .selectExpr("year", "customer", "customer_name", "shipments", "value")
    )


def compare_shipped_to_invoiced(
    stock_entries: DataFrame,
    sales_lines: DataFrame,
    item_master: DataFrame,
    certified_costs: DataFrame,
) -> DataFrame:
    """Compare shipped and invoiced quantities by year and product, including kit components.

    Only differences worth more than one euro are returned.
    """
    shipped = (
        explode_item_lines(stock_entries.filter(f"{IS_SHIPMENT} AND NOT cancelled"))
        .groupBy(*ITEM_MONTH)
        .agg(*aliased_columns(qty="sum(qty)"))
        .join(certified_costs, list(ITEM_MONTH), "left")
        .selectExpr("year", "item", "qty AS shipped_qty", "cost")
    )
    invoiced = exclude_packaging(
        sales_lines.groupBy("year", "item").agg(
            *aliased_columns(qty=quantity("sum(qty)"))
        ),
        item_master,
    )
    invoiced_components = invoiced.withColumnRenamed("item", "kit").join(
        kit_components(item_master), "kit"
    )
    comparison = (
        union_by_name(
            shipped,
            invoiced.selectExpr("year", "item", "qty AS invoiced_qty"),
            invoiced_components.selectExpr(
                "year", "component AS item", "qty * component_qty AS invoiced_qty"
            ),
        )
        .groupBy("year", "item")
        .agg(
            *aliased_columns(
                shipped_qty=quantity("sum(shipped_qty)"),
                invoiced_qty=f"CAST({coalesce_zero('sum(invoiced_qty)')} AS DECIMAL(28, 10))",
                cost=quantity(coalesce_zero("max(cost)")),
            )
        )
    )
    # Cast to narrower decimals so that the multiplication does not lose scale.
    gap_value = round_money(
        "CAST(shipped_qty - invoiced_qty AS DECIMAL(24, 10)) * CAST(cost AS DECIMAL(13, 4))"
    )
    return (
        exclude_packaging(comparison, item_master)
        .selectExpr(*comparison.columns, *aliased_exprs(gap_value=gap_value))
        .filter("abs(gap_value) > 1")
    )
