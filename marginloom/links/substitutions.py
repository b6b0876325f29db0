"""Detect shipments in which the warehouse sent a different product from the one invoiced."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.costing.movements import IS_SHIPMENT
from marginloom.costing.rollforward import with_unit_cost
from marginloom.functions.amounts import snap_to_zero, coalesce_zero
from marginloom.functions.sql import literal, aliased_columns, aliased_exprs
from marginloom.functions.text import join_with_commas
from marginloom.links.proposals import extract_invoice_lines
from marginloom.operators.frames import union_by_name
from marginloom.operators.joins import lookup_join
from marginloom.operators.staging import stage
from marginloom.sources.masters import expand_kits, exclude_packaging

_SHIPMENT_KEY = ("entry_id", "invoice_id", "shipped_on")
_INVOICE_MONTH_KEY = ("invoice_id", "year", "month")
_IS_NOT_FREIGHT = f"item <> {literal(codes.FREIGHT_ITEM)}"


def invoiced_products(sale_doc_details: DataFrame, item_master: DataFrame) -> DataFrame:
    """Sum ``qty`` by invoice and product, with kits expanded into their components."""
    lines = expand_kits(extract_invoice_lines(sale_doc_details), item_master).filter(
        _IS_NOT_FREIGHT
    )
    by_product = exclude_packaging(lines, item_master).groupBy("invoice_id", "item")
    return by_product.agg(*aliased_columns(qty="sum(abs(qty) * units)")).filter(
        "qty <> 0"
    )


def suspect_shipments(
    shipment_links: DataFrame, product_lines: DataFrame, invoiced: DataFrame
) -> DataFrame:
    """Find invoiced shipments containing products not on their invoice, and list those as ``substitute_items``."""
    shipped_items = shipment_links.filter("invoice_id IS NOT NULL").join(
        _shipped_quantities(product_lines), "entry_id"
    )
    return (
        lookup_join(shipped_items, invoiced, ["invoice_id", "item"], "left_anti")
        .groupBy(*_SHIPMENT_KEY)
        .agg(
            *aliased_columns(
                substitute_items=join_with_commas("sort_array(collect_set(item))")
            )
        )
    )


def value_substitutions(
    suspects: DataFrame,
    history: DataFrame,
    product_lines: DataFrame,
    invoiced: DataFrame,
) -> DataFrame:
    """Return original items, substitutes and cost delta for ``suspect_shipments`` that also omit an invoiced product.

    Each invoice is aggregated and valued once per shipping month, regardless of the number of partial deliveries,
    and then joined to each shipment as a single row. ``suspects`` is read several times.
    """
    suspects = suspects.selectExpr(
        "*",
        *aliased_exprs(
            year=coalesce_zero("year(shipped_on)"),
            month=coalesce_zero("month(shipped_on)"),
        ),
    )
    suspect_invoice_items = invoiced.join(suspects, "invoice_id", "left_semi")
    combined_items = union_by_name(
        suspects.join(_shipped_quantities(product_lines), "entry_id"),
        suspects.selectExpr(*_INVOICE_MONTH_KEY)
        .distinct()
        .join(suspect_invoice_items, "invoice_id"),
    )
    aggregations = aliased_columns(
        items="sort_array(collect_set(item) FILTER (WHERE qty > 0))",
        value="sum(qty * unit_cost)",
    )
    totals = stage(
        with_unit_cost(combined_items, history)
        .groupBy(*suspects.columns)
        .agg(*aggregations),
        "valued-sides",
    )
    invoice_totals = totals.filter("entry_id IS NULL").selectExpr(
        *_INVOICE_MONTH_KEY,
        *aliased_exprs(invoiced_items="items", invoiced_value="value"),
    )
    return (
        totals.filter("entry_id IS NOT NULL")
        .join(invoice_totals, list(_INVOICE_MONTH_KEY))
        .selectExpr(
            *_SHIPMENT_KEY,
            *aliased_exprs(
                original_items=join_with_commas("array_except(invoiced_items, items)"),
                substitute_items="substitute_items",
                shipped_value="value",
                invoiced_value="invoiced_value",
                delta=snap_to_zero("value - invoiced_value"),
            ),
        )
        .filter("original_items <> ''")
    )


def _shipped_quantities(product_lines: DataFrame) -> DataFrame:
    lines = product_lines.filter(f"{IS_SHIPMENT} AND {_IS_NOT_FREIGHT} AND qty <> 0")
    return lines.selectExpr("entry_id", "item", "abs(qty) AS qty")
