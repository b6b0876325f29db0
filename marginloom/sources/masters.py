"""Master data for customers, suppliers, items and stock, with the ERP's nested arrays flattened and padding trimmed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.functions.amounts import coalesce_zero, quantity
from marginloom.functions.sql import case_when, aliased_columns, aliased_exprs, is_in
from marginloom.functions.text import trim_to_null
from marginloom.operators.frames import union_by_name

IS_PACKAGING = f"coalesce({is_in('item_type', codes.PACKAGING_TYPES)}, false)"


def customers(parties: DataFrame) -> DataFrame:
    """Return one row per customer code. A supplier may share the same code."""
    return parties.filter(f"party_type = {codes.CUSTOMER}").selectExpr(
        "party AS customer",
        "party_name AS customer_name",
        "category",
        "category_notes",
        "invoicing_customer",
        "agent",
        "agent_name",
    )


def get_suppliers(parties: DataFrame) -> DataFrame:
    """Return one row per supplier code."""
    return parties.filter(f"party_type = {codes.SUPPLIER}").selectExpr(
        "party AS supplier", "party_name AS supplier_name"
    )


def kit_components(item_master: DataFrame) -> DataFrame:
    """Explode each bill of materials one level into ``kit``, ``component`` and ``component_qty``, keeping duplicates."""
    return (
        item_master.selectExpr("item AS kit", "explode(components) AS part")
        .selectExpr(
            "kit",
            *aliased_exprs(
                component=trim_to_null("part.item"),
                component_qty=f"CAST({coalesce_zero('part.qty')} AS DECIMAL(18, 6))",
            ),
        )
        .filter("component IS NOT NULL")
    )


def get_item_attributes(item_master: DataFrame) -> DataFrame:
    """Return the item attributes used to enrich sales lines: ``item_kind``, ``item_type`` and ``unit_weight``.

    A kit ships as its direct components, so their total weight is used instead of the kit's own.
    """
    weights = item_master.selectExpr("item AS component", "gross_weight")
    kit_weights = kit_components(item_master).join(weights, "component", "left")
    return (
        union_by_name(
            item_master.selectExpr("item", "is_good", "item_type", "gross_weight"),
            kit_weights.selectExpr(
                "kit AS item",
                f"component_qty * {coalesce_zero('gross_weight')} AS part_weight",
            ),
        )
        .groupBy("item")
        .agg(
            *aliased_columns(
                item_kind=case_when(
                    {codes.GOODS: "max(is_good)", codes.SERVICE: "NOT max(is_good)"}
                ),
                item_type="max(item_type)",
                unit_weight="CAST(coalesce(sum(part_weight), max(gross_weight)) AS DECIMAL(18, 9))",
            )
        )
    )


def exclude_packaging(df: DataFrame, item_master: DataFrame) -> DataFrame:
    """Drop rows whose ``item`` is packaging. Rows with an unknown or null item are kept."""
    return df.join(
        item_master.filter(IS_PACKAGING).selectExpr("item"), "item", "left_anti"
    )


def expand_kits(lines: DataFrame, item_master: DataFrame) -> DataFrame:
    """Expand each kit line into one row per direct component, with the quantity per kit in ``units``."""
    components = kit_components(item_master).withColumnRenamed("kit", "item")
    return lines.join(components, "item", "left").selectExpr(
        "* EXCEPT (item, component, component_qty)",
        *aliased_exprs(
            item="coalesce(component, item)", units="coalesce(component_qty, 1)"
        ),
    )


def stock_records_expr(records: str, *years: int, where: str = "true") -> str:
    """Build SQL that filters an item's ``balances`` or ``bins`` by fiscal year; ``where`` may refer to ``record``."""
    return (
        f"filter({records}, record -> {is_in('record.fiscal_year', years)} AND {where})"
    )


def sum_qty_expr(records: str, field: str) -> str:
    """Build SQL that sums a quantity field over an array of stock records, returning zero if there are none."""
    merge_expr = quantity(f"so_far + {coalesce_zero(f'record.{field}')}")
    return quantity(
        coalesce_zero(
            f"aggregate({records}, {quantity('0')}, (so_far, record) -> {merge_expr})"
        )
    )


def max_last_cost_expr(*years: int) -> str:
    """Build SQL for the maximum last purchase cost across an item's balances in the given fiscal years."""
    return f"array_max({stock_records_expr('balances', *years)}.last_cost)"
