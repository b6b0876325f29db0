"""Drift detection between loaded sales lines and the customer and item master data.

Each line stores the customer category, item type and item weight that determine its commission and transport cost.
The lines therefore serve as a snapshot of the master data at load time, so no extra load metadata is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marginloom.functions.amounts import sum_money_columns
from marginloom.functions.periods import year_and_month
from marginloom.functions.sql import (
    array,
    literal,
    aliased_columns,
    aliased_exprs,
    struct,
)
from marginloom.operators.frames import union_by_name
from marginloom.sales import attributes
from marginloom.sales.lines import HAS_ITEM, IS_REPLACEMENT, filter_sales_headers
from marginloom.sources.masters import get_item_attributes

_CUSTOMER_ATTRIBUTES = {"category": "category", "channel": attributes.CHANNEL}
_ITEM_ATTRIBUTES = {
    "item_kind": attributes.ITEM_KIND,
    "item_type": "item_type",
    "unit_weight": attributes.UNIT_WEIGHT,
}


def attribute_drift(
    lines: DataFrame, customers: DataFrame, item_master: DataFrame
) -> DataFrame:
    """Find, per month, each customer or item ``attribute`` whose ``loaded_value`` differs from its ``current_value``.

    ``source`` and ``code`` identify the master table and record; ``line_count`` and ``revenue`` measure the impact.
    Lines are aggregated by month and code before any join, so high-volume customers or items do not cause skew.
    """

    def detect_drift(
        source: str,
        master: DataFrame,
        join_key: str,
        attribute_exprs: Mapping[str, str],
    ) -> DataFrame:
        comparisons = array(
            struct(
                attribute=literal(name),
                loaded_value=f"string(loaded.{name})",
                current_value=f"string({expr})",
            )
            for name, expr in attribute_exprs.items()
        )
        measures = {"line_count": "count(*)", **sum_money_columns("revenue")}
        return (
            lines.groupBy("year", "month", join_key, *attribute_exprs)
            .agg(*aliased_columns(**measures))
            .selectExpr(
                "year",
                "month",
                join_key,
                *aliased_exprs(loaded=struct(*attribute_exprs)),
                *measures,
            )
            .join(master, join_key, "left")
            .selectExpr(
                "year",
                "month",
                *aliased_exprs(source=literal(source), code=join_key),
                f"inline({comparisons})",
                *measures,
            )
            .filter("NOT loaded_value <=> current_value")
        )

    return union_by_name(
        detect_drift("parties", customers, "customer", _CUSTOMER_ATTRIBUTES),
        detect_drift(
            "item_master", get_item_attributes(item_master), "item", _ITEM_ATTRIBUTES
        ),
    )


def find_missing_replacements(
    lines: DataFrame,
    sale_docs: DataFrame,
    sale_doc_details: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Find delivery notes that now qualify as free replacements but are missing from the loaded lines.

    This happens when a customer leaves the trade category, which may not show up as drift on any loaded line.
    """
    replacements = filter_sales_headers(sale_docs.filter(IS_REPLACEMENT), customers)
    return (
        replacements.join(lines.filter(IS_REPLACEMENT), "sale_doc_id", "left_anti")
        .join(sale_doc_details.filter(HAS_ITEM), "sale_doc_id", "left_semi")
        .selectExpr("sale_doc_id", *year_and_month("doc_date"))
    )
