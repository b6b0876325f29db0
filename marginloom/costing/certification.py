"""Certify a monthly unit cost for each item, and report the exceptions that block certification.

The rules apply to any cost source with the columns ``item``, ``year``, ``month`` and ``cost``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom.costing.erp_history import ITEM_MONTH
from marginloom.functions.amounts import exact_value, quantity
from marginloom.functions.periods import PERIOD, Month, period_start_date
from marginloom.functions.sql import (
    array,
    case_when,
    literal,
    aliased_columns,
    aliased_exprs,
    struct,
)
from marginloom.operators.frames import union_by_name
from marginloom.operators.hierarchy import explode_to_leaves
from marginloom.operators.joins import lookup_join
from marginloom.operators.timeline import forward_fill

# cost_type values for certified costs.
STOCK_COST = "MAGAZZINO"
KIT_COST = "KIT"
# exception_type values for costs that cannot be certified.
INVALID_COST = "COSTO_NON_VALIDO"
MISSING_COST = "COSTO_MANCANTE"
INCOMPLETE_KIT = "KIT_INCOMPLETO"

EXCEPTION_KEY = (*ITEM_MONTH, "exception_type", "culprit")


def recomputed_source_costs(cost_history: DataFrame) -> DataFrame:
    """Return the positive recomputed costs as a cost source.

    Costs are rounded to 8 decimals first so that floating-point error cannot affect how ties are rounded.
    """
    return cost_history.filter("unit_cost > 0").selectExpr(
        *ITEM_MONTH, *aliased_exprs(cost=quantity(exact_value("unit_cost")))
    )


def erp_source_costs(erp_history: DataFrame) -> DataFrame:
    """The ERP's cost as a source, with its zero and negative costs left in to be reported."""
    return erp_history.filter("cost IS NOT NULL").selectExpr(*ITEM_MONTH, "cost")


def costs_as_of(source_costs: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Forward-fill each item's latest source cost to the given months, so it still applies after stock runs out."""
    return forward_fill(source_costs, ["item"], months).selectExpr(
        *ITEM_MONTH,
        "cost",
        *aliased_exprs(cost_month=period_start_date(f"({PERIOD} - months_back)")),
        "months_back",
    )


def kit_leaves(components: DataFrame) -> DataFrame:
    """Explode each kit to its leaf components: ``kit``, ``leaf``, ``qty``, ``depth``, ``cyclic`` and ``leaves`` count.

    A cyclic kit has one extra row with a null leaf, so kits with no reachable leaves still appear in the output.
    """
    edges = components.selectExpr(
        "kit AS parent", "component AS child", "component_qty AS qty"
    )
    return explode_to_leaves(edges).selectExpr(
        "root AS kit",
        "leaf",
        "qty",
        "depth",
        *aliased_exprs(
            cyclic="any(leaf IS NULL) OVER (PARTITION BY root)",
            leaves="int(count(leaf) OVER (PARTITION BY root))",
        ),
    )


def certified_costs(costs: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return positive stock item costs, plus rolled-up costs for acyclic kits whose leaves all have a positive cost."""
    valid_costs = costs.filter("cost > 0")
    stock_costs = _exclude_kits(valid_costs, leaves).selectExpr(
        *ITEM_MONTH,
        *aliased_exprs(cost_type=literal(STOCK_COST)),
        "cost",
        "int(NULL) AS leaves",
        "cost_month",
    )
    kit_costs = (
        leaves.filter("NOT cyclic")
        .join(valid_costs.withColumnRenamed("item", "leaf"), "leaf")
        .groupBy("kit", "year", "month", "leaves")
        .agg(
            *aliased_columns(cost=quantity("sum(qty * cost)"), valid_leaves="count(*)")
        )
        .filter("valid_leaves = leaves")
        .selectExpr(
            "kit AS item",
            "year",
            "month",
            *aliased_exprs(cost_type=literal(KIT_COST)),
            "cost",
            "leaves",
        )
    )
    return union_by_name(stock_costs, kit_costs)


def cost_exceptions(
    costs: DataFrame, leaves: DataFrame, months: Sequence[Month]
) -> DataFrame:
    """Return exceptions for invalid stock item costs and invalid or missing leaf costs, plus one per incomplete kit.

    Costs are aggregated to one row per leaf before the join. The merge hint prevents a broadcast join: forward-filled
    costs compress so well that Spark mistakes millions of rows for a small table.
    """
    item_exceptions = _exclude_kits(costs.filter("cost <= 0"), leaves).selectExpr(
        *ITEM_MONTH, *aliased_exprs(exception_type=literal(INVALID_COST), culprit="''")
    )
    months_array = array(
        struct(year=str(month.year), month=str(month.month)) for month in months
    )
    period_aggs = {
        name: f"collect_list({PERIOD}) FILTER (WHERE {condition})"
        for name, condition in (("valid_in", "cost > 0"), ("invalid_in", "cost <= 0"))
    }
    periods_by_leaf = (
        costs.withColumnRenamed("item", "leaf")
        .groupBy("leaf")
        .agg(*aliased_columns(**period_aggs))
    )
    is_valid, is_invalid = (f"array_contains({name}, {PERIOD})" for name in period_aggs)
    leaf_struct = struct(
        exception_type=case_when({INVALID_COST: is_invalid}, MISSING_COST),
        culprit="leaf",
    )
    kit_struct = struct(exception_type=literal(INCOMPLETE_KIT), culprit="''")
    kit_exceptions = (
        lookup_join(leaves, periods_by_leaf.hint("merge"), ["leaf"])
        .selectExpr("kit", "leaf", "leaves", *period_aggs, f"inline({months_array})")
        .filter(f"{is_invalid} OR {is_valid} IS NOT TRUE")
        .selectExpr(
            "kit AS item",
            "year",
            "month",
            "leaf",
            "leaves",
            f"inline({array([leaf_struct, kit_struct])})",
        )
        .filter("culprit IS NOT NULL")
        .groupBy(*EXCEPTION_KEY)
        .agg(
            *aliased_columns(
                valid_leaves="IF(culprit = '', int(max(leaves) - count(leaf)), NULL)",
                leaves="IF(culprit = '', max(leaves), NULL)",
            )
        )
    )
    return union_by_name(item_exceptions, kit_exceptions)


def certification_outcomes(certified: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Return one outcome per item and month: either the certified cost or the item-level exception."""
    return union_by_name(
        certified.selectExpr(*ITEM_MONTH, "cost_type AS outcome", "cost"),
        exceptions.filter("culprit = ''").selectExpr(
            *ITEM_MONTH, "exception_type AS outcome"
        ),
    )


def _exclude_kits(costs: DataFrame, leaves: DataFrame) -> DataFrame:
    """Filter out kits, which are never valued at their own stock cost even when they are held in stock."""
    return costs.join(leaves.selectExpr("kit AS item").distinct(), "item", "left_anti")
