"""Monitors for sales with missing, stale or inconsistent costs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.costing.erp_history import ITEM_MONTH
from marginloom.functions.amounts import exact_value, round_money, quantity, total
from marginloom.functions.periods import PERIOD, date_to_period
from marginloom.functions.sql import case_when, literal, aliased_columns, aliased_exprs
from marginloom.operators.frames import union_by_name
from marginloom.operators.ranking import add_distributed_row_number

# Net quantities at or below this threshold do not count as a sale.
MIN_NET_SALE = 0.0001

_LEGACY_COST = round_money(total("IF(qty < 0, -legacy.material, legacy.material)"))


def find_goods_without_cost(
    costed_lines: DataFrame, costs: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Aggregate goods sold without a cost by month and item, and assign the first matching diagnosis.

    Args:
        costed_lines: Sales lines with their ``cogs`` and the ``cost_type`` of their certified cost, both nullable.
        costs: Each item's own cost as of each month.
        exceptions: The cost exceptions.
    """
    diagnosis_conditions = {
        "BY_RULE": "is_certified",
        "NO_NET_SALE": f"qty <= {MIN_NET_SALE:f}",
        "OWN_COST": "own_cost IS NOT NULL",
        "MISSING_COMPONENT": "exception_type IS NOT NULL",
    }
    return (
        costed_lines.filter(f"item_kind = {literal(codes.GOODS)} AND cogs IS NULL")
        .groupBy("year", "month", "item")
        .agg(
            *aliased_columns(
                line_count="count(*)",
                documents="count(DISTINCT sale_doc_id)",
                qty=quantity("sum(qty)"),
                revenue=round_money("sum(revenue)"),
                legacy_cost=_LEGACY_COST,
                is_certified="count(cost_type) > 0",
            )
        )
        .join(
            costs.selectExpr(*ITEM_MONTH, "cost AS own_cost"),
            ["year", "month", "item"],
            "left",
        )
        .join(
            exceptions.filter("culprit = ''").selectExpr(*ITEM_MONTH, "exception_type"),
            ["year", "month", "item"],
            "left",
        )
        .selectExpr(
            "* EXCEPT (is_certified, exception_type)",
            *aliased_exprs(diagnosis=case_when(diagnosis_conditions, "NO_COST")),
        )
    )


def find_stale_cost_sales(
    sales_lines: DataFrame, certified_costs: DataFrame
) -> DataFrame:
    """Find sales, per month and item, valued at a cost carried forward from an earlier month."""
    cost_ages = certified_costs.selectExpr(
        *ITEM_MONTH,
        "cost_month",
        f"{PERIOD} - {date_to_period('cost_month')} AS months_back",
    )
    monthly_sales = sales_lines.groupBy(*ITEM_MONTH).agg(
        *aliased_columns(line_count="count(*)", revenue=round_money("sum(revenue)"))
    )
    return cost_ages.filter("months_back > 0").join(
        monthly_sales, ["year", "month", "item"]
    )


def rank_blocking_leaves(exceptions: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Rank each month's leaf components without a valid cost by sold kits blocked, then by total kits blocked."""
    sold_items = sales_lines.selectExpr(*ITEM_MONTH, "true AS is_sold").distinct()
    blocking_leaves = (
        exceptions.filter("culprit <> ''")
        .withColumnRenamed("culprit", "leaf")
        .join(sold_items, list(ITEM_MONTH), "left")
        .groupBy("year", "month", "leaf")
        .agg(
            *aliased_columns(
                kits="count(*)",
                sold_kits="count(is_sold)",
                blocked_kits="sort_array(collect_list(item))",
            )
        )
    )
    return add_distributed_row_number(
        blocking_leaves, ["year", "month"], ["-sold_kits", "-kits", "leaf"]
    )


def compare_material_costs(
    costed_lines: DataFrame, erp_history: DataFrame
) -> DataFrame:
    """Compare recomputed, ERP and legacy material costs per sold item and month, using the latest positive ERP cost."""
    monthly_sales = costed_lines.groupBy(*ITEM_MONTH).agg(
        *aliased_columns(
            qty=quantity("sum(qty)"),
            our_cost=round_money(total("cogs")),
            legacy_cost=_LEGACY_COST,
        )
    )
    # As-of join implemented as a forward fill. The default RANGE frame includes all rows of the current month.
    latest_cost_expr = "last(cost, true) OVER (PARTITION BY item ORDER BY year, month)"
    return (
        union_by_name(
            monthly_sales,
            erp_history.filter("cost > 0").selectExpr(*ITEM_MONTH, "cost"),
        )
        .selectExpr("*", *aliased_exprs(erp_unit_cost=latest_cost_expr))
        .filter("qty IS NOT NULL")
        .selectExpr(
            "year",
            "month",
            "item",
            "qty",
            "our_cost",
            "erp_unit_cost",
            *aliased_exprs(
                erp_cost=exact_value("qty * erp_unit_cost"),
                legacy_cost="legacy_cost",
                gap=round_money("our_cost - legacy_cost"),
            ),
        )
    )
