"""Value stock on hand by selecting one effective cost per item and applying it to the ERP's stock report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.costing.certification import INCOMPLETE_KIT, KIT_COST
from marginloom.functions.amounts import (
    snap_to_zero,
    exact_value,
    coalesce_zero,
    quantity,
    total,
)
from marginloom.functions.periods import PERIOD, Month
from marginloom.functions.sql import (
    array,
    case_when,
    literal,
    aliased_columns,
    aliased_exprs,
    struct,
)
from marginloom.functions.text import trim_to_null
from marginloom.operators.frames import union_by_name
from marginloom.operators.joins import lookup_join
from marginloom.sources.masters import max_last_cost_expr

# item_master.valuation_type of items valued at their yearly average rather than month by month.
YEARLY_AVERAGE = 11272194

# Source codes for valuation costs.
RECOMPUTED_MONTHLY_COST = "RICALCOLO_APR"
ERP_MONTHLY_COST = "RISALITA_WAP"
RECOMPUTED_YEARLY_AVERAGE = "MEDIO_NOSTRO"
LAST_PURCHASE_COST = "MEDIO_LASTCOST"
REPORT_PRICE = "MEDIO_REPORT"
NO_COST = "MANCANTE"


def effective_costs(
    history: DataFrame, erp_history: DataFrame, item_master: DataFrame, cutoff: Month
) -> DataFrame:
    """Select each item's unit cost: the first positive of four candidates, prioritized by its valuation method."""
    recomputed_costs = history.filter(
        f"year = {cutoff.year} AND month <= {cutoff.month}"
    ).selectExpr(
        "item",
        *aliased_exprs(
            own_month="IF(unit_cost > 0, month, NULL)",
            pure_cost="pure_cost",
            charge_cost="charge_cost",
            pooled_value="IF(month = 1, opening_pure_value, 0D) + pure_value",
            pooled_qty="IF(month = 1, opening_qty, 0) + bought_qty",
        ),
    )
    erp_costs = erp_history.filter("cost > 0").selectExpr(
        "item", f"{PERIOD} AS erp_period", "cost AS erp_cost"
    )
    master_costs = item_master.selectExpr(
        "item",
        "valuation_type",
        *aliased_exprs(last_cost=max_last_cost_expr(cutoff.year - 1, cutoff.year)),
    )

    def candidate_expr(source: str, pure_cost: str, charge_cost: str = "0D") -> str:
        cost = f"double({pure_cost}) + {charge_cost}"
        cost_struct = struct(
            source=literal(source),
            cost=cost,
            pure_cost=f"double({pure_cost})",
            charge_cost=charge_cost,
        )
        return f"IF({cost} > 0, {cost_struct}, NULL)"

    monthly = f"{candidate_expr(RECOMPUTED_MONTHLY_COST, 'pure_cost', 'charge_cost')}, {candidate_expr(ERP_MONTHLY_COST, 'erp_cost')}"
    yearly = f"{candidate_expr(RECOMPUTED_YEARLY_AVERAGE, 'average_cost')}, {candidate_expr(LAST_PURCHASE_COST, 'last_cost')}"
    selected_cost = f"IF(valuation_type = {YEARLY_AVERAGE}, coalesce({yearly}, {monthly}), coalesce({monthly}, {yearly}))"
    return (
        union_by_name(recomputed_costs, erp_costs, master_costs)
        .groupBy("item")
        .agg(
            *aliased_columns(
                pure_cost="max_by(pure_cost, own_month)",
                charge_cost="max_by(charge_cost, own_month)",
                erp_cost="max_by(erp_cost, erp_period)",
                average_cost="sum(pooled_value) / nullif(sum(pooled_qty), 0)",
                last_cost="max(last_cost)",
                valuation_type="max(valuation_type)",
            )
        )
        .selectExpr("item", *aliased_exprs(chosen=selected_cost))
        .filter("chosen IS NOT NULL")
        .selectExpr("item", "chosen.*")
    )


def repurchase_prices(item_master: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute each item's current price from its preferred supplier, net of both discounts, in euros.

    The price is null when its currency has no valid exchange rate.
    """
    discount_factor = " * ".join(
        f"(1 - double({coalesce_zero(f'offer.discount{level}')}) / 100)"
        for level in (1, 2)
    )
    return (
        item_master.selectExpr(
            "item",
            *aliased_exprs(supplier=trim_to_null("supplier")),
            "explode(price_lists) AS offer",
        )
        .filter("offer.price > 0 AND trim(offer.supplier) = supplier")
        .selectExpr(
            "item",
            "supplier",
            *aliased_exprs(
                currency=f"coalesce({trim_to_null('offer.currency')}, 'EUR')",
                net=f"offer.price * {discount_factor}",
            ),
        )
        .join(
            fx_rates.filter("is_current AND rate > 0").selectExpr("currency", "rate"),
            "currency",
            "left",
        )
        .groupBy("item", "supplier")
        .agg(*aliased_columns(price_eur="max(IF(currency = 'EUR', net, net / rate))"))
    )


def value_stock_report(
    report: DataFrame, costs: DataFrame, kit_leaves: DataFrame
) -> DataFrame:
    """Revalue the stock report at our effective costs, costing each kit as the sum of its leaf components.

    Items without a cost fall back to the report's price. A price below half or above twice our cost is flagged as
    ``suspicious``.
    """
    is_complete = "count(cost) = count(*)"
    kit_costs = (
        kit_leaves.join(costs.withColumnRenamed("item", "leaf"), "leaf", "left")
        .groupBy("kit")
        .agg(
            *aliased_columns(
                source=case_when({KIT_COST: is_complete}, INCOMPLETE_KIT),
                cost=total("qty * cost"),
                charge_cost=total("qty * charge_cost"),
            )
        )
        .withColumnRenamed("kit", "item")
    )
    stock_costs = costs.join(
        kit_leaves.selectExpr("kit AS item"), "item", "left_anti"
    ).drop("pure_cost")
    decimal_cost = exact_value("cost")
    is_outlier = f"{decimal_cost} > 0 AND price > 0 AND (price * 2 < {decimal_cost} OR price > {decimal_cost} * 2)"
    unit_cost = "coalesce(cost, double(price))"
    return lookup_join(
        report, union_by_name(kit_costs, stock_costs), ["item"]
    ).selectExpr(
        "file_id",
        "line_no",
        "item",
        "valuation",
        "qty",
        "price",
        "report_value",
        *aliased_exprs(
            source=f"coalesce(source, {case_when({REPORT_PRICE: 'price <> 0'}, NO_COST)})",
            unit_cost=unit_cost,
            charge_cost="coalesce(charge_cost, 0D)",
            our_value=f"qty * {unit_cost}",
            delta=snap_to_zero(f"qty * {unit_cost} - report_value"),
            suspicious=f"coalesce({is_outlier}, false)",
        ),
    )


def summarize_valuation(valued_stock: DataFrame) -> DataFrame:
    """Aggregate the valued stock report by cost source, by valuation method and overall."""
    member_exprs = {"source": "source", "valuation": "valuation", "total": "''"}
    sections = array(
        struct(section=literal(section), member=member)
        for section, member in member_exprs.items()
    )
    return (
        valued_stock.selectExpr("*", f"inline({sections})")
        .groupBy("section", "member")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                suspicious_rows="count_if(suspicious)",
                report_value=quantity("sum(report_value)"),
                our_value="sum(our_value)",
                delta=snap_to_zero("sum(our_value - report_value)"),
            )
        )
    )
