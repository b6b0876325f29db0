"""Reset the ERP's year-end stock, which can drift and go negative, to the actual quantity on hand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom.costing.erp_history import ITEM_MONTH
from marginloom.costing.movements import IS_PURCHASE, explode_item_lines
from marginloom.costing.opening import QTY_TOLERANCE
from marginloom.functions.amounts import (
    round_money,
    coalesce_zero,
    quantity,
    rounded_ratio,
    total,
)
from marginloom.functions.periods import PERIOD, Month, date_in_months, months_in_years
from marginloom.functions.sql import (
    array,
    case_when,
    literal,
    aliased_columns,
    aliased_exprs,
)
from marginloom.operators.frames import union_by_name
from marginloom.operators.merge import upsert
from marginloom.sources.masters import (
    max_last_cost_expr,
    stock_records_expr,
    sum_qty_expr,
)

# Item filter for each correction scope.
SCOPES = {
    "ALL": "has_balance",
    "NEGATIVE": "latest_qty < 0 AND new_qty >= 0",
}
# Maximum relative deviation of the ERP's cost from the year's purchase cost. Above it, the purchase cost is used.
MAX_COST_GAP = 0.2


def preview_corrections(
    item_master: DataFrame, erp_history: DataFrame, stock_entries: DataFrame, year: int
) -> DataFrame:
    """Return the cost to apply and the value change for items whose actual year-end stock differs from the ERP's."""
    next_year_balances = stock_records_expr("balances", year + 1)
    purchases = explode_item_lines(
        stock_entries.filter(
            f"{IS_PURCHASE} AND {date_in_months('posting_date', months_in_years([year]))}"
        )
    )
    inputs = union_by_name(
        item_master.selectExpr(
            "item",
            *aliased_exprs(
                real_qty=sum_qty_expr(next_year_balances, "opening_qty"),
                last_cost=max_last_cost_expr(year + 1),
            ),
        ),
        erp_history.filter(f"year <= {year}").selectExpr(
            "item", f"{PERIOD} AS period", "closing_qty", "closing_value", "cost"
        ),
        purchases.selectExpr("item", "qty AS bought_qty", "amount AS paid"),
    )
    has_purchase_cost = "coalesce(sign(paid) * sign(bought_qty) > 0, false)"
    # Compare total amounts instead of unit costs to avoid rounding a quotient.
    is_outlier = f"{has_purchase_cost} AND abs(base_cost * bought_qty - paid) > {MAX_COST_GAP} * abs(paid)"
    cost_sources = {
        "ERP": (f"base_cost > 0 AND NOT ({is_outlier})", "base_cost"),
        "MOVEMENTS": (has_purchase_cost, rounded_ratio("paid", "bought_qty", scale=4)),
        "LAST_COST": ("last_cost > 0", "last_cost"),
    }
    source = case_when(
        {name: condition for name, (condition, _) in cost_sources.items()}, "MISSING"
    )
    cost = (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN {value}"
            for condition, value in cost_sources.values()
        )
        + " END"
    )
    return (
        inputs.groupBy("item")
        .agg(
            *aliased_columns(
                qty="max(real_qty)",
                last_cost="max(last_cost)",
                base_qty="max_by(closing_qty, period)",
                base_value="max_by(closing_value, period)",
                base_cost="max_by(cost, period)",
                bought_qty=quantity("sum(bought_qty)"),
                paid=round_money("sum(paid)"),
            )
        )
        .filter(
            f"abs(qty) > {QTY_TOLERANCE} AND abs(qty - {coalesce_zero('base_qty')}) > {QTY_TOLERANCE}"
        )
        .selectExpr("*", *aliased_exprs(source=source, cost=cost))
        .selectExpr(
            "item",
            "qty",
            "source",
            "cost",
            *aliased_exprs(
                delta_qty=quantity(f"qty - {coalesce_zero('base_qty')}"),
                delta_value=round_money(f"qty * cost - {coalesce_zero('base_value')}"),
            ),
        )
    )


def build_correction_changes(
    item_master: DataFrame, erp_history: DataFrame, year: int, scopes: Sequence[str]
) -> DataFrame:
    """Build the December rows to upsert for each of the given ``SCOPES``. Unit costs are never changed."""
    unknown_scopes = set(scopes) - set(SCOPES)
    if unknown_scopes:
        raise ValueError(
            f"unknown scope {sorted(unknown_scopes)}; choose from {list(SCOPES)}"
        )
    december_period = Month(year, 12).period
    balances = stock_records_expr("balances", year)
    inputs = union_by_name(
        item_master.selectExpr(
            "item",
            *aliased_exprs(
                book_qty=sum_qty_expr(balances, "book_qty"),
                has_balance=f"array_size({balances}) > 0",
            ),
        ),
        erp_history.selectExpr(
            "*",
            *aliased_exprs(
                period=PERIOD, base_period=f"IF(year <= {year}, {PERIOD}, NULL)"
            ),
        ),
    )
    matching_scopes = array(case_when({scope: SCOPES[scope]}) for scope in scopes)
    return (
        inputs.groupBy("item")
        .agg(
            *aliased_columns(
                new_qty=quantity(coalesce_zero("max(book_qty)")),
                has_balance="any(has_balance)",
                latest_qty="max_by(closing_qty, period)",
                has_december=f"max(base_period) = {december_period}",
                opening_qty="max_by(opening_qty, base_period)",
                old_qty="max_by(closing_qty, base_period)",
                cost="max_by(cost, base_period)",
            )
        )
        .filter("has_december OR cost IS NOT NULL")
        .selectExpr(
            f"explode({matching_scopes}) AS scope",
            "item",
            *aliased_exprs(action=case_when({"UPDATE": "has_december"}, "INSERT")),
            "old_qty",
            "new_qty",
            "cost",
            *aliased_exprs(
                new_value=round_money("new_qty * cost"),
                opening_qty="IF(has_december, opening_qty, new_qty)",
            ),
        )
        .filter("scope IS NOT NULL")
    )


def apply_correction_changes(
    erp_history: DataFrame, changes: DataFrame, year: int
) -> DataFrame:
    """Upsert the changes for a single scope into the ERP's cost history."""
    december_rows = changes.selectExpr(
        "item",
        "opening_qty",
        "cost",
        *aliased_exprs(
            year=literal(year),
            month="12",
            closing_qty="new_qty",
            closing_value="new_value",
        ),
    )
    return upsert(erp_history, december_rows, ITEM_MONTH)


def build_undo_report(
    changes: DataFrame, corrected: DataFrame, restored: DataFrame, year: int
) -> DataFrame:
    """Report each corrected item's December balance before and after the undo, with its count of later months."""

    def select_december(history: DataFrame, prefix: str) -> DataFrame:
        aliases = {f"{prefix}_qty": "closing_qty", f"{prefix}_value": "closing_value"}
        return history.filter(f"year = {year} AND month = 12").selectExpr(
            "item", *aliased_exprs(**aliases)
        )

    december_states = union_by_name(
        changes.selectExpr(
            "item", "IF(action = 'UPDATE', 'RESTORED', 'REMOVED') AS action"
        ),
        select_december(corrected, "corrected"),
        select_december(restored, "restored"),
    )
    return (
        union_by_name(
            december_states,
            restored.filter(f"year > {year}").selectExpr("item", "month"),
        )
        .groupBy("item")
        .agg(
            *aliased_columns(
                **{column: f"max({column})" for column in december_states.columns[1:]},
                later_rows="count(month)",
            )
        )
        .filter("action IS NOT NULL")
    )


def summarize_history_stages(stages: Sequence[DataFrame]) -> DataFrame:
    """Summarize negative stock and changes from the first snapshot, per history snapshot and year.

    Snapshots are numbered from 0 in ``stage``. Each window partition holds one item-month across all snapshots.
    """
    baseline_qty = "max(IF(stage = 0, struct(closing_qty), NULL)) OVER (PARTITION BY item, year, month)"
    count_conditions = {
        "history_rows": "true",
        "negative_rows": "closing_qty < 0",
        "changed_rows": "is_changed",
    }
    december_totals = {
        f"december_{name}": total(f"closing_{name}", "month = 12")
        for name in ("qty", "value")
    }
    return (
        union_by_name(
            *(
                history.selectExpr(f"{stage} AS stage", "*")
                for stage, history in enumerate(stages)
            )
        )
        .repartition("item")
        .selectExpr("*", f"NOT struct(closing_qty) <=> {baseline_qty} AS is_changed")
        .groupBy("stage", "year", "item")
        .agg(
            *aliased_columns(
                **{
                    name: f"count_if({condition})"
                    for name, condition in count_conditions.items()
                },
                **december_totals,
            )
        )
        .groupBy("stage", "year")
        .agg(
            *aliased_columns(
                history_rows="sum(history_rows)",
                negative_rows="sum(negative_rows)",
                negative_items="count_if(negative_rows > 0)",
                changed_rows="sum(changed_rows)",
                december_qty=quantity("sum(december_qty)"),
                december_value=round_money("sum(december_value)"),
            )
        )
    )
