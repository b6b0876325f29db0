"""Compute each item's monthly weighted average cost, split into purchase cost and accessory charges.

Each month's cost depends on the previous month, and each opening balance on the previous year, so a window function
cannot express the calculation. All inputs for an item are aggregated into one row, with one entry per month
regardless of the number of movements, and the recurrence is a fold over that row. One shuffle covers all years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.costing.erp_history import ITEM_MONTH
from marginloom.costing.movements import MOVEMENT_AMOUNTS, MOVEMENT_QUANTITIES
from marginloom.functions.amounts import (
    FLOAT_EPSILON,
    exact_value,
    coalesce_zero,
    quantity,
)
from marginloom.functions.periods import PERIOD, Month
from marginloom.functions.sql import (
    array,
    literal,
    aliased_columns,
    aliased_exprs,
    is_in,
    struct,
)
from marginloom.operators.frames import union_by_name
from marginloom.sources.masters import stock_records_expr, sum_qty_expr

# The depot that also has bin-level stock counts.
MAIN_DEPOT = "ATRI"
# Key and value columns of a manual opening override. A null value falls back to the computed one.
OVERRIDE_KEY = ("item", "year")
OVERRIDE_VALUES = ("qty", "pure_cost", "charge_cost")


def extract_overrides(item_master: DataFrame, year: int) -> DataFrame:
    """Extract manual opening overrides and assign them to ``year``, since the item master stores no year for them."""
    return item_master.filter("opening_override IS NOT NULL").selectExpr(
        "item", f"{year} AS year", "opening_override.*"
    )


def extract_opening_records(item_master: DataFrame) -> DataFrame:
    """Extract the balances and bin counts that have a fiscal year and a non-zero opening quantity."""
    balances = item_master.selectExpr("item", "inline(balances)", "false AS counted")
    bins = item_master.selectExpr("item", "inline(bins)", "true AS counted")
    records = union_by_name(balances, bins).filter(
        "fiscal_year IS NOT NULL AND opening_qty <> 0"
    )
    return records.selectExpr(
        "item", "fiscal_year AS year", "counted", "depot", "opening_qty"
    )


def stock_ledger(
    item_master: DataFrame,
    movements: DataFrame,
    erp_history: DataFrame,
    overrides: DataFrame,
    years: Sequence[int],
    prior_history: DataFrame | None = None,
) -> DataFrame:
    """Build the stock ledger for the given years, as input to ``compute_opening_balances`` and ``cost_history``.

    Args:
        item_master: Items with their balances and bin counts.
        movements: Monthly movement totals.
        erp_history: The ERP's monthly costs.
        overrides: Manual opening values, each taking precedence in its own year only.
        years: Consecutive years, ascending.
        prior_history: A cost history covering the year before ``years[0]``, whose split between purchase cost
            and charges is carried forward. If provided, movements outside ``years`` are filtered out.

    Returns:
        One row per ``item`` and ``year``. ``stocks`` holds the quantity and the two unit costs at the opening
        and after each month; ``moves`` and ``erp_costs`` hold each month's input, or null.
    """
    items = _join_costing_inputs(
        item_master, movements, erp_history, overrides, years, prior_history
    )
    prior_closing_col = "carried"
    for year in years:
        january_period = Month(year, 1).period
        opening_balance = _opening_balance_expr(year, prior_closing_col)
        items = items.selectExpr(
            "*",
            f"transform(sequence({january_period}, {january_period + 11}), period -> moves_by_period[period]) AS moves_{year}",
            f"{opening_balance} AS seed_{year}",
        ).selectExpr(
            "*",
            f"{_roll_forward_expr(f'seed_{year}', f'moves_{year}')} AS stocks_{year}",
        )
        if year != years[-1]:
            prior_closing_col = f"end_of_{year}"
            items = items.selectExpr(
                "*",
                f"{_last_active_stock(f'stocks_{year}', f'moves_{year}')} AS {prior_closing_col}",
            )
    year_structs = array(
        struct(year=str(year), moves=f"moves_{year}", stocks=f"stocks_{year}")
        for year in years
    )
    return items.selectExpr("item", "erp_costs", f"inline({year_structs})")


def compute_opening_balances(ledger: DataFrame) -> DataFrame:
    """Return the opening quantity and unit costs per item and year."""
    return ledger.selectExpr("item", "year", "stocks[0] AS seed").selectExpr(
        "item", "year", "seed.*"
    )


def cost_history(ledger: DataFrame) -> DataFrame:
    """Return quantities, values and unit costs for each item and month with stock or movements."""

    def movement_expr(name: str) -> str:
        return (quantity if name in MOVEMENT_QUANTITIES else exact_value)(
            coalesce_zero(f"move.{name}")
        )

    def stock_value_expr(stock: str) -> str:
        return f"{stock}.qty * {stock}.pure_cost + {stock}.qty * {stock}.charge_cost"

    return (
        ledger.selectExpr("*", "explode(sequence(1, 12)) AS month")
        .selectExpr(
            "*",
            *aliased_exprs(
                opening="stocks[month - 1]",
                closing="stocks[month]",
                move="moves[month - 1]",
            ),
        )
        .filter(_is_active("opening", "move"))
        .selectExpr(
            *ITEM_MONTH,
            *aliased_exprs(
                opening_qty="opening.qty",
                opening_value=stock_value_expr("opening"),
                **{name: movement_expr(name) for name in MOVEMENT_AMOUNTS},
                closing_qty="closing.qty",
                closing_value=stock_value_expr("closing"),
                pure_cost="closing.pure_cost",
                charge_cost="closing.charge_cost",
                unit_cost="closing.pure_cost + closing.charge_cost",
                erp_cost=f"erp_costs[{PERIOD}]",
                opening_pure_value="opening.qty * opening.pure_cost",
            ),
        )
    )


def summarize_years(history: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return opening and closing balances, costed ``months`` and an ``overridden`` flag per item and year."""
    opening_aggs = {
        name: f"min_by({name}, month)" for name in ("opening_qty", "opening_value")
    }
    closing_aggs = {
        name: f"max_by({name}, month)"
        for name in ("closing_qty", "closing_value", "pure_cost", "charge_cost")
    }
    return (
        union_by_name(history, overrides.selectExpr(*OVERRIDE_KEY))
        .groupBy(*OVERRIDE_KEY)
        .agg(
            *aliased_columns(
                months="int(count(month))",
                overridden="any(month IS NULL)",
                **opening_aggs,
                **closing_aggs,
            )
        )
        .filter("months > 0")
    )


def find_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return item-months whose closing quantity or unit cost differs between two histories, with the value change.

    An item-month missing from one history has zero quantity and a null cost on that side.
    """

    def select_closing(history: DataFrame, suffix: str) -> DataFrame:
        aliases = {
            f"qty_{suffix}": "closing_qty",
            f"cost_{suffix}": "unit_cost",
            f"value_{suffix}": "closing_value",
        }
        return history.selectExpr(*ITEM_MONTH, *aliased_exprs(**aliases))

    return (
        select_closing(before, "before")
        .join(select_closing(after, "after"), list(ITEM_MONTH), "full")
        .filter(
            f"NOT qty_before <=> qty_after OR abs(cost_after - cost_before) > {FLOAT_EPSILON}"
        )
        .selectExpr(
            *ITEM_MONTH,
            *aliased_exprs(
                qty_before=quantity(coalesce_zero("qty_before")),
                qty_after=quantity(coalesce_zero("qty_after")),
            ),
            "cost_before",
            "cost_after",
            *aliased_exprs(
                value_change=f"{coalesce_zero('value_after')} - {coalesce_zero('value_before')}"
            ),
        )
    )


def _join_costing_inputs(
    item_master: DataFrame,
    movements: DataFrame,
    erp_history: DataFrame,
    overrides: DataFrame,
    years: Sequence[int],
    prior_history: DataFrame | None,
) -> DataFrame:
    """Combine all costing inputs into one row per item found in any source, excluding the freight item."""
    movement_struct = struct(
        *MOVEMENT_AMOUNTS,
        net_qty=quantity(
            "bought_qty - sold_qty + returned_qty + adjusted_qty + transfer_qty"
        ),
        any_qty=" OR ".join(f"{name} <> 0" for name in MOVEMENT_QUANTITIES),
    )
    if prior_history is not None:
        movements = movements.filter(is_in("year", years))
    inputs = [
        item_master.selectExpr(
            "item", *(f"{_opening_qty_expr(year)} AS qty_{year}" for year in years)
        ),
        movements.selectExpr(*ITEM_MONTH, *aliased_exprs(move=movement_struct)),
        erp_history.selectExpr(*ITEM_MONTH, "cost"),
        overrides.filter(is_in("year", years)).selectExpr(
            *OVERRIDE_KEY, *aliased_exprs(override=struct(*OVERRIDE_VALUES))
        ),
    ]
    carried_costs = "CAST(NULL AS STRUCT<pure_cost: DOUBLE, charge_cost: DOUBLE>)"
    if prior_history is not None:
        prior_year_history = prior_history.filter(f"year = {years[0] - 1}")
        latest_cost_aggs = {
            cost_col: f"max_by({cost_col}, month)"
            for cost_col in ("pure_cost", "charge_cost")
        }
        year_end_costs = prior_year_history.groupBy("item").agg(
            *aliased_columns(**latest_cost_aggs)
        )
        inputs.append(
            year_end_costs.selectExpr(
                "item", *aliased_exprs(earlier=struct(*latest_cost_aggs))
            )
        )
        carried_costs = "first(earlier, true)"

    def period_map_expr(column: str) -> str:
        condition = f"{column} IS NOT NULL AND {is_in('year', years)}"
        return f"map_from_entries(collect_list({struct(PERIOD, column)}) FILTER (WHERE {condition}))"

    return (
        union_by_name(*inputs)
        .filter(f"item <> {literal(codes.FREIGHT_ITEM)}")
        # The inputs are already monthly totals, so map-side partial aggregation would not reduce the shuffle.
        .repartition("item")
        .groupBy("item")
        .agg(
            *aliased_columns(
                moves_by_period=period_map_expr("move"),
                erp_costs=period_map_expr("cost"),
                carried=carried_costs,
                **{
                    f"override_{year}": f"first(override, true) FILTER (WHERE year = {year})"
                    for year in years
                },
                **{f"qty_{year}": f"max(qty_{year})" for year in years},
                **{
                    f"cost_{year}": f"max_by(cost, {PERIOD}) FILTER (WHERE cost > 0 AND year < {year})"
                    for year in years
                },
            )
        )
    )


def _opening_qty_expr(year: int) -> str:
    """Compute the opening quantity. A positive bin count replaces the main depot's balance."""
    bin_qty = sum_qty_expr(stock_records_expr("bins", year), "opening_qty")
    all_depots_qty = sum_qty_expr(stock_records_expr("balances", year), "opening_qty")
    other_depot_balances = stock_records_expr(
        "balances", year, where=f"NOT record.depot <=> {literal(MAIN_DEPOT)}"
    )
    return quantity(
        f"{bin_qty} + IF({bin_qty} > 0, {sum_qty_expr(other_depot_balances, 'opening_qty')}, {all_depots_qty})"
    )


def _opening_balance_expr(year: int, prior_closing_col: str) -> str:
    """Use the override, or else the ERP's last positive cost split in the ratio of our prior year-end costs."""
    override = f"override_{year}"
    erp_cost = f"double({coalesce_zero(f'cost_{year}')})"
    prior_cost = f"({prior_closing_col}.pure_cost + {prior_closing_col}.charge_cost)"
    pure_cost = f"IF({prior_cost} > 0, {erp_cost} * {prior_closing_col}.pure_cost / {prior_cost}, {erp_cost})"
    charge_cost = f"IF({prior_cost} > 0, {erp_cost} * {prior_closing_col}.charge_cost / {prior_cost}, 0D)"
    return struct(
        qty=quantity(f"coalesce({override}.qty, qty_{year}, 0)"),
        pure_cost=f"coalesce(double({override}.pure_cost), {pure_cost})",
        charge_cost=f"IF({override}.pure_cost IS NULL, {charge_cost}, double({coalesce_zero(f'{override}.charge_cost')}))",
    )


def _roll_forward_expr(opening_balance: str, movements: str) -> str:
    """Roll stock forward monthly: average the cost of opening stock and purchases, then apply the net movement."""
    previous_stock = "element_at(stocks, -1)"
    available_qty = f"({previous_stock}.qty + {coalesce_zero('move.bought_qty')})"

    def weighted_average_expr(cost_field: str, purchase_value_field: str) -> str:
        value = f"{previous_stock}.qty * {previous_stock}.{cost_field} + coalesce(double(move.{purchase_value_field}), 0D)"
        return f"IF({available_qty} = 0, 0D, ({value}) / {available_qty})"

    closing_stock = struct(
        qty=quantity(f"{previous_stock}.qty + {coalesce_zero('move.net_qty')}"),
        pure_cost=weighted_average_expr("pure_cost", "pure_value"),
        charge_cost=weighted_average_expr("charge_cost", "charge_value"),
    )
    return f"aggregate({movements}, array({opening_balance}), (stocks, move) -> array_append(stocks, {closing_stock}))"


def _is_active(opening: str, movement: str) -> str:
    """Check whether a month has stock or movements. An inactive month has no cost, and its charges are dropped."""
    return f"({opening}.qty <> 0 OR {movement}.any_qty)"


def _last_active_stock(stocks: str, movements: str) -> str:
    is_active = _is_active(f"{stocks}[month - 1]", f"{movements}[month - 1]")
    return f"get({stocks}, array_max(filter(sequence(1, 12), month -> {is_active})))"


def with_unit_cost(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``unit_cost`` by joining the cost history on item and month, defaulting to zero."""
    return df.join(
        history.selectExpr(*ITEM_MONTH, "unit_cost AS known_cost"),
        list(ITEM_MONTH),
        "left",
    ).selectExpr("* EXCEPT (known_cost)", "coalesce(known_cost, 0D) AS unit_cost")
