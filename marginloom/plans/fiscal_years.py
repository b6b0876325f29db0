"""Opening balance overrides by item and year, and sequential costing of fiscal years."""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame

from marginloom.costing.rollforward import (
    OVERRIDE_KEY,
    OVERRIDE_VALUES,
    summarize_years,
)
from marginloom.functions.sql import literal_table, literal, aliased_exprs
from marginloom.operators.frames import union_by_name
from marginloom.operators.merge import upsert
from marginloom.operators.staging import stage
from marginloom.plans.books import Books
from marginloom.plans.costs import store_cost_history
from marginloom.plans.stored import overwrite_changed_partitions, with_stored_tables
from marginloom.review.overrides import SOURCE_MANUAL, SOURCE_ITEM_MASTER
from marginloom.storage import tables
from marginloom.storage.warehouse import Warehouse


def get_effective_overrides(books: Books, warehouse: Warehouse) -> DataFrame:
    """Return the stored overrides for all years. Before the first edit, use the item master overrides in ``books``."""
    if warehouse.has(tables.OPENING_OVERRIDES):
        return warehouse.read(tables.OPENING_OVERRIDES)
    return books.opening_overrides.selectExpr(
        *OVERRIDE_KEY,
        *OVERRIDE_VALUES,
        *aliased_exprs(source=literal(SOURCE_ITEM_MASTER)),
    )


def upsert_overrides(
    books: Books, warehouse: Warehouse, changes: DataFrame
) -> DataFrame:
    """Upsert overrides and return the full stored table. Only changed year partitions are rewritten.

    ``changes`` has one row per ``item`` and ``year``, with any of ``qty``, ``pure_cost`` and ``charge_cost``. A row
    in which all three are null deletes the override.
    """
    changes = stage(
        union_by_name(warehouse.read(tables.OPENING_OVERRIDES, scope=[]), changes),
        "override-changes",
    )
    if (
        invalid := changes.groupBy(*OVERRIDE_KEY)
        .count()
        .filter("count > 1 OR item IS NULL OR year IS NULL")
        .first()
    ):
        raise ValueError(
            f"an override needs an item and a year of its own, unlike {invalid.item} in {invalid.year}"
        )
    is_delete = f"coalesce({', '.join(OVERRIDE_VALUES)}) IS NULL"
    merged = upsert(
        get_effective_overrides(books, warehouse),
        changes.fillna({"source": SOURCE_MANUAL}),
        OVERRIDE_KEY,
        is_delete,
    )
    return overwrite_changed_partitions(warehouse, tables.OPENING_OVERRIDES, merged)


def set_override(
    books: Books,
    warehouse: Warehouse,
    item: str,
    year: int,
    qty: Decimal | None = None,
    pure_cost: Decimal | None = None,
    charge_cost: Decimal | None = None,
) -> DataFrame:
    """Run ``upsert_overrides`` for a single item and year."""
    change = (item, year, qty, pure_cost, charge_cost)
    return upsert_overrides(
        books,
        warehouse,
        literal_table(books.spark, [*OVERRIDE_KEY, *OVERRIDE_VALUES], [change]),
    )


def cost_years_sequentially(
    books: Books,
    warehouse: Warehouse,
    years: Collection[int],
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Atomically upsert any overrides and cost the years in ascending order, then return their ``summary``.

    Each year rolls forward from the stored previous year. No other years are written.
    """
    with warehouse.transaction():
        if overrides is not None:
            upsert_overrides(books, warehouse, overrides)
        movements, erp_history = with_stored_tables(books, warehouse).share(
            "movements", "erp_history"
        )
        for year in sorted(years):
            store_cost_history(
                books.using(movements=movements, erp_history=erp_history),
                warehouse,
                year,
            )
    return summary(books, warehouse, years)


def summary(books: Books, warehouse: Warehouse, years: Collection[int]) -> DataFrame:
    """Return each item's opening and closing balances for the given years from the stored cost history."""
    history = warehouse.read(tables.COST_HISTORY, [(year,) for year in years])
    return summarize_years(history, get_effective_overrides(books, warehouse))
