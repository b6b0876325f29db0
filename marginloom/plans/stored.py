"""Substitute stored warehouse tables for datasets that would otherwise be computed from source."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from marginloom.functions.periods import Month
from marginloom.operators.frames import union_by_name
from marginloom.operators.staging import stage
from marginloom.plans.arrivals import build_kit_change_detector
from marginloom.plans.books import Books, CostedYears
from marginloom.plans.lineage import Lineage
from marginloom.sources import requests
from marginloom.storage import tables
from marginloom.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Input tables that are ingested or edited. Once stored, they are the source of truth for every job.
MAINTAINED_INPUTS = (
    tables.MOVEMENTS,
    tables.CARRIER_SHIPMENTS,
    tables.TARIFF,
    tables.FX_QUOTES,
    tables.COMMISSION_RULES,
    tables.OPENING_OVERRIDES,
    tables.ACCOUNT_MAP,
    tables.CERTIFICATIONS,
)


def with_stored_tables(
    books: Books, warehouse: Warehouse, *result_tables: Table
) -> Books:
    """Return books that read the maintained inputs, cost history and ``result_tables`` from the warehouse, if stored.

    Years with no stored cost history are still computed from source.
    """
    books = with_all_requests(books, warehouse)
    stored_tables = [
        table for table in (*MAINTAINED_INPUTS, *result_tables) if warehouse.has(table)
    ]
    if stored_tables:
        books = books.using(
            **{table.name: warehouse.read(table) for table in stored_tables}
        )
    costed_years = list_stored_years(warehouse, tables.COST_HISTORY)
    return (
        books.using(
            costed=CostedYears(costed_years, warehouse.read(tables.COST_HISTORY))
        )
        if costed_years
        else books
    )


def with_all_requests(books: Books, warehouse: Warehouse) -> Books:
    """Return books that combine logged and landed requests, so a rerun cannot overwrite a newer edit."""
    if "review_requests" in books.given or not warehouse.has(tables.REQUEST_LOG):
        return books
    return books.using(
        review_requests=requests.deduplicate_requests(request_history(books, warehouse))
    )


def request_history(books: Books, warehouse: Warehouse) -> DataFrame:
    """Return the union of logged and landed requests, including duplicates."""
    return union_by_name(
        warehouse.read(tables.REQUEST_LOG), requests.parse_requests(books.landed_files)
    )


def with_prepared_costs(books: Books, warehouse: Warehouse) -> Books:
    """Return books that read certified costs from the warehouse for prepared months and compute the rest.

    Stale months are treated as unprepared. Months outside the books' years have no costs until they are prepared.
    """
    if "certified_costs" in books.given:
        return books
    stale_months = find_stale_cost_months(books, warehouse)
    prepared_months = set(list_stored_months(warehouse, tables.CERTIFIED_COSTS)) - set(
        stale_months
    )
    pending_months = [
        month
        for month in books.cost_months
        if month not in prepared_months and books.has_costs_of(month.year)
    ]
    if len(pending_months) == len(books.cost_months):
        return books.using() if stale_months else books
    costs_df = warehouse.read(
        tables.CERTIFIED_COSTS,
        [month for month in books.cost_months if month in prepared_months],
    )
    return books.using(
        certified_costs=(
            union_by_name(costs_df, books.using(months=pending_months).certified_costs)
            if pending_months
            else costs_df
        )
    )


def find_stale_cost_months(books: Books, warehouse: Warehouse) -> list[Month]:
    """Return the books' prepared months whose costs or kits have since changed, logging a warning for each."""
    prepared_months = [
        month
        for month in list_stored_months(warehouse, tables.CERTIFIED_COSTS)
        if month in books.cost_months
    ]
    if not prepared_months:
        return []
    books = books.using()
    lineage = Lineage(books, warehouse, tables.CERTIFIED_COSTS)
    kit_detector = build_kit_change_detector(books, warehouse)
    changes_by_month = {
        month: [*lineage.changes(month), *map(str, kit_detector.changes(month))]
        for month in prepared_months
    }
    stale_months = {
        month: changes for month, changes in changes_by_month.items() if changes
    }
    for month, changes in stale_months.items():
        log.warning(
            "%d-%02d is certified again: it was prepared before a change of %s",
            *month,
            ", ".join(changes),
        )
    return list(stale_months)


def overwrite_changed_partitions(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataFrame:
    """Replace the table's contents with ``df`` and return the result. Unchanged partitions keep their version."""
    stored_df = warehouse.read(table)
    if not warehouse.has(table):
        return warehouse.replace(table, df)
    df = stage(
        union_by_name(stored_df.limit(0), df).selectExpr(*stored_df.columns), table.name
    )
    changed_partitions = (
        union_by_name(df.exceptAll(stored_df), stored_df.exceptAll(df))
        .select(*table.partition_by)
        .distinct()
        .collect()
    )
    if changed_partitions:
        warehouse.replace(table, df, changed_partitions if table.partition_by else None)
    return warehouse.read(table)


def list_stored_years(warehouse: Warehouse, table: Table) -> list[int]:
    """List the years with data in a table partitioned by year."""
    return sorted(int(year) for (year,) in warehouse.partitions(table))


def list_stored_months(warehouse: Warehouse, table: Table) -> list[Month]:
    """List the months with data in a table partitioned by month."""
    return sorted(
        Month(int(year), int(month)) for year, month in warehouse.partitions(table)
    )


def get_last_loaded_month(warehouse: Warehouse, year: int) -> int:
    """Return the last month of ``year`` with stored sales lines, defaulting to December."""
    loaded_months = list_stored_months(warehouse, tables.SALES_LINES)
    return max(
        (month.month for month in loaded_months if month.year == year), default=12
    )
