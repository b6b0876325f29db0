"""Detect stored partitions whose inputs have changed and refresh them incrementally."""

from __future__ import annotations

import logging
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame

from marginloom.costing import rollforward
from marginloom.functions.periods import Month
from marginloom.functions.sql import is_in
from marginloom.margins.changes import document_changes
from marginloom.margins.registry import get_active_components
from marginloom.plans import costs, links, margins, reruns
from marginloom.plans.arrivals import (
    SourceChangeDetector,
    get_loaded_months,
    build_cost_change_detector,
    build_kit_change_detector,
    build_sales_change_detector,
)
from marginloom.plans.books import Books
from marginloom.plans.lineage import Lineage, Partition
from marginloom.plans.stored import (
    list_stored_months,
    list_stored_years,
    with_stored_tables,
)
from marginloom.sales.drift import attribute_drift
from marginloom.storage import tables
from marginloom.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Tables whose inputs are tracked, in dependency order (upstream first).
TRACKED_TABLES = (
    tables.COST_HISTORY,
    tables.CERTIFIED_COSTS,
    tables.SHIPMENT_LINKS,
    tables.ORDER_BRIDGE,
    tables.SALES_LINES,
    tables.COMPONENT_LINES,
)


class Stale(NamedTuple):
    """A stored partition and the inputs that have changed since it was written."""

    table: str
    partition: Partition
    changes: list[str]


def find_stale_partitions(books: Books, warehouse: Warehouse) -> list[Stale]:
    """Return the currently stale partitions. Downstream partitions become stale once these are refreshed."""
    return [
        stale
        for table in TRACKED_TABLES
        for stale in _find_stale_in_table(books, warehouse, table)
    ]


def pending_sales(books: Books, warehouse: Warehouse, from_year: int = 0) -> DataFrame:
    """Preview the ``document_changes`` from reloading the stale months, without storing anything."""
    months = [
        stale.partition
        for stale in _find_stale_in_table(
            books, warehouse, tables.SALES_LINES, from_year
        )
    ]
    stored_df = warehouse.read(tables.SALES_LINES, months)
    return document_changes(
        stored_df, books.using(months=months).sales_lines if months else stored_df
    )


def pending_masters(
    books: Books, warehouse: Warehouse, from_year: int = 0
) -> DataFrame:
    """Return the ``attribute_drift`` between the loaded months and the current customer and item master data."""
    stored_df = warehouse.read(
        tables.SALES_LINES,
        _list_partitions(books, warehouse, tables.SALES_LINES, from_year),
    )
    books = books.using()
    return attribute_drift(stored_df, books.customers, books.item_master)


def pending_costs(books: Books, warehouse: Warehouse, from_year: int = 0) -> DataFrame:
    """Preview the restatements from recomputing costs from the first stale year onward, without storing anything."""
    stale_partitions = _find_stale_in_table(
        books, warehouse, tables.COST_HISTORY, from_year
    )
    years = [
        year
        for year in list_stored_years(warehouse, tables.COST_HISTORY)
        if stale_partitions and (year,) >= stale_partitions[0].partition
    ]
    recomputed_df = stored_df = warehouse.read(
        tables.COST_HISTORY, [(year,) for year in years]
    )
    if years:
        ledger = costs.build_incremental_ledger(
            with_stored_tables(books, warehouse), warehouse, years[0], years[-1]
        )
        recomputed_df = rollforward.cost_history(ledger).filter(is_in("year", years))
    return rollforward.find_restatements(stored_df, recomputed_df)


def refresh_stale_partitions(
    books: Books, warehouse: Warehouse, from_year: int = 0
) -> list[Stale]:
    """Atomically recompute stale partitions and their downstream dependents, and return those refreshed.

    Years before ``from_year`` are closed and left unchanged. A month or year with new source files but identical
    values is marked as checked, so its sources are not reread until the files change again.
    """
    books, refreshed = books.using(), []
    costing = costs.CostingContext(books, warehouse)
    detectors = {
        table: _get_source_watch(books, warehouse, table, from_year)
        for table in TRACKED_TABLES
        if table != tables.COST_HISTORY
    }
    detectors[tables.COST_HISTORY] = costing.sources

    def plan_refresh(
        table: Table, target_partition: Partition | None = None
    ) -> list[Partition]:
        partitions = [
            partition
            for partition in _list_partitions(books, warehouse, table, from_year)
            if target_partition in (None, partition)
        ]
        stale_partitions = _filter_stale_partitions(
            books, warehouse, table, partitions, detectors[table]
        )
        refreshed.extend(stale_partitions)
        stale_keys = [stale.partition for stale in stale_partitions]
        if detectors[table]:
            detectors[table].record(
                partition for partition in partitions if partition not in stale_keys
            )
        return stale_keys

    with warehouse.transaction():
        for (year,) in _list_partitions(
            books, warehouse, tables.COST_HISTORY, from_year
        ):
            costing.will_check([year])
            if plan_refresh(tables.COST_HISTORY, target_partition=(year,)):
                costing.store(year)
        if months := plan_refresh(tables.CERTIFIED_COSTS):
            costs.prepare_costs(books, warehouse, months)
        for (year,) in plan_refresh(tables.SHIPMENT_LINKS):
            reruns.relink_year(books, warehouse, year)
        if plan_refresh(tables.ORDER_BRIDGE):
            links.refresh_order_bridge(books, warehouse)
        if months := plan_refresh(tables.SALES_LINES):
            reruns.reload_months(books, warehouse, months)
        if component_partitions := plan_refresh(tables.COMPONENT_LINES):
            reruns.recompute_component_groups(
                books, warehouse, _group_by_stale_months(component_partitions)
            )
    log.info("%d stored partitions were redone", len(refreshed))
    return refreshed


def _find_stale_in_table(
    books: Books, warehouse: Warehouse, table: Table, from_year: int = 0
) -> list[Stale]:
    partitions = _list_partitions(books, warehouse, table, from_year)
    return _filter_stale_partitions(
        books,
        warehouse,
        table,
        partitions,
        _get_source_watch(books, warehouse, table, from_year),
    )


def _list_partitions(
    books: Books, warehouse: Warehouse, table: Table, from_year: int
) -> list[Partition]:
    if table == tables.ORDER_BRIDGE:
        return [()] if warehouse.has(table) else []
    if table in (tables.CERTIFIED_COSTS, tables.SALES_LINES):
        months = (
            get_loaded_months(warehouse)
            if table == tables.SALES_LINES
            else list_stored_months(warehouse, table)
        )
        return [month for month in months if month.year >= from_year]
    if table == tables.COMPONENT_LINES:
        months = [
            month
            for month in list_stored_months(warehouse, tables.SALES_LINES)
            if month.year >= from_year
        ]
        codes = get_active_components(margins.load_registry(warehouse, books.registry))
        return [(code, *month) for code in codes for month in months]
    years = (
        links.get_linked_years(warehouse)
        if table == tables.SHIPMENT_LINKS
        else list_stored_years(warehouse, table)
    )
    return [(year,) for year in years if year >= from_year]


def _get_source_watch(
    books: Books, warehouse: Warehouse, table: Table, from_year: int
) -> SourceChangeDetector | None:
    """Return the table's source change detector, or ``None`` if it does not track source checksums."""
    if table == tables.COST_HISTORY:
        return build_cost_change_detector(books.using(), warehouse)
    if table == tables.CERTIFIED_COSTS:
        return build_kit_change_detector(books.using(), warehouse)
    if table == tables.SALES_LINES:
        return build_sales_change_detector(
            books.using(months=_list_partitions(books, warehouse, table, from_year)),
            warehouse,
        )
    return None


def _filter_stale_partitions(
    books: Books,
    warehouse: Warehouse,
    table: Table,
    partitions: list[Partition],
    source_detector: SourceChangeDetector | None,
) -> list[Stale]:
    if not partitions:
        return []
    books = (
        books.using(months=partitions)
        if table == tables.CERTIFIED_COSTS
        else books.using()
    )
    # Sales lines are loaded directly from the ERP and have no upstream warehouse table.
    lineage = None if table == tables.SALES_LINES else Lineage(books, warehouse, table)
    detectors = [detector for detector in (lineage, source_detector) if detector]
    changes_by_partition = {
        partition: [
            str(change)
            for detector in detectors
            for change in detector.changes(partition)
        ]
        for partition in partitions
    }
    return [
        Stale(table.name, partition, list(dict.fromkeys(changes)))
        for partition, changes in changes_by_partition.items()
        if changes
    ]


def _group_by_stale_months(
    component_partitions: list[Partition],
) -> dict[tuple[Month, ...], list[str]]:
    """Group component codes by their stale months, so each group can be recomputed in a single run."""
    months_by_code = defaultdict(list)
    codes_by_months = defaultdict(list)
    for code, year, month in component_partitions:
        months_by_code[code].append(Month(year, month))
    for code, months in months_by_code.items():
        codes_by_months[tuple(months)].append(code)
    return codes_by_months
