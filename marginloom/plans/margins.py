"""The monthly margin pipeline and its steps.

Each step overwrites the stored data for ``books.months``, or for all months if no month filter is set. The number of
Spark jobs does not depend on the number of months.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from marginloom.functions.amounts import sum_money_columns, total
from marginloom.functions.periods import (
    PERIOD,
    Month,
    build_calendar,
    collect_distinct_months,
)
from marginloom.functions.sql import literal_table, aliased_columns, is_in
from marginloom.margins.assembly import MARGIN_COLUMNS, with_margins
from marginloom.margins.pricing import COGS, from_long_rows
from marginloom.margins.registry import (
    Component,
    override_components,
    group_by_pricer,
    get_active_components,
)
from marginloom.operators.frames import union_by_name
from marginloom.operators.joins import with_line_block
from marginloom.operators.merge import upsert
from marginloom.plans.arrivals import (
    SourceChangeDetector,
    get_loaded_months,
    build_sales_change_detector,
)
from marginloom.plans.books import Books
from marginloom.plans.costs import with_fresh_costs
from marginloom.plans.layout import enable_bucketing_if_large, with_stored_buckets
from marginloom.plans.lineage import Lineage
from marginloom.plans.links import with_current_order_bridge
from marginloom.plans.stored import list_stored_months, with_stored_tables
from marginloom.session import run_in_parallel
from marginloom.storage import tables
from marginloom.storage.warehouse import PartitionScope, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MarginRunResult:
    """The control table after a run, and the exception raised by each failed component."""

    control: DataFrame
    failures: Mapping[str, Exception]

    def checked(self) -> DataFrame:
        """Return the control table, or raise ``RuntimeError`` if any component failed."""
        if self.failures:
            raise RuntimeError(
                f"components failed: {', '.join(self.failures)}"
            ) from next(iter(self.failures.values()))
        return self.control


def run_month(
    books: Books, warehouse: Warehouse, year: int, month: int
) -> MarginRunResult:
    """Call ``run_margins`` for a single month."""
    return run_margins(books.using(months=[Month(year, month)]), warehouse)


def run_margins(books: Books, warehouse: Warehouse) -> MarginRunResult:
    """Store the sales lines, active components, margins and a control row for each month in scope.

    A month without certified costs is processed with a warning. A failed component is reported and keeps its existing
    rows while the others continue. Every step overwrites its own output, so an interrupted run can be completed by
    rerunning it. Stored certified costs and the stored order bridge are reused after any stale data in them has been
    refreshed.
    """
    registry = sync_registry(warehouse, books.registry)
    enable_bucketing_if_large(books, warehouse)
    books = with_current_order_bridge(with_stored_tables(books, warehouse), warehouse)
    books = with_stored_buckets(with_fresh_costs(books, warehouse), warehouse).using(
        registry=registry
    )
    # Store the sales lines lazily on first access, so the write overlaps with computing the other component inputs.
    books.will_store(
        "sales_lines",
        partial(warehouse.replace, tables.SALES_LINES, scope=books.months),
    )
    failures: dict[str, Exception] = {}

    def record_failure(codes: Sequence[str], error: Exception) -> None:
        log.error(
            "component %s failed and keeps its earlier rows",
            ", ".join(codes),
            exc_info=error,
        )
        failures.update(dict.fromkeys(codes, error))

    change_detector = build_sales_change_detector(books, warehouse)
    change_detector.read_beside(
        partial(
            store_components,
            books,
            warehouse,
            get_active_components(books.registry),
            on_failure=record_failure,
        )
    )
    costed_months = (
        warehouse.read(tables.CERTIFIED_COSTS)
        if COGS in failures
        else get_costed_months(books, warehouse)
    )
    control = store_margins(books, warehouse, costed_months=costed_months)
    _record_load(books, warehouse, change_detector)
    for month in collect_distinct_months(control.filter("cost_warning")):
        if books.months is None or month in books.months:
            log.warning(
                "%d-%02d has no certified costs, so its margins lack the cost of goods sold",
                *month,
            )
    return MarginRunResult(control, failures)


def load_registry(
    warehouse: Warehouse, components: Sequence[Component]
) -> list[Component]:
    """Return the components with their stored active flags and methods applied."""
    rows = warehouse.read(tables.COMPONENT_REGISTRY).collect()
    methods = {row.code: row.method for row in rows if row.method}
    return override_components(
        components, {row.code: row.active for row in rows}, methods
    )


def sync_registry(
    warehouse: Warehouse,
    components: Sequence[Component],
    methods: Mapping[str, str] | None = None,
    **active_flags: bool,
) -> list[Component]:
    """Upsert the component definitions, preserving each stored active flag and method unless overridden."""
    unknown_codes = {*active_flags, *(methods or {})} - {
        component.code for component in components
    }
    if unknown_codes:
        raise ValueError(f"no such component: {', '.join(sorted(unknown_codes))}")
    registry = override_components(
        load_registry(warehouse, components), active_flags, methods
    )
    stored = warehouse.read(tables.COMPONENT_REGISTRY)
    rows = [
        [getattr(component, column) for column in stored.columns]
        for component in registry
    ]
    definitions = literal_table(warehouse.spark, stored.columns, rows)
    warehouse.replace(
        tables.COMPONENT_REGISTRY, upsert(stored, definitions, ["code"]).coalesce(1)
    )
    return registry


def store_sales_lines(books: Books, warehouse: Warehouse) -> DataFrame:
    """Overwrite the stored sales lines."""
    enable_bucketing_if_large(books, warehouse)
    books = with_stored_buckets(books, warehouse)
    change_detector = build_sales_change_detector(books, warehouse)
    with warehouse.transaction():
        lines = change_detector.read_beside(
            partial(
                warehouse.replace, tables.SALES_LINES, books.sales_lines, books.months
            )
        )
        _record_load(books, warehouse, change_detector)
    return lines


def store_components(
    books: Books,
    warehouse: Warehouse,
    codes: Collection[str],
    on_failure: Callable[[Sequence[str], Exception], None] | None = None,
) -> DataFrame:
    """Overwrite and return the stored rows of only the given components, whether or not they are active."""
    groups = group_by_pricer(books.registry, codes).values()
    if len(groups) > 1:
        books.will_share("sales_lines")
    # Supplies the full table schema, so other components' detail columns are filled with nulls.
    schema_df = warehouse.read(tables.COMPONENT_LINES, scope=[])
    stored_codes: list[str] = []

    def store_group(group_codes: Sequence[str]) -> None:
        try:
            rows = union_by_name(
                schema_df, with_line_block(books.component_rows(group_codes))
            )
            warehouse.replace(
                tables.COMPONENT_LINES, rows, _component_scope(books, group_codes)
            )
            stored_codes.extend(group_codes)
        except Exception as error:
            if on_failure is None:
                raise
            on_failure(group_codes, error)

    steps = [partial(store_group, group_codes) for group_codes in groups]
    lineage, *_ = run_in_parallel(
        books.spark,
        [partial(Lineage, books, warehouse, tables.COMPONENT_LINES), *steps],
    )
    months = books.months or list_stored_months(warehouse, tables.SALES_LINES)
    lineage.record((code, *month) for code in stored_codes for month in months)
    return warehouse.read(tables.COMPONENT_LINES, _component_scope(books, codes))


def assemble_margins(books: Books, warehouse: Warehouse) -> DataFrame:
    """Return the sales lines with margins computed from the stored rows of the active components."""
    codes = get_active_components(books.registry)
    long_rows = warehouse.read(tables.COMPONENT_LINES, _component_scope(books, codes))
    return with_margins(
        from_long_rows(books.sales_lines, long_rows, codes), books.registry
    )


def get_costed_months(books: Books, warehouse: Warehouse) -> DataFrame:
    """Return the ``year`` and ``month`` of the certified costs. Call after storing the cost of goods sold (COGS).

    A month with a COGS partition is known to have costs, so item and kit costs are recomputed only for other months.
    """
    stored_months = [
        Month(*map(int, month))
        for code, *month in warehouse.partitions(tables.COMPONENT_LINES)
        if code == COGS
    ]
    priced_months = [
        month
        for month in stored_months
        if books.months is None or month in books.months
    ]
    costed_months = books.certified_costs.selectExpr(*Month._fields)
    if not priced_months or COGS not in get_active_components(books.registry):
        return costed_months
    remaining_months = costed_months.filter(
        f"NOT {is_in(PERIOD, [month.period for month in priced_months])}"
    )
    return union_by_name(build_calendar(books.spark, priced_months), remaining_months)


def store_margins(
    books: Books, warehouse: Warehouse, costed_months: DataFrame
) -> DataFrame:
    """Assemble and store the margins from the stored components, and return the updated control table.

    ``costed_months`` has a row with the ``year`` and ``month`` of each month that has certified costs.
    """
    margins = assemble_margins(books, warehouse)
    with warehouse.transaction():
        control = _build_control_rows(
            books,
            warehouse.replace(tables.LINE_MARGINS, margins, books.months),
            costed_months,
        )
        if books.months is not None:
            control = upsert(
                warehouse.read(tables.MARGIN_CONTROL), control, Month._fields
            )
        return warehouse.replace(tables.MARGIN_CONTROL, control)


def _record_load(
    books: Books, warehouse: Warehouse, sources: SourceChangeDetector
) -> None:
    """Record the source documents of the loaded months. A full load also clears months that no longer have any."""
    sources.record(
        sources.months().union(get_loaded_months(warehouse))
        if books.months is None
        else books.months
    )


def _build_control_rows(
    books: Books, margins: DataFrame, costed_months: DataFrame
) -> DataFrame:
    """Compute control totals for each month that has lines or was explicitly requested."""
    run_rows = (
        union_by_name(margins, build_calendar(books.spark, books.months))
        if books.months
        else margins
    )
    aggregations = aliased_columns(
        line_count="count(line_no)",
        component_rows=total("component_count"),
        **sum_money_columns("revenue", *MARGIN_COLUMNS),
        cost_warning="count(has_costs) = 0",
        was_run="any(has_costs IS NULL)",
    )
    cost_flags = costed_months.selectExpr("year", "month", "true AS has_costs")
    return (
        union_by_name(run_rows, cost_flags)
        .groupBy("year", "month")
        .agg(*aggregations)
        .filter("was_run")
    )


def _component_scope(books: Books, codes: Collection[str]) -> PartitionScope:
    if books.months is None:
        return [(code,) for code in codes]
    return [(code, *month) for code in codes for month in books.months]
