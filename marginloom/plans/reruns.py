"""Incremental reprocessing: propagate a change through the stored tables, recomputing only what depends on it."""

from __future__ import annotations

import datetime
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from marginloom.functions.periods import (
    PERIOD,
    Month,
    collect_distinct_months,
    year_and_month,
)
from marginloom.functions.sql import literal, is_in
from marginloom.margins import pricing
from marginloom.margins.registry import get_active_components
from marginloom.operators.frames import union_by_name
from marginloom.plans import costs, links, loads, margins, reports, reviews
from marginloom.plans.books import Books
from marginloom.plans.layout import with_stored_buckets
from marginloom.plans.stored import list_stored_months, with_stored_tables
from marginloom.session import run_in_parallel
from marginloom.sources.carrier_files import CarrierFiles
from marginloom.sources.landed import read_files
from marginloom.storage import tables
from marginloom.storage.warehouse import Warehouse

# A month's initial load runs at 00:00 UTC on this day of the following month.
FIRST_LOAD_DAY = 6
ENTERED_LATE, POSTED_LATE = (
    f"unix_seconds(created_at) >= 86400L * unix_date(last_day({date_col}) + {FIRST_LOAD_DAY})"
    for date_col in ("doc_date", "posting_date")
)


def recompute_components(
    books: Books,
    warehouse: Warehouse,
    codes: Collection[str] | None = None,
    months: Sequence[Month] | None = None,
) -> DataFrame:
    """Atomically recompute components and margins from the stored sales lines and return the control table.

    Defaults to all active components and all stored months. A year after the current one is costed only if it
    already had costs or they have been prepared since.
    """
    months = [
        month
        for month in list_stored_months(warehouse, tables.SALES_LINES)
        if months is None or month in months
    ]
    if not months:
        return warehouse.read(tables.MARGIN_CONTROL)
    return recompute_component_groups(books, warehouse, {tuple(months): codes})


def recompute_component_groups(
    books: Books,
    warehouse: Warehouse,
    codes_by_months: Mapping[tuple[Month, ...], Collection[str] | None],
) -> DataFrame:
    """Like ``recompute_components``, but for disjoint groups of components, each with its own stored months.

    The groups are priced in parallel, and each month's margins are assembled once even if it is in several groups.
    """
    registry = margins.load_registry(warehouse, books.registry)
    books = with_stored_buckets(with_stored_tables(books, warehouse), warehouse).using(
        registry=registry
    )
    groups = {
        months: codes or get_active_components(registry)
        for months, codes in codes_by_months.items()
    }
    costed_months = (
        warehouse.read(tables.MARGIN_CONTROL)
        .filter("NOT cost_warning")
        .select(*Month._fields)
    )
    with warehouse.transaction():
        pricing_inputs = {
            months: _prepare_pricing_inputs(books, warehouse, months, codes)
            for months, codes in groups.items()
        }
        tasks = [
            partial(
                margins.store_components,
                pricing_inputs[months],
                warehouse,
                groups[months],
            )
            for months in groups
        ]
        run_in_parallel(books.spark, tasks)
        for months, codes in groups.items():
            if pricing.COGS in codes:
                is_recomputed = is_in(PERIOD, [month.period for month in months])
                updated_costed_months = margins.get_costed_months(
                    pricing_inputs[months], warehouse
                )
                costed_months = union_by_name(
                    costed_months.filter(f"NOT {is_recomputed}"),
                    updated_costed_months.filter(is_recomputed),
                )
        affected_months = tuple(
            sorted({month for months in groups for month in months})
        )
        return margins.store_margins(
            pricing_inputs.get(affected_months)
            or _prepare_pricing_inputs(books, warehouse, affected_months),
            warehouse,
            costed_months,
        )


def reload_months(
    books: Books, warehouse: Warehouse, months: Sequence[Month]
) -> DataFrame:
    """Atomically reload the months' sales lines, recompute downstream tables and return the control table.

    As in ``recompute_components``, a year after the current one is costed only if it already had costs.
    """
    books = books.using(
        months=months, last_year=_get_last_costed_year(books, warehouse, months)
    )
    with warehouse.transaction():
        return margins.run_margins(books, warehouse).checked()


def set_component_active(
    books: Books, warehouse: Warehouse, code: str, active: bool
) -> DataFrame:
    """Atomically enable or disable a component and update the margins of every stored month."""
    with warehouse.transaction():
        margins.sync_registry(warehouse, books.registry, **{code: active})
        return recompute_components(books, warehouse, [code])


def choose_method(
    books: Books,
    warehouse: Warehouse,
    code: str,
    method: str,
    first_month: Month | None = None,
) -> DataFrame:
    """Atomically set a component's pricing method for future runs and recompute it for the stored months.

    Months before ``first_month`` keep their rows until another change triggers a recompute.
    """
    months = [
        month
        for month in list_stored_months(warehouse, tables.SALES_LINES)
        if month >= (first_month or month)
    ]
    with warehouse.transaction():
        margins.sync_registry(warehouse, books.registry, {code: method})
        return recompute_components(books, warehouse, [code], months)


def recost_year(books: Books, warehouse: Warehouse, year: int) -> DataFrame:
    """Recost a year, e.g. after opening values change, and propagate the result to its stored costs and margins.

    Nothing is committed until the end, so an interrupted run leaves the old state readable. Other years are unaffected.
    """
    prepared_months = collect_distinct_months(
        warehouse.read(tables.COST_CONTROL)
    ) + list_stored_months(warehouse, tables.CERTIFIED_COSTS)
    months = sorted(
        month
        for month in {
            *prepared_months,
            *list_stored_months(warehouse, tables.SALES_LINES),
        }
        if month.year == year
    )
    with warehouse.transaction():
        costs.store_cost_history(books, warehouse, year)
        if months:
            costs.prepare_costs(books, warehouse, months)
        return recompute_components(books, warehouse, months=months)


def reprocess_transport(
    books: Books, warehouse: Warehouse, files: CarrierFiles
) -> DataFrame:
    """Load new carrier bills, rebuild the order bridge and replace estimated transport costs in every stored month."""
    with warehouse.transaction():
        _, order_bridge = run_in_parallel(
            books.spark,
            [
                partial(loads.load_carrier_bills, warehouse, files),
                partial(links.store_order_bridge, books, warehouse),
            ],
        )
        return recompute_components(
            books.using(order_bridge=order_bridge), warehouse, [pricing.TRANSPORT]
        )


def refresh_tariff(
    books: Books,
    warehouse: Warehouse,
    output_dir: str,
    year: int,
    valid_from: datetime.date | None = None,
) -> DataFrame:
    """Atomically apply the tariff derived from a year's carrier bills and return the control table.

    The rules are exported to a new directory and loaded like any other tariff file, except that this file is always
    treated as the latest. It replaces the rules with the same ``valid_from`` (default 1 January); a file without
    rules is a no-op. Transport and margins are then recomputed for every stored month from that date onward.
    """
    valid_from = valid_from or datetime.date(year, 1, 1)
    stored_books = with_stored_tables(books, warehouse)
    reports.propose_tariff(stored_books, output_dir, year, valid_from)
    first_month = Month(valid_from.year, valid_from.month)
    with warehouse.transaction():
        if not warehouse.has(tables.TARIFF):
            warehouse.replace(tables.TARIFF, stored_books.tariff)
        superseded_rules = warehouse.read(tables.TARIFF).filter(
            f"valid_from = {literal(valid_from)}"
        )
        (last_loaded_micros,) = superseded_rules.selectExpr(
            "unix_micros(max(loaded_at))"
        ).first()
        received_at_expr = f"greatest(received_at, timestamp_micros(bigint({literal(last_loaded_micros)}) + 1)) AS received_at"
        tariff_file = read_files(books.spark, output_dir, "tariff").selectExpr(
            "* EXCEPT (received_at)", received_at_expr
        )
        if error := loads.load_tariff(warehouse, tariff_file).problems.first():
            raise ValueError(
                f"the tariff in {output_dir} is refused at record {error.record_no}: {error.reason}"
            )
        months = [
            month
            for month in list_stored_months(warehouse, tables.SALES_LINES)
            if month >= first_month
        ]
        return recompute_components(books, warehouse, [pricing.TRANSPORT], months)


def reprice_commissions(
    books: Books, warehouse: Warehouse, months: Sequence[Month] | None = None
) -> DataFrame:
    """Merge accountants' commission rule edits and apply them to the given months (default: all stored months)."""
    with warehouse.transaction():
        reviews.merge_commission_rules(books, warehouse)
        return recompute_components(books, warehouse, [pricing.COMMISSION], months)


def relink_year(books: Books, warehouse: Warehouse, year: int) -> None:
    """Atomically refresh one year's links and apply accountants' match decisions."""
    with warehouse.transaction():
        links.refresh_all_links(with_stored_tables(books, warehouse), warehouse, year)
        reviews.apply_match_decisions(books, warehouse)


def reload_late_months(books: Books, warehouse: Warehouse) -> list[Month]:
    """Reload sales lines for months that received documents after their initial load, and return those months."""
    months = collect_distinct_months(
        books.sale_docs.filter(ENTERED_LATE).selectExpr(*year_and_month("doc_date"))
    )
    if months:
        margins.store_sales_lines(books.using(months=months), warehouse)
    return months


def _prepare_pricing_inputs(
    books: Books,
    warehouse: Warehouse,
    months: Sequence[Month],
    codes: Collection[str] = (),
) -> Books:
    """Return ``books`` backed by the months' stored sales lines, with the given components' inputs refreshed."""
    books = books.using(
        months=list(months),
        last_year=_get_last_costed_year(books, warehouse, months),
        sales_lines=warehouse.read(tables.SALES_LINES, months),
    )
    if pricing.COGS in codes:
        books = costs.with_fresh_costs(books, warehouse)
    return (
        links.with_current_order_bridge(books, warehouse)
        if pricing.TRANSPORT in codes
        else books
    )


def _get_last_costed_year(
    books: Books, warehouse: Warehouse, months: Sequence[Month]
) -> int:
    if max(months).year <= books.years[-1]:
        return books.years[-1]
    costed_months = collect_distinct_months(
        warehouse.read(tables.MARGIN_CONTROL).filter("NOT cost_warning")
    )
    return max([books.years[-1], *(month.year for month in costed_months)])
