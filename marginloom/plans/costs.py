"""Jobs for storing cost history, certified costs and cost exceptions, and for stock correction and valuation."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marginloom.costing import rollforward, valuation, year_end
from marginloom.costing.certification import KIT_COST, STOCK_COST
from marginloom.functions.periods import PERIOD, Month, build_calendar
from marginloom.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    aliased_exprs,
    is_in,
)
from marginloom.operators.frames import union_by_name
from marginloom.operators.merge import upsert
from marginloom.plans.arrivals import (
    build_cost_change_detector,
    build_kit_change_detector,
)
from marginloom.plans.books import Books
from marginloom.plans.lineage import Lineage
from marginloom.plans.stored import (
    find_stale_cost_months,
    list_stored_months,
    list_stored_years,
    with_prepared_costs,
    with_stored_tables,
)
from marginloom.review.exceptions import IS_OPEN, merge_exceptions
from marginloom.session import run_in_parallel
from marginloom.storage import tables
from marginloom.storage.exports import export
from marginloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Status values for a month's cost preparation.
READY = "PRONTO"
WITH_EXCEPTIONS = "CON_ANOMALIE"


def store_cost_history(
    books: Books, warehouse: Warehouse, year: int | None = None, last_month: int = 12
) -> DataFrame:
    """Cost one year through ``last_month``, or all of ``books.years``, and overwrite only those history partitions.

    A year rolls forward from the stored previous year. If that is missing, the earlier years are computed too.
    """
    return CostingContext(books, warehouse).store(year, last_month)


class CostingContext:
    """A snapshot of the cost history's ``sources``, used both to detect stale years and to cost any year."""

    def __init__(self, books: Books, warehouse: Warehouse) -> None:
        self._books = with_stored_tables(books.using(), warehouse)
        self._warehouse = warehouse
        self.sources = build_cost_change_detector(self._books, warehouse)

    def will_check(self, years: Iterable[int]) -> None:
        """Mark the monthly movements for reuse if these years need checksums, since computing them is a full scan."""
        if not all(self.sources.has_same_files([year]) for year in years):
            self._books.will_share("movements")

    def store(self, year: int | None = None, last_month: int = 12) -> DataFrame:
        """Store the cost history computed from this snapshot. See ``store_cost_history``."""
        books, warehouse = self._books, self._warehouse
        years = [year] if year else books.years
        self.will_check(years)
        ledger = (
            books.stock_ledger
            if year is None
            else build_incremental_ledger(books, warehouse, year, year)
        )
        history = rollforward.cost_history(ledger).filter(
            f"year < {years[-1]} OR month <= {last_month}"
        )
        scope = [(year,) for year in years]
        with warehouse.transaction():
            stored = self.sources.read_beside(
                partial(warehouse.replace, tables.COST_HISTORY, history, scope), scope
            )
            Lineage(books, warehouse, tables.COST_HISTORY).record(scope)
            self.sources.record(scope)
        return stored


def build_incremental_ledger(
    books: Books, warehouse: Warehouse, first_year: int, last_year: int
) -> DataFrame:
    """Build a year range's stock ledger from the stored previous year, or include earlier years if it is missing."""
    if first_year - 1 in list_stored_years(warehouse, tables.COST_HISTORY):
        return books.cost_years(
            range(first_year, last_year + 1), warehouse.read(tables.COST_HISTORY)
        )
    return books.cost_years(
        range(min(books.settings.first_year, first_year), last_year + 1)
    )


def store_certified_costs(books: Books, warehouse: Warehouse) -> DataFrame:
    """Overwrite the certified costs for ``books.cost_months`` and record their cost history and kit lineage."""
    lineage = Lineage(books, warehouse, tables.CERTIFIED_COSTS)
    detector = build_kit_change_detector(books, warehouse)
    months = books.cost_months
    certified = detector.read_beside(
        lambda: warehouse.replace(tables.CERTIFIED_COSTS, books.certified_costs, months)
    )
    lineage.record(months)
    detector.record(months)
    return certified


def record_exceptions(
    warehouse: Warehouse,
    exceptions: DataFrame,
    months: Sequence[Month],
    run_at: datetime.datetime,
) -> DataFrame:
    """Merge a run's exceptions for the given months into the exception log."""
    merged = merge_exceptions(
        warehouse.read(tables.EXCEPTION_LOG, months), exceptions, run_at
    )
    return warehouse.replace(tables.EXCEPTION_LOG, merged, months)


def prepare_costs(
    books: Books,
    warehouse: Warehouse,
    months: Sequence[Month] | None = None,
    run_at: datetime.datetime | None = None,
) -> DataFrame:
    """Certify costs, record exceptions and update the status of the given months in one transaction.

    Args:
        books: The source datasets.
        warehouse: The warehouse to write the results to.
        months: Defaults to the month before ``run_at``. Years after the already costed ones are computed as needed.
        run_at: The timestamp for newly opened and resolved exceptions. Defaults to now.

    Returns:
        The control table for all months prepared so far.
    """
    run_at = run_at or datetime.datetime.now(datetime.timezone.utc)
    months = months or [Month.before(run_at.date())]
    books = with_stored_tables(books, warehouse).using(months=months, last_year=None)
    _warn_if_history_stale(books, warehouse)
    with warehouse.transaction():
        certified, exceptions = run_in_parallel(
            books.spark,
            [
                partial(store_certified_costs, books, warehouse),
                lambda: record_exceptions(
                    warehouse, books.cost_exceptions, months, run_at
                ),
            ],
        )
        control = (
            union_by_name(build_calendar(books.spark, months), certified, exceptions)
            .groupBy("year", "month")
            .agg(
                *aliased_columns(
                    stock_items=f"count_if(cost_type = {literal(STOCK_COST)})",
                    kits=f"count_if(cost_type = {literal(KIT_COST)})",
                    open_exceptions=f"count_if({IS_OPEN})",
                )
            )
            .selectExpr(
                "*",
                *aliased_exprs(
                    status=case_when({READY: "open_exceptions = 0"}, WITH_EXCEPTIONS)
                ),
            )
        )
        return warehouse.replace(
            tables.COST_CONTROL,
            upsert(warehouse.read(tables.COST_CONTROL), control, Month._fields),
        )


def with_fresh_costs(books: Books, warehouse: Warehouse) -> Books:
    """Refresh stale months, then apply ``with_prepared_costs``. Intended for jobs that store their results."""
    if "certified_costs" in books.given:
        return books
    if stale_months := find_stale_cost_months(books, warehouse):
        prepare_costs(books, warehouse, stale_months)
    else:
        _warn_if_history_stale(books, warehouse)
    return with_prepared_costs(books, warehouse)


def _warn_if_history_stale(books: Books, warehouse: Warehouse) -> None:
    """Log a warning for each stale year. Years are recosted only on request because they may be closed."""
    last_months = {month.year: month for month in sorted(books.cost_months)}
    if not (
        years := sorted(
            last_months.keys() & set(list_stored_years(warehouse, tables.COST_HISTORY))
        )
    ):
        return
    lineage = Lineage(books, warehouse, tables.COST_HISTORY)
    detector = build_cost_change_detector(books, warehouse)
    for year in years:
        source_changes = [
            str(change)
            for change in detector.changes([year])
            if change.reaches(last_months[year])
        ]
        if changes := lineage.changes([year]) + source_changes:
            log.warning(
                "%d was costed before a change of %s; recost it to take that in",
                year,
                ", ".join(changes),
            )


def write_valuation_report(
    books: Books, output_dir: str, file_format: str = "csv"
) -> DataFrame:
    """Export the stock valuation to ``output_dir`` as ``detail``, ``suspicious`` and ``summary``, and return it."""
    (valued_stock,) = books.share("valued_stock")
    sort_columns = [expr("abs(delta)").desc(), "file_id", "line_no"]
    sections = {
        "detail": valued_stock.orderBy(*sort_columns),
        "suspicious": valued_stock.filter("suspicious").orderBy(*sort_columns),
        "summary": valuation.summarize_valuation(valued_stock),
    }
    run_in_parallel(
        books.spark,
        [
            partial(export, df, f"{output_dir}/{name}", file_format)
            for name, df in sections.items()
        ],
    )
    return valued_stock


@dataclass(frozen=True)
class YearEndCorrection:
    """The December rows upserted by a year-end correction."""

    changes: DataFrame

    def counts(self) -> dict[str, int]:
        """Return the number of updated and inserted rows."""
        return {"UPDATE": 0, "INSERT": 0} | dict(
            self.changes.groupBy("action").count().collect()
        )


def correct_year_end(
    books: Books,
    warehouse: Warehouse,
    year: int,
    scope: str = "ALL",
    apply: bool = False,
) -> YearEndCorrection:
    """Reset the ERP's December stock to the book quantity, for all items or only those with negative stock.

    Defaults to a dry run that writes nothing. With ``apply``, only that December is updated, atomically, in a stored
    copy of the ERP history. The original rows are backed up per year for ``undo_year_end``, and correcting a year
    again does not overwrite the backup. The ERP itself is never modified.
    """
    changes = year_end.build_correction_changes(
        books.item_master, books.erp_history, year, [scope]
    )
    if apply:
        with warehouse.transaction():
            if not warehouse.has(tables.ERP_HISTORY_CORRECTED):
                store_erp_history(books, warehouse)
            elif Month(year, 12) not in list_stored_months(
                warehouse, tables.ERP_HISTORY_CORRECTED
            ):
                store_erp_history(books, warehouse, f"year <= {year}")
            december = warehouse.read(tables.ERP_HISTORY_CORRECTED, [Month(year, 12)])
            if not warehouse.note(_correction_flag_key(year)):
                warehouse.replace(tables.ORIGINAL_DECEMBERS, december, [(year,)])
            _replace_december(
                warehouse,
                year,
                year_end.apply_correction_changes(december, changes, year),
                corrected=True,
            )
    return YearEndCorrection(changes.drop("opening_qty"))


def undo_year_end(warehouse: Warehouse, year: int) -> DataFrame:
    """Restore the original rows of a corrected December and return the history. Other months are unaffected.

    The operation is idempotent, and years can be restored in any order.
    """
    is_corrected = warehouse.note(_correction_flag_key(year))
    if is_corrected is None:
        raise ValueError(f"no year-end correction of {year} has been applied")
    if is_corrected:
        with warehouse.transaction():
            _replace_december(
                warehouse,
                year,
                warehouse.read(tables.ORIGINAL_DECEMBERS, [(year,)]),
                corrected=False,
            )
    return warehouse.read(tables.ERP_HISTORY_CORRECTED)


def store_erp_history(
    books: Books, warehouse: Warehouse, condition: str = "true"
) -> DataFrame:
    """Append missing months that satisfy ``condition`` to the stored copy of the ERP history."""
    stored_periods = [
        month.period
        for month in list_stored_months(warehouse, tables.ERP_HISTORY_CORRECTED)
    ]
    missing_rows = books.erp_history.filter(
        f"{condition} AND NOT {is_in(PERIOD, stored_periods)}"
    )
    warehouse.append(tables.ERP_HISTORY_CORRECTED, missing_rows)
    return warehouse.read(tables.ERP_HISTORY_CORRECTED)


def append_later_months(books: Books, warehouse: Warehouse, year: int) -> DataFrame:
    """Append the missing ERP months after a corrected year, unmodified, and return the full stored history."""
    return store_erp_history(books, warehouse, f"year > {year}")


def summarize_correction_effect(warehouse: Warehouse) -> DataFrame:
    """Run ``year_end.summarize_history_stages`` on the stored history before (stage 0) and after active corrections."""
    years = {
        month.year
        for month in list_stored_months(warehouse, tables.ERP_HISTORY_CORRECTED)
    }
    corrected = sorted(
        year for year in years if warehouse.note(_correction_flag_key(year))
    )
    history = warehouse.read(tables.ERP_HISTORY_CORRECTED)
    unchanged = history.filter(f"NOT (month = 12 AND {is_in('year', corrected)})")
    original = union_by_name(
        unchanged,
        warehouse.read(tables.ORIGINAL_DECEMBERS, [(year,) for year in corrected]),
    )
    return year_end.summarize_history_stages([original, history])


def _replace_december(
    warehouse: Warehouse, year: int, df: DataFrame, corrected: bool
) -> None:
    warehouse.replace(tables.ERP_HISTORY_CORRECTED, df, [Month(year, 12)])
    warehouse.take_notes({_correction_flag_key(year): corrected})


def _correction_flag_key(year: int) -> str:
    return f"December {year} is corrected"
