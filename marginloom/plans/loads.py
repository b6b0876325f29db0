"""Jobs that ingest landed files into the warehouse. Each takes rows with the ``landed_files`` schema.

Loads are idempotent and order-independent: the latest file takes precedence even if it is loaded first.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from marginloom.functions.amounts import sum_money_columns
from marginloom.functions.periods import Month, collect_distinct_months
from marginloom.functions.sql import literal, aliased_columns, aliased_exprs
from marginloom.operators.frames import union_by_name
from marginloom.operators.merge import find_new_rows, upsert_by_version
from marginloom.operators.staging import stage
from marginloom.session import run_in_parallel
from marginloom.sources import carrier_files, fx_files, requests, tariff_files
from marginloom.storage import tables
from marginloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each file kind to the function that finds its validation errors.
PROBLEM_FINDERS = {
    "carrier": carrier_files.refused_files,
    "tariff": tariff_files.refusals,
    "fx": fx_files.unreadable_files,
    "requests": requests.unreadable_lines,
}


@dataclass(frozen=True)
class LoadResult:
    """The rows accepted by a load, and the ``file_id``, ``record_no`` and ``reason`` of each rejection."""

    rows: DataFrame
    problems: DataFrame


def parse_carrier_files(files: carrier_files.CarrierFiles) -> LoadResult:
    """Parse carrier files into shipments and rejected files in a single pass, without loading them."""
    records = stage(carrier_files.parse_records(files), "carrier-records")
    return LoadResult(
        carrier_files.filter_shipments(records),
        carrier_files.filter_rejected_files(records),
    )


def load_carrier_bills(
    warehouse: Warehouse,
    files: carrier_files.CarrierFiles,
    carrier: str | None = None,
    destination: str | None = None,
    year: int | None = None,
    month: int | None = None,
) -> LoadResult:
    """Upsert the shipments that match the optional filters, keeping the latest version of each bill.

    The result holds these files' rows that are current after the upsert. Use ``summarize_bills`` to aggregate them.
    """
    filters = {
        "carrier": carrier,
        "destination": destination,
        "year": year,
        "month": month,
    }
    predicate = " AND ".join(
        f"{column} = {literal(value)}"
        for column, value in filters.items()
        if value is not None
    )
    parsed = parse_carrier_files(files)

    def store() -> DataFrame:
        incoming = parsed.rows.filter(predicate or "true")
        months = collect_distinct_months(incoming)
        stored = warehouse.read(tables.CARRIER_SHIPMENTS, months)
        merged = upsert_by_version(
            stored,
            incoming,
            carrier_files.BILL_KEYS,
            carrier_files.BILL_VERSION_COLUMNS,
        )
        current = warehouse.replace(tables.CARRIER_SHIPMENTS, merged, months).filter(
            predicate or "true"
        )
        return current.join(
            incoming.selectExpr("file_id").distinct(), "file_id", "left_semi"
        )

    result = _store_and_publish(
        warehouse,
        store,
        partial(report_problems, warehouse, parsed.problems, "carrier"),
    )
    if log.isEnabledFor(logging.INFO):
        for summary_row in summarize_bills(result.rows).toLocalIterator():
            log.info(
                "loaded for %s: %d shipments costing %s euros, in %s", *summary_row
            )
    return result


def summarize_bills(shipments: DataFrame) -> DataFrame:
    """Return the number of ``shipments``, ``total`` cost and ``months`` per carrier, plus a grand total row."""
    months_expr = "array_join(sort_array(collect_set(format_string('%d-%02d', year, month))), ', ')"
    return (
        shipments.rollup("carrier")
        .agg(
            *aliased_columns(
                is_total="grouping(carrier) = 1",
                shipments="count(*)",
                **sum_money_columns("total"),
                months=months_expr,
            )
        )
        .orderBy("is_total", "carrier")
        .selectExpr(
            "IF(is_total, 'all carriers', carrier) AS carrier",
            "shipments",
            "total",
            "months",
        )
    )


def remove_carrier_bill(
    warehouse: Warehouse,
    year: int,
    month: int,
    carrier: str | None,
    destination: str | None,
) -> None:
    """Delete one bill from the stored shipments. ``None`` matches a null carrier or destination."""
    scope = [Month(year, month)]
    is_other_bill = f"NOT (carrier <=> {literal(carrier)} AND destination <=> {literal(destination)})"
    warehouse.replace(
        tables.CARRIER_SHIPMENTS,
        warehouse.read(tables.CARRIER_SHIPMENTS, scope).filter(is_other_bill),
        scope,
    )


def load_tariff(
    warehouse: Warehouse, files: DataFrame, dry_run: bool = False
) -> LoadResult:
    """Upsert rules from valid files, keeping the latest version of each generation. A dry run only validates."""
    incoming = tariff_files.parse_rules(files)
    if dry_run:
        return LoadResult(incoming, tariff_files.refusals(files))

    def store() -> DataFrame:
        stored = warehouse.read(tables.TARIFF)
        warehouse.replace(
            tables.TARIFF,
            upsert_by_version(
                stored,
                incoming,
                tariff_files.GENERATION_KEYS,
                tariff_files.GENERATION_VERSION,
            ),
        )
        return incoming

    return _store_and_publish(
        warehouse, store, partial(record_problems, warehouse, files, "tariff")
    )


def load_fx_rates(warehouse: Warehouse, files: DataFrame) -> LoadResult:
    """Upsert FX rates from the files, keeping the latest revision for each date and currency."""

    def store() -> DataFrame:
        incoming = fx_files.parse_quotes(files)
        warehouse.replace(
            tables.FX_QUOTES,
            fx_files.get_latest_quotes(
                union_by_name(warehouse.read(tables.FX_QUOTES), incoming)
            ),
        )
        return incoming

    return _store_and_publish(
        warehouse, store, partial(record_problems, warehouse, files, "fx")
    )


def append_request_log(warehouse: Warehouse, files: DataFrame) -> LoadResult:
    """Append new lines to the request log. Duplicate requests are retained and resolved on read."""

    def store() -> DataFrame:
        new_rows = find_new_rows(
            warehouse.read(tables.REQUEST_LOG),
            requests.parse_requests(files),
            ["file_id", "line_no"],
        )
        return warehouse.append(tables.REQUEST_LOG, new_rows)

    return _store_and_publish(
        warehouse, store, partial(record_problems, warehouse, files, "requests")
    )


def find_load_problems(files: DataFrame) -> DataFrame:
    """Return all files and records that a load would reject, tagged with the file ``kind``."""
    return union_by_name(
        *(
            _add_kind_column(find_problems(files), kind)
            for kind, find_problems in PROBLEM_FINDERS.items()
        )
    )


def record_problems(warehouse: Warehouse, files: DataFrame, kind: str) -> DataFrame:
    """Validate the files of one kind and pass the errors to ``report_problems``."""
    return report_problems(
        warehouse, stage(PROBLEM_FINDERS[kind](files), "file-problems"), kind
    )


def report_problems(warehouse: Warehouse, problems: DataFrame, kind: str) -> DataFrame:
    """Append new validation errors, log a warning with the error count and table path, and return ``problems``."""
    new_problems = _add_kind_column(problems, kind).subtract(
        warehouse.read(tables.FILE_PROBLEMS, [(kind,)])
    )
    count, _ = run_in_parallel(
        warehouse.spark,
        [problems.count, partial(warehouse.append, tables.FILE_PROBLEMS, new_problems)],
    )
    if count:
        table_path = f"{warehouse.root}/{tables.FILE_PROBLEMS.name}"
        log.warning(
            "%d %s files or records were refused; each reason is in %s",
            count,
            kind,
            table_path,
        )
    return problems


def _add_kind_column(problems: DataFrame, kind: str) -> DataFrame:
    return problems.selectExpr(*aliased_exprs(kind=literal(kind)), "*")


def _store_and_publish(
    warehouse: Warehouse,
    store: Callable[[], DataFrame],
    report: Callable[[], DataFrame],
) -> LoadResult:
    """Write the accepted rows and validation errors in parallel, and commit both in one transaction."""
    with warehouse.transaction():
        return LoadResult(*run_in_parallel(warehouse.spark, [store, report]))
