"""Co-bucketing of the sales line, component and margin tables.

Repricing changes one component but requires re-aggregating all components for every line. With identical bucketing
across the three tables, each task aggregates its own bucket, so there is no shuffle between read and margin write.
"""

from __future__ import annotations

import logging
from functools import partial

from marginloom.plans.books import Books
from marginloom.plans.lineage import UNKNOWN, Lineage
from marginloom.plans.stored import list_stored_months
from marginloom.session import run_in_parallel
from marginloom.sources import erp
from marginloom.storage import tables
from marginloom.storage.buckets import choose_bucket_count, min_bucket_count
from marginloom.storage.warehouse import BUCKET_COUNT, Warehouse

log = logging.getLogger(__name__)

LINE_FACT_TABLES = (tables.SALES_LINES, tables.COMPONENT_LINES, tables.LINE_MARGINS)


def recommended_bucket_count(books: Books) -> int:
    """Return a bucket count based on the size of the ERP document line table, or 0 if it is small."""
    return choose_bucket_count(_get_line_table_size(books))


def required_bucket_count(books: Books) -> int:
    """Return the bucket count to use when the line fact tables must be bucketed regardless of size."""
    return min_bucket_count(_get_line_table_size(books))


def enable_bucketing_if_large(books: Books, warehouse: Warehouse) -> None:
    """Set the bucket count for future writes, unless it is already set or the data is too small to need it."""
    if warehouse.note(BUCKET_COUNT) is None and (
        bucket_count := recommended_bucket_count(books)
    ):
        log.info("the line facts are written in %d buckets from now on", bucket_count)
        warehouse.take_notes({BUCKET_COUNT: bucket_count})


def with_stored_buckets(books: Books, warehouse: Warehouse) -> Books:
    """Return ``books`` configured to build sales lines with the warehouse's bucket count."""
    bucket_count = warehouse.note(BUCKET_COUNT, 0)
    return books if bucket_count == books.buckets else books.using(buckets=bucket_count)


def rebucket(
    books: Books, warehouse: Warehouse, bucket_count: int | None = None
) -> int:
    """Atomically rewrite the line fact tables into ``bucket_count`` buckets (0 for none) and return the count used.

    Row contents and component staleness are preserved. Months with different bucket counts are still read correctly,
    but jobs that span them need a shuffle; rebucketing restores a uniform layout.
    """
    bucket_count = (
        recommended_bucket_count(books) if bucket_count is None else bucket_count
    )
    if bucket_count < 0:
        raise ValueError(f"the number of buckets cannot be {bucket_count}")
    lineage = Lineage(books, warehouse, tables.COMPONENT_LINES)
    months = list_stored_months(warehouse, tables.SALES_LINES)
    partitions = [
        (component.code, *month) for component in books.registry for month in months
    ]
    in_sync_partitions = [
        key
        for key in partitions
        if not {UNKNOWN, tables.SALES_LINES.name} & {*lineage.changes(key)}
    ]
    stored_tables = [table for table in LINE_FACT_TABLES if warehouse.has(table)]
    with warehouse.transaction():
        warehouse.take_notes({BUCKET_COUNT: bucket_count})
        run_in_parallel(
            books.spark,
            [
                partial(warehouse.replace, table, warehouse.read(table))
                for table in stored_tables
            ],
        )
        lineage.carry_over(in_sync_partitions, tables.SALES_LINES)
    return bucket_count


def _get_line_table_size(books: Books) -> int:
    return erp.table_size(books.spark, books.data_dir, "sale_doc_details")
