"""Predefined queries that apply accountants' requests and reruns to a temporary warehouse."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginloom.costing import certification
from marginloom.functions.sql import literal
from marginloom.links.proposals import PAIR_KEY
from marginloom.plans import costs, links, reviews
from marginloom.plans.books import Books
from marginloom.review import exceptions, rules
from marginloom.session import run_in_parallel
from marginloom.storage import tables
from marginloom.storage.warehouse import Warehouse


def exception_lifecycle(
    spark: SparkSession,
    data_dir: str,
    created_before: datetime.datetime = datetime.datetime(2025, 3, 1),
    first_run_at: datetime.datetime = datetime.datetime(2027, 1, 1),
) -> DataFrame:
    """Return the exception log after three daily runs: on early stock entries, on ERP costs, and on the full data."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    months = books.settings.months
    runs = [
        books.using(
            stock_entries=books.stock_entries.filter(
                f"created_at < {literal(created_before)}"
            )
        ),
        books.using(source_costs=certification.erp_source_costs(books.erp_history)),
        books,
    ]
    run_in_parallel(
        spark,
        [
            partial(books.share, "kit_leaves"),
            *(partial(run.share, "costs_as_of") for run in runs),
        ],
    )
    for day_offset, run in enumerate(runs):
        detected = certification.cost_exceptions(
            run.costs_as_of, books.kit_leaves, months
        )
        costs.record_exceptions(
            warehouse,
            detected,
            months,
            first_run_at + datetime.timedelta(days=day_offset),
        )
    return warehouse.read(tables.EXCEPTION_LOG).drop("valid_leaves", "leaves")


def exception_lifecycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exceptions from ``exception_lifecycle`` by month, type and state."""
    return exceptions.count_exceptions(exception_lifecycle(spark, data_dir))


def opening_overrides_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current-year overrides after applying accountants' decisions and accepting all remaining suggestions."""
    books = Books(spark, data_dir)
    merged = reviews.merge_opening_overrides(books, Warehouse.temporary(spark))
    return merged.filter(f"year = {books.settings.current_year}").drop("year")


def commission_rules_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commission rules after merging accountants' edits."""
    return reviews.merge_commission_rules(
        Books(spark, data_dir), Warehouse.temporary(spark)
    )


def match_decisions_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each proposed pair after applying accountants' decisions and rebuilding the proposals."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    books.will_share("match_proposals")
    links.store_links(books, warehouse, tables.MATCH_PROPOSALS)
    reviews.apply_match_decisions(books, warehouse)
    return links.store_links(books, warehouse, tables.MATCH_PROPOSALS).selectExpr(
        *PAIR_KEY, "state"
    )


def month_consolidation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each month's costs: final or provisional."""
    return reviews.close_months(Books(spark, data_dir), Warehouse.temporary(spark))


def rule_key_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels and item types present in sales, with the number of rules that reference each."""
    books = Books(spark, data_dir)
    return rules.summarize_rule_keys(
        books.sales_lines, books.item_master, books.commission_rules, books.tariff
    )
