"""Predefined cost component and margin queries. Queries that write tables use a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.margins import assembly, pricing
from marginloom.margins.registry import (
    COMPONENTS,
    LARGEST_REMAINDER,
    override_components,
    get_active_components,
)
from marginloom.plans.books import Books
from marginloom.plans.margins import store_components
from marginloom.sales.lines import LINE_KEY
from marginloom.storage import tables
from marginloom.storage.warehouse import Warehouse
from marginloom.transport.costs import compute_rounding_differences

_LINE_MONTH_KEY = (*LINE_KEY, "year", "month")
_EXACT_TRANSPORT_REGISTRY = override_components(
    COMPONENTS, methods={pricing.TRANSPORT: LARGEST_REMAINDER}
)


def cogs_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of goods sold per line, using the month's certified cost."""
    return _materialize_components(spark, data_dir, pricing.COGS).selectExpr(
        *_LINE_MONTH_KEY, "amount", "cost_type"
    )


def commission_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketplace commission per line, with the ID of the applied rule."""
    return _materialize_components(spark, data_dir, pricing.COMMISSION).selectExpr(
        *_LINE_MONTH_KEY, "rule_id", "amount"
    )


def platform_fee_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketplace integration platform fee per line."""
    return _materialize_components(spark, data_dir, pricing.PLATFORM_FEE).selectExpr(
        *_LINE_MONTH_KEY, "amount"
    )


def agent_commission_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales agent commission per line."""
    return _materialize_components(
        spark, data_dir, pricing.AGENT_COMMISSION
    ).selectExpr(*_LINE_MONTH_KEY, "amount")


def transport_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's transport cost allocated to its lines, with its source tier."""
    return _materialize_components(spark, data_dir, pricing.TRANSPORT).selectExpr(
        *_LINE_MONTH_KEY, "tier", "amount"
    )


def transport_to_the_cent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate transport costs by the largest remainder method, so line amounts sum exactly to the document cost."""
    books = Books(spark, data_dir, registry=_EXACT_TRANSPORT_REGISTRY)
    transport_df = store_components(
        books, Warehouse.temporary(spark), [pricing.TRANSPORT]
    )
    return transport_df.selectExpr(*_LINE_MONTH_KEY, "tier", "amount")


def transport_rounding_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transport cost differences from per-line rounding, in documents and cents, by month and tier."""
    books = Books(spark, data_dir)
    lines, documents = books.share("sales_lines", "document_transport")
    exact_books = books.using(
        registry=_EXACT_TRANSPORT_REGISTRY,
        sales_lines=lines,
        document_transport=documents,
    )
    return compute_rounding_differences(
        books.line_transport, exact_books.line_transport, lines.count()
    )


def advertising_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each channel's monthly advertising spend to its lines, exact to the cent."""
    return _materialize_components(spark, data_dir, pricing.ADVERTISING).selectExpr(
        *_LINE_MONTH_KEY, "category AS channel", "amount"
    )


def unit_packaging_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the cost of each month's shipped packaging to its lines by units, exact to the cent."""
    return _materialize_components(spark, data_dir, pricing.UNIT_PACKAGING).selectExpr(
        *_LINE_MONTH_KEY, "amount"
    )


def variable_rate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card collection, insurance, interest, packaging, logistics and retailer bonus costs per line."""
    components_df = _materialize_components(
        spark, data_dir, *pricing.VARIABLE_RATE_COMPONENTS
    )
    return components_df.selectExpr(*LINE_KEY, "component", "year", "month", "amount")


def line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store line margins by month and return the three cumulative contribution margins per sales line."""
    margins_df = Warehouse.temporary(spark).replace(
        tables.LINE_MARGINS, Books(spark, data_dir).line_margins
    )
    return assembly.build_line_statement(margins_df)


def component_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-format cost fact table, with the amount and source of each active component per line."""
    return assembly.add_component_metadata(
        _materialize_components(spark, data_dir, *get_active_components(COMPONENTS)),
        COMPONENTS,
    )


def component_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for each active component and month."""
    components_df = Books(spark, data_dir).component_rows(
        get_active_components(COMPONENTS)
    )
    return assembly.summarize_components(
        assembly.add_component_metadata(components_df, COMPONENTS)
    )


def period_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lines, revenue and margins for each month with sales."""
    return assembly.summarize_by_month(Books(spark, data_dir).line_margins)


def legacy_cost_split_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the legacy per-line cost table from the effective rates and standard costs, and store it by month."""
    return Warehouse.temporary(spark).replace(
        tables.LEGACY_COST_SPLIT, Books(spark, data_dir).legacy_cost_split
    )


def _materialize_components(
    spark: SparkSession, data_dir: str, *codes: str
) -> DataFrame:
    return store_components(Books(spark, data_dir), Warehouse.temporary(spark), codes)
