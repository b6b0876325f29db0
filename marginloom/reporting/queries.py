"""Predefined report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.operators.staging import new_scratch_path
from marginloom.plans import reports
from marginloom.plans.books import Books
from marginloom.reporting import documents, extract, statement
from marginloom.storage.exports import export
from marginloom.storage.warehouse import Warehouse


def income_statement_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly income statement for every dimension, such as channel, customer, product line and month."""
    books = Books(spark, data_dir)
    return statement.income_statement(
        books.line_margins, books.customers, books.item_master
    )


def income_statement_customer_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income statement for each channel and product line, broken down by customer."""
    books = Books(spark, data_dir)
    return statement.build_customer_breakdown(
        books.line_margins,
        books.customers,
        books.item_master,
        ["channel", "product_line"],
    )


def income_statement_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly income statement by document type, including the value recovered from returned goods."""
    books = Books(spark, data_dir)
    books.will_share("cost_history", "sales_lines")
    return statement.build_statement_with_returns(
        *books.gather("line_margins", "returned_goods")
    )


def commercial_costs_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three selling costs by channel and month, alongside the legacy system's amounts."""
    return statement.summarize_commercial_costs(
        Books(spark, data_dir).priced_lines(statement.SELLING_COSTS.values())
    )


def document_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str | None = "gzip",
) -> DataFrame:
    """Export sales documents to JSON with nested lines, margins and components, and read them back.

    The files are compressed by default because field names repeated on every line make up most of their size.
    """
    books = Books(spark, data_dir)
    nested_documents = documents.build_nested_documents(
        books.line_margins, books.registry, books.sale_docs, books.customers
    )
    output_dir = output_dir or new_scratch_path(spark, "document-cards")
    export(nested_documents, output_dir, "json", compression)
    return spark.read.schema(nested_documents.schema).json(output_dir)


def bi_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the denormalized BI sales fact table, with its dimensions and legacy cost measures."""
    return reports.store_sales_extract(
        Books(spark, data_dir), Warehouse.temporary(spark)
    )


def after_sales_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals of credit notes and free replacements by reason."""
    return extract.summarize_after_sales_reasons(Books(spark, data_dir).sales_lines)


def document_search(
    spark: SparkSession, data_dir: str, text: str = "ARREDI"
) -> DataFrame:
    """Return each month's 300 largest sales documents whose number, customer name or id contains ``text``."""
    return reports.search_documents(Books(spark, data_dir), text)


def item_search(spark: SparkSession, data_dir: str, text: str = "Rovere") -> DataFrame:
    """Return the first 25 items whose code or description contains ``text``."""
    return documents.filter_items_by_text(Books(spark, data_dir).item_master, text)
