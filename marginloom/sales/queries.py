"""Predefined queries on the sales fact table. Queries that write data use a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.plans.books import Books
from marginloom.plans.margins import store_sales_lines
from marginloom.sales.lines import LINE_COLUMNS
from marginloom.storage.warehouse import Warehouse


def load_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the signed sales lines by month and return them, with billed freight allocated across the lines."""
    return store_sales_lines(
        Books(spark, data_dir), Warehouse.temporary(spark)
    ).selectExpr(*LINE_COLUMNS)


def document_weight_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipping weight, destination and channel of each sales document."""
    documents = Books(spark, data_dir).sales_documents
    return documents.selectExpr(
        "sale_doc_id", "doc_date", "weight", "country_name", "macro_area", "channel"
    )
