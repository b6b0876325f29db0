"""Predefined queries over the landed files. Queries that write data use a temporary warehouse by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.plans import loads
from marginloom.plans.books import Books
from marginloom.sources import carrier_files, fx_files, printouts
from marginloom.storage import tables
from marginloom.storage.warehouse import Warehouse


def carrier_file_parse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse the carrier files into typed shipment rows. Rejected files are counted and recorded in the warehouse."""
    parsed = loads.parse_carrier_files(Books(spark, data_dir).landed_files)
    loads.report_problems(
        warehouse or Warehouse.temporary(spark), parsed.problems, "carrier"
    )
    return parsed.rows.drop("loaded_at")


def carrier_invoice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all carrier files and return the stored shipments. A re-sent bill replaces its earlier version."""
    warehouse = Warehouse.temporary(spark)
    loads.load_carrier_bills(warehouse, Books(spark, data_dir).landed_files)
    return warehouse.read(tables.CARRIER_SHIPMENTS)


def carrier_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each carrier file for review before loading."""
    return carrier_files.preview_files(Books(spark, data_dir).landed_files)


def tariff_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid tariff files and return every stored tariff generation."""
    warehouse = Warehouse.temporary(spark)
    loads.load_tariff(warehouse, Books(spark, data_dir).landed_files)
    return warehouse.read(tables.TARIFF).drop("loaded_at")


def fx_rates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily exchange-rate files and return the stored rates, flagging each currency's current rate."""
    warehouse = Warehouse.temporary(spark)
    loads.load_fx_rates(warehouse, Books(spark, data_dir).landed_files)
    return fx_files.mark_current(warehouse.read(tables.FX_QUOTES))


def stock_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ERP's stock valuation report into typed rows."""
    return printouts.stock_report(Books(spark, data_dir).landed_files)


def review_requests_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return typed, deduplicated review requests. Invalid lines are counted and recorded in the warehouse."""
    books = Books(spark, data_dir)
    loads.record_problems(
        warehouse or Warehouse.temporary(spark), books.landed_files, "requests"
    )
    return books.review_requests


def landed_file_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed file and record that the loads reject, with the reason."""
    return loads.find_load_problems(Books(spark, data_dir).landed_files)
