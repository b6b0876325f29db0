"""Predefined queries that ingest a feed's entire source into a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.storage import tables
from marginloom.storage.warehouse import Warehouse
from marginloom.streaming import feeds
from marginloom.transport.checks import aggregate_bill_totals


def cost_certification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream accountants' requests and return the current certification of each item's monthly cost."""
    return _ingest_feed(spark, data_dir, feeds.CERTIFICATIONS).read(
        tables.CERTIFICATIONS
    )


def carrier_upload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream carrier uploads and return the totals of the current bills."""
    shipments = _ingest_feed(spark, data_dir, feeds.CARRIER_BILLS).read(
        tables.CARRIER_SHIPMENTS
    )
    return aggregate_bill_totals(shipments, missing="").drop("loaded_at")


def stock_movement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stock entries and return the monthly movement totals, including all late-arriving entries."""
    return _ingest_feed(spark, data_dir, feeds.STOCK_MOVEMENTS).read(tables.MOVEMENTS)


def _ingest_feed(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    feed.catch_up(warehouse, data_dir)
    return warehouse
