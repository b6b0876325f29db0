"""Predefined queries on document links. Queries that write tables use a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.links import proposals, sales
from marginloom.plans import links
from marginloom.plans.books import Books
from marginloom.storage import tables
from marginloom.storage.warehouse import Table, Warehouse


def order_invoice_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales order with its invoice, matched by number or through one or two cross references."""
    return links.store_order_bridge(Books(spark, data_dir), Warehouse.temporary(spark))


def shared_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order numbers shared by multiple orders, which causes their carrier bills to be charged more than once."""
    return sales.find_shared_order_numbers(Books(spark, data_dir).order_bridge)


def shipment_order_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse shipment with its sales order, ignoring spurious references."""
    return Books(spark, data_dir).shipment_orders.drop("doc_no")


def shipment_invoice_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse shipment with its invoice and the match method."""
    return _materialize_links(spark, data_dir, tables.SHIPMENT_LINKS)


def purchase_note_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier delivery note with its purchase invoice."""
    return _materialize_links(spark, data_dir, tables.NOTE_LINKS)


def receipt_invoice_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goods receipt with its supplier invoice and accrual date."""
    return _materialize_links(spark, data_dir, tables.RECEIPT_LINKS)


def reverse_match_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return proposed invoices for unbilled shipments, matched on customer, date and common items."""
    return _materialize_links(spark, data_dir, tables.MATCH_PROPOSALS).drop(
        "shipped_on", "state"
    )


def match_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked match proposals for accountants to review, with a check mark on matching items."""
    books = Books(spark, data_dir)
    return proposals.build_review_list(
        *books.share("match_proposals"),
        books.stock_entries,
        books.sale_doc_details,
        books.item_master,
    )


def shipping_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments where the shipped product differs from the invoiced one, with the cost difference."""
    return _materialize_links(spark, data_dir, tables.SUBSTITUTIONS)


def _materialize_links(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return links.store_links(Books(spark, data_dir), Warehouse.temporary(spark), table)
