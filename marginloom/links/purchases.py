"""Links from goods receipts to supplier delivery notes and purchase invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.costing.movements import IS_PURCHASE
from marginloom.functions.amounts import exact_value
from marginloom.functions.sql import case_when, literal, aliased_columns, aliased_exprs
from marginloom.operators.frames import min_by_key
from marginloom.operators.joins import join_asof_bidirectional
from marginloom.reconciliation.ledger import PURCHASES

# Maximum number of days between a receipt and the accrual of its invoice.
MAX_ACCRUAL_DAYS = 365
IS_GOODS_RECEIPT = (
    f"NOT cancelled AND {IS_PURCHASE} AND reason = {literal(codes.GOODS_RECEIPT)}"
)
# Predicates for the cross references and postings that link a receipt's delivery note to an accrual.
DERIVES_PURCHASE_INVOICE = f"derived_type = {codes.REF_PURCHASE_INVOICE}"
IS_INVOICE_ACCRUAL = (
    f"role = {literal(PURCHASES)} AND ref_type = {codes.REF_PURCHASE_INVOICE}"
)


def link_notes_to_invoices(
    purchase_docs: DataFrame, cross_references: DataFrame
) -> DataFrame:
    """Link each supplier delivery note to the derived invoice with the closest date."""
    references = cross_references.selectExpr(
        "origin_id AS note_id", "derived_id AS invoice_id"
    )
    referenced_invoices = references.join(_select_invoices(purchase_docs), "invoice_id")
    return min_by_key(
        select_delivery_notes(purchase_docs)
        .join(referenced_invoices.distinct(), "note_id", "left")
        .selectExpr("*", "abs(datediff(invoice_date, note_date)) AS days_apart"),
        ["note_id", "note_date"],
        by=["days_apart", "invoice_date", "invoice_id"],
    ).selectExpr(
        "note_id",
        "note_date",
        "invoice_id",
        "invoice_date",
        *aliased_exprs(
            mode=case_when({"DIRETTO": "invoice_id IS NOT NULL"}, "NESSUNA")
        ),
    )


def link_receipts_to_invoices(
    product_lines: DataFrame,
    purchase_docs: DataFrame,
    cross_references: DataFrame,
    postings: DataFrame,
) -> DataFrame:
    """Return each goods receipt with its value and the earliest accrued invoice for its delivery note.

    The accrual date, not the invoice date, determines the accounting period of a purchase.
    """
    receipts = (
        product_lines.filter(IS_GOODS_RECEIPT)
        .groupBy("entry_id", "posting_date", "year")
        .agg(*aliased_columns(value=exact_value("sum(euro_value)")))
        .withColumnRenamed("posting_date", "received_on")
    )
    entry_notes = (
        cross_references.selectExpr("origin_id AS note_id", "derived_id AS entry_id")
        .join(select_delivery_notes(purchase_docs), "note_id", "left_semi")
        .distinct()
    )
    note_accruals = (
        cross_references.filter(DERIVES_PURCHASE_INVOICE)
        .selectExpr("origin_id AS note_id", "derived_id AS invoice_id")
        .join(_select_invoices(purchase_docs), "invoice_id", "left_semi")
        .join(_first_accruals(postings), "invoice_id")
        .groupBy("note_id", "year", "accrued_on")
        .agg(*aliased_columns(invoice_id="min(invoice_id)"))
    )
    min_accrual_date = f"date_sub(received_on, {MAX_ACCRUAL_DAYS})"
    receipts_with_notes = receipts.join(entry_notes, "entry_id", "left")
    return min_by_key(
        join_asof_bidirectional(
            receipts_with_notes,
            note_accruals,
            ["note_id", "year"],
            dates=(min_accrual_date, "accrued_on"),
        ),
        ["entry_id", "received_on", "value"],
        by=["accrued_on", "invoice_id"],
        where=f"abs(datediff(accrued_on, received_on)) <= {MAX_ACCRUAL_DAYS}",
    ).selectExpr("entry_id", "received_on", "value", "invoice_id", "accrued_on")


def _first_accruals(postings: DataFrame) -> DataFrame:
    """Return the earliest accrual per invoice and receipt ``year``, over postings from ``year - 1`` to ``year + 1``."""
    return (
        postings.filter(IS_INVOICE_ACCRUAL)
        .selectExpr(
            "ref_id AS invoice_id",
            "accrual_date",
            "explode(sequence(year - 1, year + 1)) AS year",
        )
        .groupBy("invoice_id", "year")
        .agg(*aliased_columns(accrued_on="min(accrual_date)"))
    )


def select_delivery_notes(purchase_docs: DataFrame) -> DataFrame:
    """Select the ``note_id`` and ``note_date`` of supplier delivery notes."""
    return purchase_docs.filter(
        f"doc_type = {codes.SUPPLIER_DELIVERY_NOTE}"
    ).selectExpr("purchase_doc_id AS note_id", "doc_date AS note_date")


def _select_invoices(purchase_docs: DataFrame) -> DataFrame:
    return purchase_docs.filter(f"doc_type = {codes.PURCHASE_INVOICE}").selectExpr(
        "purchase_doc_id AS invoice_id", "doc_date AS invoice_date"
    )
