"""Reconcile product purchases in the ledger against warehouse receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from marginloom import codes
from marginloom.costing.movements import (
    EURO_VALUE,
    IS_PURCHASE,
    IS_PURE_VALUE,
    explode_item_lines,
)
from marginloom.functions.amounts import exact_value, round_money, total
from marginloom.functions.periods import zero_pad_month
from marginloom.functions.sql import case_when, literal, aliased_columns, aliased_exprs
from marginloom.operators.frames import union_by_name
from marginloom.reconciliation.ledger import PURCHASE_CHARGES, PURCHASES
from marginloom.sources.masters import IS_PACKAGING

# Amounts below half a cent are treated as zero. An invoice matches its receipts if they differ by under half a euro.
NEGLIGIBLE_AMOUNT = 0.005
MATCH_TOLERANCE = 0.5

RECONCILIATION_TOTALS = {
    "ledger": round_money(total("ledger")),
    "received": exact_value(total("received")),
}
DIFFERENCE = exact_value("ledger - received")


def reconcile_purchases(
    postings: DataFrame,
    purchase_docs: DataFrame,
    stock_entries: DataFrame,
    item_master: DataFrame,
) -> DataFrame:
    """Reconcile each year's goods by supplier and ancillary charges by month, with a combined yearly total.

    Charges are compared by month because they are invoiced by the freight forwarder but recorded in stock under the
    goods supplier.
    """
    combined = union_by_name(
        _aggregate_booked_goods(postings, purchase_docs).selectExpr(
            "year", "'GOODS' AS section", "supplier AS member", "ledger"
        ),
        postings.filter(f"role = {literal(PURCHASE_CHARGES)}").selectExpr(
            "year",
            "'CHARGES' AS section",
            *aliased_exprs(member=zero_pad_month("month"), ledger="net"),
        ),
        get_product_receipts(stock_entries, item_master).selectExpr(
            "year",
            *aliased_exprs(
                section="IF(is_pure, 'GOODS', 'CHARGES')",
                member=f"IF(is_pure, supplier, {zero_pad_month('month')})",
            ),
            "received",
        ),
    )
    return (
        combined.groupingSets(
            [["year", "section", "member"], ["year"]], "year", "section", "member"
        )
        .agg(*aliased_columns(**RECONCILIATION_TOTALS))
        .fillna({"section": "TOTAL", "member": ""})
        .filter(
            f"section <> 'GOODS' OR abs(ledger) + abs(received) >= {NEGLIGIBLE_AMOUNT}"
        )
        .selectExpr("*", *aliased_exprs(difference=DIFFERENCE))
    )


def match_purchase_documents(
    postings: DataFrame,
    purchase_docs: DataFrame,
    stock_entries: DataFrame,
    item_master: DataFrame,
    receipt_links: DataFrame,
    cross_references: DataFrame,
) -> DataFrame:
    """Match supplier invoices to receipts and classify each difference, including receipts without an invoice.

    An exchange-rate correction has no delivery note, so it is matched to the invoice it was derived from.
    """
    origin_invoices = (
        cross_references.filter(
            f"origin_type = {codes.REF_PURCHASE_INVOICE} AND derived_type = {codes.REF_STOCK_ENTRY}"
        )
        .selectExpr("derived_id AS entry_id", "origin_id")
        .groupBy("entry_id")
        .agg(*aliased_columns(origin_invoice="min(origin_id)"))
    )
    invoice_id = "coalesce(invoice_id, origin_invoice)"
    receipts = (
        get_product_receipts(stock_entries, item_master)
        .filter("is_pure")
        .groupBy("entry_id", "year", "supplier")
        .agg(*aliased_columns(received="sum(received)"))
        .join(receipt_links.selectExpr("entry_id", "invoice_id"), "entry_id", "left")
        .join(origin_invoices, "entry_id", "left")
        .selectExpr(
            "year",
            "supplier",
            "received",
            *aliased_exprs(
                doc_kind=f"IF({invoice_id} IS NULL, 'RECEIPT', 'INVOICE')",
                doc_id=f"coalesce({invoice_id}, entry_id)",
            ),
        )
    )
    invoices = (
        _aggregate_booked_goods(postings, purchase_docs)
        .filter("doc_id IS NOT NULL")
        .selectExpr("*", "'INVOICE' AS doc_kind")
    )
    cause_conditions = {
        "NOT_INVOICED": "doc_kind = 'RECEIPT'",
        "OUT_OF_PERIOD": "NOT is_booked",
        "MATCHED": f"abs(ledger - received) < {MATCH_TOLERANCE}",
        "RECEIVED_ELSEWHERE": f"received < {MATCH_TOLERANCE}",
    }
    return (
        union_by_name(invoices, receipts)
        .groupBy("year", "supplier", "doc_kind", "doc_id")
        .agg(
            *aliased_columns(
                **RECONCILIATION_TOTALS,
                receipts="count(received)",
                is_booked="count(ledger) > 0",
            )
        )
        .selectExpr(
            "* EXCEPT (is_booked)",
            *aliased_exprs(
                difference=DIFFERENCE, cause=case_when(cause_conditions, "PARTIAL")
            ),
        )
    )


def build_supplier_statement(matched_documents: DataFrame, supplier: str) -> DataFrame:
    """Return a supplier's matched documents by descending absolute amount, followed by a total row."""
    document_keys = ["doc_kind", "doc_id", "cause"]
    return (
        matched_documents.filter(f"supplier = {literal(supplier)}")
        .groupingSets([document_keys, []], *document_keys)
        .agg(*aliased_columns(**RECONCILIATION_TOTALS))
        .fillna({"doc_kind": "TOTAL"})
        .selectExpr("*", *aliased_exprs(difference=DIFFERENCE))
        .orderBy(
            isnull("doc_id"),
            expr("greatest(abs(ledger), abs(received))").desc(),
            *document_keys,
        )
    )


def _aggregate_booked_goods(postings: DataFrame, purchase_docs: DataFrame) -> DataFrame:
    """Sum purchase postings by year and invoice. Unknown invoices get a null ``doc_id`` and an empty supplier."""
    return (
        postings.filter(f"role = {literal(PURCHASES)}")
        .selectExpr(
            "year",
            "net",
            f"IF(ref_type = {codes.REF_PURCHASE_INVOICE}, ref_id, NULL) AS purchase_doc_id",
        )
        .groupBy("year", "purchase_doc_id")
        .agg(*aliased_columns(ledger="sum(net)"))
        .join(
            purchase_docs.selectExpr(
                "purchase_doc_id", "purchase_doc_id AS doc_id", "supplier"
            ),
            "purchase_doc_id",
            "left",
        )
        .selectExpr("year", "doc_id", "coalesce(supplier, '') AS supplier", "ledger")
    )


def get_product_receipts(stock_entries: DataFrame, item_master: DataFrame) -> DataFrame:
    """Return the euro value of each purchase line for products in the item master."""
    return (
        explode_item_lines(stock_entries.filter(f"{IS_PURCHASE} AND NOT cancelled"))
        .join(item_master.filter(f"NOT {IS_PACKAGING}"), "item", "left_semi")
        .selectExpr(
            "entry_id",
            "year",
            "month",
            *aliased_exprs(
                supplier="coalesce(party, '')",
                is_pure=IS_PURE_VALUE,
                received=EURO_VALUE,
            ),
        )
    )
