"""Tests for reconciling purchase and packaging postings with receipts, using one supplier's hand-calculated month."""

from __future__ import annotations

import pytest

from marginloom import codes
from marginloom.codes import REF_PURCHASE_INVOICE, REF_STOCK_ENTRY
from marginloom.reconciliation import queries as reconciliation
from tests.erp_rows import (
    derived,
    make_stock_entry,
    good,
    make_posting,
    values,
    write_sources,
)

DAY = "2026-03-10"
GOODS = "06011000"
CHARGES = "06013000"
PACKAGING = "06021505"
PAYABLES = "05020001"
CREDIT = 4980737


def make_receipt(entry_id: int, *lines: tuple) -> dict:
    return make_stock_entry(
        entry_id, DAY, codes.PURCHASE, *lines, reason=codes.GOODS_RECEIPT, party="S1"
    )


def invoice(purchase_doc_id: int, *lines: tuple) -> dict:
    doc_lines = [
        dict(zip(("item", "description", "amount"), fields)) for fields in lines
    ]
    header = {"doc_type": codes.PURCHASE_INVOICE, "doc_date": DAY, "supplier": "S1"}
    return {"purchase_doc_id": purchase_doc_id, **header, "doc_lines": doc_lines}


def booked(purchase_doc_id: int, account: str, amount: object) -> dict:
    """Build a ledger posting for an invoice, using the invoice ID as the journal ID."""
    return make_posting(
        purchase_doc_id,
        account,
        amount,
        DAY,
        ref_type=REF_PURCHASE_INVOICE,
        ref_id=purchase_doc_id,
    )


@pytest.fixture(scope="module")
def supplier(tmp_path_factory) -> str:
    """Write source data for goods (invoices 21-24, receipts 1-4) and packaging (invoices 31-33, receipts 5-7)."""
    uncoded_lines = (
        (None, "Printing plate", 6),
        (" ", "Printing plate", 4),
        (None, "Remark", 0),
    )
    return write_sources(
        tmp_path_factory.mktemp("supplier"),
        item_master=[good("TAP", item_type="100"), good("BOX", item_type="997")],
        purchase_docs=[
            *map(invoice, (21, 22, 23, 24, 31, 33)),
            invoice(32, ("BOX", "Boxes", 60), *uncoded_lines),
        ],
        stock_entries=[
            *(
                make_receipt(entry_id, ("TAP", 1, amount))
                for entry_id, amount in [(1, 100), (2, 100), (3, 40)]
            ),
            make_receipt(4, ("TAP", 1, 25), ("TAP", 0, 6)),
            *(
                make_receipt(entry_id, ("BOX", 1, amount))
                for entry_id, amount in [(5, 50), (6, 60), (7, 11)]
            ),
        ],
        cross_references=[
            *(
                derived(*id_pair, REF_STOCK_ENTRY, REF_PURCHASE_INVOICE)
                for id_pair in [(21, 1), (22, 2), (24, 3)]
            ),
            *(
                derived(*id_pair, REF_STOCK_ENTRY)
                for id_pair in [(41, 5), (42, 6), (42, 6)]
            ),
            *(
                derived(*id_pair, REF_PURCHASE_INVOICE)
                for id_pair in [(41, 31), (42, 32)]
            ),
        ],
        ledger_lines=[
            *(
                booked(invoice_id, GOODS, amount)
                for invoice_id, amount in [(21, "100.49"), (22, "100.50"), (23, 30)]
            ),
            make_posting(25, CHARGES, 10, DAY),
            make_posting(26, CHARGES, 2, DAY, side=CREDIT, posting_date="2026-05-01"),
            *(
                booked(invoice_id, PACKAGING, amount)
                for invoice_id, amount in [(31, 50), (32, 70), (33, 9)]
            ),
            make_posting(34, PACKAGING, 5, DAY, ref_type=0),
            *(
                make_posting(
                    journal_id, PAYABLES, 1, DAY, line_no=2, side=CREDIT, party="S1"
                )
                for journal_id in range(31, 35)
            ),
        ],
    )


def test_mapped_accounts_are_netted_by_accrual_month(spark, supplier):
    totals_df = reconciliation.ledger_account_totals(spark, supplier)
    assert values(totals_df, "account", "month", "role", "line_count", "net") == [
        (GOODS, 3, "ACQUISTO", 3, 230.99),
        (CHARGES, 3, "ONERE_ACQUISTO", 2, 8),
    ]


def test_goods_are_reconciled_by_supplier_and_charges_by_month(spark, supplier):
    report_df = reconciliation.purchases_reconciliation(spark, supplier)
    assert values(
        report_df, "section", "member", "ledger", "received", "difference"
    ) == [
        ("CHARGES", "03", 8, 6, 2),
        ("GOODS", "S1", 230.99, 265, -34.01),
        ("TOTAL", "", 238.99, 271, -32.01),
    ]


def test_goods_invoice_matches_when_difference_is_below_half_a_euro(spark, supplier):
    documents_df = reconciliation.purchase_document_match(spark, supplier)
    assert values(
        documents_df, "doc_kind", "doc_id", "receipts", "difference", "cause"
    ) == [
        ("INVOICE", 21, 1, 0.49, "MATCHED"),
        ("INVOICE", 22, 1, 0.5, "PARTIAL"),
        ("INVOICE", 23, 0, 30, "RECEIVED_ELSEWHERE"),
        ("INVOICE", 24, 1, -40, "OUT_OF_PERIOD"),
        ("RECEIPT", 4, 1, -25, "NOT_INVOICED"),
    ]


def test_direct_postings_explain_part_of_the_packaging_difference(spark, supplier):
    report_df = reconciliation.packaging_reconciliation(spark, supplier)
    columns = "supplier", "ledger", "direct", "received", "difference", "residual"
    assert values(report_df, *columns) == [("S1", 134, 5, 121, 13, 8)]


def test_packaging_documents_are_classified_by_cause_of_difference(spark, supplier):
    documents_df = reconciliation.packaging_document_match(spark, supplier)
    assert values(
        documents_df, "doc_kind", "doc_id", "ledger", "received", "cause"
    ) == [
        ("DIRECT", 34, 5, 0, "DIRECT"),
        ("INVOICE", 31, 50, 50, "MATCHED"),
        ("INVOICE", 32, 70, 60, "UNCODED_LINES"),
        ("INVOICE", 33, 9, 0, "NO_RECEIPT"),
        ("RECEIPT", 7, 0, 11, "NOT_INVOICED"),
    ]


def test_packaging_lines_without_an_item_are_summed_by_description(spark, supplier):
    uncoded_lines_df = reconciliation.uncoded_packaging_lines(spark, supplier)
    assert values(uncoded_lines_df, "purchase_doc_id", "description", "amount") == [
        (32, "Printing plate", 10)
    ]
