"""A year's shipment, note and receipt links follow their sources, and only what a change reaches is linked again."""

from __future__ import annotations

import logging
import random
from collections import defaultdict
from functools import partial

import pytest

from marginloom import codes
from marginloom.plans import links, upkeep
from marginloom.session import run_in_parallel
from marginloom.storage import tables
from tests.erp_rows import (
    append_source_rows,
    customer,
    derived,
    make_stock_entry,
    good,
    order,
    make_posting,
    make_sale,
    values,
)
from tests.sql_check import Definitions, assert_same_rows

# Far enough apart for each id to have a block of its own, so that no change is covered by a neighbour's.
STEP = 1000
PURCHASES_ACCOUNT = "06011000"
DEFINITION_NAMES_BY_TABLE = {
    tables.SHIPMENT_LINKS: "shipment_invoice_link",
    tables.NOTE_LINKS: "purchase_note_link",
    tables.RECEIPT_LINKS: "receipt_invoice_link",
}
EDITS = [
    ("sale_docs", {"doc_date": "2026-04-01"}),
    ("sale_docs", {"doc_no": "other"}),
    ("sale_orders", {"order_no": None}),
    ("sale_orders", {"reason": "KLSOSTA"}),
    ("stock_entries", {"posting_date": "2025-12-30"}),
    ("stock_entries", {"entry_lines": [{"item": "HOSE", "amount": 1}]}),
    ("purchase_docs", {"doc_date": "2025-12-30"}),
    ("ledger_lines", {"accrual_date": "2026-05-01"}),
    ("item_master", {"item_type": codes.PACKAGING_TYPES[0]}),
]


def make_purchase_doc(
    purchase_doc_id: int, doc_type: int, doc_date: str = "2026-03-02"
) -> dict:
    return {
        "purchase_doc_id": purchase_doc_id,
        "doc_type": doc_type,
        "doc_date": doc_date,
    }


def make_trade_rows(numbers: range) -> dict[str, list[dict]]:
    """For each number, a shipment on one of the four routes to an invoice or on none, and a receipt with its own."""
    rows = defaultdict(list)
    for number in numbers:
        ids = ((8 * number + kind) * STEP for kind in range(1, 8))
        (
            shipment_id,
            order_id,
            note_id,
            invoice_id,
            receipt_id,
            supplier_note_id,
            bill_id,
        ) = ids
        route = number % 5
        buyer = f"C{number}"
        is_named = number % 2
        payer = f"P{number}" if route and number % 3 == 0 else buyer
        lines = ("TAP", 1, 0, order_id if is_named else 0)
        rows["stock_entries"] += [
            make_stock_entry(
                shipment_id,
                "2026-03-05",
                codes.SHIPMENT,
                lines,
                party=buyer,
                doc_no="A",
            ),
            make_stock_entry(
                receipt_id,
                "2026-03-05",
                codes.PURCHASE,
                (f"I{number}", 1, 9),
                reason=codes.GOODS_RECEIPT,
            ),
        ]
        rows["sale_orders"].append(
            order(order_id, f" {invoice_id}" if route == 1 else "26/1", customer=buyer)
        )
        rows["sale_docs"].append(
            make_sale(invoice_id, customer=payer, doc_no="B" if route else "A")
        )
        rows["parties"].append(customer(buyer, invoicing_customer=f"P{number}"))
        rows["item_master"].append(good(f"I{number}"))
        rows["purchase_docs"] += [
            make_purchase_doc(supplier_note_id, codes.SUPPLIER_DELIVERY_NOTE),
            make_purchase_doc(bill_id, codes.PURCHASE_INVOICE),
        ]
        rows["ledger_lines"].append(
            make_posting(
                number,
                PURCHASES_ACCOUNT,
                9,
                "2026-03-31",
                ref_type=codes.REF_PURCHASE_INVOICE,
                ref_id=bill_id,
            )
        )
        to_invoice = {
            2: [derived(order_id, invoice_id, codes.REF_INVOICE)],
            3: [
                derived(order_id, note_id, codes.REF_DELIVERY_NOTE),
                derived(note_id, invoice_id, codes.REF_INVOICE),
            ],
        }
        rows["cross_references"] += [
            *to_invoice.get(route, []),
            *([] if is_named else [derived(order_id, shipment_id, 0)]),
            derived(supplier_note_id, receipt_id, 0),
            derived(supplier_note_id, bill_id, codes.REF_PURCHASE_INVOICE),
            # A stray reference, to the next note.
            *(
                [derived(supplier_note_id, supplier_note_id + 8 * STEP, 0)]
                if number % 4 == 0
                else []
            ),
        ]
    return rows


def refresh_all_links(books, warehouse) -> list:
    steps = [
        partial(links.refresh_links, books, warehouse, table, 2026)
        for table in DEFINITION_NAMES_BY_TABLE
    ]
    return run_in_parallel(books.spark, steps)


def test_after_any_arrivals_edits_and_removals_the_links_equal_those_found_afresh(
    make_books, warehouse, caplog
):
    draw = random.Random(0)
    everything = make_trade_rows(range(1500))

    def snapshot():
        present = {
            name: [row for row in rows if draw.random() > 0.02]
            for name, rows in everything.items()
        }
        for name, edit in EDITS:
            present[name] = [
                row | edit if draw.random() < 0.01 else row for row in present[name]
            ]
        return make_books(**present)

    refresh_all_links(snapshot(), warehouse)
    for books in (snapshot(), snapshot()):
        with caplog.at_level(logging.INFO, links.__name__):
            refreshed = refresh_all_links(books, warehouse)
        expected = Definitions(books.data_dir)
        for rows, (table, name) in zip(refreshed, DEFINITION_NAMES_BY_TABLE.items()):
            assert 0 < rows.filter("invoice_id IS NULL").count() < 750
            assert_same_rows(
                rows,
                expected.query(
                    f"FROM {name} WHERE year({links.LINK_DATE_COLUMNS[table]}) = 2026",
                    name,
                ),
            )
    searched = [
        record.args[0]
        for record in caplog.records
        if "searched for again" in record.message
    ]
    assert len(searched) == 6 and all(100 < count < 600 for count in searched)


def test_the_documents_of_a_later_year_leave_the_stored_files_alone(
    make_books, warehouse
):
    books = make_books(**make_trade_rows(range(5)))
    refresh_all_links(books, warehouse)
    versions = [warehouse.version(table) for table in DEFINITION_NAMES_BY_TABLE]

    append_source_rows(
        books.data_dir,
        "stock_entries",
        [make_stock_entry(STEP + 1, "2027-01-05", codes.SHIPMENT)],
    )
    append_source_rows(
        books.data_dir,
        "purchase_docs",
        [make_purchase_doc(6 * STEP + 1, codes.SUPPLIER_DELIVERY_NOTE, "2027-01-05")],
    )
    assert [rows.count() for rows in refresh_all_links(books, warehouse)] == [5, 5, 5]
    assert [warehouse.version(table) for table in DEFINITION_NAMES_BY_TABLE] == versions


def test_a_watermark_does_not_vouch_for_links_that_were_replaced_after_it(
    make_books, warehouse
):
    books = make_books(**make_trade_rows(range(1)))
    links.refresh_links(books, warehouse, tables.NOTE_LINKS, 2026)
    links.store_links(
        books.using(cross_references=books.cross_references.limit(0)),
        warehouse,
        tables.NOTE_LINKS,
    )
    assert values(
        links.refresh_links(books, warehouse, tables.NOTE_LINKS, 2026), "invoice_id"
    ) == [7 * STEP]


def test_a_refresh_that_stops_forgets_no_change_and_the_next_one_completes_it(
    make_books, warehouse, monkeypatch
):
    def stopped(*_, **__):
        raise RuntimeError("executor lost")

    rows = make_trade_rows(range(1))
    books = make_books(**rows | {"sale_docs": []})
    links.refresh_all_links(books, warehouse, 2026)
    append_source_rows(books.data_dir, "sale_docs", rows["sale_docs"])
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="executor lost"
    ):
        patched.setattr(links, "find_patch", stopped)
        links.refresh_links(books, warehouse, tables.SHIPMENT_LINKS, 2026)
    warehouse.refresh()
    assert values(warehouse.read(tables.SHIPMENT_LINKS), "invoice_id") == [None]

    upkeep.refresh_stale_partitions(books, warehouse)
    assert values(warehouse.read(tables.SHIPMENT_LINKS), "invoice_id") == [4 * STEP]
    assert upkeep.find_stale_partitions(books, warehouse) == []
