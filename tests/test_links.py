"""Tests for document linking and accountants' review decisions, with hand-calculated expected results."""

from __future__ import annotations

import json

from marginloom import codes
from marginloom.codes import (
    PURCHASE,
    REF_DELIVERY_NOTE,
    REF_INVOICE,
    REF_PURCHASE_INVOICE,
    REF_STOCK_ENTRY,
    SHIPMENT,
)
from marginloom.functions.sql import literal_table
from marginloom.links.proposals import build_review_list
from marginloom.plans import links, reviews
from marginloom.storage import tables
from tests.erp_rows import (
    customer,
    derived,
    make_stock_entry,
    good,
    kit,
    make_landed_file,
    line,
    order,
    make_posting,
    rule,
    make_sale,
    values,
)


def make_requests_file(*requests: dict) -> dict:
    """Build a landed file of synthetic requests, timestamped one day apart in argument order."""
    lines = (
        json.dumps({"id": day, "at": f"2026-05-{day:02d}T09:00:00", **request})
        for day, request in enumerate(requests, 1)
    )
    return make_landed_file(1, "requests", *reversed(list(lines)))


def test_order_links_to_matching_customer_invoice_by_highest_priority_route(make_books):
    books = make_books(
        parties=[customer(invoicing_customer="HEAD OFFICE")],
        sale_docs=[
            make_sale(101),
            make_sale(102, "2026-01-01"),
            make_sale(103, customer="HEAD OFFICE"),
            make_sale(104, customer="STRANGER"),
        ],
        sale_orders=[
            order(1, " 101"),
            order(2, "MK-2"),
            order(3, "26/000003"),
            order(4, "104"),
            order(5, "0101"),
            order(6, "101", "2023-12-31"),
        ],
        cross_references=[
            *(
                derived(1, 102, REF_INVOICE),
                derived(2, 101, REF_INVOICE),
                derived(2, 102, REF_INVOICE),
            ),
            *(
                derived(3, 50, REF_DELIVERY_NOTE),
                derived(3, 50, REF_DELIVERY_NOTE),
                derived(50, 103, REF_INVOICE),
                derived(4, 104, REF_INVOICE),
            ),
        ],
    )
    assert values(books.order_bridge, "order_id", "route", "invoice_id", "mode") == [
        (1, 1, 101, "B2C"),
        (2, 2, 102, "AMAZON"),
        (3, 3, 103, "B2B_DDT"),
        (4, None, None, "SENZA_DOC"),
        (5, None, None, "SENZA_DOC"),
    ]


def test_shipment_links_only_within_180_days(make_books):
    books = make_books(
        sale_docs=[
            make_sale(101, "2026-06-30"),
            make_sale(102, "2026-07-01"),
            make_sale(103, "2026-01-05", doc_no="7"),
            make_sale(104, "2025-12-31", doc_no="8"),
        ],
        sale_orders=[
            order(1, "101"),
            order(2, "102"),
            order(3, "x", reason="KLSOSTA"),
            order(4, "101", "2026-07-01"),
        ],
        stock_entries=[
            *(
                make_stock_entry(
                    10 + order_id, "2026-01-01", SHIPMENT, ("A", 1, 0, order_id)
                )
                for order_id in range(1, 5)
            ),
            make_stock_entry(15, "2026-01-01", SHIPMENT, ("A", 1, 0, 1), doc_no="7"),
            make_stock_entry(16, "2026-01-01", SHIPMENT, doc_no="8"),
            make_stock_entry(
                17, "2026-01-01", SHIPMENT, party=codes.FULFILMENT_WAREHOUSE
            ),
        ],
    )
    assert values(books.shipment_links, "entry_id", "invoice_id", "mode") == [
        (11, 101, "B2C"),
        (12, None, "SOLO_ORDINE"),
        (13, None, "SOSTITUZIONE"),
        (14, None, "NESSUN_ORDINE"),
        (15, 103, "AMAZON_FBA"),
        (16, None, "NESSUN_ORDINE"),
    ]


def test_shipments_link_to_nearest_invoice_by_date_when_orders_share_delivery_note(
    make_books,
):
    invoice_dates = {
        101: "2026-03-05",
        102: "2026-03-11",
        103: "2026-03-21",
        104: "2026-04-10",
        105: "2026-04-20",
    }
    shipments = [
        (1, "03-02"),
        (2, "03-10"),
        (3, "03-11"),
        (4, "03-16"),
        (5, "03-12"),
        (5, "03-22"),
        (5, "04-16"),
    ]
    books = make_books(
        sale_docs=[make_sale(*invoice) for invoice in invoice_dates.items()],
        sale_orders=[order(order_id, "x") for order_id in range(1, 6)],
        cross_references=[
            *(derived(order_id, 50, REF_DELIVERY_NOTE) for order_id in range(1, 6)),
            *(derived(50, invoice_id, REF_INVOICE) for invoice_id in invoice_dates),
        ],
        stock_entries=[
            make_stock_entry(entry_id, f"2026-{day}", SHIPMENT, ("A", 1, 0, order_id))
            for entry_id, (order_id, day) in enumerate(shipments, 11)
        ],
    )
    invoice_by_shipment = dict(values(books.shipment_links, "entry_id", "invoice_id"))
    assert invoice_by_shipment == {
        11: 101,
        12: 102,
        13: 102,
        14: 102,
        15: 102,
        16: 103,
        17: 105,
    }


def test_receipt_link_uses_first_invoice_accrual_since_start_of_previous_year(
    make_books, warehouse
):
    accrual_dates = {
        1: ["2024-12-31", "2026-07-01"],
        2: ["2025-01-01", "2026-07-01"],
        3: ["2025-07-01"],
    }
    receipt_dates = {1: "2026-06-01", 2: "2026-06-01", 3: "2025-06-01"}
    books = make_books(
        stock_entries=[
            make_stock_entry(n, day, PURCHASE, ("A", 1, 10), reason=codes.GOODS_RECEIPT)
            for n, day in receipt_dates.items()
        ],
        purchase_docs=[
            {
                "purchase_doc_id": offset + n,
                "doc_type": doc_type,
                "doc_date": "2026-01-01",
            }
            for n in receipt_dates
            for offset, doc_type in [
                (10, codes.SUPPLIER_DELIVERY_NOTE),
                (20, codes.PURCHASE_INVOICE),
            ]
        ],
        cross_references=[
            link
            for n in receipt_dates
            for link in (
                derived(10 + n, n, REF_STOCK_ENTRY),
                derived(10 + n, 20 + n, REF_PURCHASE_INVOICE),
            )
        ],
        ledger_lines=[
            make_posting(
                n,
                "06011000",
                10,
                day,
                line_no=line_no,
                ref_type=REF_PURCHASE_INVOICE,
                ref_id=20 + n,
            )
            for n, days in accrual_dates.items()
            for line_no, day in enumerate(days)
        ],
    )
    stored_df = links.store_links(books, warehouse, tables.RECEIPT_LINKS)
    assert values(stored_df, "entry_id", "accrued_on") == [
        (1, "2026-07-01"),
        (2, None),
        (3, "2025-07-01"),
    ]

    links.store_links(
        books.using(ledger_lines=books.ledger_lines.limit(0)),
        warehouse,
        tables.RECEIPT_LINKS,
        year=2026,
    )
    assert values(warehouse.read(tables.RECEIPT_LINKS), "entry_id", "accrued_on") == [
        (1, None),
        (2, None),
        (3, "2025-07-01"),
    ]


def test_proposals_prefer_common_items_and_rebuild_preserves_decisions(
    make_books, warehouse
):
    books = make_books(
        item_master=[kit("SET", ("TAP", 1), ("HOSE", 1))],
        sale_orders=[order(1, "x")],
        stock_entries=[
            make_stock_entry(
                11, "2026-03-01", SHIPMENT, ("TAP", 1, 0, 1), ("TAP ",), ("BOX",)
            ),
            make_stock_entry(12, "2026-03-01", SHIPMENT, ("RARE", 1, 0, 1)),
        ],
        sale_docs=[
            make_sale(101, "2026-03-05"),
            make_sale(102, "2026-05-30"),
            make_sale(103, "2026-03-02"),
            make_sale(104, "2026-05-31"),
        ],
        sale_doc_details=[
            line(101, 1, "SET"),
            line(102, 1, "TAP"),
            line(104, 1, "TAP"),
        ],
        landed_files=[
            make_requests_file(
                {"action": "match", "entry_id": 11, "choice": "reject"},
                {
                    "action": "match",
                    "entry_id": 11,
                    "choice": "confirm",
                    "invoice_id": 101,
                },
                {"action": "match", "entry_id": 12, "choice": "reject"},
                {"action": "match", "entry_id": 12},
            )
        ],
    )
    proposals_df = links.store_links(books, warehouse, tables.MATCH_PROPOSALS)
    assert values(
        proposals_df, "entry_id", "invoice_id", "common_items", "candidates"
    ) == [
        (11, 101, 1, 2),
        (11, 102, 1, 2),
        (12, 101, 0, 3),
        (12, 102, 0, 3),
        (12, 103, 0, 3),
    ]
    top_ranked_df = build_review_list(
        proposals_df, books.stock_entries, books.sale_doc_details, books.item_master
    ).filter("position = 1")
    assert values(
        top_ranked_df, "invoice_id", "shipped_items", "invoiced_items", "expanded_items"
    ) == [
        (101, "BOX, ✓ TAP", "SET", "HOSE, ✓ TAP"),
        (103, "RARE", "", ""),
    ]

    assert values(reviews.apply_match_decisions(books, warehouse), "state") == [
        "CONFERMATO",
        *["PROPOSTO"] * 3,
        "SCARTATO",
    ]
    rebuilt_df = links.store_links(
        books.using(sale_docs=books.sale_docs.filter("sale_doc_id <> 102")),
        warehouse,
        tables.MATCH_PROPOSALS,
    )
    assert values(rebuilt_df, "entry_id", "invoice_id", "state") == [
        (11, 101, "CONFERMATO"),
        (12, 101, "PROPOSTO"),
        (12, 103, "PROPOSTO"),
    ]


def test_confirmation_applies_only_to_pairs_that_would_be_proposed(make_books):
    cases = {
        "an item in common": (11, "TAP", 101),
        "in common through a kit, 90 days later": (12, "HOSE", 102),
        "nothing in common with any invoice in reach": (13, "RARE", 103),
        "no item at all": (14, " ", 101),
        "a rival has the item": (15, "TAP", 103),
        "a rival 90 days later has the item": (16, "HOSE", 101),
        "91 days later": (17, "RARE", 104),
        "another customer": (18, "RARE", 105),
        "no such invoice": (19, "RARE", 106),
    }.values()
    books = make_books(
        item_master=[kit("SET", ("HOSE", 1))],
        sale_orders=[order(1, "x")],
        stock_entries=[
            make_stock_entry(entry_id, "2026-03-01", SHIPMENT, (item, 1, 0, 1))
            for entry_id, item, _ in cases
        ],
        sale_docs=[
            make_sale(101),
            make_sale(102, "2026-05-30"),
            make_sale(103),
            make_sale(104, "2026-05-31"),
            make_sale(105, customer="C2"),
        ],
        sale_doc_details=[
            line(101, 1, "TAP"),
            line(102, 1, "SET"),
            line(104, 1, "RARE"),
            line(105, 1, "RARE"),
        ],
        landed_files=[
            make_requests_file(
                *(
                    {
                        "action": "match",
                        "choice": "confirm",
                        "entry_id": entry_id,
                        "invoice_id": invoice_id,
                    }
                    for entry_id, _, invoice_id in cases
                )
            )
        ],
    )
    confirmed_pairs = values(books.confirmed_matches, "entry_id", "invoice_id")
    assert confirmed_pairs == [(11, 101), (12, 102), (13, 103), (14, 101)]
    requested_pairs = {(entry_id, invoice_id) for entry_id, _, invoice_id in cases}
    assert set(confirmed_pairs) == requested_pairs & set(
        values(books.match_proposals, "entry_id", "invoice_id")
    )


def test_partial_shipments_are_compared_with_full_invoice_at_shipment_month_costs(
    spark, make_books
):
    costs = [
        ("TAP", 3, 10),
        ("HOSE", 3, 2),
        ("MIXER", 3, 15),
        ("TAP", 4, 11),
        ("MIXER", 4, 16),
    ]
    history_df = literal_table(spark, ["item", "month", "cost"], costs)
    books = make_books(
        item_master=[
            kit("SET", ("TAP", 1), ("HOSE", 3), ("CAP", -1)),
            good("BOX", item_type="997"),
        ],
        sale_orders=[order(1, "101")],
        sale_docs=[make_sale(101)],
        sale_doc_details=[line(101, 1, "SET", 2), line(101, 2, codes.FREIGHT_ITEM)],
        stock_entries=[
            make_stock_entry(
                11,
                "2026-03-11",
                SHIPMENT,
                ("MIXER", 1, 0, 1),
                ("MIXER ", -1),
                ("HOSE", 6),
                ("TAP", 0),
            ),
            make_stock_entry(
                12, "2026-03-12", SHIPMENT, ("PLUG", 1, 0, 1), ("MIXER", 1), ("CAP", 1)
            ),
            make_stock_entry(13, "2026-04-01", SHIPMENT, ("MIXER", 1, 0, 1)),
            make_stock_entry(14, "2026-03-13", SHIPMENT, ("TAP", 1, 0, 1), ("BOX", 1)),
            make_stock_entry(
                15, "2026-03-14", SHIPMENT, ("TAP", 1, 0, 1), ("HOSE", 1), ("MIXER", 1)
            ),
        ],
    ).using(
        cost_history=history_df.selectExpr(
            "item", "2026 AS year", "month", "double(cost) AS unit_cost"
        )
    )
    columns = (
        "entry_id",
        "original_items",
        "substitute_items",
        "shipped_value",
        "invoiced_value",
        "delta",
    )
    assert values(books.substitutions, *columns) == [
        (11, "TAP", "MIXER", 42, 32, 10),
        (12, "HOSE, TAP", "MIXER, PLUG", 15, 32, -17),
        (13, "HOSE, TAP", "MIXER", 16, 22, -6),
    ]


def test_requests_are_applied_in_order_and_idempotently(make_books, warehouse):
    existing_override = {"qty": 5, "pure_cost": 1, "charge_cost": 2}
    opening_balances = [{"fiscal_year": 2026, "opening_qty": 3, "last_cost": 6}]
    books = make_books(
        item_master=[
            *(
                good(item, opening_override=existing_override)
                for item in ("EDITED", "RENEWED", "REMOVED")
            ),
            good("UNVALUED", balances=opening_balances),
        ],
        rate_rules=[
            rule(1, "COMMISSION", 5),
            rule(2, "COMMISSION", 6, channel="WEB"),
            rule(3, "PLATFORM", 7),
        ],
        landed_files=[
            make_requests_file(
                *(
                    {"action": "override", "item": item, "cost": 8}
                    for item in ("EDITED", "REMOVED")
                ),
                *(
                    {"action": "override", "item": item, "remove": True}
                    for item in ("RENEWED", "REMOVED")
                ),
                {"action": "override", "item": "RENEWED", "cost": 9},
                {"action": "override", "item": "EDITED"},
                {"action": "rule", "rule_id": 1, "remove": True},
                {"action": "rule", "rule_id": 2, "area": " ESTERO "},
                *(
                    {"action": "close_month", "year": 2026, "month": month}
                    for month in (1, 2)
                ),
                {"action": "close_month", "year": 2026, "month": 2, "remove": True},
            )
        ],
    )
    for _ in range(2):
        reviews.apply_requests(
            books, warehouse, books.landed_files, accept_suggestions=True
        )
        overrides_df = warehouse.read(tables.OPENING_OVERRIDES)
        assert values(
            overrides_df, "item", "qty", "pure_cost", "charge_cost", "source"
        ) == [
            ("EDITED", 5, 8, 2, "CERTIFICATO"),
            ("RENEWED", None, 9, None, "CERTIFICATO"),
            ("UNVALUED", None, 6, None, "AUTO_SUGGERITO"),
        ]
        assert values(
            warehouse.read(tables.COMMISSION_RULES),
            "rule_id",
            "channel",
            "area",
            "rate",
        ) == [(2, "*", "ESTERO", 0)]
        assert values(warehouse.read(tables.CLOSED_MONTHS), "month") == [1]
