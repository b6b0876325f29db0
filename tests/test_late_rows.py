"""Tests that late-arriving rows trigger reprocessing of only the affected sources and months."""

from __future__ import annotations

import pytest

from marginloom import COMPONENTS, Month, codes
from marginloom.margins import pricing
from marginloom.plans import arrivals, costs, links, margins, upkeep
from marginloom.storage import tables
from tests.erp_rows import (
    append_source_rows,
    make_carrier_bill,
    make_stock_entry,
    erp_cost,
    good,
    line,
    order,
    make_sale,
    values,
)

MARCH = Month(2026, 3)


def test_late_invoice_does_not_recompute_transport_for_other_months(
    make_books, warehouse
):
    books = make_books(
        landed_files=[
            make_carrier_bill(
                1, "2026;3;Fast;IT;SPEDIZIONE;1;10", "2026;3;Fast;IT;SPEDIZIONE;3;40"
            )
        ],
        sale_orders=[order(10, "1"), order(30, "3")],
        sale_docs=[make_sale(1, "2026-02-10"), make_sale(2)],
        sale_doc_details=[line(sale_doc_id, 1, "TAP") for sale_doc_id in (1, 2, 3)],
    ).using(
        registry=[
            component for component in COMPONENTS if component.code == pricing.TRANSPORT
        ]
    )
    links.store_order_bridge(books, warehouse)
    margins.run_margins(books, warehouse).checked()

    append_source_rows(books.data_dir, "sale_docs", [make_sale(3)])
    refreshed = upkeep.refresh_stale_partitions(books, warehouse)
    assert [partition[:2] for partition in refreshed] == [
        ("order_bridge", ()),
        ("sales_lines", MARCH),
    ]
    assert values(warehouse.read(tables.LINE_MARGINS), "sale_doc_id", "mdc3") == [
        (1, 90),
        (2, 100),
        (3, 60),
    ]

    without_february_df = warehouse.read(tables.ORDER_BRIDGE).filter("order_id <> 10")
    links.store_order_bridge(books.using(order_bridge=without_february_df), warehouse)
    assert upkeep.find_stale_partitions(books, warehouse) == [
        ("component_lines", (pricing.TRANSPORT, 2026, 2), ["order_bridge"])
    ]


def test_only_cost_source_with_new_files_is_rescanned(
    make_books, warehouse, monkeypatch
):
    books = make_books(
        item_master=[good("TAP")], erp_wap=[erp_cost("TAP", "2024-12-31", 5)]
    )
    costs.store_cost_history(books, warehouse)
    append_source_rows(
        books.data_dir,
        "stock_entries",
        [make_stock_entry(1, "2026-03-01", codes.PURCHASE, ("TAP", 10, 150))],
    )
    scanned = []
    original_fn = arrivals.monthly_checksums
    monkeypatch.setattr(
        arrivals,
        "monthly_checksums",
        lambda sources: scanned.extend(sources) or original_fn(sources),
    )
    assert arrivals.build_cost_change_detector(books.using(), warehouse).changes(
        [2026]
    ) == [("stock_entries", MARCH)]
    assert scanned == ["stock_entries"]


def test_unchanged_master_data_skips_drift_check_for_lines_from_filtered_source(
    make_books, warehouse, monkeypatch
):
    books = make_books(sale_docs=[make_sale(1)], sale_doc_details=[line(1, 1, "TAP")])
    margins.store_sales_lines(
        books.using(sale_docs=books.sale_docs.filter("sale_doc_id = 1")), warehouse
    )
    monkeypatch.setattr(
        arrivals, "attribute_drift", lambda *_: pytest.fail("the masters were compared")
    )
    assert arrivals.build_sales_change_detector(books, warehouse).changes(MARCH) == []
