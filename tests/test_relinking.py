"""A stored order bridge follows its sources, and only what a change can reach is linked again."""

from __future__ import annotations

import logging
import random

import pytest

from marginloom import Books, codes
from marginloom.links import relinking
from marginloom.operators.watermarks import changed_blocks, compute_watermark
from marginloom.plans import links, upkeep
from marginloom.storage import tables
from tests.erp_rows import (
    append_source_rows,
    customer,
    derived,
    make_stock_entry,
    order,
    make_sale,
    values,
)
from tests.sql_check import Definitions, assert_same_rows

# Far enough apart for each id to have a block of its own, so that no change is covered by a neighbour's.
STEP = 1000


def random_source_rows(draw: random.Random, ids: range) -> dict[str, list[dict]]:
    """Orders that reach an invoice by number, by reference, through a delivery note, or through another payer."""
    rows = {"sale_orders": [], "sale_docs": [], "cross_references": [], "parties": []}
    for number in ids:
        order_id, note_id, invoice_id, buyer = (
            *((3 * number + kind) * STEP for kind in range(3)),
            f"C{number}",
        )
        payer = draw.choice([buyer, f"P{number}"])
        rows["sale_orders"].append(
            order(
                order_id,
                f" {invoice_id}" if number % 3 == 0 else "26/1",
                customer=buyer,
            )
        )
        rows["sale_docs"].append(
            make_sale(invoice_id, f"2026-03-{draw.randint(10, 20)}", customer=payer)
        )
        rows["parties"].append(customer(buyer, invoicing_customer=f"P{number}"))
        if number % 3:
            origin = order_id if number % 3 == 1 else note_id
            rows["cross_references"] += [
                derived(origin, invoice_id, codes.REF_INVOICE)
            ] * draw.randint(1, 2)
        if number % 3 == 2:
            rows["cross_references"].append(
                derived(order_id, note_id, codes.REF_DELIVERY_NOTE)
            )
    return rows


def test_after_any_arrivals_edits_and_removals_the_bridge_equals_one_built_afresh(
    make_books, warehouse, caplog
):
    draw = random.Random(0)
    everything = random_source_rows(draw, range(600))

    def snapshot() -> Books:
        present = {
            name: [row for row in rows if draw.random() > 0.04]
            for name, rows in everything.items()
        }
        edits = {
            "sale_docs": {"doc_date": "2026-04-01"},
            "sale_orders": {"order_no": None},
        }
        for name, edit in edits.items():
            present[name] = [
                row | edit if draw.random() < 0.03 else row for row in present[name]
            ]
        return make_books(**present)

    links.store_order_bridge(snapshot(), warehouse)
    for books in (snapshot(), snapshot()):
        with caplog.at_level(logging.INFO, links.__name__):
            bridge = links.refresh_order_bridge(books, warehouse)
        assert_same_rows(
            bridge, Definitions(books.data_dir).table("order_invoice_bridge")
        )
    relinked = [
        record.args[0] for record in caplog.records if "orders again" in record.message
    ]
    assert len(relinked) == 2 and all(100 < count < 300 for count in relinked)


def test_sources_that_have_not_changed_are_not_linked_again(
    make_books, warehouse, monkeypatch
):
    books = make_books(**random_source_rows(random.Random(1), range(3)))
    links.store_order_bridge(books, warehouse)
    version = warehouse.version(tables.ORDER_BRIDGE)

    append_source_rows(
        books.data_dir, "sale_docs", [make_sale(77, doc_type=codes.REPLACEMENT)]
    )
    assert upkeep.find_stale_partitions(books, warehouse) == [
        ("order_bridge", (), ["sale_docs"])
    ]
    links.refresh_order_bridge(books, warehouse)

    monkeypatch.setattr(
        relinking,
        "bridge_watermark",
        lambda sources: pytest.fail("the same files were read again"),
    )
    assert links.refresh_order_bridge(books, warehouse).count() == 3
    assert warehouse.version(tables.ORDER_BRIDGE) == version


def test_a_years_links_know_that_an_invoice_arrived_after_them(
    make_books, warehouse, caplog
):
    shipment = make_stock_entry(1, "2026-03-05", codes.SHIPMENT, ("TAP", 1, 0, 10))
    books = make_books(sale_orders=[order(10, "7")], stock_entries=[shipment])
    links.store_all_links(books, warehouse)
    assert upkeep.find_stale_partitions(books, warehouse) == []

    append_source_rows(books.data_dir, "sale_docs", [make_sale(7)])
    assert values(
        links.with_stored_links(books, warehouse, [2026]).shipment_links, "invoice_id"
    ) == [None]
    assert "the links of 2026 were stored before a change of sale_docs" in caplog.text
    assert upkeep.refresh_stale_partitions(books, warehouse) == [
        ("shipment_links", (2026,), ["sale_docs"])
    ]
    assert values(warehouse.read(tables.SHIPMENT_LINKS), "invoice_id") == [7]
    assert upkeep.find_stale_partitions(books, warehouse) == []


def test_a_watermark_notices_repeated_rows_and_a_value_that_moves_to_another_column(
    spark,
):
    def watermark(*rows: str):
        return compute_watermark(
            {
                "table": spark.sql(
                    f"SELECT * FROM VALUES {', '.join(rows)} AS t(key, a, b)"
                )
            }
        )

    then = watermark(
        "(-1, 1, 1)",
        "(0, 1, NULL)",
        "(256, 1, 1)",
        "(256, 1, 1)",
        "(512, 1, 1)",
        "(513, 2, 2)",
    )
    now = watermark(
        "(0, NULL, 1)",
        "(256, 2, 2)",
        "(256, 2, 2)",
        "(513, 2, 2)",
        "(512, 1, 1)",
        "(768, 1, 1)",
    )
    assert values(changed_blocks(then, now), "block") == [-1, 0, 1, 3]
