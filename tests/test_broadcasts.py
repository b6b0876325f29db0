"""Test that tables that grow with business volume are not broadcast via the driver, regardless of file size."""

from __future__ import annotations

import re

import pytest

from marginloom import Month
from marginloom.operators import joins
from marginloom.plans.arrivals import build_sales_change_detector
from tests.erp_rows import good, kit, line, make_sale, values
from tests.test_plans import get_executed_plan

MARCH, APRIL = Month(2026, 3), Month(2026, 4)


@pytest.fixture
def kits(spark, make_books):
    """Build a kit with three leaves: A's cost becomes invalid in April, B's starts in April, and C has no cost."""
    costs = spark.sql(
        "VALUES ('A', 2026, 1, 5.0), ('A', 2026, 4, 0.0), ('B', 2026, 4, 2.0) AS costs(item, year, month, cost)"
    )
    books = make_books(item_master=[kit("KIT", ("A", 1), ("B", 1), ("C", 1))])
    return books.using(months=[MARCH, APRIL], source_costs=costs)


def test_forward_filled_costs_are_not_broadcast_in_kit_leaf_join(kits):
    exceptions = kits.cost_exceptions
    assert not re.search(r"BroadcastHashJoin \[leaf", get_executed_plan(exceptions))
    assert values(
        exceptions, "item", "month", "culprit", "exception_type", "valid_leaves"
    ) == [
        ("A", 4, "", "COSTO_NON_VALIDO", None),
        ("KIT", 3, "", "KIT_INCOMPLETO", 1),
        ("KIT", 3, "B", "COSTO_MANCANTE", None),
        ("KIT", 3, "C", "COSTO_MANCANTE", None),
        ("KIT", 4, "", "KIT_INCOMPLETO", 1),
        ("KIT", 4, "A", "COSTO_NON_VALIDO", None),
        ("KIT", 4, "C", "COSTO_MANCANTE", None),
    ]


def test_kits_are_deduplicated_when_selecting_stock_items(kits):
    assert re.search(
        r"Aggregate\(keys?=\[item#\d+\], functions=\[\]",
        get_executed_plan(kits.cost_exceptions),
    )


@pytest.fixture
def sales(make_books):
    """Build two sales documents in March and six in April."""
    return make_books(
        item_master=[good("TAP")],
        sale_docs=[
            make_sale(doc_id, "2026-03-10" if doc_id < 2 else "2026-04-10")
            for doc_id in range(8)
        ],
        sale_doc_details=[line(doc_id, 1, "TAP") for doc_id in range(8)],
    )


@pytest.mark.parametrize(("most_rows", "is_broadcast"), [(1, False), (2, True)])
def test_selected_documents_are_broadcast_only_within_row_limit(
    sales, monkeypatch, most_rows, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_rows)
    for filtered_books in (
        sales.using(months=[MARCH]),
        sales.using(sale_docs=sales.sale_docs.filter("sale_doc_id < 2")),
    ):
        assert (
            "Broadcast" in get_executed_plan(filtered_books.chosen_lines)
        ) == is_broadcast
        assert values(filtered_books.chosen_lines, "sale_doc_id") == [0, 1]


def test_semi_join_prefilter_is_skipped_when_most_documents_are_selected(sales):
    for filtered_books in (
        sales.using(months=[APRIL]),
        sales.using(sale_docs=sales.sale_docs.filter("sale_doc_id >= 2")),
    ):
        assert "LeftSemi" not in get_executed_plan(filtered_books.sales_lines)
        assert any(
            "sale_doc_details" in file
            for file in filtered_books.sales_lines.inputFiles()
        )
        assert values(filtered_books.sales_lines, "sale_doc_id") == [2, 3, 4, 5, 6, 7]


def test_line_checksums_avoid_broadcast_and_are_independent_of_other_months(
    sales, warehouse
):
    single_month_df, multi_month_df = (
        build_sales_change_detector(sales.using(months=months), warehouse).values()[
            "sale_doc_details"
        ]
        for months in ([MARCH], [MARCH, APRIL])
    )
    assert "Broadcast" not in get_executed_plan(multi_month_df)
    assert values(single_month_df, "sale_doc_id") == [0, 1]
    assert sorted(single_month_df.collect()) == sorted(
        multi_month_df.filter("month = 3").collect()
    )
