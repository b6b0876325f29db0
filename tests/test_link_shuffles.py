"""Tests that linking and reconciliation avoid unnecessary shuffles and prune unused columns."""

from __future__ import annotations

import re

import pytest

from marginloom import codes
from marginloom.functions.periods import Span
from marginloom.plans import datasets, reports
from marginloom.reconciliation import facts
from tests.erp_rows import (
    derived,
    make_stock_entry,
    good,
    line,
    order,
    make_sale,
    values,
)
from tests.test_task_sizes import get_final_plan


def get_shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)#", get_final_plan(df))


@pytest.fixture
def shipped(make_books):
    """Books with shipments that have one, two or no candidate orders; the last shipment shares an ID with an order."""
    return make_books(
        item_master=[good("TAP")],
        sale_docs=[make_sale(70), make_sale(80, "2026-03-20")],
        sale_doc_details=[line(70, 1, "TAP"), line(80, 1, "TAP")],
        sale_orders=[order(7, "70"), order(8, "80", "2026-03-09")],
        cross_references=[derived(7, 1, 0), derived(7, 2, 0)],
        stock_entries=[
            make_stock_entry(1, "2026-03-10", codes.SHIPMENT, ("TAP", 1, 0, 7)),
            make_stock_entry(2, "2026-03-10", codes.SHIPMENT, ("TAP", 1, 0, 8)),
            make_stock_entry(3, "2026-03-10", codes.SHIPMENT, ("TAP", 1, 0, 8)),
            make_stock_entry(7, "2026-03-10", codes.SHIPMENT, ("TAP", 1)),
        ],
    )


def test_shipments_are_not_shuffled_by_entry_id_after_invoice_join(
    shipped, sql_settings
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "entry_id" not in get_shuffle_keys(shipped.shipment_links)
    assert values(shipped.shipment_links, "entry_id", "invoice_id") == [
        (1, 70),
        (2, 70),
        (3, 80),
        (7, None),
    ]


def test_reconciliation_stages_only_cost_columns_of_sales_lines(shipped, monkeypatch):
    staged_columns = set()
    original_stage = datasets.stage

    def stage_spy(df, name):
        staged_columns.update(df.columns)
        return original_stage(df, name)

    monkeypatch.setattr(datasets, "stage", stage_spy)
    reports.reconcile_periods(shipped, [Span(2026, 3, 3)])
    assert "cogs" in staged_columns and not staged_columns & {
        "revenue",
        "unit_weight",
        "channel",
    }


def test_order_selection_shuffles_only_shipments_with_multiple_candidates(
    shipped, sql_settings
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unambiguous = shipped.using(
        stock_entries=shipped.stock_entries.filter("entry_id <> 2")
    )
    assert not re.search(
        r"Exchange hashpartitioning\(entry_id#\w+, customer",
        get_final_plan(unambiguous.shipment_orders),
    )

    duplicated = {
        name: getattr(shipped, name).union(getattr(shipped, name))
        for name in ("stock_entries", "sale_orders")
    }
    for books in (
        shipped,
        shipped.using(**duplicated),
        shipped.using(sale_orders=duplicated["sale_orders"]),
    ):
        actual = values(books.shipment_orders, "entry_id", "route", "order_id")
        assert actual == [(1, 1, 7), (2, 1, 7), (3, 2, 8), (7, None, None)]


def test_invoice_aggregation_and_open_order_join_share_partitioning(
    spark, sql_settings
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cogs = spark.range(6).selectExpr(
        "id div 2 AS sale_doc_id", "2026 AS year", "3 AS month", "id AS cogs"
    )
    spans = spark.range(1, 2).selectExpr(
        "id AS invoice_id", "2026 * 12 AS open_from", "2026 * 12 + 3 AS open_through"
    )
    (unshipped_df,) = facts.build_unshipped_facts(cogs, spans).frames
    assert get_shuffle_keys(unshipped_df) == ["sale_doc_id", "sale_doc_id"]
    assert values(unshipped_df, "ends_from", "cogs_not_shipped") == [(3, 5), (4, 5)]
