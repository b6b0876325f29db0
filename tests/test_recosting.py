"""Tests that recomputing a year's costs makes a single pass over the stock entries."""

from __future__ import annotations

import pytest

from marginloom import codes
from marginloom.costing import movements
from marginloom.plans import arrivals, costs, upkeep
from marginloom.storage import tables
from tests.erp_rows import append_source_rows, make_stock_entry, good, values


@pytest.fixture
def books(make_books, warehouse):
    """Return Books with TAP purchased at 5 in 2025 and 7 in 2026, and cost history stored for both years."""
    purchases = [
        make_stock_entry(year, f"{year}-03-01", codes.PURCHASE, ("TAP", 1, cost))
        for year, cost in ((2025, 5), (2026, 7))
    ]
    books = make_books(item_master=[good("TAP")], stock_entries=purchases)
    costs.store_cost_history(books, warehouse)
    return books


def test_recosting_skips_checksums_when_source_files_are_unchanged(
    books, warehouse, monkeypatch
):
    monkeypatch.setattr(
        arrivals,
        "monthly_checksums",
        lambda _: pytest.fail("the checksums were taken again"),
    )
    assert values(
        costs.store_cost_history(books, warehouse, 2026).filter("month = 3"),
        "unit_cost",
    ) == [7]
    assert upkeep.find_stale_partitions(books, warehouse) == []


def test_recosting_reuses_monthly_movements_from_staleness_check(
    books, warehouse, monkeypatch
):
    append_source_rows(
        books.data_dir,
        "stock_entries",
        [make_stock_entry(1, "2025-03-02", codes.PURCHASE, ("TAP", 1, 15))],
    )
    calls = []
    original_fn = movements.monthly_movements
    monkeypatch.setattr(
        movements,
        "monthly_movements",
        lambda entries: calls.append(entries) or original_fn(entries),
    )
    assert [
        stale.partition for stale in upkeep.refresh_stale_partitions(books, warehouse)
    ] == [(2025,), (2026,)]
    history_df = warehouse.read(tables.COST_HISTORY)
    assert values(history_df.filter("month = 3"), "year", "unit_cost") == [
        (2025, 10),
        (2026, 7),
    ]
    assert len(calls) == 1
