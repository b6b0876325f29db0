"""Tests for opening overrides, costing and year-end corrections across multiple fiscal years."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from marginloom import Books, Settings, codes
from marginloom.functions.periods import Span
from marginloom.functions.sql import literal_table
from marginloom.plans import costs, fiscal_years, reports, reviews
from marginloom.plans.stored import with_stored_tables
from marginloom.storage import tables
from tests.erp_rows import (
    make_stock_entry,
    erp_cost,
    good,
    make_landed_file,
    values,
    write_sources,
)
from tests.sql_check import assert_same_rows


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    """Books with a 2026 opening override of two taps at 50 each, and ten hoses purchased for 100 in January 2027."""
    # Synthetic override request.
    request = {
        "id": 1,
        "at": "2027-01-10T09:00:00",
        "action": "override",
        "item": "TAP",
        "year": 2027,
        "cost": 9,
    }
    data_dir = write_sources(
        tmp_path_factory.mktemp("erp"),
        item_master=[
            good("TAP", opening_override={"qty": 2, "pure_cost": 50}),
            good(
                "SINK",
                balances=[
                    {"fiscal_year": 2025, "book_qty": 7},
                    {"fiscal_year": 2026, "book_qty": 4},
                ],
            ),
        ],
        erp_wap=[
            erp_cost("SINK", day, 2, -3)
            for day in ("2025-11-30", "2025-12-31", "2026-06-30")
        ],
        stock_entries=[
            make_stock_entry(1, "2027-01-05", codes.PURCHASE, ("HOSE", 10, 100))
        ],
        landed_files=[make_landed_file(1, "requests", json.dumps(request))],
    )
    return Books(spark, data_dir)


def test_advancing_current_year_leaves_closed_year_unchanged(books):
    history_df = books.using(settings=Settings(current_year=2027)).cost_history
    assert_same_rows(history_df.filter("year <= 2026"), books.cost_history)
    january_rows = values(
        history_df.filter("month = 1"), "item", "year", "closing_value"
    )
    assert january_rows == [("HOSE", 2027, 100), ("TAP", 2026, 100)]


def test_override_takes_precedence_in_its_year_and_costing_does_not_rewrite_other_years(
    books, warehouse
):
    fiscal_years.set_override(
        books, warehouse, "TAP", 2025, Decimal(1), Decimal(6), Decimal(2)
    )
    fiscal_years.cost_years_sequentially(books, warehouse, [2025, 2026])
    prior_partitions = [
        (table, [(2025,), (2026,)])
        for table in (tables.OPENING_OVERRIDES, tables.COST_HISTORY)
    ]
    versions_before = [warehouse.version(*spec) for spec in prior_partitions]

    fiscal_years.set_override(books, warehouse, "TAP", 2027, qty=Decimal(3))
    reviews.merge_opening_overrides(books, warehouse, accept_suggestions=False)
    fiscal_years.cost_years_sequentially(books, warehouse, [2027])
    summary_df = fiscal_years.summary(books, warehouse, range(2025, 2028))
    assert values(
        summary_df,
        "item",
        "year",
        "overridden",
        "opening_qty",
        "closing_value",
        "charge_cost",
    ) == [
        ("HOSE", 2027, False, 0, 100, 0),
        ("TAP", 2025, True, 1, 8, 2),
        ("TAP", 2026, True, 2, 100, 0),
        ("TAP", 2027, True, 3, 27, 0),
    ]
    assert [warehouse.version(*spec) for spec in prior_partitions] == versions_before
    assert values(fiscal_years.set_override(books, warehouse, "TAP", 2026), "year") == [
        2025,
        2027,
    ]


def test_upsert_rejects_duplicate_overrides_for_same_item_and_year(
    spark, books, warehouse
):
    duplicates_df = literal_table(
        spark, ["item", "year", "qty"], [("TAP", 2027, 1), ("TAP", 2027, 2)]
    )
    with pytest.raises(ValueError, match="TAP in 2027"):
        fiscal_years.upsert_overrides(books, warehouse, duplicates_df)


def test_period_uses_stock_from_its_own_year_whether_stored_or_computed(
    books, warehouse
):
    def get_closing_stock(books: Books) -> list:
        measures_df = reports.reconcile_periods(books, [Span(2027, 1, 1)])
        return values(measures_df.filter("measure = 'our_closing'"), "value")

    costs.store_cost_history(books, warehouse)
    assert get_closing_stock(with_stored_tables(books, warehouse)) == [100]
    fiscal_years.set_override(books, warehouse, "TAP", 2027, Decimal(1), Decimal(11))
    costs.store_cost_history(books, warehouse, 2027)
    fiscal_years.set_override(books, warehouse, "TAP", 2027)
    assert get_closing_stock(with_stored_tables(books, warehouse)) == [111]
    with pytest.raises(ValueError, match="2024 is before the first costed year"):
        reports.cogs_bridge(books, Span(2024, 1, 12))


@pytest.mark.parametrize("undone", [(2025, 2026), (2026, 2025)])
def test_years_are_corrected_and_undone_independently(books, warehouse, undone):
    corrected = {2025: [(2025, 7)], 2026: [(2026, 4)]}
    original = {2025: [(2025, -3)], 2026: []}
    for year in (2025, 2026, 2025):
        costs.correct_year_end(books, warehouse, year, apply=True)
    other_months_version = warehouse.version(
        tables.ERP_HISTORY_CORRECTED, [(2025, 11), (2026, 6)]
    )
    effect_df = costs.summarize_correction_effect(warehouse)
    assert values(
        effect_df, "year", "stage", "negative_rows", "changed_rows", "december_qty"
    ) == [
        (2025, 0, 2, 0, -3),
        (2025, 1, 1, 1, 7),
        (2026, 0, 1, 0, 0),
        (2026, 1, 1, 1, 4),
    ]

    december_df = costs.undo_year_end(warehouse, undone[0]).filter("month = 12")
    assert values(december_df, "year", "closing_qty") == sorted(
        original[undone[0]] + corrected[undone[1]]
    )
    assert_same_rows(costs.undo_year_end(warehouse, undone[1]), books.erp_history)
    assert (
        warehouse.version(tables.ERP_HISTORY_CORRECTED, [(2025, 11), (2026, 6)])
        == other_months_version
    )


def test_correction_backfills_year_missing_from_stored_history(books, warehouse):
    costs.correct_year_end(
        books.using(erp_history=books.erp_history.filter("year = 2025")),
        warehouse,
        2025,
        apply=True,
    )
    costs.correct_year_end(books, warehouse, 2026, apply=True)
    history = values(
        warehouse.read(tables.ERP_HISTORY_CORRECTED), "year", "month", "closing_qty"
    )
    assert history == [(2025, 11, -3), (2025, 12, 7), (2026, 6, -3), (2026, 12, 4)]
