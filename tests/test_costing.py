"""Tests for inventory costing against hand-calculated values."""

from __future__ import annotations

import datetime

import pytest

from marginloom import Settings
from marginloom.codes import PURCHASE, SHIPMENT
from marginloom.costing import rollforward
from marginloom.functions.sql import literal_table
from marginloom.plans import costs
from marginloom.storage import tables
from tests.erp_rows import make_stock_entry, good, kit, make_landed_file, values
from tests.sql_check import assert_same_rows


def make_erp_month(item: str, period_end: str, cost: object, qty: object = 0) -> dict:
    return {
        "item": item,
        "depot": "",
        "period_end": period_end,
        "wap_cost": cost,
        "closing_qty": qty,
        "opening_qty": 1,
    }


def balance(year: int, **columns: object) -> dict:
    return {"fiscal_year": year, "depot": "ATRI", **columns}


@pytest.fixture
def tap_books(make_books):
    """Stock history for a single item, TAP.

    2025 opens with 10 units at EUR 10, and 10 more are purchased at EUR 14 plus EUR 4 duty per unit. All units are
    sold before a late duty charge is posted. 2026 opens with 4 units.
    """
    return make_books(
        item_master=[
            good(
                "TAP",
                balances=[balance(2025, opening_qty=99), balance(2026, opening_qty=4)],
                bins=[{"fiscal_year": 2025, "opening_qty": 10}],
            )
        ],
        erp_wap=[
            make_erp_month("TAP ", "2024-11-30", 10),
            make_erp_month("TAP", "2024-12-31", 0),
            make_erp_month("TAP", "2025-12-31", 28),
        ],
        stock_entries=[
            make_stock_entry(
                1,
                "2025-02-03",
                PURCHASE,
                ("TAP", 10, 280),
                (" TAP", 0, 80),
                currency="USD",
                fixing=0.5,
            ),
            make_stock_entry(
                2, "2025-02-04", PURCHASE, ("TAP", 500, 1), cancelled=True
            ),
            make_stock_entry(3, "2025-03-05", SHIPMENT, ("TAP", 20)),
            make_stock_entry(4, "2025-05-06", PURCHASE, ("TAP", 0, 999)),
        ],
    )


def test_average_cost_rolls_forward_and_preserves_cost_split_across_years(tap_books):
    history_df = tap_books.cost_history.filter("year = 2025 OR month = 1")
    assert values(
        history_df,
        "year",
        "month",
        "closing_qty",
        "pure_cost",
        "charge_cost",
        "closing_value",
    ) == [
        (2025, 1, 10, 10, 0, 100),
        (2025, 2, 20, 12, 2, 280),
        (2025, 3, 0, 12, 2, 0),
        (2026, 1, 4, 24, 4, 112),
    ]
    assert values(
        tap_books.costs_as_of.filter("year = 2025 AND month = 12"),
        "cost",
        "months_back",
    ) == [(14, 9)]


def test_opening_override_applies_only_to_its_year(spark, tap_books):
    columns = ["item", "year", "qty", "pure_cost", "charge_cost"]
    override_df = literal_table(spark, columns, [("TAP", 2026, None, 7, None)])
    opening_df = rollforward.compute_opening_balances(
        tap_books.using(opening_overrides=override_df).stock_ledger
    )
    assert values(opening_df, "year", "qty", "pure_cost", "charge_cost") == [
        (2025, 10, 10, 0),
        (2026, 4, 7, 0),
    ]


def test_incremental_yearly_costing_matches_full_history(tap_books, warehouse):
    assert values(
        costs.store_cost_history(tap_books, warehouse, 2026, last_month=2),
        "month",
        "charge_cost",
    ) == [(1, 4), (2, 4)]
    costs.store_cost_history(tap_books, warehouse, 2025)
    costs.store_cost_history(tap_books, warehouse, 2026)
    assert_same_rows(warehouse.read(tables.COST_HISTORY), tap_books.cost_history)
    assert_same_rows(
        tap_books.using(settings=Settings(2020, 2027)).cost_history,
        tap_books.cost_history,
    )


def test_exceptions_open_resolve_and_reopen(spark, make_books, warehouse):
    books = make_books(
        item_master=[kit("SET", ("TAP", 2), (" TAP ", 1), ("HOSE", 1), (None, 1))]
    )

    def run_prepare_costs(day: int, hose_cost: int) -> list:
        source_df = literal_table(
            spark,
            ["item", "year", "month", "cost"],
            [("TAP", 2026, 1, 10), ("HOSE", 2026, 2, hose_cost), ("SET", 2026, 1, 1)],
        )
        control_df = costs.prepare_costs(
            books.using(source_costs=source_df),
            warehouse,
            run_at=datetime.datetime(2026, 4, day),
        )
        return values(
            control_df, "month", "stock_items", "kits", "open_exceptions", "status"
        )

    def read_hose_exceptions() -> list:
        return values(
            warehouse.read(tables.EXCEPTION_LOG).filter("culprit = 'HOSE'"),
            "state",
            "detected_at",
            "resolved_at",
        )

    assert (
        run_prepare_costs(1, hose_cost=0)
        == run_prepare_costs(2, hose_cost=0)
        == [(3, 1, 0, 3, "CON_ANOMALIE")]
    )
    assert read_hose_exceptions() == [("APERTA", "2026-04-01", None)]
    assert run_prepare_costs(3, hose_cost=5) == [(3, 2, 1, 0, "PRONTO")]
    assert read_hose_exceptions() == [("RISOLTA", "2026-04-01", "2026-04-03")]
    assert values(warehouse.read(tables.CERTIFIED_COSTS), "item", "cost") == [
        ("HOSE", 5),
        ("SET", 35),
        ("TAP", 10),
    ]
    run_prepare_costs(4, hose_cost=-1)
    assert read_hose_exceptions() == [("APERTA", "2026-04-04", None)]


def test_year_end_correction_defaults_to_dry_run_and_can_be_rolled_back(
    make_books, warehouse
):
    books = make_books(
        item_master=[
            good(item, balances=[balance(2025, book_qty=3)])
            for item in ("DECEMBER", "OLDER", "UNCOSTED")
        ],
        erp_wap=[
            make_erp_month("DECEMBER", "2025-12-31", 2, qty=-5),
            make_erp_month("OLDER", "2025-10-31", 4, qty=8),
            make_erp_month("UNCOSTED", "2025-10-31", None),
        ],
    )
    assert costs.correct_year_end(books, warehouse, 2025, "NEGATIVE").counts() == {
        "UPDATE": 1,
        "INSERT": 0,
    }
    assert not warehouse.has(tables.ERP_HISTORY_CORRECTED)

    assert costs.correct_year_end(
        books, warehouse, 2025, "ALL", apply=True
    ).counts() == {"UPDATE": 1, "INSERT": 1}
    december_df = warehouse.read(tables.ERP_HISTORY_CORRECTED).filter("month = 12")
    assert values(
        december_df, "item", "opening_qty", "closing_qty", "closing_value", "cost"
    ) == [
        ("DECEMBER", 1, 3, 6, 2),
        ("OLDER", 3, 3, 12, 4),
    ]
    with pytest.raises(ValueError, match="2024"):
        costs.undo_year_end(warehouse, 2024)
    for _ in range(2):
        assert_same_rows(costs.undo_year_end(warehouse, 2025), books.erp_history)


def test_valuation_report_is_sorted_by_descending_absolute_difference(
    make_books, tmp_path
):
    report_lines = [
        f"{item};;1;MPP;{price};EUR;{price};PZ;"
        for item, price in [("TAP", 11), ("SET", 100), ("TAP", 4), ("NEW", 7)]
    ]
    books = make_books(
        item_master=[kit("SET", ("TAP", 2))],
        erp_wap=[make_erp_month("TAP", "2025-12-31", 10)],
        landed_files=[make_landed_file(1, "stock_report", "header", *report_lines)],
    )
    costs.write_valuation_report(books, str(tmp_path))

    def read_column(section: str, index: int) -> list[str]:
        files = sorted((tmp_path / section).glob("*.csv"))
        return [
            record.split(";")[index]
            for file in files
            for record in file.read_text().splitlines()[1:]
        ]

    assert read_column("detail", -2) == ["-80.0", "6.0", "-1.0", "0.0"]
    assert read_column("suspicious", 2) == ["SET", "TAP"]
    assert sorted(read_column("summary", 0)) == [
        "source",
        "source",
        "source",
        "total",
        "valuation",
    ]
