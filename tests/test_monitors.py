"""Tests for cost and stock monitors against hand-calculated results."""

from __future__ import annotations

import pytest

from marginloom import codes
from marginloom.codes import ADJUSTMENT, CREDIT_NOTE, PURCHASE, SHIPMENT
from marginloom.costing import queries as costing
from marginloom.quality import queries as quality
from tests.erp_rows import (
    make_stock_entry,
    erp_cost,
    good,
    kit,
    line,
    make_sale,
    values,
    write_sources,
)

YEARLY_AVERAGE = 11272194


def counted(
    item: str, balance_qty: object, bin_qty: object, last_cost: object = None
) -> dict:
    """Build an item record with 2026 opening quantities for its stock balance and bins."""
    balances = [
        {"fiscal_year": 2026, "opening_qty": balance_qty, "last_cost": last_cost}
    ]
    return good(
        item, balances=balances, bins=[{"fiscal_year": 2026, "opening_qty": bin_qty}]
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write sample stock and sales data and return its directory.

    TAP's cost rises from 10 to 12 in April. HOSE sells out in January. SEAL, SCREW and WASHER have no cost.
    """
    first_purchase = [
        ("TAP", 10, 100),
        ("HOSE", 5, 10),
        ("VALVE", 10, 100),
        ("PLUG", 10, 100),
        ("SINK", 10, 100),
    ]
    return write_sources(
        tmp_path_factory.mktemp("shop"),
        item_master=[
            *map(
                good,
                ("TAP", "HOSE", "VALVE", "PLUG", "SEAL", "SCREW", "WASHER", "BIDET"),
            ),
            good("SINK", valuation_type=YEARLY_AVERAGE),
            good(
                "SHELF",
                balances=[
                    {"fiscal_year": 2025, "last_cost": 4},
                    {"fiscal_year": 2026, "last_cost": 3},
                ],
            ),
            kit("SET", ("TAP", 1), ("SEAL", 1), ("SEAL ", 1), (" ", 1)),
            kit("PAIR", ("SEAL", 1), ("SCREW", 2)),
            kit("SPARES", ("SEAL", 1), ("WASHER", 1)),
            kit("REFILL", ("WASHER", 9)),
        ],
        stock_entries=[
            make_stock_entry(1, "2026-01-10", PURCHASE, *first_purchase),
            make_stock_entry(2, "2026-01-20", SHIPMENT, ("HOSE", 5), ("SINK", 10)),
            make_stock_entry(
                3, "2026-02-01", PURCHASE, ("SET", 1, 30), ("SINK", 10, 200)
            ),
            make_stock_entry(
                4,
                "2026-02-05",
                SHIPMENT,
                ("VALVE", 4),
                party=codes.FULFILMENT_WAREHOUSE,
            ),
            make_stock_entry(
                5,
                "2026-02-20",
                ADJUSTMENT,
                ("VALVE", 1),
                reason=codes.FULFILMENT_ARRIVAL,
            ),
            make_stock_entry(
                6,
                "2026-03-02",
                ADJUSTMENT,
                ("VALVE", 3),
                reason=codes.FULFILMENT_ARRIVAL,
            ),
            make_stock_entry(7, "2026-04-10", PURCHASE, ("TAP", 10, 140)),
            make_stock_entry(
                8, "2026-10-10", PURCHASE, ("VALVE", 10, 120), ("PLUG", 10, 119)
            ),
        ],
        erp_wap=[
            erp_cost("TAP", "2026-02-28", 9.5),
            erp_cost("TAP", "2026-03-31", 0),
            erp_cost("TAP", "2026-04-30", 20),
            erp_cost("BIDET", "2026-06-30", 7),
        ],
        sale_docs=[
            make_sale(1),
            make_sale(2, doc_type=CREDIT_NOTE, credit_group="A"),
            make_sale(3, doc_type=CREDIT_NOTE, credit_group="P"),
        ],
        sale_doc_details=[
            line(1, 1, "TAP", 2, 50, legacy={"material": 18}),
            line(1, 2, "HOSE", 1, 5),
            line(1, 3, "SET", 1, 80, legacy={"material": 25}),
            line(1, 4, "PAIR", 1, 20),
            line(1, 5, "SEAL", 3, 9),
            line(2, 1, "SCREW", 1, 4, legacy={"material": 1}),
            line(3, 1, "TAP", 1, 5, legacy={"material": 9}),
        ],
    )


@pytest.fixture(scope="module")
def year_end(tmp_path_factory) -> str:
    """Write year-end ERP cost history with mismatched opening stock counts and return the directory."""
    return write_sources(
        tmp_path_factory.mktemp("year-end"),
        item_master=[
            counted("A", 7, 7),
            counted("B", 3, 4),
            counted("C", 2, 2, last_cost=6),
            counted("D", 1, "1.001"),
            counted("E", 4, 4),
            counted("F", 4, 4),
            counted("G", 1, 1),
        ],
        stock_entries=[
            make_stock_entry(1, "2025-05-01", PURCHASE, ("E", 5, 50), ("F", 5, 50))
        ],
        erp_wap=[
            erp_cost("A", "2025-06-30", 8, -2),
            erp_cost("A", "2025-07-31", 9, -1),
            erp_cost("A", "2025-12-31", 10, 5, closing_value=50),
            erp_cost("A", "2026-01-31", 0, 5),
            erp_cost("B", "2025-01-31", 5, 3),
            erp_cost("B", "2025-12-31", "5.001", 3),
            erp_cost("D", "2025-12-31", 1, 1),
            erp_cost("E", "2025-12-31", "12.01", 1, closing_value=12),
            erp_cost("F", "2025-12-31", 12, 1, closing_value=12),
        ],
    )


def test_sold_without_cost_assigns_first_matching_diagnosis(spark, shop):
    assert values(
        quality.sold_without_cost(spark, shop),
        "item",
        "qty",
        "legacy_cost",
        "own_cost",
        "diagnosis",
    ) == [
        ("PAIR", 1, 0, None, "MISSING_COMPONENT"),
        ("SCREW", -1, -1, None, "NO_NET_SALE"),
        ("SEAL", 3, 0, None, "NO_COST"),
        ("SET", 1, 25, 30, "OWN_COST"),
        ("TAP", -1, -9, 10, "BY_RULE"),
    ]


def test_cost_is_stale_after_item_sells_out(spark, shop):
    stale_df = quality.stale_cost_sales(spark, shop)
    assert values(stale_df, "item", "cost_month", "months_back", "revenue") == [
        ("HOSE", "2026-01-01", 2, 5)
    ]


def test_leaf_impact_ranks_by_sold_kits_before_total_kits(spark, shop):
    march_df = quality.leaf_impact_ranking(spark, shop).filter(
        "year = 2026 AND month = 3"
    )
    assert values(
        march_df, "position", "leaf", "kits", "sold_kits", "blocked_kits"
    ) == [
        (1, "SEAL", 3, 2, ["PAIR", "SET", "SPARES"]),
        (2, "SCREW", 1, 1, ["PAIR"]),
        (3, "WASHER", 2, 0, ["REFILL", "SPARES"]),
    ]


def test_purchased_kit_is_reported_with_latest_stock(spark, shop):
    stocked_kits_df = quality.kits_with_stock(spark, shop)
    assert values(
        stocked_kits_df, "item", "month", "stock", "unit_cost", "component_count"
    ) == [("SET", 12, 1, 30, 3)]


def test_own_cost_trend_ten_percent_threshold_is_inclusive(spark, shop):
    trend_df = quality.own_cost_trend(spark, shop)
    assert values(
        trend_df, "item", "earlier_month", "earlier_cost", "current_cost", "pct"
    ) == [("VALVE", 9, 10, 11, 10)]


def test_material_cost_comparison_uses_latest_positive_erp_cost(spark, shop):
    costs_df = quality.material_cost_three_way(spark, shop).filter(
        "item IN ('TAP', 'HOSE')"
    )
    assert values(
        costs_df, "item", "qty", "our_cost", "erp_cost", "legacy_cost", "gap"
    ) == [
        ("HOSE", 1, 2, None, 0, 2),
        ("TAP", 1, 20, 9.5, 9, 11),
    ]


def test_in_transit_fulfilment_transfers_reconcile_next_month(spark, shop):
    balance_df = quality.fulfilment_transfer_balance(spark, shop)
    assert values(
        balance_df, "month", "out_qty", "in_qty", "gap_value", "gap_to_date"
    ) == [
        (2, 4, 1, 30, 3),
        (3, 0, 3, -30, 0),
    ]


def test_cost_card_lists_stock_months_and_components(spark, shop):
    cards = {
        card.item: card
        for card in quality.item_cost_cards(spark, shop).filter("year = 2026").collect()
    }
    assert (cards["HOSE"].months, cards["HOSE"].components) == ([(1, 0, 2)], [])
    assert cards["SET"].components == [("SEAL", 2, None), ("TAP", 1, 12)]
    assert (cards["SEAL"].months, cards["SEAL"].effective_cost) == ([], None)


def test_effective_cost_uses_valuation_method_then_fallbacks(spark, shop):
    assert values(
        costing.effective_item_cost(spark, shop), "item", "source", "cost"
    ) == [
        ("BIDET", "RISALITA_WAP", 7),
        ("HOSE", "RICALCOLO_APR", 2),
        ("PLUG", "RICALCOLO_APR", 10),
        ("SET", "RICALCOLO_APR", 30),
        ("SHELF", "MEDIO_LASTCOST", 4),
        ("SINK", "MEDIO_NOSTRO", 15),
        ("TAP", "RICALCOLO_APR", 12),
        ("VALVE", "RICALCOLO_APR", 10),
    ]


def test_erp_cost_trend_ignores_zero_costs_and_changes_below_threshold(spark, year_end):
    trend_df = quality.erp_cost_trend(spark, year_end)
    assert values(trend_df, "item", "earlier_month", "current_month", "pct") == [
        ("A", "2025-06-01", "2025-12-01", 25)
    ]


def test_watchlist_retains_items_with_past_negative_stock(spark, year_end):
    watchlist_df = quality.negative_stock_watchlist(spark, year_end)
    assert values(
        watchlist_df, "item", "year", "month", "is_negative", "negative_months"
    ) == [
        ("A", 2025, 6, True, 2),
        ("A", 2025, 7, True, 2),
        ("A", 2025, 12, False, 2),
        ("A", 2026, 1, False, 0),
    ]


def test_opening_stock_comparison_reports_only_differences_above_tolerance(
    spark, year_end
):
    comparison_df = costing.opening_stock_three_source(spark, year_end).filter(
        "item <= 'D'"
    )
    assert values(
        comparison_df, "item", "balance_qty", "bin_qty", "erp_qty", "diagnosis"
    ) == [
        ("A", 7, 7, 5, "ERP_DIFFERS"),
        ("B", 3, 4, 3, "BALANCES_VS_BINS"),
        ("C", 2, 2, 0, "ERP_ZERO"),
    ]


def test_correction_keeps_erp_cost_within_twenty_percent_of_purchase_cost(
    spark, year_end
):
    preview_df = costing.year_end_correction_preview(spark, year_end)
    assert values(preview_df, "item", "source", "cost", "delta_qty", "delta_value") == [
        ("A", "ERP", 10, 2, 20),
        ("C", "LAST_COST", 6, 2, 12),
        ("E", "MOVEMENTS", 10, 3, 28),
        ("F", "ERP", 12, 3, 36),
        ("G", "MISSING", None, 1, None),
    ]
