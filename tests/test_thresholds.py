"""Boundary tests for cost quality flags and tariff rules, with hand-computed expected values."""

from __future__ import annotations

from decimal import Decimal

from marginloom.functions.sql import literal_table
from marginloom.quality.flags import rate_cost_quality
from marginloom.transport.tariff import derive_tariff
from tests.erp_rows import order, values

# A valid baseline month for an item; each case overrides some values in the following month.
VALID_ROW = {
    "unit_cost": 100,
    "erp_cost": 100,
    "charge_cost": 5,
    "closing_qty": 1,
    "closing_value": 100,
    "bought_qty": 0,
    "pure_value": 0,
    "charge_value": 0,
}
CASES = {
    "sound": ({}, "", "VERDE"),
    "sold out": ({"closing_qty": 0}, "", "VERDE"),
    "negative": ({"closing_qty": -0.01}, "Q9", "ROSSO"),
    "5% off the ERP": ({"unit_cost": 105}, "", "VERDE"),
    "further off the ERP": ({"unit_cost": 94.99}, "Q1", "GIALLO"),
    "charges gone": ({"charge_cost": 0}, "Q3", "GIALLO"),
    "15% up": ({"unit_cost": 115, "erp_cost": 115}, "", "VERDE"),
    "further up": ({"unit_cost": 115.01, "erp_cost": 115}, "Q5", "GIALLO"),
    "bought 15% dearer": (
        {"bought_qty": 2, "pure_value": 200, "charge_value": 30},
        "",
        "VERDE",
    ),
    "bought dearer still": (
        {"bought_qty": 2, "pure_value": 200, "charge_value": 30.02},
        "Q6",
        "GIALLO",
    ),
    "25% below the list": (
        {"bought_qty": 1, "pure_value": 75, "charge_value": 25},
        "",
        "VERDE",
    ),
    "further below the list": (
        {"bought_qty": 1, "pure_value": 74.99, "charge_value": 25},
        "Q12",
        "GIALLO",
    ),
    "unconverted": ({}, "Q4", "ROSSO"),
    "unmapped": ({}, "Q11", "GIALLO"),
    "20% off the ERP": ({"unit_cost": 120}, "Q1,Q5", "GIALLO"),
    "far off and negative": (
        {"unit_cost": 120.01, "closing_qty": -1},
        "Q9,Q1,Q5",
        "ROSSO",
    ),
    "free in the ERP": ({"erp_cost": 0}, "", "VERDE"),
}


def test_quality_flags_are_raised_only_beyond_threshold(spark):
    rows = [
        (item, 2026, month, *metrics.values())
        for item, (overrides, _, _) in CASES.items()
        for month, metrics in [(1, VALID_ROW), (2, VALID_ROW | overrides)]
    ]
    history_df = literal_table(spark, ["item", "year", "month", *VALID_ROW], rows)
    anomalies_df = literal_table(
        spark,
        ["item", "year", "month", "unconverted", "unmapped"],
        [("unconverted", 2026, 2, True, False), ("unmapped", 2026, 2, False, True)],
    )
    prices_df = literal_table(
        spark, ["item", "price_eur"], [(item, 100) for item in CASES]
    )
    rated_rows = (
        rate_cost_quality(history_df, anomalies_df, prices_df)
        .filter("month = 2")
        .collect()
    )
    assert {row.item: (row.flags, row.level) for row in rated_rows} == {
        item: case[1:] for item, case in CASES.items()
    }
    assert [row.item for row in rated_rows if row.far_off_erp] == [
        "far off and negative"
    ]
    assert [row.item for row in rated_rows if row.erp_zero] == ["free in the ERP"]


def test_tariff_rules_require_min_shipments_and_min_channel_cost_deviation(
    spark, make_books
):
    shipment_groups = [
        ("ITALIA", 0, "none", 4, "3"),
        ("ITALIA", 1, "none", 5, "4"),
        ("ITALIA", 2, "none", 19, "5"),
        ("ITALIA", 5, "none", 20, "6"),
        ("FRANCIA", 10, "none", 120, "20"),
        ("SPAGNA", 20, "none", 119, "30"),
        ("ITALIA", 30, "none", 200, "10"),
        ("ITALIA", 30, "dearer", 30, "11.51"),
        ("ITALIA", 30, "borderline", 30, "11.50"),
        ("ITALIA", 30, "rare", 29, "50"),
    ]
    columns = ["nation", "weight_from", "order_ref", "copies", "total"]
    shipments_df = literal_table(
        spark, columns, [(*group[:4], Decimal(group[4])) for group in shipment_groups]
    )
    channel_orders = [
        order(i, channel, picks=[{"channel": channel}])
        for i, channel in enumerate(["dearer", "borderline", "rare"])
    ]
    shipments_df = shipments_df.selectExpr(
        "*", "2026 AS year", "explode(sequence(1, copies))"
    )
    tariff_df = derive_tariff(
        shipments_df, make_books(sale_orders=channel_orders).sale_orders
    ).filter("weight_from <= 50")
    fallback_bands = [(1, 4), (2, 5), (5, 6), (10, 20), (20, 30), (30, 10), (50, 10)]
    assert values(tariff_df, "channel", "area", "weight_from", "cost") == [
        *(("*", "*", *band) for band in fallback_bands),
        ("*", "ESTERO", 10, 20),
        ("*", "ESTERO", 20, 30),
        ("*", "FRANCIA", 10, 20),
        ("*", "ITALIA", 5, 6),
        ("*", "ITALIA", 30, 10),
        ("dearer", "ITALIA", 30, 11.51),
    ]
