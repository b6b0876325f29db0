"""Tests for sales lines, cost components and margins against hand-calculated results."""

from __future__ import annotations

import json

import pytest

from marginloom import Component
from marginloom.codes import CREDIT_NOTE, FREIGHT_ITEM, REPLACEMENT
from marginloom.margins import pricing
from marginloom.margins.cases import compute_case_margins
from tests.erp_rows import (
    make_carrier_bill,
    customer,
    good,
    kit,
    line,
    order,
    rule,
    make_sale,
    tariff_file,
    values,
)

CASE_LINES = [
    {"line_no": 1, "item": "A", "qty": 10, "revenue": 1000},
    {"line_no": 2, "item": "B", "qty": 5, "revenue": 750},
    {"line_no": 3, "item": "C", "qty": 4, "revenue": 400},
]
CASE_COSTS = [
    {"item": "A", "year": 2025, "month": 1, "cost": 40},
    {"item": "A", "year": 2025, "month": 3, "cost": 42},
    {"item": "A", "year": 2025, "month": 4, "cost": 99},
    {"item": "B", "year": 2025, "month": 1, "cost": 90},
]


@pytest.mark.parametrize(
    ("rates", "margins"),
    [
        ({}, [(1, 580, 580, 580), (2, 300, 300, 300), (3, 400, 400, 400)]),
        (
            {"commission_percent": 12, "transport_per_unit": 3},
            [(1, 580, 460, 430), (2, 300, 210, 195), (3, 400, 352, 340)],
        ),
    ],
)
def test_worked_example(spark, tmp_path, rates, margins):
    path = tmp_path / "case.json"
    path.write_text(
        json.dumps(
            {
                "year": 2025,
                "month": 3,
                "lines": CASE_LINES,
                "costs": CASE_COSTS,
                **rates,
            },
            indent=2,
        )
    )
    assert (
        values(
            compute_case_margins(spark, str(path)), "line_no", "mdc1", "mdc2", "mdc3"
        )
        == margins
    )


def test_sales_lines_allocate_freight_negate_credit_notes_and_zero_replacement_revenue(
    make_books,
):
    books = make_books(
        parties=[customer("TRADE", category="BTOB")],
        sale_docs=[
            make_sale(1, shipping_charge=4),
            make_sale(2, doc_type=CREDIT_NOTE, project_code="3", shipping_charge=1),
            make_sale(3, shipping_charge=9),
            make_sale(4, doc_type=REPLACEMENT, tax_journal=None),
            make_sale(
                5,
                doc_type=REPLACEMENT,
                customer="TRADE",
                reason="KLSOSTA",
                project_code="3",
            ),
            make_sale(6, doc_type=REPLACEMENT, customer="TRADE", reason="ORDINARY"),
            make_sale(7, project_code=None),
            make_sale(8, customer="GROUPFR"),
        ],
        sale_doc_details=[
            *(
                line(1, 1, " A", amount=100),
                line(1, 2, "B", amount=200),
                line(1, 3, FREIGHT_ITEM, amount=6),
                line(1, 4, " ", amount=50),
            ),
            *(
                line(2, 1, "A", qty=2, amount=10),
                line(3, 1, "A", amount=5),
                line(3, 2, "B", qty=None, amount=-5),
            ),
            *(
                line(4, 1, FREIGHT_ITEM),
                *(line(sale_doc_id, 1, "A") for sale_doc_id in range(5, 9)),
            ),
        ],
    )
    assert values(books.sales_lines, "sale_doc_id", "item", "qty", "revenue") == [
        (1, "A", 1, 103.33),
        (1, "B", 1, 206.67),
        (2, "A", -2, -11),
        (3, "A", 1, 5),
        (3, "B", 0, -5),
        (4, FREIGHT_ITEM, 1, 0),
        (5, "A", 1, 0),
    ]


def test_commission_rules_rank_by_channel_area_type_and_date(make_books):
    books = make_books(
        parties=[customer(category="WEB")],
        item_master=[good("A", item_type="101")],
        rate_rules=[
            rule(1, "COMMISSION", 1, area="FRANCIA", item_type="101"),
            rule(2, "COMMISSION", 10, channel="WEB", recovery_pct=25),
            rule(3, "COMMISSION", 20, channel="WEB", area="ESTERO"),
            rule(
                4,
                "COMMISSION",
                30,
                channel="WEB",
                area="ESTERO",
                valid_from="2026-06-01",
            ),
        ],
        sale_docs=[
            make_sale(1),
            make_sale(2, country=" fr"),
            make_sale(3, "2026-06-01", country="FR"),
            make_sale(4, country="FR", customer="STRANGER"),
            make_sale(5, doc_type=CREDIT_NOTE, credit_group=None),
            make_sale(6, doc_type=CREDIT_NOTE, credit_group="A"),
            make_sale(7, doc_type=CREDIT_NOTE, credit_group="RC", country="FR"),
        ],
        sale_doc_details=[line(sale_doc_id, 1, "A") for sale_doc_id in range(1, 8)],
    )
    commissions_df = books.component_rows([pricing.COMMISSION])
    assert values(commissions_df, "sale_doc_id", "rule_id", "amount") == [
        (1, 2, 10),
        (2, 3, 20),
        (3, 4, 30),
        (4, 1, 1),
        (5, 2, -2.5),
        (6, 2, -10),
    ]


def test_transport_uses_highest_tier_and_allocates_by_value_then_weight_then_equally(
    make_books,
):
    books = make_books(
        item_master=[
            good("LIGHT", gross_weight=1),
            kit("HEAVY", ("LIGHT", 3), gross_weight=50),
        ],
        sale_docs=[
            make_sale(1),
            make_sale(2),
            make_sale(3, doc_type=REPLACEMENT),
            make_sale(4, doc_type=REPLACEMENT),
            make_sale(5, "2025-03-01"),
        ],
        sale_doc_details=[
            *(
                line(1, 1, "LIGHT", amount=100),
                line(1, 2, "LIGHT", amount=200),
                line(2, 1, "LIGHT"),
                line(5, 1, "LIGHT"),
            ),
            *(
                line(3, 1, "LIGHT"),
                line(3, 2, "HEAVY"),
                line(4, 1, "X"),
                line(4, 2, "Y"),
                line(4, 3, "Z"),
            ),
        ],
        sale_orders=[
            order(11, "1", picks=[{"estimate": 99}]),
            order(12, " 2", picks=[{"estimate": 7}, {"estimate": 8}, None]),
        ],
        landed_files=[
            tariff_file(1, "*;*;0;5;10;2026-01-01;"),
            make_carrier_bill(
                2, "2026;9;Fast;;Spedizione;1;30", "2026;3;Fast;;Rientro;2;77"
            ),
        ],
    )
    assert values(books.line_transport, "sale_doc_id", "tier", "amount") == [
        (1, 3, 10),
        (1, 3, 20),
        (2, 2, 8),
        (3, 1, 2.5),
        (3, 1, 7.5),
        *[(4, 1, 3.33)] * 3,
    ]


def test_legacy_cost_split_recomputes_costs_with_available_rates(make_books):
    legacy_costs = {"material": 11, "commission": 12, "platform": 13}
    books = make_books(
        parties=[customer(category="WEB")],
        item_master=[good("A", item_type="101"), good("B", item_type="102")],
        rate_rules=[rule(1, "COMMISSION", 10, channel="WEB")],
        item_type_rates=[
            {"item_type": "101", "duty": 3, "freight_abroad": 5},
            {"item_type": "102", "freight_home": 7},
        ],
        standard_costs=[
            {"item": "A", "quarter_end": "2025-12-31", "standard_cost": 30}
        ],
        sale_docs=[
            make_sale(1, shipping_charge=5, payment="CC"),
            make_sale(2, "2020-01-01"),
            make_sale(3, doc_type=CREDIT_NOTE, credit_group="RC"),
            make_sale(4, country="IT"),
        ],
        sale_doc_details=[
            line(1, 1, "A", qty=2, legacy=legacy_costs),
            line(2, 1, "A", legacy=legacy_costs),
            line(3, 1, "A", legacy=legacy_costs),
            line(4, 1, "B"),
        ],
    )
    fee_columns = (
        "commission",
        "platform_fee",
        "collection_fee",
        "duty",
        "freight",
        "recovered_freight",
    )
    assert values(
        books.legacy_cost_split,
        "sale_doc_id",
        *fee_columns,
        "standard_material",
        "monthly_material",
    ) == [
        (1, 10, 13, 1.2, 0, 5, 5, 60, 11),
        (2, 10, 0, 0, 3, 5, 0, 0, 11),
        (3, 0, 0, 0, 0, 0, 0, 0, 11),
        (4, 10, 0, 0, 0, 7, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("code", "level", "sign"), [("../up", 1, -1), ("FEE", 4, -1), ("FEE", 1, 0)]
)
def test_component_rejects_invalid_code_level_or_sign(code, level, sign):
    with pytest.raises(ValueError):
        Component(code, level, "Other", lambda books: None, sign)
