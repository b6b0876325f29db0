"""Tests that reruns preserve review decisions and that rates and costs respect effective dates.

The review requests are synthetic.
"""

from __future__ import annotations

import json

from marginloom import Month, codes
from marginloom.plans import costs, reruns, reviews
from marginloom.sources.landed import read_files
from marginloom.storage import tables
from tests.erp_rows import (
    customer,
    make_stock_entry,
    good,
    kit,
    make_landed_file,
    line,
    rule,
    make_sale,
    values,
)


def request(day: int, **fields: object) -> str:
    return json.dumps({"id": day, "at": f"2026-05-{day:02d}T09:00:00", **fields})


def test_repricing_preserves_newer_rule_edit_from_file(
    spark, make_books, warehouse, tmp_path
):
    books = make_books(
        landed_files=[
            make_landed_file(
                1, "requests", request(1, action="rule", rule_id=1, rate=10)
            )
        ]
    )
    (tmp_path / "newer").write_text(request(2, action="rule", rule_id=1, rate=20))
    reviews.apply_requests(
        books, warehouse, read_files(spark, str(tmp_path), "requests")
    )
    reruns.reprice_commissions(books, warehouse)
    assert values(warehouse.read(tables.COMMISSION_RULES), "rate") == [20]


def test_repeated_merge_does_not_suggest_removed_override(make_books, warehouse):
    balances = [{"fiscal_year": 2026, "opening_qty": 3, "last_cost": 6}]
    books = make_books(
        item_master=[good("TAP", balances=balances, opening_override={"pure_cost": 1})],
        landed_files=[
            make_landed_file(
                1, "requests", request(1, action="override", item="TAP", remove=True)
            )
        ],
    )
    for _ in range(2):
        assert reviews.merge_opening_overrides(books, warehouse).isEmpty()


def test_month_beyond_costed_year_range_includes_its_purchases(make_books, warehouse):
    books = make_books(
        item_master=[
            good("TAP", balances=[{"fiscal_year": 2027, "opening_qty": 1}]),
            kit("SET", ("TAP", 2)),
        ],
        erp_wap=[
            {"item": "TAP", "depot": "", "period_end": "2026-12-31", "wap_cost": 10}
        ],
        stock_entries=[
            make_stock_entry(1, "2026-12-01", codes.PURCHASE, ("TAP", 1, 10)),
            make_stock_entry(2, "2027-01-05", codes.PURCHASE, ("TAP", 1, 20)),
        ],
    )
    assert values(
        costs.prepare_costs(books, warehouse, [Month(2027, 1)]), "status"
    ) == ["PRONTO"]
    assert values(warehouse.read(tables.CERTIFIED_COSTS), "item", "cost") == [
        ("SET", 30),
        ("TAP", 15),
    ]


def test_legacy_cost_split_and_sales_extract_use_effective_rule_and_standard_cost(
    make_books,
):
    books = make_books(
        parties=[customer(category="WEB")],
        item_master=[good("TAP", item_type="100")],
        rate_rules=[
            rule(1, "COMMISSION", 99, channel="WEB", valid_from="2030-01-01"),
            rule(2, "COMMISSION", 15, channel="WEB"),
            rule(3, "COMMISSION", 16, channel="WEB", valid_from="2026-03-15"),
            rule(4, "LOGISTICS", 2, channel="SHOP"),
        ],
        item_type_rates=[
            {"item_type": "100", "duty": 3, "freight_home": 5, "freight_abroad": 8}
        ],
        standard_costs=[
            {"item": "TAP", "quarter_end": quarter_end, "standard_cost": cost}
            for quarter_end, cost in [("2025-12-31", 30), ("2026-03-31", 31)]
        ],
        sale_docs=[
            make_sale(1, "2026-03-14", country="it", store="SHOP"),
            make_sale(2, "2026-03-31", country="FR"),
            make_sale(
                3,
                "2026-04-01",
                country="IT",
                doc_type=codes.CREDIT_NOTE,
                credit_group="A",
            ),
        ],
        sale_doc_details=[
            line(doc_id, 1, "TAP", 2, legacy={"material": 40}) for doc_id in (1, 2, 3)
        ],
        sale_doc_shipping=[
            {
                "sale_doc_id": 1,
                "carrier": " Fast ",
                "ship_country": "it",
                "ship_province": "aa ",
            },
            {
                "sale_doc_id": 2,
                "carrier": "",
                "ship_country": "FR",
                "ship_province": "AA",
            },
        ],
        provinces=[{"province": "AA", "region": "North"}],
    )
    assert values(
        books.legacy_cost_split,
        "sale_doc_id",
        "commission",
        "freight",
        "duty",
        "standard_material",
    ) == [
        (1, 15, 5, 0, 60),
        (2, 16, 8, 0, 60),
        (3, 16, 5, 0, 62),
    ]
    columns = (
        "sale_doc_id",
        "carrier",
        "ship_province",
        "region",
        "cost_of_sales",
        "commercial_charges",
    )
    assert values(books.sales_extract, *columns) == [
        (1, "Fast", "AA", "North", 42, 20),
        (2, None, "FR", None, 40, 24),
        (3, None, None, None, -40, -21),
    ]
