"""Test that monthly and yearly partitions go stale only when relevant ERP rows are inserted, updated or deleted."""

from __future__ import annotations

import shutil

import pytest

from marginloom import COMPONENTS, Books, Month, Warehouse, codes
from marginloom.plans import arrivals, costs, margins, upkeep
from marginloom.storage import tables
from tests.erp_rows import (
    append_source_rows,
    customer,
    make_stock_entry,
    erp_cost,
    good,
    kit,
    line,
    rule,
    make_sale,
    values,
    write_sources,
)
from tests.sql_check import assert_same_rows

DECEMBER = Month(2025, 12)
FEBRUARY = Month(2026, 2)
MARCH = Month(2026, 3)
LOADED_MONTHS = [DECEMBER, FEBRUARY, MARCH]
ONLY_COGS = COMPONENTS[:1]


def make_tap_item(qty_2026: int = 10, **columns: object) -> dict:
    balances = [
        {"fiscal_year": 2025, "opening_qty": 10},
        {"fiscal_year": 2026, "opening_qty": qty_2026},
    ]
    return good("TAP", balances=balances, **columns)


def make_purchase(entry_id: int, posting_date: str, **columns: object) -> dict:
    return make_stock_entry(
        entry_id, posting_date, codes.PURCHASE, ("TAP", 10, 150), **columns
    )


# A tap that costs 5 is sold for 100 once in December and twice in March. Nothing is sold in February.
DOCS = [make_sale(1, "2025-12-10"), make_sale(2), make_sale(3)]
LINES = [line(sale_doc_id, 1, "TAP") for sale_doc_id in (1, 2, 3)]
ERP_COSTS = [erp_cost("TAP", "2024-12-31", 5)]
SOURCES = {
    "item_master": [make_tap_item()],
    "erp_wap": ERP_COSTS,
    "sale_docs": DOCS,
    "sale_doc_details": LINES,
}


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    books = Books(
        spark,
        write_sources(tmp_path_factory.mktemp("erp"), **SOURCES),
        registry=ONLY_COGS,
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first-run")))
    costs.store_cost_history(books, warehouse)
    costs.prepare_costs(books, warehouse, LOADED_MONTHS)
    margins.run_margins(books.using(months=LOADED_MONTHS), warehouse).checked()
    return warehouse


@pytest.fixture
def stored(spark, first_run, tmp_path):
    """Return a copy of the warehouse with both years costed and all three months loaded."""
    return Warehouse(
        spark, str(shutil.copytree(first_run.root, tmp_path / "warehouse"))
    )


@pytest.fixture
def exported_again(make_books):
    """Return a factory that builds ``Books`` from a re-export of the ERP data, with optional table overrides."""
    return lambda **overrides: make_books(**(SOURCES | overrides)).using(
        registry=ONLY_COGS
    )


def test_equivalent_reexport_invalidates_nothing_and_is_read_once(
    exported_again, stored, monkeypatch
):
    books = exported_again(
        item_master=[make_tap_item(description="Chrome tap"), good("HOSE")],
        sale_docs=[*reversed(DOCS), make_sale(4, "2026-04-01")],
        sale_doc_details=[
            line(sale_doc_id, 1, "TAP", description="reworded")
            for sale_doc_id in (4, 3, 2, 1)
        ],
        stock_entries=[
            make_purchase(1, "2027-01-05"),
            make_purchase(2, "2026-02-01", cancelled=True),
        ],
    )
    versions_before = [
        stored.version(table) for table in tables.TABLES_BY_NAME.values()
    ]
    assert upkeep.refresh_stale_partitions(books, stored) == []
    assert [
        stored.version(table) for table in tables.TABLES_BY_NAME.values()
    ] == versions_before

    monkeypatch.setattr(
        arrivals,
        "monthly_checksums",
        lambda _: pytest.fail("the sources were read again"),
    )
    assert (
        upkeep.find_stale_partitions(books, Warehouse(stored.spark, stored.root)) == []
    )
    assert (
        upkeep.pending_sales(books, stored).isEmpty()
        and upkeep.pending_costs(books, stored).isEmpty()
    )


@pytest.mark.parametrize(
    "rows, years, change",
    [
        (
            {
                "stock_entries": [
                    make_purchase(1, "2026-05-01"),
                    make_purchase(2, "2026-02-01"),
                ]
            },
            [2026],
            "stock_entries in 2026-02",
        ),
        (
            {"erp_wap": [erp_cost("TAP", "2024-12-31", 6)]},
            [2025, 2026],
            "erp_wap in 2024-12",
        ),
        (
            {"item_master": [make_tap_item(qty_2026=0)]},
            [2026],
            "item_master in 2026-01",
        ),
        (
            {"item_master": [make_tap_item(opening_override={"pure_cost": 30})]},
            [2026],
            "opening_override in 2026-01",
        ),
    ],
)
def test_costing_input_change_invalidates_affected_and_later_years(
    exported_again, stored, rows, years, change
):
    expected = [("cost_history", (year,), [change]) for year in years]
    assert upkeep.find_stale_partitions(exported_again(**rows), stored) == expected


def test_late_arriving_purchase_warns_from_its_month_and_is_previewed_and_applied(
    exported_again, stored, caplog
):
    books = exported_again(stock_entries=[make_purchase(1, "2026-03-01")])
    costs.with_fresh_costs(books.using(months=[FEBRUARY]), stored)
    assert "was costed before" not in caplog.text
    costs.with_fresh_costs(books.using(months=[MARCH]), stored)
    assert "2026 was costed before a change of stock_entries in 2026-03" in caplog.text

    pending_df = upkeep.pending_costs(books, stored)
    assert values(pending_df, *pending_df.columns) == [
        ("TAP", 2026, month, 10, 20, 5, 10, 150) for month in range(3, 13)
    ]
    december_version = stored.version(tables.LINE_MARGINS, [DECEMBER])
    upkeep.refresh_stale_partitions(books, stored)
    assert values(stored.read(tables.LINE_MARGINS), "sale_doc_id", "mdc1") == [
        (1, 95),
        (2, 90),
        (3, 90),
    ]
    assert stored.version(tables.LINE_MARGINS, [DECEMBER]) == december_version
    assert upkeep.find_stale_partitions(books, stored) == []


def test_refresh_of_updated_moved_and_late_documents_matches_full_recompute(
    exported_again, stored
):
    books = exported_again(
        sale_docs=[
            make_sale(1, "2026-02-10"),
            make_sale(2),
            make_sale(3),
            make_sale(4),
        ],
        sale_doc_details=[
            line(1, 1, "TAP"),
            line(2, 1, "TAP", qty=2),
            line(3, 1, "TAP"),
            line(4, 1, "TAP", amount=7),
        ],
    )
    changed_sources = ("sale_doc_details", "sale_docs")
    assert upkeep.find_stale_partitions(books, stored) == [
        (
            "sales_lines",
            month,
            [
                f"{source} in {month.year}-{month.month:02d}"
                for source in changed_sources
            ],
        )
        for month in LOADED_MONTHS
    ]
    assert values(
        upkeep.pending_sales(books, stored),
        "sale_doc_id",
        "month",
        "change",
        "revenue_after",
    ) == [
        (1, 2, "ADDED", 100),
        (1, 12, "REMOVED", 0),
        (2, 3, "CHANGED", 100),
        (4, 3, "ADDED", 7),
    ]

    upkeep.refresh_stale_partitions(books, stored)
    line_margins = stored.read(tables.LINE_MARGINS)
    assert_same_rows(line_margins, books.line_margins.select(line_margins.columns))
    assert values(stored.read(tables.MARGIN_CONTROL), "month", "mdc1") == [
        (2, 95),
        (3, 187),
        (12, 0),
    ]
    assert values(stored.read(tables.COMPONENT_LINES), "month") == [2, 3, 3, 3]
    assert upkeep.find_stale_partitions(books, stored) == []


def test_bom_change_recertifies_costs_before_monthly_run(exported_again, stored):
    books = exported_again(
        item_master=[make_tap_item(), kit("PAIR", ("TAP", 2))],
        sale_doc_details=[*LINES[:2], line(3, 1, "PAIR")],
    )
    assert values(
        margins.run_month(books, stored, *MARCH).checked().filter("month = 3"), "mdc1"
    ) == [95 + 90]
    expected_stale = [
        ("certified_costs", month, ["bills of materials"])
        for month in (DECEMBER, FEBRUARY)
    ]
    assert upkeep.find_stale_partitions(books, stored) == expected_stale


def test_customer_category_change_applies_new_commission(make_books, warehouse):
    sources = SOURCES | {
        "sale_docs": [
            make_sale(1, "2025-12-10", customer="C2"),
            make_sale(2),
            make_sale(3),
        ],
        "rate_rules": [
            rule(1, "COMMISSION", 10, channel="Shop"),
            rule(2, "COMMISSION", 20, channel="Market"),
        ],
    }
    margins.run_margins(
        make_books(**sources, parties=[customer(category="Shop")]), warehouse
    ).checked()

    books = make_books(
        **sources,
        parties=[customer(category="Market"), customer("C2", party_name="Renamed")],
    )
    stale_partitions = [
        stale
        for stale in upkeep.find_stale_partitions(books, warehouse)
        if stale.table == "sales_lines"
    ]
    assert stale_partitions == [("sales_lines", MARCH, ["parties in 2026-03"])]
    drift_df = upkeep.pending_masters(books, warehouse)
    assert values(drift_df, *drift_df.columns) == [
        (2026, 3, "parties", "C1", attribute, "Shop", "Market", 2, 200)
        for attribute in ("category", "channel")
    ]

    upkeep.refresh_stale_partitions(books, warehouse)
    assert values(warehouse.read(tables.LINE_MARGINS), "sale_doc_id", "mdc2") == [
        (1, 95),
        (2, 75),
        (3, 75),
    ]
    assert (
        upkeep.find_stale_partitions(books, warehouse) == []
        and upkeep.pending_masters(books, warehouse).isEmpty()
    )


def test_component_weight_change_and_gift_reclassification_invalidate_affected_months(
    make_books, warehouse
):
    def build_books(weight: int, category: str) -> Books:
        return make_books(
            sale_docs=[
                DOCS[0],
                make_sale(2, "2026-02-10", doc_type=codes.REPLACEMENT, customer="C2"),
                DOCS[2],
            ],
            sale_doc_details=[
                line(1, 1, "PAIR"),
                line(2, 1, "HOSE"),
                line(3, 1, "HOSE"),
            ],
            item_master=[good("TAP", gross_weight=weight), kit("PAIR", ("TAP", 2))],
            parties=[customer("C2", category=category)],
        )

    margins.store_sales_lines(build_books(1, "BTOB"), warehouse)
    stale_partitions = upkeep.find_stale_partitions(build_books(3, "RETAIL"), warehouse)
    assert [
        stale.changes for stale in stale_partitions if stale.table == "sales_lines"
    ] == [
        ["item_master in 2025-12"],
        ["parties in 2026-02"],
    ]


def test_closed_year_is_not_refreshed_but_is_still_reported_stale(
    exported_again, stored
):
    books = exported_again(sale_doc_details=LINES[1:])
    assert upkeep.refresh_stale_partitions(books, stored, from_year=2026) == []
    assert upkeep.find_stale_partitions(books, stored) == [
        ("sales_lines", DECEMBER, ["sale_doc_details in 2025-12"])
    ]


def test_failed_refresh_commits_nothing_and_leaves_partitions_stale(
    exported_again, stored, monkeypatch
):
    def raise_executor_lost(*_, **__):
        raise RuntimeError("executor lost")

    books = exported_again(sale_doc_details=LINES[:2])
    monkeypatch.setattr(margins, "store_margins", raise_executor_lost)
    with pytest.raises(RuntimeError, match="executor lost"):
        upkeep.refresh_stale_partitions(books, stored)
    stored.refresh()
    assert values(stored.read(tables.SALES_LINES), "sale_doc_id") == [1, 2, 3]
    assert [
        stale.partition for stale in upkeep.find_stale_partitions(books, stored)
    ] == [MARCH]


def test_cost_history_includes_files_added_after_first_read(exported_again, warehouse):
    books = exported_again()
    assert books.movements.isEmpty()
    append_source_rows(
        books.data_dir, "stock_entries", [make_purchase(1, "2026-03-01")]
    )
    assert values(
        costs.store_cost_history(books, warehouse, 2026).filter("month = 3"),
        "unit_cost",
    ) == [10]


def test_lines_stored_without_checksums_are_stale(exported_again, warehouse):
    books = exported_again()
    warehouse.replace(tables.SALES_LINES, books.sales_lines, [MARCH])
    assert ("sales_lines", MARCH, ["unknown inputs"]) in upkeep.find_stale_partitions(
        books, warehouse
    )
