"""Tests for the month-end close and for invalidating stored results when their inputs change."""

from __future__ import annotations

import datetime
import shutil
from decimal import Decimal

import pytest

from marginloom import COMPONENTS, Books, Component, Month, Warehouse, codes
from marginloom.margins import pricing
from marginloom.plans import (
    closing,
    costs,
    fiscal_years,
    links,
    margins,
    reruns,
    reviews,
    upkeep,
)
from marginloom.plans.stored import with_prepared_costs, with_stored_tables
from marginloom.storage import tables
from tests.erp_rows import (
    append_source_rows,
    make_carrier_bill,
    make_stock_entry,
    erp_cost,
    good,
    kit,
    make_landed_file,
    line,
    order,
    rule,
    make_sale,
    tariff_file,
    values,
    write_sources,
)

DECEMBER, MARCH = Month(2025, 12), Month(2026, 3)


def sources() -> dict[str, list[dict]]:
    """Return source rows by table for TAP sales (revenue 100, cost 5) in December, March and April.

    The transport tariff is 5 per shipment, but carriers bill 8.
    """
    carrier_bill_lines = [
        "Anno;Mese;Tipo Spedizione;Peso;Totale",
        *["2026;1;SPEDIZIONE;1;8"] * 5,
    ]
    opening_balances = [
        {"fiscal_year": year, "opening_qty": 10} for year in (2025, 2026)
    ]
    return {
        "item_master": [
            good("TAP", balances=opening_balances, gross_weight=1),
            kit("SET", ("HOSE", 1)),
        ],
        "erp_wap": [erp_cost("TAP", "2024-12-31", 5)],
        "landed_files": [
            tariff_file(
                1,
                "*;*;0;9;5;2025-01-01;",
                "*;*;0;9;5;2026-01-01;",
                received_at="2099-01-01",
            ),
            make_landed_file(2, "carrier", *carrier_bill_lines),
            make_carrier_bill(3, "2026;3;Fast;IT;SPEDIZIONE;3;40"),
        ],
        "sale_orders": [order(30, "3"), order(40, "4")],
        "sale_docs": [
            make_sale(1, "2025-12-10"),
            make_sale(2, "2026-03-10"),
            make_sale(4, "2026-04-10"),
        ],
        "sale_doc_details": [
            line(sale_doc_id, 1, "TAP") for sale_doc_id in (1, 2, 3, 4)
        ],
    }


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    return Books(spark, write_sources(tmp_path_factory.mktemp("erp"), **sources()))


@pytest.fixture(scope="module")
def first_close(spark, books, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first-close")))
    costs.store_cost_history(books, warehouse)
    closing.close_months(books, warehouse, [DECEMBER, MARCH])
    return warehouse


@pytest.fixture
def closed(spark, first_close, tmp_path):
    """Return a copy of the warehouse after December and March were closed."""
    return Warehouse(
        spark, str(shutil.copytree(first_close.root, tmp_path / "warehouse"))
    )


@pytest.fixture
def with_late_documents(make_books):
    """Return books with late-arriving data: a March invoice with a carrier bill of 40, and the first HOSE purchase."""
    books = make_books(**sources())
    append_source_rows(
        books.data_dir,
        "sale_docs",
        [make_sale(3, "2026-03-30", created_at="2026-05-20")],
    )
    append_source_rows(
        books.data_dir,
        "stock_entries",
        [make_stock_entry(1, "2026-02-01", codes.PURCHASE, ("HOSE", 1, 2))],
    )
    return books


def read_published_margins(warehouse: Warehouse) -> list:
    margins_df = Warehouse(warehouse.spark, warehouse.root).read(tables.LINE_MARGINS)
    return values(margins_df, "sale_doc_id", "mdc1", "mdc3")


def test_reclosing_month_loads_late_documents_and_preserves_other_partitions(
    with_late_documents, closed
):
    costs.store_cost_history(with_late_documents, closed, 2026)
    unaffected_partitions = [
        (tables.COST_HISTORY, None),
        (tables.CERTIFIED_COSTS, [DECEMBER]),
        (tables.LINE_MARGINS, [DECEMBER]),
    ]
    versions_before = [closed.version(*spec) for spec in unaffected_partitions]

    result = closing.close_month(with_late_documents, closed, *MARCH)
    assert read_published_margins(closed) == [(1, 95, 90), (2, 95, 90), (3, 95, 55)]
    assert (
        result.line_count == 2
        and result.steps[0] == "prepare costs"
        and f"price {pricing.COGS}" in result.steps
    )
    assert values(result.status, "month", "mdc3", "kits", "status") == [
        (3, 145, 1, "PRONTO")
    ]
    assert set(values(closed.read(tables.EXCEPTION_LOG), "month", "state")) == {
        (3, "RISOLTA"),
        (12, "APERTA"),
    }
    assert [closed.version(*spec) for spec in unaffected_partitions] == versions_before


def test_failed_close_publishes_nothing(with_late_documents, closed):
    def price_with_error(lines_df):
        return lines_df.selectExpr(
            "*",
            *pricing.build_component_columns(
                "BROKEN", "raise_error('rate service down')", "''"
            ),
        )

    versions_before = [
        closed.version(table) for table in tables.TABLES_BY_NAME.values()
    ]
    registry = [
        COMPONENTS[0],
        Component("BROKEN", 1, "Other", lambda _: price_with_error),
    ]
    with pytest.raises(RuntimeError, match="BROKEN"):
        closing.close_month(
            with_late_documents.using(registry=registry), closed, *MARCH
        )
    closed.refresh()
    assert [
        closed.version(table) for table in tables.TABLES_BY_NAME.values()
    ] == versions_before


def test_late_invoice_matches_carrier_bill_and_is_repriced_for_new_bills_and_rates(
    make_books, warehouse
):
    books = make_books(**sources())
    links.store_order_bridge(books, warehouse)
    append_source_rows(
        books.data_dir,
        "sale_docs",
        [make_sale(3, "2026-03-30", created_at="2026-05-20")],
    )
    margins.run_month(books, warehouse, *MARCH).checked()
    transport_df = warehouse.read(tables.COMPONENT_LINES, [(pricing.TRANSPORT,)])
    assert values(transport_df, "sale_doc_id", "tier", "amount") == [
        (2, 1, 5),
        (3, 3, 40),
    ]

    assert upkeep.find_stale_partitions(books, warehouse) == []
    append_source_rows(
        books.data_dir,
        "landed_files",
        [make_carrier_bill(4, "2026;3;Other;IT;SPEDIZIONE;3;2")],
    )
    append_source_rows(books.data_dir, "rate_rules", [rule(1, "COMMISSION", 10)])
    assert upkeep.refresh_stale_partitions(books, warehouse) == [
        ("component_lines", (pricing.COMMISSION, *MARCH), ["rate_rules"]),
        ("component_lines", (pricing.PLATFORM_FEE, *MARCH), ["rate_rules"]),
        ("component_lines", (pricing.TRANSPORT, *MARCH), ["landed_files"]),
    ]
    assert read_published_margins(warehouse) == [(2, 95, 80), (3, 95, 43)]


@pytest.mark.parametrize("cost_again", [reruns.recost_year, costs.store_cost_history])
def test_run_month_refreshes_prepared_costs_after_year_is_recosted(
    books, warehouse, cost_again
):
    books = books.using(registry=COMPONENTS[:1])
    costs.prepare_costs(books, warehouse, [MARCH])
    fiscal_years.set_override(books, warehouse, "TAP", 2026, pure_cost=Decimal(30))
    cost_again(books, warehouse, 2026)
    assert values(margins.run_month(books, warehouse, *MARCH).checked(), "mdc1") == [70]
    assert values(warehouse.read(tables.CERTIFIED_COSTS), "cost") == [30]
    assert upkeep.find_stale_partitions(books, warehouse) == []


def test_report_ignores_stale_prepared_costs_after_new_stock_entries(
    make_books, warehouse, caplog
):
    books = make_books(**sources()).using(months=[MARCH])
    costs.store_certified_costs(books, warehouse)
    append_source_rows(
        books.data_dir,
        "stock_entries",
        [make_stock_entry(1, "2026-02-01", codes.PURCHASE, ("TAP", 10, 150))],
    )
    assert values(
        with_prepared_costs(
            with_stored_tables(books, warehouse), warehouse
        ).certified_costs,
        "cost",
    ) == [10]
    assert (
        "2026-03 is certified again: it was prepared before a change of stock_entries"
        in caplog.text
    )


def test_only_partitions_dependent_on_an_edit_are_invalidated_and_refreshed(
    books, closed
):
    assert upkeep.find_stale_partitions(books, closed) == []
    fiscal_years.set_override(books, closed, "TAP", 2026, pure_cost=Decimal(30))
    weight_band = Decimal(0), Decimal(9)
    reviews.set_tariff_rule(
        books, closed, datetime.date(2025, 1, 1), weight_band, Decimal(7), area="ITALIA"
    )
    assert upkeep.find_stale_partitions(books, closed) == [
        ("cost_history", (2026,), ["opening_overrides"]),
        ("component_lines", (pricing.TRANSPORT, *DECEMBER), ["tariff"]),
        ("component_lines", (pricing.TRANSPORT, *MARCH), ["tariff"]),
    ]

    assert upkeep.refresh_stale_partitions(books, closed, from_year=2026) == [
        ("cost_history", (2026,), ["opening_overrides"]),
        ("certified_costs", MARCH, ["cost_history"]),
        ("component_lines", (pricing.COGS, *MARCH), ["certified_costs"]),
        ("component_lines", (pricing.TRANSPORT, *MARCH), ["tariff"]),
    ]
    assert read_published_margins(closed) == [(1, 95, 90), (2, 70, 63)]
    assert [
        stale.partition for stale in upkeep.find_stale_partitions(books, closed)
    ] == [(pricing.TRANSPORT, *DECEMBER)]


def test_derived_tariff_replaces_matching_version_and_reprices_only_from_effective_date(
    books, closed, tmp_path
):
    unaffected_partitions = [(pricing.COGS,), (pricing.TRANSPORT, *DECEMBER)]
    version_before = closed.version(tables.COMPONENT_LINES, unaffected_partitions)
    for run_name in ("first", "second"):
        reruns.refresh_tariff(books, closed, str(tmp_path / run_name), 2026)
        assert read_published_margins(closed) == [(1, 95, 90), (2, 95, 87)]
        assert set(values(closed.read(tables.TARIFF), "valid_from", "cost")) == {
            ("2025-01-01", 5),
            ("2026-01-01", 8),
        }
    assert (
        closed.version(tables.COMPONENT_LINES, unaffected_partitions) == version_before
    )

    csv_lines = (tmp_path / "first" / "tariff.csv").read_text().splitlines()
    header_index = csv_lines.index(
        "canale;area;peso_da_kg;peso_a_kg;costo_eur;valido_dal;note"
    )
    assert header_index > 2 and all(
        comment.startswith("# ") for comment in csv_lines[:header_index]
    )
    assert (
        csv_lines[header_index + 1]
        == "*;*;1;2;8,00;2026-01-01;median of 5 shipments in 2026"
    )


def test_tariff_is_unchanged_for_year_without_carrier_bills(books, warehouse, tmp_path):
    reruns.refresh_tariff(books, warehouse, str(tmp_path / "tariff"), 2025)
    assert values(warehouse.read(tables.TARIFF), "valid_from", "cost") == [
        ("2025-01-01", 5),
        ("2026-01-01", 5),
    ]
