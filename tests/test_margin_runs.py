"""Tests for monthly margin runs and reruns: stored output, partition isolation and failure handling."""

from __future__ import annotations

import shutil

import pytest

from marginloom import COMPONENTS, Books, Component, Month, Settings, Warehouse
from marginloom.functions.sql import literal_table
from marginloom.margins import pricing
from marginloom.plans import costs, margins, reruns
from marginloom.storage import tables
from tests.erp_rows import (
    customer,
    good,
    line,
    rule,
    make_sale,
    tariff_file,
    values,
    write_sources,
)
from tests.sql_check import assert_same_rows

MARCH, APRIL = Month(2026, 3), Month(2026, 4)


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    """Return books with one TAP sale in each of three months: revenue 100, cost 40, commission 10, transport 5."""
    opening_balances = [
        {"fiscal_year": year, "opening_qty": 10} for year in (2025, 2026)
    ]
    data_dir = write_sources(
        tmp_path_factory.mktemp("erp"),
        parties=[customer(category="WEB")],
        item_master=[good("TAP", balances=opening_balances)],
        erp_wap=[
            {"item": "TAP", "depot": "", "period_end": "2024-12-31", "wap_cost": 40}
        ],
        rate_rules=[
            rule(1, "COMMISSION", 10),
            rule(2, "AD_SPEND", 3, channel="WEB", valid_from="2026-03-01"),
        ],
        landed_files=[tariff_file(1, "*;*;0;9;5;2025-01-01;")],
        sale_docs=[
            make_sale(1, "2025-06-10"),
            make_sale(2, "2026-03-10"),
            make_sale(3, "2026-04-10", created_at="2026-05-06"),
        ],
        sale_doc_details=[line(sale_doc_id, 1, "TAP") for sale_doc_id in (1, 2, 3)],
    )
    return Books(spark, data_dir)


@pytest.fixture(scope="module")
def first_run(spark, books, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first-run")))
    margins.run_margins(books, warehouse).checked()
    return warehouse


@pytest.fixture
def stored(spark, first_run, tmp_path):
    """Return a copy of the warehouse after a run of all months."""
    return Warehouse(
        spark, str(shutil.copytree(first_run.root, tmp_path / "warehouse"))
    )


def read_stored_margins(warehouse: Warehouse) -> list:
    return values(
        Warehouse(warehouse.spark, warehouse.root).read(tables.LINE_MARGINS),
        "sale_doc_id",
        "mdc1",
        "mdc2",
        "mdc3",
    )


def stop(*arguments: object, **named_arguments: object) -> None:
    raise KeyboardInterrupt


def test_rerun_completes_interrupted_month(books, first_run, stored, monkeypatch):
    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(margins, "store_margins", stop)
        margins.run_month(books, stored, *MARCH)
    control_df = margins.run_month(books, stored, *MARCH).checked()

    assert values(
        control_df, "month", "line_count", "component_rows", "mdc3", "cost_warning"
    ) == [(month, 1, 3, 45, False) for month in (3, 4, 6)]
    for table in (tables.SALES_LINES, tables.COMPONENT_LINES, tables.LINE_MARGINS):
        assert_same_rows(stored.read(table), first_run.read(table))
        assert all(
            folder.endswith("year=2026/month=3")
            for folder in stored.superseded_folders(table)
        )


def test_failed_component_is_reported_without_blocking_other_components(
    books, warehouse
):
    def price_rebate(lines_df):
        return lines_df.selectExpr(
            "*",
            *pricing.build_component_columns("REBATE", "qty * 2", "'supplier rebate'"),
        )

    def price_with_error(lines_df):
        return lines_df.selectExpr(
            "*",
            *pricing.build_component_columns(
                "BROKEN", "raise_error('rate service down')", "''"
            ),
        )

    registry = [
        *COMPONENTS,
        Component("REBATE", 2, "Other", lambda _: price_rebate, sign=1),
        Component("BROKEN", 1, "Other", lambda _: price_with_error),
    ]
    result = margins.run_month(books.using(registry=registry), warehouse, *MARCH)
    assert list(result.failures) == ["BROKEN"] and "rate service down" in str(
        result.failures["BROKEN"]
    )
    assert read_stored_margins(warehouse) == [(2, 60, 52, 47)]
    with pytest.raises(RuntimeError, match="BROKEN"):
        result.checked()


def test_run_uses_prepared_costs_and_warns_for_month_without_costs(
    spark, books, warehouse, caplog
):
    source_costs_df = literal_table(
        spark, ["item", "year", "month", "cost"], [("TAP", 2026, 1, 25)]
    )
    costs.prepare_costs(books.using(source_costs=source_costs_df), warehouse, [MARCH])
    books_from_2026 = books.using(
        settings=Settings(first_year=2026),
        months=[Month(2025, 6), MARCH, APRIL, Month(2026, 5)],
    )
    control_df = margins.run_margins(books_from_2026, warehouse).checked()
    assert values(control_df, "month", "line_count", "mdc1", "cost_warning") == [
        (3, 1, 75, False),
        (4, 1, 60, False),
        (5, 0, 0, False),
        (6, 1, 100, True),
    ]
    assert "2025-06 has no certified costs" in caplog.text


def test_component_applies_only_when_active_and_activation_persists(books, stored):
    reruns.recompute_components(books, stored, [pricing.ADVERTISING], [MARCH])
    assert read_stored_margins(stored)[1] == (2, 60, 50, 45)
    reruns.set_component_active(books, stored, pricing.ADVERTISING, active=True)
    assert read_stored_margins(stored)[1] == (2, 60, 50, 42)
    margins.sync_registry(stored, COMPONENTS, **{pricing.COMMISSION: False})
    margins.run_month(books, stored, *MARCH).checked()
    assert read_stored_margins(stored) == [
        (1, 60, 50, 45),
        (2, 60, 60, 52),
        (3, 60, 50, 45),
    ]


def test_repricing_month_removes_stale_commissions(spark, books, stored):
    stored.replace(
        tables.COMMISSION_RULES,
        books.commission_rules.selectExpr("* EXCEPT (rate)", "0 AS rate"),
    )
    reruns.reprice_commissions(books, stored, [MARCH])
    assert values(
        stored.read(tables.COMPONENT_LINES, [(pricing.COMMISSION,)]), "sale_doc_id"
    ) == [1, 3]
    assert read_stored_margins(stored) == [
        (1, 60, 50, 45),
        (2, 60, 60, 55),
        (3, 60, 50, 45),
    ]
    assert all(
        f"component={pricing.COMMISSION}/" in folder
        for folder in stored.superseded_folders(tables.COMPONENT_LINES)
    )


def test_recost_year_is_atomic_and_preserves_other_years(
    spark, books, stored, monkeypatch
):
    columns = ["item", "year", "qty", "pure_cost", "charge_cost", "source"]
    stored.replace(
        tables.OPENING_OVERRIDES,
        literal_table(spark, columns, [("TAP", 2026, None, 30, 1, "MANUALE")]),
    )
    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(margins, "store_margins", stop)
        reruns.recost_year(books, stored, 2026)
    assert not Warehouse(spark, stored.root).has(tables.COST_HISTORY)
    assert values(stored.read(tables.COMPONENT_LINES, [(pricing.COGS,)]), "amount") == [
        40,
        40,
        40,
    ]

    for _ in range(2):
        reruns.recost_year(books, stored, 2026)
        assert read_stored_margins(stored) == [
            (1, 60, 50, 45),
            (2, 69, 59, 54),
            (3, 69, 59, 54),
        ]


def test_reloads_only_months_with_late_arriving_documents(books, stored, sql_settings):
    sql_settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert reruns.reload_late_months(books, stored) == [APRIL]
    assert values(stored.read(tables.SALES_LINES), "sale_doc_id") == [1, 2, 3]
    assert [
        folder.endswith("month=4")
        for folder in stored.superseded_folders(tables.SALES_LINES)
    ] == [True]
