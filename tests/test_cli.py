"""Tests for the command-line interface, including an end-to-end month-end close."""

from __future__ import annotations

import itertools
import json

import pytest

from marginloom import cli
from tests.erp_rows import (
    append_source_rows,
    make_carrier_bill,
    customer,
    good,
    make_landed_file,
    line,
    order,
    rule,
    make_sale,
    tariff_file,
    write_sources,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command on a single-invoice ERP dataset and returns the output rows."""
    (tmp_path / "erp").mkdir()
    source_dir = write_sources(
        tmp_path / "erp",
        parties=[customer(party_name="L'Arredo", category="WEB")],
        item_master=[
            good(
                "TAP",
                description="Chrome tap",
                balances=[{"fiscal_year": 2026, "opening_qty": 10}],
            )
        ],
        erp_wap=[
            {"item": "TAP", "depot": "", "period_end": "2025-12-31", "wap_cost": 40}
        ],
        rate_rules=[rule(1, "COMMISSION", 10)],
        sale_docs=[make_sale(1)],
        sale_doc_details=[line(1, 1, "TAP")],
        sale_orders=[order(7, "1")],
        landed_files=[
            tariff_file(1, "*;*;0;9;5;2025-01-01;"),
            make_landed_file(2, "fx", "<cut off"),
        ],
    )
    output_dirs = (tmp_path / f"result-{index}" for index in itertools.count())

    def run_command(*args: str) -> list[dict]:
        output_dir = next(output_dirs)
        common_args = [
            "--data",
            source_dir,
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--out",
            str(output_dir),
            "--format",
            "json",
        ]
        assert cli.main([*common_args, *args]) == 0
        return [
            json.loads(record)
            for file in sorted(output_dir.glob("*.json"))
            for record in file.read_text().splitlines()
        ]

    return run_command


def test_month_end_close(run, tmp_path):
    assert run("load-fx-rates") == [{"file_id": 2, "reason": "not well-formed XML"}]
    run("cost-history")
    assert run("prepare-costs", "2026-03")[0]["status"] == "PRONTO"
    assert run("run-margins", "2026-03")[0]["mdc3"] == 45

    bill_path = tmp_path / "bill.csv"
    bill_path.write_text(
        make_carrier_bill(0, "2026;3;Fast;Italia;Spedizione;1;8,50")["body"]
    )
    assert [
        (row["records"], row["carriers"])
        for row in run("preview-carrier-bills", "--files", str(bill_path))
    ] == [(1, ["Fast"])]
    run("rebucket", "2")
    assert run("reprocess-transport", "--files", str(bill_path))[0]["mdc3"] == 41.5
    assert (
        run(
            "choose-method",
            "TRASPORTO",
            "largest_remainder",
            "--first-month",
            "2026-01",
        )[0]["mdc3"]
        == 41.5
    )

    (row,) = run("statement", "2026", "--month", "3", "--by", "customer")
    assert (row["member"], row["material"], row["commercial"], row["transport"]) == (
        "L'Arredo",
        40,
        10,
        8.5,
    )
    assert [
        row["customer"]
        for row in run("customers", "2026", "--by", "product_line", "--member", "(n/d)")
    ] == ["C1"]
    assert [row["mdc1"] for row in run("find-documents", "l'arr")] == [60]
    assert {row["term"]: row["value"] for row in run("bridge", "2026-03")}[
        "non_giust"
    ] == -40
    assert [
        (row["subject"], row["value"])
        for row in run("bridge", "2026-03", "--term", "rim_fin")
    ] == [("TAP", 400)]

    run("link-documents", "2026")
    assert [row["invoice_id"] for row in run("table", "order_bridge")] == [1]
    measures = run(
        "--where", "measure = 'cogs'", "reconcile-period", "2026", "--first-month", "2"
    )
    assert [
        (row["first_month"], row["last_month"], row["value"]) for row in measures
    ] == [(2, 3, 40)] * 2

    append_source_rows(
        tmp_path / "erp", "sale_doc_details", [line(1, 2, "TAP", amount=60)]
    )
    assert {
        "result": "sales_lines",
        "part": "2026 3",
        "changed_inputs": "sale_doc_details in 2026-03",
    } in run("stale")
    assert [
        (row["change"], row["revenue_after"]) for row in run("pending", "sales")
    ] == [("CHANGED", 160)]
    assert run("pending", "costs") == []


def test_item_search_requires_at_least_two_characters(run):
    assert [row["item"] for row in run("find-items", " CHRO ")] == ["TAP"]
    assert run("find-items", "t") == run("find-items", "%%") == []


def test_predefined_query_uses_year_range_from_session_config(run, sql_settings):
    sql_settings(
        {"spark.marginloom.first_year": "2026", "spark.marginloom.current_year": "2027"}
    )
    assert sorted(row["year"] for row in run("query", "opening_stock_seed")) == [
        2026,
        2027,
    ]


def test_predefined_query_supports_where_filter(run):
    assert [
        row["year"] for row in run("--where", "qty > 0", "query", "opening_stock_seed")
    ] == [2026]


def test_missing_data_argument_logs_usage_error(spark, caplog):
    assert cli.main(["run-margins"]) == 2
    assert "needs --data" in caplog.text
