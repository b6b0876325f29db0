"""Tests that reports filtered by period, dimension or supplier are consistent with the unfiltered queries."""

from __future__ import annotations

import pytest

from marginloom import Books, Span
from marginloom.plans import reports
from marginloom.quality import trends
from tests.sql_check import Definitions, assert_same_rows


@pytest.fixture(scope="module")
def books(spark, data_dir):
    return Books(spark, data_dir)


def test_single_period_bridge_matches_same_period_of_full_bridge(books, expected):
    expected_bridge = expected.query(
        "FROM cogs_bridge WHERE year = 2026 AND month = 5", "cogs_bridge"
    )
    assert_same_rows(reports.cogs_bridge(books, Span(2026, 1, 5)), expected_bridge)


@pytest.mark.parametrize(
    ("report", "definition"),
    [
        (reports.purchase_reconciliation, "purchases_reconciliation"),
        (reports.packaging_reconciliation, "packaging_reconciliation"),
    ],
)
def test_reconciliation_covers_only_requested_period(
    books, data_dir, report, definition
):
    march_to_may = Definitions(
        data_dir,
        stock_entries="FROM {table} WHERE posting_date BETWEEN '2026-03-01' AND '2026-05-31'",
        ledger_lines="FROM {table} WHERE accrual_date BETWEEN '2026-03-01' AND '2026-05-31' OR account LIKE '0502%'",
    )
    assert_same_rows(report(books, Span(2026, 3, 5)), march_to_may.table(definition))


def test_supplier_reconciliation_ends_with_total_row(books, expected):
    top_supplier_sql = """
        SELECT supplier, count(*) AS documents, sum(difference) AS difference FROM purchase_document_match
        WHERE year = 2026 GROUP BY supplier ORDER BY documents DESC, supplier LIMIT 1"""
    (top_supplier,) = expected.query(
        top_supplier_sql, "purchase_document_match"
    ).to_pylist()
    *doc_rows, total_row = reports.purchase_reconciliation(
        books, Span(2026, 1, 12), top_supplier["supplier"]
    ).collect()
    assert (len(doc_rows), total_row.doc_kind, total_row.difference) == (
        top_supplier["documents"],
        "TOTAL",
        top_supplier["difference"],
    )


def test_erp_cost_trend_respects_lookback_and_in_stock_filter(books):
    trend_df = trends.compute_erp_cost_trend(
        books.erp_history, months=12, only_in_stock=True
    )
    assert trend_df.count() > 0
    assert trend_df.filter(
        "stock <= 0 OR months_between(current_month, earlier_month) < 12"
    ).isEmpty()


@pytest.mark.parametrize(
    "call",
    [
        lambda books: trends.compute_erp_cost_trend(books.erp_history, months=5),
        lambda books: reports.cogs_bridge(books, Span(2026, 1, 13)),
        lambda books: reports.build_cogs_bridge_detail(
            books, [Span(2026, 1, 1)], "no such term"
        ),
        lambda books: books.using(no_such_dataset=books.sale_docs),
    ],
)
def test_invalid_arguments_fail_fast(books, call):
    with pytest.raises(ValueError):
        call(books)
