"""Tests for transport cost checks and the open orders list, with hand-computed expected values."""

from __future__ import annotations

import pytest

from marginloom import codes
from marginloom.links import queries as links
from marginloom.transport import queries as transport
from tests.erp_rows import (
    make_carrier_bill,
    derived,
    good,
    line,
    order,
    make_posting,
    make_sale,
    tariff_file,
    values,
    write_sources,
)


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    """Write source data for three March sales: one billed by the carrier, one picked and one pending."""
    picks = [
        {"estimate": 7, "picked_on": "2026-03-11"},
        {"estimate": 0, "picked_on": "2026-03-12"},
    ]
    return write_sources(
        tmp_path_factory.mktemp("deliveries"),
        item_master=[good("TAP", gross_weight=2)],
        sale_docs=[
            make_sale(101),
            make_sale(102),
            make_sale(103, doc_type=codes.RECEIPT),
        ],
        sale_doc_details=[
            line(sale_doc_id, 1, "TAP") for sale_doc_id in (101, 102, 103)
        ],
        sale_orders=[order(1, "101"), order(2, "102", picks=picks), order(3, "OPEN")],
        ledger_lines=[make_posting(1, "06021600", 20, "2026-03-31")],
        landed_files=[
            tariff_file(1, "*;*;0;10;5;2020-01-01;"),
            make_carrier_bill(
                2,
                "2026;3;FAST;IT;SPEDIZIONE;101;5,50",
                "2026;3;FAST;IT;SPEDIZIONE;OPEN;3",
                "2026;3;FAST;IT;SPEDIZIONE;open;2",
                "2026;3;FAST;IT;RIENTRO;101;4",
                "2026;3;FAST;IT;GIACENZA;101;1",
                "2026;4;FAST;IT;SPEDIZIONE;;6",
            ),
        ],
    )


def test_each_billed_amount_is_attributed_to_exactly_one_category(spark, deliveries):
    columns = (
        "month",
        "shipments",
        "total",
        "attributed",
        "not_invoiced",
        "unknown_reference",
        "returns",
        "other",
    )
    assert values(transport.carrier_cost_attribution(spark, deliveries), *columns) == [
        (3, 5, 15.5, 5.5, 3, 2, 4, 1),
        (4, 1, 6, 0, 0, 6, 0, 0),
    ]


def test_carrier_bill_is_marked_processed_when_month_has_charged_sales(
    spark, deliveries
):
    register_df = transport.carrier_load_register(spark, deliveries)
    assert values(register_df, "month", "shipments", "total", "processed") == [
        (3, 5, 15.5, True),
        (4, 1, 6, False),
    ]


def test_unattributed_outbound_shipments_are_listed_with_cause(spark, deliveries):
    assert values(
        transport.unattributed_shipments(spark, deliveries),
        "total",
        "order_ref",
        "cause",
    ) == [
        (2, "open", "UNKNOWN_REFERENCE"),
        (3, "OPEN", "NOT_INVOICED"),
        (6, None, "UNKNOWN_REFERENCE"),
    ]


def test_documents_without_carrier_bill_use_estimated_cost(spark, deliveries):
    estimated_df = transport.transport_still_estimated(spark, deliveries)
    assert values(
        estimated_df, "sale_doc_id", "doc_letter", "tier", "amount", "picked_on"
    ) == [
        (102, "F", 2, 7, "2026-03-12"),
        (103, "R", 1, 5, None),
    ]


def test_transport_validation_reports_year_to_date_totals(spark, deliveries):
    validation_df = transport.transport_validation(spark, deliveries).filter(
        "year = 2026 AND month BETWEEN 2 AND 4"
    )
    columns = (
        "month",
        "charged",
        "estimated",
        "estimated_documents",
        "unattributed",
        "unattributed_rows",
        "delta",
    )
    assert values(validation_df, *columns) == [
        (2, 0, 0, 0, 0, 0, 0),
        (3, 17.5, 12, 2, 5, 2, -2.5),
        (4, 17.5, 12, 2, 11, 3, -2.5),
    ]


def test_estimate_accuracy_includes_only_billed_documents(spark, deliveries):
    accuracy_df = transport.transport_estimate_accuracy(spark, deliveries)
    columns = "documents", "actual", "estimated", "absolute_error", "within_15_pct"
    assert values(accuracy_df, *columns) == [(1, 5.5, 5, 0.5, 1)]
