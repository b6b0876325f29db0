"""Tests for sales line fees, commissions and percentage costs against one month of hand-calculated values."""

from __future__ import annotations

import pytest

from marginloom.codes import CREDIT_NOTE, KEY_ACCOUNT
from marginloom.margins import pricing
from marginloom.margins import queries as margins
from marginloom.reporting import queries as reporting
from marginloom.review import queries as review
from tests.erp_rows import customer, good, line, rule, make_sale, values, write_sources


@pytest.fixture(scope="module")
def march(tmp_path_factory) -> str:
    """Source directory with two invoices, a sale-reversal credit note and a price-adjustment credit note."""
    return write_sources(
        tmp_path_factory.mktemp("march"),
        parties=[
            customer(category="MKT", category_notes="Market"),
            customer(KEY_ACCOUNT, category="MKT", category_notes="Retail"),
        ],
        item_master=[
            good("TAP", item_type="100", type_name="Taps"),
            good("FITTING", is_good=False),
        ],
        rate_rules=[
            rule(1, "PLATFORM", 2.5, channel="MKT"),
            rule(2, "PLATFORM", 9, channel="MKT"),
            rule(3, "PLATFORM", 1, channel=KEY_ACCOUNT),
            rule(4, "INSURANCE", 0.5, channel="MKT"),
            rule(5, "INTEREST", 7),
            rule(6, "PACKAGING", 2, channel="S1"),
            rule(7, "BONUS", 3, channel="S1"),
            rule(8, "COMMISSION", 10, item_type="100", valid_from="2030-01-01"),
        ],
        sale_docs=[
            make_sale(1, payment="CC", store="S1"),
            make_sale(2, customer=KEY_ACCOUNT),
            make_sale(3, doc_type=CREDIT_NOTE, credit_group="A", store="S1"),
            make_sale(4, doc_type=CREDIT_NOTE, credit_group="P", store="S1"),
        ],
        sale_doc_details=[
            line(1, 1, "TAP", 1, "100.20", agent_commission=4, legacy={"platform": 3}),
            line(1, 2, "FITTING", 1, 50, agent_commission=1),
            line(2, 1, "TAP", 1, 200),
            line(3, 1, "TAP", 1, 40, agent_commission=2, legacy={"platform": 1}),
            line(4, 1, "TAP", 1, 10, agent_commission=0),
        ],
    )


def test_platform_fee_excludes_services_and_price_credits_and_rounds_half_up(
    spark, march
):
    fees_df = margins.platform_fee_component(spark, march)
    assert values(fees_df, "sale_doc_id", "line_no", "amount") == [
        (1, 1, 2.51),
        (2, 1, 2),
        (3, 1, -1),
    ]


def test_agent_commission_includes_services_and_is_reversed_on_credit_notes(
    spark, march
):
    commissions_df = margins.agent_commission_component(spark, march)
    assert values(commissions_df, "sale_doc_id", "line_no", "amount") == [
        (1, 1, 4),
        (1, 2, 1),
        (3, 1, -2),
    ]


def test_percentage_costs_ignore_wildcard_rules_and_apply_exemptions(spark, march):
    assert values(
        margins.variable_rate_components(spark, march),
        "sale_doc_id",
        "line_no",
        "component",
        "amount",
    ) == [
        (1, 1, "BONUS", 3.01),
        (1, 1, "COLLECTION", 1.2),
        (1, 1, "INSURANCE", 0.5),
        (1, 1, "PACKAGING", 2),
        (1, 2, "BONUS", 1.5),
        (1, 2, "COLLECTION", 0.6),
        (3, 1, "BONUS", -1.2),
        (3, 1, "INSURANCE", -0.2),
        (3, 1, "PACKAGING", -0.8),
        (4, 1, "BONUS", -0.3),
        (4, 1, "INSURANCE", -0.05),
    ]


def test_control_totals_cover_active_components_with_rows(spark, march):
    control_df = margins.component_control(spark, march)
    assert values(
        control_df, "total", "component", "row_count", "smallest", "largest"
    ) == [
        (3, pricing.AGENT_COMMISSION, 3, -2, 4),
        (3.51, pricing.PLATFORM_FEE, 3, -1, 2.51),
    ]


def test_commercial_costs_by_channel_sum_to_total(spark, march):
    costs_df = reporting.commercial_costs_by_channel(spark, march)
    assert values(
        costs_df,
        "is_total",
        "channel",
        "revenue",
        "platform",
        "agent",
        "commercial",
        "legacy_platform",
    ) == [
        (False, "Market", 100.2, 1.51, 3, 4.51, 2),
        (False, "Retail", 200, 2, 0, 2, 0),
        (True, "", 300.2, 3.51, 3, 6.51, 2),
    ]


def test_rule_keys_are_derived_from_sales(spark, march):
    assert values(
        review.rule_key_lists(spark, march),
        "key_kind",
        "code",
        "label",
        "line_count",
        "rule_count",
    ) == [
        ("CHANNEL", "Market", None, 4, 0),
        ("CHANNEL", "Retail", None, 1, 0),
        ("ITEM_TYPE", "100", "Taps", 4, 1),
    ]
