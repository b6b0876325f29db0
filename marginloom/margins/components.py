"""Pricing functions for the cost of goods sold, selling costs and percentage-based costs of a sales line."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from marginloom import codes
from marginloom.costing.erp_history import ITEM_MONTH
from marginloom.functions.amounts import exact_value, round_money, percent_of
from marginloom.functions.periods import year_and_month
from marginloom.functions.sql import literal, aliased_columns, aliased_exprs, is_in
from marginloom.margins import pricing
from marginloom.margins.pricing import build_component_columns
from marginloom.operators.allocation import allocate_by_running_total
from marginloom.operators.rules import RangeCondition, RuleLookup, resolve_rules
from marginloom.sales.attributes import (
    IS_PRICE_ONLY_CREDIT,
    IS_CREDIT_NOTE,
    IS_SERVICE,
    MACRO_AREA,
    RATE_KEY,
    signed_amount,
)
from marginloom.sales.lines import LINE_KEY
from marginloom.sources.masters import IS_PACKAGING

# Go-live date of the marketplace integration platform.
PLATFORM_START = datetime.date(2022, 4, 1)
# Payment code and processing fee percentage for card payments.
CARD_PAYMENT = "CC"
CARD_FEE_PERCENT = Decimal("1.2")
CARD_FEE_RATE = f"IF(payment = {literal(CARD_PAYMENT)}, {CARD_FEE_PERCENT}, NULL)"
# From this date, packaging is not refunded on credit notes known to be price-only.
NO_REFUND_START = datetime.date(2026, 1, 1)
IS_NON_REFUNDABLE = f"""coalesce({IS_CREDIT_NOTE} AND doc_date >= {literal(NO_REFUND_START)}
    AND NOT {is_in("credit_group", codes.REVERSAL_CREDIT_GROUPS)}, false)"""

_PAYS_SELLING_FEES = f"revenue <> 0 AND NOT {IS_SERVICE}"


def price_cogs(lines: DataFrame, certified_costs: DataFrame) -> DataFrame:
    """Add COGS (quantity times the month's certified cost) and ``cost_type``. The amount is null without a certified cost.

    A credit note reverses the cost only if it reverses the sale. Photo samples are excluded from COGS.
    """
    is_reversal = is_in("trim(credit_group)", codes.REVERSAL_CREDIT_GROUPS)
    has_cogs = f"""(NOT {IS_CREDIT_NOTE} OR {is_reversal})
        AND (doc_type <> {codes.REPLACEMENT} OR project_code <> {literal(codes.PHOTO_SAMPLES)})"""
    costs = certified_costs.selectExpr(*ITEM_MONTH, "cost_type", "cost")
    # Evaluate the condition before the join so that its input columns need not be shuffled.
    lines = lines.selectExpr("*", f"IF({has_cogs}, qty, NULL) AS costed_qty")
    return lines.join(costs, list(ITEM_MONTH), "left").selectExpr(
        "* EXCEPT (cost, costed_qty)",
        *build_component_columns(
            pricing.COGS, "costed_qty * cost", "'certified cost, ' || cost_type"
        ),
    )


def build_commission_lookup(
    lines: DataFrame, commission_rules: DataFrame
) -> RuleLookup:
    """Build a lookup of the most specific commission rule in effect for each channel, area, item type and date in ``lines``."""
    label = "concat(rate, '% by rule ', rule_id, ': channel ', channel, ', area ', area, ', type ', item_type)"
    refund_rate = "CAST(rate * recovery_pct * 0.01 AS DECIMAL(18, 10))"
    return resolve_rules(
        lines,
        commission_rules.selectExpr(
            "*", *aliased_exprs(label=label, refund_rate=refund_rate)
        ),
        scope={
            "channel": [RATE_KEY],
            "area": ["country_name", MACRO_AREA],
            "item_type": ["item_type"],
        },
        ranges=[RangeCondition("doc_date", "valid_from")],
        prefer=["-unix_date(valid_from)", "rule_id"],
    )


def price_commissions(lines: DataFrame, lookup: RuleLookup) -> DataFrame:
    """Add the marketplace commission and the matching ``rule_id``.

    On a price-only credit note, the marketplace refunds only the rule's recovery percentage.
    """
    is_due = f"{_PAYS_SELLING_FEES} AND rule.rate <> 0 AND NOT ({IS_PRICE_ONLY_CREDIT} AND rule.recovery_pct = 0)"
    amount = percent_of(
        "revenue", f"IF({IS_PRICE_ONLY_CREDIT}, rule.refund_rate, rule.rate)"
    )
    origin = f"IF({IS_PRICE_ONLY_CREDIT}, concat(rule.label, '; ', rule.recovery_pct, '% recovered'), rule.label)"
    return lookup.attach(lines).selectExpr(
        "* EXCEPT (rule)",
        "rule.rule_id",
        *build_component_columns(pricing.COMMISSION, amount, origin, is_due),
    )


def price_platform_fees(lines: DataFrame, rate_rules: DataFrame) -> DataFrame:
    """Add the integration platform fee as a percentage of revenue. It is refunded only when a sale is reversed."""
    is_due = f"""{_PAYS_SELLING_FEES} AND platform_rate <> 0
        AND doc_date >= {literal(PLATFORM_START)} AND NOT {IS_PRICE_ONLY_CREDIT}"""
    origin = f"concat(platform_rate, '% for channel ', {RATE_KEY})"
    return with_flat_rates(lines, rate_rules, RATE_KEY, ["PLATFORM"]).selectExpr(
        "* EXCEPT (platform_rate)",
        *build_component_columns(
            pricing.PLATFORM_FEE, percent_of("revenue", "platform_rate"), origin, is_due
        ),
    )


def price_agent_commissions(lines: DataFrame) -> DataFrame:
    """Add the sales agent commission recorded in the ERP, reversing it on every credit note."""
    origin = literal("agent commission recorded in the ERP")
    return lines.selectExpr(
        "*",
        *build_component_columns(
            pricing.AGENT_COMMISSION,
            signed_amount("agent_commission"),
            origin,
            "agent_commission <> 0",
        ),
    )


def price_advertising(lines: DataFrame, rate_rules: DataFrame) -> DataFrame:
    """Allocate each customer category's monthly advertising spend to its sales of goods by revenue, exact to the cent."""
    group_keys = ["category", "year", "month"]
    monthly_spend = (
        rate_rules.filter("kind = 'AD_SPEND'")
        .selectExpr("channel AS category", *year_and_month("valid_from"), "rate")
        .groupBy(*group_keys)
        .agg(*aliased_columns(spend=round_money("sum(rate)")))
    )
    weight = f"IF(spend > 0 AND item_kind = {literal(codes.GOODS)} AND revenue > 0, revenue, NULL)"
    return allocate_by_running_total(
        lines.join(monthly_spend, group_keys, "left"),
        group_keys,
        "spend",
        weight,
        LINE_KEY,
    ).selectExpr(
        "* EXCEPT (spend, share)",
        *build_component_columns(
            pricing.ADVERTISING, "share", "'share of the spend on ' || category"
        ),
    )


def packaging_used(history: DataFrame, item_master: DataFrame) -> DataFrame:
    """Compute monthly packaging ``spend``: the quantity shipped by the warehouse times that month's unit cost."""
    return (
        history.join(item_master.filter(IS_PACKAGING), "item", "left_semi")
        .groupBy("year", "month")
        .agg(
            *aliased_columns(
                spend=round_money(f"sum({exact_value('sold_qty * unit_cost')})")
            )
        )
    )


def price_unit_packaging(lines: DataFrame, used: DataFrame) -> DataFrame:
    """Allocate the monthly spend from ``packaging_used`` to outbound goods by quantity, exact to the cent."""
    group_keys = ["year", "month"]
    weight = (
        f"IF(spend > 0 AND item_kind = {literal(codes.GOODS)} AND qty > 0, qty, NULL)"
    )
    origin = literal("share by units of the packaging used in the month")
    return allocate_by_running_total(
        lines.join(used, group_keys, "left"), group_keys, "spend", weight, LINE_KEY
    ).selectExpr(
        "* EXCEPT (spend, share)",
        *build_component_columns(pricing.UNIT_PACKAGING, "share", origin),
    )


def price_variable_rates(lines: DataFrame, rate_rules: DataFrame) -> DataFrame:
    """Add three financial and three store-specific cost components, each a percentage of the taxable amount."""
    lines_with_rates = with_flat_rates(
        lines, rate_rules, RATE_KEY, [pricing.INSURANCE, pricing.INTEREST]
    )
    lines_with_rates = with_flat_rates(
        lines_with_rates,
        rate_rules,
        "store",
        [pricing.PACKAGING, pricing.LOGISTICS, pricing.BONUS],
    )
    rate_exprs = {
        pricing.COLLECTION: CARD_FEE_RATE,
        pricing.INSURANCE: f"IF({IS_SERVICE}, NULL, insurance_rate)",
        pricing.INTEREST: f"IF({IS_SERVICE}, NULL, interest_rate)",
        pricing.PACKAGING: f"IF({IS_SERVICE} OR {IS_NON_REFUNDABLE}, NULL, packaging_rate)",
        pricing.LOGISTICS: f"IF({IS_SERVICE}, NULL, logistics_rate)",
        pricing.BONUS: "bonus_rate",
    }
    columns = list(lines.columns)
    for code, rate in rate_exprs.items():
        amount = f"nullif({percent_of(signed_amount('taxable_amount'), rate)}, 0)"
        columns += build_component_columns(
            code, amount, f"{rate} || '% of the taxable amount'"
        )
    return lines_with_rates.selectExpr(*columns)


def with_flat_rates(
    lines: DataFrame,
    rate_rules: DataFrame,
    join_key: str,
    kinds: Sequence[str],
    by: str = "channel",
) -> DataFrame:
    """Add a ``<kind>_rate`` column per kind from the lowest-id rule whose ``by`` column equals ``join_key``, or null."""
    rate_aggs = {
        f"{kind.lower()}_rate": f"min_by(rate, rule_id) FILTER (WHERE kind = {literal(kind)})"
        for kind in kinds
    }
    rate_lookup = (
        rate_rules.filter(is_in("kind", kinds))
        .groupBy(col(by).alias("_rate_key"))
        .agg(*aliased_columns(**rate_aggs))
    )
    return lines.join(rate_lookup, expr(f"{join_key} = _rate_key"), "left").drop(
        "_rate_key"
    )
