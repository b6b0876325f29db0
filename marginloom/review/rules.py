"""Maintenance of commission rules and the transport tariff."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from marginloom.codes import WILDCARD
from marginloom.functions.amounts import coalesce_zero, total
from marginloom.functions.sql import literal, aliased_columns, aliased_exprs
from marginloom.functions.text import trim_to_null
from marginloom.operators.frames import union_by_name
from marginloom.operators.merge import upsert
from marginloom.sources.requests import get_latest_requests

# Rules without a start date are treated as having always been in effect.
DEFAULT_VALID_FROM = datetime.date(2020, 1, 1)

_RULE_FIELDS = {
    **{
        field: f"coalesce({trim_to_null(field)}, {literal(WILDCARD)})"
        for field in ("channel", "area", "item_type")
    },
    "rate": f"CAST({coalesce_zero('rate')} AS DECIMAL(12, 4))",
    "recovery_pct": f"CAST({coalesce_zero('recovery_pct')} AS DECIMAL(9, 4))",
    "valid_from": f"coalesce(valid_from, {literal(DEFAULT_VALID_FROM)})",
}


def get_initial_commission_rules(rate_rules: DataFrame) -> DataFrame:
    """Return the commission rules as stored in the ERP."""
    return rate_rules.filter("kind = 'COMMISSION'").selectExpr("rule_id", *_RULE_FIELDS)


def apply_rule_requests(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge accountants' commission rule edits. Each edit replaces the whole rule; omitted fields get defaults."""
    edits = get_latest_requests(requests, "rule", ["remove", *_RULE_FIELDS])
    return upsert(
        stored,
        edits.selectExpr("rule_id", "remove", *aliased_exprs(**_RULE_FIELDS)),
        ["rule_id"],
        delete="remove",
    )


def summarize_rule_keys(
    lines: DataFrame,
    item_master: DataFrame,
    commission_rules: DataFrame,
    tariff: DataFrame,
) -> DataFrame:
    """Count sales lines and exact-match rules for each channel and item type present in sales."""
    line_counts = lines.groupingSets([["channel"], ["item"]], "channel", "item").agg(
        *aliased_columns(line_count="count(*)")
    )
    sales_keys = line_counts.join(
        item_master.selectExpr("item", "item_type", "type_name"), "item", "left"
    ).selectExpr(
        "line_count",
        *aliased_exprs(
            key_kind="IF(item IS NULL, 'CHANNEL', 'ITEM_TYPE')",
            code=f"coalesce(channel, {trim_to_null('item_type')})",
            label="type_name",
        ),
    )
    return (
        union_by_name(
            sales_keys.filter("code IS NOT NULL"),
            tariff.selectExpr("'CHANNEL' AS key_kind", "channel AS code", "1 AS rule"),
            commission_rules.selectExpr(
                "'ITEM_TYPE' AS key_kind", "item_type AS code", "1 AS rule"
            ),
        )
        .groupBy("key_kind", "code")
        .agg(
            *aliased_columns(
                label="max(label)",
                line_count=total("line_count"),
                rule_count="count(rule)",
            )
        )
        .filter("line_count > 0")
    )
