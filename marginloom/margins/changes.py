"""Detect changes by comparing table snapshots from before and after a rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.amounts import round_money, sum_money_columns, total
from marginloom.functions.sql import case_when, aliased_columns, aliased_exprs
from marginloom.operators.frames import union_by_name
from marginloom.operators.joins import (
    BLOCK_KEY,
    BLOCK_LINE_KEY,
    join_on_line_key,
    with_line_block,
)
from marginloom.operators.watermarks import row_checksum
from marginloom.review.exceptions import IS_OPEN
from marginloom.sales.lines import LINE_KEY
from marginloom.transport.costs import TIER_WEIGHT_BAND


def cost_changes(margins_before: DataFrame, margins_after: DataFrame) -> DataFrame:
    """Return the lines whose first margin (``mdc1``) changed."""
    return (
        join_on_line_key(
            _select_with_line_key(margins_before, "mdc1 AS mdc1_before"), margins_after
        )
        .filter("mdc1 <> mdc1_before")
        .selectExpr(
            *LINE_KEY,
            "month",
            "item",
            "mdc1_before",
            *aliased_exprs(mdc1_after="mdc1", mdc3_after="mdc3"),
        )
    )


def third_margin_changes(
    margins_before: DataFrame, margins_after: DataFrame
) -> DataFrame:
    """Return the lines whose third margin (``mdc3``) changed."""
    return (
        join_on_line_key(
            _select_with_line_key(margins_before, "mdc3 AS mdc3_before"), margins_after
        )
        .filter("mdc3 <> mdc3_before")
        .selectExpr(*LINE_KEY, "year", "month", "mdc3_before", "mdc3 AS mdc3_after")
    )


def commission_changes(
    before: DataFrame, after: DataFrame, margins_after: DataFrame
) -> DataFrame:
    """Return the lines whose commission changed, with their new margins. A missing component row counts as zero."""
    amount_aggs = sum_money_columns("commission_before", "commission_after")
    changed_lines = (
        union_by_name(
            _select_with_line_key(before, "amount AS commission_before"),
            _select_with_line_key(after, "amount AS commission_after"),
        )
        .groupBy(*BLOCK_LINE_KEY)
        .agg(*aliased_columns(**amount_aggs))
        .filter("commission_before <> commission_after")
    )
    return join_on_line_key(changed_lines, margins_after).selectExpr(
        *LINE_KEY,
        "year",
        "month",
        *amount_aggs,
        *aliased_exprs(mdc2_after="mdc2", mdc3_after="mdc3"),
    )


def transport_changes(
    before: DataFrame, after: DataFrame, margins_after: DataFrame
) -> DataFrame:
    """Return the documents whose transport tier or amount changed, with their new third margin."""
    amount_aggs = sum_money_columns("transport_before", "transport_after", "mdc3_after")
    return (
        union_by_name(
            before.selectExpr(
                "sale_doc_id", "tier AS tier_before", "amount AS transport_before"
            ),
            after.selectExpr(
                "sale_doc_id", "tier AS tier_after", "amount AS transport_after"
            ),
            margins_after.selectExpr("sale_doc_id", "mdc3 AS mdc3_after"),
        )
        .groupBy("sale_doc_id")
        .agg(
            *aliased_columns(
                tier_before="max(tier_before)",
                tier_after="max(tier_after)",
                **amount_aggs,
            )
        )
        .filter("NOT tier_before <=> tier_after OR transport_before <> transport_after")
    )


def load_changes(first_load: DataFrame, final_load: DataFrame) -> DataFrame:
    """Compare monthly line counts and revenue between two loads, and count late-arriving documents."""
    document_key = ["sale_doc_id", "year", "month"]
    revenue_aggs = sum_money_columns("revenue_first", "revenue_final")
    count_aggs = {
        "lines_first": "sum(in_first)",
        "lines_final": "sum(in_final)",
        "late_documents": "count_if(in_first = 0)",
    }
    return (
        union_by_name(
            first_load.selectExpr(*document_key, "revenue AS revenue_first"),
            final_load.selectExpr(*document_key, "revenue AS revenue_final"),
        )
        .groupBy(*document_key)
        .agg(
            *aliased_columns(
                in_first="count(revenue_first)",
                in_final="count(revenue_final)",
                **revenue_aggs,
            )
        )
        .groupBy("year", "month")
        .agg(*aliased_columns(**count_aggs, **revenue_aggs))
        .selectExpr(
            "year",
            "month",
            "lines_first",
            "revenue_first",
            "lines_final",
            "revenue_final",
            "late_documents",
        )
    )


def document_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the documents ``ADDED``, ``REMOVED`` or ``CHANGED`` (in any stored column) between two loads of sales lines.

    A document whose date moved to another month is reported as removed from the old month and added to the new one.
    """
    before = before.drop("line_block")
    combined = union_by_name(
        before.selectExpr("*", "false AS is_new"),
        after.selectExpr(*before.columns, "true AS is_new"),
    )
    combined = combined.selectExpr("* EXCEPT (legacy)", "legacy.*")
    checksum = row_checksum(
        [column for column in combined.columns if column != "is_new"]
    )
    metric_aggs = {
        "lines_before": "count_if(NOT is_new)",
        "lines_after": "count_if(is_new)",
        "revenue_before": round_money(total("revenue", "NOT is_new")),
        "revenue_after": round_money(total("revenue", "is_new")),
    }
    change_type = case_when(
        {"ADDED": "lines_before = 0", "REMOVED": "lines_after = 0"}, "CHANGED"
    )
    return (
        combined.groupBy("sale_doc_id", "year", "month")
        .agg(
            *aliased_columns(
                **metric_aggs, difference=f"sum(IF(is_new, {checksum}, -{checksum}))"
            )
        )
        .filter("difference <> 0")
        .selectExpr(
            "sale_doc_id",
            "year",
            "month",
            *aliased_exprs(change=change_type),
            *metric_aggs,
        )
    )


def filter_tariff_dependent_lines(
    lines: DataFrame, transport_rows: DataFrame
) -> DataFrame:
    """Return the lines of documents with no carrier invoice or quote. ``transport_rows`` holds the transport component.

    Every line carries its document's tier, so fact tables with the same bucketing are joined without a shuffle.
    """
    carrier_priced_keys = (
        with_line_block(transport_rows)
        .filter(f"tier > {TIER_WEIGHT_BAND}")
        .select(*BLOCK_KEY)
    )
    # Force a sort-merge join: these ids compress so well that Spark would otherwise broadcast millions of them.
    return with_line_block(lines).join(
        carrier_priced_keys.hint("merge"), list(BLOCK_KEY), "left_anti"
    )


def estimate_changes(
    before: DataFrame,
    after: DataFrame,
    margins_before: DataFrame,
    margins_after: DataFrame,
) -> DataFrame:
    """Compare each document's transport estimate and third margin under two tariffs.

    ``before`` and ``after`` hold the documents with their tariff ``rule``. The margin inputs hold those documents' lines.
    """
    band_exprs = {
        name: f"rule.{name}" for name in ("valid_from", "weight_from", "weight_to")
    }
    estimates = union_by_name(
        before.selectExpr("sale_doc_id", "doc_date", "rule.cost AS estimate_before"),
        after.selectExpr(
            "sale_doc_id", *aliased_exprs(estimate_after="rule.cost", **band_exprs)
        ),
    )
    estimate_aggs = {column: f"max({column})" for column in estimates.columns[1:]}
    return (
        union_by_name(
            estimates,
            margins_before.selectExpr("sale_doc_id", "mdc3 AS mdc3_before"),
            margins_after.selectExpr("sale_doc_id", "mdc3 AS mdc3_after"),
        )
        .groupBy("sale_doc_id")
        .agg(
            *aliased_columns(
                **estimate_aggs, **sum_money_columns("mdc3_before", "mdc3_after")
            )
        )
    )


def close_changes(
    first_close: DataFrame,
    second_close: DataFrame,
    exceptions: DataFrame,
    margins_before: DataFrame,
    margins_after: DataFrame,
) -> DataFrame:
    """Return the monthly status of both closes, with counts of exceptions resolved and lines changed by the second."""
    previous_margins = _select_with_line_key(
        margins_before, "year", "month", "mdc3 AS mdc3_before"
    )
    joined_margins = join_on_line_key(
        previous_margins, _select_with_line_key(margins_after, "mdc3"), "left"
    )
    counts = (
        union_by_name(exceptions.selectExpr("year", "month", "state"), joined_margins)
        .groupBy("year", "month")
        .agg(
            *aliased_columns(
                resolved_exceptions=f"count_if(NOT {IS_OPEN})",
                changed_lines="count_if(NOT mdc3 <=> mdc3_before)",
            )
        )
    )
    return union_by_name(
        first_close.selectExpr("1 AS close_round", "*"),
        second_close.join(counts, ["year", "month"], "left").selectExpr(
            "2 AS close_round", "*"
        ),
    ).fillna(0, counts.columns[2:])


def _select_with_line_key(df: DataFrame, *columns: str) -> DataFrame:
    return with_line_block(df).selectExpr(*BLOCK_LINE_KEY, *columns)
