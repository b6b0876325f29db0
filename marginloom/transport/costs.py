"""Select each document's transport cost from the most reliable available source and allocate it to the lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom.functions.amounts import round_money, sum_money_columns, rounded_ratio
from marginloom.functions.periods import Month, date_in_months
from marginloom.functions.sql import (
    decode,
    case_when,
    literal,
    aliased_columns,
    aliased_exprs,
)
from marginloom.margins.pricing import TRANSPORT, build_component_columns
from marginloom.operators.allocation import (
    allocate_by_largest_remainder,
    allocate_in_small_pools,
)
from marginloom.operators.frames import repartition_by_row_count, union_by_name
from marginloom.operators.joins import (
    BLOCK_KEY,
    LINE_RANGE_AGGS,
    join_to_lines,
    lookup_join,
    explode_line_blocks,
    hint_merge_if_large,
)
from marginloom.operators.rules import RangeCondition, resolve_rules
from marginloom.operators.staging import stage
from marginloom.sales.attributes import LINE_WEIGHT
from marginloom.sales.lines import LINE_KEY
from marginloom.sources.carrier_files import OUTBOUND

# Transport cost sources, from least to most reliable.
TIER_WEIGHT_BAND = 1
TIER_PICKING_ESTIMATE = 2
TIER_CARRIER_BILL = 3
TIER_NAMES = {
    TIER_WEIGHT_BAND: "tier 1: weight-band tariff estimate",
    TIER_PICKING_ESTIMATE: "tier 2: picking estimate from the carrier's price list",
    TIER_CARRIER_BILL: "tier 3: carrier bill",
}

# Document-level columns needed to allocate the cost to a line.
_ALLOCATION_BASE_COLS = ("cost", "document_revenue", "exact_weight", "line_count")
_BLOCK_ALLOCATION_COLS = (*BLOCK_KEY, "is_long", "tier", *_ALLOCATION_BASE_COLS)
_COMPARED_PER_TASK = 1 << 18


def invoice_shipping(
    order_bridge: DataFrame,
    sale_orders: DataFrame,
    carrier_shipments: DataFrame,
    months: Sequence[Month] | None = None,
) -> DataFrame:
    """Aggregate order-level shipping data per invoice into ``billed``, ``picked_cost`` and ``picked_on``.

    Carriers and the warehouse identify orders only by order number, so that is the join key. A number shared by
    several orders is counted once per order. If ``months`` is given, only the picks and bills for those months'
    invoices are summed, regardless of bill date.
    """
    picks = sale_orders.selectExpr(
        *aliased_exprs(
            order_no="trim(order_no)",
            estimate="array_max(picks.estimate)",
            picked_on="array_max(picks.picked_on)",
        )
    )
    bills = carrier_shipments.filter(f"shipment_type = {literal(OUTBOUND)}").selectExpr(
        "order_ref AS order_no", "total"
    )
    events = union_by_name(picks, bills)
    if months is not None:
        order_bridge = stage(
            order_bridge.filter(date_in_months("invoice_date", months)),
            "orders-of-the-months",
        )
        events = events.join(
            order_bridge.selectExpr("order_no").distinct(), "order_no", "left_semi"
        )
    shipping_by_order_no = events.groupBy("order_no").agg(
        *aliased_columns(
            billed="sum(total)",
            estimate="max(estimate) FILTER (WHERE estimate > 0)",
            picked_on="max(picked_on)",
        )
    )
    invoiced_orders = order_bridge.filter("invoice_id IS NOT NULL").selectExpr(
        "order_no", "invoice_id AS sale_doc_id"
    )
    return (
        lookup_join(invoiced_orders, shipping_by_order_no, ["order_no"], "inner")
        .groupBy("sale_doc_id")
        .agg(
            *aliased_columns(
                billed=round_money("sum(billed)"),
                picked_cost=round_money("sum(estimate)"),
                picked_on="max(picked_on)",
            )
        )
    )


def with_tariff_rule(documents: DataFrame, tariff: DataFrame) -> DataFrame:
    """Add ``rule``: the most specific tariff rule for the document's channel, area, weight and date, or null.

    Specificity takes precedence over recency. A rule applies only from its start date, so a new tariff does not
    affect earlier documents.
    """
    return resolve_rules(
        documents,
        tariff.selectExpr(
            "channel",
            "area",
            "cost",
            "valid_from",
            "weight_from",
            "weight_to",
            "record_no",
        ),
        scope={"channel": ["channel"], "area": ["country_name", "macro_area"]},
        ranges=[
            RangeCondition("doc_date", "valid_from"),
            RangeCondition("weight", "weight_from", "weight_to"),
        ],
        prefer=["-unix_date(valid_from)", "record_no"],
    ).attach(documents)


def estimate_weight_band_costs(documents: DataFrame) -> DataFrame:
    """Return the tariff cost, rule start date and weight band for each document with a matching rule."""
    return documents.filter("rule IS NOT NULL").selectExpr(
        "sale_doc_id",
        "rule.cost",
        "rule.valid_from",
        "rule.weight_from",
        "rule.weight_to",
    )


def select_best_costs(
    documents: DataFrame, shipping: DataFrame, key: Sequence[str] = ("sale_doc_id",)
) -> DataFrame:
    """Add ``tier`` and ``cost`` from the most reliable source, dropping documents with no transport cost."""
    cost_col_by_tier = {
        TIER_CARRIER_BILL: "billed",
        TIER_PICKING_ESTIMATE: "picked_cost",
        TIER_WEIGHT_BAND: "rule.cost",
    }
    tier_expr = case_when(
        {tier: f"{cost_col} IS NOT NULL" for tier, cost_col in cost_col_by_tier.items()}
    )
    return (
        documents.join(shipping, list(key), "left")
        .selectExpr(
            "*",
            *aliased_exprs(
                tier=tier_expr, cost=f"coalesce({', '.join(cost_col_by_tier.values())})"
            ),
        )
        .filter("cost IS NOT NULL")
    )


def price_transport(lines: DataFrame, document_costs: DataFrame) -> DataFrame:
    """Allocate each document's cost to its lines by revenue, falling back to weight and then to an equal split.

    Each share is rounded independently, so the allocated total can differ from the document's cost by up to half a
    cent per line. The result includes the cost's ``tier``.
    ``document_costs`` has one row per document, or one per block as in ``aggregate_documents_by_block``.
    """
    share = f"""CASE
        WHEN line_count = 1 THEN cost
        WHEN document_revenue <> 0 THEN {rounded_ratio("cost * revenue", "document_revenue")}
        WHEN exact_weight <> 0 THEN {rounded_ratio(f"CAST(cost AS DECIMAL(14, 2)) * {LINE_WEIGHT}", "exact_weight")}
        ELSE {rounded_ratio("cost", "line_count")} END"""
    return _price_lines(_join_allocation_bases(lines, document_costs), share)


def price_transport_to_the_cent(
    lines: DataFrame, document_costs: DataFrame
) -> DataFrame:
    """Allocate like ``price_transport``, using the largest remainder method so lines sum to the document's cost."""
    weight_expr = f"""CASE
        WHEN document_revenue <> 0 THEN CAST(revenue * 100 AS DECIMAL(23, 0))
        WHEN exact_weight <> 0 THEN CAST({LINE_WEIGHT} * {10**13} AS DECIMAL(23, 0))
        ELSE 1 END"""
    lines_with_bases = _join_allocation_bases(lines, document_costs)
    allocation_args = ("cost", weight_expr, ["line_no"])
    if "line_block" in document_costs.columns:
        long_doc_costs = stage(
            document_costs.filter("is_long").select(*_BLOCK_ALLOCATION_COLS),
            "long-document-costs",
        )
        long_doc_lines = lines.join(
            hint_merge_if_large(long_doc_costs), list(BLOCK_KEY)
        )
        allocated_lines = union_by_name(
            allocate_in_small_pools(
                lines_with_bases.filter("is_long IS NOT TRUE"),
                BLOCK_KEY,
                *allocation_args,
            ),
            allocate_by_largest_remainder(
                long_doc_lines, ["sale_doc_id"], *allocation_args
            ),
        )
    else:
        allocated_lines = allocate_by_largest_remainder(
            lines_with_bases, ["sale_doc_id"], *allocation_args
        )
    return _price_lines(allocated_lines, "share").drop("share")


def compute_rounding_differences(
    rounded_lines: DataFrame, exact_lines: DataFrame, line_count: int | None = None
) -> DataFrame:
    """Summarize, per month and tier, the differences between independently rounded lines and document costs.

    The inputs are the transport component's rows from the two allocation methods. ``net_gap`` is the net amount
    overcharged to margins, and ``gross_gap`` is the sum of the absolute per-document differences. If an approximate
    ``line_count`` is given, the lines are compared in fixed-size partitions.
    """
    group_cols = ("year", "month", "tier")
    combined_lines = union_by_name(
        rounded_lines.selectExpr(*LINE_KEY, *group_cols, "amount AS charged"),
        exact_lines.selectExpr(*LINE_KEY, *group_cols, "amount AS cost"),
    )
    if line_count is not None:
        # A line's two rows come from different tasks, so partial aggregation before this shuffle would waste memory.
        combined_lines = repartition_by_row_count(
            combined_lines, LINE_KEY, line_count, _COMPARED_PER_TASK
        )
    return (
        combined_lines.groupBy(*LINE_KEY, *group_cols)
        .agg(*aliased_columns(**sum_money_columns("charged", "cost")))
        .groupBy("sale_doc_id", *group_cols)
        .agg(
            *aliased_columns(
                lines_off="count_if(charged <> cost)",
                gap="sum(charged - cost)",
                **sum_money_columns("cost"),
            )
        )
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                documents="count(*)",
                documents_off="count_if(gap <> 0)",
                lines_off="sum(lines_off)",
                **sum_money_columns("cost"),
                net_gap=round_money("sum(gap)"),
                gross_gap=round_money("sum(abs(gap))"),
                largest_gap=round_money("max(abs(gap))"),
            )
        )
    )


def _join_allocation_bases(lines: DataFrame, document_costs: DataFrame) -> DataFrame:
    """Join each document's allocation bases to its lines.

    Bucketed lines are not shuffled. The document side is shuffled unless it is already co-partitioned.
    """
    if "line_block" in document_costs.columns:
        return lines.join(
            document_costs.select(*_BLOCK_ALLOCATION_COLS), list(BLOCK_KEY), "left"
        )
    allocation_bases = document_costs.selectExpr(
        "sale_doc_id", "tier", *_ALLOCATION_BASE_COLS, *LINE_RANGE_AGGS
    )
    if "line_block" in lines.columns:
        return lines.join(
            explode_line_blocks(allocation_bases, lines), list(BLOCK_KEY), "left"
        )
    return join_to_lines(lines, allocation_bases, "left")


def _price_lines(lines: DataFrame, share: str) -> DataFrame:
    return lines.selectExpr(
        "*", *build_component_columns(TRANSPORT, share, decode("tier", TIER_NAMES))
    ).drop("is_long", *_ALLOCATION_BASE_COLS)
