"""Extraction of the sales lines used to compute margins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from marginloom import codes
from marginloom.functions.amounts import (
    round_money,
    coalesce_zero,
    quantity,
    rounded_ratio,
    total,
)
from marginloom.functions.periods import year_and_month
from marginloom.functions.sql import (
    literal,
    aliased_columns,
    aliased_exprs,
    is_in,
    struct,
)
from marginloom.operators.blocks import expand_to_blocks, long_documents
from marginloom.operators.joins import (
    BLOCK_KEY,
    LINE_RANGE_AGGS,
    join_to_lines,
    lookup_join,
    with_line_block,
)
from marginloom.sales import attributes
from marginloom.sales.attributes import signed_amount
from marginloom.sources.masters import get_item_attributes

LINE_KEY = ("sale_doc_id", "line_no")
LINE_COLUMNS = (*LINE_KEY, "year", "month", "item", "item_kind", "qty", "revenue")

# Project codes for recharges and internal transfers, which are neither sales nor free replacements.
RECHARGE_PROJECTS = ("3", "4", "5")
# The tax journal of invoices that the company issues to itself.
SELF_BILLING_JOURNAL = "VENAUTO"
# Customers whose delivery notes never count as free replacements.
REPLACEMENT_EXCLUDED_CUSTOMERS = ("149449", "24209")
# Trade customers get a delivery note with every order; only this reason prefix marks a replacement.
TRADE_CATEGORY = "BTOB"
REPLACEMENT_REASON_PREFIX = "KLSOST"

_SALE_TYPES = (codes.INVOICE, codes.ACCOMPANYING_INVOICE, codes.RECEIPT)
HAS_ITEM = "trim(item) <> ''"
IS_REPLACEMENT = f"(doc_type = {codes.REPLACEMENT})"
_IS_FREIGHT = f"(item = {literal(codes.FREIGHT_ITEM)})"
HEADER_COLUMNS = (
    "doc_type",
    "doc_date",
    "customer",
    "category",
    "project_code",
    "credit_group",
    "payment",
    "store",
    "country",
)
# Line-level expressions summed per document to allocate freight.
_SUM_EXPRESSIONS = {"base": f"IF({_IS_FREIGHT}, NULL, amount)", "billed": "amount"}
_SHIPPING_COLUMNS = ("doc_type", "doc_date", "country_name", "channel")
_DOCUMENT_TOTALS = {
    "exact_weight": f"CAST(sum({attributes.LINE_WEIGHT}) AS DECIMAL(30, 13))",
    "document_revenue": round_money("sum(revenue)"),
    "line_count": "count(*)",
}
_TARIFF_COLUMNS = aliased_exprs(
    weight="CAST(exact_weight AS DECIMAL(18, 3))", macro_area=attributes.MACRO_AREA
)


def sales_lines(
    sale_docs: DataFrame,
    sale_doc_details: DataFrame,
    customers: DataFrame,
    item_master: DataFrame,
    num_buckets: int = 0,
) -> DataFrame:
    """Return one signed row per invoice, credit note or free replacement line.

    Freight billed to the customer, as a line or as a header charge, is allocated to the document's other lines
    in proportion to their value. Replacements have no revenue but keep their quantity, since their cost is a real loss.

    In addition to ``LINE_COLUMNS``, each line includes the header, customer and item attributes used by the cost
    components, so they do not have to join the source tables again.

    If ``num_buckets`` is set, lines get a ``line_block`` and are partitioned into their storage buckets before the
    header join. This avoids shuffling the resulting wide rows or the totals of short documents.
    """
    details = sale_doc_details.filter(HAS_ITEM).selectExpr(
        *LINE_KEY,
        *aliased_exprs(
            item="trim(item)",
            qty=quantity(coalesce_zero("qty")),
            amount=round_money(coalesce_zero("taxable_amount")),
        ),
        "agent_commission",
        "legacy",
    )
    headers = filter_sales_headers(sale_docs, customers)
    total_with_freight = round_money(f"billed + {coalesce_zero('shipping_charge')}")
    revenue_expr = f"""CASE
        WHEN {IS_REPLACEMENT} THEN 0
        WHEN base = 0 OR base = {total_with_freight} THEN amount
        WHEN base = amount THEN {total_with_freight}
        ELSE {rounded_ratio(f"amount * {total_with_freight}", "base")} END"""
    lines = lookup_join(details, get_item_attributes(item_master), ["item"])
    if num_buckets:
        lines = with_line_block(lines).repartition(num_buckets, *BLOCK_KEY)
    # Keep this projection here: a join directly after the repartition would override its partition count.
    item_attribute_exprs = aliased_exprs(
        item_kind=attributes.ITEM_KIND, unit_weight=attributes.UNIT_WEIGHT
    )
    lines = lines.selectExpr("* EXCEPT (item_kind, unit_weight)", *item_attribute_exprs)
    if num_buckets:
        lines = _join_headers_by_block(
            lines,
            expand_to_blocks(
                headers, long_documents(details, _aggregate_document_sums)
            ),
        )
    else:
        lines = join_to_lines(
            lines,
            headers.join(
                _aggregate_document_sums(details, **LINE_RANGE_AGGS), "sale_doc_id"
            ),
        )
    return lines.filter(f"{IS_REPLACEMENT} OR NOT {_IS_FREIGHT}").selectExpr(
        *LINE_KEY,
        *year_and_month("doc_date"),
        "item",
        "item_kind",
        *aliased_exprs(
            qty=signed_amount("qty"),
            revenue=signed_amount(round_money(revenue_expr)),
            taxable_amount="amount",
        ),
        "unit_weight",
        "item_type",
        "agent_commission",
        "legacy",
        *HEADER_COLUMNS,
        "channel",
        "country_name",
        *(["line_block"] if num_buckets else []),
    )


def sales_documents(lines: DataFrame) -> DataFrame:
    """Aggregate sales lines to one row per document, with its shipping weight, destination, channel and totals."""
    documents = lines.groupBy("sale_doc_id", *_SHIPPING_COLUMNS).agg(
        *aliased_columns(**_DOCUMENT_TOTALS, **LINE_RANGE_AGGS)
    )
    return documents.selectExpr("*", *_TARIFF_COLUMNS)


def find_long_sales_documents(lines: DataFrame) -> DataFrame:
    """Return the ``long_documents`` in the sales lines with their totals, for ``aggregate_documents_by_block``."""

    def aggregate_totals(document_lines: DataFrame) -> DataFrame:
        summary_exprs = aliased_exprs(
            shipped_as=struct(*_SHIPPING_COLUMNS), whole=struct(*_DOCUMENT_TOTALS)
        )
        return sales_documents(document_lines).selectExpr("sale_doc_id", *summary_exprs)

    return long_documents(lines, aggregate_totals)


def aggregate_documents_by_block(lines: DataFrame, long_docs: DataFrame) -> DataFrame:
    """Return a ``sales_documents`` row per ``line_block``, with an ``is_long`` flag. Bucketed lines are not shuffled."""
    # Use a range predicate to keep these columns out of the equi-join key, which must match the bucketing key.
    same_shipping = f"{struct(*_SHIPPING_COLUMNS)} BETWEEN shipped_as AND shipped_as"
    join_condition = F.expr(
        " AND ".join([*(f"{key} = _{key}" for key in BLOCK_KEY), same_shipping])
    )
    totals = {
        name: f"IF(whole IS NULL, {name}, whole.{name})" for name in _DOCUMENT_TOTALS
    }
    return (
        with_line_block(lines)
        .groupBy(*BLOCK_KEY, *_SHIPPING_COLUMNS)
        .agg(*aliased_columns(**_DOCUMENT_TOTALS))
        .join(
            long_docs.withColumnsRenamed({key: f"_{key}" for key in BLOCK_KEY}),
            join_condition,
            "left",
        )
        .selectExpr(
            *BLOCK_KEY,
            *_SHIPPING_COLUMNS,
            *aliased_exprs(**totals, is_long="whole IS NOT NULL"),
        )
        .selectExpr("*", *_TARIFF_COLUMNS)
    )


def filter_sales_headers(sale_docs: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the headers that qualify for the sales fact. A null code fails every predicate on it, even negated ones."""
    is_not_recharge = f"NOT {is_in('project_code', RECHARGE_PROJECTS)}"
    is_billed = f"""tax_journal <> {literal(SELF_BILLING_JOURNAL)}
        AND ({attributes.IS_CREDIT_NOTE} OR {is_in("doc_type", _SALE_TYPES)} AND {is_not_recharge})"""
    is_replacement_candidate = (
        f"{IS_REPLACEMENT} AND NOT {is_in('customer', REPLACEMENT_EXCLUDED_CUSTOMERS)}"
    )
    is_free_replacement = f"""IF(category = {literal(TRADE_CATEGORY)},
        startswith(reason, {literal(REPLACEMENT_REASON_PREFIX)}), {is_not_recharge})"""
    return (
        sale_docs.filter(
            f"NOT {is_in('customer', codes.SISTER_COMPANIES)} AND ({is_billed} OR {is_replacement_candidate})"
        )
        .join(customers, "customer", "left")
        .filter(f"NOT {IS_REPLACEMENT} OR {is_free_replacement}")
        .selectExpr(
            "sale_doc_id",
            "shipping_charge",
            *HEADER_COLUMNS,
            *aliased_exprs(
                channel=attributes.CHANNEL, country_name=attributes.COUNTRY_NAME
            ),
        )
    )


def _aggregate_document_sums(details: DataFrame, **others: str) -> DataFrame:
    agg_exprs = {
        name: round_money(total(expr)) for name, expr in _SUM_EXPRESSIONS.items()
    }
    return details.groupBy("sale_doc_id").agg(*aliased_columns(**agg_exprs, **others))


def _join_headers_by_block(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join lines to their headers and document totals, falling back to block totals when the header has none."""
    block_window = f"OVER (PARTITION BY {', '.join(BLOCK_KEY)})"
    block_totals = {
        f"block_{name}": round_money(coalesce_zero(f"sum({expr}) {block_window}"))
        for name, expr in _SUM_EXPRESSIONS.items()
    }
    joined = lines.selectExpr("*", *aliased_exprs(**block_totals)).join(
        headers, list(BLOCK_KEY)
    )
    return joined.withColumns(
        {name: coalesce(name, f"block_{name}") for name in _SUM_EXPRESSIONS}
    )
