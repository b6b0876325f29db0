"""Document and item search, and document detail views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom.functions.amounts import round_money, total
from marginloom.functions.sql import (
    array,
    literal,
    aliased_columns,
    aliased_exprs,
    struct,
)
from marginloom.functions.text import any_contains
from marginloom.margins.assembly import MARGIN_COLUMNS
from marginloom.margins.pricing import amount_column_name
from marginloom.margins.registry import Component, get_active_components
from marginloom.operators.ranking import top_per_group

# Shorter search strings would match nearly every item.
MIN_SEARCH_LENGTH = 2


def build_nested_documents(
    priced_margins: DataFrame,
    registry: Sequence[Component],
    sale_docs: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Build one row per document, with nested lines sorted by line number and their components by level and code."""
    sorted_components = sorted(
        (component.level, code)
        for code, component in get_active_components(registry).items()
    )
    amounts = array(
        struct(component=literal(code), amount=amount_column_name(code))
        for _, code in sorted_components
    )
    components = f"filter({amounts}, part -> part.amount IS NOT NULL)"
    line_struct = struct(
        "line_no", "item", "qty", "revenue", *MARGIN_COLUMNS, components=components
    )
    nested_lines = (
        priced_margins.selectExpr("sale_doc_id", *aliased_exprs(line=line_struct))
        .groupBy("sale_doc_id")
        .agg(*aliased_columns(doc_lines="sort_array(collect_list(line))"))
    )
    headers = sale_docs.join(customers, "customer", "left").selectExpr(
        "sale_doc_id", "doc_no", "doc_type", "doc_date", "customer", "customer_name"
    )
    return headers.join(nested_lines, "sale_doc_id")


def filter_documents_by_text(
    sale_docs: DataFrame, customers: DataFrame, search_text: str
) -> DataFrame:
    """Return document headers whose number, customer name or id contains ``search_text``. Empty text matches all."""
    return (
        sale_docs.join(
            customers.selectExpr("customer", "customer_name"), "customer", "left"
        )
        .filter(
            any_contains(
                ["doc_no", "customer_name", "string(sale_doc_id)"],
                search_text.strip(" "),
            )
        )
        .drop("customer_name")
    )


def get_top_documents(costed_lines: DataFrame, limit: int = 300) -> DataFrame:
    """Return each month's top documents by revenue, with their first-level margin and count of uncosted lines."""
    document_totals = costed_lines.groupBy("sale_doc_id", "year", "month").agg(
        *aliased_columns(
            line_count="count(*)",
            revenue=round_money("sum(revenue)"),
            mdc1=round_money(f"sum(revenue) - {total('cogs')}"),
            lines_without_cost="count_if(cogs IS NULL)",
        )
    )
    return top_per_group(
        document_totals, ["year", "month"], "revenue DESC, sale_doc_id", limit
    ).selectExpr(
        "sale_doc_id",
        "year",
        "month",
        "position",
        "line_count",
        "revenue",
        "mdc1",
        "lines_without_cost",
    )


def filter_items_by_text(
    item_master: DataFrame, search_text: str, limit: int = 25
) -> DataFrame:
    """Return up to ``limit`` items whose code or description contains ``search_text``, ordered by code."""
    search_text = search_text.strip(" ")
    condition = (
        any_contains(["item", "description"], search_text)
        if len(search_text) >= MIN_SEARCH_LENGTH
        else "false"
    )
    return (
        item_master.filter(condition)
        .selectExpr("item", "description")
        .orderBy("item")
        .limit(limit)
    )
