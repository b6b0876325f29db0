"""Income statement aggregations by dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.costing.erp_history import ITEM_MONTH
from marginloom.costing.movements import IS_RETURN, explode_item_lines
from marginloom.costing.rollforward import with_unit_cost
from marginloom.functions.amounts import round_money, sum_money_columns, quantity, total
from marginloom.functions.periods import zero_pad_month, year_and_month
from marginloom.functions.sql import (
    array,
    literal,
    aliased_columns,
    aliased_exprs,
    struct,
)
from marginloom.margins import pricing
from marginloom.margins.assembly import MARGIN_COLUMNS
from marginloom.operators.frames import union_by_name
from marginloom.operators.staging import stage
from marginloom.sales.attributes import DEPARTMENT, DOCUMENT_TYPE, signed_amount
from marginloom.sources.masters import exclude_packaging

# Maps each dimension to the SQL expression for its member. A document has one member per document dimension, but
# can have several per item dimension.
DOCUMENT_DIMENSIONS = {
    "channel": "channel",
    "department": DEPARTMENT,
    "customer": "coalesce(customer_name, customer)",
    "agent": "coalesce(agent_name, agent)",
    "month": zero_pad_month("month"),
    "document_type": DOCUMENT_TYPE,
    "total": "''",
}
ITEM_DIMENSIONS = {
    "item_type": "coalesce(type_name, item_type)",
    "product_line": "coalesce(line_name, product_line)",
}
DIMENSIONS = (*DOCUMENT_DIMENSIONS, *ITEM_DIMENSIONS)
RETURNS_ROW_LABEL = "Resi da clienti"
SELLING_COSTS = {
    "commission": pricing.COMMISSION,
    "platform": pricing.PLATFORM_FEE,
    "agent": pricing.AGENT_COMMISSION,
}

_DOCUMENT_COLUMNS = ("sale_doc_id", "year", "month", "doc_type", "customer", "channel")
_AMOUNTS = {
    "revenue": "sum(revenue)",
    "material": "sum(revenue) - sum(mdc1)",
    "commercial": "sum(mdc1) - sum(mdc2)",
    "transport": "sum(mdc2) - sum(mdc3)",
    "margin": "sum(mdc3)",
}
_STATEMENT_MEASURES = {**sum_money_columns(*_AMOUNTS), "documents": "count(*)"}
_STATEMENT_ROLLUP_MEASURES = {**_STATEMENT_MEASURES, "documents": total("documents")}


def income_statement(
    margins: DataFrame,
    customers: DataFrame,
    item_master: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Aggregate revenue, costs (material, commercial, transport) and margin by year, dimension and member."""
    return (
        _compute_partial_aggregates(margins, customers, item_master, dimensions)
        .groupBy("year", "dimension", "member")
        .agg(*aliased_columns(**_STATEMENT_ROLLUP_MEASURES))
        .selectExpr(
            "* EXCEPT (documents)",
            "100 * double(margin) / nullif(revenue, 0) AS margin_pct",
            "documents",
        )
    )


def build_customer_breakdown(
    margins: DataFrame,
    customers: DataFrame,
    item_master: DataFrame,
    dimensions: Sequence[str],
    member: str | None = None,
) -> DataFrame:
    """Break down the income statement for ``dimensions`` by customer, optionally filtered to one ``member``."""
    customer_columns = {
        "customer_name": "coalesce(customer_name, customer)",
        "category": "trim(category)",
        "category_notes": "trim(category_notes)",
    }
    return (
        _compute_partial_aggregates(
            margins, customers, item_master, dimensions, by_customer=True
        )
        .filter("true" if member is None else f"member = {literal(member)}")
        .selectExpr(
            "year",
            "dimension",
            "member",
            "customer",
            *aliased_exprs(**customer_columns),
            *_STATEMENT_MEASURES,
        )
        .groupBy("year", "dimension", "member", "customer", *customer_columns)
        .agg(*aliased_columns(**_STATEMENT_ROLLUP_MEASURES))
    )


def returned_goods(
    sale_docs: DataFrame,
    sale_doc_details: DataFrame,
    stock_entries: DataFrame,
    item_master: DataFrame,
    cost_history: DataFrame,
    certified_costs: DataFrame,
) -> DataFrame:
    """Summarize returns by month: document count, ``restocked`` value and ``non_conforming`` (not restocked) value."""
    return_docs = sale_docs.filter(f"doc_type = {codes.CUSTOMER_RETURN}").selectExpr(
        "sale_doc_id", *year_and_month("doc_date")
    )
    return_lines = sale_doc_details.join(return_docs, "sale_doc_id").selectExpr(
        "trim(item) AS item", "year", "month", "abs(qty) AS announced"
    )
    restocked_lines = exclude_packaging(
        explode_item_lines(stock_entries.filter(f"{IS_RETURN} AND NOT cancelled")),
        item_master,
    )
    by_item = (
        union_by_name(return_lines, restocked_lines.selectExpr(*ITEM_MONTH, "qty"))
        .groupBy(*ITEM_MONTH)
        .agg(
            *aliased_columns(
                qty=total("qty"),
                missing_qty=quantity(f"{total('announced')} - {total('qty')}"),
            )
        )
        .join(certified_costs, list(ITEM_MONTH), "left")
    )
    return (
        union_by_name(with_unit_cost(by_item, cost_history), return_docs)
        .groupBy("year", "month")
        .agg(
            *aliased_columns(
                documents="count(sale_doc_id)",
                restocked=total("qty * unit_cost"),
                non_conforming=round_money(total("missing_qty * cost")),
            )
        )
    )


def build_statement_with_returns(margins: DataFrame, returns: DataFrame) -> DataFrame:
    """Build the monthly statement by document type, plus a row crediting the material cost of ``returned_goods``."""
    by_type = (
        _aggregate_by_document(margins)
        .selectExpr("*", *aliased_exprs(document_type=DOCUMENT_TYPE))
        .groupBy("year", "month", "document_type")
        .agg(*aliased_columns(**_STATEMENT_MEASURES))
    )
    by_type = stage(by_type, "statement-by-type")
    returns_rows = (
        by_type.selectExpr("year", "month")
        .distinct()
        .join(returns, ["year", "month"], "left")
        .selectExpr(
            "year",
            "month",
            *aliased_exprs(
                document_type=literal(RETURNS_ROW_LABEL),
                **dict.fromkeys(
                    ("revenue", "commercial", "transport"), round_money("0")
                ),
                material="0 - coalesce(restocked, 0)",
                documents="coalesce(documents, 0)",
                non_conforming=round_money("coalesce(non_conforming, 0)"),
            ),
        )
    )
    return union_by_name(by_type, returns_rows).drop("margin")


def summarize_commercial_costs(priced_lines: DataFrame) -> DataFrame:
    """Sum the three selling costs and their legacy equivalents by month and channel, with a total row per month."""
    cost_columns = {
        name: pricing.amount_column_name(code) for name, code in SELLING_COSTS.items()
    }
    legacy_columns = {
        f"legacy_{name}": signed_amount(f"legacy.{name}") for name in cost_columns
    }
    group_keys = ["year", "month", "channel"]
    aggregations = aliased_columns(
        **sum_money_columns("revenue", *cost_columns, *legacy_columns)
    )
    return (
        priced_lines.selectExpr(
            *group_keys, "revenue", *aliased_exprs(**cost_columns, **legacy_columns)
        )
        .groupBy(*group_keys)
        .agg(*aggregations)
        .groupingSets([group_keys, ["year", "month"]], *group_keys)
        .agg(*aggregations)
        .selectExpr(
            "year",
            "month",
            "channel IS NULL AS is_total",
            "coalesce(channel, '') AS channel",
            "revenue",
            *cost_columns,
            *aliased_exprs(commercial=round_money(" + ".join(cost_columns))),
            *legacy_columns,
        )
    )


def _compute_partial_aggregates(
    margins: DataFrame,
    customers: DataFrame,
    item_master: DataFrame,
    dimensions: Sequence[str],
    by_customer: bool = False,
) -> DataFrame:
    """Compute partial aggregates per dimension and member. Summing ``documents`` gives the distinct document count.

    Documents are aggregated before the customer join, so high-volume customers do not cause skew.
    Item dimension rows retain their customer only if ``by_customer`` is set.
    """
    unknown_dimensions = set(dimensions) - set(DIMENSIONS)
    if unknown_dimensions or not dimensions:
        raise ValueError(
            f"choose dimensions from {DIMENSIONS}, not {sorted(unknown_dimensions)}"
        )

    def build_member_exprs(dimension_exprs: dict[str, str]) -> list[dict[str, str]]:
        return [
            {
                "dimension": literal(name),
                "member": f"coalesce({member_expr}, {literal(codes.UNKNOWN)})",
            }
            for name, member_expr in dimension_exprs.items()
            if name in dimensions
        ]

    item_members = build_member_exprs(ITEM_DIMENSIONS)
    document_members = build_member_exprs(DOCUMENT_DIMENSIONS)
    if item_members:
        items = item_master.selectExpr(
            "item", "item_type", "type_name", "product_line", "line_name"
        )
        margins = margins.drop("item_type").join(items, "item", "left")
    # A null dimension marks the document total, which is computed once and reused for all document dimensions.
    groupings = item_members + (
        [{"dimension": "NULL", "member": "NULL"}] if document_members else []
    )
    groupings_array = array(
        struct("revenue", *MARGIN_COLUMNS, **grouping) for grouping in groupings
    )
    document_members_array = array(struct(**member) for member in document_members)
    header_columns = ["month", "doc_type", "channel", "customer"]
    group_keys = {
        column: f"IF(dimension IS NULL, {column}, NULL)" for column in header_columns
    }
    if by_customer:
        group_keys["customer"] = "customer"
    exploded_lines = margins.selectExpr(
        *_DOCUMENT_COLUMNS, f"inline({groupings_array})"
    ).selectExpr(f"* EXCEPT ({', '.join(group_keys)})", *aliased_exprs(**group_keys))
    return (
        _aggregate_by_document(exploded_lines, "dimension", "member")
        .groupBy("year", "dimension", "member", *group_keys)
        .agg(*aliased_columns(**_STATEMENT_MEASURES))
        .join(customers, "customer", "left")
        .selectExpr(
            "* EXCEPT (dimension, member)",
            f"inline(IF(dimension IS NULL, {document_members_array}, array(struct(dimension, member))))",
        )
    )


def _aggregate_by_document(margins: DataFrame, *extra_keys: str) -> DataFrame:
    agg_exprs = {name: round_money(amount) for name, amount in _AMOUNTS.items()}
    return margins.groupBy(*_DOCUMENT_COLUMNS, *extra_keys).agg(
        *aliased_columns(**agg_exprs)
    )
