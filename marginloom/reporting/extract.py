"""Denormalized sales fact table for the BI tool."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.functions.amounts import round_money, sum_money_columns, quantity
from marginloom.functions.sql import (
    decode,
    case_when,
    literal,
    aliased_columns,
    aliased_exprs,
    is_in,
)
from marginloom.functions.text import trim_to_null
from marginloom.margins.legacy_split import LINE_COSTS, MONTHLY_MATERIAL
from marginloom.operators.joins import lookup_join
from marginloom.reporting.statement import DOCUMENT_DIMENSIONS, ITEM_DIMENSIONS
from marginloom.sales import attributes
from marginloom.sales.lines import LINE_COLUMNS
from marginloom.sources.masters import customers, get_suppliers

# Document type labels used by the BI tool; all other sales documents are labeled as invoices.
DOCUMENT_TYPES = {codes.CREDIT_NOTE: "Accredito", codes.REPLACEMENT: "Sostituzione"}
# Maps each BI cost measure to the legacy cost table columns it sums.
COST_MEASURES = {
    "cost_of_sales": (
        "monthly_material",
        "duty",
        "inbound_freight",
        "logistics",
        "packaging",
    ),
    "commercial_charges": ("bonus", "freight", "commission", "agent_commission"),
}
# Replacement reasons by project code.
REPLACEMENT_REASONS = {
    "0": "not stated",
    "1": "damaged or broken",
    "2": "defective",
    "6": "damaged in the warehouse",
    "7": "photo sample",
    "C": "document reissued",
}
# Credit note reasons by credit group.
CREDIT_REASONS = {
    "A": "order cancelled",
    "I": "order cannot be fulfilled",
    "C": "document reissued",
    "R": "goods returned",
    "RC": "returned by the customer",
    "DT": "damaged in transit",
    "DF": "supplier's defect",
    "DL": "damaged in the warehouse",
}
# The key account sells under its own label; otherwise the department determines the brand.
BRAND = case_when(
    {
        "RETAIL": f"customer = {literal(codes.KEY_ACCOUNT)}",
        "TRADE": f"{attributes.DEPARTMENT} = {literal(attributes.TRADE_DEPARTMENT)}",
    },
    "CONSUMER",
)

_DOCUMENT_TYPE = decode("doc_type", DOCUMENT_TYPES, attributes.INVOICE_NAME)


def deliveries(sale_doc_shipping: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return each document's booked ``carrier`` and destination. Foreign shipments use the country as the province."""
    is_domestic = f"ship_country = {literal(codes.HOME_COUNTRY)}"
    cleaned_exprs = aliased_exprs(
        carrier=trim_to_null("carrier"),
        ship_country=f"upper({trim_to_null('ship_country')})",
    )
    return (
        sale_doc_shipping.selectExpr("sale_doc_id", "ship_province", *cleaned_exprs)
        .selectExpr(
            "*",
            *aliased_exprs(
                province=f"IF({is_domestic}, upper({trim_to_null('ship_province')}), NULL)"
            ),
        )
        .join(provinces, "province", "left")
        .selectExpr(
            "* EXCEPT (province, ship_province)",
            f"IF({is_domestic}, province, ship_country) AS ship_province",
        )
    )


def sales_extract(
    lines: DataFrame,
    item_master: DataFrame,
    parties: DataFrame,
    delivery_details: DataFrame,
) -> DataFrame:
    """Return one row per sales line with its dimensions and ``COST_MEASURES``, which are negated on credit notes.

    ``lines`` must come from ``legacy_split.with_cost_rates``, which avoids a second pass to compute the measures.
    Missing income statement dimensions default to ``(n/d)`` to match that report; other dimensions stay null.
    """
    items = item_master.selectExpr(
        "item", "type_name", "product_line", "line_name", "supplier"
    )
    cost_exprs = {**LINE_COSTS, "monthly_material": MONTHLY_MATERIAL}
    measure_exprs = {
        measure: " + ".join(cost_exprs[column] for column in columns)
        for measure, columns in COST_MEASURES.items()
    }
    enriched_lines = (
        lookup_join(
            lines.selectExpr("*", *aliased_exprs(**measure_exprs)),
            delivery_details,
            ["sale_doc_id"],
        )
        .join(items.join(get_suppliers(parties), "supplier", "left"), "item", "left")
        .join(customers(parties).drop("category"), "customer", "left")
    )
    return enriched_lines.selectExpr(
        *LINE_COLUMNS,
        "doc_date",
        *aliased_exprs(
            quarter="quarter(doc_date)",
            week="weekofyear(doc_date)",
            document_type=_DOCUMENT_TYPE,
        ),
        "customer",
        "store",
        "category",
        "channel",
        *aliased_exprs(
            department=attributes.DEPARTMENT,
            brand=BRAND,
            agent=_coalesce_or_unknown(DOCUMENT_DIMENSIONS["agent"]),
        ),
        *aliased_exprs(
            **{
                dimension: _coalesce_or_unknown(member_expr)
                for dimension, member_expr in ITEM_DIMENSIONS.items()
            }
        ),
        "supplier",
        "supplier_name",
        "carrier",
        "ship_country",
        "ship_province",
        "region",
        *aliased_exprs(
            **{
                measure: round_money(attributes.signed_amount(measure))
                for measure in COST_MEASURES
            }
        ),
    )


def summarize_after_sales_reasons(lines: DataFrame) -> DataFrame:
    """Aggregate line count, quantity and revenue of credit notes and free replacements by month, type and reason."""

    def decode_reason(code_column: str, labels: dict[str, str]) -> str:
        return _coalesce_or_unknown(
            decode(f"trim({code_column})", labels), trim_to_null(code_column)
        )

    credit_reason = decode_reason("credit_group", CREDIT_REASONS)
    replacement_reason = decode_reason("project_code", REPLACEMENT_REASONS)
    reason_expr = (
        f"IF({attributes.IS_CREDIT_NOTE}, {credit_reason}, {replacement_reason})"
    )
    return (
        lines.filter(is_in("doc_type", DOCUMENT_TYPES))
        .selectExpr(
            "*", *aliased_exprs(document_type=_DOCUMENT_TYPE, reason=reason_expr)
        )
        .groupBy("year", "month", "document_type", "reason")
        .agg(
            *aliased_columns(
                line_count="count(*)",
                qty=quantity("sum(qty)"),
                **sum_money_columns("revenue"),
            )
        )
    )


def _coalesce_or_unknown(*expressions: str) -> str:
    return f"coalesce({', '.join(expressions)}, {literal(codes.UNKNOWN)})"
