"""Run the margin formulas on a worked example, without an ERP.

A case is a JSON file such as::

    {"year": 2026, "month": 4, "commission_percent": 12, "transport_per_unit": 3,
     "lines": [{"line_no": 1, "item": "TAP", "qty": 10, "revenue": 1000.00}],
     "costs": [{"item": "TAP", "year": 2026, "month": 1, "cost": 42.0}]}

``commission_percent`` and ``transport_per_unit`` are optional.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom import codes
from marginloom.costing.certification import STOCK_COST, costs_as_of
from marginloom.functions.amounts import percent_of
from marginloom.functions.periods import collect_distinct_months
from marginloom.functions.sql import literal, aliased_exprs
from marginloom.margins import pricing
from marginloom.margins.assembly import build_line_statement, with_margins
from marginloom.margins.components import price_cogs
from marginloom.margins.registry import COMPONENTS

CASE_SCHEMA = """
    year INT, month INT, commission_percent DECIMAL(12, 4), transport_per_unit DECIMAL(18, 4),
    lines ARRAY<STRUCT<line_no: INT, item: STRING, qty: DECIMAL(18, 4), revenue: DECIMAL(18, 2)>>,
    costs ARRAY<STRUCT<item: STRING, year: INT, month: INT, cost: DECIMAL(18, 4)>>"""

_PRICED_COMPONENTS = (pricing.COGS, pricing.COMMISSION, pricing.TRANSPORT)
_INVOICE_DEFAULTS = {
    "sale_doc_id": 1,
    "doc_type": codes.INVOICE,
    "item_kind": codes.GOODS,
    "credit_group": "",
    "project_code": "",
}


def compute_case_margins(spark: SparkSession, path: str) -> DataFrame:
    """Compute margins for a case file, treating its lines as a single invoice for goods."""
    case_df = spark.read.json(path, CASE_SCHEMA, multiLine=True, mode="FAILFAST")
    lines = case_df.selectExpr(
        "* EXCEPT (lines, costs)",
        "inline(lines)",
        *aliased_exprs(
            **{name: literal(value) for name, value in _INVOICE_DEFAULTS.items()}
        ),
    )
    costs = costs_as_of(
        case_df.selectExpr("inline(costs)"), collect_distinct_months(case_df)
    )
    priced_lines = price_cogs(
        lines, costs.selectExpr("*", *aliased_exprs(cost_type=literal(STOCK_COST)))
    ).selectExpr(
        "*",
        *pricing.build_component_columns(
            pricing.COMMISSION,
            percent_of("revenue", "commission_percent"),
            "'rate of the case'",
        ),
        *pricing.build_component_columns(
            pricing.TRANSPORT, "qty * transport_per_unit", "'rate of the case'"
        ),
    )
    return build_line_statement(
        with_margins(
            priced_lines,
            [
                component
                for component in COMPONENTS
                if component.code in _PRICED_COMPONENTS
            ],
        )
    )
