"""The legacy per-line cost table, which older reports still read.

It uses a simpler model than the margins: flat percentages of the taxable amount, a standard material cost, and
unsigned amounts on credit notes. A refresh recomputes the costs that have a rate and leaves the rest unchanged.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from marginloom import codes
from marginloom.functions.amounts import (
    round_money,
    coalesce_zero,
    percent_of,
    rounded_ratio,
    total,
)
from marginloom.functions.periods import year_and_month
from marginloom.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    aliased_exprs,
    is_in,
    struct,
)
from marginloom.functions.text import trim_to_null
from marginloom.margins import pricing
from marginloom.margins.components import (
    CARD_FEE_RATE,
    PLATFORM_START,
    IS_NON_REFUNDABLE,
)
from marginloom.operators.joins import LINE_RANGE_AGGS, join_to_lines
from marginloom.sales.attributes import RATE_KEY
from marginloom.sales.lines import HEADER_COLUMNS, LINE_KEY

# From this date, duties and inbound freight are included in inventory cost and are no longer charged per line.
LANDED_COST_START = datetime.date(2020, 9, 30)
# Code prefix for trade customers, which have a separate freight rate.
TRADE_PREFIX = "B2B"
# Customer excluded from freight estimates.
NO_FREIGHT_CUSTOMER = "135774"

_IS_FREIGHT = f"(item <=> {literal(codes.FREIGHT_ITEM)})"
_FREIGHT_RATE = f"""CASE
    WHEN customer = {literal(NO_FREIGHT_CUSTOMER)} THEN 0
    WHEN startswith(customer, {literal(TRADE_PREFIX)}) THEN freight_b2b
    WHEN upper(trim(country)) = {literal(codes.HOME_COUNTRY)} THEN freight_home
    ELSE freight_abroad END"""
_IS_SERVICE = f"(item_kind <=> {literal(codes.SERVICE)})"
_IS_FEE_WAIVED = f"{_IS_SERVICE} OR {IS_NON_REFUNDABLE}"
_USES_LANDED_COST = f"doc_date >= {literal(LANDED_COST_START)}"
_IS_PHOTO_SAMPLE = (
    f"doc_type = {codes.REPLACEMENT} AND project_code = {literal(codes.PHOTO_SAMPLES)}"
)


def _cost_expr(rate: str, is_waived: str = "false", fallback: str = "NULL") -> str:
    return round_money(
        f"IF({is_waived}, 0, coalesce({percent_of('taxable_amount', rate)}, {fallback}, 0))"
    )


# Cost expressions that depend only on the line and the rates added by ``with_cost_rates``.
LINE_COSTS = {
    "commission": _cost_expr("commission_rate", _IS_FEE_WAIVED, "legacy.commission"),
    "platform_fee": _cost_expr(
        "platform_rate",
        f"{_IS_FEE_WAIVED} OR doc_date < {literal(PLATFORM_START)}",
        "legacy.platform",
    ),
    "agent_commission": round_money(
        "coalesce(nullif(agent_commission, 0), legacy.agent, 0)"
    ),
    "collection_fee": _cost_expr(CARD_FEE_RATE),
    "insurance": _cost_expr("insurance_rate", _IS_SERVICE),
    "interest": _cost_expr("interest_rate", _IS_SERVICE),
    "packaging": _cost_expr("packaging_rate", _IS_FEE_WAIVED),
    "logistics": _cost_expr("logistics_rate", _IS_SERVICE),
    "bonus": _cost_expr("bonus_rate"),
    "duty": _cost_expr("duty", _USES_LANDED_COST),
    "inbound_freight": _cost_expr("inbound_freight", _USES_LANDED_COST),
    "freight": _cost_expr(_FREIGHT_RATE, _IS_FEE_WAIVED),
}
MONTHLY_MATERIAL = round_money(
    f"IF({_IS_PHOTO_SAMPLE}, 0, {coalesce_zero('legacy.material')})"
)


def refresh_cost_split(
    sale_docs: DataFrame,
    sale_doc_details: DataFrame,
    customers: DataFrame,
    item_master: DataFrame,
    rate_rules: DataFrame,
    item_type_rates: DataFrame,
    standard_costs: DataFrame,
) -> DataFrame:
    """Rebuild the legacy cost table, with one row per sales document line and no null costs.

    Rates come from the channel's or store's general rule in effect on the document date, or from the item
    type. ``standard_material`` uses the standard cost as of the end of the previous quarter, and
    ``monthly_material`` comes from the legacy system.
    """
    items = item_master.selectExpr(
        "item",
        "item_type",
        *aliased_exprs(item_kind=case_when({codes.SERVICE: "NOT is_good"})),
    )
    lines = _build_document_lines(sale_docs, sale_doc_details, customers).join(
        items, "item", "left"
    )
    lines = lines.join(standard_costs, ["item", "quarter_end"], "left")
    return with_cost_rates(lines, rate_rules, item_type_rates).selectExpr(
        *LINE_KEY,
        *year_and_month("doc_date"),
        "item",
        *aliased_exprs(
            **LINE_COSTS,
            recovered_freight="recovered_freight",
            standard_material=round_money(
                f"IF({IS_NON_REFUNDABLE}, 0, {coalesce_zero('qty * standard_cost')})"
            ),
            monthly_material=MONTHLY_MATERIAL,
        ),
    )


def with_cost_rates(
    lines: DataFrame, rate_rules: DataFrame, item_type_rates: DataFrame
) -> DataFrame:
    """Add the rate columns required by ``LINE_COSTS`` to document lines or sales lines."""
    channel_kinds = ["COMMISSION", "PLATFORM", pricing.INSURANCE, pricing.INTEREST]
    lines = _with_rates(
        lines.join(item_type_rates, "item_type", "left"),
        rate_rules,
        RATE_KEY,
        channel_kinds,
    )
    return _with_rates(
        lines,
        rate_rules,
        "store",
        [pricing.PACKAGING, pricing.LOGISTICS, pricing.BONUS],
    )


def _with_rates(
    lines: DataFrame, rate_rules: DataFrame, join_key: str, kinds: Sequence[str]
) -> DataFrame:
    """Add each ``<kind>_rate`` from the latest general rule for ``join_key`` as of ``doc_date``. Ties go to the lowest id."""
    is_general_rule = f"area = {literal(codes.WILDCARD)} AND item_type = {literal(codes.WILDCARD)} AND {is_in('kind', kinds)}"
    rate_version = struct("valid_from", precedence="-rule_id", rate="rate")
    kind_literals = {kind.lower(): literal(kind) for kind in kinds}
    history_aggs = {
        f"_{name}": f"collect_list({rate_version}) FILTER (WHERE kind = {kind})"
        for name, kind in kind_literals.items()
    }
    effective_rates = {
        f"{name}_rate": f"array_max(filter(_{name}, r -> r.valid_from <= doc_date)).rate"
        for name in kind_literals
    }
    rate_lookup = (
        rate_rules.filter(is_general_rule)
        .groupBy(col("channel").alias("_rate_key"))
        .agg(*aliased_columns(**history_aggs))
    )
    return lines.join(rate_lookup, expr(f"{join_key} = _rate_key"), "left").selectExpr(
        *lines.columns, *aliased_exprs(**effective_rates)
    )


def _build_document_lines(
    sale_docs: DataFrame, sale_doc_details: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join document lines to their headers, adding recovered freight and the previous ``quarter_end``."""
    details = sale_doc_details.selectExpr(
        *LINE_KEY,
        "qty",
        "agent_commission",
        "legacy",
        *aliased_exprs(
            item=trim_to_null("item"), amount=coalesce_zero("taxable_amount")
        ),
    )
    document_totals = details.groupBy("sale_doc_id").agg(
        *aliased_columns(
            base=round_money(total("amount", f"NOT {_IS_FREIGHT}")),
            freight=total("amount", _IS_FREIGHT),
            **LINE_RANGE_AGGS,
        )
    )
    documents = sale_docs.join(customers, "customer", "left").join(
        document_totals, "sale_doc_id"
    )
    total_freight = round_money(f"freight + {coalesce_zero('shipping_charge')}")
    return join_to_lines(details, documents).selectExpr(
        *details.columns,
        *HEADER_COLUMNS,
        *aliased_exprs(
            taxable_amount="amount",
            quarter_end="trunc(doc_date, 'QUARTER') - 1",
            recovered_freight=round_money(
                f"IF({_IS_FREIGHT} OR base = 0 OR {total_freight} = 0, 0, {rounded_ratio(f'amount * {total_freight}', 'base')})"
            ),
        ),
    )
