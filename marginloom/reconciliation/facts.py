"""Fact tables underlying the tie-out and the COGS bridge.

Each fact has a ``year``, a ``subject`` (an account, item or document) and one or more amounts. It applies to the
periods of that year that start between ``begins_from`` and ``begins_until`` and end between ``ends_from`` and
``ends_until``. Totals and drill-downs aggregate the same facts, so they are always consistent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marginloom.functions.amounts import total
from marginloom.functions.periods import PERIOD, Span, explode_range
from marginloom.functions.sql import (
    literal_table,
    literal,
    aliased_columns,
    aliased_exprs,
    is_in,
)
from marginloom.operators.frames import repartition_by_row_count, union_by_name
from marginloom.operators.staging import stage
from marginloom.reconciliation import flows, ledger
from marginloom.reconciliation.packaging import IS_DIRECT_POSTING
from marginloom.sources.masters import IS_PACKAGING

# balance_type codes for a year's opening balance and a monthly change.
OPENING_BALANCE = 3145728
MONTHLY_CHANGE = 3145730

# Maps each key column to its subject kind. Subjects are encoded as "<kind>:<key>".
SUBJECT_KINDS = {
    "account": "ACCOUNT",
    "item": "ITEM",
    "entry_id": "STOCK_ENTRY",
    "sale_doc_id": "SALES_DOCUMENT",
    "journal_id": "JOURNAL",
}
SUBJECT_KIND = "nullif(substring_index(subject, ':', 1), '')"
SUBJECT_KEY = "substring(subject, instr(subject, ':') + 1)"

_PERIOD_BOUND_COLUMNS = (
    "year",
    "begins_from",
    "begins_until",
    "ends_from",
    "ends_until",
)
# A group that aggregates every amount uses almost 1 KB in a task's hash table.
_TOTALS_PER_TASK = 1 << 18


@dataclass(frozen=True)
class Facts:
    """A collection of fact DataFrames and the names of their amount columns."""

    frames: tuple[DataFrame, ...]
    amounts: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, period_bounds: list[str], key: str, **amounts: str
    ) -> Facts:
        """Create one fact per row, applying to the periods defined by ``period_bounds``."""
        subject = f"'{SUBJECT_KINDS[key]}:' || string({key})"
        return cls(
            (
                rows.selectExpr(
                    *period_bounds, *aliased_exprs(subject=subject, **amounts)
                ),
            ),
            tuple(amounts),
        )

    def summed(self, by: Sequence[str] = ()) -> Facts:
        """Pre-aggregate the facts by period bounds and the ``by`` columns, and materialize the result."""
        return Facts((stage(self._added_up(by), "facts"),), self.amounts)

    def totals(self, periods: Sequence[Span], by: Sequence[str] = ()) -> DataFrame:
        """Sum each amount by period and the ``by`` columns. Every period gets at least a zero-filled row."""
        periods_df = literal_table(self.frames[0].sparkSession, Span._fields, periods)
        return self._per_period(
            union_by_name(periods_df, _join_periods(self._added_up(by), periods_df)), by
        )

    def subject_totals(self, periods: Sequence[Span]) -> DataFrame:
        """Sum each amount by period and subject, for subjects with facts in that period. Scans the facts twice.

        Facts are repartitioned by subject before the period join fans them out, so the copies are never shuffled.
        """
        facts_df = union_by_name(*self.frames)
        max_fanout = max(Counter(year for year, _, _ in periods).values())
        repartitioned = repartition_by_row_count(
            facts_df, ["subject"], facts_df.count() * max_fanout, _TOTALS_PER_TASK
        )
        periods_df = literal_table(facts_df.sparkSession, Span._fields, periods)
        return self._per_period(_join_periods(repartitioned, periods_df), ["subject"])

    def _per_period(self, period_facts: DataFrame, by: Sequence[str]) -> DataFrame:
        return period_facts.groupBy(*Span._fields, *by).agg(
            *aliased_columns(**{amount: total(amount) for amount in self.amounts})
        )

    def _added_up(self, by: Sequence[str]) -> DataFrame:
        sums = aliased_columns(**{amount: f"sum({amount})" for amount in self.amounts})
        return (
            union_by_name(*self.frames).groupBy(*_PERIOD_BOUND_COLUMNS, *by).agg(*sums)
        )

    def __add__(self, other: Facts) -> Facts:
        return Facts(self.frames + other.frames, self.amounts + other.amounts)


def _join_periods(rows: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Join each fact to every requested period that it applies to."""
    return rows.join(broadcast(periods_df), "year").filter(
        "first_month BETWEEN begins_from AND begins_until AND last_month BETWEEN ends_from AND ends_until"
    )


def build_period_bounds(date_column: str | None = None, **overrides: str) -> list[str]:
    """Build bound expressions for the periods containing ``date_column``, or by default ``year`` and ``month``.

    ``overrides`` replaces individual bounds.
    """
    year, month = (
        (f"year({date_column})", f"month({date_column})")
        if date_column
        else ("year", "month")
    )
    return aliased_exprs(
        **dict(zip(_PERIOD_BOUND_COLUMNS, (year, "1", month, month, "12"))) | overrides
    )


def _relative_month(date_column: str, other: str) -> str:
    """Return SQL for a date's month number relative to the year of ``other``: below 1 or above 12 in other years."""
    return f"(12 * (year({date_column}) - year({other})) + month({date_column}))"


_IN_PERIOD_BOUNDS = build_period_bounds()
_PERIOD_START_BOUNDS = build_period_bounds(begins_from="month")
_PERIOD_END_BOUNDS = build_period_bounds(ends_until="month")


def account_facts(
    account_totals: DataFrame, balances: DataFrame, account_map: DataFrame
) -> Facts:
    """Build ledger facts for purchases, charges and stock. Every period uses the year's opening stock balance."""
    purchase_facts = Facts.of(
        account_totals,
        _IN_PERIOD_BOUNDS,
        "account",
        purchases=f"IF(role = {literal(ledger.PURCHASES)}, net, NULL)",
        charges=f"IF(role = {literal(ledger.PURCHASE_CHARGES)}, net, NULL)",
    )
    is_opening = f"balance_type = {OPENING_BALANCE}"
    stock_balances = balances.join(
        account_map.filter(f"role = {literal(ledger.STOCK)}"), "account", "left_semi"
    )
    return purchase_facts + Facts.of(
        stock_balances.filter(
            f"{is_opening} OR balance_type = {MONTHLY_CHANGE} AND month >= 1"
        ),
        build_period_bounds(begins_until="12", ends_from=f"IF({is_opening}, 1, month)"),
        "account",
        book_opening=f"IF({is_opening}, balance, NULL)",
        book_closing="balance",
    )


def build_stock_value_facts(cost_history: DataFrame) -> Facts:
    """Build facts for each period's opening and closing stock, valued at computed cost."""
    opening_facts = Facts.of(
        cost_history, _PERIOD_START_BOUNDS, "item", our_opening="opening_value"
    )
    return opening_facts + Facts.of(
        cost_history, _PERIOD_END_BOUNDS, "item", our_closing="closing_value"
    )


def build_stock_movement_facts(
    cost_history: DataFrame, stock_flows: DataFrame, item_master: DataFrame
) -> Facts:
    """Build facts for non-sale product movements and for the packaging stock that the bridge excludes."""
    packaging_items = item_master.filter(IS_PACKAGING).selectExpr("item")
    packaging_history = cost_history.join(packaging_items, "item", "left_semi")
    return (
        Facts.of(
            packaging_history,
            _PERIOD_START_BOUNDS,
            "item",
            packaging_opening="opening_value",
        )
        + Facts.of(
            packaging_history,
            _PERIOD_END_BOUNDS,
            "item",
            packaging_closing="closing_value",
        )
        + Facts.of(
            cost_history.join(packaging_items, "item", "left_anti"),
            _IN_PERIOD_BOUNDS,
            "item",
            returned="returned_qty * unit_cost",
            transferred="transfer_qty * unit_cost",
            our_charges="charge_value",
        )
        + Facts.of(
            stock_flows.filter(is_in("flow", [flows.ADJUSTED_UP, flows.ADJUSTED_DOWN])),
            _IN_PERIOD_BOUNDS,
            "item",
            adjusted_up=f"IF(flow = {literal(flows.ADJUSTED_UP)}, value, NULL)",
            adjusted_down=f"IF(flow = {literal(flows.ADJUSTED_DOWN)}, value, NULL)",
        )
    )


def build_product_cogs_facts(product_cogs: DataFrame) -> Facts:
    """Build COGS facts for products only."""
    return Facts.of(product_cogs, _IN_PERIOD_BOUNDS, "item", cogs="cogs")


def build_total_cogs_facts(costed_lines: DataFrame) -> Facts:
    """Build COGS facts for all goods, including packaging."""
    return Facts.of(costed_lines, _IN_PERIOD_BOUNDS, "item", all_cogs="cogs")


def build_unshipped_facts(cogs: DataFrame, open_spans: DataFrame) -> Facts:
    """Build COGS facts for a period's invoices whose order was still open at period end."""
    # An invoice has a single date, so group by its id alone. The join below can then reuse that partitioning.
    invoice_totals = cogs.groupBy("sale_doc_id").agg(
        *aliased_columns(year="max(year)", month="max(month)", amount="sum(cogs)")
    )
    spans = open_spans.selectExpr(
        "invoice_id AS sale_doc_id", "open_from", "open_through"
    ).distinct()
    open_periods = explode_range(
        f"greatest(open_from, {PERIOD})", "least(open_through, year * 12 + 11)"
    )
    invoice_periods = invoice_totals.join(spans, "sale_doc_id").selectExpr(
        *invoice_totals.columns, *aliased_exprs(period=open_periods)
    )
    end_month = "int(period % 12 + 1)"
    period_bounds = build_period_bounds(ends_from=end_month, ends_until=end_month)
    return Facts.of(
        invoice_periods.distinct(),
        period_bounds,
        "sale_doc_id",
        cogs_not_shipped="amount",
    )


def build_shipment_facts(
    unmatched_shipments: DataFrame, substitutions: DataFrame
) -> Facts:
    """Build facts for shipments that have no invoice in the period or were invoiced as different products."""
    month_after_invoice = (
        f"greatest({_relative_month('invoice_date', 'shipped_on')} + 1, 1)"
    )
    return Facts.of(
        substitutions,
        build_period_bounds("shipped_on"),
        "entry_id",
        substituted="delta",
    ) + Facts.of(
        unmatched_shipments,
        build_period_bounds("shipped_on", begins_from=month_after_invoice),
        "entry_id",
        shipped_invoiced_before="IF(invoice_date IS NOT NULL, value, NULL)",
        shipped_not_invoiced="IF(invoice_date IS NULL, value, NULL)",
    )


def build_purchase_timing_facts(
    receipt_links: DataFrame, undocumented_purchases: DataFrame
) -> Facts:
    """Build facts for undocumented purchases and for those with only the receipt or only the invoice in a period.

    A receipt whose invoice accrued in an earlier month produces two facts: one for the goods and one for the invoice.
    """
    accrual_month = _relative_month("accrued_on", "received_on")
    receipt_month = "month(received_on)"
    accrued_first = f"{accrual_month} < {receipt_month}"
    exploded_receipts = receipt_links.selectExpr(
        "*",
        f"explode(IF({accrued_first}, array(true, false), array(true))) AS has_goods",
    )
    period_bounds = build_period_bounds(
        "received_on",
        begins_from=f"IF(has_goods AND {accrued_first}, greatest({accrual_month} + 1, 1), 1)",
        begins_until=f"IF(has_goods, {receipt_month}, {accrual_month})",
        ends_from=f"IF(has_goods, {receipt_month}, {accrual_month})",
        ends_until=f"IF(has_goods, IF({accrual_month} > {receipt_month}, {accrual_month} - 1, 12), {receipt_month} - 1)",
    )
    return Facts.of(
        exploded_receipts,
        period_bounds,
        "entry_id",
        not_invoiced="IF(accrued_on IS NULL, value, NULL)",
        invoiced_before=f"IF(has_goods AND {accrued_first}, value, NULL)",
        invoiced_after=f"IF({accrual_month} > {receipt_month}, value, NULL)",
        received_later="IF(has_goods, NULL, value)",
    ) + Facts.of(
        undocumented_purchases, _IN_PERIOD_BOUNDS, "journal_id", without_document="net"
    )


def build_receipt_facts(
    product_receipts: DataFrame,
    packaging_receipts: DataFrame,
    packaging_postings: DataFrame,
) -> Facts:
    """Build facts for product receipts, packaging receipts and packaging ledger postings."""
    booked_amounts = {
        "packaging_booked": "ledger",
        "packaging_direct": f"IF({IS_DIRECT_POSTING}, ledger, NULL)",
    }
    return (
        Facts.of(
            product_receipts,
            _IN_PERIOD_BOUNDS,
            "entry_id",
            products_received="received",
        )
        + Facts.of(
            packaging_receipts,
            build_period_bounds("posting_date"),
            "entry_id",
            packaging_received="received",
        )
        + Facts.of(
            packaging_postings,
            build_period_bounds("accrual_date"),
            "journal_id",
            **booked_amounts,
        )
    )
