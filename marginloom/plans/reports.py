"""Reports parameterized by period, dimension or search text."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginloom.functions.periods import Month, Span, date_in_months, months_in_years
from marginloom.functions.sql import literal, aliased_exprs
from marginloom.links.open_orders import open_spans
from marginloom.operators.staging import stage
from marginloom.plans.books import Books
from marginloom.reconciliation import bridge, facts, flows, ledger, packaging, purchases
from marginloom.reconciliation.facts import Facts
from marginloom.reconciliation.subjects import enrich_subjects
from marginloom.reporting import documents, statement
from marginloom.session import run_in_parallel
from marginloom.sources import printouts, tariff_files
from marginloom.storage import tables
from marginloom.storage.exports import export_lines
from marginloom.storage.warehouse import Warehouse
from marginloom.transport import tariff


def build_income_statement(
    books: Books, year: int, month: int | None = None, dimension: str = "channel"
) -> DataFrame:
    """Build the income statement for a year or month, grouped by one dimension and sorted by revenue descending."""
    by_member = statement.income_statement(
        _get_period_margins(books, year, month),
        books.customers,
        books.item_master,
        [dimension],
    )
    return by_member.orderBy(["revenue", "member"], ascending=[False, True])


def build_customer_drilldown(
    books: Books,
    year: int,
    month: int | None = None,
    dimension: str = "channel",
    member: str | None = None,
) -> DataFrame:
    """Break down one or all members of a dimension by customer, sorted by revenue descending."""
    by_customer = statement.build_customer_breakdown(
        _get_period_margins(books, year, month),
        books.customers,
        books.item_master,
        [dimension],
        member,
    )
    return by_customer.orderBy(
        ["revenue", "member", "customer"], ascending=[False, True, True]
    )


def search_documents(books: Books, text: str) -> DataFrame:
    """Return each month's largest sales documents whose number, customer name or id contains ``text``."""
    matching_docs = documents.filter_documents_by_text(
        books.sale_docs, books.customers, text
    )
    return documents.get_top_documents(
        books.using(sale_docs=matching_docs).costed_lines
    )


def propose_tariff(
    books: Books,
    output_dir: str,
    year: int | None = None,
    valid_from: datetime.date | None = None,
) -> DataFrame:
    """Derive a tariff from carrier bills, for one year or for each year, and export it as a loadable ``tariff.csv``.

    The rules take effect on ``valid_from``, which defaults to 1 January of their year.
    """
    if valid_from and not year:
        raise ValueError(
            "a start date needs a year: the rules of several years cannot start on the same day"
        )
    shipments = tariff.banded_shipments(books.carrier_shipments).filter(
        f"year = {year}" if year else "true"
    )
    rules = stage(
        tariff.derive_tariff(stage(shipments, "banded-shipments"), books.sale_orders),
        "tariff",
    )
    dated_rules = rules.selectExpr(
        "*",
        *aliased_exprs(
            valid_from=literal(valid_from) if valid_from else "make_date(year, 1, 1)",
            note="concat('median of ', shipments, ' shipments in ', year)",
        ),
    )
    export_lines(
        tariff_files.format_tariff_lines(dated_rules), output_dir, "tariff.csv"
    )
    return rules


def store_sales_extract(books: Books, warehouse: Warehouse) -> DataFrame:
    """Overwrite the BI sales fact table for ``books.months``."""
    return warehouse.replace(tables.SALES_EXTRACT, books.sales_extract, books.months)


def cogs_bridge(books: Books, period: Span, orderless: bool = False) -> DataFrame:
    """Build the bridge from COGS to the ledger. ``orderless`` includes shipments without an order number."""
    return bridge.build_full_bridge(
        bridge_facts(_restrict_to_periods(books, [period]), orderless=orderless),
        [period],
    )


def build_cogs_bridge_detail(
    books: Books,
    periods: Sequence[Span],
    term: str | None = None,
    orderless: bool = False,
) -> DataFrame:
    """Drill down into one or all bridge terms for the given periods, enriched with names, numbers and dates."""
    if term is not None and term not in bridge.TERMS | bridge.BRIDGE_ENDPOINTS:
        raise ValueError(
            f"choose a term from {[*bridge.TERMS, *bridge.BRIDGE_ENDPOINTS]}, not {term!r}"
        )
    books = _restrict_to_periods(books, periods)
    detail = bridge.build_drilldown(
        bridge_facts(books, by_subject=True, orderless=orderless), periods
    )
    lookup_dfs = (
        books.account_map,
        books.item_master,
        books.stock_entries,
        books.sale_docs,
        books.ledger_lines,
    )
    return enrich_subjects(
        detail.filter(f"term = {literal(term)}" if term else "true"),
        *lookup_dfs,
        books.parties,
    )


def reconcile_periods(
    books: Books, periods: Sequence[Span], orderless: bool = False
) -> DataFrame:
    """Compute the tie-out, bridge, and purchase and packaging totals for the given periods in a single pass."""
    books = _restrict_to_periods(books, periods)
    books.will_share("cost_history", "line_cogs")

    def build_non_bridge_facts() -> Facts:
        product_receipts = purchases.get_product_receipts(
            books.stock_entries, books.item_master
        )
        receipt_facts = facts.build_receipt_facts(
            product_receipts, books.packaging_receipts, books.packaging_postings
        )
        return (facts.build_total_cogs_facts(books.line_cogs) + receipt_facts).summed()

    cogs_bridge_facts, non_bridge_facts = run_in_parallel(
        books.spark,
        [partial(bridge_facts, books, orderless=orderless), build_non_bridge_facts],
    )
    return bridge.compute_period_measures(cogs_bridge_facts + non_bridge_facts, periods)


def purchase_reconciliation(
    books: Books, period: Span, supplier: str | None = None
) -> DataFrame:
    """Reconcile a period's booked and received purchases by supplier and month, or by document for one supplier."""
    months = period.months
    inputs = (
        books.postings.filter(date_in_months("accrual_date", months)),
        books.purchase_docs,
        books.stock_entries.filter(date_in_months("posting_date", months)),
        books.item_master,
    )
    if supplier is None:
        return purchases.reconcile_purchases(*inputs).orderBy(
            "section", F.abs("difference").desc(), "member"
        )
    matched_docs = purchases.match_purchase_documents(
        *inputs, books.receipt_links, books.cross_references
    )
    return purchases.build_supplier_statement(matched_docs, supplier)


def packaging_reconciliation(
    books: Books, period: Span, supplier: str | None = None
) -> DataFrame:
    """Reconcile a period's booked and received packaging by supplier, or by document for one supplier."""
    months = period.months
    postings = books.packaging_postings.filter(date_in_months("accrual_date", months))
    receipts = books.packaging_receipts.filter(date_in_months("posting_date", months))
    if supplier is None:
        return packaging.reconcile_packaging(postings, receipts).orderBy(
            F.abs("difference").desc(), "supplier"
        )
    matched_docs = packaging.match_packaging_documents(
        postings, receipts, books.cross_references
    )
    return purchases.build_supplier_statement(matched_docs, supplier)


def build_account_facts(books: Books) -> Facts:
    """Build the purchase and stock facts from the ledger accounts."""
    return facts.account_facts(
        books.account_totals,
        printouts.parse_account_balances(books.landed_files),
        books.account_map,
    )


def stock_side_facts(books: Books) -> Facts:
    """Build the facts for the bridge's stock terms."""
    (cost_history,) = books.share("cost_history")
    movement_facts = facts.build_stock_movement_facts(
        cost_history, books.stock_flows, books.item_master
    )
    return (
        build_account_facts(books)
        + facts.build_stock_value_facts(cost_history)
        + movement_facts
    )


def sales_side_facts(books: Books, orderless: bool = False) -> Facts:
    """Build the facts for the bridge's sales terms, optionally including shipments without an order number."""
    books.will_share("cost_history", "product_cogs")
    shipment_filter = f"NOT {flows.IS_FREE}" + (
        "" if orderless else " AND order_no IS NOT NULL"
    )
    tasks = [
        partial(books.gather, "product_cogs", "substitutions"),
        partial(books.unmatched_shipments, shipment_filter),
    ]
    (cogs, substitutions), unmatched_shipments = run_in_parallel(books.spark, tasks)
    spans = open_spans(books.sale_orders, books.cost_months)
    return (
        facts.build_product_cogs_facts(cogs)
        + facts.build_unshipped_facts(cogs, spans)
        + facts.build_shipment_facts(unmatched_shipments, substitutions)
    )


def purchase_side_facts(books: Books) -> Facts:
    """Build the facts for the bridge's purchase terms."""
    return facts.build_purchase_timing_facts(
        books.receipt_links,
        ledger.find_undocumented_purchases(books.postings, books.purchase_docs),
    )


def bridge_facts(
    books: Books, by_subject: bool = False, orderless: bool = False
) -> Facts:
    """Build the bridge's stock, sales and purchase facts in parallel. Drill-downs require ``by_subject``."""

    def aggregate_side(build_facts: Callable[[Books], Facts]) -> Facts:
        return build_facts(books).summed(["subject"] if by_subject else [])

    if "substitutions" not in books.given:
        # Without stored links, five steps read the stock entry lines and two read the invoiced products.
        books.will_share("product_lines", "invoiced_products")
    builders = [
        stock_side_facts,
        partial(sales_side_facts, orderless=orderless),
        purchase_side_facts,
    ]
    stock_facts, sales_facts, purchase_facts = run_in_parallel(
        books.spark, [partial(aggregate_side, builder) for builder in builders]
    )
    return stock_facts + sales_facts + purchase_facts


def _restrict_to_periods(books: Books, periods: Sequence[Span]) -> Books:
    """Restrict ``books`` to the periods. Later years are costed on demand; earlier ones have no stock and raise."""
    books = books.using(
        months=sorted({month for period in periods for month in period.months}),
        last_year=None,
    )
    if uncosted_years := [
        period.year for period in periods if not books.has_costs_of(period.year)
    ]:
        raise ValueError(
            f"{min(uncosted_years)} is before the first costed year, {books.settings.first_year}"
        )
    return books


def _get_period_margins(books: Books, year: int, month: int | None) -> DataFrame:
    months = [Month(year, month)] if month else months_in_years([year])
    return books.using(months=months).line_margins.filter(
        f"year = {year}" + (f" AND month = {month}" if month else "")
    )
