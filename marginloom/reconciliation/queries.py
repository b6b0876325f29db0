"""Predefined ledger reconciliation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.functions.periods import month_spans
from marginloom.plans import reports, reviews
from marginloom.plans.books import Books
from marginloom.reconciliation import bridge, facts, flows, ledger, packaging, purchases
from marginloom.storage.warehouse import Warehouse


def ledger_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net postings by account and accrual month, using a freshly seeded account map."""
    return Books(
        spark,
        data_dir,
        account_map=reviews.seed_account_map(Warehouse.temporary(spark)),
    ).account_totals


def ledger_posting_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods booked without a purchase document, and charges posted outside their month."""
    books = Books(spark, data_dir)
    return ledger.find_posting_issues(books.postings, books.purchase_docs)


def material_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare computed COGS with the sum of purchases, charges and the change in stock at each period end."""
    books = Books(spark, data_dir)
    books.will_share("cost_history")
    computed_facts = facts.build_total_cogs_facts(
        books.costed_lines
    ) + facts.build_stock_value_facts(books.cost_history)
    return bridge.compute_tie_out(
        reports.build_account_facts(books) + computed_facts,
        books.settings.years_to_date,
    )


def material_consumption_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the ledger side of the material tie-out by account at each period end."""
    books = Books(spark, data_dir)
    return bridge.compute_consumption_by_account(
        reports.build_account_facts(books), books.settings.years_to_date
    )


def purchase_accrual_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the timing difference between receipts and booked purchases by cause at each period end."""
    books = Books(spark, data_dir)
    return bridge.compute_purchase_timing(
        reports.purchase_side_facts(books), books.settings.years_to_date
    )


def stock_flow_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of non-purchase stock movements by month, reason and item."""
    return Books(spark, data_dir).stock_flows


def shipment_cutoff_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each shipment that was invoiced in an earlier year, not invoiced, or free."""
    return Books(spark, data_dir).cutoff_shipments


def orderless_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipments without an order number that are uninvoiced or were invoiced in an earlier year."""
    return Books(spark, data_dir).orderless_shipments


def free_goods_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and cost of free shipments by year and customer."""
    books = Books(spark, data_dir)
    return flows.summarize_free_goods(books.cutoff_shipments, books.customers)


def bridge_stock_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock-side terms of the bridge from computed COGS to the ledger at each period end."""
    books = Books(spark, data_dir)
    return bridge.compute_stock_terms(
        reports.stock_side_facts(books), books.settings.years_to_date
    )


def bridge_sales_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales-side terms of the bridge from computed COGS to the ledger at each period end."""
    books = Books(spark, data_dir)
    return bridge.compute_sales_terms(
        reports.sales_side_facts(books), books.settings.years_to_date
    )


def cogs_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 16-term bridge from computed COGS to the ledger, and the unexplained amount, at each period end."""
    books = Books(spark, data_dir)
    return bridge.build_full_bridge(
        reports.bridge_facts(books), books.settings.years_to_date
    )


def bridge_term_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 300 accounts, items or documents per bridge term and period end, with labels and a residual."""
    books = Books(spark, data_dir)
    return reports.build_cogs_bridge_detail(books, books.settings.years_to_date)


def period_reconciliation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tie-out, bridge, and purchase and packaging totals for every month range within a costed year."""
    books = Books(spark, data_dir)
    return reports.reconcile_periods(books, month_spans(books.settings.years))


def cogs_by_item_with_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 300 items by COGS, plus a residual row so that the detail sums to the total."""
    return bridge.cogs_by_item(Books(spark, data_dir).product_cogs)


def shipped_vs_invoiced_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shipped and invoiced quantities by product and year, including kit components."""
    books = Books(spark, data_dir)
    return flows.compare_shipped_to_invoiced(
        *books.gather("stock_entries", "sales_lines", "item_master", "certified_costs")
    )


def purchases_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booked purchases against warehouse receipts: goods by supplier, ancillary charges by month."""
    books = Books(spark, data_dir)
    return purchases.reconcile_purchases(
        books.postings, books.purchase_docs, books.stock_entries, books.item_master
    )


def purchase_document_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each supplier invoice to its goods receipts and classify any difference."""
    books = Books(spark, data_dir)
    return purchases.match_purchase_documents(
        books.postings,
        books.purchase_docs,
        books.stock_entries,
        books.item_master,
        books.receipt_links,
        books.cross_references,
    )


def packaging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booked packaging costs against packaging receipts by supplier."""
    books = Books(spark, data_dir)
    return packaging.reconcile_packaging(
        books.packaging_postings, books.packaging_receipts
    )


def packaging_document_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile packaging invoices, direct postings and receipts by document and classify each difference."""
    books = Books(spark, data_dir)
    return packaging.match_packaging_documents(
        *books.share("packaging_postings", "packaging_receipts"), books.cross_references
    )


def uncoded_packaging_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List packaging invoice lines without an item code."""
    books = Books(spark, data_dir)
    return packaging.find_uncoded_lines(books.purchase_docs, books.ledger_lines)
