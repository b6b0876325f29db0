"""End-to-end job scenarios against a temporary warehouse. Each returns what the job stored or changed."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginloom.functions.periods import PERIOD
from marginloom.functions.sql import literal, aliased_exprs, is_in
from marginloom.links.relinking import find_link_changes
from marginloom.margins import changes, pricing
from marginloom.margins.assembly import MARGIN_COLUMNS, build_line_statement
from marginloom.margins.registry import LARGEST_REMAINDER
from marginloom.operators.staging import new_scratch_path, stage
from marginloom.plans import (
    closing,
    costs,
    layout,
    links,
    loads,
    margins,
    reports,
    reruns,
    reviews,
    upkeep,
)
from marginloom.plans.books import Books
from marginloom.reconciliation import bridge
from marginloom.session import run_in_parallel
from marginloom.storage import tables
from marginloom.storage.warehouse import Table, Warehouse
from marginloom.transport.costs import with_tariff_rule

# Datasets that do not depend on opening values, so they are computed once and reused before and after recosting.
_UNCHANGED_BY_RECOST = ("kit_leaves", "tariff", "invoice_shipping")
_UNCHANGED_BY_LINKS = ("cost_history", "product_cogs", "invoiced_products")
_UNCHANGED_BY_DOCUMENTS = ("kit_leaves", "tariff", "carrier_shipments")
_TARIFF_INDEPENDENT_COMPONENTS = ("carrier_shipments", "invoice_shipping")
_METHOD_INDEPENDENT_COMPONENTS = ("tariff", "invoice_shipping")
_MIN_BUCKETS = 2


def monthly_margin_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the margin job for every month with sales and return the control table."""
    return margins.run_margins(
        Books(spark, data_dir), Warehouse.temporary(spark)
    ).checked()


def prepare_costs_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare costs for every costed month and return the control table."""
    books = Books(spark, data_dir)
    return costs.prepare_costs(books, Warehouse.temporary(spark), books.settings.months)


def month_close_run(
    spark: SparkSession,
    data_dir: str,
    first_closed_at: datetime.datetime = datetime.datetime(2026, 1, 6),
) -> DataFrame:
    """Close every costed month with the documents entered before a cutoff, then with all documents, and compare."""
    books, warehouse = Books(spark, data_dir), Warehouse.temporary(spark)
    books.will_store("carrier_shipments", _stage_shipment_columns)
    books = books.using(
        **dict(zip(_UNCHANGED_BY_DOCUMENTS, books.share(*_UNCHANGED_BY_DOCUMENTS)))
    )

    def run_close(snapshot: Books) -> DataFrame:
        costs.store_cost_history(snapshot, warehouse)
        return closing.close_months(snapshot, warehouse, books.settings.months).status

    status_before = run_close(_filter_entered_before(books, first_closed_at))
    margins_before = warehouse.read(tables.LINE_MARGINS)
    status_after = run_close(books)
    margins_after = warehouse.read(tables.LINE_MARGINS)
    return changes.close_changes(
        status_before,
        status_after,
        warehouse.read(tables.EXCEPTION_LOG),
        margins_before,
        margins_after,
    )


def late_invoice_relink(
    spark: SparkSession,
    data_dir: str,
    first_linked_at: datetime.datetime = datetime.datetime(2026, 10, 6),
) -> DataFrame:
    """Refresh an order bridge stored at ``first_linked_at`` and return the orders whose invoice changed."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    before = links.store_order_bridge(
        _filter_entered_before(books, first_linked_at), warehouse
    )
    return find_link_changes(before, links.refresh_order_bridge(books, warehouse))


def late_shipment_relink(
    spark: SparkSession,
    data_dir: str,
    first_linked_at: datetime.datetime = datetime.datetime(2026, 10, 6),
) -> DataFrame:
    """Refresh the year's links stored at ``first_linked_at`` and return the shipments whose invoice changed."""
    books = Books(spark, data_dir)
    return _get_relinked_entries(
        _filter_entered_before(books, first_linked_at),
        books,
        tables.SHIPMENT_LINKS,
        first_linked_at.year,
    )


def late_receipt_relink(
    spark: SparkSession,
    data_dir: str,
    first_linked_at: datetime.datetime = datetime.datetime(2026, 10, 6),
) -> DataFrame:
    """Refresh the year's links stored at ``first_linked_at`` and return the receipts whose invoice changed."""
    books = Books(spark, data_dir)
    cutoff_date = literal(first_linked_at.date())
    snapshot = _filter_entered_before(books, first_linked_at).using(
        purchase_docs=books.purchase_docs.filter(f"doc_date < {cutoff_date}"),
        ledger_lines=books.ledger_lines.filter(f"posting_date < {cutoff_date}"),
    )
    return _get_relinked_entries(
        snapshot, books, tables.RECEIPT_LINKS, first_linked_at.year
    )


def stale_results_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare closed months' margins before and after refreshing partitions made stale by accountants' edits."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    books = books.using(kit_leaves=books.share("kit_leaves")[0])
    costs.store_cost_history(books, warehouse)
    before = closing.close_months(books, warehouse, books.settings.months).status

    reviews.merge_opening_overrides(books, warehouse)
    reviews.merge_commission_rules(books, warehouse)
    refreshed = upkeep.refresh_stale_partitions(books, warehouse)
    recertified = [
        stale.partition.period
        for stale in refreshed
        if stale.table == tables.CERTIFIED_COSTS.name
    ]
    before_exprs = aliased_exprs(
        recertified=is_in(PERIOD, recertified),
        **{f"{margin}_before": margin for margin in MARGIN_COLUMNS},
    )
    after = closing.get_month_status(warehouse).selectExpr(
        "year", "month", *MARGIN_COLUMNS
    )
    return before.selectExpr("year", "month", *before_exprs).join(
        after, ["year", "month"]
    )


def late_arrivals_refresh(
    spark: SparkSession,
    data_dir: str,
    first_closed_at: datetime.datetime = datetime.datetime(2026, 10, 6),
) -> DataFrame:
    """Compare every costed month at its first close and after an incremental refresh for late-arriving rows."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    books.will_store("carrier_shipments", _stage_shipment_columns)
    books = books.using(
        **dict(zip(_UNCHANGED_BY_DOCUMENTS, books.share(*_UNCHANGED_BY_DOCUMENTS)))
    )
    snapshot = _filter_entered_before(books, first_closed_at)
    costs.store_cost_history(snapshot, warehouse)
    before = closing.close_months(snapshot, warehouse, books.settings.months).status

    refreshed = upkeep.refresh_stale_partitions(books, warehouse)
    refresh_flags = {
        flag: is_in(
            PERIOD,
            [
                stale.partition.period
                for stale in refreshed
                if stale.table == table.name
            ],
        )
        for flag, table in (
            ("reloaded", tables.SALES_LINES),
            ("recertified", tables.CERTIFIED_COSTS),
        )
    }
    metrics = "line_count", "revenue", *MARGIN_COLUMNS
    before_exprs = aliased_exprs(
        **refresh_flags, **{f"{metric}_before": metric for metric in metrics}
    )
    after = closing.get_month_status(warehouse).selectExpr("year", "month", *metrics)
    return before.selectExpr("year", "month", *before_exprs).join(
        after, ["year", "month"]
    )


def pending_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each month as of shortly after month end and return the documents a reload of stale months would change."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    margins.store_sales_lines(
        books.using(sale_docs=books.sale_docs.filter(f"NOT {reruns.ENTERED_LATE}")),
        warehouse,
    )
    return upkeep.pending_sales(books, warehouse)


def pending_master_changes(
    spark: SparkSession,
    data_dir: str,
    exported_at: datetime.datetime = datetime.datetime(2025, 4, 6),
) -> DataFrame:
    """Return pending master data changes after a load using only customers and items with sales before a cutoff."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    headers, lines = _filter_entered_before(books, exported_at).chosen_documents()
    parties = books.parties.join(
        headers.selectExpr("customer AS party").distinct(), "party", "left_semi"
    )
    items = books.item_master.join(
        lines.selectExpr("trim(item) AS item").distinct(), "item", "left_semi"
    )
    margins.store_sales_lines(
        books.using(parties=parties, item_master=items), warehouse
    )
    return upkeep.pending_masters(books, warehouse)


def pending_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cost history without late stock entries and return the item-months that recosting would restate."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    on_time_entries = books.stock_entries.filter(f"NOT {reruns.POSTED_LATE}")
    costs.store_cost_history(books.using(stock_entries=on_time_entries), warehouse)
    return upkeep.pending_costs(books, warehouse)


def recost_and_propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recost the current year from reviewed opening values and return the lines whose first margin changed."""
    books, warehouse = Books(spark, data_dir), Warehouse.temporary(spark)
    run_in_parallel(
        spark,
        [
            lambda: costs.store_cost_history(books, warehouse),
            lambda: books.share(*_UNCHANGED_BY_RECOST),
        ],
    )
    books = books.using(**{name: getattr(books, name) for name in _UNCHANGED_BY_RECOST})
    margins.run_margins(books, warehouse).checked()
    before = warehouse.read(tables.LINE_MARGINS)

    reviews.merge_opening_overrides(books, warehouse)
    reruns.recost_year(books, warehouse, books.settings.current_year)
    return changes.cost_changes(before, warehouse.read(tables.LINE_MARGINS))


def transport_reprocess(
    spark: SparkSession,
    data_dir: str,
    since: datetime.datetime = datetime.datetime(2026, 6, 1),
) -> DataFrame:
    """Return the documents whose transport cost was changed by carrier bills received at or after ``since``."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    is_new = f"received_at >= {literal(since)}"
    loads.load_carrier_bills(warehouse, books.landed_files.filter(f"NOT {is_new}"))
    margins.run_margins(books, warehouse).checked()
    before = _read_component_lines(warehouse, pricing.TRANSPORT)

    reruns.reprocess_transport(books, warehouse, books.landed_files.filter(is_new))
    after = _read_component_lines(warehouse, pricing.TRANSPORT)
    return changes.transport_changes(before, after, warehouse.read(tables.LINE_MARGINS))


def tariff_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tariff-dependent documents before and after applying the tariff derived from this year's bills."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    books.will_store("carrier_shipments", _stage_shipment_columns)
    load_tariff = partial(loads.load_tariff, warehouse, books.landed_files)
    _, shared_dfs = run_in_parallel(
        spark, [load_tariff, partial(books.share, *_TARIFF_INDEPENDENT_COMPONENTS)]
    )
    books = books.using(**dict(zip(_TARIFF_INDEPENDENT_COMPONENTS, shared_dfs)))
    margins.run_margins(books, warehouse).checked()
    tariff_before = warehouse.read(tables.TARIFF)
    margins_before = warehouse.read(tables.LINE_MARGINS)

    reruns.refresh_tariff(
        books,
        warehouse,
        new_scratch_path(spark, "tariff-file"),
        books.settings.current_year,
    )
    fact_dfs = (
        warehouse.read(tables.SALES_LINES),
        margins_before,
        warehouse.read(tables.LINE_MARGINS),
    )
    transport = _read_component_lines(warehouse, pricing.TRANSPORT)
    lines, *line_margins = (
        changes.filter_tariff_dependent_lines(df, transport) for df in fact_dfs
    )
    (documents,) = books.using(sales_lines=lines).share("sales_documents")
    tariffs = tariff_before, warehouse.read(tables.TARIFF)
    estimates = run_in_parallel(
        spark, [partial(with_tariff_rule, documents, tariff) for tariff in tariffs]
    )
    return changes.estimate_changes(*estimates, *line_margins)


def commission_reprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply accountants' rule edits and return the lines whose commission changed."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    margins.run_margins(books, warehouse).checked()
    before = _read_component_lines(warehouse, pricing.COMMISSION)

    reruns.reprice_commissions(books, warehouse)
    after = _read_component_lines(warehouse, pricing.COMMISSION)
    return changes.commission_changes(
        before, after, warehouse.read(tables.LINE_MARGINS)
    )


def bucketed_reprice_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edited commission rules to bucketed fact tables and return all line margins."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    layout.rebucket(
        books, warehouse, max(layout.required_bucket_count(books), _MIN_BUCKETS)
    )
    margins.run_margins(books, warehouse).checked()
    reruns.reprice_commissions(books, warehouse)
    return build_line_statement(warehouse.read(tables.LINE_MARGINS))


def transport_method_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch transport to largest-remainder allocation and return the lines whose stored third margin changed."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    books = books.using(
        **dict(
            zip(
                _METHOD_INDEPENDENT_COMPONENTS,
                books.share(*_METHOD_INDEPENDENT_COMPONENTS),
            )
        )
    )
    margins.run_margins(books, warehouse).checked()
    before = warehouse.read(tables.LINE_MARGINS)

    reruns.choose_method(books, warehouse, pricing.TRANSPORT, LARGEST_REMAINDER)
    return changes.third_margin_changes(before, warehouse.read(tables.LINE_MARGINS))


def late_document_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales after the initial load and after reloading the months with late-arriving documents."""
    books = Books(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    on_time_books = books.using(
        sale_docs=books.sale_docs.filter(f"NOT {reruns.ENTERED_LATE}")
    )
    before = margins.store_sales_lines(on_time_books, warehouse)

    reruns.reload_late_months(books, warehouse)
    return changes.load_changes(before, warehouse.read(tables.SALES_LINES))


def link_and_reconcile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close's link coverage and its bridge gaps from the stored links, before and after match decisions."""
    books, warehouse = Books(spark, data_dir), Warehouse.temporary(spark)
    books.will_share(*_UNCHANGED_BY_LINKS)
    _, shared_dfs = run_in_parallel(
        spark,
        [
            lambda: links.store_all_links(books, warehouse),
            lambda: books.share(*_UNCHANGED_BY_LINKS),
        ],
    )
    books, settings = (
        books.using(**dict(zip(_UNCHANGED_BY_LINKS, shared_dfs))),
        books.settings,
    )
    books_before = links.with_stored_links(books, warehouse, settings.years)

    def compute_gaps(linked_books: Books, suffix: str) -> DataFrame:
        terms = bridge.build_full_bridge(
            reports.bridge_facts(linked_books), settings.years_to_date
        )
        by_close = (
            terms.groupBy("year", "month")
            .pivot("term", ["uscita_diff", "non_giust"])
            .sum("value")
        )
        return by_close.toDF(
            "year", "month", f"unbilled_{suffix}", f"unexplained_{suffix}"
        )

    def apply_decisions_and_reconcile() -> DataFrame:
        reviews.apply_match_decisions(books, warehouse)
        links.store_all_links(books, warehouse, settings.current_year)
        return compute_gaps(
            links.with_stored_links(books, warehouse, settings.years), "after"
        )

    gaps_before, gaps_after = run_in_parallel(
        spark,
        [lambda: compute_gaps(books_before, "before"), apply_decisions_and_reconcile],
    )
    coverage = links.compute_link_coverage(warehouse, settings.months)
    return (
        coverage.join(gaps_before, ["year", "month"])
        .join(gaps_after, ["year", "month"])
        .select(
            *coverage.columns,
            "unbilled_before",
            "unbilled_after",
            "unexplained_before",
            "unexplained_after",
        )
    )


def _stage_shipment_columns(shipments: DataFrame) -> DataFrame:
    """Stage only the columns needed to price transport and derive a tariff, to avoid parsing the other bill fields."""
    pruned_df = shipments.select(
        "year", "shipment_type", "order_ref", "nation", "weight", "total"
    )
    return stage(pruned_df, "carrier_shipments")


def _filter_entered_before(books: Books, cutoff: datetime.datetime) -> Books:
    is_before_cutoff = f"created_at < {literal(cutoff)}"
    return books.using(
        sale_docs=books.sale_docs.filter(is_before_cutoff),
        stock_entries=books.stock_entries.filter(is_before_cutoff),
    )


def _get_relinked_entries(
    snapshot: Books, books: Books, table: Table, year: int
) -> DataFrame:
    warehouse = Warehouse.temporary(books.spark)
    before = links.refresh_links(snapshot, warehouse, table, year)
    return find_link_changes(
        before, links.refresh_links(books, warehouse, table, year), "entry_id"
    )


def _read_component_lines(warehouse: Warehouse, code: str) -> DataFrame:
    return warehouse.read(tables.COMPONENT_LINES, [(code,)])
