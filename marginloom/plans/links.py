"""Jobs that materialize the links between documents, so reports do not have to recompute them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from marginloom.functions.periods import (
    Month,
    date_in_months,
    months_in_years,
    year_and_month,
)
from marginloom.functions.sql import literal, aliased_columns, aliased_exprs
from marginloom.links import relinking
from marginloom.links.linkers import (
    Linker,
    NoteLinker,
    ReceiptLinker,
    ShipmentLinker,
    find_patch,
)
from marginloom.links.proposals import orphan_invoices
from marginloom.links.sales import find_shared_order_numbers
from marginloom.operators.frames import union_by_name
from marginloom.operators.staging import stage
from marginloom.operators.timeline import aggregate_at_closes
from marginloom.operators.watermarks import changed_blocks, compute_watermark
from marginloom.plans.books import Books
from marginloom.plans.lineage import Lineage, record_bridge_checksums
from marginloom.plans.stored import list_stored_years
from marginloom.review import matches
from marginloom.session import run_in_parallel
from marginloom.storage import tables
from marginloom.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Link tables partitioned by year, mapped to the date column that determines the partition.
LINK_DATE_COLUMNS = {
    tables.SHIPMENT_LINKS: "shipped_on",
    tables.NOTE_LINKS: "note_date",
    tables.RECEIPT_LINKS: "received_on",
    tables.SUBSTITUTIONS: "shipped_on",
    tables.MATCH_PROPOSALS: "shipped_on",
}
# Link tables built by traversing the cross references. The rest are derived from the shipment links.
_LINKERS: dict[Table, Callable[[Books], Linker]] = {
    tables.SHIPMENT_LINKS: lambda books: ShipmentLinker(
        books.stock_entries, _get_bridge_sources(books)
    ),
    tables.NOTE_LINKS: lambda books: NoteLinker(
        books.purchase_docs, books.cross_references
    ),
    tables.RECEIPT_LINKS: lambda books: ReceiptLinker(
        books.product_lines,
        NoteLinker(books.purchase_docs, books.cross_references),
        books.postings,
    ),
}

_IS_CONFIRMED = f"state = {literal(matches.CONFIRMED)}"


def store_order_bridge(books: Books, warehouse: Warehouse) -> DataFrame:
    """Overwrite the entire order-to-invoice bridge and its source watermark."""
    lineage = Lineage(books, warehouse, tables.ORDER_BRIDGE)
    return _publish_bridge(
        warehouse,
        books.order_bridge,
        relinking.bridge_watermark(_get_bridge_sources(books)),
        lineage,
    )


def refresh_order_bridge(books: Books, warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the stored order bridge and return it.

    No data is read if the source files are unchanged. Otherwise the watermark identifies inserted, updated and deleted
    rows, and only the affected orders are relinked. The result is identical to a full rebuild.
    """
    books = books.using()
    if not warehouse.has(tables.ORDER_BRIDGE_WATERMARK):
        return store_order_bridge(books, warehouse)
    bridge = warehouse.read(tables.ORDER_BRIDGE)
    lineage = Lineage(books, warehouse, tables.ORDER_BRIDGE)
    if not lineage.changes():
        return bridge
    sources = _get_bridge_sources(books)
    watermark = stage(relinking.bridge_watermark(sources), "watermark")
    changed = stage(
        changed_blocks(warehouse.read(tables.ORDER_BRIDGE_WATERMARK), watermark),
        "changed-blocks",
    )
    if changed.isEmpty():
        lineage.record([()])
        return bridge
    orders = stage(relinking.affected_orders(sources, changed), "affected-orders")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "linking %d orders again, since their documents have changed",
            orders.count(),
        )
    return _publish_bridge(
        warehouse,
        relinking.relink_affected_orders(bridge, sources, changed, orders),
        watermark,
        lineage,
    )


def with_current_order_bridge(books: Books, warehouse: Warehouse) -> Books:
    """Refresh the stored order bridge, if one exists, and return books that use it."""
    if "order_bridge" in books.given or not warehouse.has(tables.ORDER_BRIDGE):
        return books
    return books.using(order_bridge=refresh_order_bridge(books, warehouse))


def store_links(
    books: Books, warehouse: Warehouse, table: Table, year: int | None = None
) -> DataFrame:
    """Overwrite one year, or all years, of a table in ``LINK_DATE_COLUMNS``.

    Rebuilding match proposals preserves accountants' decisions for pairs that still exist.
    """
    scope = None if year is None else [(year,)]
    links = getattr(books, table.name).selectExpr(
        "*", f"year({LINK_DATE_COLUMNS[table]}) AS link_year"
    )
    if table == tables.MATCH_PROPOSALS:
        links = matches.preserve_states(links, warehouse.read(table, scope))
    return warehouse.replace(table, links, scope).drop("link_year")


def store_all_links(
    books: Books, warehouse: Warehouse, year: int | None = None
) -> None:
    """Atomically overwrite the entire order bridge and one year, or all years, of every other link table."""
    lineage = Lineage(books, warehouse, tables.SHIPMENT_LINKS)
    books = books if year is None else _scope_linking_to_year(books, warehouse, year)
    books.will_share("shipment_links")
    steps = [
        partial(store_links, books, warehouse, table, year)
        for table in LINK_DATE_COLUMNS
    ]
    with warehouse.transaction():
        run_in_parallel(
            books.spark, [partial(store_order_bridge, books, warehouse), *steps]
        )
        lineage.record(
            [
                (linked_year,)
                for linked_year in ([year] if year else get_linked_years(warehouse))
            ]
        )


def refresh_links(
    books: Books, warehouse: Warehouse, table: Table, year: int
) -> DataFrame:
    """Atomically refresh one year of shipment, note or receipt links and return it.

    A source watermark is stored for each year, and only documents affected by a changed block are relinked. If no link
    changes, the partition keeps its files and version. A year that has no watermark, or was overwritten after its
    watermark was recorded, is fully rebuilt. Both paths produce the same result.
    """
    books = _filter_entries_to_years(books.using(), [year])
    linker = _LINKERS[table](books)
    scope = [(year,)]
    watermark_scope = [(table.name, year)]
    stored = warehouse.read(table, scope).drop("link_year")
    previous_watermark = warehouse.read(tables.LINK_WATERMARKS, watermark_scope)
    watermark = compute_watermark(linker.watched()).selectExpr(
        "*", *aliased_exprs(links=literal(table.name), link_year=str(year))
    )
    store_watermark = partial(
        warehouse.replace, tables.LINK_WATERMARKS, watermark, watermark_scope
    )
    version_key = f"watermarked version of {table.name} {year}"
    with warehouse.transaction():
        if not warehouse.has(table) or warehouse.note(version_key) != warehouse.version(
            table, scope
        ):
            run_in_parallel(
                books.spark,
                [partial(store_links, books, warehouse, table, year), store_watermark],
            )
        elif not (
            changed := stage(
                changed_blocks(previous_watermark, store_watermark()), "changed-blocks"
            )
        ).isEmpty():
            patch = find_patch(
                linker,
                stored,
                changed,
                date_in_months(LINK_DATE_COLUMNS[table], months_in_years([year])),
            )
            if log.isEnabledFor(logging.INFO):
                log.info(
                    "%d of the %s of %d were searched for again",
                    patch.links.count(),
                    table.name,
                    year,
                )
            if patch.changes(stored):
                store_links(
                    books.using(**{table.name: patch.applied_to(stored)}),
                    warehouse,
                    table,
                    year,
                )
        warehouse.take_notes({version_key: warehouse.version(table, scope)})
    return warehouse.read(table, scope).drop("link_year")


def refresh_all_links(books: Books, warehouse: Warehouse, year: int) -> None:
    """Incrementally refresh all links for one year, with the same result as ``store_all_links``.

    Substitutions and match proposals also depend on costs and document lines, so they are rebuilt for the whole year.
    """
    books = books.using()
    lineage = Lineage(books, warehouse, tables.SHIPMENT_LINKS)

    def refresh_shipments() -> None:
        shipment_links = refresh_links(books, warehouse, tables.SHIPMENT_LINKS, year)
        year_books = _scope_linking_to_year(
            books, warehouse, year, shipment_links=shipment_links
        )
        derived_tables = [table for table in LINK_DATE_COLUMNS if table not in _LINKERS]
        run_in_parallel(
            books.spark,
            [
                partial(store_links, year_books, warehouse, table, year)
                for table in derived_tables
            ],
        )

    purchase_tables = [table for table in _LINKERS if table != tables.SHIPMENT_LINKS]
    steps = [
        partial(refresh_links, books, warehouse, table, year)
        for table in purchase_tables
    ]
    with warehouse.transaction():
        run_in_parallel(
            books.spark,
            [
                refresh_shipments,
                partial(refresh_order_bridge, books, warehouse),
                *steps,
            ],
        )
        lineage.record([(year,)])


def get_linked_years(warehouse: Warehouse) -> list[int]:
    """Return the years that have any stored links."""
    return sorted(
        {
            year
            for table in LINK_DATE_COLUMNS
            for year in list_stored_years(warehouse, table)
        }
    )


def with_stored_links(
    books: Books, warehouse: Warehouse, years: Collection[int]
) -> Books:
    """Return books for reporting that read the given years' stored links and match states instead of recomputing them.

    Years without stored links are still derived from the sources. If a year's sources or costs have changed since it
    was linked, the stale links are used and a warning is logged.
    """

    def get_covered_years(table: Table) -> set[int]:
        # Substitutions and proposals are stored with the shipment links, and a linked year may have none.
        tables_to_check = (
            [table, tables.SHIPMENT_LINKS]
            if LINK_DATE_COLUMNS[table] == "shipped_on"
            else [table]
        )
        return {
            year
            for link_table in tables_to_check
            if warehouse.has(table)
            for year in list_stored_years(warehouse, link_table)
        }

    def read_or_derive(table: Table, name: str, condition: str = "true") -> DataFrame:
        stored = (
            warehouse.read(table, [(year,) for year in years])
            .filter(condition)
            .drop("link_year")
        )
        if not (missing_years := sorted(set(years) - get_covered_years(table))):
            return stored
        return union_by_name(
            stored,
            getattr(books, name).filter(
                date_in_months(LINK_DATE_COLUMNS[table], months_in_years(missing_years))
            ),
        )

    if linked_years := sorted(set(years) & set(get_linked_years(warehouse))):
        lineage = Lineage(books.using(), warehouse, tables.SHIPMENT_LINKS)
        for year in linked_years:
            if changes := lineage.changes([year]):
                log.warning(
                    "the links of %d were stored before a change of %s",
                    year,
                    ", ".join(changes),
                )
    stored_tables = [
        table for table in LINK_DATE_COLUMNS if get_covered_years(table) & set(years)
    ]
    overrides = {
        table.name: read_or_derive(table, table.name)
        for table in stored_tables
        if table != tables.MATCH_PROPOSALS
    }
    if (
        tables.MATCH_PROPOSALS in stored_tables
        or tables.SHIPMENT_LINKS in stored_tables
    ):
        overrides["confirmed_matches"] = read_or_derive(
            tables.MATCH_PROPOSALS, "confirmed_matches", _IS_CONFIRMED
        )
    return books.using(**overrides)


def compute_link_coverage(warehouse: Warehouse, closes: Sequence[Month]) -> DataFrame:
    """Count stored shipments and receipts, and those with an invoice or a match, year to date at each close."""

    def select_indicators(
        rows: DataFrame, date_column: str, **conditions: str
    ) -> DataFrame:
        return rows.selectExpr(
            *year_and_month(date_column),
            *(f"int({condition}) AS {name}" for name, condition in conditions.items()),
        )

    proposed = (
        warehouse.read(tables.MATCH_PROPOSALS)
        .groupBy("entry_id", "shipped_on")
        .agg(*aliased_columns(confirmed=f"any({_IS_CONFIRMED})"))
    )
    has_invoice = "invoice_id IS NOT NULL"
    indicator_dfs = [
        select_indicators(
            warehouse.read(tables.SHIPMENT_LINKS),
            "shipped_on",
            shipments="true",
            invoiced_shipments=has_invoice,
        ),
        select_indicators(
            proposed,
            "shipped_on",
            proposed_shipments="true",
            confirmed_shipments="confirmed",
        ),
        select_indicators(
            warehouse.read(tables.RECEIPT_LINKS),
            "received_on",
            receipts="true",
            invoiced_receipts=has_invoice,
        ),
    ]
    return aggregate_at_closes(
        indicator_dfs, [name for df in indicator_dfs for name in df.columns[2:]], closes
    )


def _get_bridge_sources(books: Books) -> relinking.BridgeSources:
    return relinking.BridgeSources(
        books.sale_orders, books.sale_docs, books.cross_references, books.customers
    )


def _publish_bridge(
    warehouse: Warehouse, rows: DataFrame, watermark: DataFrame, lineage: Lineage
) -> DataFrame:
    """Atomically store the bridge and its watermark, and warn about order numbers shared by multiple orders."""

    def store_bridge() -> DataFrame:
        bridge = warehouse.replace(tables.ORDER_BRIDGE, rows)
        record_bridge_checksums(warehouse)
        if shared_count := find_shared_order_numbers(bridge).count():
            log.warning(
                "%d order numbers are held by several orders; their carrier bills count once for each",
                shared_count,
            )
        return bridge

    with warehouse.transaction():
        lineage.record([()])
        store_watermark = partial(
            warehouse.replace, tables.ORDER_BRIDGE_WATERMARK, watermark
        )
        return run_in_parallel(warehouse.spark, [store_bridge, store_watermark])[0]


def _filter_entries_to_years(books: Books, years: Collection[int]) -> Books:
    return books.using(
        stock_entries=books.stock_entries.filter(
            date_in_months("posting_date", months_in_years(years))
        )
    )


def _scope_linking_to_year(
    books: Books, warehouse: Warehouse, year: int, **precomputed_links: DataFrame
) -> Books:
    """Return books that link only one year's shipments and receipts, reusing any precomputed links.

    An invoice near a year boundary may belong to a shipment in an adjacent year, so those years' links are included,
    from storage if available. Shipments in other years are too far from any candidate invoice to match.
    """
    books = books.using(last_year=max(year, books.years[-1]))
    year_books = _filter_entries_to_years(books, [year]).using(**precomputed_links)
    adjacent_years = [year - 1, year + 1]
    link_dfs = [
        *year_books.share("shipment_links"),
        warehouse.read(
            tables.SHIPMENT_LINKS,
            [(adjacent_year,) for adjacent_year in adjacent_years],
        ),
    ]
    if unlinked_years := set(adjacent_years) - set(
        list_stored_years(warehouse, tables.SHIPMENT_LINKS)
    ):
        link_dfs.append(_filter_entries_to_years(books, unlinked_years).shipment_links)
    orphans = stage(
        orphan_invoices(books.sale_docs, union_by_name(*link_dfs)), "orphan-invoices"
    )
    return books.using(
        shipment_links=year_books.shipment_links,
        receipt_links=year_books.receipt_links,
        orphan_invoices=orphans,
    )
