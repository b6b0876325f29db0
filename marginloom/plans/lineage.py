"""Track the input versions of each stored result to detect stale partitions.

For each partition it writes, a job records the versions of the stored tables it read and the file fingerprints of any
growing sources. A partition is stale once any of them changes. Staleness checks read only metadata.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Sequence

from marginloom.functions.periods import Month, date_to_period
from marginloom.operators.watermarks import compute_checksums_by_key
from marginloom.plans.books import Books
from marginloom.sources.erp import SCHEMAS, get_file_fingerprints
from marginloom.storage import tables
from marginloom.storage.warehouse import Table, Warehouse

Partition = Sequence[int | str]
Versions = dict[str, str | None]

# Reported as the changed input when a partition has no lineage metadata.
UNKNOWN = "unknown inputs"
_BRIDGE_MONTHS_KEY = "invoice months of the order bridge"

_ORDER_SOURCES = ("sale_orders", "sale_docs", "cross_references", "parties")
_GOODS_SOURCES = (
    "stock_entries",
    "sale_doc_details",
    "purchase_docs",
    "ledger_lines",
    "item_master",
)
_COST_SOURCES = ("stock_entries", "item_master", "erp_wap")
_SOURCES_BY_TABLE = {
    tables.COST_HISTORY: _COST_SOURCES,
    tables.CERTIFIED_COSTS: _COST_SOURCES,
    tables.ORDER_BRIDGE: _ORDER_SOURCES,
    tables.SHIPMENT_LINKS: (*_ORDER_SOURCES, *_GOODS_SOURCES),
    tables.COMMISSION_RULES: ("rate_rules",),
    tables.TARIFF: ("landed_files",),
    tables.CARRIER_SHIPMENTS: ("landed_files",),
}


class Lineage:
    """Tracks the input versions of one stored table. Shipment link lineage covers all link tables for the same year.

    Source fingerprints are captured from ``books`` at construction. Create the instance before reading the sources, so
    that a file arriving during the job is detected as a change.
    """

    def __init__(self, books: Books, warehouse: Warehouse, table: Table) -> None:
        self._books = books
        self._warehouse = warehouse
        self._table = table
        self._costed_years = {
            int(year) for (year,) in warehouse.partitions(tables.COST_HISTORY)
        }
        uses_stored_history = (
            table == tables.CERTIFIED_COSTS and set(books.years) <= self._costed_years
        )
        names = () if uses_stored_history else _SOURCES_BY_TABLE.get(table, ())
        if table == tables.COMPONENT_LINES:
            names = {
                source
                for component in books.registry
                for name in component.reads
                for source in _get_upstream_sources(name)
            }
        # A DataFrame that overrides a source cannot be fingerprinted, so a random version marks it as changed.
        self._sources = {
            name: uuid.uuid4().hex for name in names
        } | get_file_fingerprints(
            {name: getattr(books, name) for name in names if name not in books.given}
        )

    def record(self, partitions: Iterable[Partition]) -> None:
        """Record the current input versions for the given partitions."""
        self._warehouse.take_notes(
            {
                self._subject(partition): self._inputs(*partition)
                for partition in partitions
            }
        )

    def carry_over(self, partitions: Iterable[Partition], table: Table) -> None:
        """Update the partitions' recorded version of an input table that was rewritten with identical rows."""
        versions = {
            self._subject(partition): self._inputs(*partition)[table.name]
            for partition in partitions
        }
        self._warehouse.take_notes(
            {
                key: self._warehouse.note(key) | {table.name: version}
                for key, version in versions.items()
            }
        )

    def changes(self, partition: Partition = ()) -> list[str]:
        """Return the inputs that changed since the partition was written, or an empty list if it is up to date."""
        recorded = self._warehouse.note(self._subject(partition))
        current = self._inputs(*partition)
        return (
            [UNKNOWN]
            if recorded is None
            else sorted(name for name in current if current[name] != recorded.get(name))
        )

    def _subject(self, partition: Partition) -> str:
        return " ".join(map(str, ["inputs of", self._table.name, *partition]))

    def _inputs(self, *partition: int | str) -> Versions:
        resolvers_by_table = {
            tables.COST_HISTORY: self._of_cost_history,
            tables.CERTIFIED_COSTS: self._of_certified_costs,
            tables.COMPONENT_LINES: self._of_component,
            tables.ORDER_BRIDGE: lambda: self._sources,
            tables.SHIPMENT_LINKS: lambda year: self._sources
            | self._costs_through(year, self._costed_years),
        }
        return resolvers_by_table[self._table](*partition)

    def _of_cost_history(self, year: int) -> Versions:
        return self._costs_through(year, self._costed_years - {year})

    def _of_certified_costs(self, year: int, month: int) -> Versions:
        return self._costs_through(year, self._costed_years) | (
            self._sources if self._is_derived(year) else {}
        )

    def _is_derived(self, year: int) -> bool:
        """Return whether cost history for this or an earlier year is not stored and must be derived from sources."""
        return any(
            history_year <= year and history_year not in self._costed_years
            for history_year in self._books.years
        )

    def _of_component(self, code: str, year: int, month: int) -> Versions:
        (input_names,) = [
            component.reads
            for component in self._books.registry
            if component.code == code
        ]
        versions: Versions = {}
        sources = [name for name in input_names if name in SCHEMAS]
        for table in (
            tables.SALES_LINES,
            *(
                tables.TABLES_BY_NAME[name]
                for name in input_names
                if name not in SCHEMAS
            ),
        ):
            version = self._version_for(table, Month(year, month))
            # If a month has no stored certified costs, they are computed on the fly from the cost history.
            if table == tables.COST_HISTORY or (
                table == tables.CERTIFIED_COSTS and not version
            ):
                versions |= self._costs_through(year, self._costed_years)
                sources += (
                    _SOURCES_BY_TABLE[table]
                    if self._is_derived(year)
                    else ["item_master"]
                )
            else:
                versions[table.name] = version
                sources += _SOURCES_BY_TABLE.get(table, ()) if version is None else ()
        return versions | {name: self._sources[name] for name in sources}

    def _version_for(self, table: Table, month: Month) -> str | None:
        """Return the version of the subset of a stored table that the month's components read."""
        is_monthly = table in (tables.SALES_LINES, tables.CERTIFIED_COSTS)
        version = self._warehouse.version(table, [month] if is_monthly else None)
        checksums = (
            self._warehouse.note(_BRIDGE_MONTHS_KEY, {}).get(version)
            if table == tables.ORDER_BRIDGE
            else None
        )
        return version if checksums is None else checksums.get(str(month.period), "")

    def _costs_through(self, last_year: int, costed_years: Collection[int]) -> Versions:
        """Return versions through ``last_year``: the cost history for costed years, its stored inputs for the rest."""

        def get_version(table: Table, costed: bool) -> str:
            years = {
                int(partition[0]) for partition in self._warehouse.partitions(table)
            }
            scope = [
                (year,)
                for year in years
                if year <= last_year and costed == (year in costed_years)
            ]
            return self._warehouse.version(table, scope) or ""

        overrides_version = get_version(tables.OPENING_OVERRIDES, costed=False)
        override_year = self._books.settings.override_year
        needs_overrides = (
            override_year <= last_year and override_year not in costed_years
        )
        if needs_overrides and not self._warehouse.has(tables.OPENING_OVERRIDES):
            overrides_version = "those of the item master"
        return {
            tables.COST_HISTORY.name: get_version(tables.COST_HISTORY, costed=True),
            tables.MOVEMENTS.name: get_version(tables.MOVEMENTS, costed=False),
            tables.OPENING_OVERRIDES.name: overrides_version,
        }


def record_bridge_checksums(warehouse: Warehouse) -> None:
    """Record a checksum of the stored order bridge per invoice month, so a new link invalidates only its own month."""
    invoiced = warehouse.read(tables.ORDER_BRIDGE).filter("invoice_date IS NOT NULL")
    checksum_rows = compute_checksums_by_key(
        invoiced.selectExpr("*", f"{date_to_period('invoice_date')} AS period"),
        ["period"],
    ).collect()
    checksums = {str(period): str(checksum) for period, checksum in checksum_rows}
    warehouse.take_notes(
        {_BRIDGE_MONTHS_KEY: {warehouse.version(tables.ORDER_BRIDGE): checksums}}
    )


def _get_upstream_sources(name: str) -> Sequence[str]:
    """Return the table itself if it is a source, otherwise the sources it is derived from when not materialized."""
    return (
        [name]
        if name in SCHEMAS
        else _SOURCES_BY_TABLE.get(tables.TABLES_BY_NAME[name], ())
    )
