"""Detect ERP rows that were inserted, updated or deleted since a yearly or monthly partition was written.

For each partition, a job records a checksum of its input values per source and month. As long as a source's files
are unchanged, checking it reads no data. Once they differ, the checksums are recomputed, so rows for a new period,
an edited description or file compaction do not make a partition stale. Only one row per source and month is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from marginloom.costing.rollforward import extract_opening_records
from marginloom.functions.periods import Month, year_and_month
from marginloom.functions.sql import aliased_exprs
from marginloom.operators.frames import union_by_name
from marginloom.operators.watermarks import compute_checksums_by_key, monthly_checksums
from marginloom.plans.books import Books
from marginloom.plans.lineage import UNKNOWN, Partition
from marginloom.sales.drift import attribute_drift, find_missing_replacements
from marginloom.session import run_in_parallel
from marginloom.sources.erp import get_file_fingerprints
from marginloom.storage import tables
from marginloom.storage.warehouse import Table, Warehouse

T = TypeVar("T")

# Sentinel month under which undated values are recorded.
_UNKNOWN_MONTH = Month(0, 1)
_MASTER_TABLES = ("parties", "item_master")


class SourceChange(NamedTuple):
    """A changed source and the earliest month in which its data differs, if known."""

    source: str
    since: Month | None = None

    def reaches(self, month: Month) -> bool:
        """Return whether this change can affect the given month."""
        return self.since is None or self.since <= month

    def __str__(self) -> str:
        return (
            f"{self.source} in {self.since.year}-{self.since.month:02d}"
            if self.since
            else self.source
        )


@dataclass
class SourceChangeDetector:
    """Detects changes in a stored table's sources, as provided by ``Books``. Sources are read lazily, at most once.

    Attributes:
        warehouse: The warehouse that stores the table and its source metadata.
        table: The stored table.
        files: The source tables whose file fingerprints version the values; None for any overridden by a DataFrame.
        values: Returns the table's input data by source, each row with a ``year`` and a ``month``.
        depends_on: Returns whether a partition is computed from the values of a month.
        read_from: Maps each source that comes from a single table in ``files`` to that table's name.
    """

    warehouse: Warehouse
    table: Table
    files: Mapping[str, DataFrame | None]
    values: Callable[[], Mapping[str, DataFrame]]
    depends_on: Callable[[Partition, Month], bool]
    read_from: Mapping[str, str] = field(default_factory=dict, kw_only=True)
    _taken: dict[str, dict[Month, str]] = field(default_factory=dict, init=False)

    def read_beside(
        self, job: Callable[[], T], partitions: Iterable[Partition] | None = None
    ) -> T:
        """Run a job while concurrently prefetching what ``record`` needs for the given partitions (default: all)."""

        def prefetch() -> object:
            return (
                (self._version, self._checksums())
                if partitions is None
                else self._notes(partitions)
            )

        return run_in_parallel(self.warehouse.spark, [job, prefetch])[0]

    def months(self) -> set[Month]:
        """Return the months that have data in any source."""
        return {month for by_month in self._checksums().values() for month in by_month}

    def record(self, partitions: Iterable[Partition]) -> None:
        """Record that these partitions are up to date with the sources."""
        self.warehouse.take_notes(self._notes(partitions))

    def changes(self, partition: Partition) -> list[SourceChange]:
        """Return the sources that have changed since a partition was computed."""
        if self.has_same_files(partition):
            return []
        if (recorded := self.warehouse.note(_subject(self.table, partition))) is None:
            return [SourceChange(UNKNOWN)]
        changed_since = {
            source: Month.of_period(min(int(period) for period, _ in mismatches))
            for source, current in sorted(self._read_by(partition).items())
            if (mismatches := current.items() ^ recorded.get(source, {}).items())
        }
        return [
            SourceChange(source, None if month == _UNKNOWN_MONTH else month)
            for source, month in changed_since.items()
        ]

    def has_same_files(self, partition: Partition, names: Collection[str] = ()) -> bool:
        """Return whether the named source tables (default: all) match a partition's recorded file fingerprints."""
        recorded = (
            self.warehouse.note(_subject(self.table, partition), {}).get("files") or {}
        )
        return all(
            recorded.get(name) is not None and recorded[name] == self._version[name]
            for name in names or self.files
        )

    def _notes(self, partitions: Iterable[Partition]) -> dict[str, dict]:
        outdated = [
            partition for partition in partitions if not self.has_same_files(partition)
        ]
        return {
            _subject(self.table, part): {"files": self._version, **self._read_by(part)}
            for part in outdated
        }

    def _read_by(self, partition: Partition) -> dict[str, dict[str, str]]:
        recorded = self.warehouse.note(_subject(self.table, partition), {})
        unchanged = {
            source: recorded[source]
            for source, name in self.read_from.items()
            if source in recorded
            and source in self._values
            and self.has_same_files(partition, [name])
        }
        return unchanged | {
            source: {
                str(month.period): value
                for month, value in by_month.items()
                if self.depends_on(partition, month)
            }
            for source, by_month in self._checksums(without=unchanged).items()
        }

    @cached_property
    def _version(self) -> dict[str, str | None]:
        file_backed = {name: df for name, df in self.files.items() if df is not None}
        return dict.fromkeys(self.files) | get_file_fingerprints(file_backed)

    @cached_property
    def _values(self) -> Mapping[str, DataFrame]:
        return self.values()

    def _checksums(self, without: Collection[str] = ()) -> dict[str, dict[Month, str]]:
        requested = [source for source in self._values if source not in without]
        if uncached := {
            source: self._values[source]
            for source in requested
            if source not in self._taken
        }:
            checksums: dict[str, dict[Month, str]] = {source: {} for source in uncached}
            for source, year, month, checksum in monthly_checksums(uncached).collect():
                checksums[source][Month(year, month)] = str(checksum)
            self._taken |= checksums
        return {source: self._taken[source] for source in requested}


@dataclass
class SalesChangeDetector(SourceChangeDetector):
    """Also checks months with unchanged documents for drift from the customer and item masters, if those changed.

    Attributes:
        drift: Returns the ``source``, ``year`` and ``month`` of each mismatch between master data and stored lines.
    """

    drift: Callable[[], DataFrame]

    def changes(self, partition: Partition) -> list[SourceChange]:
        if source_changes := super().changes(partition):
            return source_changes
        if self.has_same_files(partition, _MASTER_TABLES):
            return []
        return [change for change in self._drifted if change.since == tuple(partition)]

    @cached_property
    def _drifted(self) -> list[SourceChange]:
        drift_rows = self.drift().select("source", *Month._fields).distinct().collect()
        return sorted(
            SourceChange(source, Month(year, month))
            for source, year, month in drift_rows
        )


def build_sales_change_detector(
    books: Books, warehouse: Warehouse
) -> SourceChangeDetector:
    """Build a change detector for the inputs of the sales lines in ``books.months``: documents, lines and masters."""

    def detect_drift() -> DataFrame:
        stored_lines = warehouse.read(tables.SALES_LINES, books.months)
        missing_replacements = find_missing_replacements(
            stored_lines, *books.documents_to_join(), books.customers
        )
        drifted = attribute_drift(stored_lines, books.customers, books.item_master)
        return union_by_name(
            drifted, missing_replacements.selectExpr("*", "'parties' AS source")
        )

    def load_inputs() -> dict[str, DataFrame]:
        headers, lines = books.documents_to_join()
        headers = headers.selectExpr(
            *year_and_month("doc_date"), "* EXCEPT (doc_no, created_at)"
        )
        # Lines have no date. Aggregate them to one narrow row per document before joining the headers to get it.
        checksums = compute_checksums_by_key(
            lines.drop("description").selectExpr("* EXCEPT (legacy)", "legacy.*"),
            ["sale_doc_id"],
        )
        # Force a sort-merge join: both sides have a row per document, even if Spark estimates these narrow tables as small.
        dated_checksums = checksums.hint("merge").join(
            headers.select("sale_doc_id", *Month._fields), "sale_doc_id"
        )
        return {"sale_docs": headers, "sale_doc_details": dated_checksums}

    files = _get_file_backed_sources(
        books,
        sale_docs=["chosen_headers"],
        sale_doc_details=["chosen_lines"],
        parties=["customers"],
        item_master=[],
    )
    return SalesChangeDetector(
        warehouse,
        tables.SALES_LINES,
        files,
        load_inputs,
        lambda part, month: tuple(part) == month,
        detect_drift,
    )


def build_cost_change_detector(
    books: Books, warehouse: Warehouse
) -> SourceChangeDetector:
    """Build a change detector for the inputs of the stored cost history: movements, opening stock and ERP costs.

    Each year depends on all earlier years. Stored movements and overrides are versioned, so they need no checksums.
    """
    derived = {
        table.name
        for table in (tables.MOVEMENTS, tables.OPENING_OVERRIDES)
        if not warehouse.has(table)
    }

    def load_inputs() -> dict[str, DataFrame]:
        inputs = {
            "erp_wap": books.erp_history.select("item", *Month._fields, "cost"),
            "item_master": extract_opening_records(books.item_master).selectExpr(
                "*", "1 AS month"
            ),
        }
        if tables.MOVEMENTS.name in derived:
            inputs["stock_entries"] = books.movements.drop("last_created_at")
        if tables.OPENING_OVERRIDES.name in derived:
            inputs["opening_override"] = books.opening_overrides.selectExpr(
                "*", "1 AS month"
            )
        return inputs

    def depends_on(partition: Partition, month: Month) -> bool:
        return month.year <= partition[0]

    movements = derived & {tables.MOVEMENTS.name}
    overrides = derived & {tables.OPENING_OVERRIDES.name}
    files = _get_file_backed_sources(
        books, stock_entries=movements, item_master=overrides, erp_wap=["erp_history"]
    )
    read_from = {name: name for name in files} | {"opening_override": "item_master"}
    return SourceChangeDetector(
        warehouse,
        tables.COST_HISTORY,
        files,
        load_inputs,
        depends_on,
        read_from=read_from,
    )


def build_kit_change_detector(
    books: Books, warehouse: Warehouse
) -> SourceChangeDetector:
    """The bills of materials behind the certified costs. They have no date, so a change reaches every month."""

    def load_inputs() -> dict[str, DataFrame]:
        return {
            "bills of materials": books.kit_components.selectExpr(
                "*", *aliased_exprs(**_UNKNOWN_MONTH._asdict())
            )
        }

    files = _get_file_backed_sources(books, item_master=["kit_components"])
    return SourceChangeDetector(
        warehouse, tables.CERTIFIED_COSTS, files, load_inputs, lambda part, month: True
    )


def get_loaded_months(warehouse: Warehouse) -> list[Month]:
    """Return the months whose sales lines were loaded, including months with no lines."""
    metadata_keys = warehouse.subjects(f"{_subject(tables.SALES_LINES, ())} ")
    partitions = [key.split()[-2:] for key in metadata_keys] + warehouse.partitions(
        tables.SALES_LINES
    )
    return sorted({Month(int(year), int(month)) for year, month in partitions})


def _get_file_backed_sources(
    books: Books, **derived: Collection[str]
) -> dict[str, DataFrame | None]:
    """Return the named source tables, with None where a DataFrame overrides the table or a dataset derived from it."""
    return {
        name: (
            None
            if books.given.keys() & {name, *derived[name]}
            else getattr(books, name)
        )
        for name in derived
    }


def _subject(table: Table, partition: Partition) -> str:
    return " ".join(map(str, ["sources of", table.name, *partition]))
