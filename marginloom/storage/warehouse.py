"""Partitioned Parquet tables with atomic commits.

An in-place partition overwrite cannot empty a partition, cannot read the table it replaces, and leaves partial
results when interrupted. Instead, every write goes to a new directory and is committed by a small, versioned
JSON manifest that lists the active partition directories. Nothing is ever overwritten or deleted: a failed job
leaves the last committed state intact, and a DataFrame that was read earlier keeps its snapshot.
"""

from __future__ import annotations

import hashlib
import json
import logging
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginloom.functions.sql import literal, is_in
from marginloom.operators.staging import new_scratch_path
from marginloom.storage.buckets import BucketSpec
from marginloom.storage.files import Files

log = logging.getLogger(__name__)

# A set of partitions, each identified by values for the leading partition columns. None selects the whole table.
PartitionScope = Sequence[Sequence[int | str]] | None

# Metadata key for the bucket count used by new writes.
BUCKET_COUNT = "number of buckets"


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, partition columns and optional bucket columns.

    ``derived`` holds the name and SQL expression of each column computed from the others. Input rows may omit these.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    derived: tuple[tuple[str, str], ...] = ()


class WriteConflict(RuntimeError):
    """Another job modified the same table concurrently. Nothing was committed; rerun the job."""


class Warehouse:
    """A snapshot of the tables under a root directory as of creation or last refresh, plus this instance's writes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark, self.root)
        self._lock = threading.Lock()
        self._open_transactions = 0
        manifest_paths = self._files.glob(f"{self.root}/_versions/*.json")
        self._version = (
            int(PurePosixPath(manifest_paths[-1]).stem) if manifest_paths else 0
        )
        self.refresh()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory. It lasts until the application exits."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        self._published = self._read_latest()
        self._state = dict(self._published)

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written, even if it is now empty."""
        return table.name in self._state

    def partitions(self, table: Table) -> list[tuple[str, ...]]:
        """Return the values of the non-empty partitions."""
        folders = self._state.get(table.name, [])
        return sorted(
            {
                tuple(part.split("=", 1)[1] for part in folder.split("/")[1:])
                for folder in folders
            }
        )

    def read(self, table: Table, scope: PartitionScope = None) -> DataFrame:
        """Read the partitions in scope. The result is empty if the table was never written."""
        return self._scan(table, self._in_force(table, scope))

    def version(self, table: Table, scope: PartitionScope = None) -> str | None:
        """Return a hash that changes when rows in scope are written: empty if no rows, None if no table."""
        if folders := self._in_force(table, scope):
            return hashlib.sha256("\n".join(sorted(folders)).encode()).hexdigest()[:16]
        return "" if self.has(table) else None

    def replace(
        self, table: Table, df: DataFrame, scope: PartitionScope = None
    ) -> DataFrame:
        """Overwrite the partitions in scope with ``df``, and return the rows as stored.

        Rows outside the scope are ignored. An in-scope partition that receives no rows is emptied.
        """
        if scope is not None:
            df = df.filter(_build_partition_predicate(table.partition_by, scope))
        self._switch(table, self._write(table, df), replaced=scope)
        return self.read(table, scope)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to the table, and return them as stored."""
        new_folders = self._write(table, df)
        self._switch(table, new_folders, replaced=[])
        return self._scan(table, new_folders)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in the block atomically on exit, or roll them back on failure."""
        with self._lock:
            previous_state = dict(self._state)
            self._open_transactions += 1
        try:
            yield
        except BaseException:
            self._state = previous_state
            raise
        finally:
            with self._lock:
                self._open_transactions -= 1
                self._publish()

    def note(self, key: str, default: Any = None) -> Any:
        """Return the metadata value for ``key``, or ``default`` if it is not set."""
        return self._state.get(key, default)

    def subjects(self, prefix: str) -> list[str]:
        """Return the sorted metadata keys that start with ``prefix``."""
        with self._lock:
            return sorted(key for key in self._state if key.startswith(prefix))

    def take_notes(self, metadata: Mapping[str, Any]) -> None:
        """Commit small JSON metadata values like table changes. Keys are multi-word so they never match table names."""
        with self._lock:
            self._state.update(metadata)
            self._publish()

    def last_batch(self, stream: str) -> int:
        """Return the last batch ID recorded for a stream, or -1 if there is none."""
        return self.note(f"last batch of {stream}", -1)

    def record_batch(self, stream: str, batch_id: int) -> None:
        """Mark a batch as processed. Inside a transaction, its ID is committed atomically with its rows."""
        self.take_notes({f"last batch of {stream}": batch_id})

    def superseded_folders(self, table: Table) -> list[str]:
        """List the table's inactive directories. A retention policy may delete them while no job is running."""
        active_folders = set(self._state.get(table.name, []))
        return [
            f"{self.root}/{table.name}/{folder}"
            for folder in self._folders(table, "*")
            if folder not in active_folders
        ]

    def _in_force(self, table: Table, scope: PartitionScope) -> list[str]:
        return [
            folder
            for folder in self._state.get(table.name, [])
            if _is_in_scope(table, folder, scope)
        ]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        location = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(table.schema)
        if not folders:
            return reader.parquet().limit(0)
        bucket_counts = {_parse_bucket_count(table, folder) for folder in folders}
        if len(bucket_counts) == 1 and (bucket_count := bucket_counts.pop()):
            schema = f"{table.schema}, write_id STRING"
            df = BucketSpec(table.bucket_by, bucket_count).read(
                self.spark, location, schema, folders
            )
        else:
            df = reader.option("basePath", location).parquet(
                *(f"{location}/{folder}" for folder in folders)
            )
            for column, expr in table.derived:
                df = df.withColumn(column, F.expr(expr))
        return df.selectExpr(*StructType.fromDDL(table.schema).fieldNames())

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        bucket_count = self.note(BUCKET_COUNT) if table.bucket_by else None
        write_id = f"w{uuid.uuid4().hex}" + (
            f"{_bucket_count_prefix(table)}{bucket_count}" if bucket_count else ""
        )
        folder = f"{self.root}/{table.name}/write_id={write_id}"
        for column, expr in table.derived:
            if column not in df.columns:
                df = df.withColumn(column, F.expr(expr))
        fields = StructType.fromDDL(table.schema).fields
        df = df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in fields
            )
        )
        if bucket_count:
            BucketSpec(table.bucket_by, bucket_count).write(
                df, folder, table.partition_by
            )
        else:
            # Rebalance to avoid one small file per task and month, and to split months too large for a single task.
            rebalanced_df = (
                df.hint("rebalance", *table.partition_by)
                if len(table.partition_by) > 1
                else df
            )
            rebalanced_df.write.partitionBy(*table.partition_by).parquet(folder)
        return self._folders(table, write_id)

    def _folders(self, table: Table, write_id: str) -> list[str]:
        segments = [
            f"write_id={write_id}",
            *(f"{column}=*" for column in table.partition_by),
        ]
        paths = self._files.glob("/".join([self.root, table.name, *segments]))
        return ["/".join(path.split("/")[-len(segments) :]) for path in paths]

    def _switch(
        self, table: Table, new_folders: list[str], replaced: PartitionScope
    ) -> None:
        with self._lock:
            retained_folders = [
                folder
                for folder in self._state.get(table.name, [])
                if not _is_in_scope(table, folder, replaced)
            ]
            self._state[table.name] = retained_folders + new_folders
            self._publish()

    def _publish(self) -> None:
        changes = {
            name: value
            for name, value in self._state.items()
            if value != self._published.get(name)
        }
        if self._open_transactions or not changes:
            return
        try:
            while not self._publish_on_latest(changes):
                log.info("another job published at the same moment; trying again")
            self._published |= changes
        finally:
            self._state = dict(self._published)

    def _publish_on_latest(self, changes: dict) -> bool:
        latest = self._read_latest()
        conflicts = [
            name for name in changes if latest.get(name) != self._published.get(name)
        ]
        if conflicts:
            raise WriteConflict(f"changed by another job: {', '.join(conflicts)}")
        try:
            self._files.publish(
                self._version_file(self._version + 1),
                json.dumps(latest | changes).encode(),
            )
        except FileExistsError:
            return False
        return True

    def _read_latest(self) -> dict:
        while self._files.exists(self._version_file(self._version + 1)):
            self._version += 1
        return (
            json.loads(self._files.read_text(self._version_file(self._version)))
            if self._version
            else {}
        )

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012d}.json"


def _bucket_count_prefix(table: Table) -> str:
    """Return the bucket count prefix used in directory names. Data bucketed by another key is read as unbucketed."""
    return f"-by-{'-'.join(table.bucket_by)}-buckets-"


def _parse_bucket_count(table: Table, folder: str) -> int:
    return int(folder.partition("/")[0].partition(_bucket_count_prefix(table))[2] or 0)


def _is_in_scope(table: Table, folder: str, scope: PartitionScope) -> bool:
    if scope is None:
        return True
    parts = set(folder.split("/"))
    return any(
        all(
            f"{column}={value}" in parts
            for column, value in zip(table.partition_by, values)
        )
        for values in scope
    )


def _build_partition_predicate(
    columns: Sequence[str], scope: Sequence[Sequence[int | str]]
) -> str:
    """Convert the scope to a predicate on the partition columns, with one IN list per shared prefix."""
    single_values = [values[0] for values in scope if len(values) == 1]
    predicates = [is_in(columns[0], single_values)] if single_values else []
    for leading_value, group in groupby(
        sorted(values for values in scope if len(values) > 1), key=itemgetter(0)
    ):
        sub_predicate = _build_partition_predicate(
            columns[1:], [values[1:] for values in group]
        )
        predicates.append(
            f"({columns[0]} = {literal(leading_value)} AND {sub_predicate})"
        )
    return f"({' OR '.join(predicates) or 'false'})"
