"""Bucketed Parquet storage, so that tables with the same bucket key can be joined without a shuffle.

Spark tracks bucketing only in its catalog, so the directories are written and read as external tables. Catalog
entries are disposable: they are recreated when missing, and dropping one does not delete any files. No metastore is
needed.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marginloom.functions.sql import literal, is_in
from marginloom.storage.files import Files

# Below this size, shuffling the table is faster than opening a file per bucket and month.
MIN_BUCKETED_BYTES = 128 << 20
# A single task sorts and joins an entire bucket, which is many times larger in memory than as Parquet.
BYTES_PER_BUCKET = 16 << 20
MAX_BUCKETS = 1 << 14
# Bucketed tables are the largest, and every rerun leaves another copy of the months that it replaces.
_COMPRESSION = "zstd"

_catalog_lock = threading.Lock()


def choose_bucket_count(size_in_bytes: int) -> int:
    """Return a power-of-two bucket count for the table size, or 0 if the table is too small to benefit."""
    return 0 if size_in_bytes < MIN_BUCKETED_BYTES else min_bucket_count(size_in_bytes)


def min_bucket_count(size_in_bytes: int) -> int:
    """Return the smallest power of two that keeps buckets within ``BYTES_PER_BUCKET``, capped at ``MAX_BUCKETS``."""
    return min(
        1 << (max(size_in_bytes - 1, 0) // BYTES_PER_BUCKET).bit_length(), MAX_BUCKETS
    )


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout: rows are hashed on ``key`` into ``count`` buckets, each sorted by that key."""

    key: tuple[str, ...]
    count: int

    def write(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        """Write bucketed data to a new directory. Input that already has this bucketing is not shuffled."""
        spark = df.sparkSession
        table_name = f"marginloom_writing_{uuid.uuid4().hex}"
        writer = (
            df.repartition(self.count, *self.key)
            .write.bucketBy(self.count, *self.key)
            .sortBy(*self.key)
        )
        path = Files(spark, folder).absolute(folder)
        writer.saveAsTable(
            table_name,
            "parquet",
            partitionBy=list(partition_by),
            path=path,
            compression=_COMPRESSION,
        )
        spark.sql(f"DROP TABLE {table_name}")

    def read(
        self, spark: SparkSession, location: str, schema: str, folders: Sequence[str]
    ) -> DataFrame:
        """Read partition directories under ``location``, each given as ``column=value/...`` using schema columns."""
        location = Files(spark, location).absolute(location)
        partitions = [
            dict(part.split("=", 1) for part in folder.split("/")) for folder in folders
        ]
        partition_cols = ", ".join(partitions[0])
        bucket_cols = ", ".join(self.key)
        table_ddl = f"""({schema}) USING parquet PARTITIONED BY ({partition_cols})
            CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.count} BUCKETS LOCATION {literal(location)}
            COMMENT 'Also holds superseded rows. Read it through the warehouse.'"""
        table_name = (
            f"marginloom_buckets_{hashlib.sha256(table_ddl.encode()).hexdigest()[:24]}"
        )
        partition_specs = " ".join(
            f"PARTITION ({', '.join(f'{column} = {literal(value)}' for column, value in partition.items())})"
            for partition in partitions
        )
        with _catalog_lock:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
            spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        partition_values = ["/".join(partition.values()) for partition in partitions]
        return spark.table(table_name).filter(
            is_in(f"concat_ws('/', {partition_cols})", partition_values)
        )
