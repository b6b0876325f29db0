"""Spark session setup and the default configuration the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SQL_DEFAULTS = {
    # Data can be heavily skewed towards one customer or item. Lower the thresholds for splitting skewed join
    # partitions, and split them even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Rows are small but CPU-intensive (parsing, decimals), so coalesce partitions less aggressively than the default.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Prefer shuffled hash joins to sort-merge joins when the runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile larger methods, which makes wide parsing and pricing stages several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Stored tables are read as a list of monthly partition directories, too few to justify a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply each ``SQL_DEFAULTS`` entry that is not already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A run compiles several hundred classes, and builds too many expressions to capture each Python call site.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Each sorter and hash table allocates a full page up front, and a task has several. With this page size a
        # task can still address 32 GB.
        "spark.buffer.pageSize": "4m",
        **(config or {}),
    }
    builder = SparkSession.builder.appName("marginloom").config(map=settings)
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def run_in_parallel(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently to keep the cluster utilised."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
