"""Persist results across Spark applications so that an interrupted run can resume."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marginloom.storage.files import Files


class StoredResult(NamedTuple):
    """The path and row count of a committed Parquet directory."""

    path: str
    rows: int


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> StoredResult:
    """Return the committed result in ``checkpoint_dir``, computing and writing it first if there is none.

    Each attempt writes to a new subdirectory and then commits it through a small manifest file. Partial output from
    an interrupted attempt is therefore never read, and nothing is overwritten or deleted.
    """
    fs = Files(spark, checkpoint_dir)
    manifest_path = f"{checkpoint_dir}/finished.json"
    if not fs.exists(manifest_path):
        attempt = f"attempt-{uuid.uuid4().hex}"
        compute().write.parquet(f"{checkpoint_dir}/{attempt}")
        n_rows = spark.read.parquet(f"{checkpoint_dir}/{attempt}").count()
        fs.publish(
            manifest_path, json.dumps({"attempt": attempt, "rows": n_rows}).encode()
        )
    manifest = json.loads(fs.read_text(manifest_path))
    return StoredResult(f"{checkpoint_dir}/{manifest['attempt']}", manifest["rows"])


def compute_file_signature(*tables: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the files containing the tables' rows. Reads no data columns."""
    hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
    file_hashes = reduce(
        DataFrame.union, (table.selectExpr(hash_expr) for table in tables)
    ).distinct()
    return file_hashes.selectExpr(
        "lower(lpad(hex(nvl(bit_xor(file), 0)), 16, '0'))"
    ).first()[0]
