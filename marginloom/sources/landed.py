"""Helpers for raw landed text files, stored one file per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.functions.parsing import strip_bom
from marginloom.functions.sql import literal, aliased_exprs

ALL_LINES = r"split(replace(body, '\r\n', '\n'), '\n')"
NON_EMPTY_LINES = f"array_remove({ALL_LINES}, '')"


def filter_files_by_kind(landed_files: DataFrame, kind: str) -> DataFrame:
    """Select ``file_id``, ``received_at`` and ``body`` for files of the given kind, stripping byte-order marks."""
    return landed_files.filter(f"kind = {literal(kind)}").selectExpr(
        "file_id", "received_at", *aliased_exprs(body=strip_bom("body"))
    )


def read_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read UTF-8 files from a path or glob pattern into the ``landed_files`` schema.

    ``received_at`` is the file's modification time. ``file_id`` is a hash of its path and content, so it is
    stable across reads.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            *aliased_exprs(
                file_id="xxhash64(path, content)",
                kind=literal(kind),
                file_name="substring_index(path, '/', -1)",
                received_at="modificationTime",
                body="make_valid_utf8(string(content))",
            )
        )
    )


def compute_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column via a single-row generator, so Spark cannot inline it into downstream filters."""
    return rows.selectExpr("*", *aliased_exprs(_value=expression)).selectExpr(
        "* EXCEPT (_value)", f"explode(array(_value)) AS {name}"
    )
