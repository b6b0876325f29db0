"""Detect which parts of a table have changed by comparing checksums with those of its previous state.

Most source tables have no insert timestamp, and any row may be updated or deleted, so a table's watermark is a checksum
for each block of consecutive keys. IDs are sequential, so new rows fall into few blocks. Computing a watermark scans
the tracked columns once and shuffles one row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from marginloom.functions.sql import (
    array,
    literal,
    aliased_columns,
    aliased_exprs,
    struct,
)
from marginloom.operators.frames import union_by_name

# A block is 2 ** 8 consecutive keys. Changing this value invalidates stored watermarks.
_BLOCK_BITS = 8


def compute_watermark(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a ``checksum`` per ``source`` and ``block``. Each table's first column must be its integer key."""

    def hash_rows(name: str, rows: DataFrame) -> DataFrame:
        checksum = row_checksum(rows.columns)
        return rows.selectExpr(
            *aliased_exprs(
                source=literal(name),
                block=_block_id(rows.columns[0]),
                checksum=checksum,
            )
        )

    rows = union_by_name(*(hash_rows(name, rows) for name, rows in tables.items()))
    return rows.groupBy("source", "block").agg(
        *aliased_columns(checksum="sum(checksum)")
    )


def monthly_checksums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a ``checksum`` per ``source`` and month. Each table must have ``year`` and ``month`` columns."""
    return union_by_name(
        *(
            compute_checksums_by_key(rows, ["year", "month"]).selectExpr(
                *aliased_exprs(source=literal(name)), "*"
            )
            for name, rows in tables.items()
        )
    )


def compute_checksums_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a ``checksum`` of all columns per key. It is independent of row order but sensitive to duplicates."""
    return rows.groupBy(*keys).agg(
        *aliased_columns(checksum=f"sum({row_checksum(rows.columns)})")
    )


def row_checksum(columns: Sequence[str]) -> str:
    """Build a hash expression over non-nested columns, cast to a type that can be summed without overflow."""
    # xxhash64 skips nulls, so the null flags are needed to distinguish (x, NULL) from (NULL, x).
    fields = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return f"CAST(xxhash64({fields}) AS DECIMAL(28, 0))"


def changed_blocks(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return each ``source`` and ``block`` with inserts, updates or deletes between two watermarks."""
    grouped = union_by_name(previous, current).groupBy("source", "block")
    return (
        grouped.agg(
            *aliased_columns(same="count(*) = 2 AND min(checksum) = max(checksum)")
        )
        .filter("NOT same")
        .drop("same")
    )


def filter_changed_blocks(
    rows: DataFrame, changed: DataFrame, **keys: str
) -> DataFrame:
    """Return each row once for every source in which the key it references falls in a changed block."""
    blocks = array(
        struct(source=literal(source), block=_block_id(key))
        for source, key in keys.items()
    )
    return (
        rows.selectExpr("*", f"inline({blocks})")
        .join(changed, ["source", "block"], "left_semi")
        .select(rows.columns)
    )


def exclude_changed_blocks(
    rows: DataFrame, changed: DataFrame, source: str, key: str
) -> DataFrame:
    """Return the rows whose key falls in an unchanged block of ``source``."""
    with_block_id = rows.selectExpr(
        "*", *aliased_exprs(source=literal(source), block=_block_id(key))
    )
    return with_block_id.join(changed, ["source", "block"], "left_anti").select(
        rows.columns
    )


def _block_id(key: str) -> str:
    return f"shiftright(bigint({key}), {_BLOCK_BITS})"
