"""Data skipping: read only the parts of a large table that can contain the given keys.

A join filters rows after they have been read. Literal range predicates are pushed down to the Parquet scan, which skips
every file, row group and page whose min/max statistics rule out a match. This helps when keys are sequential and rows
are written roughly in key order, as document lines are; otherwise it costs one small job and the result is the same.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from marginloom.functions.sql import aliased_columns
from marginloom.operators.joins import hint_merge_if_large

# Keys are binned into cells of width 2 ** 4, 2 ** 8 and so on. At most this many cells are collected, widest first.
_MAX_CELLS = 8192
_STEP_BITS = 4


def semi_join_with_pruning(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join on an integer column, pruning the scan of ``df`` by key range. ``keys_df`` is read three times."""
    predicate = " OR ".join(
        f"{key} BETWEEN {low}L AND {high}L"
        for low, high in compute_covering_ranges(keys_df, key)
    )
    return df.filter(predicate or "false").join(
        hint_merge_if_large(keys_df.selectExpr(key)), key, "left_semi"
    )


def covers_most_keys(df: DataFrame, keys_df: DataFrame, key: str) -> bool:
    """Return whether ``keys_df`` has at least about half as many rows as ``df`` has keys, so pruning gains little."""
    (distinct_key_count,) = df.selectExpr(f"approx_count_distinct({key})").first()
    return 2 * keys_df.count() >= distinct_key_count


def compute_covering_ranges(
    keys_df: DataFrame, key: str, max_ranges: int = 32
) -> list[tuple[int, int]]:
    """Return at most ``max_ranges`` inclusive ranges that cover all keys and exclude the widest gaps.

    Gaps are detected at the finest granularity whose cells could all be collected. This bounds the data sent to the
    driver and prevents a few outlier keys from reducing the resolution for the rest.
    """
    min_max_aggs = aliased_columns(low="min(low)", high="max(high)")
    cells = (
        keys_df.filter(f"{key} IS NOT NULL")
        .selectExpr(
            f"bigint({key}) AS low",
            f"bigint({key}) AS high",
            f"shiftright({key}, {_STEP_BITS}) AS cell",
        )
        .groupBy("cell")
        .agg(*min_max_aggs)
        .selectExpr(
            "low",
            "high",
            f"explode(sequence({_STEP_BITS}, {64 - _STEP_BITS}, {_STEP_BITS})) AS bits",
        )
        .selectExpr("*", "shiftright(low, bits) AS cell")
        .groupBy("bits", "cell")
        .agg(*min_max_aggs)
        .orderBy("bits", ascending=False)
        .take(_MAX_CELLS)
    )
    if not cells:
        return []
    finest_bits = cells[-1].bits + (_STEP_BITS if len(cells) == _MAX_CELLS else 0)
    ranges = sorted((cell.low, cell.high) for cell in cells if cell.bits == finest_bits)
    gaps = [
        (previous[1], current[0])
        for previous, current in pairwise(ranges)
        if current[0] > previous[1] + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))
