"""Split line-delimited files with a header into parts, so that multiple tasks can parse one file in parallel.

Each part carries its file's header and its own line offset. The layout is therefore inferred once per part instead of
once per record, and record numbers are independent of split boundaries. Empty lines are not counted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marginloom.functions.sql import aliased_columns, aliased_exprs
from marginloom.operators.frames import union_by_name
from marginloom.operators.staging import stage
from marginloom.sources.landed import (
    NON_EMPTY_LINES,
    compute_once,
    filter_files_by_kind,
)

LINES_PER_PART = 2_000

_SPLIT_KEY = ["path", "start"]


@dataclass(frozen=True)
class SplitFiles:
    """A set of files split into parts for parallel parsing.

    Attributes:
        parts: One or more rows per file, with its ``file_id``, ``received_at`` and ``header``. One row per file is
            flagged ``is_first``.
        with_lines: Expands ``parts``, including any added columns, to one row per record, with a 1-based ``record_no``
            and the ``line``. Every file, even an empty one, also gets a placeholder record 0 with a null line.
    """

    parts: DataFrame
    with_lines: Callable[[DataFrame], DataFrame]


def split_landed_files(
    landed_files: DataFrame, kind: str, lines_per_part: int = LINES_PER_PART
) -> SplitFiles:
    """Split landed files of the given kind, stored one per row, into parts of at most ``lines_per_part`` lines."""
    offsets_expr = f"sequence(0, greatest(size(all_lines) - 1, 0), {lines_per_part})"
    slices_expr = f"transform({offsets_expr}, first -> struct(first, slice(all_lines, first + 1, {lines_per_part}) AS lines))"
    parts = (
        compute_once(
            filter_files_by_kind(landed_files, kind), "all_lines", NON_EMPTY_LINES
        )
        .selectExpr(
            "file_id",
            "received_at",
            *aliased_exprs(header="coalesce(get(all_lines, 0), '')", cuts=slices_expr),
        )
        .selectExpr("* EXCEPT (cuts)", "inline_outer(cuts) AS (first, lines)")
        .selectExpr("*", "first = 0 AS is_first")
        # Rebalance because text compresses so well that one input split can hold too many lines for a single task.
        .hint("rebalance", "file_id", "first")
    )

    def with_lines(enriched_parts: DataFrame) -> DataFrame:
        return enriched_parts.selectExpr(
            "* EXCEPT (lines)", "posexplode_outer(lines) AS (place, text)"
        ).selectExpr(
            "*",
            *aliased_exprs(
                record_no="first + coalesce(place, 0)",
                line="IF(first + place > 0, text, NULL)",
            ),
        )

    return SplitFiles(parts, with_lines)


def read_file_splits(spark: SparkSession, path: str) -> SplitFiles:
    """Read UTF-8 files of any size from a path or glob pattern, using Spark's input splits as the parts.

    The files are read once and staged in shared storage, so downstream steps see the same split boundaries even if
    executors fail or the files change. ``received_at`` is the file's modification time, and ``file_id`` is a hash of its
    path and lines. Compressed files are supported; each non-splittable file is read by a single task.
    """
    line_expr = r"regexp_replace(make_valid_utf8(value), '\r\\z', '')"
    split_key_exprs = aliased_exprs(
        path="_metadata.file_path", start="_metadata.file_block_start"
    )
    lines = stage(
        spark.read.text(path, lineSep="\n").selectExpr(
            *split_key_exprs,
            *aliased_exprs(
                received_at="_metadata.file_modification_time", line=line_expr
            ),
        )
        # The ID only increments when evaluated, so the non-empty lines within a split get consecutive IDs.
        .selectExpr(
            "*",
            *aliased_exprs(
                serial="IF(line = '', NULL, monotonically_increasing_id())",
                digest="xxhash64(line)",
            ),
        ),
        "file-lines",
    )
    file_window = "PARTITION BY path"
    splits = (
        lines.groupBy(*_SPLIT_KEY, "received_at")
        .agg(
            *aliased_columns(
                size="count(serial)",
                first_serial="min(serial)",
                digest="sum(CAST(digest AS DECIMAL(19, 0)))",
            )
        )
        .selectExpr(
            *(*_SPLIT_KEY, "received_at", "first_serial"),
            *aliased_exprs(
                file_id=f"xxhash64(path, sum(digest) OVER ({file_window}))",
                is_first=f"start = min(start) OVER ({file_window})",
                first=f"sum(size) OVER ({file_window} ORDER BY start) - size",
                serial=f"min_by(first_serial, IF(size > 0, start, NULL)) OVER ({file_window})",
            ),
        )
    )
    splits = stage(splits, "file-splits")
    headers = lines.join(splits, "serial", "left_semi").selectExpr(
        "serial", "line AS header"
    )
    parts = stage(
        splits.join(headers, "serial", "left").drop("serial").fillna({"header": ""}),
        "file-parts",
    )

    def with_lines(enriched_parts: DataFrame) -> DataFrame:
        joined_lines = lines.selectExpr(*_SPLIT_KEY, "serial", "line").join(
            enriched_parts, _SPLIT_KEY
        )
        records = joined_lines.selectExpr(
            "*", "int(first + serial - first_serial) AS record_no"
        ).filter("record_no > 0")
        return union_by_name(
            records, enriched_parts.filter("is_first").selectExpr("*", "0 AS record_no")
        )

    return SplitFiles(parts, with_lines)
