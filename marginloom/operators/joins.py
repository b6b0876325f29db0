"""Join operators that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marginloom.functions.sql import aliased_columns, aliased_exprs
from marginloom.operators.frames import union_by_name

# Aggregates required to join a document-level DataFrame back to its lines.
LINE_RANGE_AGGS = {"first_line": "min(line_no)", "last_line": "max(line_no)"}
# A document is joined in slices of 2 ** 16 line numbers.
_SLICE_BITS = 16
# Stored lines are co-located in blocks of 2 ** 3 line numbers. The stored bucket layout depends on this value.
_BLOCK_BITS = 3
LINE_BLOCK = f"shiftright(line_no, {_BLOCK_BITS})"
BLOCK_KEY = ("sale_doc_id", "line_block")
BLOCK_LINE_KEY = (*BLOCK_KEY, "line_no")
_PARTITION_COUNT_UPPER_BOUND = 2**24
# Building a hash table of this many narrow rows takes tens of megabytes of driver memory.
MAX_BROADCAST_ROWS = 1 << 18


def hint_merge_if_large(table: DataFrame) -> DataFrame:
    """Eagerly count ``table`` and add a sort-merge join hint if it has too many rows to broadcast.

    Spark estimates scan size as a fraction of file size, so millions of well-compressed IDs look like a small table.
    """
    return table.hint("merge") if table.count() > MAX_BROADCAST_ROWS else table


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join rows to a table that was just aggregated by the join keys, preserving skew join optimization.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, but a join
    reuses an aggregate's partitioning. Coalescing the aggregate to more partitions than it has moves no data, but
    discards its partitioning metadata, which forces a separate shuffle.
    """
    key_aliases = {key: f"_key_{key}" for key in on}
    condition = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in key_aliases.items()), where]
    )
    unpartitioned = table.withColumnsRenamed(key_aliases).coalesce(
        _PARTITION_COUNT_UPPER_BOUND
    )
    return rows.join(unpartitioned, expr(condition), how).drop(*key_aliases.values())


def join_to_lines(
    lines: DataFrame, documents: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join document-level columns to each document's lines.

    ``documents`` must include the ``LINE_RANGE_AGGS`` columns. Each document is replicated for every slice of line
    numbers it spans. Line numbers are unique within a document, so each join key has at most one slice of rows.
    """
    slices = f"sequence(shiftright(first_line, {_SLICE_BITS}), shiftright(last_line, {_SLICE_BITS}))"
    return (
        lines.selectExpr("*", f"shiftright(line_no, {_SLICE_BITS}) AS _slice")
        .join(
            documents.selectExpr("*", f"explode({slices}) AS _slice"),
            ["sale_doc_id", "_slice"],
            how,
        )
        .drop("_slice", *LINE_RANGE_AGGS)
    )


def with_line_block(lines: DataFrame) -> DataFrame:
    """Add ``line_block`` if missing. Stored lines keep the existing column so Spark can use their bucketing."""
    return (
        lines
        if "line_block" in lines.columns
        else lines.selectExpr("*", *aliased_exprs(line_block=LINE_BLOCK))
    )


def explode_line_blocks(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Replicate each document once per ``line_block`` of its lines, to allow a co-located join with them.

    ``documents`` must include the ``LINE_RANGE_AGGS`` columns. Only documents extending outside block 0 need a lookup.
    """
    block_size = 1 << _BLOCK_BITS
    first_blocks = documents.filter(
        f"first_line < {block_size} AND last_line >= 0"
    ).selectExpr("*", "0 AS line_block")
    block_starts = lines.filter(f"line_no < 0 OR line_no >= {block_size}").selectExpr(
        "sale_doc_id", f"line_no & -{block_size} AS line_no"
    )
    other_blocks = join_to_lines(
        block_starts.distinct(),
        documents.filter(f"first_line < 0 OR last_line >= {block_size}"),
    )
    return union_by_name(first_blocks, with_line_block(other_blocks)).drop(
        "line_no", *LINE_RANGE_AGGS
    )


def join_on_line_key(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join two line-level DataFrames on the line key, avoiding a shuffle if they are bucketed identically.

    Spark uses bucketing only when the join keys match the bucket keys exactly, so the few lines within a block are
    matched with a range predicate.
    """
    line_predicate = "_line_no BETWEEN line_no AND line_no"
    key_aliases = {key: f"_{key}" for key in BLOCK_LINE_KEY}
    condition = expr(
        " AND ".join(
            [*(f"{key} = {key_aliases[key]}" for key in BLOCK_KEY), line_predicate]
        )
    )
    aliased_right = with_line_block(right).withColumnsRenamed(key_aliases)
    return (
        with_line_block(left)
        .join(aliased_right, condition, how)
        .drop(*key_aliases.values())
    )


def join_within_days(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    dates: tuple[str, str],
    days: int,
    left_key: Sequence[str],
) -> DataFrame:
    """Join rows with equal keys whose dates are at most ``days`` apart.

    Each left row first looks up the matching dates for its key in its own date bin and the two adjacent bins, then
    joins to the right side by key and date. This distributes a hot key across dates and never generates row pairs
    outside the interval.

    Returns:
        The matched pairs with ``days_apart`` and ``partners``, the number of matches for the same ``left_key``.
    """
    left_date, right_date = dates
    right_daily_counts = (
        right.groupBy(*on, right_date)
        .count()
        .selectExpr(
            "*", *aliased_exprs(_bucket=_explode_adjacent_bins(right_date, days))
        )
    )
    return (
        left.selectExpr("*", *aliased_exprs(_bucket=_date_bin(left_date, days)))
        .join(right_daily_counts, [*on, "_bucket"])
        .selectExpr(
            "* EXCEPT (_bucket)",
            f"abs(datediff({left_date}, {right_date})) AS days_apart",
        )
        .filter(f"days_apart <= {days}")
        .repartition(*left_key)
        .selectExpr(
            "* EXCEPT (count)",
            f"sum(count) OVER (PARTITION BY {', '.join(left_key)}) AS partners",
        )
        .join(right, [*on, right_date])
    )


def semi_join_within_days(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    dates: tuple[str, str],
    days: int,
) -> DataFrame:
    """Return the left rows that would have a match in ``join_within_days``, without generating the pairs.

    A date bin is narrower than the match interval, so checking its minimum and maximum dates is sufficient.
    Each left row is compared with at most three rows.
    """
    left_date, right_date = dates
    bin_bounds = (
        right.groupBy(*on, expr(_date_bin(right_date, days)))
        .agg(*aliased_columns(_first=f"min({right_date})", _last=f"max({right_date})"))
        .selectExpr(
            *on,
            "_first",
            "_last",
            *aliased_exprs(_bucket=_explode_adjacent_bins("_first", days)),
        )
    )
    range_predicate = f"datediff(_first, {left_date}) <= {days} AND datediff({left_date}, _last) <= {days}"
    binned_left = left.selectExpr(
        "*", *aliased_exprs(_bucket=_date_bin(left_date, days))
    )
    return lookup_join(
        binned_left, bin_bounds, [*on, "_bucket"], "left_semi", range_predicate
    ).drop("_bucket")


def join_asof_bidirectional(
    rows: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    dates: tuple[str, str],
    series_keys: Sequence[str] = (),
) -> DataFrame:
    """Left-join each row by key to the event on the same date, or else to the nearest events before and after.

    This is a bidirectional as-of join. Each row matches at most two events per series, regardless of series length.

    Args:
        rows: Left side of the join. All rows are preserved.
        events: Right side of the join, with at most one row per key, series and day.
        on: Join key columns.
        dates: The date expression for ``rows`` and the date column of ``events``.
        series_keys: Columns of ``events`` that partition each key's events into separate series.
    """
    row_date, event_date = dates
    events_with_bounds = with_adjacent_dates(events, [*on, *series_keys], event_date)
    return lookup_join(
        rows, events_with_bounds, on, where=asof_match_condition(row_date, row_date)
    ).drop("_previous", "_next")


def with_adjacent_dates(
    events: DataFrame, series_keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add the ``_previous`` and ``_next`` event dates within each series. Expects at most one row per series and day."""
    window = f"OVER (PARTITION BY {', '.join(series_keys)} ORDER BY {date_col})"
    return events.selectExpr(
        "*",
        *aliased_exprs(
            _previous=f"lag({date_col}) {window}", _next=f"lead({date_col}) {window}"
        ),
    )


def asof_match_condition(first_day: str, last_day: str) -> str:
    """Build a predicate matching ``with_adjacent_dates`` events within a date range, or nearest before or after it."""
    return f"({last_day} <= _previous OR {first_day} >= _next) IS NOT TRUE"


def _date_bin(date_col: str, days: int) -> str:
    """Build an expression for a date's bin index. Dates up to ``days`` apart fall in the same or adjacent bins."""
    return f"floor(unix_date({date_col}) / {days + 1})"


def _explode_adjacent_bins(date_col: str, days: int) -> str:
    return f"explode(sequence({_date_bin(date_col, days)} - 1, {_date_bin(date_col, days)} + 1))"
