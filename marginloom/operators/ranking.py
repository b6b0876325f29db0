"""Top-N selection, full rankings and medians within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marginloom.functions.amounts import FLOAT_EPSILON
from marginloom.functions.sql import (
    array,
    literal,
    aliased_columns,
    aliased_exprs,
    struct,
)
from marginloom.operators.staging import stage

# Logarithmic bin index of the absolute value. Each bin is about four percent wide.
_MAGNITUDE_BIN = "floor(16 * log2(abs(double(value))))"


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``.

    Spark keeps only that many rows per group on the map side, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    return _add_row_number(rows, group, order).filter(f"position <= {limit}")


def top_n_with_residual(
    totals: DataFrame,
    group: Sequence[str],
    subject: str,
    limit: int,
    residual: str = "",
) -> DataFrame:
    """Return each group's top subjects by absolute ``value``, plus a residual row that sums the rest.

    Each group's rows therefore sum to its total. A zero residual is omitted. ``position`` ranks negative
    values first, then by descending absolute value.

    Args:
        totals: One row per group and subject, with a ``value`` column. Scanned several times.
        group: Grouping columns.
        subject: String column that labels each row.
        limit: Maximum number of subjects per group.
        residual: Label for the residual row.
    """
    residual_label = literal(residual)
    candidates = _prefilter_top_n(totals.filter("value <> 0"), group, limit)
    top_n = top_per_group(candidates, group, f"abs(value) DESC, {subject}", limit)
    value_and_residual_offset = array(
        [struct(subject, "value"), struct(**{subject: residual_label}, value="-value")]
    )
    top_with_residual = (
        top_n.selectExpr(*group, f"inline({value_and_residual_offset})")
        .unionByName(
            totals.selectExpr(*group, f"{residual_label} AS {subject}", "value")
        )
        .groupBy(*group, subject)
        .agg(*aliased_columns(value="sum(value)"))
        .filter(f"abs(value) >= {FLOAT_EPSILON}")
    )
    return _add_row_number(
        top_with_residual, group, f"value >= 0, abs(value) DESC, {subject}"
    )


def add_distributed_row_number(
    rows: DataFrame,
    group: Sequence[str],
    ascending: Sequence[str],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number per group as column ``name``. The ``ascending`` expressions must produce no ties.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned, numbered within
    each partition, and offset by the group's row count in the preceding partitions.
    """
    range_partitioned = stage(
        rows.repartitionByRange(*map(expr, [*group, *ascending])).selectExpr(
            "*", "spark_partition_id() AS _range"
        ),
        "ranked-ranges",
    )
    offset_expr = (
        f"sum(count) OVER (PARTITION BY {', '.join(group)} ORDER BY _range) - count"
    )
    offsets = (
        range_partitioned.groupBy(*group, "_range")
        .count()
        .selectExpr(*group, "_range", *aliased_exprs(_offset=offset_expr))
    )
    return (
        _add_row_number(
            range_partitioned, [*group, "_range"], ", ".join(ascending), name
        )
        .join(offsets, [*group, "_range"])
        .selectExpr(
            f"* EXCEPT (_range, _offset, {name})", f"int(_offset + {name}) AS {name}"
        )
    )


def exact_median(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Return each group's ``row_count`` and ``median`` of a decimal column, averaging the middle two for even counts.

    Rows are first aggregated into a histogram, so only each group's distinct values need sorting.
    """
    partition_clause = f"PARTITION BY {', '.join(group)}"
    lower_median = f"min({value}) FILTER (WHERE _reached >= (row_count + 1) div 2)"
    upper_median = f"min({value}) FILTER (WHERE _reached >= row_count div 2 + 1)"
    return (
        rows.groupBy(*group, value)
        .count()
        .selectExpr(
            "*",
            *aliased_exprs(
                _reached=f"sum(count) OVER ({partition_clause} ORDER BY {value})",
                row_count=f"sum(count) OVER ({partition_clause})",
            ),
        )
        .groupBy(*group, "row_count")
        .agg(*aliased_columns(median=f"({lower_median} + {upper_median}) * 0.5"))
    )


def _prefilter_top_n(rows: DataFrame, group: Sequence[str], limit: int) -> DataFrame:
    """Use a magnitude histogram to prune rows that cannot be in their group's top ``limit``, to avoid sorting them."""
    binned = rows.selectExpr(
        "*", *aliased_exprs(_group=struct(*group), _class=_MAGNITUDE_BIN)
    )
    thresholds = (
        binned.groupBy(*group, "_class")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY {', '.join(group)} ORDER BY _class DESC) - count AS _larger",
        )
        .filter(f"_larger < {limit}")
        .groupBy(*group)
        .agg(*aliased_columns(_floor="min(_class)"))
        .selectExpr(*aliased_exprs(_group=struct(*group)), "_floor")
    )
    return (
        binned.join(stage(thresholds, "size-floors"), "_group")
        .filter("_class >= _floor")
        .select(rows.columns)
    )


def _add_row_number(
    rows: DataFrame, group: Sequence[str], order: str, name: str = "position"
) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(group)} ORDER BY {order}) AS {name}",
    )
