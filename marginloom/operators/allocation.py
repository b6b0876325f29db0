"""Pro rata allocation of an amount across rows, with shares that sum exactly to the total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom.functions.amounts import round_money, quantity, total
from marginloom.functions.sql import aliased_columns, aliased_exprs, struct
from marginloom.operators.frames import repartition_by_row_count
from marginloom.operators.joins import lookup_join
from marginloom.operators.ranking import add_distributed_row_number
from marginloom.operators.staging import stage

# Hash buckets per pool. This determines which rows get the leftover cents, so it is not a tuning parameter.
_NUM_BUCKETS = 1024
MAX_ROWS_PER_TASK = 1 << 16
# Target number of rows sorted per task, across all small pools.
_SORTED_PER_TASK = 1 << 18


def allocate_by_running_total(
    rows: DataFrame,
    pool_keys: Sequence[str],
    budget: str,
    weight: str,
    key: Sequence[str],
) -> DataFrame:
    """Add a ``share`` column that allocates each pool's budget to its rows in proportion to weight.

    The running total of the exact shares is truncated to whole cents, and each row receives its increment. Every
    share is thus less than a cent from exact, and a pool's shares sum to its budget. The running total is computed
    at two levels, within and across hash buckets of ``key``, to avoid sorting a whole pool in one task.

    Args:
        rows: Rows to allocate to, each with its pool's budget. Scanned twice.
        pool_keys: Columns that identify an allocation pool.
        budget: Monetary column to allocate.
        weight: Amount or quantity to allocate by. Must be positive, or null for a row that gets no share.
        key: Columns that identify a row.
    """
    pool_columns = ", ".join(pool_keys)
    key_columns = ", ".join(key)
    bucketed = rows.selectExpr(
        "*", f"pmod(xxhash64({key_columns}), {_NUM_BUCKETS}) AS _bucket"
    )
    bucket_offsets = (
        bucketed.filter(f"{weight} IS NOT NULL")
        .groupBy(*pool_keys, "_bucket")
        .agg(*aliased_columns(_weight=f"sum({weight})"))
        .selectExpr(
            *pool_keys,
            "_bucket",
            *aliased_exprs(
                _earlier=f"sum(_weight) OVER (PARTITION BY {pool_columns} ORDER BY _bucket) - _weight",
                _whole=quantity(f"sum(_weight) OVER (PARTITION BY {pool_columns})"),
            ),
        )
    )
    bucket_running_total = f"sum({weight}) OVER (PARTITION BY {pool_columns}, _bucket ORDER BY {key_columns})"

    def cumulative_cents_expr(running_weight: str) -> str:
        return f"(({budget} * {quantity(running_weight)}) div (_whole * 0.01))"

    share_cents = f"{cumulative_cents_expr('_running')} - {cumulative_cents_expr(f'_running - {weight}')}"
    return (
        bucketed.join(bucket_offsets, [*pool_keys, "_bucket"], "left")
        .selectExpr("*", f"_earlier + {bucket_running_total} AS _running")
        .selectExpr(
            "* EXCEPT (_bucket, _earlier, _whole, _running)",
            *aliased_exprs(share=round_money(f"({share_cents}) * 0.01")),
        )
    )


def allocate_by_largest_remainder(
    rows: DataFrame,
    pool_keys: Sequence[str],
    budget: str,
    weight: str,
    key: Sequence[str],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add a ``share`` column that allocates each pool's budget using the largest remainder method.

    Exact shares are rounded down, and leftover cents go to the rows with the largest remainders, with ties broken by
    ascending ``key``. A pool's shares sum to its budget with the smallest possible rounding error. A negative
    budget is allocated by absolute value and then negated, so a credit reverses a charge row by row.

    Args:
        rows: Rows to allocate to, each with its pool's budget. Scanned several times.
        pool_keys: Columns that identify an allocation pool, compared with null-safe equality.
        budget: Amount to allocate, below 10 ** 12. A pool with a null budget gets no shares.
        weight: Signed integer of up to 23 digits. Rows with a null weight and pools whose weights sum to zero
            get no shares.
        key: Columns that identify a row within its pool.
        max_rows_per_task: Pools above this size are ranked across multiple tasks. Does not affect the result.
    """
    weighted = _add_cents_and_weight(rows, budget, weight).selectExpr(
        "*", *aliased_exprs(_pool=struct(*pool_keys))
    )
    sizes = weighted.groupBy("_pool").agg(
        *aliased_columns(_size="count(*)", _whole="sum(_weight)")
    )
    # Aggregate all small pools under a single null key.
    sizes = sizes.selectExpr(
        *aliased_exprs(_pool=f"IF(_size > {max_rows_per_task}, _pool, NULL)"),
        "_size",
        "_whole",
    )
    sizes = stage(
        sizes.groupBy("_pool").agg(
            *aliased_columns(_size="sum(_size)", _whole="max(_whole)")
        ),
        "pool-sizes",
    )
    large_pools = sizes.filter("_pool IS NOT NULL").drop("_size")
    large_pool_count, small_pool_row_count = sizes.selectExpr(
        "count(_pool)", total("_size", "_pool IS NULL")
    ).first()
    sort_keys = _remainder_sort_keys(key)
    output_exprs = _share_select_exprs(rows)

    small_pool_rows = (
        weighted.join(large_pools, "_pool", "left_anti")
        if large_pool_count
        else weighted
    )
    ranked_small = _rank_with_window(
        repartition_by_row_count(
            small_pool_rows, ["_pool"], small_pool_row_count, _SORTED_PER_TASK
        ),
        ["_pool"],
        sort_keys,
    )
    if not large_pool_count:
        return ranked_small.selectExpr(*output_exprs)
    ranked_large = _rank_distributed(weighted.join(large_pools, "_pool"), sort_keys)
    return ranked_small.selectExpr(*output_exprs).union(
        ranked_large.selectExpr(*output_exprs)
    )


def allocate_in_small_pools(
    rows: DataFrame,
    pool_keys: Sequence[str],
    budget: str,
    weight: str,
    key: Sequence[str],
) -> DataFrame:
    """Allocate like ``allocate_by_largest_remainder``, for pools that are known to be small.

    Scans the input once and needs no shuffle if it is already partitioned by ``pool_keys``.
    """
    return _rank_with_window(
        _add_cents_and_weight(rows, budget, weight),
        pool_keys,
        _remainder_sort_keys(key),
    ).selectExpr(*_share_select_exprs(rows))


def _add_cents_and_weight(rows: DataFrame, budget: str, weight: str) -> DataFrame:
    cents = f"CAST(({budget}) * 100 AS DECIMAL(14, 0))"
    return rows.selectExpr(
        "*", *aliased_exprs(_cents=cents, _weight=f"CAST({weight} AS DECIMAL(23, 0))")
    )


def _remainder_sort_keys(key: Sequence[str]) -> list[str]:
    return ["_remainder IS NULL", "-_remainder", *key]


def _share_select_exprs(rows: DataFrame) -> list[str]:
    # A pool's summed remainders divided by its absolute total weight give the number of leftover cents.
    share = round_money(
        "IF(_cents < 0, -0.01, 0.01) * (_floor + int(_place <= _remainders div abs(_whole)))"
    )
    return [*(f"`{column}`" for column in rows.columns), *aliased_exprs(share=share)]


def _rank_with_window(
    weighted: DataFrame, pool_keys: Sequence[str], sort_keys: Sequence[str]
) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(pool_keys)}"
    return _add_floor_and_remainder(
        weighted.selectExpr("*", f"sum(_weight) OVER ({partition_clause}) AS _whole")
    ).selectExpr(
        "*",
        *aliased_exprs(
            _remainders=f"sum(_remainder) OVER ({partition_clause})",
            _place=f"row_number() OVER ({partition_clause} ORDER BY {', '.join(sort_keys)})",
        ),
    )


def _rank_distributed(weighted: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    ranked = add_distributed_row_number(
        _add_floor_and_remainder(weighted), ["_pool"], sort_keys, name="_place"
    )
    return lookup_join(
        ranked,
        ranked.groupBy("_pool").agg(*aliased_columns(_remainders="sum(_remainder)")),
        ["_pool"],
    )


def _add_floor_and_remainder(weighted: DataFrame) -> DataFrame:
    """Split each share of the absolute budget in cents into a ``_floor`` and a ``_remainder`` below ``abs(_whole)``."""
    numerator = "abs(_cents) * IF(_whole < 0, -_weight, _weight)"
    divisor = "nullif(abs(_whole), 0)"
    return weighted.selectExpr(
        "*",
        *aliased_exprs(
            _floor=f"({numerator}) div {divisor} - int(({numerator}) % {divisor} < 0)",
            _remainder=f"pmod({numerator}, {divisor})",
        ),
    )
