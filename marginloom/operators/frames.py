"""Helpers to union and repartition DataFrames and select one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from marginloom.functions.sql import aliased_columns, struct


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Unioning facts that share a key and aggregating once replaces a chain of full outer joins with a
    single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int, rows_per_task: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count`` to limit task size.

    Spark sizes tasks by shuffle bytes, which poorly predict the memory use of a step that explodes or widens rows.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(-(-row_count // rows_per_task), min_partitions), *keys)


def min_by_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], where: str = "true"
) -> DataFrame:
    """Return the lexicographic minimum of the ``by`` columns for each key.

    Only rows matching ``where`` are considered; a key with no matches is returned with nulls. Using an aggregate
    allows map-side partial aggregation.
    """
    return _select_extreme_by_key("min", df, keys, by, where)


def max_by_key(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the lexicographic maximum of the ``by`` columns for each key. Nulls sort lowest."""
    return _select_extreme_by_key("max", df, keys, by, "true")


def _select_extreme_by_key(
    agg_name: str, df: DataFrame, keys: Sequence[str], by: Sequence[str], where: str
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(
        *aliased_columns(picked=f"{agg_name}(IF({where}, {struct(*by)}, NULL))")
    )
    return aggregated.selectExpr(*keys, "picked.*")
