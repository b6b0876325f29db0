"""MERGE variants, implemented as transformations from a table's existing rows to its updated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marginloom.functions.sql import struct
from marginloom.operators.frames import max_by_key, union_by_name


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], delete: str = "false"
) -> DataFrame:
    """Insert or update target rows by key, or delete them where ``delete`` is true. Expects one source row per key."""
    unchanged = target.join(source.selectExpr(*keys), list(keys), "left_anti")
    return unchanged.unionByName(
        source.filter(f"NOT ({delete})").selectExpr(*target.columns)
    )


def find_new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, which an insert-only merge would add."""
    return source.join(target.selectExpr(*keys), list(keys), "left_anti")


def get_latest_version(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return all rows of the latest version for each key, treating null keys as equal.

    Spark also applies the rank limit before the shuffle, so each task emits at most one version per key.
    """
    order_by = ", ".join(f"{column} DESC" for column in version_cols)
    rank = f"rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank} AS _rank").filter("_rank = 1").drop("_rank")


def upsert_by_version(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert the latest source rows per key, replacing all of that key's target rows unless the target is newer."""
    versions = union_by_name(
        target.selectExpr(*keys, *version_cols, "false AS _incoming"),
        source.selectExpr(*keys, *version_cols, "true AS _incoming"),
    )
    versions_to_apply = max_by_key(
        versions.distinct(), keys, [*version_cols, "_incoming"]
    ).filter("_incoming")
    unchanged = _join_null_safe(target, versions_to_apply, keys, "left_anti")
    return unchanged.unionByName(
        _join_null_safe(source, versions_to_apply, [*keys, *version_cols], "left_semi")
    )


def _join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on a struct of the key columns, since struct equality treats null fields as equal."""
    return left.join(
        right.selectExpr(f"{struct(*on)} AS _other"),
        expr(f"{struct(*on)} = _other"),
        how,
    )
