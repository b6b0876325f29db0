"""Lookup joins for skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marginloom.operators.staging import stage


def skew_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    frequency_col: str,
    hot_keys: int = 10_000,
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one bounded-size row per key, without shuffling rows with hot keys.

    The lookup's ``frequency_col`` ranks keys by row count and is dropped from the result. The top ``hot_keys`` keys
    are broadcast, which bounds the broadcast size. Every other key accounts for less than ``1 / hot_keys`` of the rows
    and uses a regular join. Both inputs are read twice, so they should be cheap to recompute.
    """
    hot_lookup = broadcast(
        lookup.orderBy(desc(frequency_col), join_key)
        .limit(hot_keys)
        .drop(frequency_col)
    )
    cold_joined = df.join(hot_lookup.select(join_key), join_key, "left_anti").join(
        lookup.drop(frequency_col), join_key, "left"
    )
    return df.join(hot_lookup, join_key).unionByName(cold_joined)


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: Column,
    rows_per_salt: int = 1000,
    hot_keys: int = 10_000,
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, whose rows may be too large to broadcast.

    The lookup row for a hot key is replicated once per ``rows_per_salt`` input rows, and the input rows are salted by
    the hash of ``salt_by``. Only the salt counts of at most ``hot_keys`` keys are broadcast.
    """
    skewed_keys = df.groupBy(join_key).count().filter(col("count") > rows_per_salt)
    top_keys = skewed_keys.orderBy(desc("count"), join_key).limit(hot_keys)
    top_keys = broadcast(
        stage(
            top_keys.select(
                join_key, ceil(col("count") / rows_per_salt).alias("salts")
            ),
            "hot_keys",
        )
    )
    n_salts = coalesce("salts", lit(1))
    salted = df.join(top_keys, join_key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), n_salts)
    )
    replicated = lookup.join(top_keys, join_key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [join_key, "salt"], "left")
        .drop("salt")
    )
