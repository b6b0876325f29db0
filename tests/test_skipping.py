"""Tests for data skipping: scanning only the key ranges that may contain the requested keys."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from marginloom import Books, Month
from marginloom.operators.skipping import (
    compute_covering_ranges,
    semi_join_with_pruning,
)
from marginloom.sources.erp import read_table
from tests.erp_rows import values
from tests.sql_check import assert_same_rows

MAX_INT64 = 2**63 - 1


def make_keys_df(spark, keys) -> DataFrame:
    return spark.createDataFrame(pa.table({"id": pa.array(keys, pa.int64())}))


def get_first_scan_row_count(df: DataFrame) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [5, 5, None],
        [-MAX_INT64 - 1, -1, 0, MAX_INT64],
        [random.Random(seed).randrange(-MAX_INT64, MAX_INT64) for seed in range(3000)],
    ],
    ids=["none", "null", "repeated", "extreme", "scattered"],
)
def test_pruning_keeps_all_matching_rows_for_any_key_distribution(spark, keys):
    df = make_keys_df(spark, [*keys, 1, 2, 3])
    assert values(
        semi_join_with_pruning(df, make_keys_df(spark, keys), "id"), "id"
    ) == sorted(k for k in keys if k is not None)


def test_covering_ranges_exclude_largest_gaps_and_stay_tight_despite_outliers(spark):
    keys_df = make_keys_df(
        spark,
        [
            -(10**15),
            *range(1000, 2000, 3),
            *range(2100, 2200),
            *range(9000, 9500),
            10**17,
        ],
    )
    assert compute_covering_ranges(keys_df, "id", max_ranges=4) == [
        (-(10**15),) * 2,
        (1000, 2199),
        (9000, 9499),
        (10**17,) * 2,
    ]


def test_monthly_run_skips_most_row_groups_and_matches_full_run(
    spark, sample_dir, tmp_path, sql_settings
):
    lines_table = pq.read_table(f"{sample_dir}/sale_doc_details.parquet")
    pq.write_table(
        lines_table, tmp_path / "sale_doc_details.parquet", row_group_size=100
    )
    full_books = Books(
        spark,
        sample_dir,
        sale_doc_details=read_table(spark, str(tmp_path), "sale_doc_details"),
    )
    march_books = full_books.using(months=[Month(2026, 3)])

    sql_settings({"spark.sql.adaptive.enabled": "false"})
    assert (
        march_books.chosen_lines.count()
        <= get_first_scan_row_count(march_books.chosen_lines)
        < lines_table.num_rows / 5
    )
    assert_same_rows(
        march_books.sales_lines,
        full_books.sales_lines.filter("year = 2026 AND month = 3"),
    )
    assert_same_rows(
        march_books.sales_extract,
        full_books.sales_extract.filter("year = 2026 AND month = 3"),
    )
