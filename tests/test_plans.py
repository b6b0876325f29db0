"""Tests for the physical plan properties needed to scale on a large cluster."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from marginloom import Books, Month
from marginloom.operators.joins import lookup_join
from marginloom.operators.ranking import top_per_group
from marginloom.plans import reports
from marginloom.reconciliation.bridge import build_full_bridge
from tests.sql_check import assert_same_rows

# Simulate large tables: disable broadcast joins and lower the partition size and skew thresholds to a few kilobytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def source_scans(monkeypatch) -> Callable[[DataFrame], Counter]:
    """Return a function that counts scans per source table across a DataFrame and the test's earlier Parquet writes."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args: object) -> None:
        written_dfs.append(writer._df)
        original_write(writer, *args)

    def count_scans(result_df: DataFrame) -> Counter:
        scan_counts = Counter()
        for df in [*written_dfs, result_df]:
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    scan_counts[
                        leaf.relation()
                        .location()
                        .rootPaths()
                        .head()
                        .getName()
                        .removesuffix(".parquet")
                    ] += 1
        return scan_counts

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return count_scans


def test_lookup_join_on_aggregate_uses_skew_join(spark, sql_settings):
    sql_settings(LARGE_DATA_CONF)
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).selectExpr("sum(id)", "max(count)")
    assert "skew=true" in get_executed_plan(joined_df)


def test_sales_lines_use_skew_join_for_hot_item(spark, data_dir, sql_settings):
    sql_settings(LARGE_DATA_CONF)
    books = Books(spark, data_dir)
    skewed_df = books.sale_doc_details.repartition(8).selectExpr(
        "* EXCEPT (item)", "IF(hash(sale_doc_id) % 3 = 0, 'HOT', item) AS item"
    )
    assert re.search(
        r"Join\(skew=true\) \[item",
        get_executed_plan(books.using(sale_doc_details=skewed_df).sales_lines),
    )


def test_monthly_run_pushes_down_date_filter_and_prunes_description(
    spark, data_dir, sql_settings
):
    sql_settings({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_executed_plan(
        Books(spark, data_dir, months=[Month(2026, 3)]).sales_lines
    )
    assert (
        "GreaterThanOrEqual(doc_date,2026-03-01), LessThan(doc_date,2026-04-01)" in plan
    )
    assert "description" not in plan


def test_monthly_run_filters_lines_by_header_once_before_aggregations_and_joins(
    spark, data_dir, source_scans
):
    books = Books(spark, data_dir, months=[Month(2026, 3)])
    lines_df = books.sales_lines
    assert source_scans(lines_df)["sale_doc_details"] == 1
    assert not any("sale_doc_details" in path for path in lines_df.inputFiles())
    month_lines_df = books.sale_doc_details.join(
        books.chosen_headers, "sale_doc_id", "left_semi"
    )
    assert_same_rows(books.chosen_lines, month_lines_df.drop("description"))


def test_bi_extract_computes_lines_once_without_self_join(
    spark, data_dir, source_scans
):
    extract_df = Books(spark, data_dir).sales_extract
    assert [
        source_scans(extract_df)[table] for table in ("sale_doc_details", "sale_docs")
    ] == [2, 1]
    assert not re.search(
        r"Join .*line_no#\d+ = line_no",
        extract_df._jdf.queryExecution().optimizedPlan().toString(),
    )


def test_bridge_shares_stock_entry_and_invoice_scans_across_terms(
    spark, data_dir, source_scans
):
    books = Books(spark, data_dir)
    scan_counts = source_scans(
        build_full_bridge(reports.bridge_facts(books), books.settings.years_to_date)
    )
    assert [
        scan_counts[table]
        for table in ("stock_entries", "sale_doc_details", "item_master")
    ] == [5, 4, 12]


def test_item_master_join_is_eliminated_when_no_item_attribute_is_selected(
    spark, data_dir
):
    assert "gross_weight" not in get_executed_plan(
        Books(spark, data_dir).sales_lines.select("item", "revenue")
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, numPartitions=4).selectExpr("id", "id % 2 AS year")
    assert re.search(
        r"WindowGroupLimit .* 600, Partial",
        get_executed_plan(top_per_group(df, ["year"], "id", 600)),
    )


@pytest.mark.parametrize(
    ("dataset", "definition"),
    [
        ("line_margins", "line_margins"),
        ("match_proposals", "reverse_match_proposals"),
        ("cost_ratings", "cost_quality_flags"),
    ],
)
def test_without_broadcast_results_match_sql_and_plan_avoids_unscalable_operators(
    spark, data_dir, expected, sql_settings, dataset, definition
):
    sql_settings(LARGE_DATA_CONF)
    df = getattr(Books(spark, data_dir), dataset)
    columns = [
        column
        for column in expected.table(definition).column_names
        if column in df.columns
    ]
    df = df.select(*columns)
    assert not re.findall(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python", get_executed_plan(df)
    )
    assert_same_rows(df, expected.table(definition).select(columns))
