"""Tests for co-bucketed line fact tables, which can be repriced without a shuffle."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from marginloom import Books, Month, Warehouse
from marginloom.margins import pricing
from marginloom.plans import layout, margins, reruns, upkeep
from marginloom.storage import buckets, tables
from marginloom.storage.warehouse import BUCKET_COUNT, Table
from tests.erp_rows import (
    customer,
    good,
    line,
    rule,
    make_sale,
    tariff_file,
    values,
    write_sources,
)
from tests.sql_check import assert_same_rows
from tests.test_task_sizes import get_final_plan

NUMBERS_TABLE = Table(
    "numbers", "id BIGINT, kind STRING, year INT", ("kind", "year"), bucket_by=("id",)
)


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    """Three documents across two months, skewed so that the first document has nearly all the lines."""
    source_dir = write_sources(
        tmp_path_factory.mktemp("erp"),
        parties=[customer(category="WEB")],
        item_master=[good("TAP")],
        rate_rules=[rule(1, "COMMISSION", 10)],
        landed_files=[tariff_file(1, "*;*;0;9;4;2025-01-01;")],
        sale_docs=[make_sale(1), make_sale(2), make_sale(3, "2026-04-10")],
        sale_doc_details=[
            *(line(1, line_no, "TAP") for line_no in range(400)),
            line(2, 1, "TAP"),
            line(3, 1, "TAP"),
        ],
    )
    return Books(spark, source_dir)


def numbers(spark, first_id: int, last_id: int):
    return spark.range(first_id, last_id + 1).selectExpr(
        "id", "'A' AS kind", "2025 + id % 2 AS year"
    )


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucket_count_scales_with_table_size():
    sizes_gb = [0, 0.9, 1, 1.1, 100, 100_000]
    expected_counts = [0, 64, 64, 128, 8192, buckets.MAX_BUCKETS]
    assert [
        buckets.choose_bucket_count(int(size * 2**30)) for size in sizes_gb
    ] == expected_counts


def test_required_and_recommended_bucket_counts_for_small_tables(books, monkeypatch):
    for size_mb, required, recommended in [
        (0, 1, 0),
        (27, 2, 0),
        (127, 8, 0),
        (128, 8, 8),
        (270, 32, 32),
    ]:
        monkeypatch.setattr(
            layout.erp, "table_size", lambda *_, size=size_mb << 20: size
        )
        assert (
            layout.required_bucket_count(books),
            layout.recommended_bucket_count(books),
        ) == (required, recommended)


def test_bucketed_table_preserves_snapshots_and_survives_dropped_catalog_entries(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    warehouse.take_notes({BUCKET_COUNT: 4})
    snapshot_df = warehouse.replace(NUMBERS_TABLE, numbers(spark, 1, 6))
    warehouse.replace(NUMBERS_TABLE, numbers(spark, 11, 14), [("A", 2026)])
    assert values(snapshot_df, "id") == [1, 2, 3, 4, 5, 6]

    for entry in spark.catalog.listTables(pattern="marginloom_*"):
        assert entry.name.startswith("marginloom_buckets_")
        spark.sql(f"DROP TABLE {entry.name}")
    reloaded_df = Warehouse(spark, warehouse.root).read(NUMBERS_TABLE)
    assert values(reloaded_df, "id") == [2, 4, 6, 11, 13]
    assert "Exchange" not in get_executed_plan(reloaded_df.groupBy("id").count())
    assert warehouse.replace(NUMBERS_TABLE, reloaded_df.limit(0)).count() == 0


def test_table_with_mixed_bucket_counts_is_read_correctly(spark, warehouse):
    for bucket_count in (0, 2, 3):
        warehouse.take_notes({BUCKET_COUNT: bucket_count})
        warehouse.append(NUMBERS_TABLE, numbers(spark, 1, 20))
    assert (
        values(warehouse.read(NUMBERS_TABLE).groupBy("id").count(), "count") == [3] * 20
    )


def test_large_sources_are_bucketed_and_margins_assembled_without_shuffle(
    books, warehouse, sql_settings, monkeypatch
):
    monkeypatch.setattr(layout.erp, "table_size", lambda *_: buckets.MIN_BUCKETED_BYTES)
    margins.run_margins(books, warehouse).checked()
    warehouse.replace(
        tables.COMMISSION_RULES,
        books.commission_rules.selectExpr("* EXCEPT (rate)", "20 AS rate"),
    )
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    reruns.recompute_components(
        books, warehouse, [pricing.COMMISSION], [Month(2026, 3)]
    )

    stored_df = warehouse.read(tables.LINE_MARGINS)
    assert values(
        stored_df.groupBy("sale_doc_id").sum("mdc3"), "sale_doc_id", "sum(mdc3)"
    ) == [
        (1, 400 * 80 - 4),
        (2, 76),
        (3, 86),
    ]
    margins_df = margins.assemble_margins(
        books.using(sales_lines=warehouse.read(tables.SALES_LINES)), warehouse
    )
    plan = get_executed_plan(margins_df.repartition(8, *tables.LINE_BUCKET_COLS))
    assert "Join" in plan and "Exchange" not in plan
    # The skewed document is spread across all eight buckets, each with one file per month.
    per_file_df = (
        stored_df.filter("sale_doc_id = 1")
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    assert (
        len(row_counts := values(per_file_df, "count")) == 8 and max(row_counts) < 100
    )


def test_rebucketing_preserves_rows_and_partition_staleness(books, warehouse):
    margins.run_margins(books, warehouse).checked()
    warehouse.replace(tables.COMMISSION_RULES, books.commission_rules)
    snapshots = [warehouse.read(table) for table in layout.LINE_FACT_TABLES]
    stale = upkeep.find_stale_partitions(books, warehouse)
    assert {entry.partition[0] for entry in stale} == {pricing.COMMISSION}

    for bucket_count in (4, 0):
        assert layout.rebucket(books, warehouse, bucket_count) == bucket_count
        assert upkeep.find_stale_partitions(books, warehouse) == stale
        for table, snapshot_df in zip(layout.LINE_FACT_TABLES, snapshots):
            assert_same_rows(warehouse.read(table), snapshot_df)
            assert (
                "Exchange"
                in get_executed_plan(
                    warehouse.read(table).groupBy(*tables.LINE_BUCKET_COLS).count()
                )
            ) == (bucket_count == 0)


@pytest.fixture
def sparse(books):
    """The `books` fixture with sparse, partly negative line numbers in the skewed document."""
    line_no_expr = "IF(sale_doc_id = 1, (line_no - 3) * 10000, line_no) AS line_no"
    return books.using(
        sale_doc_details=books.sale_doc_details.selectExpr(
            "* EXCEPT (line_no)", line_no_expr
        )
    )


def test_bucketed_lines_are_not_shuffled_after_header_join(
    sparse, warehouse, sql_settings
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse.take_notes({BUCKET_COUNT: 4})
    lines_df = layout.with_stored_buckets(sparse, warehouse).sales_lines
    assert (
        "Exchange"
        not in get_final_plan(
            lines_df.repartition(4, *tables.LINE_BUCKET_COLS)
        ).partition("Join")[0]
    )
    assert_same_rows(
        margins.store_sales_lines(sparse, warehouse).drop("line_block"),
        sparse.sales_lines,
    )


def test_lines_bucketed_by_different_key_still_join_to_components(
    books, warehouse, sql_settings
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse.take_notes({BUCKET_COUNT: 4})
    schema = re.sub(", line_block INT", "", tables.SALES_LINES.schema)
    by_line_no = replace(
        tables.SALES_LINES,
        schema=schema,
        bucket_by=("sale_doc_id", "line_no"),
        derived=(),
    )
    fees_df = warehouse.replace(by_line_no, books.sales_lines).selectExpr(
        "*", "'FEE' AS component", "line_no AS amount"
    )
    priced_df = pricing.from_long_rows(
        warehouse.read(tables.SALES_LINES), fees_df, ["FEE"]
    )
    assert (
        values(priced_df.selectExpr("amount_fee = line_no AS is_own"), "is_own")
        == [True] * 402
    )


def test_transport_pricing_does_not_shuffle_bucketed_lines(
    sparse, warehouse, sql_settings
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse.take_notes({BUCKET_COUNT: 4})
    priced_df = sparse.using(
        sales_lines=warehouse.replace(tables.SALES_LINES, sparse.sales_lines)
    ).line_transport
    assert (
        "Exchange"
        not in get_final_plan(
            priced_df.repartition(4, *tables.LINE_BUCKET_COLS)
        ).partition("FileScan")[0]
    )
    columns = "sale_doc_id", "line_no", "amount"
    assert_same_rows(priced_df.select(*columns), sparse.line_transport.select(*columns))


def test_bucket_files_use_zstd_compression(spark, warehouse):
    warehouse.take_notes({BUCKET_COUNT: 2})
    files = values(
        warehouse.replace(NUMBERS_TABLE, numbers(spark, 1, 6)).selectExpr(
            "input_file_name() AS file"
        ),
        "file",
    )
    assert len(files) == 6 and all(file.endswith(".zstd.parquet") for file in files)
