"""Tests that explode, sort and serialization steps keep task, shuffle and file sizes small."""

from __future__ import annotations

import gzip
import json
import re

from marginloom.functions.periods import Span
from marginloom.operators import allocation, ranking
from marginloom.reconciliation import facts
from marginloom.reporting import queries, statement
from marginloom.transport import costs
from tests.erp_rows import customer, good, line, make_sale, values
from tests.test_plans import get_executed_plan


def get_final_plan(df) -> str:
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def test_subject_totals_expand_periods_after_single_shuffle_sized_by_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(facts, "_TOTALS_PER_TASK", 3)
    row_count = spark.sparkContext.defaultParallelism + 2
    cogs_df = spark.range(row_count).selectExpr(
        "2026 AS year", "2 AS month", "IF(id = 0, NULL, 'TAP') AS item", "1 AS cogs"
    )
    totals_df = facts.build_product_cogs_facts(cogs_df).subject_totals(
        [Span(2026, 1, last_month) for last_month in (1, 2, 3)]
    )
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+, (\w+)", get_final_plan(totals_df)
    ) == [("subject", str(row_count))]
    assert values(totals_df, "last_month", "subject", "cogs") == [
        (2, None, 1),
        (2, "ITEM:TAP", row_count - 1),
        (3, None, 1),
        (3, "ITEM:TAP", row_count - 1),
    ]


def test_top_n_sorts_only_candidates_and_preserves_ties_and_null_groups(
    spark, monkeypatch
):
    sorted_row_counts = []
    original_top_per_group = ranking.top_per_group

    def spy_top_per_group(df, *args):
        sorted_row_counts.append(df.count())
        return original_top_per_group(df, *args)

    monkeypatch.setattr(ranking, "top_per_group", spy_top_per_group)
    input_df = spark.range(1000).selectExpr(
        "explode(array(1, NULL)) AS year",
        "string(id) AS item",
        "IF(id = 0, -90, IF(id < 4, 50, 1)) AS value",
    )
    top_n_df = ranking.top_n_with_residual(input_df, ["year"], "item", 2)
    assert sorted_row_counts == [8]
    assert values(top_n_df, "year", "item", "value") == [
        (year, item, value)
        for year in (None, 1)
        for item, value in (("", 1096), ("0", -90), ("1", 50))
    ]


def test_small_pool_allocation_and_rounding_check_scale_partitions_with_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(allocation, "_SORTED_PER_TASK", 3)
    monkeypatch.setattr(costs, "_COMPARED_PER_TASK", 3)
    doc_count = spark.sparkContext.defaultParallelism + 2
    lines_df = spark.range(3 * doc_count).selectExpr(
        "id div 3 AS sale_doc_id",
        "id % 3 AS line_no",
        "2026 AS year",
        "3 AS month",
        "1 AS tier",
    )
    allocated_df = allocation.allocate_by_largest_remainder(
        lines_df, ["sale_doc_id"], "1.00", "1", ["line_no"]
    )
    assert re.search(
        rf"hashpartitioning\(_pool#\d+, {doc_count}\)", get_final_plan(allocated_df)
    )

    rounded_df = lines_df.selectExpr("*", "0.33 AS amount")
    exact_df = allocated_df.withColumnRenamed("share", "amount")
    diff_df = costs.compute_rounding_differences(rounded_df, exact_df, 3 * doc_count)
    assert re.search(
        rf"hashpartitioning\(sale_doc_id#\w+, line_no#\w+, {doc_count}\)",
        get_final_plan(diff_df),
    )
    assert values(diff_df, "documents", "lines_off", "cost", "net_gap") == [
        (doc_count, doc_count, doc_count, -doc_count / 100)
    ]


def test_document_cards_are_written_as_compressed_json(spark, make_books, tmp_path):
    books = make_books(
        item_master=[good("TAP")],
        sale_docs=[make_sale(1)],
        sale_doc_details=[line(1, 1, "TAP")],
    )
    cards_df = queries.document_cards(spark, books.data_dir, str(tmp_path / "cards"))
    json_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "cards").glob("*.json.gz")
    )
    assert [
        json.loads(record)["doc_lines"][0]["item"] for record in json_bytes.splitlines()
    ] == ["TAP"]
    assert values(cards_df, "sale_doc_id") == [1]


def test_documents_are_aggregated_before_customer_join(spark, make_books):
    books = make_books(
        parties=[customer(party_name="Rossi")], item_master=[good("TAP", item_type="T")]
    )
    margins_df = spark.range(200).selectExpr(
        *(
            "id div 2 AS sale_doc_id",
            "2026 AS year",
            "3 AS month",
            "1 AS doc_type",
            "'C1' AS customer",
        ),
        *(
            "'WEB' AS channel",
            "'TAP' AS item",
            "4 AS revenue",
            "3 AS mdc1",
            "2 AS mdc2",
            "1 AS mdc3",
        ),
    )
    inputs = margins_df, books.customers, books.item_master, ["customer", "item_type"]
    assert statement._compute_partial_aggregates(*inputs).count() == 2
    assert values(
        statement.income_statement(*inputs), "member", "revenue", "margin", "documents"
    ) == [
        ("Rossi", 800, 200, 100),
        ("T", 800, 200, 100),
    ]
