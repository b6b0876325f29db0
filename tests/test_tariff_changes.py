"""Tests that comparing two tariffs aggregates only the tariff-dependent documents."""

from __future__ import annotations

from marginloom.margins import changes, pricing
from marginloom.operators.frames import union_by_name
from marginloom.storage import tables
from marginloom.storage.warehouse import BUCKET_COUNT
from tests.erp_rows import values
from tests.test_task_sizes import get_final_plan


def test_billed_and_quoted_documents_are_filtered_out_without_shuffle(spark, warehouse):
    warehouse.take_notes({BUCKET_COUNT: 4})
    base_df = spark.range(80).selectExpr(
        "id % 4 AS sale_doc_id",
        "int(id div 4) AS line_no",
        "2026 AS year",
        "3 AS month",
    )
    priced_df = base_df.filter("sale_doc_id > 0").selectExpr(
        "*", "sale_doc_id AS tier", f"'{pricing.TRANSPORT}' AS component"
    )
    lines_df, transport_df = (
        warehouse.replace(
            table, union_by_name(warehouse.read(table), df).drop("line_block")
        )
        for table, df in (
            (tables.LINE_MARGINS, base_df),
            (tables.COMPONENT_LINES, priced_df),
        )
    )
    tariff_dependent_df = changes.filter_tariff_dependent_lines(lines_df, transport_df)
    assert values(tariff_dependent_df, "sale_doc_id") == [0] * 20 + [1] * 20
    assert "Exchange" not in get_final_plan(tariff_dependent_df)
