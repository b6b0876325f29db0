"""Tests for detecting which months of a margin run have certified costs."""

from __future__ import annotations

from marginloom.margins import pricing
from marginloom.plans import margins
from tests.erp_rows import good, line, make_sale, values


def test_falls_back_to_certified_costs_for_months_without_costed_lines(
    spark, make_books, warehouse
):
    costs_df = spark.sql(
        """SELECT *, 2026 AS year, 'MAGAZZINO' AS cost_type, 5.0 AS cost
        FROM VALUES ('TAP', 3), ('PIPE', 3), ('PIPE', 4) AS costs(item, month)"""
    )
    books = make_books(
        item_master=[good("TAP")],
        sale_docs=[make_sale(month, f"2026-0{month}-10") for month in (3, 4, 5)],
        sale_doc_details=[line(month, 1, "TAP") for month in (3, 4, 5)],
    ).using(certified_costs=costs_df)
    margins.store_components(books, warehouse, [pricing.COGS])
    assert values(margins.get_costed_months(books, warehouse), "month") == [3, 4]
