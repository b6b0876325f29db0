"""Tests for refreshing components that are stale in different months."""

from __future__ import annotations

from marginloom import COMPONENTS, Month, codes
from marginloom.plans import costs, margins, upkeep
from marginloom.storage import tables
from tests.erp_rows import (
    append_source_rows,
    make_stock_entry,
    good,
    line,
    rule,
    make_sale,
    values,
)


def test_margins_are_recomputed_once_per_month_when_costs_and_commissions_change(
    make_books, warehouse
):
    books = make_books(
        item_master=[good("TAP")],
        stock_entries=[
            make_stock_entry(1, "2026-02-01", codes.PURCHASE, ("TAP", 10, 50))
        ],
        sale_docs=[make_sale(1, "2026-01-10"), make_sale(2)],
        sale_doc_details=[line(1, 1, "TAP"), line(2, 1, "TAP")],
    ).using(registry=COMPONENTS[:2])
    margins.run_margins(books, warehouse).checked()
    doubled_costs_df = books.source_costs.selectExpr(
        "* EXCEPT (cost)", "2 * cost AS cost"
    )
    costs.store_certified_costs(
        books.using(source_costs=doubled_costs_df, months=[Month(2026, 3)]), warehouse
    )
    append_source_rows(books.data_dir, "rate_rules", [rule(1, "COMMISSION", 20)])

    assert len(upkeep.refresh_stale_partitions(books, warehouse)) == 3
    control_df = warehouse.read(tables.MARGIN_CONTROL)
    assert values(control_df, "month", "mdc1", "mdc2", "cost_warning") == [
        (1, 100, 80, True),
        (3, 90, 70, False),
    ]
    replaced_partitions = [
        path.rpartition("/")[2]
        for path in warehouse.superseded_folders(tables.LINE_MARGINS)
    ]
    assert sorted(replaced_partitions) == ["month=1", "month=3"]
