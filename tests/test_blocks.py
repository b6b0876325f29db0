"""Test in-bucket aggregation and pricing of short documents, and unchanged results for long ones spanning buckets."""

from __future__ import annotations

import re

import pytest

from marginloom import COMPONENTS, Books, codes
from marginloom.margins import pricing
from marginloom.margins.registry import LARGEST_REMAINDER, STANDARD, override_components
from marginloom.storage import tables
from marginloom.storage.warehouse import BUCKET_COUNT
from tests.erp_rows import (
    make_carrier_bill,
    customer,
    good,
    line,
    order,
    make_sale,
    tariff_file,
    values,
    write_sources,
)
from tests.sql_check import assert_same_rows
from tests.test_task_sizes import get_final_plan

LINE_NUMBERS = {
    1: [1, 2, 3],
    2: range(30),
    3: [-9, 10**6],
    4: [8, 9],
    5: [1, 1, 2, None],
    6: [7, 8],
    7: [1],
    8: [1, 9],
}


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    """Build documents with freight to allocate: 2 has a carrier bill, 6 a duplicate header, and 7 and 8 no tariff."""
    headers = [
        make_sale(
            doc_id, "2026-03-10" if doc_id < 7 else "2025-03-10", shipping_charge=1
        )
        for doc_id in LINE_NUMBERS
    ]
    data_dir = write_sources(
        tmp_path_factory.mktemp("erp"),
        parties=[customer(category="WEB")],
        item_master=[good("TAP", gross_weight=1)],
        landed_files=[
            tariff_file(1, "*;*;0;2;4;2026-01-01;", "*;*;2;99;10;2026-01-01;"),
            make_carrier_bill(2, "2026;3;Fast;IT;SPEDIZIONE;2;40"),
        ],
        sale_orders=[order(20, "2")],
        sale_docs=[*headers, headers[5]],
        sale_doc_details=[
            *(
                line(doc_id, line_no, "TAP")
                for doc_id, line_nos in LINE_NUMBERS.items()
                for line_no in line_nos
            ),
            line(1, 4, codes.FREIGHT_ITEM, amount=9),
            line(2, 40, codes.FREIGHT_ITEM, amount=9),
        ],
    )
    return Books(spark, data_dir)


def test_bucketed_freight_allocation_matches_unbucketed(books):
    bucketed_df = books.using(buckets=4).sales_lines
    assert_same_rows(bucketed_df.drop("line_block"), books.sales_lines)
    assert not re.search(r"Aggregate\(keys?=\[sale_doc_id", get_final_plan(bucketed_df))


@pytest.mark.parametrize("method", [STANDARD, LARGEST_REMAINDER])
def test_transport_pricing_shuffles_only_long_documents(books, warehouse, method):
    books = books.using(
        registry=override_components(COMPONENTS, methods={pricing.TRANSPORT: method})
    )
    warehouse.take_notes({BUCKET_COUNT: 4})
    bucketed_books = books.using(
        sales_lines=warehouse.replace(tables.SALES_LINES, books.sales_lines), buckets=4
    )
    columns = "sale_doc_id", "line_no", "tier", "amount", "origin"
    assert values(bucketed_books.line_transport, *columns) == values(
        books.line_transport, *columns
    )
    assert set(values(bucketed_books.long_documents, "sale_doc_id")) == {2, 3, 4, 6, 8}
    assert "Exchange hashpartitioning" not in get_final_plan(
        bucketed_books.tariffed_blocks
    )
