"""Tests for largest remainder allocation and its use in transport pricing."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest

from marginloom import COMPONENTS, Month
from marginloom.margins import pricing
from marginloom.margins.registry import LARGEST_REMAINDER, STANDARD, override_components
from marginloom.operators.allocation import (
    MAX_ROWS_PER_TASK,
    allocate_by_largest_remainder,
)
from marginloom.plans import margins, reruns
from tests.erp_rows import good, line, make_sale, tariff_file, values


def reference_shares(rows: list[tuple]) -> dict[tuple, int | None]:
    """Compute the expected cents per (pool, position) from rows of (pool, position, budget in cents, weight)."""
    pools = defaultdict(list)
    shares = {(pool, position): None for pool, position, _, _ in rows}
    for pool, position, budget, weight in rows:
        if None not in (budget, weight):
            pools[pool, budget].append((position, weight))
    for (pool, budget), members in pools.items():
        if total_weight := sum(weight for _, weight in members):
            quotas = {
                position: Fraction(abs(budget) * weight, total_weight)
                for position, weight in members
            }
            residual = abs(budget) - sum(map(math.floor, quotas.values()))
            for rank, position in enumerate(
                sorted(quotas, key=lambda position: (-(quotas[position] % 1), position))
            ):
                shares[pool, position] = (
                    math.floor(quotas[position]) + (rank < residual)
                ) * (-1 if budget < 0 else 1)
    return shares


def run_allocation(
    spark, rows: list[tuple], max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> dict[tuple, int | None]:
    types = [pa.int32(), pa.int32(), pa.int64(), pa.decimal128(23, 0)]
    columns = [
        pa.array([row[index] for row in rows], data_type)
        for index, data_type in enumerate(types)
    ]
    df = spark.createDataFrame(
        pa.table(columns, ["pool", "position", "cents", "weight"])
    )
    result = allocate_by_largest_remainder(
        df, ["pool"], "cents * 0.01", "weight", ["position"], max_rows_per_task
    )
    assert result.columns == [*df.columns, "share"]
    return {
        (row.pool, row.position): None if row.share is None else int(row.share * 100)
        for row in result.collect()
    }


@pytest.mark.parametrize("max_rows_per_task", [MAX_ROWS_PER_TASK, 5])
def test_shares_match_exact_reference_for_each_ranking_strategy(
    spark, max_rows_per_task
):
    rng, rows = random.Random(7), []
    for pool in [None, *range(150)]:
        budget = rng.choice(
            [
                0,
                1,
                100,
                -100,
                None,
                10**14 - 1,
                *(rng.randint(-9999, 99999) for _ in range(6)),
            ]
        )
        weights = rng.choice(
            [
                [1],
                [1, 2],
                [-1, -3],
                [-1, 1, None],
                range(-50, 300),
                [10**22 + 1, 3 * 10**22, 7],
            ]
        )
        rows += [
            (pool, position, budget, rng.choice(weights))
            for position in range(rng.choice([1, 2, 3, 7, 40]))
        ]
    assert run_allocation(spark, rows, max_rows_per_task) == reference_shares(rows)


def test_residual_cents_go_to_largest_remainders_symmetrically_for_credits_and_charges(
    spark,
):
    cases = {
        1: (100, [1, 1, 1]),
        2: (-100, [1, 1, 1]),
        3: (10, [1, 5, 1]),
        4: (100, [5, -2]),
        5: (100, [1, -1]),
    }
    rows = [
        (pool, n, cents, weight)
        for pool, (cents, weights) in cases.items()
        for n, weight in enumerate(weights)
    ]
    shares = run_allocation(spark, rows)
    assert [
        [shares[pool, n] for n in range(len(weights))]
        for pool, (_, weights) in cases.items()
    ] == [
        [34, 33, 33],
        [-34, -33, -33],
        [2, 7, 1],
        [167, -67],
        [None, None],
    ]


def test_empty_input_returns_no_shares(spark):
    assert run_allocation(spark, []) == {}


def test_skewed_pool_with_tied_remainders_is_ranked_in_ranges(spark):
    df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id", "IF(id % 3 = 0, -1, id div 3) AS pool"
    )
    allocated_df = allocate_by_largest_remainder(
        df, ["pool"], "12.34", "1", ["id"], max_rows_per_task=100
    )
    hot_df = allocated_df.filter("pool = -1")
    assert tuple(
        hot_df.selectExpr("sum(share)", "max(id) FILTER (WHERE share > 0)").first()
    ) == (Decimal("12.34"), 3699)
    assert any("ranked-ranges" in file for file in allocated_df.inputFiles())


@pytest.fixture
def books(make_books):
    """Three 3-line sales with ten euros of transport each: equal revenue, no revenue, and no revenue or weight."""
    return make_books(
        item_master=[
            good("TAP", gross_weight=1),
            good("SINK", gross_weight=5),
            good("MANUAL"),
        ],
        landed_files=[tariff_file(1, "*;*;0;99;10;2025-01-01;")],
        sale_docs=[make_sale(1, "2026-02-10"), make_sale(2), make_sale(3)],
        sale_doc_details=[
            *(line(1, line_no, "TAP") for line_no in (1, 2, 3)),
            *(
                line(2, line_no, item, amount=0)
                for line_no, item in enumerate(["TAP", "SINK", "TAP"], 1)
            ),
            *(line(3, line_no, "MANUAL", amount=0) for line_no in (1, 2, 3)),
        ],
    )


def test_lines_sum_to_document_cost_when_allocated_by_revenue_by_weight_or_equally(
    books,
):
    exact_books = books.using(
        registry=override_components(
            COMPONENTS, methods={pricing.TRANSPORT: LARGEST_REMAINDER}
        )
    )
    amounts = [
        amount
        for _, _, amount in values(
            exact_books.line_transport, "sale_doc_id", "line_no", "amount"
        )
    ]
    assert amounts == [3.34, 3.33, 3.33, 1.43, 7.14, 1.43, 3.34, 3.33, 3.33]


def test_choose_method_persists_for_later_runs_and_can_skip_closed_months(
    books, warehouse
):
    def get_monthly_transport(control_df):
        return values(
            control_df.selectExpr("month", "mdc2 - mdc3 AS transport"),
            "month",
            "transport",
        )

    assert get_monthly_transport(margins.run_margins(books, warehouse).checked()) == [
        (2, 9.99),
        (3, 19.99),
    ]
    rerun_df = reruns.choose_method(
        books,
        warehouse,
        pricing.TRANSPORT,
        LARGEST_REMAINDER,
        first_month=Month(2026, 3),
    )
    assert get_monthly_transport(rerun_df) == [(2, 9.99), (3, 20)]
    assert get_monthly_transport(
        margins.run_month(books, warehouse, 2026, 2).checked()
    ) == [(2, 10), (3, 20)]

    for code, method in (
        (pricing.TRANSPORT, "by_volume"),
        (pricing.COGS, LARGEST_REMAINDER),
        ("NOTHING", STANDARD),
    ):
        with pytest.raises(ValueError, match=code):
            reruns.choose_method(books, warehouse, code, method)
