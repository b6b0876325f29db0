"""Tests for exact arithmetic, SQL literals, periods and text parsing."""

from __future__ import annotations

import csv
import datetime
import io
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from marginloom import Month
from marginloom.functions import parsing
from marginloom.functions.amounts import exceeds_tolerance, percent_of, rounded_ratio
from marginloom.functions.periods import date_in_months
from marginloom.functions.sql import array, literal_table, literal


def evaluate(spark, expression: str, inputs) -> list:
    """Evaluate a SQL expression for each input, exposed as column ``x``."""
    result_df = spark.sql(
        f"SELECT explode({array(map(literal, inputs))}) AS x"
    ).selectExpr(expression)
    return [value for (value,) in result_df.collect()]


def test_rounded_ratio_matches_exact_quotient_rounded_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (rng.randint(-(10**9), 10**9), rng.choice([-1, 1]) * rng.randint(1, 10**5))
        for _ in range(200)
    ]
    # Exact halves, plus a quotient just below a half that double rounding would round up.
    pairs += [(1, 200), (-1, 200), (1, -200), (10**13 - 1, 2 * 10**15)]
    pairs_df = literal_table(spark, ["n", "d"], pairs)
    for n, d, ratio in pairs_df.selectExpr(
        "*", rounded_ratio("CAST(n AS DECIMAL(38, 4))", "CAST(d AS DECIMAL(18, 2))")
    ).collect():
        cents = math.floor(abs(Fraction(n, d)) * 100 + Fraction(1, 2))
        assert ratio * 100 == (cents if n * d > 0 else -cents)


def test_percentages_round_halves_away_from_zero(spark):
    amounts = [Decimal("0.50"), Decimal("-0.50"), Decimal("0.49")]
    assert evaluate(spark, percent_of("x", "1"), amounts) == [
        Decimal("0.01"),
        Decimal("-0.01"),
        0,
    ]


def test_value_at_threshold_does_not_exceed_tolerance(spark):
    assert evaluate(
        spark,
        exceeds_tolerance("double(x)", "1D", 0.05),
        ["1.05", "1.0501", "0.9499", None],
    ) == [
        False,
        True,
        True,
        False,
    ]
    assert (
        evaluate(spark, exceeds_tolerance("5D", "x", 0.05), [0, -1, None])
        == [False] * 3
    )


def test_literals_escape_quotes_backslashes_and_variable_syntax(spark):
    strings = [
        "it's",
        "a\\b",
        "'; DROP TABLE x; --",
        "50%",
        "tab\there",
        "${system:java.version}",
        "{x}",
    ]
    assert evaluate(spark, "x", strings) == strings


@pytest.mark.parametrize(
    ("parser", "cases"),
    [
        (
            parsing.italian_number,
            {
                "€ 2.340,00": 2340,
                "€\N{NO-BREAK SPACE}-3,5": -3.5,
                "1.5": 15,
                "n/d": None,
                "1,2,3": None,
                "": None,
            },
        ),
        (
            parsing.number_with_either_mark,
            {
                "1.234,5": 1234.5,
                "1.5": 1.5,
                "1,5": 1.5,
                "1,234.5": None,
                "9" * 30: None,
            },
        ),
    ],
)
def test_number_parsers(spark, parser, cases):
    assert evaluate(spark, f"double({parser('x', 'DECIMAL(18, 2)')})", cases) == list(
        cases.values()
    )


def test_parse_integer(spark):
    cases = {
        "2026": 2026,
        " 03 ": 3,
        "3.0": 3,
        "3.5": None,
        "marzo": None,
        "99999999999": None,
    }
    assert evaluate(spark, parsing.parse_integer("x"), cases) == list(cases.values())


def test_parse_date_accepts_only_valid_dates_in_allowed_formats(spark):
    day = datetime.date(2026, 6, 4)
    cases = {
        "4/6/2026": day,
        "04/06/2026": day,
        "2026-06-04": day,
        "20260604": None,
        "31/02/2026": None,
        "soon": None,
    }
    assert evaluate(
        spark, parsing.parse_date("x", parsing.DAY_FIRST_DATE, parsing.ISO_DATE), cases
    ) == list(cases.values())


@pytest.mark.parametrize("separator", parsing.SEPARATORS)
def test_split_csv_line_round_trips_csv_writer_output(spark, separator):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('aè ;,\t"$\\', k=rng.randint(0, 5))) for _ in range(4)]
        for _ in range(200)
    ]
    records.append(['"' * 3000 + "x" * 20000, "", "", ""])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(records)
    assert (
        evaluate(
            spark,
            parsing.split_csv_line("x", literal(separator)),
            buffer.getvalue().splitlines(),
        )
        == records
    )


def test_consecutive_months_merge_into_one_date_range():
    condition = date_in_months("d", [Month(2026, 1), Month(2025, 12), Month(2026, 5)])
    assert condition == (
        "((d >= DATE '2025-12-01' AND d < DATE '2026-02-01') OR (d >= DATE '2026-05-01' AND d < DATE '2026-06-01'))"
    )


def test_month_before_january_is_december_of_previous_year():
    assert Month.before(datetime.date(2027, 1, 31)) == Month(2026, 12)
