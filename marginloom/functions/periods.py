"""Calendar month utilities.

A *period* is a consecutive month index (``year * 12 + month - 1``), so month differences and ranges can be
computed with integer arithmetic.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marginloom.functions.sql import literal_table, literal, aliased_exprs

PERIOD = "(year * 12 + month - 1)"


class Month(NamedTuple):
    """A calendar month."""

    year: int
    month: int

    @classmethod
    def of_period(cls, period: int) -> Month:
        return cls(period // 12, period % 12 + 1)

    @classmethod
    def before(cls, day: datetime.date) -> Month:
        """Return the last complete month before the given day."""
        return cls.of_period(cls(day.year, day.month).period - 1)

    @property
    def period(self) -> int:
        return self.year * 12 + self.month - 1

    @property
    def first_day(self) -> datetime.date:
        return datetime.date(self.year, self.month, 1)


class Span(NamedTuple):
    """An inclusive range of months within one year."""

    year: int
    first_month: int
    last_month: int

    @property
    def months(self) -> list[Month]:
        if not 1 <= self.first_month <= self.last_month <= 12:
            raise ValueError(
                f"months {self.first_month} to {self.last_month} are no part of a year"
            )
        return months_in_years([self.year])[self.first_month - 1 : self.last_month]


def month_spans(
    years: Iterable[int], first_months: Iterable[int] = range(1, 13)
) -> list[Span]:
    """Return every month range in the given years that starts in one of ``first_months``."""
    return [
        Span(year, first, last)
        for year in years
        for first in first_months
        for last in range(first, 13)
    ]


def months_in_years(years: Iterable[int]) -> list[Month]:
    """Return all months of the given years, in order."""
    return [Month(year, month) for year in years for month in range(1, 13)]


def collect_distinct_months(df: DataFrame) -> list[Month]:
    """Collect the sorted distinct months of a DataFrame with ``year`` and ``month`` columns."""
    return sorted(
        Month(*row) for row in df.selectExpr("year", "month").distinct().collect()
    )


def build_calendar(spark: SparkSession, months: Iterable[Month]) -> DataFrame:
    """Build a DataFrame with one ``year`` and ``month`` row for each given month."""
    return literal_table(spark, Month._fields, months)


def year_and_month(date_expr: str) -> list[str]:
    """Return expressions that extract ``year`` and ``month`` columns from a date."""
    return aliased_exprs(year=f"year({date_expr})", month=f"month({date_expr})")


def date_to_period(date_expr: str) -> str:
    """Return an expression that converts a date to its period."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def split_period(period_expr: str) -> list[str]:
    """Return expressions that split a period into ``year`` and ``month`` columns."""
    return aliased_exprs(
        year=f"int({period_expr} div 12)", month=f"int({period_expr} % 12 + 1)"
    )


def period_start_date(period_expr: str) -> str:
    """Return an expression for the first day of a period."""
    return f"make_date(int({period_expr} div 12), int({period_expr} % 12 + 1), 1)"


def explode_range(first: str, last: str) -> str:
    """Return a generator expression with one row per integer from ``first`` to ``last``, or none for an empty range."""
    return f"explode(IF({first} <= {last}, sequence({first}, {last}), NULL))"


def zero_pad_month(month_expr: str) -> str:
    """Return an expression that zero-pads a month number so the string sorts in calendar order."""
    return f"lpad(string({month_expr}), 2, '0')"


def date_in_months(date_expr: str, months: Iterable[Month]) -> str:
    """Return a predicate for dates in the given months, using half-open ranges to allow Parquet predicate pushdown."""
    periods = sorted({month.period for month in months})
    ranges = []
    for _, group in groupby(enumerate(periods), key=lambda pair: pair[1] - pair[0]):
        consecutive = [period for _, period in group]
        start = Month.of_period(consecutive[0]).first_day
        end = Month.of_period(consecutive[-1] + 1).first_day
        ranges.append(
            f"({date_expr} >= {literal(start)} AND {date_expr} < {literal(end)})"
        )
    return f"({' OR '.join(ranges) or 'false'})"
