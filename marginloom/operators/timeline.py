"""Monthly time series operators: forward fill and aggregation at month-end closes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom.functions.amounts import total
from marginloom.functions.periods import (
    PERIOD,
    Month,
    build_calendar,
    explode_range,
    split_period,
)
from marginloom.functions.sql import aliased_columns, aliased_exprs, is_in
from marginloom.operators.frames import union_by_name


def forward_fill(
    df: DataFrame, keys: Sequence[str], months: Sequence[Month]
) -> DataFrame:
    """Return the latest row for each key as of each of the given months.

    ``df`` must have at most one row per key, ``year`` and ``month``, so a window holds at most one row per month.
    In the result, ``year`` and ``month`` are the requested month and ``months_back`` is the row's age in months.
    """
    periods = [month.period for month in months]
    columns = [column for column in df.columns if column not in Month._fields]
    next_period = (
        f"lead({PERIOD}) OVER (PARTITION BY {', '.join(keys)} ORDER BY year, month)"
    )
    fill_periods = explode_range(
        f"greatest(_since, {min(periods)})", f"least(_until, {max(periods)})"
    )
    return (
        df.selectExpr(
            *columns, *aliased_exprs(_since=PERIOD, _until=f"{next_period} - 1")
        )
        .selectExpr("*", *aliased_exprs(_period=fill_periods))
        .filter(is_in("_period", periods))
        .selectExpr(
            *columns, *split_period("_period"), "_period - _since AS months_back"
        )
    )


def aggregate_at_closes(
    facts: Sequence[DataFrame],
    amounts: Sequence[str],
    closes: Sequence[Month],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum each amount over the facts in effect at each month-end close, optionally grouped by the ``by`` columns.

    A fact is included in the closes of its ``year`` from its ``month`` through its ``until`` month. Without
    ``until`` it is included for the rest of the year, which gives year-to-date totals. The fact DataFrames may
    have different amount columns. Facts are pre-aggregated before being exploded to one row per close. Every close
    has at least a row of zeros, whose ``by`` columns are null.
    """
    calendar_df = build_calendar(facts[0].sparkSession, closes).selectExpr(
        "*", "month AS until"
    )
    sums = aliased_columns(**{amount: total(amount) for amount in amounts})
    effective_months = explode_range("month", "coalesce(until, 12)")
    return (
        union_by_name(calendar_df, *facts)
        .filter(
            f"{is_in('year', sorted({close.year for close in closes}))} AND month BETWEEN 1 AND 12"
        )
        .groupBy("year", "month", "until", *by)
        .agg(*sums)
        .selectExpr("year", *aliased_exprs(month=effective_months), *by, *amounts)
        .filter(is_in(PERIOD, [close.period for close in closes]))
        .groupBy("year", "month", *by)
        .agg(*sums)
    )
