"""Exact arithmetic on money and quantities. All rounding is half away from zero."""

from __future__ import annotations

from decimal import Decimal

# Differences between doubles below this value are floating-point error caused by summation order.
FLOAT_EPSILON = 1e-7
# Prevents floating-point error from pushing a ratio that equals a threshold over it.
THRESHOLD_TOLERANCE = 1e-9


def round_money(expression: str) -> str:
    """Round to cents."""
    return f"CAST({expression} AS DECIMAL(18, 2))"


def quantity(expression: str) -> str:
    """Round to four decimal places, the scale of quantities and unit costs."""
    return f"CAST({expression} AS DECIMAL(18, 4))"


def exact_value(expression: str) -> str:
    """Cast to a decimal type that holds an amount times an exchange rate without rounding."""
    return f"CAST({expression} AS DECIMAL(28, 8))"


def coalesce_zero(expression: str) -> str:
    """Replace null with zero."""
    return f"coalesce({expression}, 0)"


def total(expression: str, where: str | None = None) -> str:
    """Sum an expression with an optional row filter, returning zero instead of null."""
    return coalesce_zero(
        f"sum({expression})" + (f" FILTER (WHERE {where})" if where else "")
    )


def sum_money_columns(*columns: str) -> dict[str, str]:
    """Map each money column name to its sum, rounded to cents."""
    return {column: round_money(total(column)) for column in columns}


def percent_of(amount: str, rate: str) -> str:
    """Compute ``rate`` percent of an amount, rounded once to cents."""
    return round_money(f"({amount}) * CAST(({rate}) * 0.01 AS DECIMAL(19, 12))")


def rounded_ratio(numerator: str, denominator: str, scale: int = 2) -> str:
    """Divide two decimals, rounding the exact quotient once to ``scale`` decimal places.

    Plain decimal division followed by a cast rounds twice, which can shift the result by a cent. Integer
    division truncates the quotient at ``scale + 1`` places, and that extra digit alone determines the rounding.
    The denominator may have at most ``35 - scale`` digits.
    """
    step = f"{Decimal(1).scaleb(-scale - 1):f}"
    return f"CAST((({numerator}) div (({denominator}) * {step})) * {step} AS DECIMAL(18, {scale}))"


def percent_change(current: str, previous: str) -> str:
    """Compute the percentage change from ``previous`` to ``current``, as a double."""
    return f"100 * double({current} - {previous}) / double({previous})"


def snap_to_zero(expression: str) -> str:
    """Replace a double with zero if its absolute value is below ``FLOAT_EPSILON``."""
    return f"IF(abs({expression}) < {FLOAT_EPSILON}, 0D, {expression})"


def exceeds_tolerance(value: str, benchmark: str, relative_tolerance: float) -> str:
    """Check whether a value deviates from a positive benchmark by more than a relative tolerance; never null."""
    max_deviation = f"({relative_tolerance}D + {THRESHOLD_TOLERANCE}) * {benchmark}"
    return f"coalesce({benchmark} > 0 AND abs({value} - {benchmark}) > {max_deviation}, false)"
