"""Accounting calendar settings for the jobs."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from marginloom.functions.periods import Month, Span, months_in_years, month_spans

SETTING_PREFIX = "spark.marginloom."


@dataclass(frozen=True)
class Settings:
    """The fiscal years to cost and the reference dates for valuations.

    Attributes:
        first_year: The first fiscal year whose stock is costed.
        current_year: The last fiscal year costed, unless a later month is requested. Opening checks apply to it.
        valuation_month: The last month of the current year included in the stock valuation.
        override_year: The default year for opening overrides that specify none, such as those in the item master. It
            does not advance with ``current_year``, because that would restate a closed year.
    """

    first_year: int = 2025
    current_year: int = 2026
    valuation_month: int = 4
    override_year: int = 2026

    def __post_init__(self) -> None:
        if self.first_year > self.current_year:
            raise ValueError(
                f"first_year {self.first_year} is after current_year {self.current_year}"
            )
        if not 1 <= self.valuation_month <= 12:
            raise ValueError(
                f"valuation_month must be 1 to 12, not {self.valuation_month}"
            )

    @classmethod
    def of_session(cls, spark: SparkSession) -> Settings:
        """The defaults, changed by session settings such as ``spark.marginloom.current_year``."""
        configured = {
            field.name: spark.conf.get(f"{SETTING_PREFIX}{field.name}", None)
            for field in fields(cls)
        }
        return cls(
            **{
                name: int(value)
                for name, value in configured.items()
                if value is not None
            }
        )

    @property
    def years(self) -> range:
        return range(self.first_year, self.current_year + 1)

    @property
    def months(self) -> list[Month]:
        return months_in_years(self.years)

    @property
    def years_to_date(self) -> list[Span]:
        return month_spans(self.years, first_months=[1])

    @property
    def valuation_cutoff(self) -> Month:
        return Month(self.current_year, self.valuation_month)
