"""Parse the ERP's printed reports: stock valuation and branch account balances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions import parsing
from marginloom.functions.amounts import round_money, coalesce_zero, quantity
from marginloom.functions.sql import aliased_exprs
from marginloom.functions.text import trim_to_null
from marginloom.sources.landed import ALL_LINES, compute_once, filter_files_by_kind


def stock_report(landed_files: DataFrame) -> DataFrame:
    """One row per item line of the stock valuation, repeats kept. An unreadable number counts as zero."""

    def text_field(index: int) -> str:
        return f"trim(get(fields, {index}))"

    def numeric_field(index: int) -> str:
        return quantity(
            coalesce_zero(
                parsing.number_with_either_mark(text_field(index), "DECIMAL(18, 4)")
            )
        )

    return _split_records(landed_files, "stock_report", min_fields=9).selectExpr(
        "file_id",
        "line_no",
        *aliased_exprs(
            item=text_field(0),
            description=text_field(1),
            qty=numeric_field(2),
            valuation=text_field(3),
            price=numeric_field(4),
            report_value=numeric_field(6),
            category=text_field(8),
        ),
    )


def parse_account_balances(landed_files: DataFrame) -> DataFrame:
    """Parse the valid balance records, computing ``balance`` as debit minus credit. Blank amounts default to zero."""

    def amount_field(index: int) -> str:
        return parsing.parse_plain_number(
            f"coalesce({trim_to_null(f'get(fields, {index})')}, '0')", "DECIMAL(18, 2)"
        )

    return (
        _split_records(landed_files, "balances", min_fields=6)
        .selectExpr(
            *aliased_exprs(
                account="trim(get(fields, 0))",
                year=parsing.parse_integer("get(fields, 1)"),
                balance_type=parsing.parse_integer("get(fields, 2)"),
                month=parsing.parse_integer("get(fields, 3)"),
                balance=round_money(f"{amount_field(4)} - {amount_field(5)}"),
            )
        )
        .filter("year IS NOT NULL AND balance_type IS NOT NULL AND balance IS NOT NULL")
    )


def _split_records(landed_files: DataFrame, kind: str, min_fields: int) -> DataFrame:
    """Split each line after the header on semicolons, dropping lines with fewer than ``min_fields`` fields as footers."""
    return (
        filter_files_by_kind(landed_files, kind)
        .selectExpr("file_id", f"posexplode({ALL_LINES}) AS (position, line)")
        .filter("position > 0")
        .selectExpr("file_id", "position + 1 AS line_no", "line")
        .transform(compute_once, "fields", "split(line, ';')")
        .filter(f"array_size(fields) >= {min_fields}")
    )
