"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    lit,
    make_valid_utf8,
    struct,
)


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or spaces."""
    return col("`" + name.replace("`", "``") + "`")


def clean_text_column(name: str) -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except the given ones, matching names case-insensitively as Spark does."""
    excluded_names = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded_names]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is expanded with a generator, so it is evaluated once per row even if downstream filters reference it.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), inline_outer(array(struct_col)))


def passthrough_struct(
    df: DataFrame, text_col: str, result_names: Iterable[str]
) -> Column:
    """Pack an operator's passthrough columns into one struct so that they cannot collide with temporary columns."""
    return struct(*columns_except(df, [text_col, *result_names]))
