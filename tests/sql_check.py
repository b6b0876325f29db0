"""Evaluate the SQL definitions with DuckDB and compare results against them."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from marginloom import definitions
from marginloom.sources.erp import SCHEMAS


class Definitions:
    """Evaluate SQL definitions over the source tables in a directory, materializing each once.

    ``overrides`` maps source table names to replacement queries, where ``{table}`` refers to the original table.
    An entry in ``extra_tables`` overrides the definition with the same name.
    """

    def __init__(
        self,
        data_dir: str,
        extra_tables: dict[str, pa.Table] | None = None,
        **overrides: str,
    ) -> None:
        self._connection = duckdb.connect()
        self._computed = set(extra_tables or {})
        for name, table in (extra_tables or {}).items():
            self._connection.register(name, table)
        for name in SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            scan = (
                f"read_parquet('{path}/*.parquet')"
                if os.path.isdir(path)
                else f"read_parquet('{path}')"
            )
            self._connection.execute(
                f"CREATE VIEW {name} AS {overrides.get(name, 'FROM {table}').format(table=scan)}"
            )

    def table(self, name: str) -> pa.Table:
        """Return the result of the named definition."""
        return self.query(f"FROM {name}", name)

    def query(self, sql: str, *reads: str, **tables: pa.Table) -> pa.Table:
        """Run a query against the source tables, the definitions in ``reads`` and the given tables."""
        for name in reads:
            for dependency in [*definitions.resolve_dependencies(name), name]:
                if dependency not in self._computed:
                    self._connection.execute(
                        f"CREATE TABLE {dependency} AS {definitions.sql(dependency)}"
                    )
                    self._computed.add(dependency)
        for name, table in tables.items():
            self._connection.register(name, table)
        return pa.table(self._connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, got, wanted)
        ), f"{actual.column_names}\ngot    {got}\nwanted {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        [
            (
                value.replace(tzinfo=None)
                if isinstance(value, datetime.datetime)
                else value
            )
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return sorted(
        zip(*columns),
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return type(got) is type(wanted) and got == wanted
