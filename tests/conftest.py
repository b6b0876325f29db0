from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from marginloom import Books, Warehouse, build_session
from tests.erp_rows import write_sources
from tests.rough_data import write_corrupted_copy
from tests.sql_check import Definitions


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def data_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the sample ERP data with extra nulls, padding and dangling references."""
    output_dir = tmp_path_factory.mktemp("sample-erp")
    write_corrupted_copy(sample_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def expected(data_dir: str) -> Definitions:
    return Definitions(data_dir)


@pytest.fixture
def make_books(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Books]:
    """Return a factory that builds ``Books`` from source tables containing only the given rows."""

    def build_books(**rows_by_table: list[dict]) -> Books:
        return Books(
            spark, write_sources(tmp_path_factory.mktemp("erp"), **rows_by_table)
        )

    return build_books


@pytest.fixture
def warehouse(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Warehouse:
    return Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture
def sql_settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
