from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, frame


@pytest.fixture(scope="session")
def documents(sample_dir: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def labels(sample_dir: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def corpus_sql(sample_dir: str) -> Callable[[str], pa.Table]:
    """Return a function that runs a DuckDB query against the sample corpus."""
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
        )
    return lambda query: pa.table(connection.sql(query))


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return frame(spark, EDGE_CASE_DOCUMENTS, "doc_id long, text string, lang string")
