"""Edge-case rows that every operator must handle. All texts here are synthetic test data."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def prose(seed: int, n_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate a text of random words, each two to six letters long."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns likely to cause conflicts: ``output_cols``, common temporary names and one with special characters."""
    extra_cols = {
        *output_cols,
        "row",
        "id",
        "key",
        "count",
        "label",
        "data",
        "a.b c",
    } - set(df.columns)
    return df.withColumns({name: lit("extra") for name in sorted(extra_cols)})


EDGE_CASE_DOCUMENTS = [
    (1, None, None),
    (2, "", "aa"),
    (3, " \t\r\n\x0b\x0c ", "aa"),
    (4, "One", None),
    (5, "It's  Ünï\u00a0cöde 😀 漢字\u2003it'll\n\n 12,5 \x00 <|endoftext|> ", "bb"),
    (6, prose(6, 40), "aa"),
    (6, prose(6, 40), "aa"),
    (7, prose(7, 40), "aa"),
    (7, prose(8, 40), "aa"),
    (None, prose(9, 40), "aa"),
    (-(2**62), prose(6, 40), "bb"),
    (2**62 + 1, prose(10, 60_000), "aa"),
    (11, "12 34 -- !", "bb"),
]

EDGE_CASE_TEXTS = st.lists(
    st.text(st.sampled_from("aAbsltrevdm'1 \n\t.#é漢😀\u00a0\u2003\x1c²"), max_size=40)
    | st.text(max_size=20),
    min_size=1,
    max_size=6,
)
