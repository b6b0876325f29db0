"""Byte-level BPE encoding over overlapping chunks, and decoding.

Each text is split into overlapping chunks that are pre-tokenised independently, in any task. A chunk that starts in
the middle of a pre-token is initially split incorrectly, but agrees with the previous chunk from their first shared
pre-token boundary onwards. Chunks are stitched at that boundary (the ``seam`` column), and the spans between those
boundaries are then encoded, also independently.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lag,
    lead,
    length,
    lit,
    sha2,
    substring,
    when,
)

from marginloom.llm.buffers import binary_array, flatten, lists_by_row, segment_ids
from marginloom.llm.columns import (
    column,
    clean_text_column,
    with_struct_fields,
    passthrough_struct,
)
from marginloom.llm.pretokens import CONTEXT_BYTES, find_piece_starts
from marginloom.llm.tasks import make_arrow_udf, to_struct_array
from marginloom.llm.vocabulary import ID_TYPE, Vocabulary

# BPE merges run once per distinct pre-token in a slice, so larger slices deduplicate more work.
_SLICE_BYTES = 2 << 20


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_bytes: int = 32_768,
    overlap_bytes: int = 256,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace the text column with ``token_ids`` (little-endian 32-bit integers packed as binary) and ``n_tokens``.

    Regardless of chunk size, the ids match those of the whole text split by ``SPLIT_PATTERN``, without special tokens.
    If one pre-token covers an entire overlap, the two chunks share no boundary and are encoded together. Texts that
    fit in one chunk need no stitching and are not shuffled. Null or empty text produces no ids.

    ``with_decoded`` also adds the ``decoded`` column. Calling ``decode_tokens`` afterwards gives the same rows, but
    needs a second Python worker in every task.
    """
    if not 2 * CONTEXT_BYTES <= overlap_bytes <= chunk_bytes:
        raise ValueError(
            f"The overlap must lie between {2 * CONTEXT_BYTES} bytes and the size of a chunk."
        )
    encode_udf = make_encode_udf(docs.sparkSession, vocabulary)
    result_cols = (
        ["token_ids", "n_tokens", "decoded"]
        if with_decoded
        else ["token_ids", "n_tokens"]
    )
    texts = docs.select(
        passthrough_struct(docs, text_col, result_cols).alias("row"),
        column(id_col).cast("string").alias("id"),
        clean_text_column(text_col).cast("binary").alias("data"),
    )
    fits_one_chunk = length("data") <= chunk_bytes + overlap_bytes
    short_texts = texts.filter(fits_one_chunk).drop("id")
    long_texts = texts.filter(~fits_one_chunk).withColumn(
        "text_key", concat_ws(":", "id", sha2("data", 256))
    )
    spans = _merge_chunks(
        _pretokenise_chunks(long_texts, chunk_bytes, overlap_bytes),
        chunk_bytes,
        overlap_bytes,
    )
    encoded = (
        spans.select("text_key", "span", encode_udf("data", "marks").alias("token_ids"))
        .groupBy("text_key")
        .agg(_ordered_concat("token_ids", "span"))
    )
    stitched = (
        long_texts.select("text_key", "row").join(encoded, "text_key").drop("text_key")
    )
    if with_decoded:
        short_texts = with_struct_fields(
            short_texts, _make_round_trip_udf(docs.sparkSession, vocabulary)("data")
        ).drop("data")
        stitched = decode_tokens(stitched, vocabulary)
    else:
        short_texts = short_texts.select("row", encode_udf("data").alias("token_ids"))
    return (
        short_texts.union(stitched)
        .withColumn("n_tokens", token_count("token_ids"))
        .select("row.*", *result_cols)
    )


def decode_tokens(
    encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the concatenated raw bytes of the tokens. Null is treated as empty; unknown ids raise."""
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(token_ids: pa.Array) -> pa.Array:
        return to_struct_array(decoded=broadcast_vocab.value.decode(token_ids))

    decode_udf = make_arrow_udf(encoded.sparkSession, decode, "decoded binary")
    return with_struct_fields(encoded, decode_udf(coalesce(column(ids_col), lit(b""))))


def make_encode_udf(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[..., Column]:
    """Build a UDF that encodes texts to token ids. An optional byte mask flags each pre-token's first byte with 1."""
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array, start_masks: pa.Array | None = None) -> pa.Array:
        return broadcast_vocab.value.encode(
            texts, None if start_masks is None else flatten(start_masks)[0]
        )

    return make_arrow_udf(spark, encode, "binary", _SLICE_BYTES)


def token_count(ids_col: str) -> Column:
    """Return the number of token ids in a packed binary column."""
    return (length(ids_col) / ID_TYPE.itemsize).cast("long")


def _make_round_trip_udf(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[..., Column]:
    """Build a UDF that returns each text's token ids and the bytes those ids decode to."""
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = broadcast_vocab.value.encode(texts)
        return to_struct_array(
            token_ids=token_ids, decoded=broadcast_vocab.value.decode(token_ids)
        )

    return make_arrow_udf(
        spark, encode_and_decode, "token_ids binary, decoded binary", _SLICE_BYTES
    )


def _pretokenise_chunks(
    texts: DataFrame, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Chunk the texts and add a pre-token start mask, plus head and tail boundaries relative to each overlap."""

    def pretokenise(chunks: pa.Array) -> pa.Array:
        data, offsets = flatten(chunks)
        is_start = find_piece_starts(data, offsets)
        start_indices = np.flatnonzero(is_start)
        row_ids = segment_ids(np.diff(np.searchsorted(start_indices, offsets)))

        def find_overlap_boundaries(overlap_start: int) -> pa.Array:
            positions = (start_indices - offsets[row_ids] - overlap_start).astype(
                np.int32
            )
            is_reliable = (positions >= 0) & (positions < overlap_bytes - CONTEXT_BYTES)
            return lists_by_row(
                positions[is_reliable], row_ids[is_reliable], len(chunks)
            )

        start_masks = binary_array(is_start.view(np.uint8), offsets)
        return to_struct_array(
            marks=start_masks,
            head=find_overlap_boundaries(0),
            tail=find_overlap_boundaries(chunk_bytes),
        )

    last_chunk = f"(length(data) - {overlap_bytes + 1}) div {chunk_bytes}"
    chunks = (
        texts.withColumn("chunk", expr(f"explode(sequence(0, {last_chunk}))"))
        .withColumn(
            "data",
            expr(
                f"substring(data, chunk * {chunk_bytes} + 1, {chunk_bytes + overlap_bytes})"
            ),
        )
        .select("text_key", "chunk", "data")
        .dropDuplicates(["text_key", "chunk"])
    )
    pretokenise_udf = make_arrow_udf(
        texts.sparkSession,
        pretokenise,
        "marks binary, head array<int>, tail array<int>",
    )
    return with_struct_fields(chunks, pretokenise_udf("data"))


def _merge_chunks(chunks: DataFrame, chunk_bytes: int, overlap_bytes: int) -> DataFrame:
    """Merge chunks into spans of whole pre-tokens, split at the first boundary that adjacent chunks share.

    Chunks with no shared boundary are concatenated at the midpoint of their overlap, where both have enough context
    to be correct.
    """
    chunk_window = Window.partitionBy("text_key").orderBy("chunk")
    next_head = lead("head").over(chunk_window)
    shared_boundary = array_min(array_intersect("tail", next_head))
    split_offset = when(next_head.isNull(), overlap_bytes).otherwise(
        coalesce(shared_boundary, lit(overlap_bytes // 2))
    )
    start_offset = lag("handover", default=0).over(chunk_window)

    def trim_overlap(name: str) -> Column:
        return substring(
            name, start_offset + 1, chunk_bytes + col("handover") - start_offset
        ).alias(name)

    span_id = count("seam").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        chunks.withColumns({"seam": shared_boundary, "handover": split_offset})
        .select(
            "text_key",
            "chunk",
            span_id.alias("span"),
            trim_overlap("data"),
            trim_overlap("marks"),
        )
        .repartition("text_key", "span")
        .groupBy("text_key", "span")
        .agg(_ordered_concat("data", "chunk"), _ordered_concat("marks", "chunk"))
    )


def _ordered_concat(name: str, order_col: str) -> Column:
    return expr(f"listagg({name}) WITHIN GROUP (ORDER BY {order_col})").alias(name)
