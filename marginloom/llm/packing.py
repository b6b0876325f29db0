"""Pack documents into training sequences, splitting only those longer than one sequence.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then replaced by the
best-fitting pair of unpacked pieces, if that leaves less unused space (Friesen and Langston, "Analysis of a Compound
Bin Packing Algorithm", 1991).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from marginloom.llm.byte_bpe import make_encode_udf, token_count
from marginloom.llm.columns import column, columns_except, clean_text_column
from marginloom.llm.tasks import ship_library
from marginloom.llm.vocabulary import ID_TYPE, Vocabulary
from marginloom.operators.staging import stage

SEQUENCE_CAPACITY = 2048


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    capacity: int = SEQUENCE_CAPACITY,
    separator_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``separator_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns the id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``token_ids``. Only
    the first piece can be shorter than ``capacity``. A null or empty text yields one piece with just the separator.
    """
    separator = lit(np.array(separator_id, ID_TYPE).tobytes())
    token_ids = concat(
        make_encode_udf(docs.sparkSession, vocabulary)(clean_text_column(text_col)),
        separator,
    )
    tokens_df = docs.select(column(id_col).alias("id"), token_ids.alias("ids"))
    piece_ends = sequence(
        (token_count("ids") - 1) % capacity + 1,
        token_count("ids"),
        lit(capacity).cast("long"),
    )
    length = least("end", lit(capacity))
    start = col("end") - length
    return tokens_df.select("*", posexplode(piece_ends).alias("piece", "end")).select(
        col("id").alias(id_col),
        "piece",
        start.alias("start"),
        length.alias("length"),
        substring("ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize).alias(
            "token_ids"
        ),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, shard_pieces: int = 50_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece. A ``length`` outside 1 to ``capacity`` is an error.

    Pieces in a sequence are contiguous from offset 0. Rows are hash-partitioned on a surrogate key into shards of about
    ``shard_pieces``, so shards have similar length distributions even with duplicate ids or texts. Shards are packed in
    parallel, at a cost of about one partly filled sequence each. Equal-length pieces are placed in input order.
    """
    payload = struct(*columns_except(pieces, ["sequence_id", "offset"]))
    length = coalesce(col("length").cast("long"), lit(0))
    # Materialise the generated ids before using them, so that a task retry cannot change them.
    indexed_df = pieces.select(monotonically_increasing_id(), length, payload)
    indexed_df = stage(indexed_df.toDF("serial", "size", "row"), "pieces")
    n_shards = max(math.ceil(indexed_df.count() / shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("serial")
        sizes = shard["size"].to_pylist()
        sequence_ids, offsets = np.zeros((2, len(sizes)), np.int64)
        for sequence_id, piece_indices in enumerate(
            best_two_fit(sizes, capacity), shard["shard"][0].as_py() << 32
        ):
            offset = 0
            for piece_idx in piece_indices:
                sequence_ids[piece_idx], offsets[piece_idx] = sequence_id, offset
                offset += sizes[piece_idx]
        return pa.table(
            {"serial": shard["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    ship_library(pieces.sparkSession)
    assignments_df = (
        indexed_df.select(
            "serial", "size", pmod(xxhash64("serial"), n_shards).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "serial long, sequence_id long, offset long")
    )
    return indexed_df.join(assignments_df, "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, ``n_tokens`` and ``boundaries`` (piece start offsets)."""
    return packed_df.groupBy("sequence_id").agg(
        expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)").alias("token_ids"),
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("boundaries"),
    )


def best_two_fit(sizes: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Bin-pack pieces with Best Two Fit, yielding each sequence as a list of indices into ``sizes``."""
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    unpacked = _UnpackedPieces(sizes, capacity)
    while unpacked.longest_within(capacity):
        piece_indices, free_space = [], capacity
        while size := unpacked.longest_within(free_space):
            piece_indices.append(unpacked.take(size))
            free_space -= size
        shortest = sizes[piece_indices[-1]]
        if len(piece_indices) > 1 and (
            pair := unpacked.best_pair(shortest + 1, shortest + free_space)
        ):
            unpacked.put(piece_indices.pop())
            piece_indices += map(unpacked.take, pair)
        yield piece_indices


class _UnpackedPieces:
    """Unpacked pieces indexed by size. Available sizes are also tracked in a bitset and a bit-reversed copy of it."""

    def __init__(self, sizes: Sequence[int], capacity: int) -> None:
        self._sizes, self._capacity = sizes, capacity
        self._by_size: dict[int, list[int]] = defaultdict(list)
        self._on_hand = self._mirrored = 0
        for piece_idx in reversed(range(len(sizes))):
            self.put(piece_idx)

    def put(self, piece_idx: int) -> None:
        size = self._sizes[piece_idx]
        if not self._by_size[size]:
            self._flip(size)
        self._by_size[size].append(piece_idx)

    def take(self, size: int) -> int:
        if len(self._by_size[size]) == 1:
            self._flip(size)
        return self._by_size[size].pop()

    def longest_within(self, max_size: int) -> int:
        """Return the largest available size up to ``max_size``, or 0 if there is none."""
        return max((self._on_hand & (2 << max_size) - 1).bit_length() - 1, 0)

    def best_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Return the two piece sizes with the largest sum in range. Ties favour similar sizes, to save small pieces."""
        for total in range(max_total, min_total - 1, -1):
            max_smaller_size = (
                total // 2 if len(self._by_size[total // 2]) > 1 else (total - 1) // 2
            )
            if (
                candidate_bits := self._on_hand
                & self._mirrored >> self._capacity - total
                & (2 << max_smaller_size) - 1
            ):
                return (
                    total - candidate_bits.bit_length() + 1,
                    candidate_bits.bit_length() - 1,
                )
        return None

    def _flip(self, size: int) -> None:
        self._on_hand ^= 1 << size
        self._mirrored ^= 1 << self._capacity - size
