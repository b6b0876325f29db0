from __future__ import annotations

import math
import zlib
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginloom.llm import jobs
from marginloom.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, with_conflicting_columns


def reference_packing(sizes: list[int], capacity: int) -> list[list[int]]:
    remaining, sequences = sorted(sizes, reverse=True), []
    while remaining:
        sequence = []
        for size in list(remaining):
            if sum(sequence) + size <= capacity:
                sequence.append(size)
                remaining.remove(size)
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= capacity - sum(sequence[:-1])
        ]
        if len(sequence) > 1 and pairs:
            remaining = sorted([*remaining, sequence.pop()], reverse=True)
            for size in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(size)
                remaining.remove(size)
        sequences.append(sequence)
    return sequences


def count_valid_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def test_swap_uses_fewer_sequences_than_first_fit_decreasing():
    sizes = [5, 4, 3, 3, 3, 2]
    assert [[sizes[n] for n in indices] for indices in best_two_fit(sizes, 10)] == [
        [5, 3, 2],
        [4, 3, 3],
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(1, 30) | st.integers(5, 14), max_size=25))
def test_packing_matches_reference(sizes):
    sequences = list(best_two_fit(sizes, 30))
    assert sorted(n for indices in sequences for n in indices) == list(
        range(len(sizes))
    )
    assert [[sizes[n] for n in indices] for indices in sequences] == reference_packing(
        sizes, 30
    )


@pytest.mark.parametrize("size", [0, 11])
def test_rejects_empty_or_oversized_piece(size):
    with pytest.raises(ValueError, match="length"):
        list(best_two_fit([size], 10))


def test_job_packs_each_token_once_with_near_optimal_sequence_count(
    spark, sample_dir, documents, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    expected = []
    encodings = tokenizer.encode_batch(
        [doc["text"] for doc in documents], add_special_tokens=False
    )
    for doc, encoding in zip(documents, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = jobs.packing_plan(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_valid_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048
    )


def test_distributes_duplicate_rows_across_shards(spark):
    rows = pack_pieces(
        spark.range(1000).selectExpr("1 AS doc_id", "3 AS length"), 30, shard_pieces=200
    ).collect()
    assert len(rows) == 1000 and len({row.sequence_id >> 32 for row in rows}) == 5
    assert count_valid_sequences(rows, 30) <= 100 + 5


def test_packs_and_assembles_edge_case_rows(odd_docs):
    vocabulary = jobs.load_training_vocabulary()
    pieces = tokenize_and_split(
        with_conflicting_columns(odd_docs, "piece", "length", "ids", "end"),
        vocabulary,
        capacity=64,
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces, "offset", "serial", "size", "shard"), 64
    )
    rows = packed.collect()
    assert sum(row.piece == 0 for row in rows) == len(EDGE_CASE_DOCUMENTS)
    assert [(row.length, row.token_ids) for row in rows if row.doc_id in (1, 2)] == [
        (1, bytes(4))
    ] * 2
    assert (
        count_valid_sequences(rows, 64)
        <= math.ceil(sum(row.length for row in rows) / 64) + 2
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert row.offset in sequence.boundaries and sequence.token_ids[
            4 * row.offset :
        ].startswith(row.token_ids)
    assert (
        pack_pieces(tokenize_and_split(odd_docs.limit(0), vocabulary)).collect() == []
    )
