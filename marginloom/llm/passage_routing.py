"""Route corpus passages to the benchmark blocks they may share a word window with, for benchmarks of any size.

The window hashes of the benchmark items go into a size-bounded Bloom filter, which is the only data broadcast. A single
scan of the corpus extracts passages covered by windows that pass the filter, and a join on the hashes finds the
candidate blocks for each passage. There are no false negatives; a saturated filter only adds false positives.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    expr,
    inline_outer,
    struct,
)

from marginloom.llm import buffers
from marginloom.llm.buffers import (
    WordBatch,
    sizes_to_offsets,
    segment_ids,
    positions_in_segments,
)
from marginloom.llm.counting import build_translation_table
from marginloom.llm.skew import salted_lookup_join
from marginloom.llm.tasks import make_arrow_udf, to_struct_array
from marginloom.operators.staging import stage

WORD_TRANSLATION_TABLE = build_translation_table(string.ascii_lowercase + string.digits)
# 64-bit cells, 64 MB in total. The false positive rate is about 0.1% for up to 16 million windows.
MAX_FILTER_CELLS = 1 << 23
# Each cell is a (cell, bits) row. The false positive rate is about 0.5% for up to 8 million keys.
MAX_KEY_FILTER_CELLS = 1 << 21

# Offsets of the hash fields that select the four bits to set, and of the field that selects their cell.
_BIT_SHIFTS = (58, 52, 46, 40)
_CELL_SHIFT = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PASSAGES_SCHEMA = "array<struct<first_word: int, words: binary, hashes: array<long>>>"


def route_passages(
    texts: DataFrame,
    items: DataFrame,
    window_size: Callable[[int], int],
    max_cells: int = MAX_FILTER_CELLS,
) -> DataFrame:
    """Return one row per passage and candidate ``block``, with its ``key``, ``first_word`` and normalised ``words``.

    Any run of words covered by an item's windows is fully contained in one passage routed to that item's block.

    Args:
        texts: Rows with a binary ``text`` and a ``key`` shared only by identical texts. Scanned once, never shuffled.
        items: Benchmark items with a binary ``text`` and a ``block``.
        window_size: Maps an item's word count to its window size in words.
        max_cells: Maximum number of Bloom filter cells. Must be a power of two.
    """
    spark = texts.sparkSession

    def hash_item_windows(item_texts: pa.Array) -> pa.Array:
        words = _normalise_words(item_texts)
        sizes = np.array(
            [window_size(n_words) for n_words in words.per_row.tolist()], np.int32
        )
        item_idx = segment_ids(words.per_row)
        is_window_start = np.zeros(len(item_idx), bool)
        window_hashes = np.zeros(len(item_idx), np.uint64)
        for size, in_bounds, hashes in _hash_windows(words, set(sizes.tolist())):
            selected = in_bounds & (sizes[item_idx] == size)
            is_window_start[selected], window_hashes[selected] = True, hashes[selected]
        return to_struct_array(
            size=sizes,
            hashes=buffers.lists_by_row(
                window_hashes[is_window_start].view(np.int64),
                item_idx[is_window_start],
                len(sizes),
            ),
        )

    windows_col = make_arrow_udf(
        spark, hash_item_windows, "size int, hashes array<long>"
    )("text").alias("windows")
    windows_df = items.select("block", windows_col).selectExpr(
        "block", "windows.size", "explode(windows.hashes) AS hash"
    )
    windows_df = stage(windows_df, "item_windows")
    counts_by_size = dict(windows_df.groupBy("size").count().collect())
    broadcast_filter = spark.sparkContext.broadcast(
        _build_bloom_filter(windows_df, sum(counts_by_size.values()), max_cells)
    )

    def find_candidate_passages(doc_texts: pa.Array) -> pa.Array:
        return _extract_passages(
            _normalise_words(doc_texts), counts_by_size, broadcast_filter.value
        )

    candidates_df = texts.select(
        "key",
        inline_outer(
            make_arrow_udf(spark, find_candidate_passages, _PASSAGES_SCHEMA)("text")
        ),
    )
    passages_df = stage(
        candidates_df.filter("first_word IS NOT NULL").dropDuplicates(
            ["key", "first_word"]
        ),
        "passages",
    )
    probes_df = passages_df.selectExpr(
        "key", "first_word", "explode(array_distinct(hashes)) AS hash"
    )
    blocks_df = windows_df.groupBy("hash").agg(collect_set("block").alias("blocks"))
    routes_df = salted_lookup_join(
        probes_df, blocks_df, "hash", struct("key", "first_word")
    )
    routes_df = routes_df.selectExpr(
        "key", "first_word", "explode(blocks) AS block"
    ).distinct()
    return passages_df.drop("hashes").join(routes_df, ["key", "first_word"])


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_cells: int = MAX_KEY_FILTER_CELLS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys_df`` and rows whose key is not.

    Only the non-empty Bloom filter cells are broadcast, at most ``max_cells``, which must be a power of two.
    """
    bloom_df = broadcast(
        _aggregate_bloom_cells(keys_df.selectExpr("xxhash64(key) AS hash"), max_cells)
    )
    cell, mask = _bloom_cell_and_mask("xxhash64(key)", max_cells)
    might_contain = (cell == col("cell")) & (mask.bitwiseAND(col("bits")) == mask)
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def _normalise_words(texts: pa.Array) -> WordBatch:
    data, offsets = buffers.flatten(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    return buffers.split_on_spaces(
        np.frombuffer(WORD_TRANSLATION_TABLE, np.uint8).take(data), offsets
    )


def _hash_windows(
    words: WordBatch, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size with two per-word arrays: whether the window starting there fits in its text, and its hash."""
    word_hashes = np.add.reduceat(buffers.byte_hashes(words), words.starts)
    words_left = np.repeat(words.per_row, words.per_row) - positions_in_segments(
        words.per_row
    )
    hashes = np.zeros_like(word_hashes)
    for size in range(1, max(sizes, default=0) + 1):
        hashes = (hashes + np.roll(word_hashes, 1 - size)) * _HASH_MULTIPLIER
        if size in sizes:
            yield size, words_left >= size, hashes


def _build_bloom_filter(
    windows_df: DataFrame, n_windows: int, max_cells: int
) -> np.ndarray:
    """Build a filter with about one cell per two windows. Spark merges the bits, so no cell is collected twice."""
    cells = np.zeros(min(1 << (n_windows // 2).bit_length(), max_cells), np.uint64)
    indices, values = _aggregate_bloom_cells(windows_df, len(cells)).toArrow().columns
    cells[indices.to_numpy()] = values.to_numpy().view(np.uint64)
    return cells


def _aggregate_bloom_cells(hashes_df: DataFrame, n_cells: int) -> DataFrame:
    cell, mask = _bloom_cell_and_mask("hash", n_cells)
    return hashes_df.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits"))


def _bloom_cell_and_mask(hash_expr: str, n_cells: int) -> tuple[Column, Column]:
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    return expr(f"int(shiftright({hash_expr}, {_CELL_SHIFT}) & {n_cells - 1})"), expr(
        mask_expr
    )


def _extract_passages(
    words: WordBatch, sizes: Collection[int], bloom_filter: np.ndarray
) -> pa.Array:
    """Return, for each text, the maximal runs of words covered by windows that pass the Bloom filter."""
    starts, ends, matched_hashes = (
        [np.zeros(0, np.int64)],
        [np.zeros(0, np.int64)],
        [np.zeros(0, np.uint64)],
    )
    for size, in_bounds, hashes in _hash_windows(words, sizes):
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_SHIFTS]
        )
        matches = np.flatnonzero(
            in_bounds
            & (
                bloom_filter[hashes >> _CELL_SHIFT & len(bloom_filter) - 1] & masks
                == masks
            )
        )
        starts.append(matches)
        ends.append(matches + size)
        matched_hashes.append(hashes[matches])
    order = np.argsort(np.concatenate(starts), kind="stable")
    starts, ends, matched_hashes = (
        np.concatenate(parts)[order] for parts in (starts, ends, matched_hashes)
    )

    text_starts = sizes_to_offsets(words.per_row)
    rows = np.searchsorted(text_starts, starts, "right") - 1
    running_max_end = np.maximum.accumulate(ends)
    is_passage_start = (np.diff(rows, prepend=-1) > 0) | (
        starts > np.roll(running_max_end, 1)
    )
    rows, starts, ends = (
        rows[is_passage_start],
        starts[is_passage_start],
        running_max_end[np.roll(is_passage_start, -1)],
    )
    byte_offsets = np.append(words.starts, len(words.data))
    passages = to_struct_array(
        first_word=(starts - text_starts[rows]).astype(np.int32),
        words=pa.array(
            [
                words.data[start:end].tobytes()
                for start, end in zip(byte_offsets[starts], byte_offsets[ends])
            ],
            "binary",
        ),
        hashes=buffers.lists_by_row(
            matched_hashes.view(np.int64), np.cumsum(is_passage_start) - 1, len(rows)
        ),
    )
    return buffers.lists_by_row(passages, rows, len(words.per_row))
