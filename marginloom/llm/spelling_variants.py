"""Group spelling variants in a corpus with more frequent words at edit distance 1.

Two distinct words are one edit apart if and only if their common prefix and suffix lengths sum to at least the longer
word's length minus one. Words are encoded as padded code point matrices, one forward and one reversed, and blocks of
words are compared column by column.

Candidate pairs are generated from the possible edit positions. If the edit falls within a span, both words match
outside that span. Words are therefore bucketed by the text outside each half, and oversized buckets are split by
halving their span again. No pair is missed, and each is counted only in the bucket whose span contains its first
mismatch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from marginloom.llm.buffers import (
    flatten,
    sizes_to_offsets,
    segment_ids,
    positions_in_segments,
)
from marginloom.llm.columns import clean_text_column
from marginloom.llm.counting import partial_sum_by_key
from marginloom.llm.skew import salted_lookup_join
from marginloom.llm.tasks import ship_library, iter_slice_bounds
from marginloom.operators.staging import stage

LATIN_LETTERS = "A-Za-zÀ-ÿ"
MAX_BUCKET_SIZE = 512

_BUCKET_KEY = ["width", "start", "end", "outside"]
_NEIGHBOURS_SCHEMA = "word string, n_near long, best string, best_n long"
_BLOCK_SIZE = 8
_MAX_CELLS_IN_MEMORY = 1 << 19
_PADDING = np.uint32(0xFFFFFFFF)


def group_spelling_variants(
    docs: DataFrame,
    *,
    letters: str = LATIN_LETTERS,
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
    text_col: str = "text",
) -> DataFrame:
    """Run ``link_variants`` on the words with at least ``min_length`` code points and ``min_count`` occurrences.

    See ``count_words`` for tokenization. Null or empty texts contribute no words, duplicate rows are counted
    separately, other columns are not read, and empty input returns no rows.
    """
    words = count_words(docs, letters, min_length, text_col).filter(
        col("n") >= min_count
    )
    return link_variants(words, dominance)


def count_words(
    docs: DataFrame,
    letters: str = LATIN_LETTERS,
    min_length: int = 1,
    text_col: str = "text",
) -> DataFrame:
    """Return each ``word`` and its count ``n`` over the full texts, pre-aggregating in each task before the shuffle.

    A word is a maximal run of ``letters``, with A to Z lowercased. ``letters`` is the body of a regex character class,
    such as ``\\p{L}``.
    """

    def count_slice(texts: pa.Array) -> pa.Table:
        normalized = pc.ascii_lower(
            pc.replace_substring_regex(texts, f"[^ {letters}]+", " ")
        )
        words = pc.ascii_split_whitespace(normalized).flatten()
        counts = words.filter(
            pc.greater_equal(pc.utf8_length(words), max(min_length, 1))
        ).value_counts()
        return pa.table(counts.flatten(), ["word", "n"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch["text"][start:end]
            for batch in batches
            for start, end in iter_slice_bounds(batch["text"])
        )
        return partial_sum_by_key(map(count_slice, slices), ["word"])

    ship_library(docs.sparkSession)
    partial_counts = docs.select(clean_text_column(text_col).alias("text")).mapInArrow(
        count_partition, "word string, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def link_variants(
    words: DataFrame, dominance: int = 2, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return one row per word with ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n_near`` counts a word's neighbours: words that differ by one inserted, deleted or substituted code point. The
    most frequent neighbour, with ties broken by code point order, becomes its ``form`` if it occurs at least
    ``dominance`` times as often; otherwise ``form`` and ``form_n`` are null. ``root`` is the end of the chain of forms,
    or the word itself if it has no form.

    Args:
        words: One row per ``word``, with a positive count ``n``.
        dominance: Minimum frequency ratio of a form to its variant. Must be at least 2, which prevents cycles and
            keeps every chain of forms shorter than 64.
        max_bucket: Larger buckets are split before being collected. Does not affect the result.
    """
    if dominance < 2:
        raise ValueError("A form must be at least twice as common as its variants.")
    words = stage(words.select("word", col("n").cast("long")), "words")
    ship_library(words.sparkSession)
    neighbours = _build_candidate_buckets(words, max_bucket).mapInArrow(
        _compare_buckets, _NEIGHBOURS_SCHEMA
    )
    best_neighbour = F.min(
        when(col("n_near") > 0, struct((-col("best_n")).alias("rarity"), "best"))
    )
    is_dominant = -col("near.rarity") >= dominance * col("n")
    variants = stage(
        words.unionByName(neighbours, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
            best_neighbour.alias("near"),
        )
        .withColumns(
            {
                "form": when(is_dominant, col("near.best")),
                "form_n": when(is_dominant, -col("near.rarity")),
            }
        )
        .drop("near"),
        "variants",
    )
    roots = _resolve_roots(
        variants.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    root = coalesce("root", "word").alias("root")
    return variants.join(roots, "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def _build_candidate_buckets(words: DataFrame, max_bucket: int) -> DataFrame:
    """Return every bucket that may contain a matching pair, with ``members`` sorted by descending frequency.

    A bucket covers pairs whose longer word has ``width`` code points and whose edit position is in ``[start, end)``.
    A single-position bucket cannot be split; it holds at most one word per letter of the alphabet.
    """
    midpoint_expr = "int((start + end) div 2)"
    split_expr = f"inline(array(struct(start, {midpoint_expr} AS end), struct({midpoint_expr} AS start, end)))"
    entries = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS width"
    )
    entries = entries.selectExpr("*", "0 AS start", "width AS end")
    small_buckets = []
    while True:
        entries = (
            entries.selectExpr("word", "n", "width", split_expr)
            .filter("start < end")
            .selectExpr(
                "*", "xxhash64(left(word, start), right(word, width - end)) AS outside"
            )
        )
        bucket_sizes = entries.filter("end - start > 1").groupBy(*_BUCKET_KEY).count()
        oversized_buckets = stage(
            bucket_sizes.filter(col("count") > max_bucket).drop("count"),
            "crowded_buckets",
        )
        members = sort_array(collect_list(struct((-col("n")).alias("rarity"), "word")))
        small_buckets.append(
            entries.join(oversized_buckets, _BUCKET_KEY, "left_anti")
            # Most rows in a partition belong to different buckets, so map-side aggregation would not help.
            .repartition(*_BUCKET_KEY)
            .groupBy(*_BUCKET_KEY)
            .agg(members.alias("members"), F.max(length("word")).alias("longest"))
            .filter("size(members) > 1 AND longest = width")
            .select("width", "start", "end", "members")
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, small_buckets)
        entries = stage(
            entries.join(oversized_buckets, _BUCKET_KEY, "left_semi").drop("outside"),
            "crowded_words",
        )


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find neighbours within each bucket, processing same-width buckets in chunks to bound the matrix size."""
    for batch in batches:
        for width in batch["width"].unique().to_pylist():
            buckets = batch.filter(pc.equal(batch["width"], width))
            cumulative_cells = np.cumsum(
                (buckets["members"].value_lengths().to_numpy() + _BLOCK_SIZE)
                * np.int64(width)
            )
            for chunk in np.split(
                np.arange(len(cumulative_cells)),
                np.flatnonzero(np.diff(cumulative_cells // _MAX_CELLS_IN_MEMORY)) + 1,
            ):
                yield _find_bucket_neighbours(
                    buckets.slice(chunk[0], len(chunk)), width
                )


def _find_bucket_neighbours(buckets: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the neighbour count and most frequent neighbour of each word that has neighbours in its bucket."""
    members = buckets["members"].flatten()
    sizes = buckets["members"].value_lengths().to_numpy()
    n_blocks = -(-sizes // _BLOCK_SIZE)
    bucket_ids = segment_ids(n_blocks)
    block_positions = positions_in_segments(n_blocks)
    # Each column holds one block's member indices, padded with the sentinel index len(members).
    slots = block_positions * _BLOCK_SIZE + np.arange(_BLOCK_SIZE)[:, None]
    slots = np.where(
        slots < sizes[bucket_ids],
        sizes_to_offsets(sizes)[bucket_ids] + slots,
        len(members),
    )
    forwards, backwards, lengths = _to_code_point_matrices(members.field("word"), width)
    starts, ends = (buckets[name].to_numpy()[bucket_ids] for name in ("start", "end"))

    n_neighbours = np.zeros(len(members) + 1, np.int64)
    best_indices = np.full(len(members) + 1, len(members))
    left_blocks = np.arange(len(bucket_ids))
    for offset in range(n_blocks.max()):
        left_blocks = left_blocks[
            block_positions[left_blocks] + offset < n_blocks[bucket_ids[left_blocks]]
        ]
        left, right = np.ascontiguousarray(slots[:, left_blocks]), np.ascontiguousarray(
            slots[:, left_blocks + offset]
        )
        prefix_len, suffix_len = (
            _common_prefix_lengths(matrix, left, right)
            for matrix in (forwards, backwards)
        )
        is_match = (
            (prefix_len + suffix_len >= width - 1)
            & (left[:, None] < right)
            & (right < len(members))
        )
        row, column, tile = np.nonzero(is_match)
        left_ids = left[row, tile]
        right_ids = right[column, tile]
        edit_pos = prefix_len[row, column, tile]
        block = left_blocks[tile]
        in_span = (starts[block] <= edit_pos) & (edit_pos < ends[block])
        in_bucket = in_span & (
            np.maximum(lengths[left_ids], lengths[right_ids]) == width
        )
        for word_ids, neighbour_ids in ((left_ids, right_ids), (right_ids, left_ids)):
            np.add.at(n_neighbours, word_ids[in_bucket], 1)
            np.minimum.at(best_indices, word_ids[in_bucket], neighbour_ids[in_bucket])

    matched_ids = np.flatnonzero(n_neighbours)
    best_neighbours = members.take(best_indices[matched_ids])
    return pa.record_batch(
        {
            "word": members.field("word").take(matched_ids),
            "n_near": n_neighbours[matched_ids],
            "best": best_neighbours.field("word"),
            "best_n": pc.negate(best_neighbours.field("rarity")),
        }
    )


def _to_code_point_matrices(
    words: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded forward and reversed code point matrices, and the word lengths.

    Each column is one word. An empty word is appended as a sentinel.
    """
    code_points = np.append(
        np.frombuffer(flatten(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"),
        _PADDING,
    )
    lengths = np.append(pc.utf8_length(words).to_numpy(), 0)
    offsets = sizes_to_offsets(lengths)
    position = np.arange(width)[:, None]
    forwards = code_points[np.where(position < lengths, offsets[:-1] + position, -1)]
    backwards = code_points[
        np.where(position < lengths, offsets[1:] - 1 - position, -1)
    ]
    return forwards, backwards, lengths


def _common_prefix_lengths(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of every word pair across corresponding left and right blocks.

    With fewer blocks, more matrix rows are compared at once, so very long words need only a few iterations.
    """
    width = len(matrix)
    length_dtype = np.min_scalar_type(2 * len(matrix))
    # Number of rows from each pair's first mismatch to the end.
    tail_lengths = np.zeros((_BLOCK_SIZE, *left.shape), length_dtype)
    rows_remaining = np.arange(width, 0, -1).astype(length_dtype).reshape(-1, 1, 1, 1)
    step = max(_MAX_CELLS_IN_MEMORY // tail_lengths.size, 1)
    for start in range(0, width, step):
        code_points = matrix[start : start + step]
        mismatches = (
            code_points.take(left, axis=1)[:, :, None]
            != code_points.take(right, axis=1)[:, None]
        )
        np.maximum(
            tail_lengths,
            (mismatches * rows_remaining[start : start + step]).max(axis=0),
            out=tail_lengths,
        )
    return width - tail_lengths


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``word``'s final ``root`` by pointer jumping, which doubles the distance covered per iteration."""
    unresolved, resolved = edges, []
    while True:
        parents = reduce(DataFrame.union, resolved, unresolved).selectExpr(
            "word AS root", "root AS further"
        )
        joined = stage(
            salted_lookup_join(unresolved, parents, "root", col("word")), "chains"
        )
        resolved.append(joined.filter("further IS NULL").select("word", "root"))
        unresolved = joined.filter("further IS NOT NULL").selectExpr(
            "word", "further AS root"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, resolved)
