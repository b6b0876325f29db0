"""Measure vocabulary divergence between sources of the same language and find the terms that contribute to it.

Each source gets a smoothed distribution over its language's terms, in fixed point with scale ``SCALE``. Distributions
are compared using Pearson's chi-squared divergence, with each term's contribution rounded down. All arithmetic uses
integers, so results do not depend on row order.

Counts are sparse: only non-zero counts are stored or shuffled. A source assigns the same probability to all its unseen
terms, so their contribution to a divergence is computed as a product rather than a sum.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, row_number

from marginloom.llm.columns import clean_text_column
from marginloom.llm.counting import (
    partial_sum_by_key,
    iter_word_chunks,
    build_translation_table,
)
from marginloom.llm.tasks import ship_library, iter_slice_bounds
from marginloom.operators.ranking import top_per_group
from marginloom.operators.staging import stage

# The square of a scaled probability must fit in 63 bits.
SCALE = 1_000_000_000

_GROUP_COLS = ["lang", "source"]
_LETTERS = build_translation_table(string.ascii_lowercase)
# Sentinel added to every document with a count of 0. It preserves groups with no terms and represents all unseen terms.
_EMPTY_TERM = ""


def audit_sources(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    smoothing: int = 1,
    top_terms: int = 200,
    sources_per_block: int = 64,
    terms_per_tile: int = 20_000,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return two rankings of ``item`` and ``value`` for each ``lang`` and ``source``, distinguished by ``part``.

    ``pair`` rows hold the source's divergence from every other source of the same language. ``term`` rows hold the
    terms it overrepresents relative to the language as a whole, with their contribution to the divergence from that
    distribution. ``rank`` starts at 1 and orders by descending value, with ties broken by the item's UTF-8 bytes.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A null text, language or source
    is treated as an empty string, and duplicate rows count as separate documents. A source with no terms still gets
    ``pair`` rows; their values are 0 if the language has no terms. Empty input returns no rows. Other columns of
    ``docs`` are not read.

    Args:
        docs: Input documents, which are read once.
        min_documents: Minimum document frequency for a term to be included in a language's vocabulary.
        smoothing: Pseudocount added to every vocabulary term. Must be at least 1.
        top_terms: Maximum number of terms returned per source.
        sources_per_block: Number of sources per block. Sources are compared two blocks at a time.
        terms_per_tile: Approximate number of terms per block comparison. Neither this nor ``sources_per_block``
            affects the result.
        lang_col: Language column. Sources are compared within each of its values.
        source_col: Column that identifies the source.
        text_col: Column containing the text.
    """
    if min(smoothing, sources_per_block, terms_per_tile) < 1:
        raise ValueError(
            "The smoothing and the sizes of blocks and tiles must be at least 1."
        )
    texts = docs.select(
        clean_text_column(lang_col),
        clean_text_column(source_col),
        clean_text_column(text_col).cast("binary"),
    ).toDF(*_GROUP_COLS, "text")
    ship_library(docs.sparkSession)
    partial_counts = texts.mapInArrow(
        _count_terms, "lang string, source string, term string, n long, documents long"
    )
    term_counts = stage(
        _filter_term_counts(partial_counts, min_documents), "term_counts"
    )
    group_totals = stage(_compute_group_totals(term_counts), "source_totals")

    def build_prob_expr(count_col: str, total_col: str) -> str:
        numerator = f"CAST({count_col} + {smoothing} AS DECIMAL(19, 0)) * {SCALE}"
        return f"1 + ({numerator}) div ({total_col} + {smoothing} * greatest(vocabulary, 1))"

    term_probs = term_counts.join(group_totals, _GROUP_COLS).selectExpr(
        "*", f"{build_prob_expr('n', 'total')} AS p"
    )
    overrepresented = (
        term_probs.selectExpr("*", f"{build_prob_expr('lang_n', 'lang_total')} AS q")
        .filter("n > 0 AND p > q")
        .selectExpr(
            *_GROUP_COLS,
            "'term' AS part",
            "term AS item",
            "(p - q) * (p - q) div q AS value",
        )
    )
    terms = top_per_group(
        overrepresented, ["source", "lang"], "value DESC, item", top_terms
    )
    terms = terms.withColumnRenamed("position", "rank")
    pairs = _compute_pairwise_divergences(term_probs, sources_per_block, terms_per_tile)
    rank = row_number().over(
        Window.partitionBy(*_GROUP_COLS).orderBy(desc("value"), "item")
    )
    return terms.unionByName(pairs.withColumns({"part": lit("pair"), "rank": rank}))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in iter_slice_bounds(batch["text"])
    )
    group_to_id: dict[tuple[str, str], int] = {}
    for sums in partial_sum_by_key(
        (_extract_document_terms(docs, group_to_id) for docs in slices),
        ["group", "term"],
    ):
        group_arrays = [
            pa.array(values, pa.string()).take(sums["group"])
            for values in zip(*group_to_id)
        ]
        yield pa.record_batch(
            [*group_arrays, *sums.columns[1:]], [*_GROUP_COLS, *sums.column_names[1:]]
        )


def _extract_document_terms(
    docs: pa.RecordBatch, group_to_id: dict[tuple[str, str], int]
) -> pa.Table:
    """Return per-document term counts keyed by (language, source) group id, adding new groups to ``group_to_id``."""
    group_ids = [
        group_to_id.setdefault(group, len(group_to_id))
        for group in zip(*(docs[name].to_pylist() for name in _GROUP_COLS))
    ]
    terms, occurrences, sizes = [], [], []
    for text in docs["text"].to_pylist():
        counter = Counter(chain.from_iterable(iter_word_chunks(text, _LETTERS)))
        counter[_EMPTY_TERM.encode()] = 0
        terms += counter
        occurrences += counter.values()
        sizes.append(len(counter))
    return pa.table(
        {
            "group": np.repeat(
                np.array(group_ids, np.int32), np.array(sizes, np.int64)
            ),
            "term": pa.array(terms, pa.binary()).cast(pa.string()),
            "n": pa.array(occurrences, pa.int64()),
            "documents": np.ones(len(terms), np.int64),
        }
    )


def _filter_term_counts(partial_counts: DataFrame, min_documents: int) -> DataFrame:
    """Sum term counts per source (``n``) and language (``lang_n``), dropping terms below ``min_documents``.

    One row per term and language is flagged ``is_first``.

    Both aggregations share a single shuffle, and each term's window holds one row per source. Spark sorts by a prefix
    of the first key and compares full rows only on ties, so the language is never used as the first key.
    """
    term_window = Window.partitionBy("term", "lang")
    return (
        partial_counts.repartition("term", "lang")
        .groupBy(*_GROUP_COLS, "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .withColumns(
            {
                "lang_n": F.sum("n").over(term_window),
                "documents": F.sum("documents").over(term_window),
                "is_first": (col("source") == F.min("source").over(term_window))
                & (col("term") != _EMPTY_TERM),
            }
        )
        .filter((col("documents") >= min_documents) | (col("term") == _EMPTY_TERM))
        .drop("documents")
    )


def _compute_group_totals(term_counts: DataFrame) -> DataFrame:
    """Return each source's ``total`` term count and index within its language (``place``), plus language totals."""
    lang_window = Window.partitionBy("lang")
    return (
        term_counts.groupBy(*_GROUP_COLS)
        .agg(F.sum("n").alias("total"), count_if("is_first").alias("vocabulary"))
        .withColumns(
            {
                "lang_total": F.sum("total").over(lang_window),
                "vocabulary": F.sum("vocabulary").over(lang_window),
                "sources": count("*").over(lang_window),
                "place": row_number().over(lang_window.orderBy("source")) - 1,
            }
        )
    )


def _compute_pairwise_divergences(
    term_probs: DataFrame, sources_per_block: int, terms_per_tile: int
) -> DataFrame:
    """Compute pairwise source divergences by summing over tiles, each covering two source blocks and a term shard."""
    n_shards = f"(1 + vocabulary div {terms_per_tile})"
    term_shards = f"IF(term = '{_EMPTY_TERM}', sequence(0L, {n_shards} - 1), array(pmod(xxhash64(term), {n_shards})))"
    block_id = f"place div {sources_per_block}"
    tiles = (
        term_probs.selectExpr("*", f"explode({term_shards}) AS shard")
        .selectExpr(
            "*",
            f"explode(sequence(0L, (sources - 1) div {sources_per_block})) AS other",
        )
        .selectExpr(
            *(*_GROUP_COLS, "term", "p", "vocabulary", "shard"),
            f"least({block_id}, other) AS low",
            f"greatest({block_id}, other) AS high",
            f"{block_id} > other AS in_high",
        )
        .groupBy("shard", "low", "high", "lang")
    )
    partial_sums = tiles.applyInArrow(
        _compute_tile_divergences, "lang string, source string, item string, value long"
    )
    return partial_sums.groupBy(*_GROUP_COLS, "item").agg(F.sum("value").alias("value"))


def _compute_tile_divergences(tile: pa.Table) -> pa.Table:
    """Compute the tile's contribution to each pair's divergence, relative to a baseline where its terms are unseen."""
    sources, terms = (
        tile[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    source_ids = sources.indices.to_numpy()
    term_ids = terms.indices.to_numpy()
    probs = tile["p"].to_numpy()
    is_sentinel = term_ids == terms.dictionary.index(_EMPTY_TERM).as_py()
    unseen_probs = np.zeros(len(sources.dictionary), np.int64)
    in_high = np.zeros(len(sources.dictionary), bool)
    unseen_probs[source_ids[is_sentinel]], in_high[source_ids] = (
        probs[is_sentinel],
        tile["in_high"].to_numpy(),
    )
    prob_matrix = np.tile(unseen_probs, (len(terms.dictionary), 1))
    prob_matrix[term_ids, source_ids] = probs

    # The first shard also adds the baseline, which treats the entire vocabulary as unseen in every source.
    divergences = _chi_square_term(unseen_probs[:, None], unseen_probs) * (
        0 if tile["shard"][0].as_py() else tile["vocabulary"][0].as_py()
    )
    for source_id in range(len(unseen_probs)):
        all_probs = prob_matrix[term_ids[source_ids == source_id]]
        source_probs = all_probs[:, [source_id]]
        divergences[source_id] += (
            _chi_square_term(source_probs, all_probs)
            - _chi_square_term(unseen_probs[source_id], all_probs)
        ).sum(axis=0)
        divergences[:, source_id] += (
            _chi_square_term(unseen_probs, source_probs)
            - _chi_square_term(unseen_probs, unseen_probs[source_id])
        ).sum(axis=0)

    # A two-block tile emits only cross-block pairs; a single-block tile emits the pairs within that block.
    left, right = np.nonzero(
        in_high[:, None] != in_high
        if in_high.any()
        else ~np.eye(len(unseen_probs), dtype=bool)
    )
    return pa.table(
        {
            "lang": pa.repeat(tile["lang"][0], len(left)),
            "source": sources.dictionary.take(left),
            "item": sources.dictionary.take(right),
            "value": divergences[left, right],
        }
    )


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.square(p - q) // q
