"""Language identification for documents that may contain several languages.

A document is modelled as a bag of short spans, each written in one language and scored by that language's byte n-gram
model. Expectation-maximisation (EM) estimates the language proportions, and a language is selected only if it improves
the log likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic Detection and Language
Identification of Multilingual Documents", 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, shiftright, struct

from marginloom.llm.buffers import (
    SPACE,
    WordBatch,
    sizes_to_offsets,
    segment_ids,
    tokenize_words,
    positions_in_segments,
)
from marginloom.llm.columns import column, clean_text_column, with_struct_fields
from marginloom.llm.tasks import (
    SLICE_BYTES,
    make_arrow_udf,
    ship_library,
    iter_slice_bounds,
    to_struct_array,
)
from marginloom.operators.staging import stage

UNDETERMINED = "und"
SPAN_BYTES = 48

_NGRAM_ORDERS = (2, 4)
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_POOLED_SHARE = 0.01
# EM convergence tolerance: the largest allowed gap between a document's log likelihood and its maximum.
_TOLERANCE = 1e-3
_MAX_CACHED_LANGUAGES = 64


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities indexed by language, n-gram order and hash bucket. Uses at most 512 KB per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def span_likelihoods(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the log likelihood of each span under each language, and the number of spans in each row."""
        row_offsets = _row_byte_offsets(words)
        row_sizes = np.diff(row_offsets)
        n_spans = np.maximum(row_sizes // SPAN_BYTES, row_sizes > 0)
        span_starts = (
            np.repeat(row_offsets[:-1], n_spans)
            + positions_in_segments(n_spans) * SPAN_BYTES
        )
        log_likelihoods = np.zeros((len(span_starts), len(self.languages)))
        for order_idx, buckets in enumerate(_ngram_buckets(words)):
            buckets //= _NUM_BUCKETS // self.log_probabilities.shape[2]
            for lang_idx, log_probs in enumerate(self.log_probabilities[:, order_idx]):
                log_likelihoods[:, lang_idx] += np.add.reduceat(
                    log_probs.take(buckets), span_starts
                )
        return log_likelihoods, n_spans


def fit_language_model(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    model_bytes: int = 64 << 20,
) -> LanguageModel:
    """Fit a byte n-gram model on all documents that have a language label and at least one letter.

    Counts are pre-aggregated in each task before the shuffle, so a dominant language does not cause skew. Any number of
    languages is supported: if the tables would exceed ``model_bytes``, adjacent hash buckets are merged.
    """
    labelled_df = docs.select(
        column(lang_col).cast("string").alias("lang"),
        clean_text_column(text_col).alias("text"),
    )
    labelled_df = labelled_df.filter(col("lang").isNotNull())
    ship_library(docs.sparkSession)
    counts_df = labelled_df.mapInArrow(_count_ngrams, "lang string, cell int, n long")
    counts_df = stage(
        counts_df.groupBy("lang", "cell").agg(F.sum("n").alias("n")), "ngram_counts"
    )
    full_model_bytes = (
        counts_df.select("lang").distinct().count()
        * len(_NGRAM_ORDERS)
        * _NUM_BUCKETS
        * 4
    )
    bucket_shift = min(
        (max(full_model_bytes - 1, 0) // model_bytes).bit_length(), _BUCKET_BITS
    )
    counts = (
        counts_df.groupBy("lang", shiftright("cell", bucket_shift).alias("cell"))
        .agg(F.sum("n").cast("float").alias("n"))
        .groupBy("lang")
        .agg(collect_list(struct("cell", "n")).alias("cells"))
        .toArrow()
        .sort_by("lang")
    )
    frequencies = np.zeros(
        (counts.num_rows, len(_NGRAM_ORDERS), _NUM_BUCKETS >> bucket_shift), np.float32
    )
    for row, cells in zip(frequencies, counts["cells"]):
        row.flat[cells.values.field("cell").to_numpy()] = cells.values.field(
            "n"
        ).to_numpy()
    frequencies /= frequencies.sum(axis=2, keepdims=True)
    pooled = (frequencies.sum(axis=0) + 1 / _NUM_BUCKETS) / (len(frequencies) + 1)
    smoothed = (1 - _POOLED_SHARE) * frequencies + _POOLED_SHARE * pooled
    return LanguageModel(tuple(counts["lang"].to_pylist()), np.log(smoothed))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 40.0, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, a list of (lang, share) sorted by descending share.

    Each additional language must improve the log likelihood by ``penalty`` plus half the log of the span count.
    ``lang_pred`` is the language with the largest share, with ties broken by name. ``score`` is that share times the
    posterior probability of the language given its spans. Texts with no letters, and all texts if the model is empty,
    get ``und``, 0 and an empty list. Texts are not truncated, and no shuffle is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_languages(texts: pa.Array) -> pa.Array:
        return _identify_batch(texts, broadcast_model.value, penalty)

    return_schema = "lang_pred string, score double, languages array<struct<lang:string,share:double>>"
    # The UDF allocates a spans-by-languages matrix, so use smaller slices when there are many languages.
    slice_bytes = 1 + SLICE_BYTES // (1 + len(model.languages) // _MAX_CACHED_LANGUAGES)
    return with_struct_fields(
        docs,
        make_arrow_udf(
            docs.sparkSession, predict_languages, return_schema, slice_bytes
        )(clean_text_column(text_col)),
    )


def select_mixture(
    log_likelihoods: np.ndarray, n_spans: np.ndarray, penalty: float
) -> np.ndarray:
    """Select the best language set for each document from its span likelihoods, and return the proportions.

    The candidates are the best single language, then the top two, top three and so on by weight in a mixture of all
    languages. Every document must have at least one span.
    """
    doc_starts = sizes_to_offsets(n_spans)[:-1]
    relative_ll = log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    monolingual_ll = np.add.reduceat(relative_ll, doc_starts)
    shares = np.eye(relative_ll.shape[1])[monolingual_ll.argmax(axis=1)]
    best_scores = monolingual_ll.max(axis=1)
    penalties = penalty + np.log(n_spans) / 2

    # A mixture's relative log likelihood is at most 0, so most documents can skip EM entirely.
    ranks = np.zeros(shares.shape, int)
    for n_languages in range(2, relative_ll.shape[1] + 1):
        can_improve = best_scores < -penalties * (n_languages - 1)
        if not can_improve.any():
            break
        doc_idx = np.flatnonzero(can_improve)
        likelihoods = np.exp(
            np.maximum(relative_ll[np.repeat(can_improve, n_spans)], -600)
        )
        if n_languages == 2:
            full_mixture, _ = _run_em(
                likelihoods, n_spans[doc_idx], np.ones(ranks[doc_idx].shape)
            )
            ranks[doc_idx] = np.argsort(
                np.argsort(-full_mixture, axis=1, kind="stable"), axis=1
            )
        mixture, mixture_ll = _run_em(
            likelihoods, n_spans[doc_idx], ranks[doc_idx] < n_languages
        )
        penalised_ll = mixture_ll - penalties[doc_idx] * (n_languages - 1)
        improved = penalised_ll > best_scores[doc_idx]
        shares[doc_idx[improved]], best_scores[doc_idx[improved]] = (
            mixture[improved],
            penalised_ll[improved],
        )
    return shares


def _run_em(
    likelihoods: np.ndarray, n_spans: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's allowed languages, and return the proportions and their log likelihood.

    Each update multiplies every proportion by a factor. The largest factor bounds the remaining improvement, and a
    document has converged once that bound is within ``_TOLERANCE``. Standard EM is slow when most spans fit several
    languages, so each iteration also tries an overrelaxed step, whose size doubles while it beats the standard step
    (Salakhutdinov and Roweis, "Adaptive Overrelaxed Bound Optimization Methods", 2003).
    """

    def compute_mixture_likelihoods(mixtures: np.ndarray) -> np.ndarray:
        return np.maximum(
            (likelihoods * np.repeat(mixtures, n_spans, axis=0)).sum(axis=1), 1e-300
        )

    def sum_by_document(span_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(span_values, sizes_to_offsets(n_spans)[:-1])

    shares = allowed / allowed.sum(axis=1, keepdims=True)
    doc_ll = np.zeros(len(n_spans))
    active_docs = np.arange(len(n_spans))
    step_sizes = np.full(len(n_spans), 2.0)
    while len(active_docs):
        factors = (
            sum_by_document(
                likelihoods / compute_mixture_likelihoods(shares[active_docs])[:, None]
            )
            / n_spans[:, None]
            * (shares[active_docs] > 0)
        )
        standard = shares[active_docs] * factors
        # Clamp the overrelaxed step: multiplicative updates cannot recover a proportion that reaches zero.
        overrelaxed = standard * np.maximum(
            (factors / factors.max(axis=1, keepdims=True)) ** (step_sizes[:, None] - 1),
            1e-3,
        )
        overrelaxed /= overrelaxed.sum(axis=1, keepdims=True)
        standard_ll, overrelaxed_ll = (
            sum_by_document(np.log(compute_mixture_likelihoods(candidate)))
            for candidate in (standard, overrelaxed)
        )
        use_overrelaxed = overrelaxed_ll > standard_ll
        shares[active_docs], doc_ll[active_docs] = np.where(
            use_overrelaxed[:, None], overrelaxed, standard
        ), np.maximum(standard_ll, overrelaxed_ll)

        unconverged = n_spans * np.log(factors.max(axis=1)) > _TOLERANCE
        step_sizes = np.where(
            use_overrelaxed, step_sizes * 2, np.maximum(step_sizes / 4, 2)
        )[unconverged]
        active_docs, likelihoods, n_spans = (
            active_docs[unconverged],
            likelihoods[np.repeat(unconverged, n_spans)],
            n_spans[unconverged],
        )
    return shares, doc_ll


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    lang_names = pa.array([*model.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(model.languages)))
    score = np.zeros(len(texts))
    main_lang = np.full(len(texts), len(model.languages))
    if model.languages:
        texts_with_letters = pc.if_else(
            pc.match_substring_regex(texts, r"\p{L}"), texts, ""
        )
        log_likelihoods, n_spans = model.span_likelihoods(
            tokenize_words(texts_with_letters, keep_digits=False)
        )
        doc_idx = np.flatnonzero(n_spans)
        shares[doc_idx] = select_mixture(log_likelihoods, n_spans[doc_idx], penalty)
        main_lang[doc_idx] = shares[doc_idx].argmax(axis=1)
        score[doc_idx] = shares[doc_idx, main_lang[doc_idx]] * _main_language_posterior(
            log_likelihoods, n_spans[doc_idx], shares[doc_idx]
        )
    rows, lang_idx = np.nonzero(shares)
    order = np.lexsort((-shares[rows, lang_idx], rows))
    lang_shares = to_struct_array(
        lang=lang_names.take(lang_idx[order]), share=shares[rows, lang_idx][order]
    )
    offsets = sizes_to_offsets(np.count_nonzero(shares, axis=1)).astype(np.int32)
    return to_struct_array(
        lang_pred=lang_names.take(main_lang),
        score=np.clip(score, 0, 1),
        languages=pa.ListArray.from_arrays(offsets, lang_shares),
    )


def _main_language_posterior(
    log_likelihoods: np.ndarray, n_spans: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Return the posterior probability of each document's main language, given the spans assigned to that language."""
    doc_idx = segment_ids(n_spans)
    main_lang = shares.argmax(axis=1)
    is_main_span = (
        np.where(shares[doc_idx] > 0, log_likelihoods, -np.inf).argmax(axis=1)
        == main_lang[doc_idx]
    )
    # Each byte appears in several overlapping n-grams, so scale the evidence down to correct for overcounting.
    evidence = np.add.reduceat(
        log_likelihoods * is_main_span[:, None], sizes_to_offsets(n_spans)[:-1]
    ) / sum(_NGRAM_ORDERS)
    return np.exp(
        evidence[np.arange(len(main_lang)), main_lang]
        - np.logaddexp.reduce(evidence, axis=1)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, bounding task memory by flushing the least recently used language."""

    def flush_counts(lang: str) -> pa.RecordBatch:
        counts = counts_by_lang.pop(lang)
        cells = np.flatnonzero(counts).astype(np.int32)
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(cells)),
                "cell": cells,
                "n": counts.flat[cells],
            }
        )

    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            counts = counts_by_lang[lang] = counts_by_lang.pop(
                lang, np.zeros((len(_NGRAM_ORDERS), _NUM_BUCKETS), np.int64)
            )
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for start, end in iter_slice_bounds(texts):
                for order_idx, buckets in enumerate(
                    _ngram_buckets(tokenize_words(texts[start:end], keep_digits=False))
                ):
                    counts[order_idx] += np.bincount(buckets, minlength=_NUM_BUCKETS)
            if len(counts_by_lang) > _MAX_CACHED_LANGUAGES:
                yield flush_counts(next(iter(counts_by_lang)))
    yield from map(flush_counts, list(counts_by_lang))


def _ngram_buckets(words: WordBatch) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the n-gram ending at each byte. Texts are left-padded with spaces."""
    row_starts = _row_byte_offsets(words)[:-1][words.per_row > 0]
    ngrams = words.data.astype(np.uint32)
    prev_bytes = words.data
    for order in range(2, max(_NGRAM_ORDERS) + 1):
        prev_bytes = np.roll(prev_bytes, 1)
        prev_bytes[row_starts] = SPACE
        ngrams = ngrams << np.uint32(8) | prev_bytes
        if order in _NGRAM_ORDERS:
            yield (
                ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _BUCKET_BITS)
            ).astype(np.intp)


def _row_byte_offsets(words: WordBatch) -> np.ndarray:
    return np.append(words.starts, len(words.data))[sizes_to_offsets(words.per_row)]
