"""Toxicity severity scoring with cumulative-link ordinal regression.

All grades share one weighted sum over words and stems: P(grade > k) is the sigmoid of that sum minus the k-th of an
increasing series of thresholds (McCullagh, "Regression Models for Ordinal Data", 1980).

A text is graded by its highest-scoring passage: the maximum of the sum over a sliding window with a stride of one
word. This keeps surrounding benign text from diluting an insult, and keeps the small weights of benign words from
accumulating over a long text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    log,
    min_by,
    struct,
    try_divide,
    when,
)

from marginloom.llm.buffers import (
    NO_STEM,
    hash_words,
    lists_by_row,
    sizes_to_offsets,
    segment_ids,
)
from marginloom.llm.columns import clean_text_column, with_struct_fields
from marginloom.llm.labelled import sample_labelled_docs
from marginloom.llm.learning import minimise_lbfgs, sigmoid
from marginloom.llm.tasks import make_arrow_udf, to_struct_array
from marginloom.operators.staging import stage

_TERM_BITS = 31
# G-test critical values (one degree of freedom) at p = 0.01 and p = 1e-6.
_CANDIDATE_EVIDENCE_THRESHOLD = 6.63
_CERTAIN_EVIDENCE_THRESHOLD = 23.93
# Weights are quantised to this step so that sums are exact and a score does not depend on other texts in the batch.
_WEIGHT_STEP = 2.0**-20


@dataclass(frozen=True)
class SeverityModel:
    """Hashed words and stems with non-zero weight, their weights, and the thresholds between adjacent grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    passage_words: int

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > k) for each text and each grade k except the highest."""
        terms, word_counts = hash_words(texts, _TERM_BITS, with_stems=True)
        term_indices = (
            pc.index_in(pa.array(terms.ravel()), pa.array(self.terms, pa.int32()))
            .fill_null(-1)
            .to_numpy()
        )
        word_weights = (
            np.append(self.weights, 0)[term_indices].reshape(terms.shape).sum(axis=0)
        )
        # Weights are non-negative, so only passages that start at a word with non-zero weight need to be scored.
        starts = np.flatnonzero(word_weights)
        offsets = sizes_to_offsets(word_counts)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        prefix_sums = np.append(0, np.cumsum(word_weights[starts]))
        ends = np.searchsorted(
            starts, np.minimum(starts + self.passage_words, offsets[rows + 1])
        )
        latent = np.zeros(len(texts))
        np.maximum.at(latent, rows, prefix_sums[ends] - prefix_sums[:-1])
        return sigmoid(latent[:, None] - self.thresholds)


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    escalate_at: Sequence[int] = (),
    max_rows: int = 20_000,
    passage_words: int = 200,
    lasso: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SeverityModel:
    """Fit a severity model to the ordinal grades in ``label_col``: 0 for non-toxic, then 1, 2 and so on.

    For binary labels, ``escalate_at`` derives the grades: a flagged document moves up one grade for each of these
    thresholds reached by the count of high-confidence abusive words in its highest-scoring passage.

    The model is fitted on a sample of at most ``max_rows`` labelled documents. Spark selects all terms significantly
    associated with a grade above 0 and uses them to find the highest-scoring passage of ``passage_words`` words in each
    full text. Only the term counts for these passages are collected to the driver, where the ``lasso`` (L1) penalty
    prunes the terms. The passages are then reselected using the fitted weights, and the model is refitted. Null labels
    are ignored; if there are no labels, nothing is classified as toxic.
    """

    def hash_terms(texts: pa.Array) -> pa.Array:
        (words, stems), word_counts = hash_words(texts, _TERM_BITS, with_stems=True)
        rows = segment_ids(word_counts)
        return to_struct_array(
            words=lists_by_row(words, rows, len(texts)),
            stems=lists_by_row(stems, rows, len(texts)),
        )

    spark = docs.sparkSession
    sample = sample_labelled_docs(
        docs, labels, clean_text_column(text_col), id_col, label_col, max_rows
    )
    hashed_terms = make_arrow_udf(
        spark, hash_terms, "words array<int>, stems array<int>"
    )("inputs")
    sample = stage(
        with_struct_fields(sample, hashed_terms).drop("inputs"), "graded_sample"
    )
    label_table = sample.select("draw", "label").toArrow().sort_by("draw")
    base_grades = np.maximum(label_table["label"].to_numpy(), 0)

    def fit_on_top_passages(weighted_terms: DataFrame) -> SeverityModel:
        term_counts = _count_terms_in_top_passages(
            sample, weighted_terms, passage_words
        ).toArrow()
        term_counts = term_counts.sort_by(
            [("draw", "ascending"), ("term", "ascending")]
        )
        rows = np.searchsorted(
            label_table["draw"].to_numpy(), term_counts["draw"].to_numpy()
        )
        counts = term_counts["n"].to_numpy()
        terms, term_indices = np.unique(
            term_counts["term"].to_numpy(), return_inverse=True
        )
        n_abusive_words = np.bincount(
            rows, counts * term_counts["certain"].to_numpy(), len(base_grades)
        )
        grades = base_grades + (base_grades > 0) * np.searchsorted(
            sorted(escalate_at), n_abusive_words, side="right"
        )
        weights, thresholds = fit_cumulative_link(
            rows, term_indices, counts.astype(float), grades, len(terms), lasso
        )
        weights = np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP
        return SeverityModel(
            terms[weights > 0], weights[weights > 0], thresholds, passage_words
        )

    doc_terms = sample.selectExpr(
        "label", "explode(array_union(words, stems)) AS term"
    ).filter(col("term") != NO_STEM)
    candidates = stage(
        _select_candidate_terms(
            doc_terms, len(base_grades), int(np.count_nonzero(base_grades))
        ),
        "candidate_terms",
    )
    initial_model = fit_on_top_passages(candidates)
    fitted_weights = spark.createDataFrame(
        pa.table({"term": initial_model.terms, "weight": initial_model.weights})
    )
    return fit_on_top_passages(
        candidates.drop("weight")
        .join(fitted_weights, "term", "left")
        .fillna({"weight": 0.0})
    )


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``expected_severity``, ``grade_probabilities``, the median ``grade``, ``toxic_probability`` and ``toxic``.

    A document is toxic if P(grade > 0) is at least ``threshold``. Texts are scored in full, without a shuffle.
    Empty and null texts get the same score as any text with no abusive words.
    """

    def predict_severity(texts: pa.Array) -> pa.Array:
        exceedance_probs = model.exceedance(texts)
        grade_probs = -np.diff(exceedance_probs, prepend=1.0, append=0.0)
        offsets = np.arange(
            0, grade_probs.size + 1, grade_probs.shape[1], dtype=np.int32
        )
        return to_struct_array(
            expected_severity=exceedance_probs.sum(axis=1),
            grade_probabilities=pa.ListArray.from_arrays(offsets, grade_probs.ravel()),
            grade=(exceedance_probs >= 0.5).sum(axis=1, dtype=np.int32),
            toxic_probability=exceedance_probs[:, 0].copy(),
            toxic=exceedance_probs[:, 0] >= threshold,
        )

    return_type = (
        "expected_severity double, grade_probabilities array<double>, grade int, toxic_probability double, "
        "toxic boolean"
    )
    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, predict_severity, return_type)(
            clean_text_column(text_col)
        ),
    )


def fit_cumulative_link(
    rows: np.ndarray,
    cols: np.ndarray,
    values: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    lasso: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds on a sparse COO matrix by L1-penalised maximum likelihood."""
    n_grades = int(grades.max(initial=1)) + 1
    inner_grade_counts = np.bincount(grades, minlength=n_grades)[1:-1]
    scales = np.bincount(cols, values * values, n_features) ** -0.25

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features] * scales, np.cumsum(params[n_features:])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        # A grade's probability factorises into P(above its lower threshold), P(below its upper threshold)
        # and a factor that depends only on the gap between the two.
        weights, thresholds = unpack(params)
        latent = np.bincount(rows, weights[cols] * values, len(grades))
        bounds = np.concatenate(([-np.inf], thresholds, [np.inf]))
        lower_loss = np.logaddexp(0, bounds[grades] - latent)
        upper_loss = np.logaddexp(0, latent - bounds[grades + 1])
        gap_factors = -np.expm1(-np.diff(thresholds))
        loss = (
            (lower_loss + upper_loss).sum()
            - inner_grade_counts @ np.log(gap_factors)
            + lasso * weights.sum()
        )

        lower_grad = -np.expm1(-lower_loss)
        upper_grad = -np.expm1(-upper_loss)
        weight_grad = (
            np.bincount(cols, (upper_grad - lower_grad)[rows] * values, n_features)
            + lasso
        )
        threshold_grad = (
            np.bincount(grades, lower_grad, n_grades)[1:]
            - np.bincount(grades, upper_grad, n_grades)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] - np.append(
            0, inner_grade_counts * (1 / gap_factors - 1)
        )
        return loss, np.append(weight_grad * scales, gap_grad)

    gaps = np.ones(n_grades - 2)
    non_toxic_odds = (np.count_nonzero(grades == 0) + 1) / (
        np.count_nonzero(grades) + 0.1
    )
    initial_params = np.concatenate(
        (np.zeros(n_features), [np.log(non_toxic_odds)], gaps)
    )
    return unpack(
        minimise_lbfgs(
            objective,
            initial_params,
            lower=np.concatenate((np.zeros(n_features), [-np.inf], gaps / 100)),
        )
    )


def _count_terms_in_top_passages(
    sample: DataFrame, weighted_terms: DataFrame, passage_words: int
) -> DataFrame:
    """Return the count ``n`` of each candidate term in each document's passage with the highest total ``weight``."""
    passage_window = (
        Window.partitionBy("draw").orderBy("place").rangeBetween(0, passage_words - 1)
    )
    passage_score = F.sum(F.round(col("weight") / _WEIGHT_STEP)).over(passage_window)
    top_passage_start = min_by("place", struct(-col("heat"), "place")).over(
        Window.partitionBy("draw")
    )
    return (
        sample.selectExpr(
            "draw",
            "size(words) AS n_words",
            "posexplode(concat(words, stems)) AS (place, term)",
        )
        .join(weighted_terms, "term")
        .withColumn("place", col("place") % col("n_words"))
        .withColumn("heat", passage_score)
        .withColumn("start", top_passage_start)
        .filter(col("place").between(col("start"), col("start") + passage_words - 1))
        .groupBy("draw", "term", "certain")
        .agg(count("*").alias("n"))
    )


def _select_candidate_terms(
    doc_terms: DataFrame, n_docs: int, n_flagged: int
) -> DataFrame:
    """Select terms that pass a G-test and are at least twice as frequent in flagged documents as in the rest.

    The initial ``weight`` is a smoothed log of that ratio. ``certain`` marks whole words (not stems) that almost never
    occur in unflagged documents.
    """

    def g_test_term(observed: Column, term_total: Column, label_total: int) -> Column:
        ratio_to_expected = try_divide(observed * n_docs, term_total * label_total)
        return when(observed > 0, observed * log(ratio_to_expected)).otherwise(0)

    flagged, clean = col("flagged"), col("clean")
    n_clean = n_docs - n_flagged
    doc_freq = flagged + clean
    g_statistic = 2 * (
        g_test_term(flagged, doc_freq, n_flagged)
        + g_test_term(clean, doc_freq, n_clean)
        + g_test_term(n_flagged - flagged, n_docs - doc_freq, n_flagged)
        + g_test_term(n_clean - clean, n_docs - doc_freq, n_clean)
    )
    return (
        doc_terms.groupBy("term")
        .agg(
            count_if(col("label") > 0).alias("flagged"),
            count_if(col("label") <= 0).alias("clean"),
        )
        .filter(flagged * n_clean >= 2 * clean * n_flagged)
        .withColumn("evidence", g_statistic)
        .filter(col("evidence") >= _CANDIDATE_EVIDENCE_THRESHOLD)
        .selectExpr(
            "term",
            f"ln(1 + flagged * {n_clean} / ((clean + 1) * {n_flagged + 1})) AS weight",
            f"term % 2 = 0 AND evidence >= {_CERTAIN_EVIDENCE_THRESHOLD} AND flagged >= 20 * clean AS certain",
        )
    )
