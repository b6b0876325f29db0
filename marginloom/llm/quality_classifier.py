"""A factorisation machine that scores document quality.

Each feature has a linear weight and a latent vector. Each pair of features in a document contributes the product of
their values times the dot product of their vectors. The sum over all pairs equals half of (the square of the sum minus
the sum of the squares), so scoring is linear in the number of features (Rendle, "Factorization Machines", 2010).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    log2,
    pmod,
    signum,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from marginloom.llm.buffers import count_hashed_words, lists_by_row, segment_ids
from marginloom.llm.columns import column, clean_text_column, with_struct_fields
from marginloom.llm.labelled import sample_labelled_docs
from marginloom.llm.learning import Adagrad, sigmoid
from marginloom.llm.tasks import make_arrow_udf, to_struct_array
from marginloom.llm.text_statistics import compute_text_statistics
from marginloom.operators.staging import stage

WORD_HASH_BITS = 15
METADATA_SLOTS = 1024

# Text structure ratios, as (numerator, denominator) pairs of statistic names.
_RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_lines", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_stutters", "n_words"),
    ("n_reused_terms", "n_terms"),
)
_METADATA_OFFSET = len(_RATIO_FEATURES)
_WORD_OFFSET = _METADATA_OFFSET + METADATA_SLOTS
N_FEATURES = _WORD_OFFSET + (1 << WORD_HASH_BITS)


class SparseFeatures(NamedTuple):
    """A sparse feature matrix with ``n_rows`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    n_rows: int


@dataclass
class QualityModel:
    """Factorisation machine parameters: a bias, a weight per feature, and a row of ``factors`` per latent dimension."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    metadata_cols: tuple[str, ...] = ()

    def logits(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and its value-weighted sum of latent vectors, which the gradient reuses."""
        rows, indices, values, n_rows = features
        feature_terms = self.weights.take(indices) * values
        factor_sums = np.zeros((len(self.factors), n_rows))
        for dimension, factor in enumerate(self.factors):
            scaled = factor.take(indices) * values
            factor_sums[dimension] = np.bincount(rows, scaled, n_rows)
            feature_terms -= scaled * scaled / 2
        return (
            self.bias
            + np.bincount(rows, feature_terms, n_rows)
            + (factor_sums * factor_sums).sum(axis=0) / 2,
            factor_sums,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    metadata_cols: Sequence[str] = (),
    rank: int = 8,
    max_rows: int = 10_000,
    max_features: int = 20_000_000,
    steps: int = 600,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a classifier that predicts a positive label from a document's words, structure and ``metadata_cols``.

    Training uses a random sample of at most ``max_rows`` labelled documents, truncated to at most ``max_features``
    non-zero features in total (eight bytes each). Spark extracts features from the full texts, and mini-batch gradient
    descent then runs in the calling process. Null labels are ignored; with no labels, every score is 0.5.
    Numeric metadata is bucketed by order of magnitude, other metadata is categorical, and null is its own category.
    """

    def extract_feature_lists(texts: pa.Array, metadata_indices: pa.Array) -> pa.Array:
        rows, indices, values, n_rows = extract_features(texts, metadata_indices)
        order = np.argsort(rows, kind="stable")
        return to_struct_array(
            indices=lists_by_row(indices[order].astype(np.int32), rows[order], n_rows),
            values=lists_by_row(values[order].astype(np.float32), rows[order], n_rows),
        )

    inputs = struct(
        clean_text_column(text_col).alias("text"),
        _metadata_feature_indices(docs, metadata_cols).alias("slots"),
    )
    sample_df = sample_labelled_docs(docs, labels, inputs, id_col, label_col, max_rows)
    features_udf = make_arrow_udf(
        docs.sparkSession,
        extract_feature_lists,
        "indices array<int>, values array<float>",
    )
    features_df = stage(
        with_struct_fields(sample_df, features_udf("inputs.text", "inputs.slots")).drop(
            "inputs"
        ),
        "examples",
    )
    sample_keys, feature_counts = (
        features_df.select("draw", size("indices")).toArrow().sort_by("draw").columns
    )
    keys_over_limit = sample_keys.to_numpy()[
        np.cumsum(feature_counts.to_numpy()) > max_features
    ]
    examples = (
        features_df.filter(col("draw") < int(keys_over_limit[0]))
        if len(keys_over_limit)
        else features_df
    ).toArrow()
    model = QualityModel(
        np.zeros(1),
        np.zeros(N_FEATURES),
        np.zeros((rank, N_FEATURES)),
        tuple(metadata_cols),
    )
    if examples.num_rows:
        _run_gradient_descent(
            model, examples.sort_by("draw").combine_chunks().to_batches()[0], steps
        )
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of a positive label, and ``predicted``, which is 1 if the score is at least 0.5.

    Full texts are scored without a shuffle. An empty or null text is scored using only the bias and its metadata.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_quality(texts: pa.Array, metadata_indices: pa.Array) -> pa.Array:
        score = sigmoid(
            broadcast_model.value.logits(extract_features(texts, metadata_indices))[0]
        )
        return to_struct_array(score=score, predicted=(score >= 0.5).astype(np.int32))

    score_udf = make_arrow_udf(
        docs.sparkSession, predict_quality, "score double, predicted int"
    )
    return with_struct_fields(
        docs,
        score_udf(
            clean_text_column(text_col),
            _metadata_feature_indices(docs, model.metadata_cols),
        ),
    )


def extract_features(texts: pa.Array, metadata_indices: pa.Array) -> SparseFeatures:
    """Extract square roots of the structure ratios, one-hot metadata, and L2-normalised hashed word features."""
    n_rows = len(texts)
    word_rows, terms, counts = count_hashed_words(texts, WORD_HASH_BITS)
    n_terms = np.bincount(word_rows, counts, n_rows)
    stats = compute_text_statistics(texts) | {
        "n_terms": n_terms,
        "n_reused_terms": np.bincount(word_rows, counts - 1, n_rows),
    }
    ratios = np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator in _RATIO_FEATURES
        ]
    )
    ratio_rows, ratio_indices = np.nonzero(ratios)
    flat_metadata = metadata_indices.flatten().to_numpy()
    return SparseFeatures(
        np.concatenate(
            (
                ratio_rows,
                segment_ids(metadata_indices.value_lengths().to_numpy()),
                word_rows,
            )
        ),
        np.concatenate(
            (ratio_indices, _METADATA_OFFSET + flat_metadata, _WORD_OFFSET + terms)
        ),
        np.sqrt(
            np.concatenate(
                (
                    ratios[ratio_rows, ratio_indices],
                    np.ones(len(flat_metadata)),
                    counts / n_terms[word_rows],
                )
            )
        ),
        n_rows,
    )


def _metadata_feature_indices(docs: DataFrame, metadata_cols: Sequence[str]) -> Column:
    def hash_feature(col_name: str) -> Column:
        value = column(col_name)
        if isinstance(docs.schema[col_name].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        return pmod(xxhash64(lit(col_name), value), METADATA_SLOTS)

    return array(*map(hash_feature, metadata_cols)).cast("array<int>")


def _run_gradient_descent(
    model: QualityModel, examples: pa.RecordBatch, steps: int, batch_size: int = 32
) -> None:
    """Minimise the log loss in place, with a small L2 penalty on the features present in each mini-batch."""
    rng = np.random.default_rng(0)
    model.factors += rng.normal(0, 0.02, model.factors.shape)
    bias_optimiser = Adagrad(model.bias, 0.5)
    weight_optimiser = Adagrad(model.weights, 1.0)
    factor_optimiser = Adagrad(model.factors, 0.1)
    for _ in range(steps):
        batch = examples.take(rng.integers(examples.num_rows, size=batch_size))
        rows = segment_ids(batch["indices"].value_lengths().to_numpy())
        indices = batch["indices"].flatten().to_numpy()
        values = batch["values"].flatten().to_numpy()
        logits, factor_sums = model.logits(
            SparseFeatures(rows, indices, values, batch_size)
        )
        errors = (sigmoid(logits) - (batch["label"].to_numpy() > 0)) / batch_size

        active_features, inverse = np.unique(indices, return_inverse=True)
        linear_grads = errors[rows] * values
        interaction_grads = np.stack(
            [
                np.bincount(
                    inverse, linear_grads * factor_sum[rows], len(active_features)
                )
                for factor_sum in factor_sums
            ]
        )
        self_interaction_coefs = np.bincount(
            inverse, linear_grads * values, len(active_features)
        )
        bias_optimiser.step(errors.sum())
        weight_optimiser.step(
            np.bincount(inverse, linear_grads, len(active_features))
            + 1e-5 * model.weights[active_features],
            active_features,
        )
        factor_optimiser.step(
            interaction_grads
            + (1e-4 - self_interaction_coefs) * model.factors[:, active_features],
            active_features,
        )
