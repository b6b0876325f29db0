from __future__ import annotations

import math
import string
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.sql.functions import col

from marginloom.llm import jobs
from marginloom.llm.buffers import count_hashed_words, hash_words, sizes_to_offsets
from marginloom.llm.labelled import sample_labelled_docs
from marginloom.llm.quality_classifier import (
    N_FEATURES,
    SparseFeatures,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    frame,
    with_conflicting_columns,
    split_words,
)
from tests.llm.plain_terms import reference_hash, reference_tokenize


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(1)
    model = QualityModel(np.array([0.3]), rng.normal(size=20), rng.normal(size=(4, 20)))
    indices = np.array([1, 4, 7, 19])
    values = rng.normal(size=4)
    interactions = sum(
        model.factors[:, indices[i]]
        @ model.factors[:, indices[j]]
        * values[i]
        * values[j]
        for i, j in combinations(range(4), 2)
    )
    logits, _ = model.logits(SparseFeatures(np.ones(4, int), indices, values, 2))
    assert logits == pytest.approx(
        [0.3, 0.3 + model.weights[indices] @ values + interactions]
    )


def reference_features(text: str) -> dict[int, float]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    chars = "".join(words)
    terms = Counter(
        reference_hash(word + b" ", 15) for word in reference_tokenize(text)
    )
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    repeated = {
        start + i
        for start, window in enumerate(windows)
        if windows.count(window) > 1
        for i in range(5)
    }
    char_classes = (
        "#*$%&|<>",
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
    )
    text_ratios = [
        (len(words), len(chars)),
        (len(lines), len(words)),
        *(
            (sum(char in char_class for char in chars), len(chars))
            for char_class in char_classes
        ),
        (len(lines) - len(set(lines)), len(lines)),
        (len(repeated), len(words)),
        (sum(left == right for left, right in pairwise(words)), len(words)),
        (terms.total() - len(terms), terms.total()),
    ]
    term_ratios = {
        N_FEATURES - 2**15 + term: (count, terms.total())
        for term, count in terms.items()
    }
    ratios = dict(enumerate(text_ratios)) | term_ratios
    return {
        index: math.sqrt(count / total)
        for index, (count, total) in ratios.items()
        if count
    }


def test_scores_match_reference_factorization_machine_end_to_end(spark):
    rng = np.random.default_rng(2)
    model = QualityModel(
        np.array([-0.2]),
        rng.normal(0, 0.5, N_FEATURES),
        rng.normal(0, 0.3, (3, N_FEATURES)),
    )
    texts = [
        "",
        "Été, été! 12 #tags & <b>more</b>",
        "buy now and save big\n \nbuy now and save big\nvery very cheap",
    ]
    for row in score_quality(
        frame(spark, [(text,) for text in texts], "text string"), model
    ).collect():
        x = reference_features(row.text)
        interactions = sum(
            model.factors[:, i] @ model.factors[:, j] * x[i] * x[j]
            for i, j in combinations(x, 2)
        )
        assert row.score == pytest.approx(
            1
            / (
                1
                + math.exp(0.2 - sum(model.weights[i] * x[i] for i in x) - interactions)
            )
        )


@settings(deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_word_hashing_is_independent_of_batching(texts):
    batched, (hashes, row_sizes) = count_hashed_words(pa.array(texts), 20), hash_words(
        pa.array(texts), 20, True
    )
    for row, (text, row_hashes) in enumerate(
        zip(texts, np.split(hashes, sizes_to_offsets(row_sizes)[1:-1], axis=1))
    ):
        single = count_hashed_words(pa.array([text]), 20)
        assert (
            row_hashes.tolist()
            == hash_words(pa.array([text]), 20, with_stems=True)[0].tolist()
        )
        assert batched.terms[batched.rows == row].tolist() == single.terms.tolist()
        assert batched.counts[batched.rows == row].tolist() == single.counts.tolist()


def test_word_hashing_ignores_case_and_punctuation():
    assert count_hashed_words(pa.array(["Été, «été» ÉTÉ!"]), 20).counts.tolist() == [3]


def test_per_class_recall_on_held_out_documents(spark, sample_dir, labels):
    rows = jobs.quality_scores(spark, sample_dir).collect()
    assert len(rows) == 1000 and all(
        row.predicted == (row.score >= 0.5) for row in rows
    )
    for quality in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and labels.get(row.doc_id, {}).get("quality") == quality
        ]
        assert np.mean([row.predicted == quality for row in held_out_rows]) >= 0.85


def test_learns_nonlinear_feature_interaction(spark):
    cases = [
        (word, site, (word == "red") == (site == "x"))
        for word in ("red", "tan")
        for site in ("x", "y")
    ]
    rows = [(n, *case) for n, case in enumerate(cases)]
    docs = frame(spark, rows, "doc_id long, text string, site string, ok boolean")
    model = fit_quality_model(docs, docs, "ok", metadata_cols=["site"])
    assert all(
        row.predicted == row.ok and abs(row.score - 0.5) > 0.3
        for row in score_quality(docs, model).collect()
    )


def test_scores_all_edge_case_rows(odd_docs):
    docs = with_conflicting_columns(odd_docs, "SCORE", "predicted", "inputs")
    labels = odd_docs.selectExpr("doc_id", "nullif(pmod(doc_id, 3), 2) AS quality")
    model = fit_quality_model(docs, labels, metadata_cols=["lang", "doc_id"], steps=20)
    rows = score_quality(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 and row["a.b c"] == "extra" for row in rows
    )
    assert len({row.score for row in rows if row.doc_id == 6}) == 1


def test_model_fit_on_empty_input_scores_one_half(odd_docs):
    model = fit_quality_model(
        odd_docs.limit(0), odd_docs.selectExpr("doc_id", "1 AS quality")
    )
    assert {row.score for row in score_quality(odd_docs, model).collect()} == {0.5}
    assert score_quality(odd_docs.limit(0), model).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(200).selectExpr(
        "id % 100 AS doc_id", "string(id) AS text", "1 AS quality"
    )
    samples = [
        sample_labelled_docs(
            docs.repartition(n), docs, col("text"), "doc_id", "quality", 10
        )
        for n in (1, 3)
    ]
    first, second = (sorted(sample.collect()) for sample in samples)
    assert len(first) == 10 and first == second


def test_sample_of_long_texts_respects_max_features(spark):
    docs = frame(
        spark,
        [(n, " ".join(f"w{n}x{k}" for k in range(100))) for n in range(30)],
        "doc_id long, text string",
    )
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    n_nonzero = [
        np.count_nonzero(fit_quality_model(docs, labels, max_features=limit).weights)
        for limit in (0, 550)
    ]
    assert n_nonzero[0] == 0 and 450 < n_nonzero[1] <= 550
