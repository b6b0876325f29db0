from __future__ import annotations

import math

import numpy as np
import pytest

from marginloom.llm import jobs
from marginloom.llm.learning import sigmoid
from marginloom.llm.toxicity import (
    SeverityModel,
    fit_cumulative_link,
    fit_severity_model,
    score_toxicity,
)
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    frame,
    prose,
    with_conflicting_columns,
)
from tests.llm.plain_terms import reference_hash, reference_tokenize


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.7, (20_000, 3))
    weights = np.array([2.0, 0.8, 0.0])
    thresholds = np.array([1.0, 2.5, 4.5])
    grades = (
        rng.random((20_000, 1)) < sigmoid((counts @ weights)[:, None] - thresholds)
    ).sum(axis=1)
    rows, cols = np.nonzero(counts)
    fitted = fit_cumulative_link(
        rows, cols, counts[rows, cols].astype(float), grades, 3, lasso=0.5
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


@pytest.mark.parametrize(
    ("label_col", "escalate_at"), [("severity", ()), ("flag", (4, 12))]
)
def test_grades_are_predicted_for_unseen_texts(spark, label_col, escalate_at):
    # The texts are synthetic; "zork" is a placeholder for an insult.
    rows = [
        (n, f"{prose(n, 30)}{' Zork!' * (0, 2, 6, 20)[n % 4]}", n % 4, int(n % 4 > 0))
        for n in range(400)
    ]
    rows.append((401, f"{prose(0, 50_000)} zork zork", 1, 1))
    docs = frame(spark, rows, "doc_id long, text string, severity int, flag int")
    model = fit_severity_model(
        docs, docs.filter("doc_id < 300"), label_col, escalate_at=escalate_at
    )
    assert (np.diff(model.thresholds) > 0).all()
    for row in score_toxicity(docs.filter("doc_id >= 300"), model).collect():
        assert (row.grade, row.toxic) == (row.severity, row.flag == 1)
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert row.expected_severity == pytest.approx(
            np.dot(row.grade_probabilities, range(4))
        )
        assert row.expected_severity == pytest.approx(row.severity, abs=0.2)


def test_holdout_recall_and_false_positive_rate(spark, sample_dir, labels):
    docs, labels_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_severity_model(
        docs, labels_df.filter("doc_id % 4 > 0"), escalate_at=jobs.SEVERITY_STEPS
    )
    rows = [
        row
        for row in score_toxicity(docs.filter("doc_id % 4 = 0"), model).collect()
        if row.doc_id in labels
    ]
    assert (
        np.mean([row.toxic for row in rows if not labels[row.doc_id]["toxic"]]) <= 0.03
    )
    assert (
        np.mean(
            [
                row.toxic
                for row in rows
                if labels[row.doc_id]["toxic"] and row.lang == "en"
            ]
        )
        >= 0.75
    )


def test_scores_match_brute_force_search_for_most_toxic_passage(spark):
    def hash_terms(word: bytes) -> list[int]:
        return [
            reference_hash(word + b" ", 31) & ~1,
            *([reference_hash(word[:4], 31) | 1] if len(word) > 4 else []),
        ]

    texts = [None, "Ab!", *(prose(n, 5 * n, "abÉ") for n in range(1, 12))]
    vocabulary = sorted(
        {
            term
            for word in reference_tokenize(" ".join(texts[1:]))
            for term in hash_terms(word)
        }
    )[::3]
    weights = dict(zip(vocabulary, np.random.default_rng(0).random(len(vocabulary))))
    model = SeverityModel(
        np.array(vocabulary),
        np.array(list(weights.values())),
        np.array([1.0, 2.5]),
        passage_words=7,
    )
    for row in score_toxicity(
        frame(spark, [(text,) for text in texts], "text string"), model
    ).collect():
        word_scores = [
            sum(weights.get(term, 0) for term in hash_terms(word))
            for word in reference_tokenize(row.text)
        ]
        max_score = max(
            (sum(word_scores[start : start + 7]) for start in range(len(word_scores))),
            default=0,
        )
        tail_probs = [
            1 / (1 + math.exp(threshold - max_score)) for threshold in (1.0, 2.5)
        ]
        assert (row.toxic_probability, row.expected_severity) == pytest.approx(
            (tail_probs[0], sum(tail_probs))
        )


def test_learns_large_toxic_vocabulary(spark):
    # Four-character codes are placeholders for insults.
    insults = [f"{n:04x}" for n in range(2500)]
    rows = [
        (n, f"{insults[n % 2500] if n < 7500 else 'some'} text{n}", int(n < 7500))
        for n in range(30_000)
    ]
    docs = frame(spark, rows, "doc_id long, text string, toxic int")
    model = fit_severity_model(docs, docs, max_rows=30_000)
    unseen_df = frame(
        spark, [(f"well {word}",) for word in [*insults, "nice"]], "text string"
    )
    assert score_toxicity(unseen_df, model).filter("toxic").count() == 2500


def test_long_document_is_flagged_only_when_it_contains_toxic_text(
    spark, sample_dir, documents, labels
):
    model = jobs.train_severity_model(spark, sample_dir)
    texts_by_label = [
        [
            doc["text"]
            for doc in documents
            if labels.get(doc["doc_id"], {}).get("toxic") == n
        ]
        for n in (0, 1)
    ]
    clean_texts = (texts_by_label[0] * 4)[:1000]
    toxic_text = next(text for text in texts_by_label[1] if 500 < len(text) < 2000)
    texts = [
        (0, "\n".join(clean_texts)),
        (1, "\n".join([*clean_texts[:500], toxic_text, *clean_texts[500:]])),
    ]
    scored_df = score_toxicity(frame(spark, texts, "doc_id long, text string"), model)
    assert len(clean_texts) == 1000 and dict(
        scored_df.select("doc_id", "toxic").collect()
    ) == {0: False, 1: True}


def test_job_grades_every_document(spark, sample_dir):
    rows = jobs.toxicity_grades(spark, sample_dir).collect()
    assert len(rows) == 1000 and all(
        row.toxic == (row.grade > 0) and 0 <= row.expected_severity <= 3 for row in rows
    )


@pytest.mark.parametrize(
    "label", ["nullif(pmod(doc_id, 3), 2)", "0", "CAST(NULL AS int)"]
)
def test_grades_all_edge_case_rows(odd_docs, label):
    docs = with_conflicting_columns(odd_docs, "toxic", "Grade", "term")
    model = fit_severity_model(docs, odd_docs.selectExpr("doc_id", f"{label} AS toxic"))
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.toxic_probability <= 1 for row in rows
    )
    assert "doc_id" in label or not any(row.toxic for row in rows)
    assert score_toxicity(docs.limit(0), model).collect() == []
