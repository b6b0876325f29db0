from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from marginloom.llm import jobs
from marginloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    select_mixture,
)
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    frame,
    prose,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "abcdef", "bb": "defghi", "cc": "ghiäöß"}


def test_adds_second_language_only_when_gain_exceeds_penalty():
    strong_first = [0.0, -50, -50]
    strong_second = [-50.0, 0, -50]
    weak_third = [-3.0, -50, 0]
    spans = np.array(
        [strong_first] * 7
        + [strong_second] * 3
        + [strong_first] * 9
        + [weak_third]
        + [[0.0, 0, 0]]
    )
    shares = select_mixture(spans, np.array([10, 10, 1]), penalty=40)
    assert shares == pytest.approx(np.array([[0.7, 0.3, 0], [1, 0, 0], [1, 0, 0]]))


def reference_mixture(spans: np.ndarray, penalty: float) -> np.ndarray:
    """Run EM to convergence on every language subset and return the mixture with the best penalized likelihood."""
    likelihoods, (n_spans, n_languages), candidates = np.exp(spans), spans.shape, []
    for subset in (
        combo
        for size in range(n_languages)
        for combo in combinations(range(n_languages), size + 1)
    ):
        shares = np.isin(range(n_languages), subset) / len(subset)
        prev_shares = np.zeros(n_languages)
        while np.abs(shares - prev_shares).max() > 1e-9:
            prev_shares = shares
            shares = (likelihoods * shares / (likelihoods @ shares)[:, None]).mean(
                axis=0
            )
        cost = (len(subset) - 1) * (penalty + np.log(n_spans) / 2)
        candidates.append((np.log(likelihoods @ shares).sum() - cost, shares.tolist()))
    return np.array(max(candidates)[1])


def test_mixture_matches_exhaustive_search():
    rng, docs = np.random.default_rng(0), []
    for n_spans in rng.integers(1, 150, 25):
        languages = rng.choice(4, n_spans, p=rng.dirichlet(np.full(4, 0.4)))
        signal_strength = rng.choice([0.0, 15.0], (n_spans, 1))
        docs.append(
            rng.normal(0, 0.3, (n_spans, 4)) + signal_strength * np.eye(4)[languages]
        )
    shares = select_mixture(
        np.concatenate(docs), np.array([len(doc) for doc in docs]), penalty=20
    )
    assert shares == pytest.approx(
        np.array([reference_mixture(doc, 20) for doc in docs]), abs=1e-3
    )
    assert set(np.count_nonzero(shares, axis=1)) >= {1, 2, 3}


@pytest.mark.parametrize("ambiguous", [900, 50_000])
def test_proportions_converge_when_most_spans_are_ambiguous(ambiguous):
    spans = np.array([[0.0, 0]] * ambiguous + [[0.0, -50]] * 55 + [[-50.0, 0]] * 5)
    assert select_mixture(spans, np.array([len(spans)]), 40)[0] == pytest.approx(
        [55 / 60, 5 / 60], abs=1e-3
    )


def test_breaks_language_ties_alphabetically(spark):
    docs = frame(
        spark,
        [(lang, prose(1, 50)) for lang in ("zz", "bb", "mm")],
        "lang string, text string",
    )
    for row in identify_languages(docs, fit_language_model(docs)).collect():
        assert (row.lang_pred, row.score) == ("bb", pytest.approx(1 / 3))


def test_model_supports_hundreds_of_languages_within_size_limit(spark):
    alphabets = {
        f"l{n:03}": "".join(chr(0x4E00 + 3 * n + k) for k in range(3))
        for n in range(300)
    }
    texts = (
        [(lang, prose(seed, 60, letters)) for lang, letters in alphabets.items()]
        for seed in (1, 2)
    )
    train_df, test_df = (
        frame(spark, rows, "lang string, text string") for rows in texts
    )
    model = fit_language_model(train_df, model_bytes=16 << 20)
    assert len(model.languages) == 300 and model.log_probabilities.nbytes <= 16 << 20
    assert identify_languages(test_df, model).filter("lang = lang_pred").count() == 300


def test_recovers_proportions_of_mixed_language_documents(spark):
    examples = [(lang, prose(1, 5000, letters)) for lang, letters in ALPHABETS.items()]
    train_df = frame(spark, examples, "lang string, text string")
    mixtures = [{"bb": 1.0}, {"aa": 0.7, "bb": 0.3}, {"bb": 0.6, "aa": 0.3, "cc": 0.1}]
    texts = [
        " ".join(
            prose(2, int(1000 * share), ALPHABETS[lang]) for lang, share in mix.items()
        )
        for mix in mixtures
    ]
    docs = frame(spark, list(enumerate(texts)), "doc_id long, text string")
    for row in identify_languages(docs, fit_language_model(train_df)).collect():
        expected = mixtures[row.doc_id]
        assert [entry.lang for entry in row.languages] == list(
            expected
        ) and row.lang_pred == row.languages[0].lang
        assert dict(row.languages) == pytest.approx(expected, abs=0.04)
        assert row.score == pytest.approx(row.languages[0].share)


def test_accuracy_on_held_out_documents(spark, sample_dir, documents):
    rows = jobs.document_languages(spark, sample_dir).collect()
    langs = {doc["doc_id"]: doc["lang"] for doc in documents}
    assert (
        len(rows) == 1000
        and np.mean(
            [row.lang_pred == langs[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_texts_without_letters_are_undetermined(odd_docs):
    docs = with_conflicting_columns(odd_docs, "score", "lang_pred", "cell")
    model = fit_language_model(docs)
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {
        row.doc_id
        for row in rows
        if (row.lang_pred, row.score, row.languages) == ("und", 0, [])
    } == {1, 2, 3, 11}
    assert {row.lang_pred for row in rows} == {"aa", "bb", "und"}
    assert (
        identify_languages(docs.filter("doc_id = 1"), model).first().lang_pred == "und"
    )


def test_model_fit_on_empty_input_predicts_undetermined(odd_docs):
    model = fit_language_model(odd_docs.limit(0))
    assert {row.lang_pred for row in identify_languages(odd_docs, model).collect()} == {
        "und"
    }
    assert identify_languages(odd_docs.limit(0), model).collect() == []
