from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginloom.llm import jobs
from marginloom.llm.quality_rules import (
    QualityRule,
    apply_cutoffs,
    calibrate_cutoffs,
    add_quality_metrics,
    max_allowed_failures,
    upper_risk_bound,
)
from marginloom.llm.text_statistics import compute_text_statistics
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    frame,
    with_conflicting_columns,
    split_words,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated = {
        start + i
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    EDGE_CASE_TEXTS
    | st.lists(
        st.lists(st.sampled_from(["a ", "b ", "a\n"]), min_size=8).map("".join),
        min_size=1,
    )
)
def test_counts_match_reference(texts):
    counts = compute_text_statistics(pa.array(texts))
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == [
        reference_counts(text) for text in texts
    ]


@pytest.mark.parametrize("trials", [0, 58, 59, 400])
def test_max_allowed_failures_matches_exact_binomial_test(trials):
    def binomial_cdf(failures: int) -> float:
        return sum(
            math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
            for k in range(failures + 1)
        )

    max_failures = max_allowed_failures(trials, 0.05, 0.05)
    assert binomial_cdf(max_failures) <= 0.05 < binomial_cdf(max_failures + 1)


def test_risk_bound_matches_clopper_pearson():
    assert upper_risk_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100))
    assert upper_risk_bound(5, 100, 0.025) == pytest.approx(0.11283, abs=1e-5)


def test_selects_best_cutoff_within_risk_bound_per_stratum(spark):
    strata = {
        "prose": [(300, 0, 1), (50, 20, 0)],
        "code": [(270, 0, 1), (30, 30, 1), (200, 20, 0), (50, 80, 0)],
        "too few for four tests": [(80, 0, 1), (50, 80, 0)],
        None: [(300, 10, 1), (50, 11, 0)],
    }
    rows = [
        (lang, symbols, label)
        for lang, groups in strata.items()
        for n, symbols, label in groups
        for _ in range(n)
    ]
    rows = [(n, *row) for n, row in enumerate(rows)]
    metrics_df = frame(
        spark, rows, "doc_id long, lang string, n_symbols long, quality int"
    )
    metrics_df = metrics_df.selectExpr("*", "100L AS n_words", "false AS base_failed")
    rules = [QualityRule("symbols", "n_symbols", "n_words", (0.5, 0.1, 0.05))]
    cutoffs = calibrate_cutoffs(metrics_df, metrics_df, rules=rules)
    assert {
        row.stratum: (row.cutoffs, row.good_rejected, row.bad_rejected)
        for row in cutoffs.collect()
    } == {
        "prose": ({"symbols": 0.1}, 0, 50),
        "code": ({"symbols": 0.5}, 0, 50),
        "too few for four tests": ({}, 0, 0),
        None: ({"symbols": 0.1}, 0, 50),
    }
    assert all(row.risk_bound <= 0.05 for row in cutoffs.collect())
    rejected = (
        apply_cutoffs(metrics_df, cutoffs, rules=rules).filter("NOT kept").collect()
    )
    assert Counter((row.lang, *row.failed_rules) for row in rejected) == {
        (lang, "symbols"): 50 for lang in ("prose", "code", None)
    }


def test_job_counts_match_reference_and_cutoffs_keep_good_documents(
    spark, sample_dir, documents, labels
):
    rows = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    for doc in documents:
        row, counts = rows[doc["doc_id"]], reference_counts(doc["text"])
        assert tuple(row[name] for name in BASE_COUNTS) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.kept and row.base_failed)
    cutoff_rejected_labels = [
        labels[n]["quality"]
        for n in labels
        if not (rows[n].kept or rows[n].base_failed)
    ]
    assert (
        cutoff_rejected_labels.count(0) >= 10 and cutoff_rejected_labels.count(1) == 0
    )


@pytest.mark.parametrize("n_rows", [0, len(EDGE_CASE_DOCUMENTS)])
def test_edge_case_rows_are_filtered_by_base_rules_only(odd_docs, n_rows):
    metrics_df = add_quality_metrics(
        with_conflicting_columns(
            odd_docs.limit(n_rows), "kept", "N_WORDS", "stratum", "calibration"
        )
    )
    cutoffs = calibrate_cutoffs(
        metrics_df,
        odd_docs.selectExpr("doc_id", "nullif(pmod(doc_id, 3), 2) AS quality"),
    )
    rows = apply_cutoffs(metrics_df, cutoffs).collect()
    assert len(rows) == n_rows
    for row in rows:
        assert tuple(row[name] for name in BASE_COUNTS) == reference_counts(row.text)
        assert row.kept == (row.n_words >= 10) and row.calibration == "extra"
