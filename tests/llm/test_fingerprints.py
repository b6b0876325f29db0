from __future__ import annotations

import math
import struct
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marginloom.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_terms,
    fingerprint_texts,
    estimate_similarity,
)
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    frame,
    with_conflicting_columns,
    split_words,
)


def gamma_quantile(bin_index: int) -> float:
    """Return the Gamma(2, 1) quantile at the midpoint of one of 4,096 equal-probability bins, using bisection."""
    low, high = 0.0, 50.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if 1 - (1 + mid) * math.exp(-mid) < (bin_index + 0.5) / 4096
            else (low, mid)
        )
    return low


def reference_weighted_sample(weights: Counter, sample_index: int) -> int:
    candidates = []
    for term, weight in weights.items():
        seed = xxh64_intdigest(
            struct.pack("<Q", xxh64_intdigest(term.encode(), 42)), 42
        )
        bits = xxh64_intdigest(struct.pack("<i", sample_index), seed)
        r = gamma_quantile(bits % 4096)
        c = gamma_quantile((bits >> 12) % 4096)
        beta = (bits >> 24) % 2**24 / 2**24
        level = math.floor(math.log(weight) / r + beta)
        candidates.append(
            (
                c / (math.exp(r * (level - beta)) * math.exp(r)),
                (bits >> 48 ^ level) % 2**16,
            )
        )
    return min(candidates)[1]


def test_fingerprints_match_reference_sampler(spark):
    texts = [
        "one",
        "to be or not to be",
        "é😀 " * 300 + " ".join(f"w{n % 17 * n % 23}" for n in range(200)),
    ]
    fingerprints = fingerprint_texts(
        frame(spark, list(enumerate(texts)), "doc_id int, text string"), samples=8
    )
    for doc_id, fingerprint in fingerprints.collect():
        weights = Counter(split_words(texts[doc_id]))
        assert [value % 2**16 for value in fingerprint] == [
            reference_weighted_sample(weights, i) for i in range(8)
        ]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    cases = [
        ([1, 1], [4, 4]),
        ([1, 2, 3], [3, 2, 1]),
        ([0.1, 5, 0], [0.3, 4, 2]),
        ([1, 0], [0, 1]),
        ([2, 7], [2, 7]),
    ]
    rows = [
        (case, trial, side, f"{trial}/{term}", float(weight))
        for case, weight_pair in enumerate(cases)
        for trial in range(500)
        for side, weights in enumerate(weight_pair)
        for term, weight in enumerate(weights)
    ]
    terms = frame(
        spark, rows, "case int, trial int, side int, term string, weight double"
    )
    fingerprints = {
        tuple(row[:3]): row.fingerprint
        for row in fingerprint_terms(terms, terms.columns[:3], 16).collect()
    }
    for case, weight_pair in enumerate(cases):
        rate = np.mean(
            [
                np.equal(fingerprints[case, trial, 0], fingerprints[case, trial, 1])
                for trial in range(500)
            ]
        )
        assert rate == pytest.approx(
            np.minimum(*weight_pair).sum() / np.maximum(*weight_pair).sum(), abs=0.02
        )


def test_text_fingerprint_uses_word_counts_as_weights(spark, odd_docs):
    term_counts = [
        (n, *count)
        for n, row in enumerate(EDGE_CASE_DOCUMENTS)
        for count in Counter(split_words(row[1])).items()
    ]
    by_row = dict(
        fingerprint_terms(
            frame(spark, term_counts, "doc_id int, term string, weight int"), samples=8
        ).collect()
    )
    expected = Counter(
        (row[0], *by_row.get(n, [0] * 8)) for n, row in enumerate(EDGE_CASE_DOCUMENTS)
    )
    actual = fingerprint_texts(
        with_conflicting_columns(odd_docs, "fingerprint", "hashes", "key0"), samples=8
    ).collect()
    assert Counter((row.doc_id, *row.fingerprint) for row in actual) == expected


def test_ignores_invalid_and_duplicate_terms(spark):
    ignored = [
        (None, 1.0),
        ("b", None),
        ("c", 0.0),
        ("d", -1.0),
        ("e", float("nan")),
        ("f", float("inf")),
        ("a", 1.0),
    ]
    rows = [(1, "a", 2.0), (2, "a", 2.0), *((2, *term) for term in ignored)]
    first, second = fingerprint_terms(
        frame(spark, rows, "doc_id int, term string, weight double"), samples=8
    ).collect()
    assert first.fingerprint == second.fingerprint


def test_similarity_estimate_and_hex_encoding(spark):
    pair = frame(
        spark, [([1, -1, 3, 4], [1, 2, 3, 5])], "a array<smallint>, b array<smallint>"
    )
    assert tuple(
        pair.select(estimate_similarity("a", "b"), fingerprint_to_hex("a")).first()
    ) == (0.5, "0001ffff00030004")


def test_plan_has_one_exchange_and_no_python_udfs(spark, sample_dir, capsys):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    fingerprint_texts(docs, samples=2).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert fingerprint_texts(docs.limit(0), samples=2).collect() == []
