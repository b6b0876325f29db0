from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from marginloom.llm import counting, jobs
from marginloom.llm.definitions import SOURCE_AUDIT_SQL
from marginloom.llm.source_divergence import SCALE, audit_sources
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    frame,
    ascii_lower,
    prose,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows

SCHEMA = "lang string, source string, text string"


def reference_audit(
    rows: list[tuple], min_documents: int = 3, smoothing: int = 1, top_terms: int = 200
) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(counter: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counter[term] + smoothing for term in vocab)
        return {
            term: 1 + SCALE * (counter[term] + smoothing) // total for term in vocab
        }

    results = []
    for lang, by_source in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        shares = {
            source: compute_shares(counter, vocab)
            for source, counter in by_source.items()
        }
        overall = compute_shares(sum(by_source.values(), Counter()), vocab)
        for source, p in shares.items():
            others = {name: q for name, q in shares.items() if name != source}
            pairs = {
                name: sum((p[term] - q[term]) ** 2 // q[term] for term in vocab)
                for name, q in others.items()
            }
            overrepresented = [
                term
                for term in vocab
                if by_source[source][term] and p[term] > overall[term]
            ]
            terms = {
                term: (p[term] - overall[term]) ** 2 // overall[term]
                for term in overrepresented
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                results += [
                    (lang, source, part, item, value, rank)
                    for rank, (item, value) in enumerate(ranked, 1)
                ]
    return sorted(results)


def run_audit(docs, **options) -> list[tuple]:
    return sorted(map(tuple, audit_sources(docs, **options).collect()))


def test_job_matches_sql_definition(spark, sample_dir, corpus_sql):
    assert_same_rows(jobs.source_audit(spark, sample_dir), corpus_sql(SOURCE_AUDIT_SQL))


@pytest.mark.parametrize("tiling", [{}, {"sources_per_block": 3, "terms_per_tile": 40}])
def test_audit_matches_reference_regardless_of_tiling(spark, tiling):
    rng = random.Random(1)
    sources = ["hot"] * 5 + [f"s{n}" for n in range(10)]
    texts = [prose(n, n % 60, rng.choice(["abC", "bcé"])) for n in range(150)]
    rows = [(rng.choice("xy"), rng.choice(sources), text) for text in texts]
    options = {"min_documents": 2, "smoothing": 2, "top_terms": 7}
    assert run_audit(
        frame(spark, rows, SCHEMA), **options, **tiling
    ) == reference_audit(rows, **options)


def test_shares_are_exact_when_scaled_count_exceeds_int64(spark):
    rows = [
        ("x", "a", "one two two"),
        ("x", "b", "one one one two"),
        ("x", "c", "one two"),
    ]
    assert run_audit(frame(spark, rows, SCHEMA), smoothing=10**12) == reference_audit(
        rows, smoothing=10**12
    )


def test_handles_edge_case_rows_ties_and_sources_without_terms(spark):
    rows = [
        (lang, None if doc_id in (1, 6) else f"s{doc_id}", text)
        for doc_id, text, lang in EDGE_CASE_DOCUMENTS
    ]
    # Ties use UTF-8 byte order; in UTF-16 the emoji would sort before the ligature.
    rows += [("tied", source, "ﬁ 😀 Zz") for source in ("ﬁ", "😀", "")] + [
        ("tied", "other", "rest")
    ] * 3
    rows += [("bare", "a", "1 2 3"), ("bare", "b", None), ("alone", "a", "word word")]
    docs = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "term", "n", "p", "value", "rank", "item", "part"
    )
    actual = run_audit(docs)
    assert actual == reference_audit(rows)
    assert [
        row[3]
        for row in sorted(actual, key=lambda row: row[5])
        if row[:3] == ("tied", "", "term")
    ] == [
        "zz",
        "ﬁ",
        "😀",
    ]
    assert ("bare", "a", "pair", "b", 0, 1) in actual
    assert run_audit(docs.limit(0)) == []


def test_chunks_long_text_on_word_boundaries():
    text = ("Abc,dé  " * 400_000).encode()
    chunks = list(
        counting.iter_word_chunks(text, counting.build_translation_table("abcd"))
    )
    assert len(chunks) > 2
    assert sum(map(Counter, chunks), Counter()) == {
        b"abc": 400_000,
        "dé".encode(): 400_000,
    }


def test_flushes_partial_sums_when_buffer_is_full(monkeypatch):
    monkeypatch.setattr(counting, "_ROWS_IN_MEMORY", 20)
    tables = [pa.table({"key": [n % 50, n % 3], "n": [1, 2]}) for n in range(200)]
    rows = [
        row
        for batch in counting.partial_sum_by_key(tables, ["key"])
        for row in batch.to_pylist()
    ]
    totals = sum((Counter({row["key"]: row["n"]}) for row in rows), Counter())
    assert 50 < len(rows) < 400
    assert totals == Counter(n % 50 for n in range(200)) + Counter(
        [n % 3 for n in range(200)] * 2
    )
