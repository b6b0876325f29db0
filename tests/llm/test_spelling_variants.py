from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marginloom.llm import jobs
from marginloom.llm.definitions import SPELLING_GROUPS_SQL
from marginloom.llm.spelling_variants import (
    count_words,
    group_spelling_variants,
    link_variants,
)
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    frame,
    ascii_lower,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_variants(counts: dict[str, int], dominance: int = 2) -> dict[str, tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: other
        for word, other in top_neighbors.items()
        if counts[other] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return {
        w: (
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    }


def collect_by_word(variants_df) -> dict[str, tuple]:
    rows = variants_df.collect()
    assert len({row.word for row in rows}) == len(rows)
    return {row.word: tuple(row)[1:] for row in rows}


def run_link_variants(spark, counts: dict[str, int], **options) -> dict[str, tuple]:
    return collect_by_word(
        link_variants(
            frame(spark, list(counts.items()), "word string, n long"), **options
        )
    )


def test_job_matches_sql_definition(spark, sample_dir, corpus_sql):
    assert_same_rows(
        jobs.spelling_groups(spark, sample_dir), corpus_sql(SPELLING_GROUPS_SQL)
    )


@pytest.mark.parametrize("max_bucket", [2, 10_000])
def test_pairs_are_counted_once_regardless_of_bucket_splits(spark, max_bucket):
    rng = random.Random(3)
    words = {
        "".join(rng.choices("ab😀", [5, 3, 1], k=rng.randint(1, 9))) for _ in range(900)
    }
    words |= {
        "commonstart" + "".join(rng.choices("xyz", k=rng.randint(3, 5)))
        for _ in range(300)
    }
    words |= {f"ab{chr(0x4E00 + n)}ba" for n in range(40)}
    counts = {word: 2 ** rng.randint(0, 6) for word in sorted(words)}
    assert run_link_variants(
        spark, counts, max_bucket=max_bucket
    ) == reference_variants(counts)


def test_tie_breaking_dominance_factor_and_long_chains(spark):
    chain = {"q" * (5 + step): 3 * 2**step for step in range(40)}
    counts = {
        "house": 4,
        "mouse": 8,
        "éouse": 8,
        "louse": 7,
        "table": 5,
        "cable": 9,
        "hosue": 3,
    } | chain
    actual = run_link_variants(spark, counts)
    assert actual == reference_variants(counts)
    assert actual["house"] == ("mouse", "mouse", 4, 3, 8) and actual["table"] == (
        None,
        "table",
        5,
        1,
        None,
    )
    assert (
        actual["hosue"] == (None, "hosue", 3, 0, None)
        and actual["qqqqq"][1] == "q" * 44
    )
    with pytest.raises(ValueError, match="twice"):
        run_link_variants(spark, counts, dominance=1)


def test_long_words_are_compared_without_truncation(spark):
    stem = "ab" * 1500
    counts = {
        stem + "c": 9,
        stem + "d": 3,
        stem: 4,
        "c" + stem[1:] + "e": 3,
        stem[:130]: 3,
        stem[:129]: 8,
    }
    assert run_link_variants(spark, counts) == reference_variants(counts)


def test_chunked_comparison_detects_edit_at_any_position(spark):
    word = "abc" * 100_000
    neighbors = [
        word[1:],
        word[:8192] + "x" + word[8193:],
        word[:200_000] + "y" + word[200_000:],
    ]
    twice_edited = word[:160_000] + "z" + word[160_001:-1] + "z"
    actual = run_link_variants(
        spark, {word: 9, twice_edited: 3} | dict.fromkeys(neighbors, 3)
    )
    assert [actual[variant] == (word, word, 3, 1, 9) for variant in neighbors] == [
        True
    ] * 3
    assert (actual[word][3], actual[twice_edited][3]) == (3, 0)


def test_counts_all_words_in_edge_case_rows(spark, odd_docs):
    extra_rows = [(20, "ÉCOLE École×x école,école1école ǅungla", None)] * 2
    docs = odd_docs.union(
        frame(spark, extra_rows, "doc_id long, text string, lang string")
    )
    docs = with_conflicting_columns(docs, "word", "n", "root")
    counts = Counter(
        word
        for _, text, _ in EDGE_CASE_DOCUMENTS + extra_rows
        for word in re.findall("[a-zÀ-ÿ]+", ascii_lower(text))
    )
    assert (
        dict(count_words(docs).collect()) == counts
        and counts["école"] == 6
        and counts["École"] == 2
    )
    assert dict(count_words(docs, r"\p{L}").collect())["ǅungla"] == 2
    eligible_counts = {
        word: n for word, n in counts.items() if len(word) >= 5 and n >= 3
    }
    assert collect_by_word(group_spelling_variants(docs)) == reference_variants(
        eligible_counts
    )
    assert group_spelling_variants(docs.limit(0)).collect() == []
