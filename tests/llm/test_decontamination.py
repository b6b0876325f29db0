"""All benchmark items and documents in these tests are synthetic."""

from __future__ import annotations

import math
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marginloom.llm import jobs
from marginloom.llm.decontamination import (
    BLOCK_BYTES,
    ItemBlock,
    LeakThresholds,
    decontaminate,
    summarize_leaks_by_item,
)
from marginloom.llm.definitions import CONTAMINATION_REPORT_SQL
from marginloom.llm.passage_routing import (
    MAX_FILTER_CELLS,
    MAX_KEY_FILTER_CELLS,
    route_passages,
    split_by_bloom_filter,
)
from marginloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    frame,
    ascii_lower,
    prose,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows

ITEMS = "item_id long, text string"
DOCS = "doc_id long, text string"
SEQUENCES = st.text("abc", max_size=14)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(
    text: str | None, items: list[tuple], window: int = 10, coverage: float = 1
) -> tuple[set, list]:
    """Return the positions of contaminated words and the IDs of the matching benchmark items."""
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        size = min(window, math.ceil(coverage * len(item_words)))
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return hit_positions, sorted(str(item_id) for item_id in item_ids - {None})


@given(st.lists(SEQUENCES, max_size=5), SEQUENCES)
def test_automaton_finds_longest_match_ending_at_each_position(sequences, text):
    automaton = SuffixAutomaton(sequences)
    longest = {
        end: max(
            (
                n
                for n in range(1, end + 1)
                if any(text[end - n : end] in seq for seq in sequences)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    }
    assert {end: length for end, length, _ in automaton.matches(text, 1)} == {
        e: n for e, n in longest.items() if n
    }
    assert len(automaton.depth) <= 1 + 2 * sum(map(len, sequences))


@given(
    st.lists(SEQUENCES, max_size=6),
    st.text("abcd", max_size=30),
    st.integers(1, 6),
    st.sampled_from([0.5, 1]),
)
def test_flags_exactly_the_words_in_matching_windows(sequences, text, window, coverage):
    items = [(str(n), " ".join(sequence)) for n, sequence in enumerate(sequences)]
    block = ItemBlock(
        [(item_id, item.encode()) for item_id, item in items],
        LeakThresholds(window, coverage),
    )
    leaks = block.leaks_in(letter.encode() for letter in text)
    hit_positions = [pos for start, end in leaks.runs for pos in range(start, end)]
    assert (set(hit_positions), leaks.item_ids) == reference_contamination(
        " ".join(text), items, window, coverage
    )
    assert hit_positions == sorted(set(hit_positions))


def test_job_matches_sql_definition(spark, sample_dir, corpus_sql):
    expected = corpus_sql(CONTAMINATION_REPORT_SQL)
    assert 0 < sum(expected["contaminated"].to_pylist()) < expected.num_rows / 4
    assert_same_rows(jobs.contamination_report(spark, sample_dir), expected)


def test_removes_leaks_ignoring_case_and_punctuation(spark):
    items = frame(
        spark,
        [(10, "What is the boiling point of water?"), (9, "Née Curie"), (8, "?!")],
        ITEMS,
    )
    texts = [
        "😀 Quiz night, part one of many: THE boiling-point of... Water! And née, CURIE won it all again.",
        "what is the boiling point of water today",
        "The boiling point is of water, Curie née.",
    ]
    rows = (
        decontaminate(frame(spark, list(enumerate(texts)), DOCS), items, window_words=4)
        .orderBy("doc_id")
        .collect()
    )
    assert [texts[0][start:end] for start, end in rows[0].spans] == [
        "THE boiling-point of... Water",
        "née, CURIE",
    ]
    assert [
        (row.n_words, row.n_hit, row.longest_match, row.item_ids, row.clean_text)
        for row in rows
    ] == [
        (
            19,
            7,
            5,
            ["10", "9"],
            "😀 Quiz night, part one of many: \n! And \n won it all again.",
        ),
        (8, 7, 7, ["10"], ""),
        (8, 0, 0, [], texts[2]),
    ]


def test_multi_block_result_matches_single_block(spark):
    rng = random.Random(5)

    def random_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B", "é", "1"], k=n_words))

    items = [(n % 25, random_text(rng.randint(3, 12))) for n in range(30)]
    texts = [random_text(rng.randint(0, 80)) for _ in range(60)] + [
        f"x y z {items[0][1]} x y z " * 2
    ] * 1100
    docs = frame(spark, list(enumerate(texts)), DOCS)
    benchmark = frame(spark, items, ITEMS)
    single_block, multi_block = (
        decontaminate(docs, benchmark, window_words=5, block_bytes=size)
        .orderBy("doc_id")
        .collect()
        for size in (BLOCK_BYTES, 250)
    )
    assert single_block == multi_block
    for row in single_block[:61]:
        hit_positions, item_ids = reference_contamination(row.text, items, 5)
        assert (row.n_hit, row.item_ids) == (len(hit_positions), item_ids)
        clean_words = [
            word
            for pos, word in enumerate(tokenize_words(row.text))
            if pos not in hit_positions
        ]
        assert tokenize_words(row.clean_text) == (
            clean_words if 2 * len(hit_positions) <= row.n_words else []
        )


def test_multi_block_matches_single_block_on_sample_with_item_coverage(
    spark, sample_dir
):
    docs, items = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    single_block, multi_block = (
        decontaminate(
            docs, items, window_words=13, item_coverage=0.25, block_bytes=size
        )
        .orderBy("doc_id")
        .collect()
        for size in (BLOCK_BYTES, 1000)
    )
    assert single_block == multi_block and any(row.n_hit for row in single_block)


@pytest.mark.parametrize("max_cells", [MAX_FILTER_CELLS, 1])
def test_routes_passages_only_to_matching_blocks_even_with_saturated_filter(
    spark, max_cells
):
    items = [
        (n, " ".join(f"item{n}word{pos}" for pos in range(30)).encode())
        for n in range(20)
    ]
    texts = [(n, prose(n, 200).encode()) for n in range(50)] + [
        (50, b"So: ITEM7word4, item7word5 item7word6. The end")
    ]
    inputs = frame(spark, texts, "key long, text binary"), frame(
        spark, items, "block long, text binary"
    )
    ((key, first_word, words, block),) = route_passages(
        *inputs, LeakThresholds(3, 1).window_size, max_cells
    ).collect()
    assert (key, block) == (50, 7) and words.split()[1 - first_word :][:3] == items[7][
        1
    ].split()[4:7]


@pytest.mark.parametrize(
    "max_cells, most_suspects", [(MAX_KEY_FILTER_CELLS, 101), (1, 1001)]
)
def test_bloom_filter_split_preserves_rows_without_false_negatives_even_when_saturated(
    spark, max_cells, most_suspects
):
    keys = [*range(1000), 0]
    df = frame(spark, [(key,) for key in keys], "key long")
    splits = split_by_bloom_filter(df, df.filter("key % 10 = 0"), max_cells)
    candidate_keys, clean_keys = (
        [row.key for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_keys + clean_keys) == sorted(keys)
    assert all(key % 10 for key in clean_keys) and len(candidate_keys) <= most_suspects


def test_leak_summary_lists_every_item_with_document_count(spark):
    items = [
        (1, "red fox"),
        (1, "blue hen"),
        (2, "grey owl"),
        (3, None),
        (None, "red fox"),
        (4, "fox"),
    ]
    texts = [
        (7, "A red fox and a blue hen."),
        (5, "blue hen"),
        (5, "blue hen"),
        (None, "fox"),
        (9, None),
    ]
    docs = with_conflicting_columns(frame(spark, texts, DOCS), "item_id", "doc", "leak")
    benchmark = frame(spark, items, ITEMS)
    findings = decontaminate(docs, benchmark)
    assert sorted(summarize_leaks_by_item(findings, benchmark).collect()) == [
        ("1", 3, 5),
        ("2", 0, None),
        ("3", 0, None),
        ("4", 2, 7),
    ]
    assert {
        row.n_documents
        for row in summarize_leaks_by_item(findings.limit(0), benchmark).collect()
    } == {0}


def test_leak_totals_by_item_match_totals_by_document(spark, sample_dir, corpus_sql):
    by_item = jobs.leaked_items(spark, sample_dir).collect()
    assert sum(row.n_documents for row in by_item) == sum(
        corpus_sql(CONTAMINATION_REPORT_SQL)["n_items"].to_pylist()
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 150])
def test_handles_edge_case_documents_and_items(spark, odd_docs, block_bytes):
    suffix = " ".join(prose(10, 60_000).split()[-12:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, None),
        (3, ""),
        (None, prose(6, 10)),
        (4, "ONE"),
        (4, "12 34"),
        (5, "😀"),
    ]
    docs = with_conflicting_columns(
        odd_docs, "n_hit", "Spans", "leaks", "item_id", "salt", "salts"
    )
    benchmark = with_conflicting_columns(frame(spark, items, ITEMS), "bucket")
    rows = decontaminate(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and {row.leaks for row in rows} == {
        "extra"
    }
    for row in rows:
        hit_positions, item_ids = reference_contamination(row.text, items)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(tokenize_words(row.text)),
            len(hit_positions),
            item_ids,
        )
    assert {row.doc_id: row.n_hit for row in rows if row.item_ids} == {
        4: 1,
        5: 1,
        11: 2,
        2**62 + 1: 12,
    }
    assert (
        decontaminate(docs.limit(0), benchmark, block_bytes=block_bytes).collect() == []
    )


def test_empty_benchmark_leaves_text_unchanged(spark, odd_docs):
    rows = decontaminate(odd_docs, frame(spark, [], ITEMS)).collect()
    assert all(
        (row.n_hit, row.spans, row.clean_text) == (0, [], row.text or "")
        for row in rows
    )
