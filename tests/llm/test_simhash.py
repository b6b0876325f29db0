from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.sql.functions import col, current_timestamp, expr
from xxhash import xxh64_intdigest

from marginloom.llm import jobs
from marginloom.llm.components import connected_components
from marginloom.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    compute_simhashes,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from marginloom.llm.skew import skew_lookup_join, salted_lookup_join
from tests.llm.odd_rows import (
    EDGE_CASE_TEXTS,
    frame,
    with_conflicting_columns,
    split_words,
)


def plain_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[start : start + 4] for start in range(len(words) - 3)] or [
        words
    ] * bool(words)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for low, high in (sorted(map(find_root, edge)) for edge in edges):
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


@settings(deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_simhashes_match_reference(texts):
    assert compute_simhashes(pa.array(texts), 4).view(np.uint64).tolist() == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize("depth", [0, 1, 2])
def test_every_four_bit_difference_is_ignored_by_some_mask(depth):
    shared_mask = 0
    for _ in range(depth):
        shared_mask = build_covering_masks(4, shared_mask)[7]
    free_bits = [
        1 << position for position in range(64) if not shared_mask >> position & 1
    ]
    differences = np.fromiter(map(sum, combinations(free_bits, 4)), np.uint64)
    masks = np.array(build_covering_masks(4, shared_mask)).view(np.uint64)
    assert len(masks) == 31 and (differences[:, None] & masks == 0).any(axis=1).all()
    assert (np.bitwise_count(~masks) < len(free_bits)).all()


@pytest.mark.parametrize("max_bucket", [16, 4096])
def test_splitting_oversized_buckets_preserves_connectivity(spark, max_bucket):
    rng = random.Random(0)
    flips = [
        sum(1 << bit for bit in rng.sample(range(0, 63, 3), rng.randint(0, 9)))
        for _ in range(400)
    ]
    simhashes = sorted({-0x1234_5678_9ABC_DEF0 ^ flip for flip in flips})
    edges = build_fingerprint_edges(
        frame(spark, [(value,) for value in simhashes], "print long"), 4, max_bucket
    ).collect()
    expected = reference_connected_components(
        [(a, b) for a, b in combinations(simhashes, 2) if (a ^ b).bit_count() <= 4]
    )
    assert (
        reference_connected_components(edges) == expected
        and 0 < len(expected) < len(simhashes) - 1
    )


def test_connected_components_of_chain_and_star_graphs_across_partitions(
    spark, sql_settings
):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = random.Random(1).sample(range(-500, 500), 600)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 1500))]
    edges += [(7000, 7000), (8000, 8001), (8001, 8000)]
    actual = connected_components(
        frame(spark, [*edges, (None, 1)], "a long, b long").repartition(8)
    )
    assert sorted(actual.collect()) == sorted(
        reference_connected_components(edges).items()
    )


def test_job_matches_all_pairs_comparison(spark, sample_dir, documents):
    simhashes = {doc["doc_id"]: plain_simhash(doc["text"]) for doc in documents}
    roots = reference_connected_components(
        [
            (a, b)
            for a, b in combinations(simhashes, 2)
            if (simhashes[a] ^ simhashes[b]).bit_count() <= 4
        ]
    )
    expected = [
        (doc_id, f"{value:016x}", roots.get(doc_id, doc_id))
        for doc_id, value in simhashes.items()
    ]
    assert sorted(jobs.simhash_groups(spark, sample_dir).collect()) == sorted(expected)


def test_groups_edge_case_rows(odd_docs):
    rows = find_near_duplicate_groups(
        with_conflicting_columns(odd_docs, "fingerprint", "component_id", "node")
    ).collect()
    assert Counter(
        (row.doc_id, row.component_id) for row in rows if row.doc_id != row.component_id
    ) == {
        (2, 1): 1,
        (3, 1): 1,
        (6, -(2**62)): 2,
    }
    assert find_near_duplicate_groups(odd_docs.limit(0)).collect() == []


def test_deduplication_keeps_one_row_per_group(odd_docs):
    docs = with_conflicting_columns(odd_docs.union(odd_docs), "rank", "row_key")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 4, 5, 7, 7, None, -(2**62), 2**62 + 1, 11]
    )


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    rows = [
        (1, "the same few words", source) for source in ("north", "south", "null", None)
    ]
    rows += [(2, None, "north"), (2, "", "north")]
    forward_df, reversed_df = (
        frame(spark, ordered, "doc_id long, text string, source string").withColumn(
            "tags", expr("map('a', 1)")
        )
        for ordered in (rows, rows[::-1])
    )
    deduped = sorted(drop_near_duplicates(forward_df).collect())
    assert deduped == sorted(drop_near_duplicates(reversed_df).collect()) and [
        row.doc_id for row in deduped
    ] == [1, 2]


def test_nondeterministic_column_does_not_cause_row_loss(spark):
    docs = frame(
        spark,
        [(1, "one text"), (2, "one text"), (3, "another")],
        "doc_id long, text string",
    )
    deduped_df = drop_near_duplicates(docs.withColumn("loaded_at", current_timestamp()))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]


def test_skew_and_salted_joins_match_left_join(spark):
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 100 THEN 1 WHEN id < 290 THEN id % 9 END AS key"
    )
    lookup_df = spark.range(7).selectExpr("id AS key", "id * 10 AS value")
    expected = Counter(skewed_df.join(lookup_df, "key", "left").collect())
    assert (
        Counter(
            skew_lookup_join(
                skewed_df,
                lookup_df.selectExpr("*", "key = 1 AS n"),
                "key",
                "n",
                hot_keys=2,
            ).collect()
        )
        == expected
    )
    assert (
        Counter(
            salted_lookup_join(
                skewed_df, lookup_df, "key", col("id"), rows_per_salt=30
            ).collect()
        )
        == expected
    )
