"""Near-duplicate detection using SimHash and locality-sensitive hashing (LSH) with no false negatives.

Assign each bit position a non-zero vector of r + 1 bits. For every non-zero vector v, build a mask from the positions
whose vector has an odd inner product with v. For any r positions, some v is orthogonal to all of them, so two
fingerprints that differ only at those positions match under its mask (Pagh, "Locality-sensitive Hashing without False
Negatives", 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
)
from xxhash import xxh64_intdigest

from marginloom.llm.buffers import (
    SPACE,
    binary_array,
    flatten,
    sizes_to_offsets,
    segment_ids,
    positions_in_segments,
    split_on_spaces,
)
from marginloom.llm.columns import column, columns_except, clean_text_column
from marginloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from marginloom.llm.skew import skew_lookup_join
from marginloom.llm.tasks import make_arrow_udf, ship_library
from marginloom.operators.staging import stage

SEED = 42
MAX_BUCKET_SIZE = 4096

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)
_WHITESPACE_TO_SPACE = np.where(
    np.isin(np.arange(256), range(0x09, 0x0E)), SPACE, np.arange(256)
).astype(np.uint8)
_MAX_EDGES_IN_MEMORY = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = MAX_BUCKET_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, signed 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id in the
    document's connected component, including its own, and is null only if all those ids are null. Texts with no words
    have fingerprint 0 and are connected like any other. Fingerprints are deduplicated before the search, so the number
    of exact duplicates does not affect it. See ``build_fingerprint_edges`` for ``max_bucket``.
    """
    fingerprints = _fingerprint_docs(docs, column(id_col), text_col, shingle_words)
    members = stage(
        _cluster_fingerprints(fingerprints, max_distance, max_bucket), "members"
    )
    components = members.groupBy("root").agg(
        F.min("first").alias("component_id"), count("*").alias("size")
    )
    labelled = skew_lookup_join(
        members, stage(components.filter("size > 1"), "groups"), "root", "size"
    )
    labelled = labelled.filter("copies > 1 OR component_id IS NOT NULL").selectExpr(
        "node", "copies", "coalesce(component_id, first) AS component_id"
    )
    return skew_lookup_join(
        fingerprints, stage(labelled, "labelled"), "node", "copies"
    ).select(
        col("id").alias(id_col),
        col("node").alias("fingerprint"),
        coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by a digest of the text and then
    by the remaining columns, so the result does not depend on input order.
    """
    doc_id = column(id_col)
    dedup_key = unhex(
        sha2(concat(to_json(struct(doc_id)), clean_text_column(text_col)), 256)
    ).alias("key")
    sort_key = struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), dedup_key)
    members = _cluster_fingerprints(
        _fingerprint_docs(docs, sort_key, text_col, shingle_words),
        max_distance,
        MAX_BUCKET_SIZE,
    )
    representative_keys = (
        members.groupBy("root").agg(F.min("first").alias("first")).select("first.key")
    )

    tiebreaker = to_json(
        struct(*columns_except(docs, [text_col]), column(text_col).isNull())
    )
    keyed_docs = docs.select(
        dedup_key, struct("*").alias("row"), tiebreaker.alias("others")
    )
    deduplicated = keyed_docs.groupBy("key").agg(min_by("row", "others").alias("row"))
    return deduplicated.join(representative_keys, "key", "left_semi").select("row.*")


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of the XXH64 hashes of its shingles.

    Text is split on ASCII whitespace and A to Z are lowercased. A shingle is its words joined by spaces, weighted by
    its number of occurrences. A text shorter than ``shingle_words`` words forms a single shingle.
    """
    raw, offsets = flatten(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    data, starts, n_words = split_on_spaces(_WHITESPACE_TO_SPACE.take(raw), offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    row_ids = segment_ids(n_shingles)
    shingle_starts = sizes_to_offsets(n_words)[row_ids] + positions_in_segments(
        n_shingles
    )
    words = pc.binary_slice(binary_array(data, np.append(starts, len(data))), 0, -1)
    parts = [
        words.take(pa.array(shingle_starts + n, mask=n_words[row_ids] <= n))
        for n in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(*parts, b" ", null_handling="skip").to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(row_ids)
    )

    bin_offsets, bit_counts = row_ids * 256, []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        bit_counts.append(
            np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
            @ _BYTE_TO_BITS
        )
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def build_covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Build masks extending ``base_mask`` so that any ``max_distance`` bits outside it are all unset in some mask."""
    dimension = max_distance + 1
    # Sort unit vectors first so that every mask gains a bit even when few free positions remain.
    vectors = sorted(
        range(1, 1 << dimension),
        key=lambda vector: (vector.bit_count() > 1, -vector.bit_count()),
    )
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    masks = (
        base_mask
        | sum(
            1 << bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    )
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Build edges with the same connected components as all distinct fingerprint pairs within ``max_distance`` bits.

    Fingerprints that match under a mask share a bucket, where they are compared by Hamming distance. A bucket larger
    than ``max_bucket`` is never collected. Its members can differ only outside its mask, so it is split with a new
    covering family over those bits until every bucket fits. Each split halves the free bits and loses no pairs.
    """
    if max_bucket < 2**max_distance:
        raise ValueError(
            f"A bucket must be allowed to hold at least {2**max_distance} fingerprints."
        )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_find_bucket_edges(batch["members"], max_distance)),
                ["node", "root"],
            )

    ship_library(fingerprints.sparkSession)
    entries = fingerprints.toDF("node").withColumn(
        "mask", explode(lit(build_covering_masks(max_distance)))
    )
    small_buckets = []
    while True:
        entries = entries.withColumn("key", expr("node & mask"))
        bucket_sizes = stage(
            entries.groupBy("mask", "key").count().filter("count > 1"), "buckets"
        )
        members = stage(entries.join(bucket_sizes, ["mask", "key"]), "bucket_members")
        is_oversized = col("count") > max_bucket
        buckets = (
            members.filter(~is_oversized)
            .groupBy("mask", "key")
            .agg(collect_list("node").alias("members"))
        )
        small_buckets.append(buckets.select("members"))
        # Safe to collect: the number of masks depends only on the distance, not on the data.
        masks_to_split = [
            row.mask
            for row in bucket_sizes.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not masks_to_split:
            return (
                reduce(DataFrame.union, small_buckets)
                .mapInArrow(find_partition_edges, EDGE_SCHEMA)
                .distinct()
            )
        mask_families = pa.table(
            {
                "mask": masks_to_split,
                "finer": [
                    build_covering_masks(max_distance, mask) for mask in masks_to_split
                ],
            }
        )
        entries = members.filter(is_oversized).join(
            broadcast(members.sparkSession.createDataFrame(mask_families)), "mask"
        )
        entries = entries.selectExpr("node", "explode(finer) AS mask").distinct()


def _fingerprint_docs(
    docs: DataFrame, doc_id: Column, text_col: str, shingle_words: int
) -> DataFrame:
    """Return each document's ``id`` and its fingerprint as ``node``."""

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(compute_simhashes(texts, shingle_words))

    fingerprint = make_arrow_udf(docs.sparkSession, simhash, "long")(
        clean_text_column(text_col)
    )
    return stage(
        docs.select(doc_id.alias("id"), fingerprint.alias("node")), "fingerprints"
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum id (``first``), count (``copies``) and component ``root``."""
    nodes = stage(
        fingerprints.groupBy("node").agg(
            F.min("id").alias("first"), count("*").alias("copies")
        ),
        "distinct",
    )
    roots = connected_components(
        build_fingerprint_edges(nodes.select("node"), max_distance, max_bucket)
    )
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_bucket_edges(
    buckets: pa.Array, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs in each bucket, one offset at a time, and return a spanning forest of the matches."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    indices = np.arange(len(members))
    n_following = np.repeat(sizes, sizes) - 1 - positions_in_segments(sizes)
    edges = [(members[:0], members[:0])]
    n_new_edges = 0
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[n_following[indices] >= offset]
        left = members[indices]
        right = members[indices + offset]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        edges.append((left[is_match], right[is_match]))
        n_new_edges += np.count_nonzero(is_match)
        if n_new_edges > _MAX_EDGES_IN_MEMORY:
            edges = [contract_to_stars(*np.hstack(edges))]
            n_new_edges = 0
    return contract_to_stars(*np.hstack(edges))
