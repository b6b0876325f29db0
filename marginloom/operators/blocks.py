"""Document-level operations on bucketed lines.

A document whose lines are all in block 0 can be aggregated within its bucket. Only long documents, those with lines
outside block 0, need to be aggregated across buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from marginloom.operators.joins import (
    BLOCK_KEY,
    lookup_join,
    hint_merge_if_large,
    with_line_block,
)
from marginloom.operators.staging import stage


def long_documents(
    lines: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per block of each long document, with the per-``sale_doc_id`` aggregates from ``aggregate_fn``."""
    lines = with_line_block(lines)
    long_doc_ids = stage(
        lines.filter("NOT line_block <=> 0").select("sale_doc_id").distinct(),
        "long-documents",
    )
    long_doc_lines = lines.join(
        hint_merge_if_large(long_doc_ids), "sale_doc_id", "left_semi"
    )
    blocks = (
        long_doc_lines.select(*BLOCK_KEY).filter("line_block IS NOT NULL").distinct()
    )
    return hint_merge_if_large(
        stage(
            lookup_join(blocks, aggregate_fn(long_doc_lines), ["sale_doc_id"]),
            "long-document-blocks",
        )
    )


def expand_to_blocks(documents: DataFrame, long_doc_blocks: DataFrame) -> DataFrame:
    """Left-join documents to the ``long_documents`` output, one row per block. Unmatched documents get block 0."""
    return documents.join(long_doc_blocks, "sale_doc_id", "left").fillna(
        {"line_block": 0}
    )
