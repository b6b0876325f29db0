from __future__ import annotations

from collections import Counter

import pytest

from marginloom.llm.labelled import BITMAP_WORDS, prefilter_labelled
from tests.llm.odd_rows import frame, with_conflicting_columns


@pytest.mark.parametrize(("words", "most_passing"), [(BITMAP_WORDS, 520), (1, 20_000)])
def test_prefilter_keeps_all_labelled_documents_even_when_saturated(
    spark, words, most_passing
):
    docs = spark.range(-10_000, 10_000).toDF("doc_id")
    labels = spark.range(-10_000, 10_000, 40).selectExpr("int(id) AS doc_id")
    candidate_ids = {
        row.doc_id for row in prefilter_labelled(docs, labels, words=words).collect()
    }
    assert (
        candidate_ids >= set(range(-10_000, 10_000, 40))
        and len(candidate_ids) <= most_passing
    )


def test_prefilter_preserves_labelled_edge_case_rows(spark, odd_docs):
    docs = with_conflicting_columns(odd_docs, "word", "bits")
    labels = frame(spark, [(6,), (6,), (2**62 + 1,), (99,)], "doc_id long")
    filtered_df = prefilter_labelled(docs, labels)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {6: 2, 2**62 + 1: 1}
    assert prefilter_labelled(docs, labels.limit(0)).collect() == []
