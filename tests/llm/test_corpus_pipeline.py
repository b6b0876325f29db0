from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from marginloom.llm import jobs
from marginloom.operators.staging import stage
from tests.llm.odd_rows import frame, with_conflicting_columns


def test_stages_drop_expected_documents_and_preserve_columns(
    spark, sample_dir, labels, odd_docs
):
    edge_case_docs = odd_docs.selectExpr("doc_id + 5000 AS doc_id", "text", "lang")
    docs = jobs.read_table(spark, sample_dir, "documents").unionByName(
        edge_case_docs, allowMissingColumns=True
    )
    docs = with_conflicting_columns(docs, "kept", "toxic", "n_words", "length")
    input_rows = docs.collect()
    columns = docs.columns
    dropped_by_stage = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, sample_dir), name)
        output_rows = docs.collect()
        assert docs.columns == columns and set(output_rows) < set(input_rows)
        dropped_by_stage[name], input_rows = (
            set(input_rows) - set(output_rows),
            output_rows,
        )

    def mean_dropped_label(stage_name: str, label: str) -> float:
        return np.mean(
            [
                labels[row.doc_id][label]
                for row in dropped_by_stage[stage_name]
                if row.doc_id in labels
            ]
        )

    assert (
        mean_dropped_label("quality_rules", "quality") < 0.25
        and mean_dropped_label("toxicity", "toxic") > 0.95
    )
    assert {5001, 5002, 5003, 5004} <= {
        row.doc_id for row in dropped_by_stage["quality_rules"]
    }
    assert len({row.text for row in output_rows}) == len(output_rows) > 650
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir).collect()
    assert sum(row.piece == 0 for row in pieces) == len(output_rows)
    assert all(
        len(row.token_ids) == 4 * row.length <= 4 * (2048 - row.offset)
        for row in pieces
    )


def test_toxicity_filter_keeps_long_non_toxic_document(
    spark, sample_dir, documents, labels
):
    non_toxic_texts = [
        doc["text"]
        for doc in documents
        if labels.get(doc["doc_id"], {}).get("toxic") == 0
    ]
    long_doc = frame(
        spark,
        [(1, "\n".join((non_toxic_texts * 4)[:1000]))],
        "doc_id long, text string",
    )
    assert corpus_pipeline.drop_toxic(spark, long_doc, sample_dir).count() == 1


def test_blank_texts_are_deduplicated_and_empty_texts_pack_as_one_token(
    spark, sample_dir
):
    docs = frame(
        spark,
        [(3, None), (4, ""), (5, " "), (6, "four words of text")],
        "doc_id long, text string",
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.drop_near_duplicates(
            spark, docs, sample_dir
        ).collect()
    } == {3, 6}
    pieces = corpus_pipeline.pack(
        spark, docs.filter("doc_id < 5"), sample_dir
    ).collect()
    assert sorted((row.doc_id, row.length, row.token_ids) for row in pieces) == [
        (3, 1, bytes(4)),
        (4, 1, bytes(4)),
    ]


def test_empty_corpus_produces_no_sequences(spark, sample_dir, tmp_path):
    for table_name in ("documents", "labels"):
        jobs.read_table(spark, sample_dir, table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_checkpointed_output_matches_direct_run(
    spark, sample_dir, tmp_path, capsys
):
    corpus_pipeline.main([sample_dir, str(tmp_path)])
    stage_names, row_counts, paths = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    assert stage_names == ("quality_rules", "toxicity", "near_duplicates", "packing")
    assert 1000 > int(row_counts[0]) > int(row_counts[1]) > int(row_counts[2])
    checkpointed_rows, direct_rows = (
        sorted(pieces.drop("sequence_id", "offset").collect())
        for pieces in (
            spark.read.parquet(paths[-1]),
            corpus_pipeline.run(spark, sample_dir),
        )
    )
    assert checkpointed_rows == direct_rows and len(checkpointed_rows) == int(
        row_counts[-1]
    )


def test_failed_run_resumes_and_new_documents_invalidate_checkpoints(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_filter_stage(name: str, condition: str):
        def transform(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, transform

    def append_rows(table_name: str, *doc_ids: int) -> None:
        frame(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long").write.mode(
            "append"
        ).parquet(f"{tmp_path}/{table_name}.parquet")

    def run_and_count_rows(last_condition: str) -> list[int]:
        started_stages.clear()
        stages = [
            make_filter_stage("first", "doc_id > 1"),
            make_filter_stage("last", last_condition),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return [
            checkpoint.rows
            for checkpoint in corpus_pipeline.run_with_checkpoints(
                spark, str(tmp_path), f"{tmp_path}/out"
            ).values()
        ]

    append_rows("documents", 1, 2, 3)
    append_rows("labels")
    with pytest.raises(Exception, match="stopped midway"):
        run_and_count_rows("assert_true(doc_id < 3, 'stopped midway') IS NULL")
    assert (run_and_count_rows("doc_id > 3"), started_stages) == ([2, 0], ["last"])
    assert (run_and_count_rows("doc_id > 3"), started_stages) == ([2, 0], [])
    append_rows("documents", 4)
    assert (run_and_count_rows("doc_id > 3"), started_stages) == (
        [3, 1],
        ["first", "last"],
    )
