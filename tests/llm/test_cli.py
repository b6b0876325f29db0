from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from marginloom.llm.cli import main


def test_job_writes_output_and_does_not_overwrite(
    spark, sample_dir, documents, tmp_path
):
    args = ["document-fingerprints", sample_dir, f"{tmp_path}/prints"]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    fingerprints = {
        row.doc_id: tuple(row.fingerprint)
        for row in spark.read.parquet(f"{tmp_path}/prints").collect()
    }
    assert set(fingerprints) == {doc["doc_id"] for doc in documents}
    assert len(
        {(doc["text"], fingerprints[doc["doc_id"]]) for doc in documents}
    ) == len({doc["text"] for doc in documents})


def test_unknown_job_exits_and_lists_valid_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["sort-by-colour", "in", "out"])
    assert "simhash-groups" in capsys.readouterr().err
