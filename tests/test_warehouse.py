"""Tests that warehouse table updates are partition-level, atomic and copy-on-write."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from marginloom import Month, Warehouse
from marginloom.functions.sql import literal_table
from marginloom.operators.staging import get_run_folder, short_lived_scratch, stage
from marginloom.session import run_in_parallel
from marginloom.storage.files import Files
from marginloom.storage.warehouse import Table, WriteConflict
from tests.erp_rows import values

FIGURES_TABLE = Table("figures", "label STRING, year INT, month INT", ("year", "month"))
NOTES_TABLE = Table("notes", "label STRING")


@pytest.fixture
def figures(spark):
    return lambda *rows: literal_table(spark, ["label", "year", "month"], rows)


def read_published_labels(
    warehouse: Warehouse, table: Table = FIGURES_TABLE
) -> list[str]:
    """Read the committed labels through a new Warehouse instance, as another process would."""
    return values(Warehouse(warehouse.spark, warehouse.root).read(table), "label")


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    assert not warehouse.has(FIGURES_TABLE)
    assert warehouse.read(FIGURES_TABLE).dtypes == [
        ("label", "string"),
        ("year", "int"),
        ("month", "int"),
    ]
    assert read_published_labels(warehouse) == []


def test_replace_overwrites_or_clears_only_target_partitions(warehouse, figures):
    original_df = warehouse.replace(
        FIGURES_TABLE, figures(("jan", 2026, 1), ("feb", 2026, 2), ("nov", 2026, 11))
    )
    warehouse.replace(
        FIGURES_TABLE,
        figures(("new jan", 2026, 1), ("out of scope", 2026, 11)),
        [Month(2026, 1), Month(2026, 2)],
    )
    assert read_published_labels(warehouse) == ["new jan", "nov"]
    assert values(original_df, "label") == ["feb", "jan", "nov"]
    assert [
        Path(folder).name for folder in warehouse.superseded_folders(FIGURES_TABLE)
    ] == ["month=1", "month=2"]


def test_replace_supports_reading_from_target_table(warehouse, figures):
    warehouse.replace(FIGURES_TABLE, figures(("a", 2025, 1), ("b", 2026, 1)))
    warehouse.replace(
        FIGURES_TABLE,
        warehouse.read(FIGURES_TABLE).selectExpr(
            "upper(label) AS label", "year", "month"
        ),
        [(2026,)],
    )
    warehouse.append(FIGURES_TABLE, figures(("c", 2026, 1)))
    assert read_published_labels(warehouse) == ["B", "a", "c"]


def test_transaction_commits_atomically_or_rolls_back(warehouse, figures):
    warehouse.replace(FIGURES_TABLE, figures(("old", 2026, 1)))
    with pytest.raises(Exception, match="disk full"), warehouse.transaction():
        warehouse.replace(FIGURES_TABLE, figures(("half done", 2026, 1)))
        warehouse.record_batch("feed", 4)
        assert values(warehouse.read(FIGURES_TABLE), "label") == ["half done"]
        assert read_published_labels(warehouse) == ["old"]
        warehouse.replace(
            NOTES_TABLE,
            warehouse.spark.range(1).selectExpr("raise_error('disk full') AS label"),
        )
    assert (
        values(warehouse.read(FIGURES_TABLE), "label")
        == read_published_labels(warehouse)
        == ["old"]
    )
    assert warehouse.last_batch("feed") == -1

    with warehouse.transaction():
        warehouse.replace(
            NOTES_TABLE, warehouse.replace(FIGURES_TABLE, figures(("new", 2026, 1)))
        )
    assert (
        read_published_labels(warehouse)
        == read_published_labels(warehouse, NOTES_TABLE)
        == ["new"]
    )


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse, figures):
    Warehouse(spark, warehouse.root).replace(FIGURES_TABLE, figures(("first", 2026, 1)))
    warehouse.replace(NOTES_TABLE, figures(("unrelated", 2026, 1)))
    with pytest.raises(WriteConflict, match="figures"):
        warehouse.append(FIGURES_TABLE, figures(("second", 2026, 1)))
    assert read_published_labels(warehouse) + read_published_labels(
        warehouse, NOTES_TABLE
    ) == ["first", "unrelated"]

    warehouse.refresh()
    warehouse.append(FIGURES_TABLE, figures(("second", 2026, 1)))
    assert read_published_labels(warehouse) == ["first", "second"]


def test_stage_writes_to_session_checkpoint_dir(spark):
    (staged_file,) = stage(spark.range(3).coalesce(1), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in staged_file


def test_short_lived_scratch_deletes_only_files_staged_in_context(spark):
    retained_df = stage(spark.range(3), "kept")
    with short_lived_scratch(spark):
        staged_dfs = run_in_parallel(
            spark, [lambda: stage(spark.range(3).coalesce(1), "passing")] * 2
        )
        staged_files = [Path(urlparse(df.inputFiles()[0]).path) for df in staged_dfs]
        assert all(file.exists() for file in staged_files)
    assert not any(file.exists() for file in staged_files)
    assert retained_df.count() == 3


def test_non_conflicting_concurrent_commits_both_succeed(spark, warehouse, monkeypatch):
    concurrent_writer = Warehouse(spark, warehouse.root)
    original_publish = Files.publish

    def publish_after_concurrent_commit(*args):
        monkeypatch.undo()
        concurrent_writer.record_batch("theirs", 1)
        original_publish(*args)

    monkeypatch.setattr(Files, "publish", publish_after_concurrent_commit)
    warehouse.record_batch("ours", 2)
    reader = Warehouse(spark, warehouse.root)
    assert (reader.last_batch("theirs"), reader.last_batch("ours")) == (1, 2)


def test_staging_on_cluster_rejects_driver_local_warehouse_dir():
    cluster_spark = Mock(
        conf={"spark.sql.warehouse.dir": "file:/home/jobs/spark-warehouse"}
    )
    cluster_spark.sparkContext = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_run_folder(cluster_spark)
