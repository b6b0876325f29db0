"""Tests that streaming feeds match the batch result regardless of micro-batch boundaries, ordering and restarts."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marginloom import Warehouse
from marginloom.storage import tables
from marginloom.storage.files import Files
from marginloom.streaming import feeds
from tests.erp_rows import append_source_rows, make_landed_file, values
from tests.sql_check import assert_same_rows


@pytest.mark.parametrize(
    ("feed", "table", "definition"),
    [
        (feeds.STOCK_MOVEMENTS, tables.MOVEMENTS, "stock_movement_stream"),
        (feeds.CARRIER_BILLS, tables.CARRIER_SHIPMENTS, "carrier_invoice_load"),
        (feeds.CERTIFICATIONS, tables.CERTIFICATIONS, "cost_certification_stream"),
    ],
    ids=list(feeds.FEEDS),
)
def test_feed_matches_batch_result_after_out_of_order_input_and_crash(
    spark, data_dir, expected, warehouse, tmp_path, monkeypatch, feed, table, definition
):
    source_table = pq.read_table(f"{data_dir}/{feed.source}.parquet")
    shuffled_indices = random.Random(5).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    source_dir = Path(tmp_path, f"{feed.source}.parquet")
    source_dir.mkdir()

    def write_part_file(part: int) -> None:
        pq.write_table(
            source_table.take(shuffled_indices[part::3]),
            source_dir / f"part-{part}.parquet",
        )

    original_publish = Files.publish

    def publish_and_crash(*args: object) -> None:
        original_publish(*args)
        raise OSError("stopped after publishing, before Spark noted the batch as done")

    write_part_file(0)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Files, "publish", publish_and_crash)
        feed.catch_up(warehouse, str(tmp_path))
    write_part_file(1)
    write_part_file(2)
    restarted_warehouse = Warehouse(spark, warehouse.root)
    feed.catch_up(restarted_warehouse, str(tmp_path), files_per_batch=1)

    assert restarted_warehouse.last_batch(feed.name) == 2
    assert_same_rows(restarted_warehouse.read(table), expected.table(definition))


def test_late_request_does_not_undo_reopening_and_deduplication_keeps_earliest(
    warehouse, tmp_path
):
    def make_request(request_id: int, item: str, state: str) -> str:
        """Build a synthetic certification request. Higher IDs get later timestamps."""
        fields = {"item": item, "year": 2026, "month": 3, "state": state}
        return json.dumps(
            {
                "id": request_id,
                "at": f"2026-04-0{request_id}T09:00:00",
                "action": "certify",
                **fields,
            }
        )

    def ingest_file(file: dict) -> list[str]:
        append_source_rows(tmp_path, "landed_files", [file])
        feeds.CERTIFICATIONS.catch_up(warehouse, str(tmp_path))
        return values(warehouse.read(tables.CERTIFICATIONS), "item")

    assert ingest_file(
        make_landed_file(
            9,
            "requests",
            make_request(2, "REOPENED", ""),
            make_request(3, "MISTYPED", "CERTIFICATO"),
        )
    ) == ["MISTYPED"]
    assert ingest_file(
        make_landed_file(
            8,
            "requests",
            make_request(1, "REOPENED", "CERTIFICATO"),
            make_request(3, "MEANT", "CERTIFICATO"),
        )
    ) == ["MEANT"]
    assert ingest_file(make_landed_file(7, "fx", "no requests here")) == ["MEANT"]
