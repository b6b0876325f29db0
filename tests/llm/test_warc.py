from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from marginloom.llm import jobs
from marginloom.llm.definitions import ARCHIVED_PAGES_SQL
from marginloom.llm.warc_archive import archive_pages, archive_records, read_archive
from marginloom.llm.warc_format import (
    get_header_field,
    read_warc_files,
    sha1_base32,
    write_warc_files,
)
from tests.llm.odd_rows import frame, prose, with_conflicting_columns

# Synthetic pages; some embed WARC syntax as adversarial input for the parser.
PAGES = [
    (1, "http://a.test/", "<p>é😀</p>"),
    (9, "http://b.test/\r\nWARC-Type: forged", "<p>é😀</p>"),
    (9, "http://b.test/", "<p>é😀</p>"),
    (None, None, "<p>é😀</p>"),
    (2, "http://c.test/", None),
    (3, "", ""),
    (4, "http://d.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "http://e.test/", prose(5, 100_000)),
]
PAGE_SCHEMA = "page_id long, url string, html string"


def record(record_type: str, block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:  {record_type}",
            *fields,
            f"Content-Length: {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("rows", [None, PAGES, []], ids=["sample", "odd", "empty"])
def test_job_matches_sql_definition(spark, sample_dir, tmp_path, rows):
    data_dir = sample_dir
    pages_path = f"{sample_dir}/pages.parquet"
    if rows is not None:
        data_dir = str(tmp_path)
        pages_path = f"{tmp_path}/pages.parquet/*.parquet"
        with_conflicting_columns(
            frame(spark, rows, PAGE_SCHEMA), "address", "payload"
        ).write.parquet(f"{tmp_path}/pages.parquet")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{pages_path}'")
    expected = connection.sql(ARCHIVED_PAGES_SQL).fetchall()
    assert Counter(
        map(tuple, jobs.archived_pages(spark, data_dir).collect())
    ) == Counter(expected)


def test_archived_pages_match_reference_digests(spark, tmp_path):
    pages = [(n, url, html) for n, (_, url, html) in enumerate(PAGES)]
    frame(spark, pages, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    expected = []
    for page_id, payload in payloads.items():
        canonical_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference))
    assert (
        sorted(map(tuple, jobs.archived_pages(spark, str(tmp_path)).collect()))
        == expected
    )


def test_files_are_streamed_across_batches_and_splits(spark, tmp_path, sql_settings):
    sql_settings(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    records = [record("resource", b"%d\r\n\r\n\n\r\xff" % n * n) for n in range(150)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    for file_index in range(3):
        (tmp_path / f"{file_index}.warc.gz").write_bytes(
            gzip.compress(b"".join(records[file_index::3]))
        )
    assert sorted(
        row.record for row in read_warc_files(spark, str(tmp_path)).collect()
    ) == sorted(records * 2)


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    http_fields = (
        "Content-Type: application/http;msgtype=response",
        "WARC-Payload-Digest: sha1:MADEUP",
    )
    image = bytes(range(256)) + b"\r\n\r\n\xff"
    records = [
        record("warcinfo", b"software: test\r\n\r\nmore"),
        record(
            "response",
            b"HTTP/1.1 200 OK\r\nX-Name: caf\xe9\r\n\r\n" + image,
            *http_fields,
        ),
        record("resource", image),
        record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", *http_fields),
        record("revisit", b"", "WARC-Payload-Digest: sha1:UNKNOWN"),
        record("response", b"HTTP/1.1 200 cut off", http_fields[0]),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    archive_records(read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive")
    assert pq.read_table(tmp_path / "archive" / "payloads").num_rows == 3

    restored_df = read_archive(spark, f"{tmp_path}/archive")
    payloads = {row.record: row.payload for row in restored_df.collect()}
    assert [payloads[original] for original in records[1:5]] == [
        image,
        image,
        image,
        None,
    ]
    write_warc_files(restored_df, f"{tmp_path}/out", records_per_file=2)
    assert sorted(
        row.record for row in read_warc_files(spark, f"{tmp_path}/out").collect()
    ) == sorted(records)


def test_archive_pages_writes_valid_records_and_respects_min_revisit_bytes(
    spark, tmp_path
):
    captured_at = datetime(2026, 5, 4, 3, 2, 1, tzinfo=UTC)
    archive_pages(
        frame(spark, PAGES, PAGE_SCHEMA),
        f"{tmp_path}/archive",
        min_revisit_bytes=1,
        captured_at=captured_at,
    )
    assert pq.read_table(tmp_path / "archive" / "payloads").num_rows == 4
    write_warc_files(read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/out")
    fields = (
        get_header_field(col("record"), f"WARC-{name}")
        for name in ("Type", "Record-ID", "Refers-To", "Date")
    )
    record_types, ids, references, dates = zip(
        *read_warc_files(spark, f"{tmp_path}/out").select(*fields).collect()
    )
    assert Counter(record_types) == {"response": 5, "revisit": 3} and set(dates) == {
        "2026-05-04T03:02:01Z"
    }
    assert len(set(ids)) == len(PAGES) and [
        record_types[ids.index(ref)] for ref in set(references) - {None}
    ] == ["response"]


@pytest.mark.parametrize("stored", [[b"changed"], []], ids=["changed", "lost"])
def test_corrupted_archive_raises(spark, tmp_path, stored):
    # The archive is corrupted on purpose.
    address = hashlib.sha256(b"payload").digest()
    frames = pa.array(map(zstandard.compress, stored), pa.binary())
    header = record("resource", b"payload").removesuffix(b"payload\r\n\r\n")
    pq.write_table(
        pa.table({"header": [header], "address": [address]}), tmp_path / "headers"
    )
    pq.write_table(
        pa.table({"address": pa.repeat(address, len(stored)), "frame": frames}),
        tmp_path / "payloads",
    )
    with pytest.raises(PySparkException, match="lost or changed"):
        read_archive(spark, str(tmp_path)).collect()


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(record("resource", b"payload")[:-6])
    with pytest.raises(PySparkException, match="does not end"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_digests_are_base32(spark):
    rows = spark.range(50).select(sha1_base32(col("id").cast("string"))).collect()
    assert [row[0] for row in rows] == [
        base64.b32encode(hashlib.sha1(b"%d" % n).digest()).decode() for n in range(50)
    ]
