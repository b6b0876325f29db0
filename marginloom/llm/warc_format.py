"""Build, parse, read and write WARC records (ISO 28500) as binary columns."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sha1,
    substring,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from marginloom.llm.buffers import flatten
from marginloom.llm.tasks import ship_library

BLANK_LINE = "\r\n\r\n"

_CONTENT_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)
_RECORDS_PER_BATCH = 256


def build_warc_header(fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC header: the version line, one line per non-null field, and a terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit("WARC/1.1"), *lines), lit(BLANK_LINE))


def get_header_field(record: Column, name: str) -> Column:
    """Return a WARC header field from a record or record prefix, or null if the field is missing or empty."""
    header = substring_index(record.cast("string"), BLANK_LINE, 1)
    return nullif(
        regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def extract_record_headers(record: Column) -> Column:
    """Extract the raw bytes of a record's WARC header, plus the HTTP header if its block is an HTTP message."""
    without_terminator = substring(record, 1, length(record) - len(BLANK_LINE)).cast(
        "string"
    )
    warc_header, combined_headers = (
        substring_index(without_terminator, BLANK_LINE, count) for count in (1, 2)
    )
    is_http = get_header_field(record, "Content-Type").ilike("application/http%")
    has_http_header = is_http & (
        octet_length(combined_headers) < octet_length(without_terminator)
    )
    return concat(
        when(has_http_header, combined_headers).otherwise(warc_header), lit(BLANK_LINE)
    ).cast("binary")


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32, the encoding used in WARC headers."""
    base32_chunks = transform(
        regexp_extract_all(sha1(data), lit(".{10}"), 0),
        lambda hex_chunk: lpad(conv(hex_chunk, 16, 32), 8, "0"),
    )
    return translate(
        array_join(base32_chunks, ""),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write the ``record`` column to a new directory as gzip-compressed WARC files."""
    without_terminator = substring(
        "record", 1, length("record") - len(BLANK_LINE)
    ).cast("string")
    writer = records.select(without_terminator).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="gzip", lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw bytes of each ``record`` from uncompressed or ``.gz`` WARC files. Malformed records fail the job.

    Files are streamed line by line, so task memory scales with the largest record rather than the largest file. Spark reads
    a compressed file in one task. An uncompressed file may be split, so its lines are repartitioned by file and sorted.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "binary(value || '\\n') AS line",
    )
    lines = lines.withColumn("file", xxhash64("path"))
    is_compressed = col("path").endswith(".gz")
    uncompressed = lines.filter(~is_compressed).select(
        "file", "split", monotonically_increasing_id().alias("place"), "line"
    )
    ordered_dfs = [
        lines.filter(is_compressed),
        uncompressed.repartition("file").sortWithinPartitions("file", "split", "place"),
    ]
    ship_library(spark)
    return DataFrame.union(
        *(
            df.select("file", "line").mapInArrow(_reassemble_records, "record binary")
            for df in ordered_dfs
        )
    )


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterator[tuple[int, bytes]]:
        for batch in filter(len, batches):
            file_ids, (data, offsets) = batch["file"].to_numpy(), flatten(batch["line"])
            for start, end in pairwise(
                [0, *np.flatnonzero(file_ids[1:] != file_ids[:-1]) + 1, len(file_ids)]
            ):
                yield file_ids[start], data[offsets[start] : offsets[end]].tobytes()

    for _, file_chunks in groupby(iter_chunks(), itemgetter(0)):
        for records in batched(
            _split_records(map(itemgetter(1), file_chunks)), _RECORDS_PER_BATCH
        ):
            yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    buffer = bytearray()
    terminator = BLANK_LINE.encode()
    for chunk in chunks:
        buffer += chunk
        while (header_size := buffer.find(terminator)) >= 0:
            length_match = _CONTENT_LENGTH.search(bytes(buffer[:header_size]))
            if not buffer.startswith(b"WARC/") or not length_match:
                raise ValueError(f"Not a WARC header: {bytes(buffer[:80])!r}")
            record_size = header_size + int(length_match[1]) + 2 * len(terminator)
            if len(buffer) < record_size:
                break
            if not buffer.endswith(terminator, 0, record_size):
                raise _unterminated_record_error(buffer)
            yield bytes(buffer[:record_size])
            del buffer[:record_size]
    if buffer:
        raise _unterminated_record_error(buffer)


def _unterminated_record_error(record: bytearray) -> ValueError:
    return ValueError(
        f"A WARC record does not end where its header says: {bytes(record[:200])!r}"
    )
