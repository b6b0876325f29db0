"""A content-addressed web archive.

An archive is a directory with two Parquet tables. ``payloads`` stores deduplicated, compressed payloads keyed by
SHA-256. ``headers`` stores the raw header bytes of each record and the content address of its payload. Joining
them reconstructs the original WARC records byte for byte.
"""

from __future__ import annotations

from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    first,
    format_string,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    unhex,
    when,
    xxhash64,
)

from marginloom.llm.columns import column, clean_text_column
from marginloom.llm.skew import skew_lookup_join, salted_lookup_join
from marginloom.llm.tasks import make_arrow_udf
from marginloom.llm.warc_format import (
    BLANK_LINE,
    extract_record_headers,
    build_warc_header,
    get_header_field,
    sha1_base32,
)
from marginloom.operators.staging import stage

PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write a new archive with one record per page. The payload is the page's UTF-8 HTML, or empty if that is null.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response record and the others become revisit records that refer to it. Null ids sort first, and ties go to the last row.
    A null URL becomes ``about:blank``, and line breaks in a URL are percent-encoded. ``captured_at`` defaults to now.
    """
    payload = clean_text_column(html_col).cast("binary")
    url = replace(
        replace(column(url_col), lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
    )
    captures = pages.select(
        column(id_col).alias("page"),
        monotonically_increasing_id().alias("serial"),
        coalesce(url, lit("about:blank")).alias("url"),
        _content_address(payload).alias("address"),
        sha1_base32(payload).alias("digest"),
        length(payload).alias("size"),
    )
    captures = stage(captures, "captures")
    originals = (
        captures.filter(col("size") >= min_revisit_bytes)
        .groupBy("address")
        .agg(
            F.max(struct("page", "serial")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    captures = skew_lookup_join(
        captures, stage(originals, "originals"), "address", "copies"
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    _write(
        captures.select(_build_page_header(warc_date).alias("header"), "address"),
        pages.select(payload.alias("payload")),
        path,
    )


def archive_records(records: DataFrame, path: str) -> None:
    """Write a new archive from the WARC records in the binary column ``record``, skipping nulls.

    A revisit record is resolved by its ``WARC-Payload-Digest``, provided the digest maps to exactly one distinct payload.
    """
    parsed = records.select(
        "record", extract_record_headers(col("record")).alias("header")
    ).dropna()
    header = col("header")
    payload_size = length("record") - length(header) - len(BLANK_LINE)
    parsed = parsed.select(
        header, substring("record", length(header) + 1, payload_size).alias("payload")
    )
    is_reference = get_header_field(header, "WARC-Type").eqNullSafe("revisit") & (
        length("payload") == 0
    )
    headers = parsed.select(
        header,
        get_header_field(header, "WARC-Payload-Digest").alias("digest"),
        when(~is_reference, _content_address(col("payload"))).alias("address"),
    )
    headers = stage(headers, "headers")
    digest_lookup = headers.groupBy("digest").agg(
        when(F.min("address") == F.max("address"), F.min("address")).alias("address"),
        count("*").alias("copies"),
    )
    needs_lookup = expr("address IS NULL AND digest IS NOT NULL")
    revisits = skew_lookup_join(
        headers.filter(needs_lookup).drop("address"),
        stage(digest_lookup, "digests"),
        "digest",
        "copies",
    )
    _write(
        headers.filter(~needs_lookup).unionByName(revisits),
        parsed.filter(~is_reference),
        path,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``header``, resolved ``payload`` and original ``record`` (which has no payload for revisits).

    Every payload is verified against its content address, and a corrupt or missing payload fails the job. The payload
    is null only for a revisit whose original was never archived.
    """

    def decompress(frames: pa.Array) -> pa.Array:
        decompressor = zstandard.ZstdDecompressor()
        return pa.array(
            [frame and decompressor.decompress(frame) for frame in frames.to_pylist()],
            pa.binary(),
        )

    headers = spark.read.schema("header binary, address binary").parquet(
        f"{path}/headers"
    )
    payloads = spark.read.schema("address binary, frame binary").parquet(
        f"{path}/payloads"
    )
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    headers = headers.select(
        "header",
        coalesce("address", lit(b"")).alias("address"),
        position_hash.alias("at"),
    )
    joined = salted_lookup_join(headers, payloads, "address", col("at"))
    joined = joined.select(
        "header",
        "address",
        make_arrow_udf(spark, decompress, "binary")("frame").alias("payload"),
    )

    is_valid = (length("address") == 0) | (
        _content_address(col("payload")) == col("address")
    )
    integrity_error = raise_error(
        concat(lit("The archive has lost or changed the payload "), F.hex("address"))
    )
    verified = joined.select(
        "header",
        when(is_valid, col("payload")).otherwise(integrity_error).alias("payload"),
    )
    header = col("header")
    warc_header_bytes = octet_length(
        substring_index(header.cast("string"), BLANK_LINE, 1)
    ) + len(BLANK_LINE)
    has_inline_payload = (
        get_header_field(header, "Content-Length").cast("long")
        > length(header) - warc_header_bytes
    )
    inline_payload = when(has_inline_payload, col("payload")).otherwise(lit(b""))
    return verified.withColumn(
        "record", concat(header, inline_payload, lit(BLANK_LINE.encode()))
    )


def _write(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write deduplicated payloads before headers to avoid dangling references. Payloads are compressed before the shuffle."""

    def compress(contents: pa.Array) -> pa.Array:
        return pa.array(
            map(zstandard.ZstdCompressor().compress, contents.to_pylist()),
            pa.binary(),
            size=len(contents),
        )

    compressed = payloads.select(
        _content_address(col("payload")).alias("address"),
        xxhash64("payload").alias("witness"),
        make_arrow_udf(payloads.sparkSession, compress, "binary")("payload").alias(
            "frame"
        ),
    )
    collision_error = raise_error(
        concat(lit("Different payloads have the address "), F.hex("address"))
    )
    frame = when(F.min("witness") == F.max("witness"), first("frame")).otherwise(
        collision_error
    )
    compressed.groupBy("address").agg(frame.alias("frame")).write.parquet(
        f"{path}/payloads", compression="none"
    )
    headers.select("header", "address").write.parquet(
        f"{path}/headers", compression="zstd"
    )


def _content_address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _build_page_header(warc_date: str) -> Column:
    def build_record_id(capture: Column) -> Column:
        hex_digest = md5(
            concat_ws(
                " ",
                lit(warc_date),
                F.hex("address"),
                capture["page"],
                capture["serial"],
            )
        )
        return regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-8$3-8$4-$5>",
        )

    original = col("original")
    is_revisit = coalesce(original["serial"] != col("serial"), lit(False))
    http_header = format_string(
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d{BLANK_LINE}",
        "size",
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(struct("page", "serial")),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("url"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id(original)),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        PAGE_ID_FIELD: col("page"),
        REFERS_TO_PAGE_FIELD: when(is_revisit, original["page"]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(build_warc_header(fields), http_header).cast("binary")
