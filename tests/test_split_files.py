"""Tests for parsing a large carrier file in parallel across input splits. All file contents are synthetic."""

from __future__ import annotations

import gzip
import os

import pytest

from marginloom.plans import loads
from marginloom.sources import carrier_files
from marginloom.sources.landed import read_files
from marginloom.sources.split_files import split_landed_files, read_file_splits
from marginloom.storage import tables
from tests.erp_rows import values
from tests.sql_check import assert_same_rows

RECORD_COUNT = 3_000
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "9001",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    """Write a long file with a blank split before its header, a short file in another layout, and two invalid files."""
    inbox_dir = tmp_path_factory.mktemp("in box")
    line_endings = ["\n", "\r\n", "\n\n", "\r\n\r\n\n"]
    records = (
        f'2026;{n % 12 + 1};Fast;"n; {n}";Città\rà;{n},50{line_endings[n % 4]}'
        for n in range(1, RECORD_COUNT + 1)
    )
    header = "Anno;Mese;Trasportatore;N. rif. Cliente;Destinatario;Totale\r\n"
    (inbox_dir / "long.csv").write_bytes(
        ("\N{BYTE ORDER MARK}" + "\n" * 10_000 + header + "".join(records)).encode()
    )
    (inbox_dir / "short.csv").write_bytes(
        b"\xef\xbb\xbfTotale\tMese\tAnno\tDestino\nfooter\n7\t1\t2025\tBad \xff byte"
    )
    (inbox_dir / "no total.csv").write_text("Anno;Mese\n" + "2026;1\n" * RECORD_COUNT)
    (inbox_dir / "blank.csv").write_text("\r\n\n")
    return str(inbox_dir)


def test_split_read_matches_whole_file_read(spark, inbox, sql_settings):
    unsplit_shipments = carrier_files.parse_shipments(
        split_landed_files(
            read_files(spark, inbox, "carrier"), "carrier", 10 * RECORD_COUNT
        )
    )
    unsplit_shipments = unsplit_shipments.drop("file_id").toArrow()
    sql_settings(SMALL_SPLITS_CONF)
    splits = read_file_splits(spark, inbox)
    shipments_df = carrier_files.parse_shipments(splits)

    assert_same_rows(shipments_df.drop("file_id"), unsplit_shipments)
    long_file_df = shipments_df.selectExpr("*", "spark_partition_id() AS task").filter(
        "carrier = 'Fast'"
    )
    assert values(long_file_df, "record_no", "total") == [
        (n, n + 0.5) for n in range(1, RECORD_COUNT + 1)
    ]
    assert long_file_df.select("task").distinct().count() >= 8
    assert values(carrier_files.refused_files(splits), "reason") == [
        "missing columns: anno, mese, totale",
        "missing columns: totale",
    ]
    previews = values(carrier_files.preview_files(splits), "accepted", "records")
    assert previews == [(False, 0), (False, 0), (True, 2), (True, RECORD_COUNT)]


def test_file_id_is_independent_of_split_boundaries(spark, inbox, sql_settings):
    unsplit_ids = values(read_file_splits(spark, inbox).parts, "file_id")
    sql_settings(SMALL_SPLITS_CONF)
    assert (
        values(read_file_splits(spark, inbox).parts.filter("is_first"), "file_id")
        == unsplit_ids
        and len(set(unsplit_ids)) == 4
    )


@pytest.mark.parametrize("lines_per_part", [1, 7])
def test_files_in_landing_table_are_parsed_in_splits(spark, inbox, lines_per_part):
    splits = split_landed_files(
        read_files(spark, inbox, "carrier"), "carrier", lines_per_part
    )
    parsed = loads.parse_carrier_files(splits)
    long_file_df = parsed.rows.filter("carrier = 'Fast'")
    assert values(long_file_df, "record_no", "order_ref") == [
        (n, f"n; {n}") for n in range(1, RECORD_COUNT + 1)
    ]
    assert (parsed.rows.count(), parsed.problems.count()) == (RECORD_COUNT + 1, 2)


def test_gzip_file_loads_and_corrected_file_replaces_previous_bill(
    spark, warehouse, tmp_path
):
    for version, total in enumerate(["10", "12", "12"]):
        (tmp_path / "march.csv.gz").write_bytes(
            gzip.compress(f"Anno;Mese;Totale\n2026;3;{total}\n2026;3;1".encode())
        )
        os.utime(tmp_path / "march.csv.gz", (0, min(version, 1) + 1))
        loads.load_carrier_bills(warehouse, read_file_splits(spark, str(tmp_path)))
        assert values(
            warehouse.read(tables.CARRIER_SHIPMENTS), "record_no", "total"
        ) == [(1, int(total)), (2, 1)]
