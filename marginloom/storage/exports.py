"""File exports for users and other tools. Each export writes to a new directory and never overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.storage.files import Files

# Semicolons, a header and doubled quotes: the CSV dialect that Italian-locale spreadsheets expect.
_CSV_OPTIONS = {"sep": ";", "header": "true", "escape": '"'}
FORMATS = ("parquet", "csv", "json")


def export(
    rows: DataFrame, folder: str, file_format: str, compression: str | None = None
) -> None:
    """Write rows in one of the ``FORMATS``. For a sorted DataFrame, part file names follow the sort order."""
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, not {file_format!r}")
    writer = rows.write.format(file_format).options(
        **(_CSV_OPTIONS if file_format == "csv" else {})
    )
    (writer.option("compression", compression) if compression else writer).save(folder)


def export_lines(lines: DataFrame, folder: str, file_name: str) -> None:
    """Write a single-partition DataFrame of lines to a text file with the given name."""
    lines.write.text(folder)
    fs = Files(lines.sparkSession, folder)
    (part_file,) = fs.glob(f"{folder}/part-*")
    fs.rename(part_file, f"{folder}/{file_name}")
