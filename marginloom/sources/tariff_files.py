"""Transport tariff files: one cost per channel, area and weight band, versioned by effective date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.codes import WILDCARD
from marginloom.functions import parsing
from marginloom.functions.sql import (
    array,
    literal_table,
    case_when,
    literal,
    aliased_exprs,
    struct,
)
from marginloom.functions.text import matches, trim_to_null
from marginloom.operators.frames import union_by_name
from marginloom.operators.merge import get_latest_version
from marginloom.sources.landed import ALL_LINES, compute_once, filter_files_by_kind

# Maps each column name to its CSV header.
HEADERS = {
    "channel": "canale",
    "area": "area",
    "weight_from": "peso_da_kg",
    "weight_to": "peso_a_kg",
    "cost": "costo_eur",
    "valid_from": "valido_dal",
    "note": "note",
}
# A generation is the set of rules sharing an effective date. A newer file replaces the entire generation.
GENERATION_KEYS = ("valid_from",)
GENERATION_VERSION = ("loaded_at", "file_id")

_HEADER_COMMENT = """\
Transport tariff: what one shipment is estimated to cost while no carrier has billed or quoted it.
UTF-8 text with fields separated by semicolons, decimal commas and dates as YYYY-MM-DD. Lines like this are skipped.
canale: a sales channel, or * for every channel.
area: a country such as ITALIA or FRANCIA, ESTERO for any other foreign one, or * for everywhere.
peso_da_kg, peso_a_kg: the band holds weights from the first up to, but not including, the second.
costo_eur: euros per shipment.
valido_dal: the first document date that the rule prices. Loading this file replaces all rules of the same date.
note: free text."""
_BLANK_OR_COMMENT_PATTERN = r"^\s*(#|$)"
_RECORD_ERROR_CONDITIONS = {
    "unreadable number": "weight_from IS NULL OR weight_to IS NULL OR cost IS NULL",
    "unreadable date": "valid_from IS NULL",
    "the band does not end above its start": "weight_to <= weight_from",
    "negative cost": "cost < 0",
}


def parse_rules(landed_files: DataFrame) -> DataFrame:
    """Parse the rules from all valid files. A single invalid record rejects the entire file."""
    return (
        _parse_and_validate_records(landed_files)
        .selectExpr("*", "count(reason) OVER (PARTITION BY file_id) AS faults")
        .filter("faults = 0 AND record_no > 0")
        .drop("reason", "faults")
    )


def get_current_rules(landed_files: DataFrame) -> DataFrame:
    """Return the rules from the latest valid file for each generation."""
    return get_latest_version(
        parse_rules(landed_files), GENERATION_KEYS, GENERATION_VERSION
    )


def refusals(landed_files: DataFrame) -> DataFrame:
    """Return one row per invalid record with its rejection reason. The header is record 0."""
    return (
        _parse_and_validate_records(landed_files)
        .filter("reason IS NOT NULL")
        .selectExpr("file_id", "record_no", "reason")
    )


def format_tariff_lines(rules: DataFrame) -> DataFrame:
    """Format a tariff file as lines in a single partition: explanatory comments, the header, then the sorted rules.

    The output must be a single file: if a generation spanned several, each would overwrite the previous one on load.
    A tariff has only a few rules per band.
    """
    field_exprs = {field: f"string({field})" for field in HEADERS}
    field_exprs.update(
        {
            field: f"replace({field_exprs[field]}, '.', ',')"
            for field in ("weight_from", "weight_to", "cost")
        }
    )
    record_expr = f"""to_csv({struct(**field_exprs)}, map('sep', ';', 'escape', '"'))"""
    header_lines = [
        *(f"# {line}" for line in _HEADER_COMMENT.splitlines()),
        ";".join(HEADERS.values()),
    ]
    sort_cols = ["valid_from", "area", "channel", "weight_from"]
    lines = union_by_name(
        literal_table(rules.sparkSession, ["place", "line"], enumerate(header_lines)),
        rules.selectExpr(
            *sort_cols, *aliased_exprs(place=str(len(header_lines)), line=record_expr)
        ),
    )
    return (
        lines.coalesce(1).sortWithinPartitions("place", *sort_cols).selectExpr("line")
    )


def _parse_and_validate_records(landed_files: DataFrame) -> DataFrame:
    """Parse each file's header and records into typed rows, with any validation error in ``reason``."""
    lines_expr = (
        f"filter({ALL_LINES}, line -> NOT {matches('line', _BLANK_OR_COMMENT_PATTERN)})"
    )
    headers_expr = f"transform({parsing.split_csv_line('get(lines, 0)', 'separator')}, name -> lower(trim(name)))"
    missing_headers_expr = f"array_join(array_except({array(map(literal, HEADERS.values()))}, names), ', ')"
    field_exprs = {
        field: trim_to_null(
            f"get(fields, int(array_position(names, {literal(header)})) - 1)"
        )
        for field, header in HEADERS.items()
    }

    def parse_number(field: str, data_type: str) -> str:
        return parsing.parse_decimal_comma_number(f"coalesce({field}, '0')", data_type)

    return (
        filter_files_by_kind(landed_files, "tariff")
        .transform(compute_once, "content", lines_expr)
        .selectExpr("*", "IF(array_size(content) > 0, content, array('')) AS lines")
        .selectExpr(
            "*", *aliased_exprs(separator=parsing.detect_separator("get(lines, 0)"))
        )
        .selectExpr("*", *aliased_exprs(names=headers_expr))
        .selectExpr("*", "posexplode(lines) AS (record_no, line)")
        .transform(compute_once, "fields", parsing.split_csv_line("line", "separator"))
        .selectExpr(
            "file_id",
            "record_no",
            "received_at",
            *aliased_exprs(missing=missing_headers_expr, **field_exprs),
        )
        .selectExpr(
            "file_id",
            "record_no",
            *aliased_exprs(
                channel=f"coalesce(channel, {literal(WILDCARD)})",
                area=f"coalesce(area, {literal(WILDCARD)})",
                weight_from=parse_number("weight_from", "DECIMAL(10, 3)"),
                weight_to=parse_number("weight_to", "DECIMAL(10, 3)"),
                cost=parse_number("cost", "DECIMAL(18, 2)"),
                valid_from=parsing.parse_date(
                    "valid_from",
                    parsing.ISO_DATE,
                    parsing.DAY_FIRST_DATE,
                    parsing.COMPACT_DATE,
                ),
                note="coalesce(left(note, 200), '')",
                loaded_at="received_at",
                header_fault="'missing columns: ' || nullif(missing, '')",
            ),
        )
        .selectExpr(
            "* EXCEPT (header_fault)",
            f"IF(record_no = 0, header_fault, {case_when(_RECORD_ERROR_CONDITIONS)}) AS reason",
        )
    )
