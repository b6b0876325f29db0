"""Parse carrier bills: CSV files with one shipment per line and a layout that varies by file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions import parsing
from marginloom.functions.amounts import round_money, coalesce_zero
from marginloom.functions.sql import literal, aliased_columns, aliased_exprs, struct
from marginloom.functions.text import trim_to_null
from marginloom.operators.merge import get_latest_version
from marginloom.sources.landed import compute_once
from marginloom.sources.split_files import SplitFiles, split_landed_files

# A DataFrame with the ``landed_files`` schema, or files of any size from ``split_files.read_file_splits``.
CarrierFiles = DataFrame | SplitFiles

# Maps each field to its normalised header name.
HEADERS = {
    "carrier": "trasportatore",
    "destination": "destino",
    "year": "anno",
    "month": "mese",
    "shipped_on": "data spedizione",
    "shipment_type": "tipo spedizione",
    "customer_category": "categoria cliente",
    "order_ref": "n rif cliente",
    "recipient": "destinatario",
    "province": "prov destinatario",
    "region": "regione dest",
    "nation": "nazione",
    "parcels": "n colli",
    "weight": "peso",
    "volume": "volume",
    "freight": "nolo",
    "extras": "spese accessorie",
    "total": "totale",
}
MANDATORY_FIELDS = ("year", "month", "total")
# A bill covers the shipments of one carrier, destination and month. A newer file replaces the entire bill.
BILL_KEYS = ("year", "month", "carrier", "destination")
BILL_VERSION_COLUMNS = ("loaded_at", "file_id")

# shipment_type values for customer deliveries and returns.
OUTBOUND = "SPEDIZIONE"
INBOUND = "RIENTRO"

# Header normalisation replaces accented vowels with their unaccented forms and strips this punctuation.
_ACCENTED_CHARS = "àáâäèéêëìíîïòóôöùúûüÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ"
_UNACCENTED_CHARS = "aaaaeeeeiiiioooouuuuAAAAEEEEIIIIOOOOUUUU"
_PUNCTUATION = ".'`’"


def parse_shipments(files: CarrierFiles) -> DataFrame:
    """Return one typed row per record with a year and month, skipping files that lack mandatory columns."""
    return filter_shipments(parse_records(files))


def get_current_shipments(files: CarrierFiles) -> DataFrame:
    """Return the shipments from the latest file for each bill."""
    return get_latest_version(parse_shipments(files), BILL_KEYS, BILL_VERSION_COLUMNS)


def refused_files(files: CarrierFiles) -> DataFrame:
    """Return the rejected files and their missing columns, without parsing any records."""
    return filter_rejected_files(
        _with_layout(_ensure_split_files(files).parts.filter("is_first"))
    )


def preview_files(files: CarrierFiles) -> DataFrame:
    """Summarise each file: whether it would be accepted, its record count and the distinct values of each bill key."""
    distinct_value_aggs = {
        f"{key}s": f"sort_array(collect_set({key}))"
        for key in ("carrier", "destination", "year", "month")
    }
    aggregations = aliased_columns(
        accepted="max(missing = '')",
        records="count_if(record_no > 0)",
        **distinct_value_aggs,
    )
    return parse_records(files).groupBy("file_id").agg(*aggregations)


def filter_shipments(records: DataFrame) -> DataFrame:
    """Keep the ``parse_records`` rows with a year and month, defaulting a null total to freight plus extras."""
    shipment_total = round_money(
        f"coalesce(total, {coalesce_zero('freight')} + {coalesce_zero('extras')})"
    )
    return records.filter("year IS NOT NULL AND month IS NOT NULL").selectExpr(
        "* EXCEPT (missing, total, loaded_at)",
        *aliased_exprs(total=shipment_total),
        "loaded_at",
    )


def filter_rejected_files(records: DataFrame) -> DataFrame:
    """Return the rejected files in the ``parse_records`` output, with the rejection ``reason``."""
    return records.filter("missing <> ''").selectExpr(
        "file_id", "int(NULL) AS record_no", "'missing columns: ' || missing AS reason"
    )


def parse_records(files: CarrierFiles) -> DataFrame:
    """Parse accepted files into typed records. Every file also gets a placeholder record 0 with its ``missing`` columns."""
    files = _ensure_split_files(files)
    raw_field_exprs = {
        field: trim_to_null(f"get(fields, positions.{field} - 1)") for field in HEADERS
    }
    return (
        files.with_lines(_with_layout(files.parts))
        .filter("missing = '' OR record_no = 0")
        .transform(compute_once, "fields", parsing.split_csv_line("line", "separator"))
        .selectExpr(
            "file_id",
            "record_no",
            "missing",
            "received_at",
            *aliased_exprs(**raw_field_exprs),
        )
        .selectExpr(
            "file_id",
            "record_no",
            "missing",
            *aliased_exprs(
                year=parsing.parse_integer("year"),
                month=parsing.parse_integer("month"),
                carrier="carrier",
                destination="destination",
                shipped_on=parsing.parse_date(
                    "shipped_on", parsing.DAY_FIRST_DATE, parsing.ISO_DATE
                ),
                shipment_type="upper(shipment_type)",
                customer_category="upper(customer_category)",
                order_ref="order_ref",
                recipient="left(recipient, 160)",
                province="left(province, 20)",
                region="left(region, 60)",
                nation="left(nation, 60)",
                parcels=f"int({parsing.italian_number('parcels', 'DECIMAL(9, 0)')})",
                weight=parsing.italian_number("weight", "DECIMAL(18, 3)"),
                volume=parsing.italian_number("volume", "DECIMAL(18, 3)"),
                freight=parsing.italian_number("freight", "DECIMAL(18, 2)"),
                extras=parsing.italian_number("extras", "DECIMAL(18, 2)"),
                total=parsing.italian_number("total", "DECIMAL(18, 2)"),
                loaded_at="received_at",
            ),
        )
    )


def _ensure_split_files(files: CarrierFiles) -> SplitFiles:
    return (
        files if isinstance(files, SplitFiles) else split_landed_files(files, "carrier")
    )


def _with_layout(parts: DataFrame) -> DataFrame:
    """Add the file's separator, the position of each field (0 if absent) and the missing mandatory columns."""
    normalised_header = f"lower(translate(header, {literal(_ACCENTED_CHARS + _PUNCTUATION)}, {literal(_UNACCENTED_CHARS)}))"
    header_names = f"transform({parsing.split_csv_line('plain_header', 'separator')}, name -> trim(name))"
    positions = struct(
        **{
            field: f"int(array_position(names, {literal(name)}))"
            for field, name in HEADERS.items()
        }
    )
    missing_headers = ", ".join(
        f"IF(positions.{field} = 0, {literal(HEADERS[field])}, NULL)"
        for field in MANDATORY_FIELDS
    )
    return (
        parts.selectExpr(
            "*", f"regexp_replace({normalised_header}, '  +', ' ') AS plain_header"
        )
        .selectExpr(
            "*", *aliased_exprs(separator=parsing.detect_separator("plain_header"))
        )
        .selectExpr("*", *aliased_exprs(names=header_names))
        .transform(compute_once, "positions", positions)
        .selectExpr("*", f"concat_ws(', ', {missing_headers}) AS missing")
    )
