"""Parse accountants' requests from JSON Lines files. Records may be late, duplicated or truncated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom.functions.sql import literal, aliased_exprs, struct
from marginloom.functions.text import matches
from marginloom.operators.frames import max_by_key, min_by_key
from marginloom.operators.joins import lookup_join
from marginloom.sources.landed import ALL_LINES, compute_once, filter_files_by_kind

# Action-specific request fields.
DETAIL_FIELDS = {
    "item": "STRING",
    "year": "INT",
    "month": "INT",
    "state": "STRING",
    "note": "STRING",
    "cost": "DECIMAL(18, 4)",
    "entry_id": "BIGINT",
    "invoice_id": "BIGINT",
    "choice": "STRING",
    "rule_id": "BIGINT",
    "channel": "STRING",
    "area": "STRING",
    "item_type": "STRING",
    "rate": "DECIMAL(12, 4)",
    "recovery_pct": "DECIMAL(9, 4)",
    "valid_from": "DATE",
}
DETAIL_SCHEMA = ", ".join(
    f"{field} {data_type}" for field, data_type in DETAIL_FIELDS.items()
)
# For each action, the key columns that identify a request's subject.
SUBJECT_KEYS_BY_ACTION = {
    "certify": ("item", "year", "month"),
    "close_month": ("year", "month"),
    "override": ("item",),
    "match": ("entry_id",),
    "rule": ("rule_id",),
}
# The order in which requests are applied.
REQUEST_ORDER = ("requested_at", "request_id")
DEFAULT_USER = "dashboard"

_CONTENT_COLUMNS = ("requested_at", "action", "user_name", "remove", *DETAIL_FIELDS)
# Read the action as VARIANT because a STRING field would accept any JSON value, and the timestamp as STRING because
# a TIMESTAMP field would accept any number. Cast it with from_csv so that a missing time zone defaults to UTC.
_LINE_SCHEMA = f"id BIGINT, `at` STRING, action VARIANT, `user` STRING, remove BOOLEAN, {DETAIL_SCHEMA}"
_REQUESTED_AT = f"""IF({matches("request.`at`", r"^\d{4}-\d\d-\d\d")},
    from_csv(request.`at`, 'moment TIMESTAMP', map('timeZone', 'UTC')).moment, NULL)"""
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_IS_VALID_REQUEST = "request.id IS NOT NULL AND requested_at IS NOT NULL AND schema_of_variant(request.action) <=> 'STRING'"


def parse_requests(landed_files: DataFrame) -> DataFrame:
    """Parse each valid line into a typed request with its source file and line number, keeping duplicates."""
    return (
        _parse_request_lines(landed_files)
        .filter(_IS_VALID_REQUEST)
        .selectExpr(
            "file_id",
            "line_no",
            *aliased_exprs(
                request_id="request.id",
                requested_at="requested_at",
                action="string(request.action)",
                user_name=f"coalesce(request.`user`, {literal(DEFAULT_USER)})",
                remove="coalesce(request.remove, false)",
            ),
            *(f"request.{field}" for field in DETAIL_FIELDS),
        )
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, keeping the row with the lowest ``file_id``, then the lowest ``line_no``."""
    return min_by_key(
        requests, ["request_id"], ["file_id", "line_no", *_CONTENT_COLUMNS]
    ).drop("file_id", "line_no")


def unreadable_lines(landed_files: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not valid requests, with the rejection reason."""
    reason = "IF(request IS NULL, 'not a complete JSON object', 'no valid id, time or action')"
    return (
        _parse_request_lines(landed_files)
        .filter(f"NOT ({_IS_VALID_REQUEST})")
        .selectExpr("file_id", "line_no AS record_no", *aliased_exprs(reason=reason))
    )


def get_latest_requests(
    requests: DataFrame, action: str, fields: Sequence[str]
) -> DataFrame:
    """Return ``fields`` from the latest ``action`` request per subject, ignoring requests with any null subject key."""
    conditions = [
        f"action = {literal(action)}",
        *(f"{column} IS NOT NULL" for column in SUBJECT_KEYS_BY_ACTION[action]),
    ]
    return max_by_key(
        requests.filter(" AND ".join(conditions)),
        SUBJECT_KEYS_BY_ACTION[action],
        [*REQUEST_ORDER, *fields],
    )


def get_logged_copies(request_log: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all log rows whose ``request_id`` appears in ``requests``, including duplicates."""
    return request_log.join(
        requests.selectExpr("request_id").distinct(), "request_id", "left_semi"
    )


def get_active_requests_for_subjects(
    request_log: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the logged requests that remain after deduplication and share a subject with any of ``requests``."""
    when_clauses = (
        f"WHEN {literal(action)} THEN to_json({struct('action', *fields)})"
        for action, fields in SUBJECT_KEYS_BY_ACTION.items()
    )
    subject_exprs = aliased_exprs(subject=f"CASE action {' '.join(when_clauses)} END")
    subjects = requests.selectExpr(*subject_exprs).distinct()

    def filter_by_subject(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.selectExpr("*", *subject_exprs), subjects, ["subject"], "left_semi"
        ).drop("subject")

    return filter_by_subject(
        deduplicate_requests(
            get_logged_copies(request_log, filter_by_subject(request_log))
        )
    )


def _parse_request_lines(landed_files: DataFrame) -> DataFrame:
    # Parse each line as a single-element array so that trailing content after the object is a syntax error.
    objects_expr = f"from_json('[' || line || ']', {literal(f'ARRAY<STRUCT<{_LINE_SCHEMA}>>')}, {_STRICT_JSON_OPTIONS})"
    return (
        filter_files_by_kind(landed_files, "requests")
        .selectExpr("file_id", f"posexplode({ALL_LINES}) AS (position, line)")
        .filter("trim(line) <> ''")
        .selectExpr(
            "file_id", "position + 1 AS line_no", *aliased_exprs(objects=objects_expr)
        )
        .selectExpr(
            "file_id",
            "line_no",
            "explode_outer(IF(array_size(objects) = 1, objects, NULL)) AS request",
        )
        .transform(compute_once, "requested_at", _REQUESTED_AT)
    )
