"""Lifecycle of cost exceptions across cost preparation runs."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from marginloom.costing.certification import EXCEPTION_KEY
from marginloom.functions.sql import case_when, literal, aliased_columns, aliased_exprs

# Exception states.
OPEN = "APERTA"
RESOLVED = "RISOLTA"
IS_OPEN = f"state = {literal(OPEN)}"


def merge_exceptions(
    stored: DataFrame, detected: DataFrame, run_at: datetime.datetime
) -> DataFrame:
    """Merge a run's ``detected`` exceptions into the ``stored`` exceptions for the same months.

    Detected exceptions are marked open, keeping their ``detected_at`` if they were already open. Open exceptions
    that are no longer detected are marked resolved. The merge is idempotent and never deletes rows.
    """
    run_timestamp = literal(run_at)
    findings = detected.selectExpr(*EXCEPTION_KEY, "(valid_leaves, leaves) AS finding")
    is_detected = "finding IS NOT NULL"
    return stored.join(findings, list(EXCEPTION_KEY), "full").selectExpr(
        *EXCEPTION_KEY,
        *aliased_exprs(
            valid_leaves=f"IF({is_detected}, finding.valid_leaves, valid_leaves)",
            leaves=f"IF({is_detected}, finding.leaves, leaves)",
            state=case_when({OPEN: is_detected}, RESOLVED),
            detected_at=f"IF({is_detected} AND ({IS_OPEN}) IS NOT TRUE, {run_timestamp}, detected_at)",
            resolved_at=f"CASE WHEN {is_detected} THEN NULL WHEN {IS_OPEN} THEN {run_timestamp} ELSE resolved_at END",
        ),
    )


def count_exceptions(exceptions: DataFrame) -> DataFrame:
    """Count exceptions by month, type and state."""
    return exceptions.groupBy("year", "month", "exception_type", "state").agg(
        *aliased_columns(exceptions="count(*)")
    )
