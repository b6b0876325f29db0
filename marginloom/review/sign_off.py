"""Cost sign-off: month-end close and certification of monthly item costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom.costing.erp_history import ITEM_MONTH
from marginloom.functions.periods import Month, build_calendar
from marginloom.functions.sql import case_when, aliased_exprs, is_in
from marginloom.operators.merge import upsert
from marginloom.sources.requests import get_latest_requests

# Monthly cost states.
FINAL = "CONSOLIDATO"
PROVISIONAL = "IN_FORMAZIONE"
# Certification states that reopen an item's review, and those that accept its cost.
REOPENING_STATES = ("", "DA_CERTIFICARE")
ACCEPTING_STATES = ("CERTIFICATO", "ACCETTATO_CON_NOTA")


def apply_month_requests(closed_months: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge accountants' requests into ``closed_months``; reopening a month deletes its row."""
    decisions = get_latest_requests(requests, "close_month", ["remove", "user_name"])
    return upsert(
        closed_months,
        decisions.withColumnRenamed("requested_at", "decided_at"),
        Month._fields,
        delete="remove",
    )


def get_month_states(closed_months: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Return each month's state (final or provisional), with the closing user and timestamp for final months."""
    state_expr = case_when({FINAL: "decided_at IS NOT NULL"}, PROVISIONAL)
    return (
        build_calendar(closed_months.sparkSession, months)
        .join(closed_months, ["year", "month"], "left")
        .selectExpr(
            "year", "month", *aliased_exprs(state=state_expr), "user_name", "decided_at"
        )
    )


def certifications(requests: DataFrame) -> DataFrame:
    """Return the latest cost certification decision per item and month, excluding reopened reviews."""
    return (
        get_latest_requests(
            requests.filter("state IS NOT NULL"),
            "certify",
            ["state", "note", "user_name"],
        )
        .filter(f"NOT {is_in('state', REOPENING_STATES)}")
        .selectExpr(
            *ITEM_MONTH,
            "state",
            "coalesce(note, '') AS note",
            "user_name",
            "requested_at AS decided_at",
        )
    )
