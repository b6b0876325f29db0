"""Accountants' decisions on proposed shipment-invoice matches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.sql import case_when, literal, aliased_exprs
from marginloom.links.proposals import PAIR_KEY
from marginloom.operators.joins import lookup_join
from marginloom.sources.requests import get_latest_requests

# Review states of a shipment-invoice pair.
PROPOSED = "PROPOSTO"
CONFIRMED = "CONFERMATO"
DISCARDED = "SCARTATO"
REJECTED = "RIFIUTATO"


def match_decisions(requests: DataFrame) -> DataFrame:
    """Return the latest decision for each shipment, as ``choice`` and ``chosen_invoice``."""
    return get_latest_requests(requests, "match", ["choice", "invoice_id"]).selectExpr(
        "entry_id",
        "coalesce(choice, 'reset') AS choice",
        "invoice_id AS chosen_invoice",
    )


def get_confirmed_pairs(decisions: DataFrame) -> DataFrame:
    """Return the pairs confirmed by accountants. A confirmation takes effect only if the pair was proposed."""
    return decisions.filter("choice = 'confirm'").selectExpr(
        "entry_id", "chosen_invoice AS invoice_id"
    )


def apply_decisions(proposals: DataFrame, decisions: DataFrame) -> DataFrame:
    """Update ``state`` for shipments with a decision. Confirming a pair discards the shipment's other candidates."""
    state_conditions = {
        CONFIRMED: "choice = 'confirm' AND invoice_id = chosen_invoice",
        DISCARDED: "choice = 'confirm'",
        REJECTED: "choice = 'reject'",
        PROPOSED: "choice IS NOT NULL",
    }
    return lookup_join(proposals, decisions, ["entry_id"]).selectExpr(
        "* EXCEPT (state, choice, chosen_invoice)",
        *aliased_exprs(state=f"coalesce({case_when(state_conditions)}, state)"),
    )


def preserve_states(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Copy the stored ``state`` to rebuilt proposals; new pairs default to ``PROPOSED``."""
    reviewed_pairs = stored.filter(f"state <> {literal(PROPOSED)}").selectExpr(
        *PAIR_KEY, "state"
    )
    return rebuilt.join(reviewed_pairs, list(PAIR_KEY), "left").fillna(
        {"state": PROPOSED}
    )
