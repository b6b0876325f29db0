"""Reconcile recomputed cost of goods sold (COGS) to ledger material consumption for any periods within a year.

Results without ``first_month`` assume that all periods start in the same month; ``month`` is each period's last month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginloom.functions.amounts import exact_value, round_money
from marginloom.functions.periods import Span
from marginloom.functions.sql import (
    array,
    literal,
    aliased_columns,
    aliased_exprs,
    is_in,
    struct,
)
from marginloom.operators.ranking import top_n_with_residual
from marginloom.operators.staging import stage
from marginloom.reconciliation.facts import SUBJECT_KEY, SUBJECT_KIND, Facts

CONSUMPTION = "purchases + charges + book_opening - book_closing"

# Bridge terms by group. Each is a signed amount added to COGS to reconcile it to consumption.
TERM_GROUPS = {
    "STOCK": {
        "rim_iniz": "book_opening - our_opening",
        "rim_fin": "our_closing - book_closing",
    },
    "SALES": {
        "uscita_prec": "shipped_invoiced_before",
        "uscita_diff": "shipped_not_invoiced",
        "fatt_nonsped": "0 - cogs_not_shipped",
        "sost_sped": "substituted",
        "fba": "0 - transferred",
    },
    "ADJUSTMENTS": {
        "resi": "0 - returned",
        "rettneg": "adjusted_down",
        "rettpos": "0 - adjusted_up",
    },
    "PURCHASES": {
        "ricnf_oneri": f"{exact_value('charges')} - {exact_value('our_charges')}",
        "ricnf_nofatt": "-not_invoiced",
        "ricnf_dopo": "-invoiced_after",
        "ricnf_prec": "-invoiced_before",
        "fatt_carico_dopo": "received_later",
        "glnodoc": "without_document",
    },
}
TERMS = {
    term: formula for group in TERM_GROUPS.values() for term, formula in group.items()
}
# Start and end values of the bridge. Both cover products only.
BRIDGE_ENDPOINTS = {
    "cogs": "cogs",
    "bilancio": f"{CONSUMPTION} - packaging_opening + packaging_closing",
}

_LEDGER_MEASURES = {
    **{
        name: round_money(name)
        for name in ("purchases", "charges", "book_opening", "book_closing")
    },
    "consumption": round_money(CONSUMPTION),
}
_TIE_OUT_MEASURES = {
    **_LEDGER_MEASURES,
    "cogs": round_money("all_cogs"),
    "delta": round_money(f"{CONSUMPTION} - all_cogs"),
    "our_opening": "our_opening",
    "our_closing": "our_closing",
}


def compute_tie_out(facts: Facts, periods: Sequence[Span]) -> DataFrame:
    """Compare ledger consumption with COGS, including both the book and recomputed stock valuations."""
    return _select_closing_totals(facts, periods, **_TIE_OUT_MEASURES)


def compute_consumption_by_account(facts: Facts, periods: Sequence[Span]) -> DataFrame:
    """Compute each material account's contribution to consumption."""
    return (
        facts.totals(periods, by=["subject"])
        .filter(" OR ".join(f"{amount} <> 0" for amount in facts.amounts))
        .selectExpr(
            "year",
            "last_month AS month",
            f"{SUBJECT_KEY} AS account",
            *aliased_exprs(**_LEDGER_MEASURES),
        )
    )


def compute_purchase_timing(facts: Facts, periods: Sequence[Span]) -> DataFrame:
    """Break down the difference between goods received and purchases booked into its five components."""
    timing_exprs = {
        name: exact_value(name)
        for name in (
            "not_invoiced",
            "invoiced_before",
            "invoiced_after",
            "received_later",
        )
    }
    return _select_closing_totals(
        facts, periods, **timing_exprs, without_document=round_money("without_document")
    )


def compute_stock_terms(facts: Facts, periods: Sequence[Span]) -> DataFrame:
    """Compute the terms that depend only on stock and ledger data, and the bridge's target consumption."""
    return _select_closing_totals(
        facts,
        periods,
        **_cast_terms_to_double(
            "rim_iniz",
            "rim_fin",
            "resi",
            "fba",
            "ricnf_oneri",
            "rettneg",
            "rettpos",
            "bilancio",
        ),
    )


def compute_sales_terms(facts: Facts, periods: Sequence[Span]) -> DataFrame:
    """Compute COGS and the terms caused by mismatches between shipments and invoices."""
    money_exprs = {
        "cogs": round_money(BRIDGE_ENDPOINTS["cogs"]),
        "fatt_nonsped": round_money(TERMS["fatt_nonsped"]),
    }
    return _select_closing_totals(
        facts,
        periods,
        **money_exprs,
        **_cast_terms_to_double("sost_sped", "uscita_prec", "uscita_diff"),
    )


def build_full_bridge(facts: Facts, periods: Sequence[Span]) -> DataFrame:
    """Build the bridge with one row per period end and term, including the term's group subtotal.

    ``spiegato`` is COGS plus all terms. Any unexplained difference from consumption is reported as
    ``non_giust`` and never absorbed into another term.
    """
    explained_expr = " + ".join(["cogs", *TERMS])
    totals = {
        "cogs": "cogs",
        "spiegato": explained_expr,
        "non_giust": f"bilancio - ({explained_expr})",
        "bilancio": "bilancio",
    }
    term_structs = [
        struct(
            term=literal(term),
            term_group=literal(group),
            value=term,
            group_total=" + ".join(terms),
        )
        for group, terms in TERM_GROUPS.items()
        for term in terms
    ]
    term_structs += [
        struct(
            term=literal(term), term_group="'TOTALS'", value=value, group_total="NULL"
        )
        for term, value in totals.items()
    ]
    closing_totals = _select_closing_totals(
        facts, periods, **_cast_terms_to_double(*TERMS, *BRIDGE_ENDPOINTS)
    )
    return closing_totals.selectExpr("year", "month", f"inline({array(term_structs)})")


def compute_period_measures(facts: Facts, periods: Sequence[Span]) -> DataFrame:
    """Return tie-out, bridge, purchase and packaging totals as one row per period, ``report`` and ``measure``.

    Ledger opening stock is always the start-of-year balance, so ``earlier_change`` holds its change before the period.
    """

    def build_difference_expr(booked: str, received: str) -> str:
        return f"{exact_value(booked)} - {exact_value(received)}"

    terms = _cast_terms_to_double(*TERMS, *BRIDGE_ENDPOINTS)
    explained_expr = " + ".join(terms[term] for term in ["cogs", *TERMS])
    reports = {
        "TIE_OUT": {
            **_TIE_OUT_MEASURES,
            "earlier_change": "coalesce(closing_before - book_opening, 0)",
        },
        "BRIDGE": {
            **terms,
            "spiegato": explained_expr,
            "non_giust": f"{terms['bilancio']} - ({explained_expr})",
        },
        "PURCHASES": {
            "ledger": "purchases + charges",
            "received": "products_received",
            "difference": build_difference_expr(
                "purchases + charges", "products_received"
            ),
        },
        "PACKAGING": {
            "ledger": "packaging_booked",
            "direct": "packaging_direct",
            "received": "packaging_received",
            "difference": build_difference_expr(
                "packaging_booked", "packaging_received"
            ),
            "residual": build_difference_expr(
                "packaging_booked - packaging_direct", "packaging_received"
            ),
        },
    }
    measure_structs = array(
        struct(
            report=literal(report), measure=literal(measure), value=f"double({value})"
        )
        for report, measures in reports.items()
        for measure, value in measures.items()
    )
    # Aggregate each period alongside its preceding year-to-date period. Each window partition has at most 78 rows.
    prior_periods = {
        Span(year, 1, first_month - 1)
        for year, first_month, _ in periods
        if first_month > 1
    }
    closing_balances_expr = "collect_list(IF(first_month = 1, struct(last_month, book_closing), NULL)) OVER (PARTITION BY year)"
    return (
        facts.totals(sorted({*periods, *prior_periods}))
        .selectExpr(
            "*",
            *aliased_exprs(
                closing_before=f"try_element_at(map_from_entries({closing_balances_expr}), first_month - 1)"
            ),
        )
        .filter(
            is_in(
                "concat_ws(' ', year, first_month, last_month)",
                (" ".join(map(str, span)) for span in periods),
            )
        )
        .selectExpr(*Span._fields, f"inline({measure_structs})")
    )


def build_drilldown(
    facts: Facts, periods: Sequence[Span], limit: int = 300
) -> DataFrame:
    """Return the top accounts, items or documents for each bridge term and endpoint, plus a residual row for the rest."""
    term_structs = array(
        struct(term=literal(term), value=value)
        for term, value in _cast_terms_to_double(*TERMS, *BRIDGE_ENDPOINTS).items()
    )
    subject_totals = (
        facts.subject_totals(periods)
        .selectExpr("year", "last_month AS month", "subject", f"inline({term_structs})")
        .filter("value <> 0")
    )
    top_subjects = top_n_with_residual(
        stage(subject_totals, "bridge-subjects"),
        ["year", "month", "term"],
        "subject",
        limit,
    )
    subject_exprs = aliased_exprs(
        subject_kind=f"coalesce({SUBJECT_KIND}, 'ALL_OTHERS')", subject=SUBJECT_KEY
    )
    return top_subjects.selectExpr(
        "year", "month", "term", "position", *subject_exprs, "value"
    )


def cogs_by_item(product_cogs: DataFrame, limit: int = 300) -> DataFrame:
    """Return each year's top items by COGS, exact to the cent, plus a residual row for the rest."""
    item_totals = product_cogs.groupBy("year", "item").agg(
        *aliased_columns(value="sum(cogs)")
    )
    return top_n_with_residual(
        stage(item_totals, "cogs-by-item"), ["year"], "item", limit
    ).selectExpr("year", "item", *aliased_exprs(value=round_money("value")), "position")


def _cast_terms_to_double(*terms: str) -> dict[str, str]:
    return {term: f"double({(TERMS | BRIDGE_ENDPOINTS)[term]})" for term in terms}


def _select_closing_totals(
    facts: Facts, periods: Sequence[Span], **columns: str
) -> DataFrame:
    return facts.totals(periods).selectExpr(
        "year", "last_month AS month", *aliased_exprs(**columns)
    )
