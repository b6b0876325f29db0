"""Enrich the accounts, items and documents in a drill-down with human-readable labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.costing.movements import IS_PURCHASE
from marginloom.functions.sql import decode, literal, aliased_columns, aliased_exprs
from marginloom.operators.frames import union_by_name
from marginloom.operators.staging import stage
from marginloom.reconciliation.facts import SUBJECT_KINDS

# Maps each bridge term to the reason a subject appears in it.
TERM_CAUSES = {
    "rim_iniz": "opening stock valued differently",
    "rim_fin": "closing stock valued differently",
    "uscita_prec": "shipped in the period, invoiced before it",
    "uscita_diff": "shipped but not invoiced",
    "fatt_nonsped": "invoiced but not shipped",
    "sost_sped": "another product shipped than invoiced",
    "fba": "sent to the marketplace's warehouse",
    "resi": "returned by customers",
    "rettneg": "stock written down",
    "rettpos": "stock written up",
    "ricnf_oneri": "charges booked but not loaded on stock",
    "ricnf_nofatt": "received but never invoiced",
    "ricnf_dopo": "received in the period, invoiced after it",
    "ricnf_prec": "received in the period, invoiced before it",
    "fatt_carico_dopo": "invoiced in the period, received after it",
    "glnodoc": "booked without a purchase document",
    "cogs": "cost of goods sold",
    "bilancio": "consumption in the accounts",
}

_SUBJECT_KEYS = ["subject_kind", "subject"]


def enrich_subjects(
    detail: DataFrame,
    account_map: DataFrame,
    item_master: DataFrame,
    stock_entries: DataFrame,
    sale_docs: DataFrame,
    ledger_lines: DataFrame,
    parties: DataFrame,
) -> DataFrame:
    """Add ``cause`` and, where available, each subject's description, document number, date and party."""
    detail = stage(detail, "bridge-detail")

    def select_labels(source: DataFrame, key_column: str, **columns: str) -> DataFrame:
        subject_exprs = aliased_exprs(
            subject_kind=literal(SUBJECT_KINDS[key_column]),
            subject=f"string({key_column})",
        )
        return source.selectExpr(*subject_exprs, *aliased_exprs(**columns)).join(
            detail, _SUBJECT_KEYS, "left_semi"
        )

    customer_type = str(codes.CUSTOMER)
    supplier_type = str(codes.SUPPLIER)
    entry_columns = {
        "party": "party",
        "party_type": f"IF({IS_PURCHASE}, {supplier_type}, {customer_type})",
    }
    journal_columns = {
        "description": "notes",
        "doc_date": "posting_date",
        "party": "party",
        "party_type": supplier_type,
    }
    labels = union_by_name(
        select_labels(account_map, "account", description="role"),
        select_labels(
            item_master,
            "item",
            description="description",
            party="supplier",
            party_type=supplier_type,
        ),
        select_labels(
            stock_entries,
            "entry_id",
            description="reason",
            doc_no="doc_no",
            doc_date="posting_date",
            **entry_columns,
        ),
        select_labels(
            sale_docs,
            "sale_doc_id",
            doc_no="doc_no",
            doc_date="doc_date",
            party="customer",
            party_type=customer_type,
        ),
        select_labels(ledger_lines, "journal_id", **journal_columns)
        .groupBy(*_SUBJECT_KEYS)
        .agg(
            *aliased_columns(**{column: f"max({column})" for column in journal_columns})
        ),
    )
    labels_with_parties = labels.join(parties, ["party", "party_type"], "left")
    return detail.join(labels_with_parties, _SUBJECT_KEYS, "left").selectExpr(
        *detail.columns,
        *aliased_exprs(cause=decode("term", TERM_CAUSES)),
        "description",
        "doc_no",
        "doc_date",
        "party",
        "party_name",
    )
