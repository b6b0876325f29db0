"""Ledger account mappings and postings used by the reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.functions.amounts import round_money, sum_money_columns, coalesce_zero
from marginloom.functions.periods import PERIOD, date_to_period, year_and_month
from marginloom.functions.sql import (
    literal_table,
    literal,
    aliased_columns,
    aliased_exprs,
)
from marginloom.operators.frames import union_by_name

# Components that an account can be reconciled against.
MATERIAL_ACCOUNTS = "MATERIALE"
TRANSPORT_ACCOUNTS = "TRASPORTO"
# Account roles within a component.
PURCHASES = "ACQUISTO"
PURCHASE_CHARGES = "ONERE_ACQUISTO"
STOCK = "RIMANENZE"
EXPENSE = "COSTO"

DEFAULT_ACCOUNTS = {
    (MATERIAL_ACCOUNTS, PURCHASES): ("06011000", "06011002"),
    (MATERIAL_ACCOUNTS, PURCHASE_CHARGES): (
        "06013000",
        "06014000",
        "06014001",
        "06014002",
        "06015000",
        "06015001",
    ),
    (MATERIAL_ACCOUNTS, STOCK): ("00041000", "00041100", "00041200", "00041300"),
    (TRANSPORT_ACCOUNTS, EXPENSE): (
        "06021600",
        "06021601",
        "06021602",
        "06021603",
        "06021604",
        "06021605",
        "06021606",
        "06021607",
        "06021610",
        "06021611",
        "06021612",
        "06021613",
    ),
}

# ledger_lines.side code for a debit.
DEBIT = 4980736
NET_AMOUNT = round_money(
    f"IF(side = {DEBIT}, {coalesce_zero('amount')}, -{coalesce_zero('amount')})"
)


def build_default_account_map(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_ACCOUNTS`` as a DataFrame with ``account``, ``component`` and ``role`` columns."""
    rows = [
        (account, *component_role)
        for component_role, accounts in DEFAULT_ACCOUNTS.items()
        for account in accounts
    ]
    return literal_table(spark, ["account", "component", "role"], rows)


def get_mapped_postings(ledger_lines: DataFrame, account_map: DataFrame) -> DataFrame:
    """Return ledger lines on mapped accounts, adding ``net`` (debit minus credit) and the accrual year and month."""
    return ledger_lines.join(account_map, "account").selectExpr(
        "*", *year_and_month("accrual_date"), *aliased_exprs(net=NET_AMOUNT)
    )


def account_totals(postings: DataFrame) -> DataFrame:
    """Aggregate line counts and net amounts by account and accrual month."""
    return postings.groupBy("account", "year", "month", "component", "role").agg(
        *aliased_columns(line_count="count(*)", **sum_money_columns("net"))
    )


def find_undocumented_purchases(
    postings: DataFrame, purchase_docs: DataFrame
) -> DataFrame:
    """Goods booked by a journal that names no purchase document, such as a manual accrual."""
    purchase_postings = postings.filter(f"role = {literal(PURCHASES)}")
    document_ids = purchase_docs.selectExpr("purchase_doc_id AS ref_id")
    orphaned_postings = purchase_postings.filter("ref_id IS NOT NULL").join(
        document_ids, "ref_id", "left_anti"
    )
    return union_by_name(purchase_postings.filter("ref_id IS NULL"), orphaned_postings)


def find_posting_issues(postings: DataFrame, purchase_docs: DataFrame) -> DataFrame:
    """Return postings that need review: undocumented purchases and charges posted outside their accrual month."""
    out_of_period = postings.filter(
        f"role = {literal(PURCHASE_CHARGES)} AND {date_to_period('posting_date')} <> {PERIOD}"
    )
    return union_by_name(
        find_undocumented_purchases(postings, purchase_docs).selectExpr(
            "*", "'NO_DOCUMENT' AS issue"
        ),
        out_of_period.selectExpr("*", "'OTHER_MONTH' AS issue"),
    ).selectExpr(
        "journal_id",
        "line_no",
        "issue",
        "account",
        "accrual_date",
        "posting_date",
        "net",
    )
