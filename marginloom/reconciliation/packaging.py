"""Reconcile packaging postings against receipts. Packaging is expensed immediately, so it is reconciled separately."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.costing.movements import EURO_VALUE, explode_item_lines
from marginloom.functions.amounts import (
    exact_value,
    round_money,
    sum_money_columns,
    total,
)
from marginloom.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    aliased_exprs,
    struct,
)
from marginloom.links.purchases import IS_GOODS_RECEIPT
from marginloom.operators.frames import union_by_name
from marginloom.operators.joins import lookup_join
from marginloom.operators.staging import stage
from marginloom.operators.unions import sum_over_set_unions
from marginloom.reconciliation.ledger import NET_AMOUNT
from marginloom.reconciliation.purchases import (
    RECONCILIATION_TOTALS,
    DIFFERENCE,
    NEGLIGIBLE_AMOUNT,
)
from marginloom.sources.masters import IS_PACKAGING

PACKAGING_ACCOUNT = "06021505"
PAYABLES_PREFIX = "0502"
# An invoice matches its receipts if they differ by less than one cent.
MATCH_TOLERANCE = 0.01
# Length of the description prefix used to group lines without an item code.
DESCRIPTION_LENGTH = 50
# A direct posting's journal references something other than a purchase invoice.
IS_DIRECT_POSTING = f"ref_type <> {codes.REF_PURCHASE_INVOICE}"

_IS_PACKAGING_ACCOUNT = f"account = {literal(PACKAGING_ACCOUNT)}"
_DELIVERY_JOIN_KEY = struct("origin_id", "year", "supplier")
_IS_FROM_INVOICE = f"ref_type = {codes.REF_PURCHASE_INVOICE} AND ref_id IS NOT NULL"


def packaging_postings(ledger_lines: DataFrame) -> DataFrame:
    """Return packaging account postings with the supplier from each journal's first payables line."""
    suppliers = (
        ledger_lines.filter(
            f"startswith(account, {literal(PAYABLES_PREFIX)}) AND trim(party) <> ''"
        )
        .groupBy("journal_id")
        .agg(*aliased_columns(supplier="min_by(party, line_no)"))
    )
    return lookup_join(
        ledger_lines.filter(_IS_PACKAGING_ACCOUNT), suppliers, ["journal_id"]
    ).selectExpr(
        "journal_id",
        "ref_type",
        "ref_id",
        "accrual_date",
        *aliased_exprs(
            year="year(accrual_date)",
            supplier="coalesce(supplier, '')",
            ledger=NET_AMOUNT,
        ),
    )


def packaging_receipts(stock_entries: DataFrame, item_master: DataFrame) -> DataFrame:
    """Sum the euro value of packaging on each goods receipt."""
    return (
        explode_item_lines(stock_entries.filter(IS_GOODS_RECEIPT))
        .join(item_master.filter(IS_PACKAGING), "item", "left_semi")
        .selectExpr("*", "coalesce(party, '') AS supplier")
        .groupBy("entry_id", "posting_date", "year", "supplier")
        .agg(*aliased_columns(received=f"sum({EURO_VALUE})"))
    )


def reconcile_packaging(postings: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compare booked and received amounts by year and supplier, with the residual after excluding direct postings."""
    direct_total = round_money(total("ledger", IS_DIRECT_POSTING))
    return (
        union_by_name(postings, receipts)
        .groupBy("year", "supplier")
        .agg(*aliased_columns(**RECONCILIATION_TOTALS, direct=direct_total))
        .selectExpr(
            "year",
            "supplier",
            "ledger",
            "direct",
            "received",
            *aliased_exprs(
                difference=DIFFERENCE, residual=exact_value(f"{DIFFERENCE} - direct")
            ),
        )
    )


def match_packaging_documents(
    postings: DataFrame, receipts: DataFrame, cross_references: DataFrame
) -> DataFrame:
    """Return every invoice, direct journal and unmatched receipt with the cause of its difference.

    A receipt is matched to an invoice with the same year and supplier when both derive from the same delivery note.
    ``postings`` and ``receipts`` are scanned multiple times.
    """
    booked = postings.selectExpr(
        "year",
        "supplier",
        "ledger",
        *aliased_exprs(
            doc_kind=f"IF({_IS_FROM_INVOICE}, 'INVOICE', 'DIRECT')",
            doc_id=f"IF({_IS_FROM_INVOICE}, ref_id, journal_id)",
        ),
    )

    document_keys = ["year", "supplier", "doc_kind", "doc_id"]
    invoices = (
        booked.filter("doc_kind = 'INVOICE'").selectExpr(*document_keys).distinct()
    )

    def stage_origins(
        documents: DataFrame, derived_type: int, id_column: str, **columns: str
    ) -> DataFrame:
        references = cross_references.filter(
            f"derived_type = {derived_type}"
        ).withColumnRenamed("derived_id", id_column)
        origins = documents.join(references, id_column).selectExpr(
            *aliased_exprs(set_id=_DELIVERY_JOIN_KEY, **columns)
        )
        return stage(origins.distinct(), "document-origins")

    invoice_origins = stage_origins(
        invoices, codes.REF_PURCHASE_INVOICE, "doc_id", owner=struct(*document_keys)
    )
    receipt_origins = stage_origins(
        receipts, codes.REF_STOCK_ENTRY, "entry_id", member="entry_id", value="received"
    )
    received_by_invoice = sum_over_set_unions(
        invoice_origins, receipt_origins
    ).selectExpr("owner.*", "value AS received")
    matched_ids = receipt_origins.join(
        invoice_origins, "set_id", "left_semi"
    ).selectExpr("member AS entry_id")
    unmatched_receipts = receipts.filter(f"abs(received) > {NEGLIGIBLE_AMOUNT}").join(
        matched_ids, "entry_id", "left_anti"
    )
    cause_conditions = {
        "DIRECT": "doc_kind = 'DIRECT'",
        "NOT_INVOICED": "doc_kind = 'RECEIPT'",
        "MATCHED": f"abs(ledger - received) < {MATCH_TOLERANCE}",
        "NO_RECEIPT": "received = 0",
    }
    return (
        union_by_name(
            booked,
            received_by_invoice,
            unmatched_receipts.selectExpr(
                "*", "'RECEIPT' AS doc_kind", "entry_id AS doc_id"
            ),
        )
        .groupBy(*document_keys)
        .agg(*aliased_columns(**RECONCILIATION_TOTALS))
        .selectExpr(
            "*",
            *aliased_exprs(
                difference=DIFFERENCE,
                cause=case_when(cause_conditions, "UNCODED_LINES"),
            ),
        )
    )


def find_uncoded_lines(purchase_docs: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Return packaging invoice lines that have no item code and are therefore never received into stock."""
    booked_invoice_ids = ledger_lines.filter(
        f"{_IS_PACKAGING_ACCOUNT} AND {_IS_FROM_INVOICE}"
    ).selectExpr("ref_id AS purchase_doc_id")
    return (
        purchase_docs.join(
            booked_invoice_ids.distinct(), "purchase_doc_id", "left_semi"
        )
        .selectExpr("purchase_doc_id", "supplier", "doc_no", "inline(doc_lines)")
        .filter("item IS NULL OR trim(item) = ''")
        .selectExpr(
            "* EXCEPT (description)",
            f"left(coalesce(description, ''), {DESCRIPTION_LENGTH}) AS description",
        )
        .groupBy("purchase_doc_id", "description", "supplier", "doc_no")
        .agg(*aliased_columns(**sum_money_columns("amount")))
        .filter("amount <> 0")
    )
