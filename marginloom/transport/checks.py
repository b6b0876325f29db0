"""Transport checks: carrier cost attribution, outstanding estimates, and reconciliation with the ledger."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.functions.amounts import round_money, sum_money_columns, total
from marginloom.functions.periods import Month, year_and_month
from marginloom.functions.sql import (
    decode,
    case_when,
    literal,
    aliased_columns,
    aliased_exprs,
)
from marginloom.operators.frames import union_by_name
from marginloom.operators.joins import lookup_join
from marginloom.operators.timeline import aggregate_at_closes
from marginloom.reconciliation.ledger import TRANSPORT_ACCOUNTS
from marginloom.sources.carrier_files import BILL_KEYS, INBOUND, OUTBOUND
from marginloom.transport.costs import TIER_CARRIER_BILL, TIER_NAMES

# Letter code shown in worklists for each sales document type.
DOC_LETTERS = {
    codes.INVOICE: "F",
    codes.ACCOMPANYING_INVOICE: "F",
    codes.RECEIPT: "R",
    codes.CREDIT_NOTE: "N",
    codes.REPLACEMENT: "S",
}
# Maximum error, relative to the billed cost, for an estimate to count as accurate.
ESTIMATE_TOLERANCE = Decimal("0.15")

_IS_OUTBOUND = f"shipment_type <=> {literal(OUTBOUND)}"
_IS_INBOUND = f"shipment_type <=> {literal(INBOUND)}"


def aggregate_bill_totals(carrier_shipments: DataFrame, missing: str) -> DataFrame:
    """Aggregate shipments to one row per current bill, filling a null carrier or destination with ``missing``."""
    filled_keys = {
        key: f"coalesce({key}, {literal(missing)})"
        for key in ("carrier", "destination")
    }
    return (
        carrier_shipments.selectExpr(
            "* EXCEPT (carrier, destination)", *aliased_exprs(**filled_keys)
        )
        .groupBy(*BILL_KEYS)
        .agg(
            *aliased_columns(
                file_id="max(file_id)",
                shipments="count(*)",
                **sum_money_columns("total"),
                loaded_at="max(loaded_at)",
            )
        )
    )


def build_bill_register(
    carrier_shipments: DataFrame, document_costs: DataFrame
) -> DataFrame:
    """List the loaded bills, flagging whether any transport has been charged to sales in the same month."""
    charged_months = document_costs.selectExpr(
        *year_and_month("doc_date"), "true AS charged"
    ).distinct()
    return (
        aggregate_bill_totals(carrier_shipments, codes.UNKNOWN)
        .join(charged_months, ["year", "month"], "left")
        .selectExpr(
            *BILL_KEYS,
            "shipments",
            "total",
            "loaded_at",
            "charged IS TRUE AS processed",
        )
    )


def attribute_carrier_costs(
    carrier_shipments: DataFrame, order_bridge: DataFrame
) -> DataFrame:
    """Split each carrier's monthly total into five attribution categories that sum to it."""
    category_conditions = {
        "attributed": f"{_IS_OUTBOUND} AND invoiced",
        "not_invoiced": f"{_IS_OUTBOUND} AND NOT invoiced",
        "unknown_reference": f"{_IS_OUTBOUND} AND invoiced IS NULL",
        "returns": _IS_INBOUND,
        "other": f"NOT ({_IS_OUTBOUND} OR {_IS_INBOUND})",
    }
    sum_exprs = {
        category: round_money(total("total", condition))
        for category, condition in category_conditions.items()
    }
    return (
        _with_invoiced_flag(carrier_shipments, order_bridge)
        .fillna({"carrier": codes.UNKNOWN})
        .groupBy("year", "month", "carrier")
        .agg(
            *aliased_columns(
                shipments="count(*)", **sum_money_columns("total"), **sum_exprs
            )
        )
    )


def unattributed(carrier_shipments: DataFrame, order_bridge: DataFrame) -> DataFrame:
    """Return outbound shipments that cannot be attributed to an invoice, with the cause."""
    cause = case_when({"UNKNOWN_REFERENCE": "invoiced IS NULL"}, "NOT_INVOICED")
    return (
        _with_invoiced_flag(carrier_shipments.filter(_IS_OUTBOUND), order_bridge)
        .filter("invoiced IS NOT TRUE")
        .selectExpr(
            "file_id",
            "record_no",
            "year",
            "month",
            "carrier",
            "order_ref",
            "total",
            *aliased_exprs(cause=cause),
        )
    )


def find_unbilled_documents(
    document_costs: DataFrame, line_transport: DataFrame
) -> DataFrame:
    """Return documents that no carrier has billed yet. A null ``picked_on`` means the document has not shipped."""
    is_estimated = f"tier < {TIER_CARRIER_BILL}"
    return (
        _sum_charges_by_document(line_transport.filter(is_estimated))
        .join(document_costs.filter(is_estimated), ["sale_doc_id", "tier"])
        .selectExpr(
            "sale_doc_id",
            "doc_date",
            *aliased_exprs(doc_letter=decode("doc_type", DOC_LETTERS)),
            "channel",
            "weight",
            "tier",
            "amount",
            "picked_on",
        )
    )


def build_validation_report(
    line_transport: DataFrame,
    unattributed_shipments: DataFrame,
    account_totals: DataFrame,
    closes: Sequence[Month],
) -> DataFrame:
    """Report year-to-date charged, estimated, unattributed and ledger totals at each period close."""
    charges = _sum_charges_by_document(line_transport).selectExpr(
        "year",
        "month",
        *aliased_exprs(
            charged="amount",
            estimated=f"IF(tier < {TIER_CARRIER_BILL}, amount, NULL)",
            estimated_documents=f"int(tier < {TIER_CARRIER_BILL})",
        ),
    )
    unattributed_costs = unattributed_shipments.selectExpr(
        "year", "month", "total AS unattributed", "1 AS unattributed_rows"
    )
    postings = _filter_transport_accounts(account_totals).selectExpr(
        "year", "month", "net AS ledger"
    )
    metrics = {
        "charged": round_money("charged"),
        "estimated": round_money("estimated"),
        "estimated_documents": "estimated_documents",
        "unattributed": round_money("unattributed"),
        "unattributed_rows": "unattributed_rows",
        "ledger": round_money("ledger"),
    }
    return aggregate_at_closes(
        [charges, unattributed_costs, postings], list(metrics), closes
    ).selectExpr(
        "year",
        "month",
        *aliased_exprs(**metrics, delta=round_money("charged - ledger")),
    )


def compare_with_ledger(
    line_transport: DataFrame, account_totals: DataFrame
) -> DataFrame:
    """Return monthly totals for both sides of the reconciliation: charges by tier and ledger postings by account."""
    charges = line_transport.selectExpr(
        "year",
        "month",
        "amount",
        *aliased_exprs(side="'CHARGED'", member=decode("tier", TIER_NAMES)),
    )
    postings = _filter_transport_accounts(account_totals).selectExpr(
        "year", "month", *aliased_exprs(amount="net", side="'LEDGER'", member="account")
    )
    return (
        union_by_name(charges, postings)
        .groupBy("year", "month", "side", "member")
        .agg(*aliased_columns(**sum_money_columns("amount")))
    )


def compute_estimate_accuracy(document_costs: DataFrame) -> DataFrame:
    """Compare tariff estimates with actual billed costs by year, area and weight band."""
    abs_error = "abs(cost - rule.cost)"
    return (
        document_costs.filter(f"tier = {TIER_CARRIER_BILL} AND rule IS NOT NULL")
        .selectExpr("*", "year(doc_date) AS year", "rule.weight_from", "rule.weight_to")
        .groupBy("year", "macro_area", "weight_from", "weight_to")
        .agg(
            *aliased_columns(
                documents="count(*)",
                actual=round_money("sum(cost)"),
                estimated=round_money("sum(rule.cost)"),
                absolute_error=round_money(f"sum({abs_error})"),
                within_15_pct=f"count_if({abs_error} <= {ESTIMATE_TOLERANCE} * cost)",
            )
        )
    )


def _sum_charges_by_document(line_transport: DataFrame) -> DataFrame:
    return line_transport.groupBy("sale_doc_id", "year", "month", "tier").agg(
        *aliased_columns(**sum_money_columns("amount"))
    )


def _filter_transport_accounts(account_totals: DataFrame) -> DataFrame:
    return account_totals.filter(f"component = {literal(TRANSPORT_ACCOUNTS)}")


def _with_invoiced_flag(
    carrier_shipments: DataFrame, order_bridge: DataFrame
) -> DataFrame:
    """Add ``invoiced``: whether any order matching ``order_ref`` has an invoice, or null if no order matches."""
    invoiced_flags = order_bridge.groupBy("order_no").agg(
        *aliased_columns(invoiced="count(invoice_id) > 0")
    )
    return lookup_join(
        carrier_shipments,
        invoiced_flags.withColumnRenamed("order_no", "order_ref"),
        ["order_ref"],
    )
