"""Predefined transport cost queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.operators.staging import new_scratch_path
from marginloom.plans import reports
from marginloom.plans.books import Books
from marginloom.transport import checks, costs, tariff


def weight_band_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's transport cost from the tariff for its channel, area, weight and date."""
    return costs.estimate_weight_band_costs(Books(spark, data_dir).tariffed_documents)


def document_transport_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's transport cost, preferring the carrier bill, then picking estimate, then tariff."""
    return Books(spark, data_dir).document_transport.selectExpr(
        "sale_doc_id", "tier", "cost"
    )


def tariff_derivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a yearly weight-band tariff from carrier bills and also write it as a loadable tariff file."""
    return reports.propose_tariff(
        Books(spark, data_dir), new_scratch_path(spark, "tariff-file")
    )


def approximate_band_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median billed cost per year, country and weight band."""
    return tariff.compute_approximate_medians(
        tariff.banded_shipments(Books(spark, data_dir).carrier_shipments)
    )


def carrier_load_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loaded carrier bills and whether each bill's month has been charged to sales."""
    books = Books(spark, data_dir)
    return checks.build_bill_register(books.carrier_shipments, books.document_transport)


def carrier_cost_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's monthly billed cost by how it was attributed."""
    books = Books(spark, data_dir)
    return checks.attribute_carrier_costs(books.carrier_shipments, books.order_bridge)


def unattributed_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List billed outbound shipments with no matching invoice, for follow-up."""
    return Books(spark, data_dir).unattributed_shipments


def transport_still_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents whose transport cost is still an estimate, for follow-up."""
    books = Books(spark, data_dir)
    books.will_share("sales_lines", "document_transport")
    return checks.find_unbilled_documents(
        books.document_transport, books.line_transport
    )


def transport_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three year-to-date transport checks: estimated costs, unattributed costs and ledger reconciliation."""
    books = Books(spark, data_dir)
    books.will_share("order_bridge", "carrier_shipments")
    return checks.build_validation_report(
        books.line_transport,
        books.unattributed_shipments,
        books.account_totals,
        books.settings.months,
    )


def transport_ledger_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly transport charges, by cost source, with the ledger's transport accounts."""
    books = Books(spark, data_dir)
    return checks.compare_with_ledger(books.line_transport, books.account_totals)


def transport_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of tariff estimates against the amounts carriers later billed."""
    return checks.compute_estimate_accuracy(Books(spark, data_dir).document_transport)
