"""Incremental updates to the order bridge that relink only the orders affected by a change."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from marginloom.functions.sql import aliased_exprs
from marginloom.links.sales import (
    DOC_ID_IN_ORDER_NO,
    IS_BILLING,
    IS_DELIVERY,
    invoices,
    order_bridge,
)
from marginloom.operators.frames import union_by_name
from marginloom.operators.skipping import semi_join_with_pruning
from marginloom.operators.staging import stage
from marginloom.operators.watermarks import (
    filter_changed_blocks,
    exclude_changed_blocks,
    compute_watermark,
)


class BridgeSources(NamedTuple):
    """Source tables for the order bridge."""

    sale_orders: DataFrame
    sale_docs: DataFrame
    cross_references: DataFrame
    customers: DataFrame

    @property
    def orders(self) -> DataFrame:
        return self.sale_orders.selectExpr(
            "order_id", "trim(order_no) AS order_no", "order_date", "customer"
        )

    @property
    def references(self) -> DataFrame:
        relevant_refs = self.cross_references.filter(f"{IS_BILLING} OR {IS_DELIVERY}")
        return relevant_refs.selectExpr("origin_id", "derived_id", "derived_type")


def watched(sources: BridgeSources) -> dict[str, DataFrame]:
    """Return the source rows and columns that order-to-invoice links depend on."""
    payers = sources.customers.filter("invoicing_customer <> ''")
    return {
        "orders": sources.orders,
        "invoices": invoices(sources.sale_docs).drop("doc_no"),
        "references": sources.references,
        "payers": payers.selectExpr(
            "xxhash64(customer) AS key", "customer", "invoicing_customer"
        ),
    }


def bridge_watermark(sources: BridgeSources) -> DataFrame:
    """Compute the watermark of the inputs returned by ``watched``."""
    return compute_watermark(watched(sources))


def affected_orders(sources: BridgeSources, changed_blocks: DataFrame) -> DataFrame:
    """Return the orders whose reference path to an invoice passes through a changed block.

    Traversing the current references is sufficient. A removed path was broken at a changed row, and the traversal
    still reaches that row's block.
    """
    billing_refs, delivery_refs = (
        sources.references.filter(predicate) for predicate in (IS_BILLING, IS_DELIVERY)
    )
    affected_origins = (
        filter_changed_blocks(billing_refs, changed_blocks, invoices="derived_id")
        .selectExpr("origin_id")
        .distinct()
    )
    affected_origins = stage(affected_origins, "rebilled-origins")
    indirectly_affected = union_by_name(
        affected_origins,
        delivery_refs.join(
            affected_origins.selectExpr("origin_id AS derived_id"),
            "derived_id",
            "left_semi",
        ),
        filter_changed_blocks(delivery_refs, changed_blocks, references="derived_id"),
    )
    keys_by_source = {
        "orders": "order_id",
        "references": "order_id",
        "invoices": DOC_ID_IN_ORDER_NO,
    }
    directly_affected = filter_changed_blocks(
        sources.orders, changed_blocks, **keys_by_source, payers="xxhash64(customer)"
    )
    order_ids = union_by_name(
        directly_affected.selectExpr("order_id"),
        indirectly_affected.selectExpr("origin_id AS order_id"),
    ).distinct()
    return semi_join_with_pruning(
        sources.orders, stage(order_ids, "affected-ids"), "order_id"
    )


def relink_affected_orders(
    bridge: DataFrame,
    sources: BridgeSources,
    changed_blocks: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Return the bridge with the ``affected_orders`` relinked and deleted orders removed."""
    unchanged = exclude_changed_blocks(
        bridge, changed_blocks, "orders", "order_id"
    ).join(orders, "order_id", "left_anti")
    return union_by_name(unchanged, order_bridge(*reached_by(orders, sources)))


def reached_by(orders: DataFrame, sources: BridgeSources) -> BridgeSources:
    """Prune the sources to the given orders and their reachable references and documents to avoid shuffling the rest."""

    def get_outgoing_references(origins: DataFrame) -> DataFrame:
        return stage(
            sources.references.join(origins, "origin_id", "left_semi"),
            "reached-references",
        )

    first_hop = get_outgoing_references(orders.selectExpr("order_id AS origin_id"))
    references = union_by_name(
        first_hop,
        get_outgoing_references(
            first_hop.filter(IS_DELIVERY).selectExpr("derived_id AS origin_id")
        ),
    )
    referenced_doc_ids = union_by_name(
        references.filter(IS_BILLING).selectExpr("derived_id AS sale_doc_id"),
        orders.selectExpr("trim(order_no) AS order_no").selectExpr(
            *aliased_exprs(sale_doc_id=DOC_ID_IN_ORDER_NO)
        ),
    )
    documents = semi_join_with_pruning(
        sources.sale_docs, referenced_doc_ids, "sale_doc_id"
    )
    return BridgeSources(orders, documents, references, sources.customers)


def find_link_changes(
    before: DataFrame, after: DataFrame, key: str = "order_id"
) -> DataFrame:
    """Return the rows of ``after`` whose invoice differs from ``before``, including newly linked documents."""
    return (
        after.join(
            before.selectExpr(key, "invoice_id AS earlier_invoice_id"), key, "left"
        )
        .filter("NOT invoice_id <=> earlier_invoice_id")
        .selectExpr(*after.columns, "earlier_invoice_id")
    )
