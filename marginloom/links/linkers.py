"""Incremental link updates for shipments, supplier delivery notes and goods receipts.

Each linker defines the inputs its links depend on, finds the documents affected by a change, and relinks only those.
Traversing the current references is sufficient: a removed path was broken at a changed row, so either the traversal
still reaches that row's block or the stored link points into that block.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import DataFrame

from marginloom.links import purchases, relinking, sales
from marginloom.operators.frames import union_by_name
from marginloom.operators.skipping import semi_join_with_pruning
from marginloom.operators.staging import stage
from marginloom.operators.watermarks import filter_changed_blocks


class Linker(Protocol):
    """Interface for incrementally updating a link table with one row per ``key``."""

    key: ClassVar[str]

    def watched(self) -> dict[str, DataFrame]:
        """Return the rows and columns that the links depend on, as input to ``compute_watermark``."""

    def affected(
        self, changed_blocks: DataFrame, stored_links: DataFrame
    ) -> list[DataFrame]:
        """Return DataFrames covering every key whose link ``changed_blocks`` may have added, updated or deleted."""

    def link(self, keys: DataFrame) -> DataFrame:
        """Compute the links for the given keys, using only the source rows reachable from them."""


class LinkPatch(NamedTuple):
    """An incremental update: the reprocessed ``keys`` and their current ``links``."""

    keys: DataFrame
    links: DataFrame

    def changes(self, stored_links: DataFrame) -> bool:
        """Return whether the recomputed links differ from the stored links for any reprocessed key."""
        old_links = stored_links.join(self.keys, self.keys.columns, "left_semi").select(
            self.links.columns
        )
        return not union_by_name(
            old_links.exceptAll(self.links), self.links.exceptAll(old_links)
        ).isEmpty()

    def applied_to(self, stored_links: DataFrame) -> DataFrame:
        """Return the stored links with the rows for the reprocessed keys replaced by the recomputed links."""
        return union_by_name(
            stored_links.join(self.keys, self.keys.columns, "left_anti"), self.links
        )


def find_patch(
    linker: Linker, stored_links: DataFrame, changed_blocks: DataFrame, predicate: str
) -> LinkPatch:
    """Compute the patch that makes the stored links satisfying ``predicate`` match a full recompute."""
    candidate_keys = union_by_name(
        *(df.select(linker.key) for df in linker.affected(changed_blocks, stored_links))
    )
    keys = stage(candidate_keys.distinct(), "affected-keys")
    return LinkPatch(keys, stage(linker.link(keys).filter(predicate), "new-links"))


@dataclass(frozen=True)
class ShipmentLinker:
    """Incremental linker for the output of ``sales.link_shipments_to_invoices``."""

    key: ClassVar[str] = "entry_id"
    stock_entries: DataFrame
    sources: relinking.BridgeSources

    def watched(self) -> dict[str, DataFrame]:
        return relinking.watched(self.sources) | {
            "orders": self.sources.sale_orders.select(
                "order_id", "order_no", "order_date", "customer", "reason"
            ),
            "invoices": sales.invoices(self.sources.sale_docs),
            "shipments": sales.select_customer_shipments(self.stock_entries),
            "origins": self.sources.cross_references.select("derived_id", "origin_id"),
        }

    def affected(
        self, changed_blocks: DataFrame, stored_links: DataFrame
    ) -> list[DataFrame]:
        shipments = sales.select_customer_shipments(self.stock_entries)
        orders = relinking.affected_orders(self.sources, changed_blocks)
        invoices = filter_changed_blocks(
            sales.invoices(self.sources.sale_docs),
            changed_blocks,
            invoices="invoice_id",
        )
        join_keys = invoices.selectExpr(
            *_marketplace_join_key("invoice_date")
        ).distinct()
        return [
            filter_changed_blocks(
                shipments, changed_blocks, shipments="entry_id", origins="entry_id"
            ),
            filter_changed_blocks(
                stored_links,
                changed_blocks,
                shipments="entry_id",
                orders="order_id",
                invoices="invoice_id",
            ),
            _candidate_orders(shipments, self.sources.cross_references).join(
                orders, "order_id", "left_semi"
            ),
            shipments.selectExpr("*", "year(shipped_on) AS year").join(
                join_keys, join_keys.columns, "left_semi"
            ),
        ]

    def link(self, keys: DataFrame) -> DataFrame:
        entries = stage(
            semi_join_with_pruning(self.stock_entries, keys, "entry_id"),
            "affected-entries",
        )
        origins = _filter_cross_references(
            self.sources.cross_references, entries.selectExpr("entry_id AS derived_id")
        )
        candidates = _candidate_orders(
            sales.select_customer_shipments(entries), origins
        )
        orders = stage(
            semi_join_with_pruning(
                self.sources.sale_orders.drop("picks"), candidates, "order_id"
            ),
            "reached-orders",
        )
        shipments = stage(
            sales.shipment_orders(entries, orders, origins), "shipment-orders"
        )
        join_keys = shipments.selectExpr(
            *_marketplace_join_key("shipped_on")
        ).distinct()
        docs_with_year = self.sources.sale_docs.selectExpr(
            "*", "year(doc_date) AS year"
        )
        pruned_sources = relinking.reached_by(orders, self.sources)
        documents = union_by_name(
            pruned_sources.sale_docs,
            docs_with_year.join(join_keys, join_keys.columns, "left_semi"),
        )
        return sales.link_shipments_to_invoices(
            shipments, *pruned_sources._replace(sale_docs=documents)
        )


@dataclass(frozen=True)
class NoteLinker:
    """Incremental linker for the output of ``purchases.link_notes_to_invoices``."""

    key: ClassVar[str] = "note_id"
    purchase_docs: DataFrame
    cross_references: DataFrame

    def watched(self) -> dict[str, DataFrame]:
        return {
            "documents": self.purchase_docs.select(
                "purchase_doc_id", "doc_type", "doc_date"
            ),
            "references": self.cross_references.select(
                "origin_id", "derived_id", "derived_type"
            ),
        }

    def affected(
        self, changed_blocks: DataFrame, stored_links: DataFrame
    ) -> list[DataFrame]:
        notes = purchases.select_delivery_notes(self.purchase_docs)
        changed_doc_refs = filter_changed_blocks(
            self.cross_references, changed_blocks, documents="derived_id"
        )
        return [
            filter_changed_blocks(
                notes, changed_blocks, documents="note_id", references="note_id"
            ),
            filter_changed_blocks(stored_links, changed_blocks, documents="note_id"),
            changed_doc_refs.selectExpr("origin_id AS note_id"),
        ]

    def link(self, keys: DataFrame) -> DataFrame:
        # Keep only the requested keys: a spurious reference can pull in another note whose references were not loaded.
        return purchases.link_notes_to_invoices(*self.reached_by(keys)).join(
            keys, "note_id", "left_semi"
        )

    def reached_by(self, notes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the given notes plus their derived documents, and the cross references that connect them."""
        references = _filter_cross_references(
            self.cross_references, notes.selectExpr("note_id AS origin_id")
        )
        doc_ids = union_by_name(
            notes.select("note_id"), references.selectExpr("derived_id AS note_id")
        ).toDF("purchase_doc_id")
        return (
            semi_join_with_pruning(self.purchase_docs, doc_ids, "purchase_doc_id"),
            references,
        )


@dataclass(frozen=True)
class ReceiptLinker:
    """Incremental linker for the output of ``purchases.link_receipts_to_invoices``."""

    key: ClassVar[str] = "entry_id"
    product_lines: DataFrame
    notes: NoteLinker
    postings: DataFrame

    def watched(self) -> dict[str, DataFrame]:
        return self.notes.watched() | {
            "receipts": self._receipt_lines.select(
                "entry_id", "posting_date", "euro_value"
            ),
            "origins": self.notes.cross_references.select("derived_id", "origin_id"),
            "accruals": self.postings.filter(purchases.IS_INVOICE_ACCRUAL).select(
                "ref_id", "accrual_date"
            ),
        }

    def affected(
        self, changed_blocks: DataFrame, stored_links: DataFrame
    ) -> list[DataFrame]:
        references = self.notes.cross_references
        invoice_refs = references.filter(purchases.DERIVES_PURCHASE_INVOICE)
        changed_invoice_refs = filter_changed_blocks(
            invoice_refs, changed_blocks, documents="derived_id", accruals="derived_id"
        )
        affected_note_refs = union_by_name(
            filter_changed_blocks(
                references,
                changed_blocks,
                documents="origin_id",
                references="origin_id",
            ),
            references.join(
                changed_invoice_refs.select("origin_id").distinct(),
                "origin_id",
                "left_semi",
            ),
        )
        return [
            filter_changed_blocks(
                self._receipt_lines,
                changed_blocks,
                receipts="entry_id",
                origins="entry_id",
            ),
            filter_changed_blocks(stored_links, changed_blocks, receipts="entry_id"),
            stored_links.join(
                affected_note_refs.selectExpr("derived_id AS entry_id"),
                "entry_id",
                "left_semi",
            ),
        ]

    def link(self, keys: DataFrame) -> DataFrame:
        origins = _filter_cross_references(
            self.notes.cross_references, keys.selectExpr("entry_id AS derived_id")
        )
        documents, references = self.notes.reached_by(
            origins.selectExpr("origin_id AS note_id").distinct()
        )
        invoice_ids = references.filter(purchases.DERIVES_PURCHASE_INVOICE).selectExpr(
            "derived_id AS ref_id"
        )
        postings = semi_join_with_pruning(self.postings, invoice_ids, "ref_id")
        lines = semi_join_with_pruning(self._receipt_lines, keys, "entry_id")
        return purchases.link_receipts_to_invoices(
            lines, documents, references, postings
        )

    @property
    def _receipt_lines(self) -> DataFrame:
        return self.product_lines.filter(purchases.IS_GOODS_RECEIPT)


def _marketplace_join_key(date_col: str) -> list[str]:
    """Return the join key between a marketplace-fulfilled shipment and its invoice. Document numbers reset each year."""
    return ["doc_no", "customer", f"year({date_col}) AS year"]


def _candidate_orders(shipments: DataFrame, cross_references: DataFrame) -> DataFrame:
    """Return candidate ``entry_id`` and ``order_id`` pairs, before the customer and date checks."""
    return union_by_name(
        shipments.selectExpr("entry_id", "explode(named_orders) AS order_id"),
        cross_references.selectExpr("derived_id AS entry_id", "origin_id AS order_id"),
    )


def _filter_cross_references(cross_references: DataFrame, keys: DataFrame) -> DataFrame:
    return stage(
        cross_references.join(keys, keys.columns, "left_semi"), "reached-references"
    )
