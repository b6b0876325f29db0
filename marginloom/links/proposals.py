"""Match proposals between unbilled shipments and orphan invoices (invoices with no linked shipment)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.costing.movements import IS_SHIPMENT
from marginloom.functions.amounts import coalesce_zero
from marginloom.functions.sql import literal, aliased_columns, aliased_exprs, is_in
from marginloom.functions.text import join_with_commas
from marginloom.links.sales import ORDER_ONLY, REPLACEMENT_ORDER_PREFIX, invoices
from marginloom.operators.frames import union_by_name
from marginloom.operators.joins import (
    semi_join_within_days,
    join_within_days,
    lookup_join,
    hint_merge_if_large,
)
from marginloom.operators.ranking import add_distributed_row_number
from marginloom.operators.staging import stage
from marginloom.sources.masters import expand_kits

# Maximum number of days between a shipment and a proposed invoice.
MAX_DAYS_APART = 90
PAIR_KEY = ("entry_id", "invoice_id")
CHECK_MARK = "\N{CHECK MARK} "

_DATE_PROXIMITY_ARGS = {"dates": ("shipped_on", "invoice_date"), "days": MAX_DAYS_APART}


def unbilled_shipments(shipment_links: DataFrame) -> DataFrame:
    """Return shipments that have an order but no invoice, excluding free replacements."""
    return shipment_links.filter(
        f"mode = {literal(ORDER_ONLY)} AND NOT startswith(order_no, {literal(REPLACEMENT_ORDER_PREFIX)})"
    ).selectExpr("entry_id", "customer", "shipped_on")


def orphan_invoices(sale_docs: DataFrame, shipment_links: DataFrame) -> DataFrame:
    """Return invoices to external customers that have no linked shipment."""
    return (
        invoices(sale_docs)
        .filter(f"NOT {is_in('customer', codes.SISTER_COMPANIES)}")
        .join(
            shipment_links.selectExpr("invoice_id").distinct(),
            "invoice_id",
            "left_anti",
        )
        .drop("doc_no")
    )


def extract_invoice_lines(sale_doc_details: DataFrame) -> DataFrame:
    """Select ``invoice_id``, ``item`` and ``qty`` from document lines with a non-blank item."""
    return sale_doc_details.filter("trim(item) <> ''").selectExpr(
        "sale_doc_id AS invoice_id",
        "trim(item) AS item",
        *aliased_exprs(qty=coalesce_zero("qty")),
    )


def propose_matches(
    shipments: DataFrame,
    orphans: DataFrame,
    stock_entries: DataFrame,
    sale_doc_details: DataFrame,
    item_master: DataFrame,
) -> DataFrame:
    """Pair each shipment with the same customer's orphan invoices that are in the date window and share an item.

    The item is part of the join key, so pairs with no common item are never generated. Only a shipment that shares
    no item with any candidate falls back to matching on customer and date alone. ``shipments`` and ``orphans`` are
    read multiple times.
    """
    pair_columns = [*PAIR_KEY, "customer", "shipped_on", "days_apart"]
    shipped_items = _explode_shipped_items(
        _with_shipped_items(shipments, stock_entries)
    )
    invoiced_items = _explode_orphan_items(orphans, sale_doc_details, item_master)
    item_matches = stage(
        join_within_days(
            shipped_items,
            invoiced_items,
            ["customer", "item"],
            left_key=["entry_id", "item"],
            **_DATE_PROXIMITY_ARGS,
        )
        .groupBy(*pair_columns)
        .agg(*aliased_columns(common_items="int(count(*))")),
        "pairs-with-common-items",
    )
    match_counts = stage(
        item_matches.groupBy("entry_id").agg(*aliased_columns(partners="count(*)")),
        "matched-shipments",
    )
    unmatched = shipments.join(match_counts, "entry_id", "left_anti")
    fallback_matches = join_within_days(
        unmatched, orphans, ["customer"], left_key=["entry_id"], **_DATE_PROXIMITY_ARGS
    )
    return union_by_name(
        item_matches.join(match_counts, "entry_id"), fallback_matches
    ).selectExpr(
        *pair_columns,
        *aliased_exprs(
            common_items=coalesce_zero("common_items"), candidates="int(partners)"
        ),
    )


def filter_proposed_pairs(
    pairs: DataFrame,
    shipments: DataFrame,
    orphans: DataFrame,
    stock_entries: DataFrame,
    sale_doc_details: DataFrame,
    item_master: DataFrame,
) -> DataFrame:
    """Keep the pairs that ``propose_matches`` would propose, adding ``customer`` and ``shipped_on``.

    A pair with the same customer and within the date window is kept if it shares an item, or if no other candidate
    invoice shares one with the shipment. This is an existence check, so the cost scales with the number of pairs and
    orphan invoices rather than their product.
    """
    candidate_pairs = (
        pairs.join(shipments, "entry_id")
        .join(orphans, ["invoice_id", "customer"])
        .filter(f"abs(datediff(shipped_on, invoice_date)) <= {MAX_DAYS_APART}")
        .selectExpr(*PAIR_KEY, "customer", "shipped_on")
    )
    # Staging gives Spark the size of the pairs, so it can broadcast a small set instead of shuffling all stock entries.
    candidate_pairs = hint_merge_if_large(stage(candidate_pairs, "near-pairs"))
    candidate_pairs = stage(
        _with_shipped_items(candidate_pairs, stock_entries), "plausible-pairs"
    )
    customer_orphans = lookup_join(
        orphans,
        candidate_pairs.selectExpr("customer").distinct(),
        ["customer"],
        "left_semi",
    )
    shipped = _explode_shipped_items(candidate_pairs)
    invoiced = _explode_orphan_items(customer_orphans, sale_doc_details, item_master)
    item_matches = shipped.join(invoiced, ["invoice_id", "item"], "left_semi")
    matched_shipments = semi_join_within_days(
        shipped, invoiced, ["customer", "item"], **_DATE_PROXIMITY_ARGS
    )
    return union_by_name(
        candidate_pairs.join(item_matches, list(PAIR_KEY), "left_semi"),
        candidate_pairs.join(matched_shipments, "entry_id", "left_anti"),
    ).drop("shipped")


def build_review_list(
    proposals: DataFrame,
    stock_entries: DataFrame,
    sale_doc_details: DataFrame,
    item_master: DataFrame,
) -> DataFrame:
    """Rank the proposed pairs and list their shipped and invoiced items, with a check mark on common items."""
    invoice_ids = proposals.selectExpr("invoice_id").distinct()
    proposed_lines = lookup_join(
        extract_invoice_lines(sale_doc_details),
        invoice_ids,
        ["invoice_id"],
        "left_semi",
    )
    invoiced_items = (
        expand_kits(proposed_lines.selectExpr("*", "item AS as_invoiced"), item_master)
        .groupBy("invoice_id")
        .agg(
            *aliased_columns(
                invoiced="sort_array(collect_set(as_invoiced))",
                expanded="sort_array(collect_set(item))",
            )
        )
    )

    def mark_common_items(items_col: str, other_items_col: str) -> str:
        marked_item = f"IF(array_contains({other_items_col}, item), {literal(CHECK_MARK)} || item, item)"
        return join_with_commas(f"transform({items_col}, item -> {marked_item})")

    pairs = proposals.selectExpr(*PAIR_KEY, "days_apart", "common_items")
    ranked = add_distributed_row_number(
        pairs, ["entry_id"], ["days_apart", "-common_items", "invoice_id"]
    )
    return lookup_join(
        _with_shipped_items(ranked, stock_entries), invoiced_items, ["invoice_id"]
    ).selectExpr(
        *PAIR_KEY,
        "position",
        *aliased_exprs(
            shipped_items=mark_common_items("shipped", "expanded"),
            invoiced_items=join_with_commas("invoiced"),
            expanded_items=mark_common_items("expanded", "shipped"),
        ),
    )


def _explode_orphan_items(
    orphans: DataFrame, sale_doc_details: DataFrame, item_master: DataFrame
) -> DataFrame:
    """Return one row per orphan invoice and distinct item, with kits expanded into their components."""
    expanded_lines = expand_kits(
        orphans.join(extract_invoice_lines(sale_doc_details), "invoice_id"), item_master
    )
    return stage(
        expanded_lines.selectExpr(*orphans.columns, "item").distinct(), "orphan-items"
    )


def _explode_shipped_items(df: DataFrame) -> DataFrame:
    return df.selectExpr("* EXCEPT (shipped)", "explode_outer(shipped) AS item")


def _with_shipped_items(df: DataFrame, stock_entries: DataFrame) -> DataFrame:
    """Add a ``shipped`` column with the sorted array of distinct items in each row's shipment."""
    entries = stock_entries.filter(IS_SHIPMENT).selectExpr(
        "entry_id", "entry_lines.item AS as_entered"
    )
    items_expr = (
        "array_except(transform(as_entered, item -> trim(item)), array('', NULL))"
    )
    return df.join(entries, "entry_id").selectExpr(
        "* EXCEPT (as_entered)", f"sort_array({items_expr}) AS shipped"
    )
