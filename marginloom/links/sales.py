"""Link shipments to orders and invoices.

Each document type has its own id sequence, so a cross reference can match an unrelated document with the same id.
A candidate is therefore valid only if its customer also matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom import codes
from marginloom.costing.movements import IS_SHIPMENT
from marginloom.functions.sql import (
    array,
    decode,
    case_when,
    literal,
    aliased_columns,
    aliased_exprs,
    is_in,
    struct,
)
from marginloom.functions.text import matches
from marginloom.operators.frames import min_by_key, union_by_name
from marginloom.operators.joins import (
    asof_match_condition,
    lookup_join,
    with_adjacent_dates,
)

# Orders before this year are not linked.
FIRST_ORDER_YEAR = 2024
# Maximum number of days between a shipment and its order or invoice.
MAX_DAYS_APART = 180
# Reason code and order number prefix of free replacement orders.
REPLACEMENT_REASON = "KLSOSTA"
REPLACEMENT_ORDER_PREFIX = "1300"

# Invoice matching routes, highest priority first.
ROUTE_SAME_NUMBER = 0
ROUTE_ID_AS_ORDER_NUMBER = 1
ROUTE_DIRECT_REFERENCE = 2
ROUTE_VIA_DELIVERY_NOTE = 3

# Shipment modes: the sales channel for each route, followed by the modes for shipments without an invoice.
ROUTE_MODES = {
    ROUTE_SAME_NUMBER: "AMAZON_FBA",
    ROUTE_ID_AS_ORDER_NUMBER: "B2C",
    ROUTE_DIRECT_REFERENCE: "AMAZON",
    ROUTE_VIA_DELIVERY_NOTE: "B2B_DDT",
}
FREE_REPLACEMENT = "SOSTITUZIONE"
ORDER_ONLY = "SOLO_ORDINE"
NO_ORDER = "NESSUN_ORDINE"

# Filters for cross references to billing documents and to delivery notes.
IS_BILLING = is_in(
    "derived_type", (codes.REF_INVOICE, codes.REF_RECEIPT, codes.REF_CREDIT_NOTE)
)
IS_DELIVERY = f"(derived_type = {codes.REF_DELIVERY_NOTE})"
# The trimmed order number parsed as a sales document id; null unless it is all digits with no leading zeros.
DOC_ID_IN_ORDER_NO = "IF({}, try_cast(order_no AS BIGINT), NULL)".format(
    matches("order_no", r"^(0|[1-9][0-9]*)\z")
)


def invoices(sale_docs: DataFrame) -> DataFrame:
    """Select the billing documents as ``invoice_id``, ``invoice_date``, ``customer`` and ``doc_no``."""
    return sale_docs.filter(is_in("doc_type", codes.BILLING_DOC_TYPES)).selectExpr(
        "sale_doc_id AS invoice_id", "doc_date AS invoice_date", "customer", "doc_no"
    )


def order_bridge(
    sale_orders: DataFrame,
    sale_docs: DataFrame,
    cross_references: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Match each order to the earliest invoice on its highest-priority route and derive ``mode`` from its number."""
    orders = sale_orders.filter(f"order_date >= DATE '{FIRST_ORDER_YEAR}-01-01'")
    mode_conditions = {
        "SENZA_DOC": "invoice_id IS NULL",
        ROUTE_MODES[ROUTE_VIA_DELIVERY_NOTE]: matches("order_no", "^[0-9]{2}/[0-9]"),
        ROUTE_MODES[ROUTE_ID_AS_ORDER_NUMBER]: matches("order_no", r"^[0-9]*\z"),
    }
    return min_by_key(
        _invoice_candidates(
            orders, sale_docs, cross_references, customers, earliest_only=True
        ),
        ["order_id", "order_no"],
        by=["route", "invoice_date", "invoice_id"],
        where="invoice_id IS NOT NULL",
    ).selectExpr(
        "order_id",
        "order_no",
        "route",
        "invoice_id",
        "invoice_date",
        *aliased_exprs(
            mode=case_when(mode_conditions, ROUTE_MODES[ROUTE_DIRECT_REFERENCE])
        ),
    )


def find_shared_order_numbers(bridge: DataFrame) -> DataFrame:
    """Find order numbers shared by multiple orders. A carrier's bill for one is charged once per invoiced order."""
    return (
        bridge.filter("order_no IS NOT NULL")
        .groupBy("order_no")
        .agg(
            *aliased_columns(
                orders="count(*)",
                invoiced_orders="count(invoice_id)",
                first_order_id="min(order_id)",
                last_order_id="max(order_id)",
            )
        )
        .filter("orders > 1")
    )


def select_customer_shipments(stock_entries: DataFrame) -> DataFrame:
    """Select customer shipments, with the distinct order ids on their lines as ``named_orders``."""
    return stock_entries.filter(
        f"{IS_SHIPMENT} AND party <> {literal(codes.FULFILMENT_WAREHOUSE)}"
    ).selectExpr(
        "entry_id",
        *aliased_exprs(customer="party", shipped_on="posting_date"),
        "doc_no",
        *aliased_exprs(
            named_orders="array_except(entry_lines.order_id, array(0L, NULL))"
        ),
    )


def shipment_orders(
    stock_entries: DataFrame, sale_orders: DataFrame, cross_references: DataFrame
) -> DataFrame:
    """Match each customer shipment to an order by cross reference (route 1), else by a line's order id (route 2).

    Shipments with at most one candidate order skip the extra shuffle needed to rank candidates.
    """
    shipment_key = ["entry_id", "customer", "shipped_on", "doc_no"]
    references = cross_references.selectExpr(
        "derived_id AS entry_id", "origin_id AS referenced"
    )
    # Keep named_orders on only one reference row per shipment to avoid a Cartesian product of the two lists.
    shipment = struct(*shipment_key, "named_orders")
    window = f"OVER (PARTITION BY entry_id ORDER BY {', '.join(shipment_key[1:])}, named_orders)"
    first_row_orders = (
        f"IF({shipment} <=> lag({shipment}) {window}, NULL, named_orders)"
    )
    candidate_ids = (
        select_customer_shipments(stock_entries)
        .join(references, "entry_id", "left")
        .selectExpr(
            "*",
            *aliased_exprs(
                named=first_row_orders,
                has_others=f"coalesce(lag(true) {window}, lead(true) {window})",
            ),
        )
        .selectExpr(
            "*",
            "array_except(concat(array(referenced), coalesce(named, array())), array(NULL)) AS leads",
        )
        .selectExpr("*", "has_others IS NULL AND size(leads) <= 1 AS is_sole")
        .selectExpr(
            *shipment_key, "referenced", "is_sole", "explode_outer(leads) AS order_id"
        )
        .selectExpr("* EXCEPT (referenced)", "IF(order_id = referenced, 1, 2) AS route")
    )
    orders = sale_orders.selectExpr(
        "order_id",
        "customer",
        "order_date",
        "trim(order_no) AS order_no",
        "reason AS order_reason",
    )
    candidates = candidate_ids.join(
        orders, ["order_id", "customer"], "left"
    ).selectExpr("*", "abs(datediff(shipped_on, order_date)) AS days_apart")

    def select_best_order(df: DataFrame, keys: list[str]) -> DataFrame:
        rank_cols = ["route", "days_apart", "order_id", "order_no", "order_reason"]
        return min_by_key(df, keys, rank_cols, where=f"days_apart <= {MAX_DAYS_APART}")

    # Grouping on a superset of the join keys reuses the join's partitioning to deduplicate orders without a shuffle.
    single_matches = select_best_order(
        candidates.filter("is_sole").selectExpr("*", "order_id AS lead_id"),
        [*shipment_key, "lead_id"],
    )
    return union_by_name(
        single_matches,
        select_best_order(candidates.filter("NOT is_sole"), shipment_key),
    ).drop("lead_id", "days_apart")


def link_shipments_to_invoices(
    shipments: DataFrame,
    sale_orders: DataFrame,
    sale_docs: DataFrame,
    cross_references: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Match each ``shipment_orders`` row to the nearest invoice on its highest-priority route and add ``mode``.

    A shipment has two join keys: its order, and its document number, which equals the invoice number for
    marketplace-fulfilled shipments. The invoices for each key are collected into one row, with at most one invoice per
    route and day, so shipments never fan out or need re-aggregating. Each order's candidates are limited to invoices
    within or adjacent to its shipment date range, so a delivery note shared by many orders adds only a few to each.
    Computing that range means ``shipments`` is read twice.
    """
    ship_date_ranges = shipments.groupBy("order_id").agg(
        *aliased_columns(first_day="min(shipped_on)", last_day="max(shipped_on)")
    )
    invoices_by_number = invoices(sale_docs).selectExpr(
        "*", *aliased_exprs(year="year(invoice_date)", route=str(ROUTE_SAME_NUMBER))
    )
    invoices_by_order = (
        _invoice_candidates(
            sale_orders.join(ship_date_ranges, "order_id"),
            sale_docs,
            cross_references,
            customers,
        )
        .filter(
            f"invoice_date BETWEEN first_day - {MAX_DAYS_APART} AND last_day + {MAX_DAYS_APART}"
        )
        .filter(asof_match_condition("first_day", "last_day"))
        .selectExpr("*", "order_id AS clue")
    )
    is_free = f"order_reason = {literal(REPLACEMENT_REASON)}"
    linked = shipments.selectExpr(
        "*", *aliased_exprs(year="year(shipped_on)", is_free=is_free, best="NULL")
    )
    linked = _with_best_invoice(
        linked, invoices_by_number, ["doc_no", "customer", "year"]
    )
    # Key shipments without an order by entry_id to avoid null-key skew. That id must not be matched as an order id.
    linked = linked.selectExpr("*", "coalesce(order_id, entry_id) AS clue")
    linked = _with_best_invoice(
        linked, invoices_by_order, ["clue"], where="order_id IS NOT NULL"
    )
    unbilled_modes = {FREE_REPLACEMENT: "is_free", ORDER_ONLY: "order_id IS NOT NULL"}
    mode = f"coalesce({decode('best.route', ROUTE_MODES)}, {case_when(unbilled_modes, NO_ORDER)})"
    passthrough_cols = ["entry_id", "customer", "shipped_on", "order_id", "order_no"]
    return linked.selectExpr(
        *passthrough_cols,
        "best.invoice_id",
        "best.invoice_date",
        *aliased_exprs(mode=mode),
    )


def _with_best_invoice(
    shipments: DataFrame,
    candidates: DataFrame,
    join_keys: list[str],
    where: str = "true",
) -> DataFrame:
    """Update each shipment's ``best`` invoice if a candidate ranks higher by route priority, then date proximity."""
    candidates_by_key = (
        candidates.repartition(*join_keys)
        .groupBy(*join_keys, "route", "invoice_date")
        .agg(*aliased_columns(invoice_id="min(invoice_id)"))
        .groupBy(*join_keys)
        .agg(
            *aliased_columns(
                offers=f"collect_list({struct('route', 'invoice_date', 'invoice_id')})"
            )
        )
    )
    days_apart = "abs(datediff(shipped_on, offer.invoice_date))"
    sort_key = struct(
        route="offer.route",
        apart=days_apart,
        invoice_date="offer.invoice_date",
        invoice_id="offer.invoice_id",
    )
    best_candidate = f"array_min(transform(offers, offer -> IF({days_apart} <= {MAX_DAYS_APART}, {sort_key}, NULL)))"
    return lookup_join(shipments, candidates_by_key, join_keys, where=where).selectExpr(
        "* EXCEPT (best, offers)", *aliased_exprs(best=f"least(best, {best_candidate})")
    )


def _invoice_candidates(
    sale_orders: DataFrame,
    sale_docs: DataFrame,
    cross_references: DataFrame,
    customers: DataFrame,
    earliest_only: bool = False,
) -> DataFrame:
    """Expand each order into its candidate links, each with the ``route`` and the matching invoice, if any.

    The customer is part of the join key, and each reference's invoices are first deduplicated to one per customer
    and day, or to the earliest per customer with ``earliest_only``. This prevents a many-to-many join explosion on
    documents shared by many orders and invoices.
    """
    billing_references = cross_references.filter(IS_BILLING).selectExpr(
        "origin_id AS lead_id", "derived_id AS invoice_id"
    )
    invoices_by_id = invoices(sale_docs).selectExpr(
        "invoice_id", "invoice_date", "customer AS payer"
    )
    referenced_invoices = billing_references.join(invoices_by_id, "invoice_id")
    if earliest_only:
        invoices_by_reference = min_by_key(
            referenced_invoices, ["lead_id", "payer"], by=["invoice_date", "invoice_id"]
        )
    else:
        daily_invoices = min_by_key(
            referenced_invoices, ["lead_id", "payer", "invoice_date"], by=["invoice_id"]
        )
        invoices_by_reference = with_adjacent_dates(
            daily_invoices, ["lead_id", "payer"], "invoice_date"
        )
    invoice_lookup = union_by_name(
        invoices_by_id.selectExpr(
            "*", "invoice_id AS lead_id", "false AS is_reference"
        ),
        invoices_by_reference.selectExpr("*", "true AS is_reference"),
    )
    delivery_notes = (
        cross_references.filter(IS_DELIVERY)
        .selectExpr("origin_id AS order_id", "derived_id AS note_id")
        .distinct()
    )
    invoicing_customers = customers.filter("invoicing_customer <> ''").selectExpr(
        "customer", "invoicing_customer"
    )
    route_keys = {
        ROUTE_ID_AS_ORDER_NUMBER: DOC_ID_IN_ORDER_NO,
        ROUTE_DIRECT_REFERENCE: "order_id",
        ROUTE_VIA_DELIVERY_NOTE: "note_id",
    }
    route_structs = array(
        struct(route=str(route), lead_id=key_expr)
        for route, key_expr in route_keys.items()
    )
    payers = "IF(invoicing_customer IS NULL, array(customer), array(customer, invoicing_customer))"
    return (
        sale_orders.selectExpr("* EXCEPT (order_no)", "trim(order_no) AS order_no")
        .join(invoicing_customers, "customer", "left")
        .join(delivery_notes, "order_id", "left")
        .selectExpr("*", f"inline({route_structs})")
        .filter(f"lead_id IS NOT NULL OR route = {ROUTE_DIRECT_REFERENCE}")
        .selectExpr(
            "*",
            f"explode({payers}) AS payer",
            f"route <> {ROUTE_ID_AS_ORDER_NUMBER} AS is_reference",
        )
        .join(invoice_lookup, ["lead_id", "payer", "is_reference"], "left")
    )
