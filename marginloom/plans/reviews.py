"""Jobs that apply accountants' requests and edits to the stored tables."""

from __future__ import annotations

import datetime
import logging
from decimal import Decimal

from pyspark.sql import DataFrame

from marginloom.codes import WILDCARD
from marginloom.costing.erp_history import ITEM_MONTH
from marginloom.costing.rollforward import extract_overrides
from marginloom.functions.periods import collect_distinct_months
from marginloom.functions.sql import literal_table
from marginloom.operators.frames import union_by_name
from marginloom.operators.merge import find_new_rows, upsert
from marginloom.operators.staging import stage
from marginloom.plans import loads
from marginloom.plans.books import Books
from marginloom.plans.fiscal_years import get_effective_overrides
from marginloom.plans.stored import (
    overwrite_changed_partitions,
    request_history,
    with_all_requests,
    with_stored_tables,
)
from marginloom.reconciliation.ledger import build_default_account_map
from marginloom.review import matches, overrides, rules, sign_off
from marginloom.sources import requests
from marginloom.storage import tables
from marginloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def merge_commission_rules(books: Books, warehouse: Warehouse) -> DataFrame:
    """Merge rule edits into the stored commission rules, seeding them from the ERP if the table is empty."""
    books = with_all_requests(books, warehouse)
    current_rules = warehouse.read(tables.COMMISSION_RULES)
    if current_rules.isEmpty():
        current_rules = rules.get_initial_commission_rules(books.rate_rules)
    return overwrite_changed_partitions(
        warehouse,
        tables.COMMISSION_RULES,
        rules.apply_rule_requests(current_rules, books.review_requests),
    )


def merge_opening_overrides(
    books: Books, warehouse: Warehouse, accept_suggestions: bool = True
) -> DataFrame:
    """Merge override requests into the stored overrides, then optionally bulk-accept the remaining suggestions.

    Overrides are seeded from the item master. Suggestions cover the current year and are evaluated against the item
    master's original overrides, before any requests are applied, so the job is idempotent.
    """
    books, settings = with_stored_tables(books, warehouse), books.settings
    current_overrides = get_effective_overrides(books, warehouse)
    merged = overrides.apply_override_requests(
        current_overrides, books.review_requests, settings.override_year
    )
    if accept_suggestions:
        merged = stage(merged, "decided-overrides")
        baseline_books = books.using(
            opening_overrides=extract_overrides(
                books.item_master, settings.override_year
            )
        )
        suggested = overrides.build_suggested_overrides(
            merged, baseline_books.remediation_candidates, settings.current_year
        )
        accepted = stage(suggested, "accepted-overrides")
        log.info("accepted %d suggested opening costs", accepted.count())
        merged = union_by_name(merged, accepted)
    return overwrite_changed_partitions(warehouse, tables.OPENING_OVERRIDES, merged)


def apply_match_decisions(books: Books, warehouse: Warehouse) -> DataFrame:
    """Update the state of the stored match proposals from the latest decision for each shipment."""
    books = with_all_requests(books, warehouse)
    updated_proposals = matches.apply_decisions(
        warehouse.read(tables.MATCH_PROPOSALS), books.match_decisions
    )
    return warehouse.replace(tables.MATCH_PROPOSALS, updated_proposals)


def close_months(books: Books, warehouse: Warehouse) -> DataFrame:
    """Update the closed months table and return the state of every month."""
    books = with_all_requests(books, warehouse)
    closed_months = sign_off.apply_month_requests(
        warehouse.read(tables.CLOSED_MONTHS), books.review_requests
    )
    return sign_off.get_month_states(
        warehouse.replace(tables.CLOSED_MONTHS, closed_months), books.settings.months
    )


def record_requests(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Log the files' new requests, update the certifications and return all requests for the affected subjects.

    Each affected subject is recomputed from its full logged history, so a late-arriving older request cannot
    override a newer one. A duplicate request can supersede the logged copy, so the subjects of all copies are affected.
    """
    is_first_load = not warehouse.has(tables.REQUEST_LOG)
    with warehouse.transaction():
        new_requests = loads.append_request_log(warehouse, files).rows
        if is_first_load:
            history = requests.deduplicate_requests(new_requests)
            warehouse.replace(tables.CERTIFICATIONS, sign_off.certifications(history))
            return history
        request_log = warehouse.read(tables.REQUEST_LOG)
        affected_requests = stage(
            requests.get_logged_copies(request_log, new_requests), "touched-requests"
        )
        history = stage(
            requests.get_active_requests_for_subjects(request_log, affected_requests),
            "request-history",
        )
        affected_keys = (
            affected_requests.filter("action = 'certify'")
            .selectExpr(*ITEM_MONTH)
            .dropna()
            .distinct()
        )
        months = collect_distinct_months(affected_keys)
        unaffected_df = warehouse.read(tables.CERTIFICATIONS, months).join(
            affected_keys, list(ITEM_MONTH), "left_anti"
        )
        warehouse.replace(
            tables.CERTIFICATIONS,
            union_by_name(unaffected_df, sign_off.certifications(history)),
            months,
        )
        return history


def apply_requests(
    books: Books,
    warehouse: Warehouse,
    files: DataFrame,
    accept_suggestions: bool = False,
) -> None:
    """Atomically apply the requests in ``files``, for every action type. Handles late and redelivered files."""
    with warehouse.transaction():
        affected_requests = record_requests(warehouse, files)
        active_requests = requests.get_active_requests_for_subjects(
            request_history(books, warehouse), affected_requests
        )
        books = books.using(review_requests=stage(active_requests, "requests-in-force"))
        merge_opening_overrides(books, warehouse, accept_suggestions)
        merge_commission_rules(books, warehouse)
        apply_match_decisions(books, warehouse)
        close_months(books, warehouse)


def seed_account_map(warehouse: Warehouse) -> DataFrame:
    """Insert missing default accounts into the stored account map, leaving existing rows unchanged."""
    missing_accounts = find_new_rows(
        warehouse.read(tables.ACCOUNT_MAP),
        build_default_account_map(warehouse.spark),
        ["account"],
    )
    warehouse.append(tables.ACCOUNT_MAP, missing_accounts.coalesce(1))
    return warehouse.read(tables.ACCOUNT_MAP)


def set_tariff_rule(
    books: Books,
    warehouse: Warehouse,
    valid_from: datetime.date,
    weight_band: tuple[Decimal, Decimal],
    cost: Decimal | None,
    channel: str = WILDCARD,
    area: str = WILDCARD,
) -> DataFrame:
    """Upsert a manual rule into the stored tariff, or delete the rule if ``cost`` is None.

    A manual rule wins ties against rules loaded from files, and is dropped when a file replaces its tariff version.
    """
    if weight_band[1] <= weight_band[0] or (cost is not None and cost < 0):
        raise ValueError(
            "a band must end above its start, and a cost cannot be negative"
        )
    merge_key = {
        "channel": channel,
        "area": area,
        "weight_from": weight_band[0],
        "weight_to": weight_band[1],
        "valid_from": valid_from,
    }
    rule = {
        **merge_key,
        "cost": cost,
        "note": "set by hand",
        "record_no": 0,
        "file_id": None,
        "loaded_at": None,
    }
    update_df = literal_table(warehouse.spark, list(rule), [list(rule.values())])
    tariff = with_stored_tables(books, warehouse).tariff
    return warehouse.replace(
        tables.TARIFF, upsert(tariff, update_df, list(merge_key), delete="cost IS NULL")
    )
