"""Manual overrides of opening costs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.costing.opening import SUGGESTED
from marginloom.costing.rollforward import OVERRIDE_KEY
from marginloom.functions.amounts import quantity
from marginloom.functions.sql import literal, aliased_columns, aliased_exprs, struct
from marginloom.operators.frames import union_by_name
from marginloom.operators.merge import find_new_rows, upsert
from marginloom.sources.requests import REQUEST_ORDER

# Override sources.
SOURCE_ITEM_MASTER = "STORED"
SOURCE_REQUEST = "CERTIFICATO"
SOURCE_SUGGESTION = "AUTO_SUGGERITO"
SOURCE_MANUAL = "MANUALE"


def apply_override_requests(
    stored: DataFrame, requests: DataFrame, default_year: int
) -> DataFrame:
    """Merge accountants' requests into the stored overrides, using ``default_year`` for requests without a year.

    A cost request updates ``pure_cost`` and preserves the override's quantity and charges. A removal deletes the
    entire override, so a later cost request does not inherit those values.
    """
    sort_key = struct(*REQUEST_ORDER)
    key_columns = list(OVERRIDE_KEY)
    decisions = (
        requests.filter(
            "action = 'override' AND item IS NOT NULL AND (remove OR cost IS NOT NULL)"
        )
        .fillna({"year": default_year})
        .groupBy(*key_columns)
        .agg(
            *aliased_columns(
                removed=f"max_by(remove, {sort_key})",
                pure_cost=f"max_by(cost, {sort_key})",
                wiped="any(remove)",
            )
        )
    )
    changes = decisions.join(
        stored.selectExpr(*key_columns, "qty", "charge_cost"), key_columns, "left"
    ).selectExpr(
        *key_columns,
        "removed",
        "pure_cost",
        *aliased_exprs(
            qty="IF(wiped, NULL, qty)",
            charge_cost="IF(wiped, NULL, charge_cost)",
            source=literal(SOURCE_REQUEST),
        ),
    )
    return upsert(stored, changes, key_columns, delete="removed")


def build_suggested_overrides(
    stored: DataFrame, candidates: DataFrame, year: int
) -> DataFrame:
    """Build overrides for items that have a suggested cost and no existing override for ``year``."""
    suggestions = candidates.filter(f"bucket = {literal(SUGGESTED)}").selectExpr(
        "item",
        *aliased_exprs(
            year=literal(year),
            pure_cost=quantity("suggested"),
            source=literal(SOURCE_SUGGESTION),
        ),
    )
    return union_by_name(
        stored.limit(0), find_new_rows(stored, suggestions, OVERRIDE_KEY)
    )
