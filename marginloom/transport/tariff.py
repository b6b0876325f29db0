"""Derive a weight-band tariff from actual carrier bills."""

from __future__ import annotations

from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame

from marginloom.codes import ABROAD, WILDCARD, DOMESTIC
from marginloom.functions.amounts import round_money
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
from marginloom.functions.text import trim_to_null
from marginloom.operators.frames import union_by_name
from marginloom.operators.joins import lookup_join
from marginloom.operators.ranking import exact_median
from marginloom.operators.staging import stage
from marginloom.sources.carrier_files import OUTBOUND

# Weight band boundaries in kilograms (lower bound inclusive, upper bound exclusive).
BAND_BOUNDS = (
    0,
    1,
    2,
    5,
    10,
    20,
    30,
    50,
    *range(100, 1001, 100),
    1500,
    2000,
    2500,
    3000,
    99999,
)
# Countries that get country-specific rules if they have enough shipments in the year.
SEPARATE_COUNTRIES = ("FRANCIA", "GERMANIA", "SPAGNA", "PORTOGALLO")
MIN_COUNTRY_SHIPMENTS = 120
# Minimum shipments per band for area, catch-all and channel-specific rules.
MIN_AREA_SHIPMENTS = 20
MIN_CATCH_ALL_SHIPMENTS = 5
MIN_CHANNEL_SHIPMENTS = 30
# A channel gets its own rule only if its cost deviates from the area's cost by more than this fraction.
CHANNEL_DEVIATION_THRESHOLD = Decimal("0.15")

_BAND_UPPER_BOUNDS = dict(pairwise(BAND_BOUNDS))
_RULE_KEY = ("year", "channel", "area", "weight_from")


def banded_shipments(carrier_shipments: DataFrame) -> DataFrame:
    """Return outbound shipments with a valid cost and weight, with their ``nation`` and band's ``weight_from``."""
    is_valid = f"shipment_type = {literal(OUTBOUND)} AND total > 0 AND weight > 0 AND weight < {BAND_BOUNDS[-1]}"
    return carrier_shipments.filter(is_valid).selectExpr(
        "year",
        "order_ref",
        "total",
        *aliased_exprs(
            nation=f"coalesce(upper(nation), {literal(DOMESTIC)})",
            weight_from=case_when(
                {
                    lower: f"weight < {upper}"
                    for lower, upper in _BAND_UPPER_BOUNDS.items()
                }
            ),
        ),
    )


def compute_approximate_medians(shipments: DataFrame) -> DataFrame:
    """Compute the approximate median billed cost per year, nation and band, with a rank error of at most 0.1%."""
    return shipments.groupBy("year", "nation", "weight_from").agg(
        *aliased_columns(
            shipments="count(*)", median_total="percentile_approx(total, 0.5, 1000)"
        )
    )


def derive_tariff(shipments: DataFrame, sale_orders: DataFrame) -> DataFrame:
    """Derive area, catch-all and channel-specific tariff rules from median costs per year and band.

    A channel gets its own rule only if its cost differs substantially from the area's cost.

    Args:
        shipments: Output of ``banded_shipments``. It is read twice.
        sale_orders: Orders whose picks determine each shipment's channel.
    """
    medians = stage(
        exact_median(
            _explode_to_cohorts(shipments, sale_orders), _RULE_KEY, "total"
        ).selectExpr(
            *_RULE_KEY,
            "row_count AS shipments",
            *aliased_exprs(cost=round_money("median")),
        ),
        "band-medians",
    )
    is_wildcard_channel = f"channel = {literal(WILDCARD)}"
    area_rules = medians.filter(
        f"{is_wildcard_channel} AND area <> {literal(WILDCARD)} AND shipments >= {MIN_AREA_SHIPMENTS}"
    )
    channel_rules = (
        medians.filter(
            f"NOT {is_wildcard_channel} AND shipments >= {MIN_CHANNEL_SHIPMENTS}"
        )
        .join(
            area_rules.selectExpr("year", "area", "weight_from", "cost AS area_cost"),
            ["year", "area", "weight_from"],
        )
        .filter(f"abs(cost - area_cost) > {CHANNEL_DEVIATION_THRESHOLD} * area_cost")
    )
    return union_by_name(
        area_rules,
        channel_rules,
        _build_catch_all_rules(medians.filter(f"area = {literal(WILDCARD)}")),
    ).selectExpr(
        *_RULE_KEY,
        *aliased_exprs(weight_to=decode("weight_from", _BAND_UPPER_BOUNDS)),
        "shipments",
        "cost",
    )


def _explode_to_cohorts(shipments: DataFrame, sale_orders: DataFrame) -> DataFrame:
    """Explode each shipment into one row per (channel, area) cohort whose median it contributes to."""
    order_channels = (
        sale_orders.selectExpr(
            "trim(order_no) AS order_ref", "explode(picks.channel) AS channel"
        )
        .groupBy("order_ref")
        .agg(*aliased_columns(own_channel=f"max({trim_to_null('channel')})"))
    )
    country_eligibility = (
        shipments.filter(is_in("nation", SEPARATE_COUNTRIES))
        .groupBy("year", "nation")
        .agg(*aliased_columns(is_separate=f"count(*) >= {MIN_COUNTRY_SHIPMENTS}"))
    )
    wildcard = literal(WILDCARD)
    abroad = literal(ABROAD)
    country_area = f"IF(nation = {literal(DOMESTIC)} OR is_separate, nation, NULL)"
    cohorts = array(
        struct(channel=channel, area=area)
        for channel, area in [
            (wildcard, country_area),
            (wildcard, f"IF(nation <> {literal(DOMESTIC)}, {abroad}, NULL)"),
            (wildcard, wildcard),
            (f"nullif(own_channel, {wildcard})", f"coalesce({country_area}, {abroad})"),
        ]
    )
    return (
        lookup_join(
            lookup_join(shipments, order_channels, ["order_ref"]),
            country_eligibility,
            ["year", "nation"],
        )
        .selectExpr("year", "weight_from", "total", f"inline({cohorts})")
        .filter("channel IS NOT NULL AND area IS NOT NULL")
    )


def _build_catch_all_rules(medians: DataFrame) -> DataFrame:
    """Build a catch-all rule per year and band.

    To avoid gaps in coverage, bands with too few shipments are forward-filled from the nearest lighter band with
    enough shipments. If there is no such band, they are dropped.
    """
    all_bands = (
        medians.selectExpr("year")
        .distinct()
        .selectExpr(
            "year", f"explode({array(map(str, _BAND_UPPER_BOUNDS))}) AS weight_from"
        )
    )
    reliable_cost = f"IF(shipments >= {MIN_CATCH_ALL_SHIPMENTS}, cost, NULL)"
    return (
        all_bands.join(medians, ["year", "weight_from"], "left")
        .selectExpr(
            "year",
            "weight_from",
            *aliased_exprs(
                channel=literal(WILDCARD),
                area=literal(WILDCARD),
                shipments="coalesce(shipments, 0)",
                cost=f"last({reliable_cost}, true) OVER (PARTITION BY year ORDER BY weight_from)",
            ),
        )
        .filter("cost IS NOT NULL")
    )
