"""Aggregate over overlapping sets without double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.sql import aliased_columns
from marginloom.operators.frames import max_by_key, union_by_name
from marginloom.operators.joins import lookup_join


def sum_over_set_unions(owner_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Sum ``value`` over the distinct members of each owner's sets.

    An owner's largest set uses a pre-aggregated total, and only its other sets are expanded into members. This avoids
    a join explosion on a set with many owners and many members. Both inputs are read at least twice.

    Args:
        owner_sets: Distinct rows of ``owner`` and ``set_id``.
        members: Distinct rows of ``set_id``, ``member`` and that member's ``value``.
    """
    totals = members.groupBy("set_id").agg(
        *aliased_columns(size="count(*)", value="sum(value)")
    )
    largest = max_by_key(
        lookup_join(owner_sets, totals, ["set_id"], "inner"),
        ["owner"],
        ["size", "set_id", "value"],
    )
    remaining_members = (
        lookup_join(
            owner_sets,
            largest.selectExpr("owner", "set_id AS largest_set"),
            ["owner"],
            "inner",
        )
        .filter("set_id <> largest_set")
        .join(members, "set_id")
        .join(
            members.selectExpr("set_id AS largest_set", "member"),
            ["largest_set", "member"],
            "left_anti",
        )
        .selectExpr("owner", "member", "value")
        .distinct()
    )
    return (
        union_by_name(largest, remaining_members)
        .groupBy("owner")
        .agg(*aliased_columns(value="sum(value)"))
    )
