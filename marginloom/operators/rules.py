"""Resolve the most specific matching rule from a table with wildcards, effective dates and value ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from marginloom.codes import WILDCARD
from marginloom.functions.sql import array, literal, aliased_exprs, struct
from marginloom.operators.frames import min_by_key
from marginloom.operators.staging import stage

# Each binary search step doubles the generated code. Bounds remaining after this many steps are scanned linearly.
_SEARCH_STEPS = 6


@dataclass(frozen=True)
class RangeCondition:
    """Requires a row's ``value`` to be at least a rule's ``start`` column and, if given, below its ``end``."""

    value: str
    start: str
    end: str | None = None


@dataclass(frozen=True)
class RuleLookup:
    """The best rule per lookup key (``winners``) and the expression that computes a row's lookup key (``case``)."""

    case: str
    winners: DataFrame

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the struct column ``rule`` with each row's best matching rule, or null if none applies."""
        return (
            df.selectExpr("*", *aliased_exprs(_case=self.case))
            .join(self.winners, "_case", "left")
            .drop("_case")
        )


def resolve_rules(
    df: DataFrame,
    rules: DataFrame,
    scope: Mapping[str, Sequence[str]],
    ranges: Sequence[RangeCondition],
    prefer: Sequence[str],
) -> RuleLookup:
    """Resolve the best matching rule once for each distinct lookup key in ``df``.

    A lookup key (``_case``) combines a row's scope values with its range values floored to the nearest bound of any
    rule, so its cardinality stays low regardless of the row count. Keys are equi-joined to the rules on every
    combination of exact values and wildcards. The input rows then need no aggregation, only a single equi-join,
    for which Spark broadcasts the resolved rules if they are small enough.

    Args:
        df: The rows to resolve rules for.
        rules: The rule table. Its columns outside ``scope`` become the fields of ``rule``.
        scope: For each rule column, in priority order, the row expressions that it may equal, most
            specific first. The wildcard ranks last, and a null matches only the wildcard.
        ranges: The date and value range conditions that a rule must satisfy.
        prefer: Expressions over a rule that break ties between equally specific rules, in ascending order.
    """
    fields = {
        f"{column}_{rank}": expr
        for column, exprs in scope.items()
        for rank, expr in enumerate(exprs)
    }
    range_predicates = ["true"]
    for index, (condition, floored_expr) in enumerate(
        zip(ranges, _floor_to_bounds(rules, ranges))
    ):
        fields[f"range_{index}"] = floored_expr
        range_predicates.append(f"_case.range_{index} >= {condition.start}")
        if condition.end:
            range_predicates.append(f"_case.range_{index} < {condition.end}")

    scope_refs = [
        [f"_case.{column}_{rank}" for rank in range(len(exprs))]
        for column, exprs in scope.items()
    ]
    patterns = product(*([*exact_refs, literal(WILDCARD)] for exact_refs in scope_refs))
    join_keys = array(
        struct(_rank=str(rank), **dict(zip(scope, pattern)))
        for rank, pattern in enumerate(patterns)
    )
    rule_columns = [column for column in rules.columns if column not in scope]
    candidates = (
        df.selectExpr(*aliased_exprs(**fields))
        .distinct()
        .selectExpr(*aliased_exprs(_case=struct(*fields)))
        .selectExpr("_case", f"inline({join_keys})")
        .join(rules, list(scope))
        .filter(" AND ".join(range_predicates))
        .selectExpr(
            "_case",
            *aliased_exprs(_merit=struct("_rank", *prefer), rule=struct(*rule_columns)),
        )
    )
    best_rules = min_by_key(candidates, ["_case"], by=["_merit", "rule"]).drop("_merit")
    return RuleLookup(struct(**fields), stage(best_rules, "winning-rules"))


def _floor_to_bounds(rules: DataFrame, ranges: Sequence[RangeCondition]) -> list[str]:
    """Build an expression per range that floors its value to the nearest rule bound, or null below the lowest.

    The distinct bounds are inlined in the query plan as literals. Their number does not depend on the input rows.
    """

    def bounds_expr(condition: RangeCondition) -> str:
        return f"sort_array(array_union(collect_set({condition.start}), collect_set({condition.end or condition.start})))"

    if not ranges:
        return []
    types = [
        field.dataType.elementType.simpleString()
        for field in rules.selectExpr(*map(bounds_expr, ranges)).schema
    ]
    string_exprs = (
        f"CAST({bounds_expr(condition)} AS ARRAY<STRING>)" for condition in ranges
    )
    (all_bounds,) = rules.coalesce(1).selectExpr(*string_exprs).collect()
    return [
        _binary_search_expr(
            condition.value,
            [f"CAST({literal(bound)} AS {data_type})" for bound in [None, *bounds]],
        )
        for condition, bounds, data_type in zip(ranges, all_bounds, types)
    ]


def _binary_search_expr(
    value: str, bounds: Sequence[str], steps: int = _SEARCH_STEPS
) -> str:
    """Build a SQL binary search of ascending ``bounds`` for the last one <= ``value``, defaulting to the first."""
    if len(bounds) == 1:
        return bounds[0]
    if steps == 0:
        return f"array_max(filter({array(bounds)}, bound -> bound <= {value}))"
    middle = len(bounds) // 2
    upper, lower = (
        _binary_search_expr(value, half, steps - 1)
        for half in (bounds[middle:], bounds[:middle])
    )
    return f"IF({value} >= {bounds[middle]}, {upper}, {lower})"
