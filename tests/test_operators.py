"""Tests for generic operators against brute-force references, using random rows with nulls, ties and duplicates."""

from __future__ import annotations

import datetime
import random
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from marginloom import Month
from marginloom.functions.periods import months_in_years
from marginloom.functions.sql import literal_table, aliased_columns
from marginloom.operators import merge, ranking, rules
from marginloom.operators.allocation import allocate_by_running_total
from marginloom.operators.hierarchy import explode_to_leaves
from marginloom.operators.joins import (
    LINE_RANGE_AGGS,
    semi_join_within_days,
    join_asof_bidirectional,
    join_to_lines,
    join_within_days,
)
from marginloom.operators.timeline import forward_fill, aggregate_at_closes
from marginloom.operators.unions import sum_over_set_unions
from tests.erp_rows import values


@pytest.fixture
def chance() -> random.Random:
    return random.Random(3)


def test_forward_fill_uses_latest_row_as_of_each_month(spark, chance):
    history = {
        (key, *chance.choice(months_in_years([2024, 2025, 2026]))): chance.choice(
            [None, 1, 2, 3]
        )
        for key in "abc" * 4
    }
    target_months = [Month(2025, 1), Month(2025, 2), Month(2026, 7)]
    history_df = literal_table(
        spark,
        ["key", "year", "month", "value"],
        [(*key, value) for key, value in history.items()],
    )
    expected = []
    for key in "abc":
        for month in target_months:
            available_months = [
                Month(y, m) for k, y, m in history if k == key and (y, m) <= month
            ]
            if available_months:
                expected.append(
                    (
                        key,
                        *month,
                        history[key, *max(available_months)],
                        month.period - max(available_months).period,
                    )
                )
    assert (
        values(
            forward_fill(history_df, ["key"], target_months),
            "key",
            "year",
            "month",
            "value",
            "months_back",
        )
        == expected
    )


def test_aggregate_at_closes_counts_facts_only_within_validity_period(spark):
    open_ended_df = literal_table(
        spark,
        ["year", "month", "sold"],
        [(2025, 2, 5), (2025, 3, 1), (2025, 13, 9), (2024, 1, 9)],
    )
    bounded_df = literal_table(
        spark, ["year", "month", "until", "held"], [(2025, 1, 2, 7), (2025, 3, 2, 9)]
    )
    close_months = [Month(2025, 1), Month(2025, 2), Month(2025, 3), Month(2026, 1)]
    totals_df = aggregate_at_closes(
        [open_ended_df, bounded_df], ["sold", "held"], close_months
    )
    assert values(totals_df, "year", "month", "sold", "held") == [
        (2025, 1, 0, 7),
        (2025, 2, 5, 7),
        (2025, 3, 6, 0),
        (2026, 1, 0, 0),
    ]


@pytest.mark.parametrize("grid", [50, 1], ids=["few bounds", "many bounds"])
def test_resolve_rules_selects_most_specific_match(spark, chance, grid):
    def sample_bounds() -> list[int]:
        return sorted(chance.sample(range(0, 1000, grid), 2))

    rule_rows = [
        (rule_id, chance.choice("ab*"), chance.choice("xyz*"), *sample_bounds())
        for rule_id in range(200)
    ]
    rows = [
        (
            row_id,
            chance.choice(["a", "c", None]),
            *chance.choices("xyw", k=2),
            chance.randrange(-25, 1025, 25),
        )
        for row_id in range(300)
    ]

    def find_best_rule_id(channel, country, zone, weight):
        areas = [country, zone, "*"]
        matches = [
            (rule_channel == "*", areas.index(rule_area), rule_id)
            for rule_id, rule_channel, rule_area, low, high in rule_rows
            if rule_channel in (channel, "*")
            and rule_area in areas
            and low <= weight < high
        ]
        return min(matches)[-1] if matches else None

    df = literal_table(spark, ["row_id", "channel", "country", "zone", "weight"], rows)
    lookup = rules.resolve_rules(
        df,
        literal_table(spark, ["rule_id", "channel", "area", "low", "high"], rule_rows),
        scope={"channel": ["channel"], "area": ["country", "zone"]},
        ranges=[rules.RangeCondition("weight", "low", "high")],
        prefer=["rule_id"],
    )
    assert values(
        lookup.attach(df).select("row_id", "rule.rule_id"), "row_id", "rule_id"
    ) == [(row[0], find_best_rule_id(*row[1:])) for row in rows]


def test_allocation_is_exact_proportional_and_independent_of_partitioning(
    spark, chance
):
    budgets = {"tiny": Decimal("0.07"), "large": Decimal("12345.67")}
    rows = [
        (
            index,
            pool,
            budgets[pool],
            chance.choice([None, Decimal(chance.randint(1, 99999)) / 100]),
        )
        for index, pool in enumerate(list(budgets) * 300)
    ]
    df = literal_table(spark, ["id", "pool", "budget", "weight"], rows)
    shares = dict(
        allocate_by_running_total(df, ["pool"], "budget", "weight", ["id"])
        .select("id", "share")
        .collect()
    )
    assert shares == dict(
        allocate_by_running_total(
            df.repartition(5), ["pool"], "budget", "weight", ["id"]
        )
        .select("id", "share")
        .collect()
    )
    assert all(
        (shares[index] is None) == (weight is None) for index, _, _, weight in rows
    )
    for pool, budget in budgets.items():
        weights = {
            index: Fraction(weight)
            for index, row_pool, _, weight in rows
            if row_pool == pool and weight
        }
        assert sum(shares[index] for index in weights) == budget
        for index, weight in weights.items():
            assert abs(
                Fraction(shares[index])
                - Fraction(budget) * weight / sum(weights.values())
            ) < Fraction(1, 100)


def test_exact_median_matches_the_statistics_module(spark, chance):
    groups = {
        size: [Decimal(chance.randint(1, 9)) / 100 for _ in range(size)]
        for size in range(1, 25)
    }
    df = literal_table(
        spark,
        ["size", "cost"],
        [(size, cost) for size, costs in groups.items() for cost in costs],
    )
    actual = (
        ranking.exact_median(df, ["size"], "cost")
        .select("row_count", "median")
        .collect()
    )
    assert dict(actual) == {
        size: statistics.median(costs) for size, costs in groups.items()
    }


def test_distributed_row_number_handles_group_spanning_partitions(
    spark, chance, sql_settings
):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (chance.choice("aaaaab"), chance.randint(0, 5), index) for index in range(500)
    ]
    ranked_df = ranking.add_distributed_row_number(
        literal_table(spark, ["team", "score", "id"], rows), ["team"], ["-score", "id"]
    )
    team_counts, expected = Counter(), []
    for team, _, index in sorted(rows, key=lambda row: (row[0], -row[1], row[2])):
        team_counts[team] += 1
        expected.append((team, team_counts[team], index))
    assert values(ranked_df, "team", "position", "id") == expected


def test_top_n_with_residual_preserves_totals_and_sorts_negatives_first(spark):
    rows = [
        (1, "a", 50),
        (1, "b", -40),
        (1, "c", 40),
        (1, "d", 25),
        (2, "a", 9),
        (2, "b", 8),
        (2, "c", 3),
        (2, "d", -3),
    ]
    top_n_df = ranking.top_n_with_residual(
        literal_table(spark, ["year", "item", "value"], rows), ["year"], "item", 2
    )
    assert values(top_n_df, "year", "position", "item", "value") == [
        (1, 1, "b", -40),
        (1, 2, "", 65),
        (1, 3, "a", 50),
        (2, 1, "a", 9),
        (2, 2, "b", 8),
    ]


def reference_explode_to_leaves(edges: list[tuple]) -> dict:
    children = defaultdict(list)
    for parent, child, qty in edges:
        children[parent].append((child, qty))
    result = {}

    def traverse(path: list[str], qty: Decimal) -> None:
        for child, edge_qty in children[path[-1]]:
            path_qty = (qty * edge_qty).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            if child in path:
                result[path[0], None] = None
            elif child in children:
                traverse([*path, child], path_qty)
            else:
                total_qty, depth = result.get((path[0], child), (0, 0))
                result[path[0], child] = total_qty + path_qty, max(depth, len(path))

    for root in children:
        traverse([root], Decimal(1))
    return result


def run_explode_to_leaves(spark, edges: list[tuple]) -> dict:
    edges_df = literal_table(spark, ["parent", "child", "qty"], edges).selectExpr(
        "parent", "child", "CAST(qty AS DECIMAL(18, 6)) AS qty"
    )
    return {
        (row.root, row.leaf): row.leaf and (row.qty, row.depth)
        for row in explode_to_leaves(edges_df).collect()
    }


def test_explode_to_leaves_matches_simple_path_enumeration(spark, chance):
    quantities = [
        Decimal(text) for text in ("0.333333", "1", "1", "1", "2", "-0.5", "0")
    ]
    edges = [
        (
            f"{graph}/{chance.randrange(7)}",
            f"{graph}/{chance.randrange(11)}",
            chance.choice(quantities),
        )
        for graph in range(40)
        for _ in range(chance.randint(6, 20))
    ]
    edges += edges[:4] + [("self", "self", Decimal(1)), ("0/2", "deep20", Decimal(2))]
    edges += [
        (f"deep{level}", f"deep{level + 1}", Decimal("1.1")) for level in range(23)
    ]
    assert run_explode_to_leaves(spark, edges) == reference_explode_to_leaves(edges)


def test_explode_to_leaves_counts_exponential_paths_without_enumeration(spark):
    layered_edges = [
        (f"{parent}{level}", f"{child}{level + 1}", 1)
        for level in range(31)
        for parent in "ab"
        for child in "ab"
    ]
    assert run_explode_to_leaves(spark, layered_edges)["a0", "b31"] == (2**30, 31)


def test_cycle_below_shared_nodes_does_not_trigger_path_enumeration(spark):
    layered_edges = [
        (f"{parent}{level}", f"{child}{level + 1}", 1)
        for level in range(28)
        for parent in "ab"
        for child in "ab"
    ]
    actual = run_explode_to_leaves(
        spark,
        [*layered_edges, ("a28", "b28", 1), ("b28", "a28", 1), ("b28", "screw", 1)],
    )
    assert actual["a0", "screw"] == (2**28, 30)
    assert ("a0", None) in actual


def test_semi_join_within_days_matches_brute_force(spark, chance):
    def generate_rows(row_count: int) -> list[tuple]:
        dates = [
            None,
            *(
                datetime.date(1969, 11, 1) + datetime.timedelta(offset)
                for offset in range(120)
            ),
        ]
        return [
            (index, chance.choice(["hot", "hot", "cold", None]), chance.choice(dates))
            for index in range(row_count)
        ]

    left = generate_rows(600)
    right = generate_rows(24)
    expected = [
        i
        for i, left_key, a in left
        if any(
            left_key and a and b and left_key == right_key and abs((a - b).days) <= 5
            for _, right_key, b in right
        )
    ]
    dfs = literal_table(spark, ["i", "key", "sent"], left), literal_table(
        spark, ["j", "key", "billed"], right
    )
    assert (
        values(semi_join_within_days(*dfs, ["key"], ("sent", "billed"), 5), "i")
        == expected
    )


def test_join_within_days_matches_brute_force(spark, chance):
    def generate_rows(row_count: int) -> list[tuple]:
        start = datetime.date(2026, 1, 1)
        return [
            (
                index,
                chance.choice(["hot", "hot", "cold", None]),
                start + datetime.timedelta(chance.randrange(40)),
            )
            for index in range(row_count)
        ]

    left, right = generate_rows(40), generate_rows(60)
    pairs = [
        (i, j, abs((a - b).days))
        for i, left_key, a in left
        for j, right_key, b in right
        if left_key and left_key == right_key and abs((a - b).days) <= 5
    ]
    match_counts = Counter(i for i, _, _ in pairs)
    joined_df = join_within_days(
        literal_table(spark, ["i", "key", "sent"], left),
        literal_table(spark, ["j", "key", "billed"], right),
        ["key"],
        ("sent", "billed"),
        5,
        ["i"],
    )
    assert values(joined_df, "i", "j", "days_apart", "partners") == [
        (*pair, match_counts[pair[0]]) for pair in pairs
    ]


def test_join_asof_bidirectional_finds_previous_and_next_events(spark):
    def make_dated_df(day_column: str, *rows: tuple):
        return literal_table(spark, ["key", day_column], rows).selectExpr(
            "*", f"make_date(2026, 1, {day_column}) AS {day_column}_date"
        )

    events_df = make_dated_df("event", ("a", 5), ("a", 10), ("a", 15), ("a", 20))
    left_df = make_dated_df(
        "row", ("a", 1), ("a", 10), ("a", 12), ("a", 31), ("b", 11), (None, 9)
    )
    joined_df = join_asof_bidirectional(
        left_df, events_df, ["key"], ("row_date", "event_date")
    )
    assert values(joined_df, "row", "event") == [
        (1, 5),
        (9, None),
        (10, 10),
        (11, None),
        (12, 10),
        (12, 15),
        (31, 20),
    ]


def test_join_to_lines_matches_each_line_once_when_document_spans_buckets(spark):
    rows = [(1, -1), (1, 1), (1, 65536), (1, 1_000_000), (2, 1)]
    lines_df = literal_table(spark, ["sale_doc_id", "line_no"], rows)
    documents_df = lines_df.groupBy("sale_doc_id").agg(
        *aliased_columns(size="count(*)", **LINE_RANGE_AGGS)
    )
    assert values(
        join_to_lines(lines_df, documents_df), "sale_doc_id", "line_no", "size"
    ) == [(*row, 4 if row[0] == 1 else 1) for row in rows]


def test_sum_over_set_unions_deduplicates_shared_members(spark, chance):
    owner_sets = {
        (chance.randrange(20), chance.choice([0, 0, *range(9)])) for _ in range(50)
    }
    set_members = {
        (chance.choice([0, 0, *range(7)]), chance.randrange(25)) for _ in range(60)
    }
    members_by_owner = defaultdict(set)
    for owner, set_id in owner_sets:
        members_by_owner[owner] |= {
            member for member_set_id, member in set_members if member_set_id == set_id
        }
    sums_df = sum_over_set_unions(
        literal_table(spark, ["owner", "set_id"], owner_sets),
        literal_table(spark, ["set_id", "member"], set_members).selectExpr(
            "*", "member % 4 AS value"
        ),
    )
    assert dict(sums_df.collect()) == {
        owner: sum(m % 4 for m in members)
        for owner, members in members_by_owner.items()
        if members
    }


def test_upsert_updates_inserts_and_deletes(spark):
    target_df = literal_table(
        spark, ["id", "value"], [(1, "kept"), (2, "old"), (3, "doomed")]
    )
    changes_df = literal_table(
        spark,
        ["id", "value", "gone"],
        [(2, "new", False), (3, None, True), (4, "added", False), (5, None, True)],
    )
    assert values(
        merge.upsert(target_df, changes_df, ["id"], delete="gone"), "id", "value"
    ) == [
        (1, "kept"),
        (2, "new"),
        (4, "added"),
    ]


def test_upsert_by_version_keeps_latest_version_of_each_group(spark):
    columns = ["key", "version", "value"]
    target_df = literal_table(
        spark,
        columns,
        [
            (None, 1, "old"),
            (None, 1, "old"),
            ("same", 1, "first"),
            ("newer", 3, "kept"),
            ("other", 1, "kept"),
        ],
    )
    incoming_df = literal_table(
        spark,
        columns,
        [
            (None, 2, "skipped"),
            (None, 3, "new"),
            ("same", 1, "again"),
            ("newer", 2, "late"),
        ],
    )
    merged_df = merge.upsert_by_version(target_df, incoming_df, ["key"], ["version"])
    assert values(merged_df, "key", "value") == [
        (None, "new"),
        ("newer", "kept"),
        ("other", "kept"),
        ("same", "again"),
    ]
