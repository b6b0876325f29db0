"""Flatten a weighted parent-child hierarchy to its leaf nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marginloom.functions.sql import aliased_columns, aliased_exprs
from marginloom.operators.frames import union_by_name
from marginloom.operators.joins import lookup_join
from marginloom.operators.staging import stage

# Number of levels to traverse before merging and staging the paths.
LEVELS_PER_PASS = 4

_QTY_AFTER_STEP = "CAST(qty * step_qty AS DECIMAL(18, 6))"


def explode_to_leaves(edges: DataFrame) -> DataFrame:
    """Traverse ``(parent, child, qty)`` edges from every parent to its leaf nodes.

    A path's quantity is the product of its edge quantities, rounded to six decimals at each level. An edge that
    revisits a node on the same path is dropped and marks the root as cyclic, so the traversal always terminates.

    Only edges between assemblies are traversed, and leaves are joined at the end. A leaf shared by most kits thus
    never becomes a hot join key during traversal, and completed paths are excluded from later levels.

    Paths that reach the same node with the same quantity are merged into one row with a count, which prevents row
    explosion from shared sub-assemblies. Merging retains the visited nodes of only one path, which matters only if
    it later reaches a cycle. Affected roots are traversed again, keeping paths separate while they are on cycles.

    Returns:
        One row per ``root`` and ``leaf`` with the summed ``qty`` and the ``depth`` of the longest path. A root
        that can reach a cycle has an additional row with a null leaf.
    """
    edge_counts = (
        edges.groupBy("parent", "child", "qty")
        .count()
        .withColumnRenamed("qty", "step_qty")
    )
    edge_counts = stage(
        _flag_child_membership(edge_counts, edges.selectExpr("parent"), "to_assembly"),
        "edges",
    )
    paths = _build_assembly_paths(edge_counts.filter("to_assembly"))
    leaf_edges = edge_counts.filter("NOT to_assembly")
    direct_leaves = leaf_edges.selectExpr(
        *aliased_exprs(
            root="parent", leaf="child", qty="step_qty", copies="count", depth="1"
        )
    )
    indirect_leaves = _join_next_edges(paths, leaf_edges).selectExpr(
        "root",
        *aliased_exprs(
            leaf="child",
            qty=_QTY_AFTER_STEP,
            copies="copies * count",
            depth="depth + 1",
        ),
    )
    return (
        union_by_name(
            direct_leaves, indirect_leaves, paths.filter("looped").selectExpr("root")
        )
        .groupBy("root", "leaf")
        .agg(
            *aliased_columns(
                qty="CAST(sum(qty * copies) AS DECIMAL(18, 6))", depth="max(depth)"
            )
        )
    )


def _build_assembly_paths(edges: DataFrame) -> DataFrame:
    """Build the merged paths for all roots, recomputing roots whose merged paths reached a cycle."""
    paths = _traverse_paths(
        edges, edges.selectExpr("*", "true AS may_recur"), told_apart_by="0"
    )
    ambiguous_roots = paths.filter("looped AND merged").selectExpr("root")
    if ambiguous_roots.isEmpty():
        return paths
    ambiguous_roots = stage(ambiguous_roots.distinct(), "roots-in-doubt")
    # Merging never truncates a shortest path, so every node on a cycle has a path back to itself.
    cycle_nodes = paths.filter("looped AND node = root").selectExpr("node")
    edges = stage(
        _flag_child_membership(edges, cycle_nodes, "may_recur"), "edges-onto-cycles"
    )
    start_edges = edges.join(ambiguous_roots, expr("parent = root"), "left_semi")
    recomputed_paths = _traverse_paths(
        start_edges, edges, told_apart_by="sort_array(visited)"
    )
    return union_by_name(
        paths.join(ambiguous_roots, "root", "left_anti"), recomputed_paths
    )


def _flag_child_membership(edges: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each edge's child is in ``nodes``."""
    flagged_nodes = (
        nodes.toDF("child").distinct().selectExpr("child", f"true AS {name}")
    )
    return lookup_join(edges, flagged_nodes, ["child"]).fillna({name: False})


def _traverse_paths(
    start_edges: DataFrame, edges: DataFrame, told_apart_by: str
) -> DataFrame:
    """Return paths of every length that begin with one of ``start_edges``, including those that end in a cycle."""
    initial_exprs = aliased_exprs(
        root="parent",
        node="child",
        qty="step_qty",
        copies="count",
        depth="1",
        visited="array(parent, child)",
        merged="false",
        looped="child = parent",
    )
    frontier = start_edges.selectExpr(*initial_exprs)
    depth = 1
    path_dfs = [frontier]
    while True:
        levels = [frontier]
        for _ in range(LEVELS_PER_PASS):
            levels.append(_extend_paths(levels[-1], edges))
        path_dfs.append(
            stage(_merge(union_by_name(*levels[1:]), told_apart_by), "paths")
        )
        depth += LEVELS_PER_PASS
        frontier = path_dfs[-1].filter(f"depth = {depth} AND NOT looped")
        if frontier.isEmpty():
            return union_by_name(*path_dfs)


def _join_next_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    return paths.filter("NOT looped").join(edges, expr("node = parent"))


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend paths by one edge. Reset ``visited`` at nodes outside any cycle, which cannot reach an earlier node."""
    return _join_next_edges(paths, edges).selectExpr(
        "root",
        *aliased_exprs(
            node="child",
            qty=_QTY_AFTER_STEP,
            copies="copies * count",
            depth="depth + 1",
            visited="IF(may_recur, concat(visited, array(child)), array())",
            merged="merged",
            looped="array_contains(visited, child)",
        ),
    )


def _merge(paths: DataFrame, told_apart_by: str) -> DataFrame:
    """Merge equivalent paths into one row, comparing ``visited`` using the ``told_apart_by`` expression."""
    merged_expr = "any(merged) OR (NOT looped AND count(*) > 1)"
    return (
        paths.selectExpr("*", *aliased_exprs(ancestry=told_apart_by))
        .groupBy("root", "node", "qty", "depth", "ancestry", "looped")
        .agg(
            *aliased_columns(
                copies="sum(copies)", visited="min(visited)", merged=merged_expr
            )
        )
        .drop("ancestry")
    )
