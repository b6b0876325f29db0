"""Distributed connected components using the large-star/small-star algorithm.

Each iteration links every node's larger neighbours to its smallest neighbour (large-star), then does the same for its
smaller neighbours (small-star); see Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number
of iterations grows with the logarithm of a component's size, not with its diameter. The neighbours of a high-degree
node are only ever aggregated to a minimum, never collected into a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from marginloom.llm.skew import skew_lookup_join
from marginloom.llm.tasks import ship_library
from marginloom.operators.staging import stage

EDGE_SCHEMA = "node long, root long"

_BATCHES_PER_CONTRACTION = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, where ``root`` is the smallest node in its component.

    ``edges`` has two integer columns, in either order. Self-loops, duplicates and edges with a null are ignored.
    """
    ship_library(edges.sparkSession)
    edges = (
        edges.toDF("node", "root")
        .dropna()
        .select(col("node").cast("long"), col("root").cast("long"))
    )
    while True:
        edges = stage(edges.mapInArrow(_contract_batches, EDGE_SCHEMA), "edges")
        symmetric_edges = edges.union(edges.select("root", "node")).toDF(
            "pivot", "neighbour"
        )
        neighbourhoods = stage(
            symmetric_edges.groupBy("pivot").agg(
                F.min("neighbour").alias("smallest"),
                F.max("neighbour").alias("largest"),
                count("*").alias("degree"),
            ),
            "neighbourhoods",
        )
        non_roots = neighbourhoods.filter("smallest < pivot")
        if non_roots.filter("smallest < largest").isEmpty():
            return non_roots.selectExpr("pivot AS node", "smallest AS root")
        edges = _small_star(_large_star(edges, non_roots))


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on in-memory edges and return one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges within each partition without a shuffle, processing a bounded number at a time."""
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(batch_group)
        yield pa.record_batch(
            list(contract_to_stars(edges["node"].to_numpy(), edges["root"].to_numpy())),
            ["node", "root"],
        )


def _large_star(edges: DataFrame, non_roots: DataFrame) -> DataFrame:
    min_neighbours = non_roots.selectExpr("pivot AS root", "smallest", "degree")
    relinked_edges = skew_lookup_join(
        edges, min_neighbours, "root", "degree"
    ).selectExpr("node", "coalesce(smallest, root) AS root")
    return stage(relinked_edges, "large_star")


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbours = stage(
        edges.groupBy("node").agg(
            F.min("root").alias("smallest"), count("*").alias("degree")
        ),
        "least",
    )
    joined_edges = skew_lookup_join(edges, min_neighbours, "node", "degree")
    return joined_edges.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
