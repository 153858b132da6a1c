"""Local and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from riskloom.llm.grouping import salted_join
from riskloom.storage import checkpoint_with_count, checkpoint_with_metrics


class DisjointSets:
    """Vectorised union-find over the integers in `range(size)`. A set's root is its smallest member."""

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        """Find the root of each member, using path halving."""
        parent = self._parent
        while not np.array_equal(member_parents := parent[members], members):
            parent[members] = parent[member_parents]
            members = parent[members]
        return members

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of members."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left, right = (
                np.minimum(left, right)[is_disjoint],
                np.maximum(left, right)[is_disjoint],
            )
            np.minimum.at(self._parent, right, left)


def connected_components(df: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest ID reachable from it. The smallest node itself is omitted.

    `df` is an edge list with two ID columns; direction, duplicates and self-loops are ignored. Large-star and
    small-star steps (Kiveris et al., 2014) alternate until every component is a star. The edge count never grows, the
    iteration count is polylogarithmic in the size of the largest component, and each iteration is checkpointed to the
    shared directory.
    """
    larger = greatest(*df.columns).alias("node")
    smaller = least(*df.columns).alias("neighbour")
    edges_df, n_edges = checkpoint_with_count(
        df.select(larger, smaller).filter("node > neighbour").distinct()
    )
    while True:
        symmetric_df = edges_df.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        unconverged_expr = "count_if(lowest < node AND degree > 1)"
        nodes_df, metrics = checkpoint_with_metrics(
            _aggregate_neighbours(symmetric_df), unsettled=unconverged_expr
        )
        if not metrics["unsettled"]:
            return edges_df.withColumnRenamed("neighbour", "component")

        # Large star: connect each larger neighbour of a node to the minimum of the node and its neighbours.
        large_star_df = salted_join(
            symmetric_df.filter("neighbour > node"),
            nodes_df,
            "node",
            "degree",
            n_edges,
            "neighbour",
        )
        edges_df, n_edges = checkpoint_with_count(
            large_star_df.selectExpr("neighbour AS node", "lowest AS neighbour")
        )

        # Small star: connect the node and its smaller neighbours to the minimum among them.
        small_star_df = salted_join(
            edges_df,
            _aggregate_neighbours(edges_df),
            "node",
            "degree",
            n_edges,
            "neighbour",
        )
        new_edges_df = small_star_df.selectExpr(
            "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
        )
        edges_df, n_edges = checkpoint_with_count(new_edges_df.distinct())


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    min_node = least(F.min("neighbour"), col("node"))
    return edges_df.groupBy("node").agg(
        min_node.alias("lowest"), count("*").alias("degree")
    )
