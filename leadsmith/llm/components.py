"""Connected components for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.tables import ScratchTables


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a task-local union-find forest. ``roots`` maps each node to its component's minimum node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the minimum node in its component.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al. 2014).
    The edge count never grows, and even long chains converge in few iterations. High-degree nodes
    are only ever aggregated or joined, both of which Spark distributes across tasks.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = scratch.save(edges.where("node != root").distinct())
    while True:
        min_neighbours = scratch.save(
            edges.groupBy("node").agg(
                F.min("root").alias("least"), F.count("*").alias("degree")
            )
        )
        root_parents = min_neighbours.selectExpr("node AS root", "least")
        internal_nodes = (
            edges.select("root").distinct().join(root_parents, "root", "left_semi")
        )
        if internal_nodes.union(
            min_neighbours.where("degree > 1").select("node")
        ).isEmpty():
            return edges
        edges = scratch.save(
            edges.join(root_parents, "root", "left").selectExpr(
                "node", "coalesce(least, root) AS root"
            )
        )
        min_neighbours = scratch.save(
            edges.groupBy("node").agg(F.min("root").alias("least"))
        )
        relinked_edges = (
            edges.join(min_neighbours, "node")
            .where("root != least")
            .select("root", "least")
        )
        edges = scratch.save(
            min_neighbours.union(relinked_edges).toDF("node", "root").distinct()
        )
