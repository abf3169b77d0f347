"""Distributed connected components, computed without collecting edges to the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from tickloom.llm.tables import broadcast_or_salted_join
from tickloom.plans.scratch import materialize


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to at most one per node, pointing to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from ``node`` to a smaller ``other``, map each ``node`` to its component's smallest node, ``root``.

    Each iteration sets every node's parent to its smallest neighbour, applies pointer jumping, and rewires the
    remaining edges to their endpoints' parents. This halves path lengths and never increases the edge count. Iteration
    stops when every component is a star. A high-degree node's edges are never collected into a single task.
    """
    edges = materialize(edges.distinct())
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("other").alias("hook")))
        joined = broadcast_or_salted_join(edges, parents, "node", spread="other")
        joined = broadcast_or_salted_join(
            joined,
            parents.toDF("other", "other_hook"),
            "other",
            spread="node",
            how="left",
        )
        is_parent_edge = col("other") == col("hook")
        if joined.filter(~is_parent_edge | isnotnull("other_hook")).isEmpty():
            return parents.toDF("node", "root")
        src = when(is_parent_edge, col("node")).otherwise(col("hook"))
        dst = coalesce("other_hook", "other")
        rewired = joined.filter(src != dst).select(
            greatest(src, dst).alias("node"), least(src, dst).alias("other")
        )
        edges = materialize(rewired.distinct())
