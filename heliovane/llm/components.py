"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.llm.frames import salted_join
from heliovane.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have columns (high, low) with high > low.

    Large-star and small-star steps alternate until the graph is a forest of stars (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The edge count never increases, a chain converges in a logarithmic
    number of steps, and each step is materialized to shared storage.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        large_star = salted_join(
            edges, _min_neighbours(edges, "low"), "low", ["high"], "left"
        )
        large_star = materialize(
            large_star.select(
                "high", F.coalesce("least", "low").alias("low")
            ).distinct()
        )
        small_star = salted_join(
            large_star, _min_neighbours(large_star, "high"), "high", ["low"]
        )
        new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = materialize(
            small_star.select(
                new_high.alias("high"), F.col("least").alias("low")
            ).distinct()
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges within a task to at most one (high, low) edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    non_root_mask = roots != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[roots[non_root_mask]]


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy(F.col("high").alias("node"))
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("node", join_key)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0
