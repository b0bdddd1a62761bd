"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import join_lookup
from riskloom.sources.folders import materialize, materialize_with_metrics


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find and return each node's smallest reachable node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges with ``node > root``.

    The smallest node of a component has no output row. Large-star and small-star steps (Kiveris et
    al., 2014) alternate until only stars remain, which takes a logarithmic number of steps even on
    chains. Neither step adds edges, and a hub's neighbours are never collected in a single task.
    """
    edges = materialize(edges.distinct())
    while True:
        endpoints = edges.select(
            F.explode(F.array("node", "root")).alias("hub"), "root"
        )
        hubs, metrics = materialize_with_metrics(
            endpoints.groupBy("hub")
            .agg(F.min("root").alias("least"), F.count("*").alias("degree"))
            .filter("least < hub AND degree > 1")
        )
        if not metrics["rows"]:
            return edges
        # Large-star: reconnect a hub's larger neighbours to its smallest neighbour.
        root_updates = hubs.select(F.col("hub").alias("root"), "least")
        relinked = join_lookup(
            edges, root_updates, ["root"], "left", lookup_rows=metrics["rows"]
        )
        relinked = relinked.select("node", F.coalesce("least", "root").alias("root"))
        # Small-star: reconnect a node's smaller neighbours to the smallest of them.
        root_bounds = relinked.groupBy("node").agg(
            F.min("root").alias("least"), F.max("root").alias("most")
        )
        joined = join_lookup(
            relinked, root_bounds.filter("least < most").drop("most"), ["node"], "left"
        )
        node = F.when(F.col("least") < F.col("root"), F.col("root")).otherwise(
            F.col("node")
        )
        root = F.coalesce("least", "root")
        edges = materialize(
            joined.select(node.alias("node"), root.alias("root")).distinct()
        )
