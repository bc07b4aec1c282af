"""Distributed and in-memory connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.frames import checkpoint_and_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's root, given `edges` from a `node` to a smaller `root`.

    The root is the component's smallest node and has no output row. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until the graph is a star forest, in about log(n) iterations.
    Both use partial aggregations and joins, so no task has to collect a node's neighbours.
    """
    edges = checkpoint_and_cleanup(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_and_cleanup(_small_star(_large_star(edges)))
    return edges


def local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given an in-memory edge list."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = _symmetrize_edges(edges).groupBy("node")
    nodes = nodes.agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    return not nodes.where("least < node AND degree > 1").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    # Checkpoint before joining: Spark splits a skewed partition only if no aggregation is in its stage.
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = edges.join(checkpoint_and_cleanup(min_neighbours), "root", "left")
    return joined_df.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined_df = edges.join(min_neighbours, "node")
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
