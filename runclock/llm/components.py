"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from runclock.functions.expressions import named
from runclock.operators.skew import join_skewed_groups
from runclock.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges_df`` (a, b) to its ``root``, the smallest node in its component.

    Root nodes have no output row. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star, which takes a polylogarithmic number of iterations regardless
    of graph diameter. No step increases the edge count, and the neighbours of a high-degree node
    are never collected into a single task.
    """
    df = edges_df.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    df = materialize(df.distinct(), "links")
    while not _is_star_forest(df):
        df = materialize(_small_star(_large_star(df)), "links")
    return df


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to at most one per node, preserving connected components."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while not np.array_equal(root[left], root[right]):
        lower, higher = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, higher, lower)
        while not np.array_equal(root, root[root]):
            root = root[root]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _symmetrize_edges(df: DataFrame) -> DataFrame:
    return df.selectExpr("stack(2, node, root, root, node) AS (centre, other)")


def _is_star_forest(df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(df)
        .groupBy("centre")
        .agg(*named(least="min(other)", degree="count(*)"))
    )
    return nodes_df.filter("least < centre AND degree > 1").isEmpty()


def _large_star(df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbourhoods = _symmetrize_edges(df).groupBy(col("centre").alias("root"))
    min_node_df = neighbourhoods.agg(F.min(least("centre", "other")).alias("smallest"))
    return join_skewed_groups(df, min_node_df, ["root"]).selectExpr(
        "node", "smallest AS root"
    )


def _small_star(df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_node_df = df.groupBy("node").agg(F.min("root").alias("smallest"))
    joined_df = join_skewed_groups(df, min_node_df, ["node"])
    updated_df = joined_df.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
    return updated_df.distinct()
