"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from citygrain.runtime import materialize, workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id in its ``component``.

    ``edges`` has long columns ``a`` and ``b``; self-loops are ignored. Small-star and large-star steps (Kiveris et
    al., 2014) alternate until every component is a star centered on its minimum node. Neither step increases the
    edge count, and each iteration halves the length of a path.
    """
    with workspace() as checkpoint:
        edges = edges.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
        edges = checkpoint(edges.where(col("high") != col("low")))
        while not _is_star_forest(edges):
            edges = checkpoint(_large_star(_small_star(edges)))
        endpoints = edges.select(
            explode(array("high", "low")).alias("node"), col("low").alias("component")
        )
        return materialize(endpoints.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either the low endpoint of all its edges or adjacent only to one lower node."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return (
        endpoints.groupBy("node")
        .agg((F.min("low") != F.max("low")).alias("torn"))
        .where("torn")
        .isEmpty()
    )


def _with_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``parent``, the minimum of the node in ``endpoint_col`` and all its neighbors.

    Parents are computed with a partial aggregation. Rebalancing the result lets adaptive query execution split the
    skewed join partitions of high-degree nodes, which it would not do if the aggregation shared the join's
    partitioning.
    """
    parents = (
        edges.groupBy(col("high").alias(endpoint_col))
        .agg(F.min("low").alias("parent"))
        .hint("rebalance")
    )
    return edges.join(parents, endpoint_col, "left").withColumn(
        "parent", coalesce("parent", endpoint_col)
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its lower neighbors to the lowest of them."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return (
        _with_parent(edges, "high")
        .select(child, "parent")
        .toDF("high", "low")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the higher neighbors of every node to its lowest neighbor."""
    return _with_parent(edges, "low").select("high", "parent").toDF("high", "low")
