"""Iterative algorithms on weighted, directed graphs with edge columns ``source``, ``target`` and ``weight``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, stack, when

from citygrain.functions.arithmetic import zero_if_null
from citygrain.operators.columns import union_by_name
from citygrain.runtime import materialize, spread

_ITERATIONS_PER_CHECK = 8
_MAX_CHECKS = 100

# ID of the virtual node that PageRank teleportation is routed through.
_TELEPORT_NODE = -(2**63)


def degrees(edges: DataFrame) -> DataFrame:
    """Return the weighted out-degree (``weight_out``) and in-degree (``weight_in``) of each ``node``."""
    endpoints = stack(
        lit(2), "source", "weight", lit(None), "target", lit(None), "weight"
    )
    degree_cols = ("weight_out", "weight_in")
    return (
        edges.select(endpoints.alias("node", *degree_cols))
        .groupBy("node")
        .agg(*[zero_if_null(F.sum(c)).alias(c) for c in degree_cols])
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return ``degrees`` with each node's PageRank as ``rank``, iterating until the L1 change is below ``tolerance``.

    Teleportation is routed through a virtual node linked to all other nodes. Each iteration is then just a join and
    a sum, with no global aggregation over dangling nodes. The virtual node retains half of its probability mass,
    which damps oscillation without changing the relative ranks of the real nodes.
    """
    edges = materialize(edges)
    nodes = materialize(degrees(edges))
    num_nodes = nodes.count()
    if not num_nodes:
        return nodes.withColumn("rank", lit(0.0))

    teleport_node = lit(_TELEPORT_NODE)
    weight_out = col("weight_out")
    transitions = [
        edges.join(nodes, col("source") == col("node")).select(
            "source", "target", damping * col("weight") / weight_out
        ),
        nodes.select(
            "node", teleport_node, when(weight_out > 0, 1 - damping).otherwise(1.0)
        ),
        nodes.select(
            teleport_node, explode(array("node", teleport_node)), lit(0.5 / num_nodes)
        ),
    ]
    transitions = materialize(
        union_by_name(df.toDF("node", "target", "chance") for df in transitions)
    )

    def propagate(ranks: DataFrame) -> DataFrame:
        by_target = ranks.join(transitions, "node").groupBy(col("target").alias("node"))
        return by_target.agg(F.sum(col("share") * col("chance")).alias("share"))

    ranks = nodes.select("node", lit(1 / num_nodes).alias("share"))
    for _ in range(_MAX_CHECKS):
        for _ in range(_ITERATIONS_PER_CHECK):
            ranks = propagate(ranks)
        ranks = materialize(ranks)
        l1_change, real_node_mass = (
            ranks.join(propagate(ranks).toDF("node", "next"), "node")
            .agg(
                F.sum(F.abs(col("next") - col("share"))),
                F.sum(when(col("node") != teleport_node, col("share"))),
            )
            .first()
        )
        if l1_change < tolerance:
            return nodes.join(
                ranks.select("node", (col("share") / real_node_mass).alias("rank")),
                "node",
            )
    raise RuntimeError(
        f"PageRank did not settle within {_MAX_CHECKS * _ITERATIONS_PER_CHECK} steps"
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest-path ``weight`` and the ``direct`` edge weight for each connected pair of distinct nodes.

    Each iteration self-joins the shortest known paths end to end, so a path of n edges takes log n iterations.
    Only paths improved by the previous iteration can improve other paths.
    """
    paths = materialize(
        edges.withColumns({"direct": col("weight"), "improved": lit(True)})
    )
    while True:
        prefixes = spread(paths, "source").alias("first")
        joined = prefixes.join(
            paths.alias("then"), col("first.target") == col("then.source")
        )
        extended_paths = joined.where(
            col("first.improved") | col("then.improved")
        ).select(
            "first.source",
            "then.target",
            (col("first.weight") + col("then.weight")).alias("chained"),
        )
        candidates = union_by_name(
            [paths, extended_paths.where(col("source") != col("target"))]
        )
        best_paths = candidates.groupBy("source", "target").agg(
            least(F.min("weight"), F.min("chained")).alias("weight"),
            F.min("direct").alias("direct"),
            coalesce(
                F.min("chained") < F.min("weight"), F.min("weight").isNull()
            ).alias("improved"),
        )
        paths = materialize(best_paths)
        if paths.where("improved").isEmpty():
            return paths.drop("improved")
