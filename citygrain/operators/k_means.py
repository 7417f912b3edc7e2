"""K-means clustering using Lloyd's algorithm, with results that are independent of partitioning.

MLlib samples initial centers per partition. This module samples by hashing point IDs and uses exact decimal sums.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

NUM_INITIALIZATIONS = 6
_MAX_ITERATIONS = 1000
_EXACT_DECIMAL_TYPE = "decimal(38, 20)"

Centers = list[list[float]]


def k_means(
    points: DataFrame, k: int, num_runs: int = NUM_INITIALIZATIONS
) -> DataFrame:
    """Assign each point (``point_id``, ``vector``) a 1-based ``cluster`` and the ``distance`` to its center.

    Produces ``k`` non-empty clusters, or one per distinct vector if there are fewer, with every point assigned to
    its nearest center. All ``num_runs`` initializations share one aggregation per iteration, and the run with the
    lowest sum of squared distances is returned.
    """
    num_distinct, num_dims = points.agg(
        count_distinct("vector"), F.max(F.size("vector"))
    ).first()
    active_runs: dict[int, Centers] = {run: [] for run in range(num_runs)}
    converged_runs = []
    for iteration in range(_MAX_ITERATIONS):
        new_centers, costs = _run_lloyd_iteration(
            points, active_runs, min(k, num_distinct), num_dims or 0, iteration
        )
        converged_runs += [
            (costs[run], centers)
            for run, centers in active_runs.items()
            if new_centers[run] == centers
        ]
        active_runs = {
            run: new_centers[run]
            for run, centers in active_runs.items()
            if new_centers[run] != centers
        }
        if not active_runs:
            assigned = _assign_clusters(points, {0: min(converged_runs)[1]})
            return assigned.select(
                *points.columns, "cluster", sqrt("square").alias("distance")
            )
    raise RuntimeError(f"K-means did not settle within {_MAX_ITERATIONS} passes")


def _assign_clusters(
    points: DataFrame, centers_by_run: dict[int, Centers]
) -> DataFrame:
    """Find the nearest ``cluster`` and its squared distance (``square``) for each point and run (``start``)."""

    def squared_distance(center: Column) -> Column:
        return aggregate(
            zip_with("vector", center, lambda a, b: (a - b) ** 2),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    centers = from_json(
        lit(json.dumps(centers_by_run)), "map<string, array<array<double>>>"
    )
    df = points.select("*", explode(centers).alias("start", "centers"))
    df = df.withColumn("squares", transform("centers", squared_distance)).withColumn(
        "square", array_min("squares")
    )
    return df.withColumn("cluster", array_position("squares", col("square")))


def _run_lloyd_iteration(
    points: DataFrame,
    centers_by_run: dict[int, Centers],
    k: int,
    num_dims: int,
    iteration: int,
) -> tuple[dict[int, Centers], dict[int, float]]:
    """Update each center to its cluster's mean. Runs with fewer than ``k`` centers sample one more, as in k-means++."""
    uniform = (
        shiftrightunsigned(xxhash64("point_id", "start", lit(iteration)), 12) + 0.5
    ) / 2.0**52
    priority = coalesce("square", lit(1.0)) / -log(uniform)
    clusters = _assign_clusters(points, centers_by_run).groupBy(
        col("start").cast("int"), "cluster"
    )
    clusters = clusters.agg(
        count("square").alias("size"),
        expr(
            "array("
            + ", ".join(
                f"sum(cast(vector[{dim}] AS {_EXACT_DECIMAL_TYPE}))"
                for dim in range(num_dims)
            )
            + ")"
        ),
        F.sum(col("square").cast(_EXACT_DECIMAL_TYPE)),
        F.max(struct(priority, "vector")),
    )
    new_centers = defaultdict(list)
    costs = defaultdict(float)
    candidates_by_run = defaultdict(list)
    for run, _, size, sums, cost, candidate in sorted(clusters.collect()):
        candidates_by_run[run].append(candidate)
        if size:
            new_centers[run].append([float(total / size) for total in sums])
            costs[run] += float(cost)
    for run, candidates in candidates_by_run.items():
        if len(new_centers[run]) < k:
            new_centers[run].append(max(candidates).vector)
    return new_centers, costs
