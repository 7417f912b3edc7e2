"""Cluster points by transitive proximity without enumerating all neighbor pairs.

The plane is divided into grid cells small enough that all points in a cell are neighbors. A dense region then reduces
to a few cells, and only edges between cells have to be found (Gan and Tao, SIGMOD 2015).

One cell or cluster may hold a large share of all points. Adaptive query execution splits a skewed join key only if no
aggregation shares the join's partitioning, so several results here are materialized before or after a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from citygrain.functions.geometry import box_distance, distance, grid_cell, make_box
from citygrain.operators.components import connected_components
from citygrain.operators.spatial_search import find_min_target_within
from citygrain.runtime import materialize

# With this many cells per radius, a cell's diagonal is within the radius and neighbors are at most two cells apart.
_CELLS_PER_RADIUS = 1.5
_NEIGHBOR_OFFSETS = list(product(range(-2, 3), repeat=2))
_FORWARD_OFFSETS = [offset for offset in _NEIGHBOR_OFFSETS if offset > (0, 0)]


def _point_cell(radius: float) -> Column:
    return grid_cell(col("x"), col("y"), radius / _CELLS_PER_RADIUS)


def _explode_cell_offsets(
    df: DataFrame, offsets: Iterable[tuple[int, int]]
) -> DataFrame:
    """Replicate each row once per offset, shifting its grid cell (``home``) by that offset."""
    exploded = df.withColumn("step", explode(lit([list(offset) for offset in offsets])))
    column = col("home.column") + col("step")[0]
    row = col("home.row") + col("step")[1]
    return exploded.withColumn(
        "home", struct(column.alias("column"), row.alias("row"))
    ).drop("step")


def _pair_distance() -> Column:
    return distance(col("one.x"), col("one.y"), col("other.x"), col("other.y"))


def single_linkage_clusters(
    points: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Assign each point a ``cluster_id``: the minimum ``point_id`` reachable in hops of at most ``radius``.

    ``points`` must have ``x`` and ``y``. Points are linked only if they match on the non-null ``by`` columns. The
    input is scanned several times, so it should be materialized.
    """
    keys = [*by, "home"]
    gridded_points = points.withColumn("home", _point_cell(radius))
    cells = materialize(
        gridded_points.groupBy(*keys).agg(
            F.min("point_id").alias("cell_id"),
            min_by("x", "point_id").alias("x"),
            min_by("y", "point_id").alias("y"),
            make_box(F.min("x"), F.min("y"), F.max("x"), F.max("y")).alias("box"),
        )
    )
    members = gridded_points.join(cells.select(*keys, "cell_id"), keys).select(
        "point_id", "cell_id", "x", "y"
    )

    # Representative points or bounding boxes resolve most cell pairs. Only the rest need a point-level search.
    neighbors = materialize(
        _explode_cell_offsets(cells, _FORWARD_OFFSETS)
        .alias("one")
        .join(cells.alias("other"), keys)
        .where(box_distance(col("one.box"), col("other.box")) <= radius)
        .select("one.cell_id", "other.cell_id", _pair_distance() <= radius)
        .toDF("a", "b", "linked")
    )
    unresolved_pairs = neighbors.where(~col("linked")).drop("linked")
    query_points = members.withColumnRenamed("cell_id", "a").join(unresolved_pairs, "a")
    target_points = materialize(
        members.toDF("target_id", "b", "x", "y").join(
            unresolved_pairs, "b", "left_semi"
        )
    )
    matches = find_min_target_within(query_points, target_points, radius, by=["b"])

    edges = neighbors.where("linked").select("a", "b").union(matches.select("a", "b"))
    labeled_points = members.join(
        connected_components(edges).toDF("cell_id", "component"), "cell_id", "left"
    )
    return labeled_points.select(
        "point_id", coalesce("component", "cell_id").alias("cluster_id")
    )


def dbscan_clusters(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Run DBSCAN and return the ``role`` (core, border or noise) and ``cluster_id`` of each ``point_id``.

    ``cluster_id`` is the cluster's minimum core point id, and a border point takes the lowest ``cluster_id`` among
    its core neighbors. The input is scanned several times, so it should be materialized.
    """
    gridded_points = points.select(
        "point_id", "x", "y", _point_cell(radius).alias("home")
    )
    sparse_cells = materialize(
        gridded_points.groupBy("home").count().where(col("count") < min_points)
    )
    # Only points in sparse cells can be non-core, and every point has a bounded number of such neighbors.
    neighbor_pairs = materialize(
        _explode_cell_offsets(
            gridded_points.join(sparse_cells, "home", "left_semi"), _NEIGHBOR_OFFSETS
        )
        .alias("one")
        .join(gridded_points.alias("other"), "home")
        .where(_pair_distance() <= radius)
        .select("one.point_id", "other.point_id")
        .toDF("point_id", "neighbor_id")
    )
    non_core_ids = (
        neighbor_pairs.groupBy("point_id")
        .count()
        .where(col("count") < min_points)
        .drop("count")
    )

    core_points = materialize(
        single_linkage_clusters(
            materialize(points.join(non_core_ids, "point_id", "left_anti")), radius
        )
    )
    non_core_points = (
        neighbor_pairs.join(non_core_ids, "point_id")
        .join(
            core_points.withColumnRenamed("point_id", "neighbor_id"),
            "neighbor_id",
            "left",
        )
        .groupBy("point_id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    non_core_role = when(isnull("cluster_id"), "noise").otherwise("border")
    return core_points.withColumn("role", lit("core")).unionByName(
        non_core_points.withColumn("role", non_core_role)
    )


def with_cluster_size(clustered_df: DataFrame) -> DataFrame:
    """Add ``cluster_size`` with an aggregation and a join, since a window would put a whole cluster in one task."""
    materialized_df = materialize(clustered_df)
    sizes = materialize(
        materialized_df.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    )
    return materialized_df.join(sizes, "cluster_id", "left")
