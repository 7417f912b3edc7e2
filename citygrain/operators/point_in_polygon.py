"""Point-in-polygon spatial join, implemented as an equi-join with an exact containment test.

Polygons are split into horizontal slabs of roughly the average edge height. A ray cast from a point can only cross
edges in the point's own slab, so the even-odd test checks only a few edges on average, even for rings with thousands.
"""

from __future__ import annotations

import math
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    transform,
    when,
)

from citygrain.functions.geometry import ring_edges, upward
from citygrain.operators.columns import quoted_col, with_expensive_columns

# Broadcast the slabs if the upper bound on their edge count is within this limit (about 50 bytes per edge).
MAX_BROADCAST_EDGES = 2_000_000
_SPLIT_FACTOR = 16


class _Grid(NamedTuple):
    height: float
    width: float
    levels: int
    edge_bound: float


def join_within(
    points: DataFrame,
    shapes: DataFrame,
    how: str = "inner",
    cell_size: float | None = None,
    broadcast_edges: int = MAX_BROADCAST_EDGES,
) -> DataFrame:
    """Join each point (``x``, ``y``) to every row of ``shapes`` whose ``polygons`` strictly contain it.

    Points in holes or on edges or vertices do not match. ``how="left"`` keeps unmatched points. The result has all
    columns from both sides except ``polygons``. ``cell_size`` only affects performance and is derived from the shapes
    by default. Layers too large to broadcast use a shuffle join, where adaptive query execution splits skewed cells.
    """
    attributes = [quoted_col(name) for name in shapes.columns if name != "polygons"]
    rings = shapes.select(*attributes, explode("polygons").alias("rings"))
    polygons = with_expensive_columns(rings, edges=_polygon_edges()).drop("rings")
    grid = _fit_grid(polygons, cell_size)
    slabs = _build_slabs(polygons, grid)
    if grid.edge_bound <= broadcast_edges:
        slabs = broadcast(slabs)

    x, y = col("x"), col("y")
    same_cell = (floor(y / grid.height) == col("slab_row")) & (
        floor(x / grid.width) == col("slab_column")
    )
    joined = points.join(slabs, same_cell & _slab_contains_point(), how)
    return joined.drop("edges", "slab_row", "slab_column", "slab_west", "slab_east")


@cache
def _polygon_edges() -> Column:
    return transform(flatten(transform("rings", ring_edges)), upward)


def _min_edge_x() -> Column:
    return least(array_min("edges.x1"), array_min("edges.x2"))


def _max_edge_x() -> Column:
    return greatest(array_max("edges.x1"), array_max("edges.x2"))


def _fit_grid(polygons: DataFrame, cell_size: float | None) -> _Grid:
    """Compute layer statistics in one pass to choose the cell size and bound the slabs' total edge count."""
    width = _max_edge_x() - _min_edge_x()
    stats = polygons.agg(
        F.sum(size("edges")).alias("edges"),
        F.sum(
            aggregate("edges", lit(0.0), lambda acc, edge: acc + (edge.y2 - edge.y1))
        ).alias("rise"),
        F.max(array_max("edges.y2") - array_min("edges.y1")).alias("tallest"),
        avg(width).alias("usual_width"),
        F.max(width).alias("widest"),
    ).first()
    if not stats.rise or not stats.widest:
        return _Grid(height=1.0, width=1.0, levels=1, edge_bound=stats.edges or 0)

    cell_height = cell_size or stats.rise / stats.edges
    cell_width = cell_size or max(stats.usual_width, stats.widest / 4)
    levels = max(1, math.ceil(math.log(stats.tallest / cell_height, _SPLIT_FACTOR)))
    max_edge_row_pairs = stats.rise / cell_height + 2 * stats.edges
    return _Grid(
        cell_height,
        cell_width,
        levels,
        max_edge_row_pairs * (stats.widest / cell_width + 2),
    )


def _build_slabs(polygons: DataFrame, grid: _Grid) -> DataFrame:
    """Return one row per polygon and cell, with the polygon's edges that intersect the cell's grid row.

    Splitting from coarse to fine keeps the cost nearly linear in the ring size and requires no shuffle.
    """
    slabs = polygons.withColumn("slab_row", lit(None).cast("long"))
    for level in reversed(range(grid.levels)):
        slabs = _split_slabs(slabs, grid.height * _SPLIT_FACTOR**level)
    slabs = with_expensive_columns(
        slabs, slab_west=_min_edge_x(), slab_east=_max_edge_x()
    )
    grid_columns = sequence(
        floor(col("slab_west") / grid.width), floor(col("slab_east") / grid.width)
    )
    return slabs.withColumn("slab_column", explode(grid_columns))


def _split_slabs(slabs: DataFrame, height: float) -> DataFrame:
    row = col("slab_row")
    min_row = greatest(floor(array_min("edges.y1") / height), row * _SPLIT_FACTOR)
    max_row = least(
        floor(array_max("edges.y2") / height), row * _SPLIT_FACTOR + (_SPLIT_FACTOR - 1)
    )
    row_edges = F.filter(
        "edges",
        lambda edge: row.between(floor(edge.y1 / height), floor(edge.y2 / height)),
    )
    return slabs.withColumn("slab_row", explode(sequence(min_row, max_row))).withColumn(
        "edges", row_edges
    )


@cache
def _slab_contains_point() -> Column:
    """Return whether an eastward ray from the point crosses an odd number of edges, or null for a point on an edge."""
    x, y = col("x"), col("y")

    def count_crossings(edge: Column) -> Column:
        cross_product = (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (
            x - edge.x1
        )
        return (
            when((y < edge.y1) | (y > edge.y2), 0)
            .when(cross_product > 0, (y < edge.y2).cast("int"))
            .when(
                (cross_product < 0)
                | ~x.between(least(edge.x1, edge.x2), greatest(edge.x1, edge.x2)),
                0,
            )
        )

    has_odd_crossings = (
        aggregate("edges", lit(0), lambda acc, edge: acc + count_crossings(edge)) % 2
        == 1
    )
    return x.between(col("slab_west"), col("slab_east")) & has_odd_crossings
