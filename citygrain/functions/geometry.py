"""Planar geometry as native column expressions.

A point is ``struct<x, y>``, a ring is a closed array of points, a polygon is an array of rings (exterior ring first)
and a shape is an array of polygons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    flatten,
    floor,
    greatest,
    least,
    lit,
    regexp_extract,
    rint,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

# WKT point: group 1 is the longitude and group 2 the latitude.
POINT_PATTERN = r"POINT\s*\(([-0-9.]+)\s+([-0-9.]+)\)"


def parse_point(text: Column) -> tuple[Column, Column]:
    """Extract latitude and longitude from the first ``POINT (lon lat)`` in ``text``; each is null if not numeric."""
    latitude, longitude = (
        regexp_extract(text, f"(?U){POINT_PATTERN}", group) for group in (2, 1)
    )
    return latitude.try_cast("double"), longitude.try_cast("double")


def round_coordinate(degrees: Column, decimals: int = 6) -> Column:
    """Round half to even in double arithmetic. ``bround`` uses the decimal string and breaks ties differently."""
    scale = 10.0**decimals
    return rint(degrees * scale) / scale


def make_point(x: Column, y: Column) -> Column:
    """Build a point struct. For geographic coordinates, ``x`` is the longitude."""
    return struct(x.alias("x"), y.alias("y"))


def ring_edges(ring: Column) -> Column:
    """Return the ring's edges in vertex order, as an array of ``struct<x1, y1, x2, y2>``."""
    edge_count = size(ring) - 1
    return zip_with(
        F.slice(ring, 1, edge_count),
        F.slice(ring, 2, edge_count),
        lambda a, b: struct(
            a.x.alias("x1"), a.y.alias("y1"), b.x.alias("x2"), b.y.alias("y2")
        ),
    )


def upward(edge: Column) -> Column:
    """Order an edge's endpoints by y, then x, so that an edge shared by adjacent polygons compares equal."""
    flipped = struct(
        edge.x2.alias("x1"),
        edge.y2.alias("y1"),
        edge.x1.alias("x2"),
        edge.y1.alias("y2"),
    )
    return when(
        (edge.y1 > edge.y2) | ((edge.y1 == edge.y2) & (edge.x1 > edge.x2)), flipped
    ).otherwise(edge)


def distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    dx, dy = x2 - x1, y2 - y1
    return sqrt(dx * dx + dy * dy)


def segment_distance(x: Column, y: Column, edge: Column) -> Column:
    """Return the shortest distance from a point to an edge. Zero-length edges are supported."""
    dx, dy = edge.x2 - edge.x1, edge.y2 - edge.y1
    px, py = x - edge.x1, y - edge.y1
    fraction = least(
        lit(1.0), greatest(lit(0.0), try_divide(px * dx + py * dy, dx * dx + dy * dy))
    )
    return distance(px, py, fraction * dx, fraction * dy)


def make_box(west: Column, south: Column, east: Column, north: Column) -> Column:
    return struct(
        west.alias("west"),
        south.alias("south"),
        east.alias("east"),
        north.alias("north"),
    )


def box_distance(a: Column, b: Column) -> Column:
    """Return the minimum distance between two bounding boxes, or 0 if they touch or overlap."""
    zero = lit(0.0)
    dx = greatest(zero, a.west - b.east, b.west - a.east)
    dy = greatest(zero, a.south - b.north, b.south - a.north)
    return sqrt(dx * dx + dy * dy)


def grid_cell(x: Column, y: Column, cell_size: float) -> Column:
    """Return the grid cell that contains the point, as ``struct<column, row>``."""
    return struct(
        floor(x / cell_size).alias("column"), floor(y / cell_size).alias("row")
    )


def cells_around(x: Column, y: Column, radius: float, cell_size: float) -> Column:
    """Return an array of the grid cells that may contain points within ``radius`` of ``(x, y)``."""
    padded_radius = radius * (1 + 1e-9)
    columns = sequence(
        floor((x - padded_radius) / cell_size), floor((x + padded_radius) / cell_size)
    )
    rows = sequence(
        floor((y - padded_radius) / cell_size), floor((y + padded_radius) / cell_size)
    )
    return flatten(
        transform(
            columns,
            lambda c: transform(
                rows, lambda r: struct(c.alias("column"), r.alias("row"))
            ),
        )
    )
