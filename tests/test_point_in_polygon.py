from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citygrain.operators.point_in_polygon import join_within
from tests.support import assert_rows, rectangle, ring, table

SHAPE_SCHEMA = "zone int, polygons array<array<array<struct<x: double, y: double>>>>"
POINT_SCHEMA = "x double, y double"


def strictly_inside(x: float, y: float, vertices: list[tuple[int, int]]) -> bool:
    """Return whether the point is strictly inside the ring, using winding number parity in exact arithmetic."""
    x, y, winding_number = Fraction(x), Fraction(y), 0
    for (x1, y1), (x2, y2) in pairwise([*vertices, vertices[0]]):
        cross_product = (x1 - x) * (y2 - y) - (x2 - x) * (y1 - y)
        if cross_product == 0 and (x1 - x) * (x2 - x) + (y1 - y) * (y2 - y) <= 0:
            return False
        winding_number += (x1 <= x < x2 and cross_product < 0) - (
            x2 <= x < x1 and cross_product > 0
        )
    return winding_number % 2 == 1


@pytest.mark.parametrize(
    "options", [{}, {"cell_size": 0.1}, {"cell_size": 1000.0}, {"broadcast_edges": 0}]
)
def test_points_in_holes_or_on_boundaries_do_not_match(spark, options):
    polygon_with_hole = [[rectangle(0, 0, 10, 10), rectangle(4, 4, 6, 6)]]
    inside = [(2, 2), (2, 4), (2, 6), (9, 9)]
    outside = [
        (5, 5),
        (4, 5),
        (5, 4),
        (5, 6),
        (0, 0),
        (0, 5),
        (5, 0),
        (5, 10),
        (10, 5),
        (10, 10),
        (11, 5),
        (-1, 0),
    ]
    points_df = table(spark, POINT_SCHEMA, [*inside, *outside, (None, 1)])
    joined_df = join_within(
        points_df,
        table(spark, SHAPE_SCHEMA, [(1, polygon_with_hole)]),
        "left",
        **options,
    )
    expected = [
        (float(x), float(y), 1 if (x, y) in inside else None)
        for x, y in inside + outside
    ]
    assert_rows(joined_df, [*expected, (None, 1.0, None)])


def test_point_matches_every_containing_shape(spark):
    multipolygon = [[rectangle(0, 0, 2, 2)], [rectangle(8, 8, 9, 9)]]
    shapes_df = table(
        spark,
        SHAPE_SCHEMA,
        [(1, multipolygon), (1, multipolygon), (2, [[rectangle(-5, -5, 5, 5)]])],
    )
    joined_df = join_within(
        table(spark, POINT_SCHEMA, [(1, 1), (8.5, 8.5), (7, 7)]), shapes_df
    )
    assert_rows(
        joined_df,
        [(1.0, 1.0, 1), (1.0, 1.0, 1), (1.0, 1.0, 2), (8.5, 8.5, 1), (8.5, 8.5, 1)],
    )


def test_empty_layer_matches_no_points(spark):
    assert_rows(
        join_within(
            table(spark, POINT_SCHEMA, [(1, 1)]), table(spark, SHAPE_SCHEMA, []), "left"
        ),
        [(1.0, 1.0, None)],
    )


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(2, 12), min_size=5, max_size=40),
    st.booleans(),
    st.sampled_from([None, 0.3, 1.0, 7.0]),
)
def test_irregular_polygon_join_matches_exact_reference(
    spark, radii, clockwise, cell_size
):
    angle = (-1 if clockwise else 1) * math.tau / len(radii)
    vertices = [
        (round(r * math.cos(i * angle)), round(r * math.sin(i * angle)))
        for i, r in enumerate(radii)
    ]
    grid_points = [(x / 2, y / 2) for x, y in product(range(-25, 26), repeat=2)]
    shapes_df = table(spark, SHAPE_SCHEMA, [(1, [[ring(*vertices)]])])
    joined_df = join_within(
        table(spark, POINT_SCHEMA, grid_points), shapes_df, cell_size=cell_size
    )
    assert_rows(
        joined_df,
        [(x, y, 1) for x, y in grid_points if strictly_inside(x, y, vertices)],
    )
