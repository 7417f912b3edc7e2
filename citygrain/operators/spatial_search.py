"""Exact nearest-neighbor and radius searches that scale with the number of points, not the number of pairs.

Targets are indexed in a hierarchical grid that gets four times finer per level while any cell is dense. Each point
descends the levels through equi-joins, pruning cells that cannot contain its match, and is compared with
individual targets only in sparse cells. Sparse data needs no refinement.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from citygrain.functions.geometry import (
    box_distance,
    cells_around,
    distance,
    grid_cell,
    make_box,
    segment_distance,
)
from citygrain.operators.columns import union_by_name
from citygrain.operators.crowds import HotKeys
from citygrain.runtime import materialize, spread

# A cell with more targets than this is considered dense and is subdivided.
LEAF_SIZE = 64
_REFINEMENT_FACTOR = 4
_MAX_DEPTH = 18
_MAX_BROADCAST_CELLS = 100_000

# Takes probes, the targets in their cells and the level; returns the probes assigned to next-level cells.
_SearchStep = Callable[[DataFrame, DataFrame, int], DataFrame]


@dataclass(frozen=True)
class _GridIndex:
    """Hierarchical grid index over ``targets``, with columns ``by``, ``target_id``, ``tx``, ``ty`` and ``box``."""

    targets: DataFrame
    by: Sequence[str]
    leaf_size: int
    side: float
    west: float = 0.0
    south: float = 0.0
    top_cells: float = math.inf

    def cell(self, x: Column, y: Column, level: int) -> Column:
        return grid_cell(
            x - self.west, y - self.south, self.side / _REFINEMENT_FACTOR**level
        )

    def _target_cell(self, level: int) -> Column:
        return self.cell(col("tx"), col("ty"), level)

    def _filed(self, targets: DataFrame, level: int) -> DataFrame:
        return targets.withColumn("cell", self._target_cell(level))

    @property
    def _keys(self) -> list[str]:
        return [*self.by, "cell"]

    @cached_property
    def _depth(self) -> int:
        """The number of top levels: those that have a dense cell and are small enough to broadcast."""
        broadcast_levels = [
            level
            for level in range(_MAX_DEPTH)
            if self.top_cells * _REFINEMENT_FACTOR ** (2 * level + 2)
            <= _MAX_BROADCAST_CELLS
        ]
        if not broadcast_levels:
            return 0
        cells = array(*map(self._target_cell, broadcast_levels))
        counts = (
            self.targets.select(*self.by, posexplode(cells))
            .groupBy(*self.by, "pos", "col")
            .count()
        )
        (depth,) = (
            counts.where(col("count") > self.leaf_size)
            .agg(coalesce(F.max("pos") + 1, lit(0)))
            .first()
        )
        return depth

    @cached_property
    def _lower_levels(self) -> list[tuple[HotKeys, DataFrame]]:
        """The dense cells and their targets for each level below the broadcast levels."""
        levels, targets = [], self.targets
        for level in range(self._depth, _MAX_DEPTH):
            indexed_targets = self._filed(targets, level)
            hot_keys = HotKeys(indexed_targets, self._keys, self.leaf_size)
            if hot_keys.is_empty():
                break
            targets = materialize(hot_keys.inside(indexed_targets).drop("cell"))
            levels.append((hot_keys, targets))
        return levels

    def _children(self, targets: DataFrame, level: int, order_by: str) -> DataFrame:
        """Summarize each non-empty child cell: parent ``cell``, bounding ``box``, minimum id and first position."""
        cells = [
            self._target_cell(level).alias("cell"),
            self._target_cell(level + 1).alias("child"),
        ]
        children = targets.groupBy(*self.by, *cells).agg(
            make_box(
                F.min("box.west"),
                F.min("box.south"),
                F.max("box.east"),
                F.max("box.north"),
            ).alias("box"),
            F.min("target_id").alias("lowest_id"),
            min_by("tx", order_by).alias("tx"),
            min_by("ty", order_by).alias("ty"),
        )
        return broadcast(children) if level < self._depth else children

    def _pairs(self, probes: DataFrame, descend: _SearchStep, how: str) -> DataFrame:
        """Join probes to their cell's targets below the broadcast levels. Probes in dense cells ``descend`` first."""
        level = self._depth
        targets = self.targets
        pairs = []
        for hot_keys, dense_targets in self._lower_levels:
            probes = materialize(probes)
            pairs.append(
                hot_keys.outside(probes).join(
                    hot_keys.outside(self._filed(targets, level)), self._keys, how
                )
            )
            probes = descend(hot_keys.inside(probes), dense_targets, level)
            level, targets = level + 1, dense_targets
        return union_by_name(
            [*pairs, probes.join(self._filed(targets, level), self._keys, how)]
        )

    def neighbors(self, points: DataFrame, x: Column, y: Column) -> DataFrame:
        """Left join each point to the targets in the leaf cell containing ``x``, ``y``."""

        def descend(probes: DataFrame, _: DataFrame, level: int) -> DataFrame:
            return probes.withColumn("cell", self.cell(x, y, level + 1))

        return self._pairs(
            points.withColumn("cell", self.cell(x, y, self._depth)), descend, "left"
        )

    def candidates(
        self,
        probes: DataFrame,
        order_by: str,
        prune_cells: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Descend from each probe's top-level ``cell`` and join it to the targets in cells kept by ``prune_cells``."""
        probe_columns = [name for name in probes.columns if name != "cell"]

        def descend(probes: DataFrame, targets: DataFrame, level: int) -> DataFrame:
            child_cells = probes.join(
                self._children(targets, level, order_by), self._keys
            )
            return prune_cells(child_cells).select(
                *probe_columns, col("child").alias("cell")
            )

        for level in range(self._depth):
            probes = descend(probes, self.targets, level)
        return self._pairs(probes, descend, "inner")


def _distance_to_target() -> Column:
    return distance(col("x"), col("y"), col("tx"), col("ty"))


def _distance_to_box() -> Column:
    x, y = col("x"), col("y")
    return box_distance(make_box(x, y, x, y), col("box"))


def find_nearest_segment(
    points: DataFrame, segments: DataFrame, tolerance: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Return the nearest segment's ``target_id`` and ``distance`` for each point (``point_id``, ``x``, ``y``).

    Segments have ``target_id``, ``x1``, ``y1``, ``x2``, ``y2``; equal endpoints represent a point. Targets within
    ``tolerance`` of the minimum distance tie, and the lowest id is chosen. With no segments, both values are null.
    Points are deduplicated by position for the search. They are scanned several times, so materialize them first.
    """
    endpoints = ("x1", "y1", "x2", "y2")
    box = make_box(
        least("x1", "x2"), least("y1", "y2"), greatest("x1", "x2"), greatest("y1", "y2")
    )
    targets = materialize(
        segments.groupBy(*endpoints).agg(F.min("target_id").alias("target_id"))
    )
    targets = targets.withColumns({"tx": col("x1"), "ty": col("y1"), "box": box})
    west, south, east, north = targets.agg(
        F.min("tx"), F.min("ty"), F.max("tx"), F.max("ty")
    ).first()
    if west is None:
        null_id = lit(None).cast(segments.schema["target_id"].dataType)
        return points.select(
            "point_id",
            null_id.alias("target_id"),
            lit(None).cast("double").alias("distance"),
        )

    cell_size = 1.001 * max(east - west, north - south) or 1.0
    index = _GridIndex(targets, (), leaf_size, cell_size, west, south, top_cells=1)
    x = greatest(lit(west), least("x", lit(east)))
    y = greatest(lit(south), least("y", lit(north)))
    # "reach" is an upper bound: the distance to the nearest target found so far. Seeding it from the point's own
    # cell prunes most other cells in the join, before their rows are sorted or shuffled.
    min_distance = F.min(_distance_to_target())
    bounds = (
        index.neighbors(points.select("x", "y").distinct(), x, y)
        .groupBy("x", "y")
        .agg(min_distance.alias("reach"))
    )
    in_range = isnull("reach") | (_distance_to_box() <= col("reach") + 2 * tolerance)
    # Partition by a hash of the position; otherwise Spark reshuffles for every window partitioned by doubles.
    position_keys = ("x", "y", "spot")
    point_window = Window.partitionBy(*position_keys)
    probes = spread(bounds.withColumn("spot", xxhash64("x", "y")), "spot").withColumn(
        "cell", index.cell(x, y, 0)
    )

    def prune_cells(cells: DataFrame) -> DataFrame:
        return (
            cells.where(in_range)
            .withColumn("reach", least("reach", min_distance.over(point_window)))
            .where(in_range)
        )

    candidates = index.candidates(probes, "tx", prune_cells).where(in_range)
    distance_to_segment = segment_distance(col("x"), col("y"), struct(*endpoints))
    distances = spread(
        candidates.select(
            *position_keys, "target_id", distance_to_segment.alias("distance")
        ),
        "spot",
    )
    ties = distances.withColumn(
        "ties", col("distance") <= F.min("distance").over(point_window) + tolerance
    ).where("ties")
    nearest = ties.groupBy(*position_keys).agg(
        *[F.min(name).alias(name) for name in ("target_id", "distance")]
    )
    return (
        points.select("point_id", "x", "y")
        .join(nearest, ["x", "y"])
        .select("point_id", "target_id", "distance")
    )


def find_min_target_within(
    points: DataFrame,
    targets: DataFrame,
    radius: float,
    by: Sequence[str] = (),
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Add the minimum ``target_id`` among targets within ``radius`` that match on ``by``; drop unmatched points.

    Both inputs have ``x`` and ``y``. ``target_id`` must be unique, and ``point_id`` unique within each ``by`` group.
    Targets are scanned several times, so materialize them first. Only dense cells are searched level by level.
    """
    x, y, tx, ty = map(col, ("x", "y", "tx", "ty"))
    # A search area overlaps four cells of size 2 * radius, but only about 1.5 on average in the next coarser grid.
    cell_size = 2 * radius * _REFINEMENT_FACTOR
    probes = materialize(points).withColumn(
        "cell", explode(cells_around(x, y, radius, cell_size))
    )
    targets = targets.select(
        *by,
        "target_id",
        x.alias("tx"),
        y.alias("ty"),
        grid_cell(x, y, cell_size).alias("cell"),
    )
    hot_keys = HotKeys(targets, [*by, "cell"], leaf_size)
    sparse_candidates = hot_keys.outside(probes).join(
        hot_keys.outside(targets), [*by, "cell"]
    )

    dense_targets = (
        hot_keys.inside(targets)
        .groupBy(*by, "tx", "ty")
        .agg(F.min("target_id").alias("target_id"))
    )
    index = _GridIndex(
        materialize(dense_targets).withColumn("box", make_box(tx, ty, tx, ty)),
        by,
        leaf_size,
        cell_size,
    )
    lowest_id = col("lowest_id")
    min_matched_id = F.min(when(_distance_to_target() <= radius, lowest_id)).over(
        Window.partitionBy("point_id", *by)
    )

    def prune_cells(cells: DataFrame) -> DataFrame:
        cells_in_range = cells.where(_distance_to_box() <= radius)
        return cells_in_range.withColumn("found", min_matched_id).where(
            lowest_id <= coalesce("found", lowest_id)
        )

    dense_candidates = index.candidates(
        hot_keys.inside(probes), "target_id", prune_cells
    ).drop("box")
    matches = sparse_candidates.unionByName(dense_candidates).where(
        _distance_to_target() <= radius
    )
    return matches.groupBy(*points.columns).agg(F.min("target_id").alias("target_id"))
