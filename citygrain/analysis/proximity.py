"""Nearest-neighbor search, record linkage and spatial clustering of places. Distances are in feet."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnull

from citygrain.analysis.geography import extract_zone_edges
from citygrain.functions.geometry import cells_around, grid_cell
from citygrain.operators.clusters import (
    single_linkage_clusters,
    dbscan_clusters,
    with_cluster_size,
)
from citygrain.operators.ranking import keep_first
from citygrain.operators.similar_text import fuzzy_join_texts
from citygrain.operators.spatial_search import (
    find_min_target_within,
    find_nearest_segment,
)
from citygrain.plans.places import (
    ATTRACTION_CATEGORY,
    HUB_CATEGORY,
    filter_city_listings,
    load_located_places,
    load_places,
    project,
)
from citygrain.runtime import materialize, run_concurrently
from citygrain.sources.places import load_later_listings
from citygrain.sources.zones import load_zones

TIE_FEET = 1e-6
SAME_PLACE_FEET = 100.0
WALK_FEET = 500.0
HOTSPOT_CORE_SIZE = 4


def _project_points(places: DataFrame, *columns: str) -> DataFrame:
    return project(places).select(col("row_no").alias("point_id"), "x", "y", *columns)


def poi_nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest zone for each place outside all zone polygons, such as on a pier or in a lake."""
    unmatched_places = load_located_places(spark, data_dir, "left").where(
        isnull("taxi_zone_id")
    )
    zone_edges = extract_zone_edges(
        load_zones(spark, data_dir).shapes
    ).withColumnRenamed("taxi_zone_id", "target_id")
    points = materialize(
        unmatched_places.withColumnRenamed("row_no", "point_id").select(
            "point_id", "x", "y"
        )
    )
    nearest = find_nearest_segment(points, zone_edges, TIE_FEET)
    return nearest.toDF("row_no", "taxi_zone_id", "distance_feet")


def attraction_nearest_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest transit hub for each cultural attraction, with no distance limit."""
    category = col("poi_category")
    places = materialize(
        _project_points(load_places(spark, data_dir), "poi_category").where(
            category.isin(ATTRACTION_CATEGORY, HUB_CATEGORY)
        )
    )
    hubs = places.where(category == HUB_CATEGORY).select("point_id", "x", "y", "x", "y")
    nearest = find_nearest_segment(
        places.where(category == ATTRACTION_CATEGORY),
        hubs.toDF("target_id", "x1", "y1", "x2", "y2"),
        TIE_FEET,
    )
    return nearest.toDF("row_no", "hub_row_no", "distance_feet")


def link_listings(
    listings: DataFrame, places: DataFrame, radius: float = SAME_PLACE_FEET
) -> DataFrame:
    """Link each normalized listing to the place within ``radius`` with the lowest name edit distance (at most 2).

    Distinct names are fuzzy-matched first, using the grid cell as a blocking key, and distance is checked only for
    matching names. This avoids an all-pairs comparison when many names share a point or many points share a name.
    """
    point_dfs = [
        _project_points(df, "feature_name_norm").toDF("point_id", "x", "y", "text")
        for df in (listings, places)
    ]
    listings, places = run_concurrently(
        listings.sparkSession, [partial(materialize, df) for df in point_dfs]
    )
    x = col("x")
    y = col("y")
    cell_size = 2 * radius
    has_name = col("text") != ""
    cell_keys = ["column", "row"]
    listing_cells = listings.where(has_name).withColumns(
        {name: grid_cell(x, y, cell_size)[name] for name in cell_keys}
    )
    place_cells = places.where(has_name).select(
        "text", inline(cells_around(x, y, radius, cell_size))
    )
    name_matches = fuzzy_join_texts(
        listing_cells, place_cells, cell_keys
    ).withColumnRenamed("left_text", "text")

    targets = places.toDF("target_id", "x", "y", "right_text")
    links = find_min_target_within(
        listing_cells.join(name_matches, [*cell_keys, "text"]).drop(*cell_keys, "text"),
        targets,
        radius,
        ["right_text"],
    )
    best_links = keep_first(
        links.select("point_id", "target_id", "edits"),
        ["point_id"],
        ["edits", "target_id"],
    )
    return (
        listings.select("point_id")
        .join(best_links, "point_id", "left")
        .toDF("csv_row_no", "place_row_no", "name_edits")
    )


def poi_fuzzy_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each listing in the later export to a known place, allowing small name and location differences."""
    return link_listings(
        filter_city_listings(load_later_listings(spark, data_dir)),
        load_places(spark, data_dir),
    )


def cluster_entities(places: DataFrame, radius: float = SAME_PLACE_FEET) -> DataFrame:
    """Cluster places with the same non-empty name by single linkage, using ``radius`` as the distance threshold."""
    points = materialize(_project_points(places, "feature_name_norm"))
    has_name = col("feature_name_norm") != ""
    singletons = points.where(~has_name).select(
        "point_id", col("point_id").alias("cluster_id")
    )
    clustered = single_linkage_clusters(
        points.where(has_name), radius, by=["feature_name_norm"]
    ).unionByName(singletons)
    entities = with_cluster_size(clustered).select(
        "point_id", "cluster_id", "cluster_size"
    )
    return entities.toDF("row_no", "entity_id", "entity_size")


def poi_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate places that deduplication missed because their coordinates differ slightly."""
    return cluster_entities(load_places(spark, data_dir))


def cluster_hotspots(
    places: DataFrame, radius: float = WALK_FEET, min_points: int = HOTSPOT_CORE_SIZE
) -> DataFrame:
    """Cluster places with DBSCAN. A core point has at least ``min_points`` places within ``radius``, including itself."""
    clustered = with_cluster_size(
        dbscan_clusters(materialize(_project_points(places)), radius, min_points)
    )
    hotspots = clustered.select("point_id", "role", "cluster_id", "cluster_size")
    return hotspots.toDF("row_no", "point_role", "hotspot_id", "hotspot_size")


def attraction_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find walkable clusters of cultural attractions, regardless of zone boundaries."""
    return cluster_hotspots(
        load_places(spark, data_dir).where(col("poi_category") == ATTRACTION_CATEGORY)
    )
