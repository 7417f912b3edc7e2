"""Build *places* from listings: normalize names, classify, filter to the city, deduplicate and assign zones."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    posexplode_outer,
)

from citygrain.functions.arithmetic import zero_if_null
from citygrain.functions.geometry import round_coordinate
from citygrain.functions.projections import CoordinateSystem
from citygrain.functions.text import (
    classify_keywords,
    display_name,
    normalize_text,
    to_search_text,
)
from citygrain.operators.columns import union_by_name, with_expensive_columns
from citygrain.operators.filters import all_not_null, in_box
from citygrain.operators.point_in_polygon import join_within
from citygrain.operators.ranking import keep_first
from citygrain.sources.coordinate_systems import CITY_CRS, parse_coordinate_system
from citygrain.sources.places import load_listings, with_parsed_positions
from citygrain.sources.zones import ZoneLayer, load_zones
from citygrain.study import CITY_BOUNDING_BOX, BoundingBox

# Categories and their matching keywords, in order of precedence.
CATEGORY_RULES = {
    "culture_attraction": (
        "museum",
        "theater",
        "library",
        "culture",
        "historic",
        "landmark",
    ),
    "park_recreation": ("park", "garden", "recreation", "playground", "beach"),
    "transport_hub": (
        "station",
        "terminal",
        "airport",
        "ferry",
        "transit",
        "transport",
    ),
    "education": ("school", "college", "education", "university"),
    "health": ("hospital", "clinic", "health"),
    "civic_public_service": ("government", "civic", "court", "police", "fire"),
}
OTHER_CATEGORY = "other"
ATTRACTION_CATEGORY = "culture_attraction"
HUB_CATEGORY = "transport_hub"
CATEGORIES = tuple(sorted([*CATEGORY_RULES, OTHER_CATEGORY]))

# Deduplication key: listings that match on these columns are the same place.
PLACE_KEYS = ("feature_name_norm", "lat_round", "lon_round")

PLACE_TYPES = {
    "row_no": "bigint",
    **dict.fromkeys(("feature_name", "feature_name_norm", "poi_category"), "string"),
    **dict.fromkeys(("latitude", "longitude", "lat_round", "lon_round"), "double"),
}


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Clean the names, and add the category and deduplication key columns."""
    return listings.withColumn("kinds", to_search_text(col("kinds"))).select(
        "row_no", *_normalized_columns()
    )


@cache
def _normalized_columns() -> tuple[Column, ...]:
    return (
        display_name(col("feature_name")).alias("feature_name"),
        normalize_text(col("feature_name")).alias("feature_name_norm"),
        classify_keywords(col("kinds"), CATEGORY_RULES, OTHER_CATEGORY).alias(
            "poi_category"
        ),
        "latitude",
        "longitude",
        round_coordinate(col("latitude")).alias("lat_round"),
        round_coordinate(col("longitude")).alias("lon_round"),
    )


def filter_city_listings(
    listings: DataFrame, box: BoundingBox = CITY_BOUNDING_BOX
) -> DataFrame:
    """Return the normalized listings inside ``box``, including duplicates."""
    return normalize_listings(with_parsed_positions(listings).where(in_box(box)))


def deduplicate_places(
    listings: DataFrame, box: BoundingBox = CITY_BOUNDING_BOX
) -> DataFrame:
    """Keep the first listing of each place in ``box``, with its listing count as ``listings``."""
    return keep_first(
        filter_city_listings(listings, box), PLACE_KEYS, ["row_no"], listings=count("*")
    )


def project(places: DataFrame, system: CoordinateSystem = CITY_CRS) -> DataFrame:
    """Add ``x`` and ``y``, the coordinates projected to ``system``."""
    x, y = _project_position(system)
    return with_expensive_columns(places, x=x, y=y)


@cache
def _project_position(system: CoordinateSystem) -> tuple[Column, Column]:
    return system.project(col("longitude"), col("latitude"))


def assign_zones(places: DataFrame, zones: ZoneLayer, how: str = "inner") -> DataFrame:
    """Add ``taxi_zone_id``, with one row per place and containing shape. ``how="left"`` keeps unmatched places."""
    shapes = zones.shapes.where(isnotnull("taxi_zone_id")).select(
        "taxi_zone_id", "polygons"
    )
    return join_within(project(places, zones.system), shapes, how)


def audit_spatial_join(joined_places: DataFrame) -> DataFrame:
    """Return a one-row summary of matched, multi-matched and unmatched places after a left spatial join."""
    matches = joined_places.groupBy("row_no").agg(
        collect_list("taxi_zone_id").alias("zones")
    )
    match_index = col("position")
    return matches.select(posexplode_outer("zones").alias("position", "zone")).agg(
        count_if(zero_if_null(match_index) == 0).alias("points_before_join"),
        count("zone").alias("rows_after_join"),
        count_if(match_index == 0).alias("matched_points"),
        count_if(match_index == 1).alias("multi_match_points"),
        count_if(match_index.isNull()).alias("unmatched_points"),
        count_distinct("zone").alias("zones_hit"),
    )


def load_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_places(load_listings(spark, data_dir))


def load_located_places(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    return assign_zones(load_places(spark, data_dir), load_zones(spark, data_dir), how)


def poi_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of each listing in the city's bounding box, both exact and rounded for deduplication."""
    listings = filter_city_listings(load_listings(spark, data_dir))
    return listings.select("row_no", "latitude", "longitude", "lat_round", "lon_round")


def poi_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's display name and the normalized name used for matching."""
    return normalize_listings(load_listings(spark, data_dir)).select(
        "row_no", "feature_name", "feature_name_norm"
    )


def poi_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's category. Keywords match as substrings, so a parking lot counts as a park."""
    return normalize_listings(load_listings(spark, data_dir)).select(
        "row_no", "poi_category"
    )


def poi_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated places in the city, keeping the first listing of each."""
    return load_places(spark, data_dir).drop("lat_round", "lon_round")


def poi_reprojected(
    spark: SparkSession, data_dir: str, system: str = "EPSG:2263"
) -> DataFrame:
    """Reproject each listing in the city to ``system``, by default the zones' projected CRS (in feet)."""
    listings = filter_city_listings(load_listings(spark, data_dir))
    return project(listings, parse_coordinate_system(system)).select("row_no", "x", "y")


def poi_reprojected_any_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each listing in the city to the CRS declared by the zone layer.

    ``on_layer`` flags points that fall inside a zone. If nearly all are false, the declared CRS is likely wrong.
    """
    zones = load_zones(spark, data_dir)
    joined_listings = assign_zones(
        filter_city_listings(load_listings(spark, data_dir)), zones, "left"
    )
    return joined_listings.groupBy(
        "row_no", lit(type(zones.system).__name__).alias("projection"), "x", "y"
    ).agg((count("taxi_zone_id") > 0).alias("on_layer"))


def poi_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's zone: one row per containing shape, or one row with a null zone if unmatched."""
    joined_places = load_located_places(spark, data_dir, "left")
    return joined_places.select(
        "row_no", "feature_name", "poi_category", "taxi_zone_id"
    )


def poi_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of counts for each stage: parsing, bounding box filter, deduplication and spatial join."""
    parse_counts = with_parsed_positions(load_listings(spark, data_dir)).agg(
        count("*").alias("input_rows"),
        count_if(all_not_null(["latitude", "longitude"])).alias("parsed_rows"),
        count_if(in_box(CITY_BOUNDING_BOX)).alias("in_box_rows"),
    )
    stage_counts = union_by_name(
        [parse_counts, audit_spatial_join(load_located_places(spark, data_dir, "left"))]
    )
    return stage_counts.agg(*[F.sum(name).alias(name) for name in stage_counts.columns])
