"""Intermediate steps that build zone features from listings and polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citygrain.functions.geometry import make_point
from citygrain.operators.filters import all_not_null, in_box
from citygrain.operators.ranking import top_k_distinct
from citygrain.plans.features import (
    MAX_NAME_EXAMPLES,
    load_zone_counts,
    load_zone_features,
    drop_empty_categories,
)
from citygrain.plans.places import (
    audit_spatial_join,
    filter_city_listings,
    normalize_listings,
    deduplicate_places,
    load_located_places,
    assign_zones,
    project,
)
from citygrain.runtime import materialize
from citygrain.sources.catalog import read_input
from citygrain.sources.places import (
    load_later_listings,
    load_listings,
    with_parsed_positions,
)
from citygrain.sources.zones import load_zones, shapes_from_geojson
from citygrain.study import CITY_BOUNDING_BOX

_POSITION_COLUMNS = ("row_no", "latitude", "longitude")


def parsed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates parsed from each listing's point string, without filtering by location."""
    return load_listings(spark, data_dir).select(*_POSITION_COLUMNS)


def export_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of each record in the later export, using the columns available in its header."""
    return load_later_listings(spark, data_dir).select(*_POSITION_COLUMNS)


def listings_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings inside the city's bounding box."""
    return with_parsed_positions(parsed_points(spark, data_dir)).where(
        in_box(CITY_BOUNDING_BOX)
    )


def rounded_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's coordinates rounded to six decimal places."""
    return normalize_listings(load_listings(spark, data_dir)).select(
        "row_no", "lat_round", "lon_round"
    )


def listing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point in degrees for each listing that has both coordinates."""
    listings = with_parsed_positions(load_listings(spark, data_dir)).where(
        all_not_null(_POSITION_COLUMNS)
    )
    return listings.withColumn(
        "point", make_point(col("longitude"), col("latitude"))
    ).select("row_no", "point.*")


def export_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the later export's trimmed names, or empty strings for files without a name column."""
    return normalize_listings(load_later_listings(spark, data_dir)).select(
        "row_no", "feature_name"
    )


def export_normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the later export's names, normalized for comparison."""
    return normalize_listings(load_later_listings(spark, data_dir)).select(
        "row_no", "feature_name_norm"
    )


def export_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each record in the later export using the descriptive columns available in its file."""
    return normalize_listings(load_later_listings(spark, data_dir)).select(
        "row_no", "poi_category"
    )


def export_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the later export across its files, keeping the first record for each place."""
    return deduplicate_places(load_later_listings(spark, data_dir))


def export_in_feet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the later export to the city and project its coordinates to the zones' planar CRS."""
    return project(filter_city_listings(load_later_listings(spark, data_dir))).select(
        "row_no", "x", "y"
    )


def geojson_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, names and geometry of each polygon feature in the GeoJSON zone layer."""
    return shapes_from_geojson(read_input(spark, data_dir, "zone_geojson"))


def listings_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join city listings, including duplicates, to zones: one row per listing and containing shape."""
    listings = filter_city_listings(load_listings(spark, data_dir))
    return assign_zones(listings, load_zones(spark, data_dir)).select(
        "row_no", "taxi_zone_id"
    )


def spatial_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spatial join's input places and how many match zero, one or multiple zones."""
    return audit_spatial_join(load_located_places(spark, data_dir, "left"))


def places_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places in each zone, including unnamed ones."""
    return load_zone_counts(spark, data_dir).select("taxi_zone_id", "poi_count_total")


def categories_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places in each zone, with one column per category."""
    return load_zone_counts(spark, data_dir).drop("poi_count_total")


def totals_and_categories_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's total count, example names and category counts in a single aggregation."""
    return load_zone_features(spark, data_dir)


def smallest_names_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten distinct place names per zone in code-point order, one per row."""
    return top_k_distinct(
        load_located_places(spark, data_dir),
        ["taxi_zone_id"],
        "feature_name",
        MAX_NAME_EXAMPLES,
    )


def name_examples_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten distinct place names per zone, concatenated into one string."""
    return load_zone_features(spark, data_dir).select(
        "taxi_zone_id", "poi_name_examples"
    )


def features_of_seen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone features, keeping count columns only for categories present in at least one zone."""
    return drop_empty_categories(materialize(load_zone_features(spark, data_dir)))
