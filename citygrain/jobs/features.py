"""Build zone features from a places export and a zone layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, when

from citygrain.functions.arithmetic import sum_where
from citygrain.jobs.output import Output, publish
from citygrain.plans.features import drop_empty_categories, zone_features
from citygrain.plans.places import deduplicate_places, assign_zones
from citygrain.runtime import materialize, scratch_path
from citygrain.sources.catalog import input_path
from citygrain.sources.places import (
    EXPORT_COLUMNS,
    TABLE_COLUMNS,
    PlaceColumns,
    read_listings,
)
from citygrain.sources.zones import ZoneLayer, load_zones, read_zone_layer

# Sentinel zone ID for the grand total, which counts each place once regardless of how many polygons contain it.
_ALL_PLACES_ID = -(2**63)


def build_zone_features(
    spark: SparkSession,
    places_path: str,
    zones: str | ZoneLayer,
    output_path: str,
    columns: PlaceColumns = PlaceColumns(),
    keep_empty_categories: bool = True,
    multi_line: bool = True,
    output_format: str | None = None,
) -> Output:
    """Overwrite ``output_path`` with zone features and report spatial join metrics.

    ``zones`` is a zone layer or its path. ``columns`` specifies the export's name, category and coordinate columns.
    Disable ``multi_line`` to make a large CSV file splittable if its fields contain no line breaks.
    The output is CSV for a ``.csv`` extension and Parquet otherwise, unless ``output_format`` is set.
    """
    layer = read_zone_layer(spark, zones) if isinstance(zones, str) else zones
    listings = read_listings(spark, places_path, columns, multi_line)
    observation = Observation()
    features = (
        aggregate_places(deduplicate_places(listings), layer)
        .observe(observation, *join_metrics())
        .where(is_zone_row())
    )
    if not keep_empty_categories:
        features = drop_empty_categories(materialize(features))
    output = publish(
        features.sortWithinPartitions("taxi_zone_id"),
        output_path,
        file_format=output_format,
    )
    return output.reporting(observation.get)


def aggregate_places(places: DataFrame, layer: ZoneLayer) -> DataFrame:
    """Aggregate places into zone features, plus one row for unmatched places and one for the grand total.

    The extra rows let join metrics be collected without another scan, in the final stage, where retried tasks are
    counted only once.
    """
    is_total_row = col("for_total")
    exploded_df = places.withColumn("for_total", explode(lit([False, True])))
    joined_df = assign_zones(
        exploded_df.withColumn("latitude", when(~is_total_row, col("latitude"))),
        layer,
        "left",
    )
    zone_id = when(is_total_row, _ALL_PLACES_ID).otherwise(col("taxi_zone_id"))
    feature_name = when(isnotnull("taxi_zone_id"), col("feature_name"))
    return zone_features(
        joined_df.withColumns({"taxi_zone_id": zone_id, "feature_name": feature_name})
    )


def is_zone_row() -> Column:
    """Return a predicate that selects the per-zone rows of ``aggregate_places``."""
    return col("taxi_zone_id") != _ALL_PLACES_ID


def join_metrics() -> list[Column]:
    """Return aggregate expressions that compute spatial join metrics from the output of ``aggregate_places``."""
    total_points = sum_where(~is_zone_row(), "poi_count_total")
    unmatched_points = sum_where(isnull("taxi_zone_id"), "poi_count_total")
    return [
        total_points.alias("points_before_join"),
        sum_where(is_zone_row(), "poi_count_total").alias("rows_after_join"),
        (total_points - unmatched_points).alias("matched_points"),
        unmatched_points.alias("unmatched_points"),
    ]


def poi_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return place counts by category and ten example names for each zone, using the ``poi_places`` export."""
    places_path = input_path(data_dir, "poi_places")
    output_path = scratch_path(spark, "poi_zone_features.parquet")
    return build_zone_features(
        spark, places_path, load_zones(spark, data_dir), output_path, TABLE_COLUMNS
    ).table


def poi_zone_features_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zone features from mixed-schema CSV files and longitude/latitude GeoJSON, and write them as CSV."""
    places_path = input_path(data_dir, "poi_csv_records")
    zones_path = input_path(data_dir, "zone_geojson")
    output_path = scratch_path(spark, "poi_zone_features.csv")
    return build_zone_features(
        spark, places_path, zones_path, output_path, EXPORT_COLUMNS
    ).table
