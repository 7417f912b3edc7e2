"""Intermediate steps that build the master table from facts, features and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from citygrain.operators.columns import union_with_source_index
from citygrain.operators.reshape import join_dimension
from citygrain.plans.facts import aggregate_facts, with_pickup_zone
from citygrain.plans.features import load_zone_features
from citygrain.plans.master import conform_keys, metric_pairs, pivot_facts
from citygrain.plans.trips import clean_trips
from citygrain.plans.weather import load_city_weather
from citygrain.sources.trip_records import reissues_harmonized
from citygrain.sources.trips import harmonize_trips, load_trips, load_trip_tables
from citygrain.sources.zones import load_zones
from citygrain.steps.trips import pickup_counts_and_means


def pickups_per_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join zone shapes to pickup counts after normalizing each source's join key to ``taxi_zone_id``."""
    pickups = (
        with_pickup_zone(load_trips(spark, data_dir))
        .groupBy("taxi_zone_id")
        .agg(count("*").alias("pickups"))
    )
    return (
        load_zones(spark, data_dir)
        .shapes.drop("polygons")
        .join(pickups, "taxi_zone_id")
    )


def conformed_reissue_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and pickup zone of each republished trip as conformed join keys."""
    trips = reissues_harmonized(spark, data_dir)
    return conform_keys(
        trips.select("row_no", "date", col("pickup_location_id").alias("taxi_zone_id"))
    )


def stacked_mode_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the per-mode fact tables, whose schemas differ, tagging each row with its source index."""
    tables = load_trip_tables(spark, data_dir).items()
    return union_with_source_index(
        aggregate_facts(clean_trips(harmonize_trips(table, mode)))
        for mode, table in tables
    )


def wide_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the clean facts to one column per metric and mode."""
    return pivot_facts([pickup_counts_and_means(spark, data_dir)], metric_pairs())


def facts_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the clean facts to the zone features on zone id."""
    return join_dimension(
        pickup_counts_and_means(spark, data_dir),
        load_zone_features(spark, data_dir),
        "taxi_zone_id",
    )


def facts_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the clean facts to the daily weather on date."""
    return join_dimension(
        pickup_counts_and_means(spark, data_dir),
        load_city_weather(spark, data_dir),
        "date",
    )
