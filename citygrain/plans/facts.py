"""Fact tables: pickup counts and mean distance and fares per date, zone and mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from citygrain.functions.casts import zone_key
from citygrain.operators.filters import all_not_null

ZONE_DATE = ("date", "taxi_zone_id")
FACT_KEYS = (*ZONE_DATE, "trip_mode")

# Measures to average. Each mean keeps its source column name.
MEAN_COLUMNS = ("trip_distance", "fare_amount", "total_amount")

FACT_TYPES = {
    "date": "date",
    "taxi_zone_id": "bigint",
    "trip_mode": "string",
    "trips_pickup": "bigint",
    **dict.fromkeys(MEAN_COLUMNS, "double"),
}


def with_pickup_zone(trips: DataFrame) -> DataFrame:
    """Add the pickup zone as the join key ``taxi_zone_id``. A fractional zone id fails the job."""
    zone_id = zone_key(
        col("pickup_location_id"), trips.schema["pickup_location_id"].dataType
    )
    return trips.withColumn("taxi_zone_id", zone_id)


def summarize_pickups(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate like ``aggregate_facts``, adding ``extra_aggs`` and keeping trips with a null date or zone."""
    keyed_trips = with_pickup_zone(trips)
    return keyed_trips.groupBy(
        [key for key in FACT_KEYS if key in keyed_trips.columns]
    ).agg(
        count("*").alias("trips_pickup"),
        *[avg(name).alias(name) for name in MEAN_COLUMNS if name in trips.columns],
        *extra_aggs,
    )


def aggregate_facts(trips: DataFrame) -> DataFrame:
    """Aggregate harmonized trips into facts, averaging the available measures. Without ``trip_mode``, pool all modes.

    Partial aggregation limits the single shuffle to at most one row per key and task, regardless of how
    many trips a busy zone has.
    """
    return summarize_pickups(trips.where(all_not_null(["date", "pickup_location_id"])))
