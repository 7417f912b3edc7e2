"""Trip demand in relation to attractions, airports and weather."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lit,
    month,
    rank,
    stack,
    try_divide,
)

from citygrain.analysis.panel import zone_date_panel
from citygrain.analysis.specialization import unpivot_category_counts, load_attractions
from citygrain.functions.arithmetic import correlation, sum_where
from citygrain.functions.dates import is_weekend
from citygrain.operators.columns import literal_table, union_by_name
from citygrain.operators.filters import all_not_null
from citygrain.operators.ranking import top_k
from citygrain.plans.facts import with_pickup_zone
from citygrain.plans.features import load_zone_counts
from citygrain.plans.places import CATEGORIES
from citygrain.plans.trips import (
    is_valid_zone,
    load_clean_trips,
    load_trips_between_zones,
)
from citygrain.sources.trips import ZONE_COLUMNS
from citygrain.sources.zones import load_airports
from citygrain.study import MODES

TEMPERATURE_BAND = 5
TOP_ORIGINS = 5


def attraction_demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean pickups by temperature band and rain with the overall mean, for attraction and other zones."""
    temp_band = (floor(col("temp_avg") / TEMPERATURE_BAND) * TEMPERATURE_BAND).alias(
        "temp_band"
    )
    demand = (
        zone_date_panel(spark, data_dir)
        .where(all_not_null(["temp_avg", "prcp"]))
        .groupBy("attraction_zone", temp_band, "rainy_day")
        .agg(
            count_distinct("date").alias("days"),
            count("*").alias("zone_days"),
            F.sum("trips").alias("trips"),
        )
    )
    zone_type_window = Window.partitionBy("attraction_zone")
    mean = col("trips") / col("zone_days")
    overall_mean = F.sum("trips").over(zone_type_window) / F.sum("zone_days").over(
        zone_type_window
    )
    return demand.withColumns(
        {"mean_trips": mean, "demand_index": try_divide(mean, overall_mean)}
    )


def poi_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between zone place counts and pickups, per category and mode."""
    pickups = with_pickup_zone(load_clean_trips(spark, data_dir)).groupBy(
        "taxi_zone_id"
    )
    by_mode = pickups.agg(
        *[count_if(col("trip_mode") == mode).alias(mode) for mode in MODES]
    )
    zones = load_zone_counts(spark, data_dir).where(is_valid_zone("taxi_zone_id"))
    by_category = unpivot_category_counts(
        zones.join(by_mode, "taxi_zone_id", "left").fillna(0)
    )
    observations = by_category.unpivot(
        ["poi_category", "places"], MODES, "trip_mode", "pickups"
    )

    group_keys = ["trip_mode", "poi_category"]

    def average_rank(name: str) -> Column:
        window = Window.partitionBy(*group_keys).orderBy(name)
        return (rank().over(window) + count("*").over(window)) / 2

    ranked = observations.withColumns(
        {"places_rank": average_rank("places"), "pickups_rank": average_rank("pickups")}
    )
    all_pairs = literal_table(
        spark, product(MODES, CATEGORIES), "trip_mode string, poi_category string"
    )
    return (
        union_by_name([ranked, all_pairs])
        .groupBy(*group_keys)
        .agg(
            count("places").alias("zones"),
            correlation("places", "pickups").alias("pearson"),
            correlation("places_rank", "pickups_rank").alias("spearman"),
        )
    )


def top_attraction_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attraction zone's top five origin zones by trip count, separately for weekdays and weekends."""
    destination_keys = ["taxi_zone_id", "weekend"]
    routes = (
        load_trips_between_zones(spark, data_dir)
        .groupBy(*ZONE_COLUMNS, is_weekend("date"))
        .count()
    )
    arrivals = (
        routes.toDF("origin_zone_id", *destination_keys, "trips")
        .join(
            load_attractions(spark, data_dir).where("attraction_zone"), "taxi_zone_id"
        )
        .withColumn(
            "arrival_share",
            col("trips") / F.sum("trips").over(Window.partitionBy(*destination_keys)),
        )
    )
    top_origins = top_k(
        arrivals,
        destination_keys,
        [desc("trips"), "origin_zone_id"],
        TOP_ORIGINS,
        "origin_rank",
    )
    return top_origins.select(
        *destination_keys, "origin_rank", "origin_zone_id", "trips", "arrival_share"
    )


def airport_visitor_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly trips from and to each airport, with the share whose other endpoint is an attraction zone."""
    routes = (
        load_trips_between_zones(spark, data_dir)
        .groupBy(*ZONE_COLUMNS, month("date").alias("pickup_month"))
        .agg(
            count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            count("passenger_count").alias("counted"),
        )
    )
    endpoints = stack(
        lit(2), lit("from"), *ZONE_COLUMNS, lit("to"), *reversed(ZONE_COLUMNS)
    )
    attraction_trips = sum_where(col("attraction_zone"), "trips")
    return (
        routes.select(
            "*", endpoints.alias("direction", "airport_zone_id", "taxi_zone_id")
        )
        .join(load_airports(spark, data_dir).toDF("airport_zone_id"), "airport_zone_id")
        .join(load_attractions(spark, data_dir), "taxi_zone_id", "left")
        .groupBy("airport_zone_id", "direction", "pickup_month")
        .agg(
            F.sum("trips").alias("trips"),
            attraction_trips.alias("attraction_trips"),
            (attraction_trips / F.sum("trips")).alias("attraction_share"),
            try_divide(F.sum("passengers"), F.sum("counted")).alias("mean_passengers"),
        )
    )
