"""Trip flow reports: net flow, origin-destination matrices and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    hour,
    isnotnull,
    lit,
    month,
    stack,
    struct,
    try_divide,
    when,
)

from citygrain.functions.arithmetic import sum_where
from citygrain.functions.dates import days_between
from citygrain.operators.columns import literal_table, union_by_name
from citygrain.operators.filters import all_not_null
from citygrain.operators.quantiles import exact_quantiles
from citygrain.plans.facts import FACT_KEYS, ZONE_DATE
from citygrain.plans.trips import duration_seconds, load_clean_trips, load_routed_trips
from citygrain.runtime import materialize
from citygrain.sources.trips import ZONE_COLUMNS
from citygrain.study import FIRST_DAY, LAST_DAY, MODES


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per date, zone and mode, using each event's own date."""
    dropoff_date = col("dropoff_datetime").cast("date")
    events = stack(
        lit(2), "date", ZONE_COLUMNS[0], lit(-1), dropoff_date, ZONE_COLUMNS[1], lit(1)
    )
    return (
        trips.select("trip_mode", events.alias(*ZONE_DATE, "inflow"))
        .where(all_not_null(ZONE_DATE))
        .groupBy(*FACT_KEYS)
        .agg(
            count_if(col("inflow") < 0).alias("trips_pickup"),
            count_if(col("inflow") > 0).alias("trips_dropoff"),
            F.sum("inflow").alias("net_inflow"),
        )
    )


def zone_date_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pickups, dropoffs and net inflow of clean trips per date, zone and mode."""
    return compute_net_flow(load_clean_trips(spark, data_dir))


def build_route_matrix(trips: DataFrame) -> DataFrame:
    """Compute the trip count, exact duration and fare quantiles, and mean distance per month and route.

    Trips are scanned once to build a histogram of distinct durations and fares per route. For a busy route, the
    histogram has far fewer rows than the input.
    """
    route_keys = ["pickup_month", *ZONE_COLUMNS]
    # Every trip emits a duration row, even if the duration is null. That row also holds the trip distance.
    metrics = stack(
        lit(2),
        lit(True),
        duration_seconds(),
        "trip_distance",
        lit(False),
        "fare_amount",
        lit(None),
    )
    is_duration = col("is_duration")
    histogram = materialize(
        trips.select(
            month("date").alias("pickup_month"),
            *ZONE_COLUMNS,
            metrics.alias("is_duration", "value", "distance"),
        )
        .where(is_duration | isnotnull("value"))
        .groupBy(*route_keys, "is_duration", "value")
        .agg(
            count("*").alias("weight"),
            F.sum("distance").alias("miles"),
            count("distance").alias("measured"),
        )
    )
    quantiles = exact_quantiles(
        histogram.where(isnotnull("value")),
        [*route_keys, "is_duration"],
        {"median": 0.5, "p90": 0.9},
    )
    return (
        union_by_name([histogram.where(is_duration), quantiles])
        .groupBy(*route_keys)
        .agg(
            sum_where(is_duration, "weight").alias("trips"),
            F.max(when(is_duration, col("median"))).alias("median_seconds"),
            F.max(when(is_duration, col("p90"))).alias("p90_seconds"),
            F.max(when(~is_duration, col("median"))).alias("median_fare"),
            try_divide(F.sum("miles"), F.sum("measured")).alias("mean_distance"),
        )
    )


def route_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly origin-destination matrix across all modes, with duration and fare quantiles."""
    return build_route_matrix(load_routed_trips(spark, data_dir))


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent clean trips and when it is first reached, per mode and date of the year.

    Concurrency is a running sum of pickup (+1) and dropoff (-1) events. It is computed within each hour in parallel,
    then offset by the preceding hours' total, so a window partition holds at most an hour of timestamps or a year
    of hourly aggregates.
    """
    positive_duration_trips = trips.where(
        col("dropoff_datetime") > col("pickup_datetime")
    )
    events = stack(
        lit(2), "pickup_datetime", lit(1), "dropoff_datetime", lit(-1)
    ).alias("time", "change")
    # Add a zero-delta event at each midnight so that trips still in progress from an earlier day can set the peak.
    midnight_events = (
        literal_table(
            trips.sparkSession, [[mode] for mode in MODES], "trip_mode string"
        )
        .withColumn(
            "time",
            explode(days_between(FIRST_DAY, LAST_DAY).cast("array<timestamp_ntz>")),
        )
        .withColumn("change", lit(0))
    )
    deltas = (
        positive_duration_trips.select("trip_mode", events)
        .unionByName(midnight_events)
        .groupBy("trip_mode", "time")
        .agg(F.sum("change").alias("change"))
        .withColumns({"date": col("time").cast("date"), "hour": hour("time")})
        .where(col("date") <= LAST_DAY)
    )

    hour_keys = ["trip_mode", "date", "hour"]
    running_window = (
        Window.partitionBy(*hour_keys)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    peak_sort_key = struct(-col("level"), "time")
    hourly_peaks = (
        deltas.withColumn("level", F.sum("change").over(running_window))
        .groupBy(*hour_keys)
        .agg(
            F.sum("change").alias("change"),
            F.max("level").alias("level"),
            F.min(peak_sort_key)["time"].alias("time"),
        )
    )
    prior_hours_window = (
        Window.partitionBy("trip_mode")
        .orderBy("date", "hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hourly_peaks.withColumn(
            "level",
            col("level") + coalesce(F.sum("change").over(prior_hours_window), lit(0)),
        )
        .where(col("level") > 0)
        .groupBy("trip_mode", "date")
        .agg(
            F.max("level").alias("peak_trips"),
            F.min(peak_sort_key)["time"].alias("peak_time"),
        )
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent trips per mode and day, as an estimate of the required fleet size."""
    return compute_daily_peak_concurrency(load_clean_trips(spark, data_dir))
