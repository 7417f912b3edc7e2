"""Trip demand reports by time and zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dayofyear,
    desc,
    greatest,
    hour,
    isnotnull,
    lag,
    lit,
    median,
    month,
    row_number,
    sequence,
    try_divide,
    when,
)

from citygrain.analysis.panel import load_daily_pickups, load_weather_panel
from citygrain.functions.dates import is_weekend
from citygrain.operators.reshape import zero_fill_counts
from citygrain.plans.facts import ZONE_DATE, with_pickup_zone
from citygrain.plans.trips import load_clean_trips
from citygrain.sources.zones import load_boroughs

# A day is a spike if it is at least this many median absolute deviations from the zone's median.
SPIKE_SCORE = 5


def build_hourly_profile(trips: DataFrame) -> DataFrame:
    """Count pickups by hour for weekdays and weekends, returning 48 rows per zone with clean trips."""
    zone_key, slot = "taxi_zone_id", col("slot")
    by_slot = with_pickup_zone(trips).groupBy(
        zone_key, (is_weekend("date") * 24 + hour("pickup_datetime")).alias("slot")
    )
    all_slots = sequence(lit(0), lit(47))
    zone_window = Window.partitionBy(zone_key)
    return zero_fill_counts(
        by_slot.agg(count("*").alias("trips")), [zone_key], "slot", all_slots, "trips"
    ).select(
        zone_key,
        (slot >= 24).cast("int").alias("weekend"),
        (slot % 24).alias("pickup_hour"),
        "trips",
        (col("trips") / F.sum("trips").over(zone_window)).alias("zone_share"),
        (row_number().over(zone_window.orderBy(desc("trips"), slot)) == 1).alias(
            "is_peak"
        ),
    )


def zone_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's hourly pickup distribution for weekdays and weekends, and flag its peak hour."""
    return build_hourly_profile(load_clean_trips(spark, data_dir))


def zone_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily pickups, moving averages, a 7-day lag and a running total for each zone with pickups."""
    zone_window = Window.partitionBy("taxi_zone_id").orderBy("date")

    def moving_average(days: int) -> Column:
        return when(
            dayofyear("date") >= days,
            avg("trips").over(zone_window.rowsBetween(1 - days, 0)),
        )

    def cumulative_sum(frame_end: int) -> Column:
        return F.sum("trips").over(
            zone_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    trends = load_daily_pickups(spark, data_dir).withColumns(
        {
            "mean_7d": moving_average(7),
            "mean_28d": moving_average(28),
            "trips_week_before": lag("trips", 7).over(zone_window),
            "trips_to_date": cumulative_sum(Window.currentRow),
            "served": cumulative_sum(Window.unboundedFollowing) > 0,
        }
    )
    return trends.where("served").drop("served", "weekend")


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier days relative to each zone's weekday or weekend median, with precipitation and snowfall.

    The score is scaled by the median absolute deviation (MAD), which is robust to the spikes themselves.
    """
    day_type_window = Window.partitionBy("taxi_zone_id", "weekend")
    deviation = col("trips") - col("usual_trips")
    return (
        load_weather_panel(spark, data_dir)
        .withColumn("usual_trips", median("trips").over(day_type_window))
        .withColumn(
            "score",
            deviation
            / greatest(median(F.abs(deviation)).over(day_type_window), lit(1.0)),
        )
        .where(F.abs("score") >= SPIKE_SCORE)
        .select(*ZONE_DATE, "trips", "usual_trips", "score", "prcp", "snow")
    )


def rain_effect_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's mean pickups on dry, rainy and heavy-rain days, split by weekday and weekend."""
    conditions = {
        "dry": col("rainy_day") == 0,
        "rainy": col("rainy_day") == 1,
        "heavy": col("heavy_rain_day") == 1,
    }
    observed_days = load_weather_panel(spark, data_dir).where(isnotnull("prcp"))
    means = observed_days.groupBy("taxi_zone_id", "weekend").agg(
        *[
            count_if(condition).alias(f"{label}_days")
            for label, condition in conditions.items()
        ],
        *[
            avg(when(condition, col("trips"))).alias(f"{label}_mean")
            for label, condition in conditions.items()
        ],
    )
    return means.withColumn("rain_ratio", try_divide("rainy_mean", "dry_mean"))


def borough_month_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of trips, monetary totals and mode share by borough, month and mode; null marks a subtotal.

    Trips are pre-aggregated by zone, so only the aggregates are joined and expanded into the eight grouping sets.
    """
    sum_columns = {
        f"{name}_sum": name
        for name in ("total_amount", "driver_pay", "cbd_congestion_fee")
    }
    by_zone = (
        with_pickup_zone(load_clean_trips(spark, data_dir))
        .groupBy("taxi_zone_id", month("date").alias("pickup_month"), "trip_mode")
        .agg(
            count("*").alias("trips"),
            *[F.sum(name).alias(alias) for alias, name in sum_columns.items()],
        )
    )
    cube = (
        by_zone.join(load_boroughs(spark, data_dir), "taxi_zone_id", "left")
        .fillna({"borough": "Unknown"})
        .cube("borough", "pickup_month", "trip_mode")
        .agg(*[F.sum(name).alias(name) for name in ("trips", *sum_columns)])
        .where(isnotnull("trips"))
    )
    all_modes_total = F.max("trips").over(Window.partitionBy("borough", "pickup_month"))
    return cube.withColumn("mode_share", col("trips") / all_modes_total)
