"""Balanced panel with one row per valid zone and day of the year, zero-filled for days without trips.

The panel always has 263 rows per day, so downstream data sizes are independent of trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from citygrain.analysis.specialization import load_attractions
from citygrain.functions.dates import days_between, is_weekend
from citygrain.operators.columns import union_by_name
from citygrain.plans.facts import ZONE_DATE, with_pickup_zone
from citygrain.plans.trips import load_clean_trips
from citygrain.plans.weather import FLAG_COLUMNS, load_city_weather
from citygrain.study import FIRST_DAY, FIRST_ZONE, LAST_DAY, LAST_ZONE


def daily_pickups(trips: DataFrame) -> DataFrame:
    """Build the panel from clean trips: ``date``, ``taxi_zone_id``, ``trips`` across all modes and ``weekend``."""
    zones = trips.sparkSession.range(FIRST_ZONE, LAST_ZONE + 1, numPartitions=1).toDF(
        "taxi_zone_id"
    )
    date_spine = zones.withColumn("date", explode(days_between(FIRST_DAY, LAST_DAY)))
    pickups = with_pickup_zone(trips).select(*ZONE_DATE, lit(True).alias("trip"))
    counts = (
        union_by_name([pickups, date_spine])
        .groupBy(*ZONE_DATE)
        .agg(count("trip").alias("trips"))
    )
    return counts.withColumn("weekend", is_weekend("date"))


def load_daily_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_pickups(load_clean_trips(spark, data_dir))


def load_weather_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel and left join all daily weather columns."""
    return load_daily_pickups(spark, data_dir).join(
        load_city_weather(spark, data_dir), "date", "left"
    )


def zone_date_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full zone-by-date panel of pickups, place counts and weather for analysis and modeling."""
    zone_defaults = {"places": 0, "attractions": 0, "attraction_zone": False}
    return (
        load_weather_panel(spark, data_dir)
        .join(load_attractions(spark, data_dir), "taxi_zone_id", "left")
        .fillna(zone_defaults)
        .select(
            *ZONE_DATE,
            "trips",
            "weekend",
            *zone_defaults,
            "temp_avg",
            "prcp",
            *FLAG_COLUMNS,
        )
    )
