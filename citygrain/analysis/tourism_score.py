"""A daily index of tourism-related demand per zone.

No source identifies visitors, so the index weights four proxy signals, each a share of the day's trips in [0, 1]:

* ``sights``: trips to or from zones with a high share of attractions among their places;
* ``airport``: trips between an airport and such zones;
* ``leisure``: trips that start outside commuting hours;
* ``fair_weather``: on dry, pleasant days, the share of the zone's demand in excess of its demand on other days.

The index is intended for ranking zones and days, and is not a count of tourists.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnull,
    lit,
    rank,
    try_divide,
    when,
    year,
)

from citygrain.analysis.specialization import unpivot_category_counts
from citygrain.functions.arithmetic import zero_if_null
from citygrain.functions.dates import is_weekend
from citygrain.operators.columns import union_by_name
from citygrain.plans.facts import ZONE_DATE, with_pickup_zone
from citygrain.plans.features import load_zone_counts
from citygrain.plans.places import ATTRACTION_CATEGORY
from citygrain.plans.trips import is_valid_zone, load_clean_trips
from citygrain.plans.weather import load_city_weather
from citygrain.runtime import materialize, run_concurrently
from citygrain.sources.zones import load_airports

WEIGHTS = {"sights": 0.5, "airport": 0.2, "leisure": 0.2, "fair_weather": 0.1}

# Pseudocounts that shrink small samples toward a prior mean, as if adding this many typical places or trips.
PRIOR_PLACES = 20
PRIOR_TRIPS = 10


def compute_zone_appeal(zone_counts: DataFrame, airports: DataFrame) -> DataFrame:
    """Return at most one row per valid zone with ``is_airport`` and ``appeal`` in [0, 1] (0.5 is the city average)."""
    category_window = Window.partitionBy("poi_category")
    city_share = F.sum("places").over(category_window) / F.sum("poi_count_total").over(
        category_window
    )
    smoothed_share = (col("places") + PRIOR_PLACES * city_share) / (
        col("poi_count_total") + PRIOR_PLACES
    )
    attractions = unpivot_category_counts(zone_counts).where(
        col("poi_category") == ATTRACTION_CATEGORY
    )
    appeal = attractions.select(
        "taxi_zone_id",
        try_divide(smoothed_share, smoothed_share + city_share).alias("appeal"),
    )
    return (
        union_by_name([appeal, airports.withColumn("is_airport", lit(True))])
        .where(is_valid_zone("taxi_zone_id"))
        .groupBy("taxi_zone_id")
        .agg(F.max("appeal").alias("appeal"), F.max("is_airport").alias("is_airport"))
    )


def _aggregate_trip_signals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    for endpoint in ("pickup", "dropoff"):
        zone_lookup = zones.toDF(
            f"{endpoint}_location_id", f"{endpoint}_appeal", f"{endpoint}_airport"
        )
        trips = trips.join(broadcast(zone_lookup), f"{endpoint}_location_id", "left")
    # Zones without place data default to average appeal rather than being treated as having no attractions.
    pickup_appeal, dropoff_appeal = (
        coalesce(name, lit(0.5)) for name in ("pickup_appeal", "dropoff_appeal")
    )
    hour = F.hour("pickup_datetime")
    signals = {
        "sights": when(isnull("dropoff_location_id"), pickup_appeal).otherwise(
            (pickup_appeal + dropoff_appeal) / 2
        ),
        "airport": when(col("pickup_airport"), dropoff_appeal)
        .when(col("dropoff_airport"), pickup_appeal)
        .otherwise(0),
        "leisure": (
            (is_weekend("date") == 1) | hour.between(10, 15) | (hour >= 20)
        ).cast("int"),
    }
    by_zone_date = with_pickup_zone(trips).groupBy(*ZONE_DATE)
    return by_zone_date.agg(
        count("*").alias("trips"),
        *[avg(signal).alias(name) for name, signal in signals.items()],
    )


def _with_fair_weather_signal(zone_days: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``fair_weather``, comparing the odds that a zone's trip falls on a fair day with the odds of a fair day."""
    is_fair = col("fair")
    weather_flags = weather.select(
        "date", ((col("prcp") == 0) & (col("pleasant_temp_day") == 1)).alias("fair")
    )
    fair_day_share = weather_flags.agg(avg(is_fair.cast("int"))).first()[0] or 0.0

    def smoothed_trip_rate(condition: Column, day_share: float) -> Column:
        trip_count = F.sum(when(condition, col("trips"))).over(
            Window.partitionBy("taxi_zone_id")
        )
        return try_divide(
            zero_if_null(trip_count) + PRIOR_TRIPS * day_share, lit(day_share)
        )

    excess_share = 1 - try_divide(
        smoothed_trip_rate(~is_fair, 1 - fair_day_share),
        smoothed_trip_rate(is_fair, fair_day_share),
    )
    joined = zone_days.join(weather_flags, "date", "left")
    return joined.withColumn(
        "fair_weather", greatest(when(is_fair, excess_share), lit(0.0))
    ).drop("fair")


def compute_tourism_scores(
    trips: DataFrame, zone_counts: DataFrame, airports: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute the four signals, the daily and zone scores, and their ranks for each date and zone with clean trips."""
    dimension_tasks = [
        partial(materialize, table)
        for table in (compute_zone_appeal(zone_counts, airports), weather)
    ]
    zones, weather = run_concurrently(trips.sparkSession, dimension_tasks)
    zone_days = materialize(
        _with_fair_weather_signal(_aggregate_trip_signals(trips, zones), weather)
    )
    weighted_trips = col("trips") * sum(
        weight * col(name) for name, weight in WEIGHTS.items()
    )
    yearly_scores = zone_days.groupBy("taxi_zone_id", year("date").alias("year")).agg(
        F.round(F.sum(weighted_trips) / F.sum("trips"), 9).alias("zone_score")
    )
    ranked = yearly_scores.withColumn(
        "zone_rank", rank().over(Window.partitionBy("year").orderBy(desc("zone_score")))
    )

    score = F.round(
        (weighted_trips + PRIOR_TRIPS * col("zone_score"))
        / (col("trips") + PRIOR_TRIPS),
        9,
    )
    return (
        zone_days.withColumn("year", year("date"))
        .join(ranked, ["taxi_zone_id", "year"])
        .select(
            *ZONE_DATE,
            "trips",
            *[col(name).alias(f"{name}_share") for name in WEIGHTS],
            score.alias("tourism_score"),
            rank()
            .over(Window.partitionBy("date").orderBy(score.desc()))
            .alias("rank_on_date"),
            rank()
            .over(Window.partitionBy("taxi_zone_id").orderBy(score.desc()))
            .alias("rank_in_zone"),
            "zone_score",
            "zone_rank",
        )
    )


def zone_tourism_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank zones and days by how much of their demand appears to be tourism-related."""
    return compute_tourism_scores(
        load_clean_trips(spark, data_dir),
        load_zone_counts(spark, data_dir),
        load_airports(spark, data_dir),
        load_city_weather(spark, data_dir),
    )
