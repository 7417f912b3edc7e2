"""Completeness checks and gap filling for weather station data.

Window functions here run over daily rows rather than raw records, so each station's partition is bounded by the
number of days regardless of how often its records were resent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    sequence,
    stddev_pop,
    struct,
    when,
)

from citygrain.functions.arithmetic import any_of, zero_if_null, sum_where
from citygrain.functions.casts import parse_date, parse_number
from citygrain.functions.dates import days_between
from citygrain.operators.filters import none_negative
from citygrain.operators.ranking import keep_first
from citygrain.plans.weather import (
    AMOUNT_COLUMNS,
    STATION_DAY_KEYS,
    weather_all_stations,
)
from citygrain.runtime import materialize
from citygrain.sources.catalog import read_input
from citygrain.sources.weather import ELEMENTS
from citygrain.study import CITY_STATION, FIRST_DAY, LAST_DAY

# Minimum number of days on which two stations must both have a temperature to impute one from the other.
MIN_SHARED_DAYS = 30


def audit_stations(records: DataFrame) -> DataFrame:
    """Report date coverage, gaps, and superseded and invalid record counts per station from raw text ``records``."""
    parsed = records.select(
        "station",
        parse_date(col("obs_date")).alias("date"),
        struct(*ELEMENTS).alias("text"),
        *[parse_number(col(name)).alias(name) for name in ELEMENTS],
    )
    quality_checks = {
        "junk_records": any_of(
            isnotnull(f"text.{name}") & isnull(name) for name in ELEMENTS
        ),
        "negative_records": ~none_negative(AMOUNT_COLUMNS),
        "inverted_records": col("tmax") < col("tmin"),
    }
    daily_counts = parsed.groupBy(*STATION_DAY_KEYS).agg(
        count("*").alias("records"),
        *[
            count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ],
    )
    gap_days = (
        datediff(
            "date", lag("date").over(Window.partitionBy("station").orderBy("date"))
        )
        - 1
    )
    return (
        daily_counts.withColumn("gap", gap_days)
        .groupBy("station")
        .agg(
            F.sum("records").alias("records"),
            sum_where(isnull("date"), "records").alias("bad_dates"),
            count("date").alias("observed_days"),
            sum_where(isnotnull("date"), col("records") - 1).alias("superseded"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            zero_if_null(F.max("gap")).cast("long").alias("longest_gap_days"),
            *[F.sum(name).alias(name) for name in quality_checks],
        )
    )


def weather_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each station's completeness and validity to help decide which stations can be joined by date."""
    return audit_stations(read_input(spark, data_dir, "weather_observations"))


def forward_fill_gaps(daily_weather: DataFrame) -> DataFrame:
    """Forward-fill ``temp_avg`` over every date from a station's first to its last, with each value's age in days."""
    station_window = Window.partitionBy("station").orderBy("date")
    running_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans = daily_weather.select(
        *STATION_DAY_KEYS,
        last("temp_avg", ignorenulls=True).over(running_window).alias("temp_avg"),
        F.max(when(isnotnull("temp_avg"), col("date")))
        .over(running_window)
        .alias("temp_date"),
        zero_if_null(datediff(lead("date").over(station_window), "date") - 1).alias(
            "gap"
        ),
    )
    calendar_date = date_add("date", "offset")
    return spans.withColumn("offset", explode(sequence(lit(0), "gap"))).select(
        "station",
        calendar_date.alias("date"),
        (col("offset") == 0).alias("observed"),
        "temp_avg",
        "temp_date",
        datediff(calendar_date, "temp_date").alias("age_days"),
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each station's missing dates so that a join by date finds the latest known temperature."""
    return forward_fill_gaps(weather_all_stations(spark, data_dir))


def impute_temperatures(
    daily_weather: DataFrame, station: str = CITY_STATION
) -> DataFrame:
    """Return ``station``'s mean temperature for every date of the year, imputing gaps from the most similar station.

    Imputed values are bias-corrected by the mean difference between the two stations. ``typical_error`` is the
    standard deviation of that difference, and the station for which it is smallest is considered the most similar.
    """
    is_usable = col("date").between(FIRST_DAY, LAST_DAY) & isnotnull("temp_avg")
    observations = materialize(
        daily_weather.where(is_usable).select(*STATION_DAY_KEYS, "temp_avg")
    )
    is_target = col("station") == station
    # Safe to broadcast: a single station has at most 366 rows here.
    target_temps = broadcast(
        observations.where(is_target).select("date", col("temp_avg").alias("own"))
    )
    difference = col("temp_avg") - col("own")
    similarity = (
        observations.join(target_temps, "date")
        .groupBy("station")
        .agg(
            count("*").alias("shared_days"),
            avg(difference).alias("offset"),
            F.round(stddev_pop(difference), 6).alias("typical_error"),
        )
    )
    candidates = observations.join(
        similarity.where(is_target | (col("shared_days") >= MIN_SHARED_DAYS)), "station"
    ).select(
        "date",
        (col("temp_avg") - col("offset")).alias("temp_avg"),
        (~is_target).alias("borrowed"),
        "station",
        "typical_error",
    )
    calendar = daily_weather.sparkSession.range(0, 1, numPartitions=1).select(
        explode(days_between(FIRST_DAY, LAST_DAY))
    )
    best_candidates = keep_first(
        candidates, ["date"], ["borrowed", "typical_error", "station"]
    )
    return calendar.toDF("date").join(best_candidates, "date", "left")


def city_temperature_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's daily mean temperature for the year, imputing outages from the most similar station."""
    return impute_temperatures(weather_all_stations(spark, data_dir))
