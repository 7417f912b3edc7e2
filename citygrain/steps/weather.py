"""Intermediate steps that build the daily weather table from raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citygrain.functions.casts import to_number
from citygrain.operators.filters import nullify_inverted_pair, nullify_negatives
from citygrain.operators.ranking import keep_last, sort_by_keys
from citygrain.plans.weather import (
    AMOUNT_COLUMNS,
    STATION_DAY_KEYS,
    filter_by_station,
    sanitize_observations,
    weather_all_stations,
)
from citygrain.runtime import scratch_path
from citygrain.sources.catalog import read_input
from citygrain.sources.files import write_table
from citygrain.sources.weather import ELEMENTS, load_observations, parse_responses


def city_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw JSON responses and filter to the city's station and the study year."""
    observations, _ = parse_responses(read_input(spark, data_dir, "weather_responses"))
    return filter_by_station(observations)


def parsed_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed values, with one row per record and weather element."""
    unpivoted = read_input(spark, data_dir, "weather_observations").unpivot(
        "row_no", list(ELEMENTS), "element", "text"
    )
    return unpivoted.withColumn(
        "number", to_number(col("text"), unpivoted.schema["text"].dataType)
    )


def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with typed date and element columns, before any cleaning rules are applied."""
    return load_observations(spark, data_dir)


def observations_without_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records, with negative rain, wind and snow values set to null."""
    return nullify_negatives(load_observations(spark, data_dir), AMOUNT_COLUMNS)


def observations_without_inverted_temperatures(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return all records, with both temperatures set to null where ``tmax`` is below ``tmin``."""
    return nullify_inverted_pair(
        load_observations(spark, data_dir), low="tmin", high="tmax"
    )


def mean_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each record's sanitized ``tmin`` and ``tmax``."""
    return sanitize_observations(load_observations(spark, data_dir)).select(
        "row_no", "tmax", "tmin", "temp_avg"
    )


def rain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each record reports any rain."""
    return sanitize_observations(load_observations(spark, data_dir)).select(
        "row_no", "prcp", "rainy_day"
    )


def heavy_rain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each record reports heavy rain."""
    return sanitize_observations(load_observations(spark, data_dir)).select(
        "row_no", "prcp", "heavy_rain_day"
    )


def pleasant_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each record reports a pleasant mean temperature."""
    return sanitize_observations(load_observations(spark, data_dir)).select(
        "row_no", "temp_avg", "pleasant_temp_day"
    )


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per station and date, treating a null date as its own group."""
    return keep_last(load_observations(spark, data_dir), STATION_DAY_KEYS, ["row_no"])


def observations_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all records by date (nulls last), then by arrival order."""
    return sort_by_keys(load_observations(spark, data_dir), ["date", "row_no"])


def station_weather_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every station's daily weather to CSV and read it back. The round trip is lossless."""
    return write_table(
        weather_all_stations(spark, data_dir), scratch_path(spark, "stations.csv")
    )
