"""Build the daily weather table for a single station."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citygrain.jobs.output import Output, publish
from citygrain.operators.ranking import sort_by_keys
from citygrain.plans.weather import Thresholds, latest_per_day, filter_by_station
from citygrain.runtime import scratch_path
from citygrain.sources.catalog import input_path
from citygrain.sources.weather import read_observations
from citygrain.study import CITY_STATION, FIRST_DAY, LAST_DAY


def build_weather(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    station: str = CITY_STATION,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    thresholds: Thresholds = Thresholds(),
    output_format: str | None = None,
) -> Output:
    """Overwrite ``output_path`` with one weather row per date, sorted by date with nulls last.

    ``source_path`` points to a table of observations or to raw JSON responses from the weather service.
    The output is Parquet for a ``.parquet`` extension and CSV otherwise, unless ``output_format`` is set.
    """
    daily_df = latest_per_day(
        filter_by_station(
            read_observations(spark, source_path), station, start_date, end_date
        ),
        thresholds,
    )
    return publish(sort_by_keys(daily_df, ["date"]), output_path, "csv", output_format)


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's cleaned daily weather and flags for the year, plus one row for records with a null date."""
    source_path = input_path(data_dir, "weather_observations")
    output_path = scratch_path(spark, "weather.csv")
    return build_weather(spark, source_path, output_path).table
