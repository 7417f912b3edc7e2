"""Sanitized weather observations with condition flags, one row per day."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from citygrain.functions import weather
from citygrain.operators.filters import nullify_inverted_pair, nullify_negatives
from citygrain.operators.ranking import keep_last
from citygrain.sources.weather import ELEMENTS, load_observations
from citygrain.study import CITY_STATION, FIRST_DAY, LAST_DAY

STATION_DAY_KEYS = ("station", "date")
AMOUNT_COLUMNS = ("prcp", "awnd", "snow")
FLAG_COLUMNS = ("rainy_day", "heavy_rain_day", "pleasant_temp_day")
WEATHER_TYPES = {
    **dict.fromkeys(ELEMENTS, "double"),
    "temp_avg": "double",
    **dict.fromkeys(FLAG_COLUMNS, "int"),
}


class Thresholds(NamedTuple):
    """Thresholds for the weather flags, in the same units as the observations. The defaults are metric."""

    heavy_rain: float = weather.HEAVY_RAIN
    pleasant: tuple[float, float] = weather.PLEASANT_TEMPERATURES


def sanitize_observations(
    observations: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Set invalid values to null, and add the mean temperature and flags where their input columns exist."""
    cleaned = nullify_inverted_pair(
        nullify_negatives(observations, AMOUNT_COLUMNS), low="tmin", high="tmax"
    )
    temperature = weather.temp_avg(col("tmax"), col("tmin"))
    precipitation = col("prcp")
    derived = [
        ("temp_avg", {"tmax", "tmin"}, temperature),
        ("rainy_day", {"prcp"}, weather.rainy_day(precipitation)),
        (
            "heavy_rain_day",
            {"prcp"},
            weather.heavy_rain_day(precipitation, thresholds.heavy_rain),
        ),
        (
            "pleasant_temp_day",
            {"tmax", "tmin"},
            weather.pleasant_temp_day(temperature, thresholds.pleasant),
        ),
    ]
    return cleaned.withColumns(
        {
            name: expr
            for name, required, expr in derived
            if required <= set(cleaned.columns)
        }
    )


def filter_by_station(
    observations: DataFrame,
    station: str = CITY_STATION,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
) -> DataFrame:
    """Filter to one station from ``start`` to ``end``. Null dates are kept so they remain visible in the output."""
    condition = (col("station") == station) & (
        col("date").between(start, end) | isnull("date")
    )
    return observations.where(condition).drop("station")


def latest_per_day(
    observations: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Keep and sanitize the latest record by ``row_no`` per date (and station, if present), even if it has nulls."""
    keys = [key for key in STATION_DAY_KEYS if key in observations.columns]
    return sanitize_observations(
        keep_last(observations, keys, ["row_no"]).drop("row_no"), thresholds
    )


def load_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city's daily weather for the study year (at most 366 rows)."""
    return latest_per_day(
        filter_by_station(load_observations(spark, data_dir)).where(isnotnull("date"))
    )


def weather_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sanitized daily weather with flags for all stations and years."""
    return latest_per_day(load_observations(spark, data_dir).where(isnotnull("date")))
