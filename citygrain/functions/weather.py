"""Features derived from daily weather. Flags are 0 or 1, and default to 0 when the input is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

# Thresholds in metric units: millimetres of rain and degrees Celsius.
HEAVY_RAIN = 10.0
PLEASANT_TEMPERATURES = (15.0, 27.0)


def _flag(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def temp_avg(tmax: Column, tmin: Column) -> Column:
    return (tmax + tmin) / 2


def rainy_day(prcp: Column) -> Column:
    return _flag(prcp > 0)


def heavy_rain_day(prcp: Column, threshold: float = HEAVY_RAIN) -> Column:
    return _flag(prcp >= threshold)


def pleasant_temp_day(
    temperature: Column, bounds: tuple[float, float] = PLEASANT_TEMPERATURES
) -> Column:
    return _flag(temperature.between(*bounds))
