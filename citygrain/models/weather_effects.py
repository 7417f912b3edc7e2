"""A linear model per zone that separates the effects of weekends, rain and temperature on daily pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citygrain.analysis.panel import load_weather_panel
from citygrain.operators.filters import all_not_null
from citygrain.operators.regression import least_squares

EFFECT_COLUMNS = {
    "weekend": "weekend_effect",
    "rainy_day": "rain_effect",
    "temp_avg": "temp_effect",
}


def zone_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekend, rain and per-degree effects on pickups, plus fit statistics, for each zone with trips."""
    zone_days = load_weather_panel(spark, data_dir).where(
        all_not_null(["temp_avg", "prcp"])
    )
    fits = least_squares(
        zone_days, ["taxi_zone_id"], list(EFFECT_COLUMNS), "trips"
    ).where(col("target_mean") > 0)
    return fits.drop("target_mean").withColumnsRenamed(
        {"rows": "days", **EFFECT_COLUMNS}
    )
