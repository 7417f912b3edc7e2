"""Predict trip duration from distance, pickup zone, start time and weather."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    when,
)

from citygrain.functions.dates import is_weekend
from citygrain.operators.filters import in_year
from citygrain.plans.trips import duration_seconds, load_clean_trips
from citygrain.plans.weather import load_city_weather
from citygrain.runtime import materialize
from citygrain.sources.trips import ZONE_COLUMNS
from citygrain.study import LAST_TRAINING_DAY, YEAR

# Trips outside these limits are treated as recording errors.
MAX_MILES = 100
MIN_SECONDS, MAX_SECONDS = 60, 10_800

# Regularization strength as a pseudo-count of average trips; shrinks the effects of rare zones and hours toward zero.
PRIOR_TRIPS = 5.0
DEFAULT_SECONDS_PER_MILE = 300.0

_CATEGORICAL_FEATURES = ["pickup_location_id", "hour_of_week", "sky"]
_DISTANCE_FEATURES = ["log_miles", "log_miles_squared"]


def _with_features(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Add model features. Broadcasts ``weather`` (one row per date, at most 366) to avoid shuffling the trips."""
    weather_code = when(col("snow") > 0, 3).otherwise(
        col("rainy_day") + col("heavy_rain_day")
    )
    daily_weather = weather.where(in_year("date", YEAR)).select(
        "date", weather_code.alias("sky")
    )
    log_miles = log1p("trip_distance")
    return trips.join(broadcast(daily_weather), "date", "left").withColumns(
        {
            "sky": coalesce("sky", lit(0)),
            "hour_of_week": is_weekend("date") * 24 + hour("pickup_datetime"),
            "log_miles": log_miles,
            "log_miles_squared": log_miles * log_miles,
        }
    )


def predict_durations(
    trips: DataFrame, weather: DataFrame, last_training_day: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Return actual and predicted seconds for the clean trips after ``last_training_day``, excluding outliers.

    The model is a ridge regression on log duration. It is fitted to group means of similar trips, weighted by trip
    count, so training scans the trips once and the cost of the fit does not grow with their number.
    """
    valid_trips = trips.withColumn("duration_seconds", duration_seconds()).where(
        (col("trip_distance") > 0)
        & (col("trip_distance") <= MAX_MILES)
        & col("duration_seconds").between(MIN_SECONDS, MAX_SECONDS)
    )
    features_df = _with_features(valid_trips, weather)
    is_training = col("date") <= last_training_day
    grouped_trips = features_df.where(is_training).groupBy(
        *_CATEGORICAL_FEATURES, floor(col("log_miles") * 4).alias("band")
    )
    group_means = materialize(
        grouped_trips.agg(
            count("*").alias("trips"),
            avg(log("duration_seconds")).alias("label"),
            *[avg(name).alias(name) for name in _DISTANCE_FEATURES],
        )
    )
    train_count = group_means.agg(F.sum("trips")).first()[0]
    test_df = features_df.where(~is_training)
    if train_count:
        predictions = (
            _build_regression_pipeline(PRIOR_TRIPS / train_count)
            .fit(group_means)
            .transform(test_df)
        )
    else:
        predictions = test_df.withColumn(
            "prediction", log("trip_distance") + math.log(DEFAULT_SECONDS_PER_MILE)
        )

    seconds = greatest(
        lit(MIN_SECONDS), least(lit(MAX_SECONDS), F.round(exp("prediction"), 2))
    )
    return predictions.select(
        "trip_mode",
        "pickup_datetime",
        *ZONE_COLUMNS,
        "trip_distance",
        "duration_seconds",
        seconds.alias("predicted_seconds"),
    )


def _build_regression_pipeline(reg_param: float) -> Pipeline:
    one_hot_cols = [f"{name}_indicators" for name in _CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            OneHotEncoder(
                inputCols=_CATEGORICAL_FEATURES,
                outputCols=one_hot_cols,
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=[*_DISTANCE_FEATURES, *one_hot_cols], outputCol="features"
            ),
            LinearRegression(
                weightCol="trips",
                solver="normal",
                regParam=reg_param,
                standardization=False,
            ),
        ]
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted trip durations for November and December, training on the preceding months."""
    return predict_durations(
        load_clean_trips(spark, data_dir), load_city_weather(spark, data_dir)
    )
