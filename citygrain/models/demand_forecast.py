"""Predict each zone's daily pickups from its baseline demand and calendar and weather features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, isnotnull, lit, log, when

from citygrain.analysis.panel import load_weather_panel
from citygrain.analysis.specialization import load_attractions
from citygrain.functions.arithmetic import zero_if_null
from citygrain.plans.facts import ZONE_DATE
from citygrain.runtime import materialize
from citygrain.study import LAST_TRAINING_DAY

# Pseudo-count of trips that shrinks each zone's weekend pattern toward the global pattern.
PRIOR_TRIPS = 100.0


def _day_features() -> Column:
    """Build calendar and weather features with attraction-zone interactions. Missing weather is treated as mild."""
    indicators = [
        col("weekend"),
        col("rainy_day"),
        col("heavy_rain_day"),
        col("snow") > 0,
        col("pleasant_temp_day"),
    ]
    attraction = zero_if_null(col("attraction_zone").cast("double"))
    main_effects = [zero_if_null(value.cast("double")) for value in indicators]
    return array(
        attraction, *main_effects, *[attraction * value for value in main_effects]
    )


def forecast_demand(
    panel: DataFrame, last_training_day: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Return the panel rows after ``last_training_day`` with ``predicted_trips``.

    A Poisson regression pooled across zones estimates a demand multiplier for each feature combination. Each zone's
    weekday and weekend baselines are then calibrated to its trip counts in the training period.
    """
    is_training = col("date") <= last_training_day
    train_trips = when(is_training, col("trips"))
    baseline = zero_if_null(avg(train_trips).over(Window.partitionBy("taxi_zone_id")))
    zone_days = materialize(
        panel.select(
            *ZONE_DATE,
            "trips",
            "weekend",
            baseline.alias("level"),
            _day_features().alias("kind"),
        )
    )
    expected_df = _with_day_factor(zone_days, zone_days.where(is_training)).withColumn(
        "expected", col("level") * col("factor")
    )

    def sum_with_prior(trips: Column) -> Column:
        return (
            zero_if_null(
                F.sum(trips).over(Window.partitionBy("taxi_zone_id", "weekend"))
            )
            + PRIOR_TRIPS
        )

    predicted = (
        col("expected")
        * sum_with_prior(train_trips)
        / sum_with_prior(when(is_training, col("expected")))
    )
    # Round off floating-point noise that depends on task completion order.
    return expected_df.select(
        *ZONE_DATE, "trips", F.round(predicted, 5).alias("predicted_trips")
    ).where(~is_training)


def _with_day_factor(zone_days: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the demand multiplier ``factor``. Poisson counts are additive, so totals per feature vector suffice."""
    totals = train_df.groupBy("kind").agg(
        F.sum("trips").alias("label"), log(F.sum("level")).alias("offset")
    )
    totals = materialize(totals.where(isnotnull("offset")))
    if totals.isEmpty():
        return zone_days.withColumn("factor", lit(1.0))
    features = array_to_vector(col("kind"))
    regression = GeneralizedLinearRegression(
        family="poisson",
        offsetCol="offset",
        predictionCol="factor",
        regParam=1e-3,
        tol=1e-3,
    )
    model = regression.fit(totals.withColumn("features", features))
    return model.transform(
        zone_days.withColumns({"features": features, "offset": lit(0.0)})
    )


def load_forecast_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_weather_panel(spark, data_dir).join(
        load_attractions(spark, data_dir), "taxi_zone_id", "left"
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted pickups per zone for November and December, training on the preceding months."""
    return forecast_demand(load_forecast_panel(spark, data_dir))
