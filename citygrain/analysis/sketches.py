"""Approximate trip statistics from compact sketches that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    quarter,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    try_divide,
)

from citygrain.analysis.joinability import (
    MODE_PAIRS,
    build_grain_table,
    build_grain_keys,
)
from citygrain.functions.arithmetic import zero_if_null
from citygrain.functions.dates import month_label
from citygrain.operators.columns import union_by_name
from citygrain.plans.facts import MEAN_COLUMNS, with_pickup_zone
from citygrain.plans.trips import load_clean_trips, load_routed_trips
from citygrain.runtime import scratch_path
from citygrain.sources.files import write_table
from citygrain.sources.trips import ZONE_COLUMNS
from citygrain.study import LAST_ZONE, MODES

# Sketches of 2^14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A route is a heavy hitter if it has at least 1 / HEAVY_HITTER_DENOMINATOR of its mode's trips.
HEAVY_HITTER_DENOMINATOR = 1000


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of distance and fares per mode and zone (robust to outliers)."""
    measures = [*MEAN_COLUMNS, "base_passenger_fare"]

    def summarize_measure(name: str) -> Column:
        estimates = percentile_approx(name, list(QUANTILES.values()), QUANTILE_ACCURACY)
        return struct(
            count(name).alias("value_count"), estimates.alias("estimates")
        ).alias(name)

    keys = ["trip_mode", "taxi_zone_id"]
    summaries = (
        with_pickup_zone(load_clean_trips(spark, data_dir))
        .groupBy(keys)
        .agg(*map(summarize_measure, measures))
    )
    quantile_columns = [
        col("summary.estimates")[index].alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        summaries.unpivot(keys, measures, "measure_name", "summary")
        .where(col("summary.value_count") > 0)
        .select(*keys, "measure_name", "summary.value_count", *quantile_columns)
    )


def build_route_sketches(trips: DataFrame) -> DataFrame:
    """Aggregate clean trips with both zones into a count and a HyperLogLog route sketch per mode and month."""
    route_id = col("pickup_location_id") * (LAST_ZONE + 1) + col("dropoff_location_id")
    return trips.groupBy("trip_mode", trunc("date", "month").alias("month")).agg(
        count("*").alias("trips"), hll_sketch_agg(route_id, SKETCH_BITS).alias("sketch")
    )


def merge_route_sketches(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into trip counts and distinct route estimates per mode by month, quarter and year."""
    year = F.year("month").cast("string")
    periods = array(
        month_label("month"),
        concat(year, lit("-Q"), quarter("month").cast("string")),
        year,
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("trip_mode", "period")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"),
        )
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each mode's distinct route count per month, quarter and year from stored monthly sketches."""
    sketches = build_route_sketches(load_routed_trips(spark, data_dir))
    return merge_route_sketches(
        write_table(sketches, scratch_path(spark, "route_sketches.parquet"))
    )


def build_key_sketches(trips: DataFrame) -> DataFrame:
    """Build theta sketches of clean trips' join keys per grain and mode. Unlike HyperLogLog, they can be intersected."""
    return (
        build_grain_keys(trips)
        .groupBy("grain", "trip_mode")
        .agg(theta_sketch_agg("key", SKETCH_BITS).alias("sketch"))
    )


def estimate_mode_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate distinct key counts and Jaccard similarity for each pair of modes at each grain."""

    def estimate_cardinality(sketch: Column | str) -> Column:
        return zero_if_null(theta_sketch_estimate(sketch))

    def compare_modes(mode_a: str, mode_b: str) -> Column:
        intersection_size = estimate_cardinality(theta_intersection(mode_a, mode_b))
        union_size = estimate_cardinality(
            coalesce(theta_union(mode_a, mode_b, SKETCH_BITS), mode_a, mode_b)
        )
        return struct(
            lit(mode_a).alias("mode_a"),
            lit(mode_b).alias("mode_b"),
            estimate_cardinality(mode_a).alias("keys_a"),
            estimate_cardinality(mode_b).alias("keys_b"),
            try_divide(least(intersection_size, union_size), union_size).alias(
                "jaccard"
            ),
        )

    by_grain = union_by_name(
        [sketches, build_grain_table(sketches.sparkSession)]
    ).groupBy("grain")
    pivoted = by_grain.pivot("trip_mode", list(MODES)).agg(
        first("sketch", ignorenulls=True)
    )
    return pivoted.select(
        "grain", inline(array(*[compare_modes(*pair) for pair in MODE_PAIRS]))
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate join key overlap for each pair of modes at each grain from stored fixed-size sketches."""
    sketches = build_key_sketches(load_clean_trips(spark, data_dir))
    return estimate_mode_overlap(
        write_table(sketches, scratch_path(spark, "key_sketches.parquet"))
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of their mode's trips.

    The counts are exact. There are only 263^2 possible routes, so one counter per route is already bounded in
    size, and is faster than a frequent-items sketch.
    """
    routes = (
        load_routed_trips(spark, data_dir)
        .groupBy("trip_mode", *ZONE_COLUMNS)
        .agg(count("*").alias("estimated_trips"))
    )
    with_totals = routes.withColumn(
        "mode_trips", F.sum("estimated_trips").over(Window.partitionBy("trip_mode"))
    )
    return with_totals.where(
        col("estimated_trips") * HEAVY_HITTER_DENOMINATOR >= col("mode_trips")
    )
