"""Trip data quality reports: invalid values, late-arriving records, duplicates and the impact of cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    trunc,
    try_divide,
    when,
)

from citygrain.functions.arithmetic import sum_where
from citygrain.functions.dates import month_label, month_start, months_apart
from citygrain.operators.columns import (
    conform_to_schema,
    harmonize_columns,
    union_by_name,
)
from citygrain.operators.filters import all_not_null
from citygrain.plans.facts import FACT_KEYS, with_pickup_zone
from citygrain.plans.trips import is_clean
from citygrain.sources.trips import (
    COLUMN_ALIASES,
    FILE_KEYS,
    MEASURE_COLUMNS,
    TIME_COLUMNS,
    TRIP_TYPES,
    ZONE_COLUMNS,
    load_trips,
    load_trip_tables,
    tag_mode,
)


def profile_columns(trips: DataFrame) -> DataFrame:
    """Profile each zone and measure column per file: null, negative, zero and exact distinct counts, range and mean.

    All statistics are derived from value counts, so only those counts are shuffled.
    """
    conformed = conform_to_schema(trips, {**TRIP_TYPES, "file_month": "string"})
    unpivoted = conformed.unpivot(
        list(FILE_KEYS), [*ZONE_COLUMNS, *MEASURE_COLUMNS], "column_name", "value"
    )
    value = col("value")
    return (
        unpivoted.groupBy(*FILE_KEYS, "column_name", "value")
        .count()
        .groupBy(*FILE_KEYS, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(value.isNull(), "count").alias("null_values"),
            sum_where(value < 0, "count").alias("negative_values"),
            sum_where(value == 0, "count").alias("zero_values"),
            count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            try_divide(
                F.sum(value * col("count")), sum_where(value.isNotNull(), "count")
            ).alias("mean_value"),
        )
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the zone and measure columns of each monthly file to help detect drift and choose cleaning rules."""
    return profile_columns(load_trips(spark, data_dir))


def trip_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's trips by how many months late they arrived, to help decide when a month is complete."""
    monthly_counts = (
        load_trips(spark, data_dir)
        .groupBy(*FILE_KEYS, trunc("date", "month").alias("month"))
        .count()
    )
    return monthly_counts.select(
        *FILE_KEYS,
        months_apart("month", month_start("file_month")).alias("months_late"),
        col("count").alias("trips"),
        (col("count") / F.sum("count").over(Window.partitionBy(*FILE_KEYS))).alias(
            "file_share"
        ),
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts and means before and after cleaning for fact rows that lose trips, in a single aggregation."""
    trips = load_trips(spark, data_dir).where(
        all_not_null(["date", "pickup_location_id"])
    )
    is_valid = col("kept")
    means = [
        avg(value).alias(f"{prefix}_{name}")
        for name in ("fare_amount", "trip_distance")
        for prefix, value in (("raw", col(name)), ("clean", when(is_valid, col(name))))
    ]
    return (
        with_pickup_zone(trips)
        .withColumn("kept", is_clean(trips.columns))
        .groupBy(*FACT_KEYS)
        .agg(
            count("*").alias("raw_trips"),
            count_if(is_valid).alias("clean_trips"),
            count_if(~is_valid).alias("dropped_trips"),
            *means,
        )
        .where(col("dropped_trips") > 0)
    )


def find_duplicates(source: DataFrame, mode: str) -> DataFrame:
    """Return one row per group of duplicate source rows, comparing all columns except ``file_month``."""
    # Aggregate months as dates: strings would make Spark use a sort aggregate instead of a hash aggregate.
    month = month_start("file_month")
    groups = source.groupBy(
        [name for name in source.columns if name != "file_month"]
    ).agg(
        count("*").alias("copies"),
        month_label(F.min(month)).alias("first_file_month"),
        month_label(F.max(month)).alias("last_file_month"),
    )
    duplicates = tag_mode(
        harmonize_columns(groups.where(col("copies") > 1), COLUMN_ALIASES), mode
    )
    return duplicates.select(
        "trip_mode",
        *TIME_COLUMNS,
        *ZONE_COLUMNS,
        "copies",
        "first_file_month",
        "last_file_month",
    )


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that were reported more than once. The fact tables do not deduplicate them."""
    return union_by_name(
        find_duplicates(table, mode)
        for mode, table in load_trip_tables(spark, data_dir).items()
    )


def apply_reversals(trips: DataFrame) -> DataFrame:
    """Aggregate trips into facts, with each negative-fare reversal cancelling one matching clean trip.

    Charges and reversals are counted per trip and amount rather than matched row by row.
    """
    fare = col("fare_amount")
    flagged = trips.withColumns(
        {"charge": is_clean(trips.columns), "reversal": fare < 0}
    )
    transaction_counts = (
        with_pickup_zone(flagged.where(col("charge") | col("reversal")))
        .groupBy(*FACT_KEYS, *TIME_COLUMNS, F.abs(fare).alias("fare_amount"))
        .agg(
            count_if("charge").alias("charges"), count_if("reversal").alias("reversals")
        )
        .where(col("charges") > 0)
    )
    reversed_trips = least("charges", "reversals")
    net_trips = col("charges") - reversed_trips
    has_net_fare = fare.isNotNull() & (net_trips > 0)
    return transaction_counts.groupBy(*FACT_KEYS).agg(
        F.sum("charges").alias("trips_pickup"),
        F.sum(reversed_trips).alias("reversed_trips"),
        F.sum(net_trips).alias("net_trips"),
        try_divide(
            sum_where(has_net_fare, fare * net_trips),
            sum_where(has_net_fare, net_trips),
        ).alias("net_fare_amount"),
    )


def facts_net_of_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build taxi facts net of reversed charges. Cleaning alone drops the reversal but keeps the original charge."""
    return apply_reversals(load_trips(spark, data_dir, ["yellow", "green"]))
