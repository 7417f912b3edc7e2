"""Trip validation and cleaning rules."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from citygrain.functions.arithmetic import all_of
from citygrain.functions.dates import seconds_between
from citygrain.operators.columns import conform_to_schema, union_by_name
from citygrain.operators.filters import (
    in_time_order,
    in_year,
    none_negative,
    nullify_out_of_range,
)
from citygrain.sources.trips import (
    MEASURE_COLUMNS,
    TIME_COLUMNS,
    TRIP_TYPES,
    harmonize_trips,
    load_trips,
    load_trip_tables,
)
from citygrain.study import FIRST_ZONE, LAST_ZONE, MODES, YEAR


def is_valid_zone(column_name: str) -> Column:
    return col(column_name).between(FIRST_ZONE, LAST_ZONE)


def duration_seconds() -> Column:
    return seconds_between(col("pickup_datetime"), col("dropoff_datetime"))


def trip_rules(
    columns: Collection[str], year: int, last_year: int | None = None
) -> dict[str, Column]:
    """Return the validation predicates, keyed by rejection reason. Rules on missing columns are skipped."""
    rules = {
        "no_date": isnotnull("date"),
        "wrong_year": in_year("date", year, last_year),
    }
    if "pickup_location_id" in columns:
        rules["bad_pickup_zone"] = is_valid_zone("pickup_location_id")
    rules["negative_measure"] = none_negative(
        name for name in MEASURE_COLUMNS if name in columns
    )
    if set(TIME_COLUMNS) <= set(columns):
        rules["ends_before_start"] = in_time_order(*TIME_COLUMNS)
    return rules


def is_clean(
    columns: Collection[str], year: int = YEAR, last_year: int | None = None
) -> Column:
    """Return a predicate that is true for trips passing every rule, and false or null otherwise."""
    return all_of(trip_rules(columns, year, last_year).values())


def clean_trips(
    trips: DataFrame, year: int = YEAR, last_year: int | None = None
) -> DataFrame:
    """Filter harmonized trips to the valid ones in ``year``, or from ``year`` through ``last_year``.

    An invalid dropoff zone is set to null and the trip is kept.
    """
    valid_trips = trips.where(is_clean(trips.columns, year, last_year))
    return nullify_out_of_range(
        valid_trips, "dropoff_location_id", FIRST_ZONE, LAST_ZONE
    )


def mask_unless(trips: DataFrame, condition: Column) -> DataFrame:
    """Keep all trips, but set the date and pickup zone to null unless ``condition`` is true.

    An aggregation then groups the masked trips under a null key, so they are counted without a second pass.
    """
    return trips.withColumns(
        {key: when(condition, col(key)) for key in ("date", "pickup_location_id")}
    )


def mask_rejected_trips(trips: DataFrame, year: int = YEAR) -> DataFrame:
    return mask_unless(trips, is_clean(trips.columns, year))


def rejected_trips(trips: DataFrame, year: int = YEAR) -> DataFrame:
    """Return the trips that ``clean_trips`` drops, unchanged, with the first failed rule as ``reason``."""
    violations = [
        when(~rule.eqNullSafe(True), reason)
        for reason, rule in trip_rules(trips.columns, year).items()
    ]
    return trips.withColumn("reason", coalesce(*violations)).where(isnotnull("reason"))


def audit_cleaning(trips: DataFrame, year: int = YEAR) -> DataFrame:
    """Summarize cleaning in one row: counts before and after, remaining date range and nullified dropoff zones."""
    is_valid = is_clean(trips.columns, year)
    invalid_dropoff = (
        ~is_valid_zone("dropoff_location_id")
        if "dropoff_location_id" in trips.columns
        else lit(False)
    )
    return trips.agg(
        count("*").alias("rows_before"),
        count_if(is_valid).alias("rows_after"),
        F.min(when(is_valid, col("date"))).alias("first_date"),
        F.max(when(is_valid, col("date"))).alias("last_date"),
        count_if(is_valid & invalid_dropoff).alias("dropoff_zones_nulled"),
    )


def load_clean_trips(
    spark: SparkSession, data_dir: str, modes: Iterable[str] = MODES
) -> DataFrame:
    return clean_trips(load_trips(spark, data_dir, modes))


def load_routed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean trips with a non-null dropoff zone."""
    return load_clean_trips(spark, data_dir).where(isnotnull("dropoff_location_id"))


def load_trips_between_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean trips whose dropoff zone is non-null and differs from the pickup zone."""
    return load_clean_trips(spark, data_dir).where(
        col("pickup_location_id") != col("dropoff_location_id")
    )


def trips_harmonized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips of all four modes in a common schema, with their mode and pickup date."""
    return conform_to_schema(load_trips(spark, data_dir), TRIP_TYPES)


def trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that pass the cleaning rules. All downstream analysis is based on these."""
    return conform_to_schema(load_clean_trips(spark, data_dir), TRIP_TYPES)


def trip_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaning metrics for each mode, including modes with no trips."""
    return union_by_name(
        audit_cleaning(harmonize_trips(table, mode)).select(
            lit(mode).alias("trip_mode"), "*"
        )
        for mode, table in load_trip_tables(spark, data_dir).items()
    )
