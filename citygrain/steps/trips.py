"""Intermediate steps that build facts from raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from citygrain.functions.casts import to_timestamp
from citygrain.functions.dates import date_parts
from citygrain.jobs.facts import build_raw_facts
from citygrain.operators import filters
from citygrain.operators.columns import (
    empty_table,
    harmonize_columns,
    select_available,
    union_by_name,
)
from citygrain.plans.facts import FACT_KEYS, FACT_TYPES, MEAN_COLUMNS, aggregate_facts
from citygrain.plans.trips import (
    audit_cleaning,
    is_valid_zone,
    load_clean_trips,
    trips_harmonized,
)
from citygrain.runtime import scratch_path
from citygrain.sources.catalog import read_input
from citygrain.sources.trip_records import (
    parse_record_fields,
    reissues_harmonized,
    target_column,
)
from citygrain.sources.trips import (
    COLUMN_ALIASES,
    MEASURE_COLUMNS,
    TIME_COLUMNS,
    ZONE_COLUMNS,
    load_trips,
    load_trip_tables,
    tag_mode,
)
from citygrain.study import FIRST_ZONE, LAST_ZONE, MODES, YEAR


def renamed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns whose names vary by publisher under their canonical names, with values unchanged."""
    tables = load_trip_tables(spark, data_dir).values()
    return union_by_name(
        harmonize_columns(table, COLUMN_ALIASES) for table in tables
    ).select(*COLUMN_ALIASES)


def available_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the time, zone and measure columns available for each mode and union the results."""
    renamed = [
        harmonize_columns(table, COLUMN_ALIASES)
        for table in load_trip_tables(spark, data_dir).values()
    ]
    return union_by_name(
        select_available(table, [*TIME_COLUMNS, *ZONE_COLUMNS, *MEASURE_COLUMNS])
        for table in renamed
    )


def tagged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's file month and zones, tagged with the mode of its source table."""
    tagged = union_by_name(
        tag_mode(table, mode)
        for mode, table in load_trip_tables(spark, data_dir).items()
    )
    return tagged.select("file_month", "pulocationid", "dolocationid", "trip_mode")


def dated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's timestamps and the date it is aggregated under."""
    return load_trips(spark, data_dir).select("trip_mode", *TIME_COLUMNS, "date")


def pickup_dates_and_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wall-clock date and year of each pickup."""
    day, year = date_parts(col("pickup_datetime"))
    return load_trips(spark, data_dir).select(
        "pickup_datetime", day.alias("date"), year.alias("year")
    )


def parsed_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw string and parsed value of each timestamp in the republished files."""
    records = read_input(spark, data_dir, "trip_reissues")
    fields = records.select(
        "row_no",
        explode(parse_record_fields(col("record_json"))).alias("source_column", "text"),
    )
    time_fields = fields.where(target_column(col("source_column")).isin(*TIME_COLUMNS))
    return time_fields.withColumn(
        "moment", to_timestamp(col("text"), time_fields.schema["text"].dataType)
    )


def all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union original and republished trips. Zone ids widen to double, and ``row_no`` is null for the originals."""
    return union_by_name(
        [reissues_harmonized(spark, data_dir), load_trips(spark, data_dir)]
    )


def trips_with_non_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a non-null date and pickup zone."""
    return trips_harmonized(spark, data_dir).where(
        filters.all_not_null(["date", "pickup_location_id"])
    )


def trips_in_study_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips dated in the study year."""
    return trips_harmonized(spark, data_dir).where(filters.in_year("date", YEAR))


def trips_from_valid_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a valid pickup zone."""
    return trips_harmonized(spark, data_dir).where(is_valid_zone("pickup_location_id"))


def trips_with_invalid_dropoffs_nulled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips, with invalid dropoff zones set to null."""
    return filters.nullify_out_of_range(
        trips_harmonized(spark, data_dir), "dropoff_location_id", FIRST_ZONE, LAST_ZONE
    )


def trips_without_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with no negative measures."""
    return trips_harmonized(spark, data_dir).where(
        filters.none_negative(MEASURE_COLUMNS)
    )


def trips_with_valid_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out trips whose dropoff time precedes their pickup time."""
    return trips_harmonized(spark, data_dir).where(filters.in_time_order(*TIME_COLUMNS))


def cleaning_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning audit totals across all modes."""
    return audit_cleaning(load_trips(spark, data_dir))


def pickup_counts_and_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean facts as one lazy plan. Counts and means share an aggregation, so no join is needed."""
    return aggregate_facts(load_clean_trips(spark, data_dir))


def pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips per date, zone and mode."""
    return pickup_counts_and_means(spark, data_dir).select(*FACT_KEYS, "trips_pickup")


def pickup_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean distance and fares of clean trips per date, zone and mode."""
    return pickup_counts_and_means(spark, data_dir).select(*FACT_KEYS, *MEAN_COLUMNS)


def stored_fact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uncleaned facts per mode and read them back, tagged with the output file name."""
    outputs = build_raw_facts(
        spark, data_dir, scratch_path(spark, "facts"), modes=MODES, allow_missing=True
    )
    tagged = [
        output.table.withColumn("file_name", lit(output.path.rpartition("/")[2]))
        for output in outputs.values()
    ]
    return union_by_name(
        [empty_table(spark, {**FACT_TYPES, "file_name": "string"}), *tagged]
    )
