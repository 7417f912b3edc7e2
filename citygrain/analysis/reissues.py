"""Validation reports to run on reissued trip files before they replace the originals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    json_object_keys,
    least,
    when,
)

from citygrain.functions.casts import is_fractional, parse_number, parse_timestamp
from citygrain.operators.columns import conform_to_schema, union_with_source_index
from citygrain.sources.catalog import read_input
from citygrain.sources.trip_records import (
    harmonize_records,
    parse_record_fields,
    target_column,
)
from citygrain.sources.trips import (
    FILE_KEYS,
    MEASURE_COLUMNS,
    TIME_COLUMNS,
    TRIP_TYPES,
    ZONE_COLUMNS,
    file_id,
    in_files,
    load_trips,
)

_CORRECTABLE = ("pickup_datetime", *MEASURE_COLUMNS)


def report_record_schema(records: DataFrame) -> DataFrame:
    """Report the target column and the null and invalid value counts for each file and JSON key."""
    fields = records.select(
        *FILE_KEYS,
        explode(parse_record_fields(col("record_json"))).alias("source_column", "text"),
    )
    text = col("text")
    target = col("target_column")
    number = parse_number(text)
    parse_failed = when(
        target.isin(*TIME_COLUMNS), parse_timestamp(text).isNull()
    ).when(target.isNotNull(), number.isNull())
    return (
        fields.withColumn("target_column", target_column(col("source_column")))
        .groupBy(*FILE_KEYS, "source_column", "target_column")
        .agg(
            count("*").alias("records"),
            count_if(text.isNull()).alias("null_values"),
            count_if(text.isNotNull() & parse_failed).alias("unparsed_values"),
            count_if(target.isin(*ZONE_COLUMNS) & is_fractional(number)).alias(
                "fractional_values"
            ),
        )
    )


def reissue_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reissued file's column mapping and the number of values that cannot be converted."""
    return report_record_schema(read_input(spark, data_dir, "trip_reissues"))


def _supplied_columns(records: DataFrame) -> dict[str, list[str]]:
    """Return the trip columns that each file's JSON keys map to, keyed by file ID."""
    keys = records.select(
        file_id().alias("file"), json_object_keys("record_json").alias("keys")
    ).distinct()
    keys = keys.select("file", explode_outer("keys").alias("key"))
    return dict(
        keys.groupBy("file").agg(collect_set(target_column(col("key")))).collect()
    )


def compare_files(trips: DataFrame, records: DataFrame) -> DataFrame:
    """Count each reissued file's unchanged, corrected, withdrawn and added trips relative to the original.

    Trips have no ID and some files have no pickup time, so trips are matched on dropoff time and zones. A trip counts
    as corrected if it differs in any other column that the reissued file supplies. Duplicates are reconciled by
    count rather than matched row by row.
    """
    trip_keys = [*FILE_KEYS, "dropoff_datetime", *ZONE_COLUMNS]
    version = col("version")
    columns_by_file = _supplied_columns(records)

    def null_unless_supplied(name: str) -> Column:
        return when(
            in_files(
                file for file, columns in columns_by_file.items() if name in columns
            ),
            col(name),
        )

    original_trips = conform_to_schema(
        trips.where(in_files(columns_by_file)), {**TRIP_TYPES, "file_month": "string"}
    )
    original_trips = original_trips.withColumns(
        {name: null_unless_supplied(name) for name in _CORRECTABLE}
    )
    matched_count = least("first_trips", "reissued_trips")
    totals = [F.sum(name).alias(name) for name in ("first_trips", "reissued_trips")]
    return (
        union_with_source_index([original_trips, harmonize_records(records)], "version")
        .groupBy(*trip_keys, *_CORRECTABLE)
        .agg(
            count_if(version == 1).alias("first_trips"),
            count_if(version == 2).alias("reissued_trips"),
        )
        .groupBy(*trip_keys)
        .agg(*totals, F.sum(matched_count).alias("unchanged"))
        .groupBy(*FILE_KEYS)
        .agg(
            *totals,
            F.sum("unchanged").alias("unchanged_trips"),
            F.sum(matched_count - col("unchanged")).alias("corrected_trips"),
            F.sum(col("first_trips") - matched_count).alias("withdrawn_trips"),
            F.sum(col("reissued_trips") - matched_count).alias("added_trips"),
        )
    )


def reissue_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes in each reissued file to catch truncated or mislabelled files before loading."""
    return compare_files(
        load_trips(spark, data_dir), read_input(spark, data_dir, "trip_reissues")
    )
