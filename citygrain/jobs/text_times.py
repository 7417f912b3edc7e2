"""Ingest monthly trip files with string timestamps, detect their formats and report per-file statistics."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    size,
    struct,
    when,
)

from citygrain.functions.arithmetic import sum_where
from citygrain.functions.casts import (
    TIME_FORMATS,
    parse_known_timestamp,
    time_format_of,
)
from citygrain.jobs.facts import facts_path
from citygrain.jobs.output import publish
from citygrain.operators.columns import (
    conform_to_schema,
    empty_table,
    harmonize_columns,
    union_by_name,
    with_expensive_columns,
)
from citygrain.plans.facts import FACT_KEYS, MEAN_COLUMNS, ZONE_DATE, with_pickup_zone
from citygrain.plans.trips import duration_seconds, mask_rejected_trips
from citygrain.runtime import materialize, run_concurrently
from citygrain.sources.trips import (
    COLUMN_ALIASES,
    FILE_KEYS,
    TIME_COLUMNS,
    check_months,
    harmonize_trips,
    monthly_files,
    read_by_schema,
)
from citygrain.study import YEAR, validate_modes

log = logging.getLogger(__name__)

REPORT_TYPES = {
    **dict.fromkeys((*FILE_KEYS, "time_format"), "string"),
    **dict.fromkeys(("row_count", "unreadable_times"), "bigint"),
    **dict.fromkeys(("first_pickup", "last_pickup"), "timestamp_ntz"),
    **dict.fromkeys(("clean_trips", "clean_seconds"), "bigint"),
}


def ingest_text_trips(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    year: int = YEAR,
    modes: Iterable[str] = ("yellow",),
) -> DataFrame:
    """Overwrite each mode's cleaned fact table and return a report with one row per monthly file.

    ``time_format`` is the file's most common timestamp format. If no timestamp can be parsed, it is null and a warning
    is logged. The first and last pickup times are computed before cleaning. A single scan produces both the facts
    and the report.
    """
    ingest = partial(_ingest_mode, spark, raw_dir, output_dir, year)
    reports = run_concurrently(
        spark, [partial(ingest, mode) for mode in validate_modes(modes)]
    )
    return union_by_name([empty_table(spark, REPORT_TYPES), *reports])


def _ingest_mode(
    spark: SparkSession, raw_dir: str, output_dir: str, year: int, mode: str
) -> DataFrame:
    paths = monthly_files(spark, raw_dir, mode, year)
    check_months(mode, year, paths, allow_missing=True)
    if not paths:
        return empty_table(spark, REPORT_TYPES)
    parsed_dfs = [
        _read_times(raw_df, mode)
        for raw_df in read_by_schema(spark, list(paths.values()))
    ]
    trips = union_by_name(
        [*parsed_dfs, empty_table(spark, dict.fromkeys(TIME_COLUMNS, "timestamp_ntz"))]
    )
    mean_columns = [name for name in MEAN_COLUMNS if name in trips.columns]
    summary = materialize(
        _summarize(with_pickup_zone(mask_rejected_trips(trips, year)), mean_columns)
    )

    facts = summary.where(isnotnull("date")).select(
        *FACT_KEYS, col("row_count").alias("trips_pickup"), *mean_columns
    )
    publish(facts.sortWithinPartitions(*ZONE_DATE), facts_path(output_dir, mode, year))
    report = conform_to_schema(summary.where(isnotnull("file_month")), REPORT_TYPES)
    for row in report.where(isnull("time_format")).collect():
        log.warning("No time in %s can be read", paths[row.file_month])
    return report


def _read_times(raw_df: DataFrame, mode: str) -> DataFrame:
    """Parse timestamps and harmonize trips, adding ``file_month`` and the detected ``formats`` (null if unparseable)."""
    file_month = regexp_extract(
        "_metadata.file_path", r".*_tripdata_(\d{4}-\d\d)\.parquet", 1
    )
    harmonized_df = harmonize_columns(
        raw_df.withColumn("file_month", file_month), COLUMN_ALIASES
    )
    time_strings = {
        name: col(name).cast("string")
        for name in TIME_COLUMNS
        if name in harmonized_df.columns
    }
    timestamps = {
        name: parse_known_timestamp(text) for name, text in time_strings.items()
    }
    parsed_df = with_expensive_columns(
        harmonized_df,
        **timestamps,
        formats=array(*map(time_format_of, time_strings.values())),
    )
    formats = array(
        *[
            when(isnotnull(name), col("formats")[i])
            for i, name in enumerate(time_strings)
        ]
    )
    return harmonize_trips(
        parsed_df.withColumn("formats", formats.cast("array<string>")),
        mode,
        keep=["formats"],
    )


def _summarize(masked_df: DataFrame, mean_columns: list[str]) -> DataFrame:
    """Compute the same aggregates by fact key and by file using grouping sets."""

    def count_format(name: str | None) -> Column:
        return F.sum(size(F.filter("formats", lambda fmt: fmt.eqNullSafe(name))))

    most_common = greatest(
        *[
            struct(count_format(name).alias("n"), lit(name).alias("name"))
            for name in TIME_FORMATS
        ]
    )
    return masked_df.groupingSets([FACT_KEYS, FILE_KEYS], *FACT_KEYS, "file_month").agg(
        when(most_common["n"] > 0, most_common["name"]).alias("time_format"),
        count("*").alias("row_count"),
        count_format(None).alias("unreadable_times"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        count("pickup_location_id").alias("clean_trips"),
        sum_where(
            isnotnull("pickup_location_id"), duration_seconds().cast("long")
        ).alias("clean_seconds"),
        *[avg(name).alias(name) for name in mean_columns],
    )
