"""Read trips of any mode from tables, monthly files or streams into a common schema."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import IntegralType, StringType, StructField

from citygrain.functions.arithmetic import any_of
from citygrain.functions.casts import parse_known_timestamp, to_number, to_timestamp
from citygrain.operators.columns import (
    derive_date,
    harmonize_columns,
    select_available,
    union_by_name,
)
from citygrain.runtime import run_concurrently
from citygrain.sources import filesystem
from citygrain.sources.catalog import input_path, stream_input
from citygrain.study import MODES, validate_modes, get_year_months

log = logging.getLogger(__name__)

FILE_KEYS = ("trip_mode", "file_month")
TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
ZONE_COLUMNS = ("pickup_location_id", "dropoff_location_id")

# Numeric columns to retain. Source columns must match by exact name or through an alias below.
MEASURE_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "total_amount",
    "passenger_count",
    "trip_time",
    "base_passenger_fare",
    "tolls",
    "tips",
    "driver_pay",
    "congestion_surcharge",
    "cbd_congestion_fee",
)

# Source column names for each canonical column, matched case-insensitively.
COLUMN_ALIASES = {
    "pickup_datetime": (
        "tpep_pickup_datetime",
        "lpep_pickup_datetime",
        "pickup_datetime",
    ),
    "dropoff_datetime": (
        "tpep_dropoff_datetime",
        "lpep_dropoff_datetime",
        "dropoff_datetime",
    ),
    "pickup_location_id": ("pulocationid", "pickup_location_id"),
    "dropoff_location_id": ("dolocationid", "dropoff_location_id"),
    "trip_distance": ("trip_miles",),
}

TRIP_TYPES = {
    **dict.fromkeys(TIME_COLUMNS, "timestamp_ntz"),
    **dict.fromkeys(ZONE_COLUMNS, "bigint"),
    **dict.fromkeys(MEASURE_COLUMNS, "double"),
    "trip_mode": "string",
    "date": "date",
}


def tag_mode(trips_df: DataFrame, mode: str) -> DataFrame:
    return trips_df.withColumn("trip_mode", lit(mode))


def harmonize_trips(
    source_df: DataFrame,
    mode: str,
    time_format: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalize column names and types, add ``trip_mode`` and ``date``, and pass through the ``keep`` columns.

    Columns missing from the source are not added. ``date`` is derived from the pickup time, or from the dropoff
    time if the source has no pickup time column. Timestamp strings may be in ISO or US format; any other format
    requires a Spark datetime pattern in ``time_format``.
    """
    selected_df = select_available(
        harmonize_columns(source_df, COLUMN_ALIASES),
        [*TIME_COLUMNS, *ZONE_COLUMNS, *MEASURE_COLUMNS, "file_month", *keep],
    )
    return derive_date(
        tag_mode(
            selected_df.select(
                [_cast_field(field, time_format) for field in selected_df.schema]
            ),
            mode,
        ),
        TIME_COLUMNS,
    )


@cache
def _cast_field(field: StructField, time_format: str | None) -> Column:
    column = col(field.name)
    if (
        field.name in TIME_COLUMNS
        and isinstance(field.dataType, StringType)
        and not time_format
    ):
        column = parse_known_timestamp(column)
    elif field.name in TIME_COLUMNS:
        column = to_timestamp(column, field.dataType, time_format)
    elif field.name in ZONE_COLUMNS and isinstance(field.dataType, IntegralType):
        column = column.cast("long")
    elif field.name in ZONE_COLUMNS + MEASURE_COLUMNS:
        column = to_number(column, field.dataType)
    return column.alias(field.name)


def load_trip_tables(
    spark: SparkSession, data_dir: str, modes: Iterable[str] = MODES
) -> dict[str, DataFrame]:
    """Load each mode's ``<mode>_trips`` table with its source schema."""
    paths = {
        mode: input_path(data_dir, f"{mode}_trips") for mode in validate_modes(modes)
    }
    return dict(
        zip(
            paths,
            run_concurrently(
                spark, [partial(spark.read.parquet, path) for path in paths.values()]
            ),
        )
    )


def load_trips(
    spark: SparkSession, data_dir: str, modes: Iterable[str] = MODES
) -> DataFrame:
    """Harmonize and union the trip tables for ``modes``, retaining ``file_month``. No cleaning is applied."""
    return union_by_name(
        harmonize_trips(df, mode)
        for mode, df in load_trip_tables(spark, data_dir, modes).items()
    )


def arriving_trips(
    spark: SparkSession,
    data_dir: str,
    modes: Iterable[str] = MODES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read trip files as they arrive. This is the streaming equivalent of ``load_trips``."""
    return union_by_name(
        harmonize_trips(
            stream_input(spark, data_dir, f"{mode}_trips", files_per_batch), mode
        )
        for mode in validate_modes(modes)
    )


def file_id() -> Column:
    """Return the ID of a row's monthly source file, formatted as ``<mode>/<month>``."""
    return concat_ws("/", *FILE_KEYS)


def collect_file_ids(df: DataFrame) -> list[str]:
    """Collect the distinct source file IDs in ``df`` (at most 48 per year). Triggers a Spark job."""
    return [row[0] for row in df.select(file_id()).distinct().collect()]


def in_files(file_ids: Iterable[str]) -> Column:
    """Build a predicate that matches rows from the given source files.

    Unlike a filter on ``file_id``, this predicate is pushed down to each mode's Parquet scan.
    """
    months = defaultdict(list)
    for mode, month in (file.split("/") for file in file_ids):
        months[mode].append(month)
    return any_of(
        (col("trip_mode") == mode) & col("file_month").isin(months[mode])
        for mode in months
    )


def monthly_file_name(mode: str, month: str) -> str:
    return f"{mode}_tripdata_{month}.parquet"


def year_pattern(raw_dir: str, mode: str, year: int) -> str:
    """Return a glob pattern matching every path that ``read_year`` may read."""
    return f"{raw_dir}/{{{monthly_file_name(mode, f'{year}-??')},{mode}_trips.parquet}}"


def monthly_files(
    spark: SparkSession, raw_dir: str, mode: str, year: int
) -> dict[str, str]:
    """Return a mode's file paths for one year, keyed by month.

    A partially written file raises an error instead of being treated as a missing month.
    """
    existing_names = filesystem.list_names(spark, raw_dir)
    expected_names = {
        month: monthly_file_name(mode, month) for month in get_year_months(year)
    }
    paths = {
        month: f"{raw_dir}/{name}"
        for month, name in expected_names.items()
        if name in existing_names
    }
    for path in paths.values():
        if filesystem.exists(spark, f"{path}/_temporary") and not filesystem.exists(
            spark, f"{path}/_SUCCESS"
        ):
            raise OSError(f"{path} is only half written; land it again or remove it")
    return paths


def read_year(
    spark: SparkSession,
    raw_dir: str,
    mode: str,
    year: int,
    allow_missing: bool,
    time_format: str | None = None,
) -> DataFrame | None:
    """Read and harmonize a mode's trips for one year, or return None if there is no data.

    ``raw_dir`` contains either monthly files, whose schemas may differ, or a single ``<mode>_trips`` table. A
    missing monthly file is an error unless ``allow_missing`` is set. The result includes ``file_month`` only for
    the single table: finding its missing months requires a scan, so that check is deferred to the caller's scan.
    """
    paths = monthly_files(spark, raw_dir, mode, year)
    if not paths and filesystem.exists(spark, input_path(raw_dir, f"{mode}_trips")):
        trips_df = load_trip_tables(spark, raw_dir, [mode])[mode].where(
            col("file_month").startswith(f"{year}-")
        )
        return (
            None if trips_df.isEmpty() else harmonize_trips(trips_df, mode, time_format)
        )
    check_months(mode, year, paths, allow_missing)
    source_dfs = [
        df.drop("file_month") for df in read_by_schema(spark, list(paths.values()))
    ]
    return (
        union_by_name(harmonize_trips(df, mode, time_format) for df in source_dfs)
        if paths
        else None
    )


def read_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Read Parquet files into one DataFrame per distinct schema.

    A single scan cannot read a column that is long in some files and double in others.
    """
    paths_by_schema = defaultdict(list)
    for path, df in zip(
        paths,
        run_concurrently(spark, [partial(spark.read.parquet, path) for path in paths]),
    ):
        paths_by_schema[df.schema].append(path)
    return [
        spark.read.schema(schema).parquet(*group)
        for schema, group in paths_by_schema.items()
    ]


def check_months(
    mode: str, year: int, available_months: Collection[str], allow_missing: bool
) -> None:
    missing_files = [
        monthly_file_name(mode, month)
        for month in get_year_months(year)
        if month not in available_months
    ]
    if missing_files and not allow_missing:
        raise FileNotFoundError(f"Missing monthly files: {', '.join(missing_files)}")
    for name in missing_files:
        log.warning("Skipping missing month: %s", name)
