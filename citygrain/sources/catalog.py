"""Schemas and readers for the input tables, each stored as ``<table>.parquet`` (a single file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citygrain.sources.files import repartition_small_scan

_ZONE_FIELDS = "pulocationid bigint, dolocationid bigint"
_FEE_FIELDS = "congestion_surcharge double, cbd_congestion_fee double"
_METERED_FIELDS = (
    f"{_ZONE_FIELDS}, passenger_count double, trip_distance double, payment_type int, fare_amount double, "
    f"tip_amount double, tolls_amount double, total_amount double, {_FEE_FIELDS}"
)
_DISPATCHED_FIELDS = (
    "file_month string, dispatching_base_num string, "
    f"pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, {_ZONE_FIELDS}"
)

SCHEMAS = {
    "yellow_trips": (
        f"file_month string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, {_METERED_FIELDS}"
    ),
    "green_trips": (
        f"file_month string, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, {_METERED_FIELDS}"
    ),
    "fhv_trips": _DISPATCHED_FIELDS,
    "hvfhv_trips": (
        f"{_DISPATCHED_FIELDS}, trip_miles double, trip_time bigint, base_passenger_fare double, tolls double, "
        f"tips double, driver_pay double, {_FEE_FIELDS}"
    ),
    "trip_reissues": "row_no bigint, trip_mode string, file_month string, record_json string",
    "poi_places": (
        "row_no bigint, the_geom string, feature_name string, faci_dom string, facility_t string, theme string"
    ),
    "poi_csv_records": "row_no bigint, file_name string, header_line string, record_text string",
    "taxi_zones": (
        "locationid bigint, zone_name string, borough string, "
        "polygons array<array<array<struct<x: double, y: double>>>>"
    ),
    "zone_geojson": "feature_no bigint, feature_json string",
    "weather_observations": (
        "row_no bigint, station string, obs_date string, "
        "tmax string, tmin string, prcp string, awnd string, snow string"
    ),
    "weather_responses": "response_no bigint, body_json string",
}

# Tables whose rows take far longer to parse than to read.
_RAW_TEXT_TABLES = (
    "trip_reissues",
    "poi_places",
    "poi_csv_records",
    "weather_responses",
)


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = input_path(data_dir, table)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    return repartition_small_scan(df, path) if table in _RAW_TEXT_TABLES else df


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream, including both existing and newly added files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single file path, but accepts a glob pattern that matches it.
    return reader.parquet(input_path(data_dir, "{" + table + "}"))
