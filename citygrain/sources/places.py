"""Read point-of-interest (POI) exports with varying schemas and normalize them to *listings*.

A listing has ``row_no`` (its order in the export), ``feature_name``, ``kinds`` (an array of category labels),
``latitude`` and ``longitude``.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    from_csv,
    get,
    lit,
    when,
)

from citygrain.functions.casts import parse_number, to_number
from citygrain.functions.geometry import parse_point
from citygrain.operators.columns import (
    literal_table,
    quoted_col,
    union_by_name,
    with_expensive_columns,
)
from citygrain.runtime import run_concurrently
from citygrain.sources.catalog import read_input, stream_input
from citygrain.sources.files import (
    CSV_DIALECT,
    read_csv_text,
    suffix_of,
    repartition_small_scan,
    with_file_order,
    nullify_missing_tokens,
)

LISTING_COLUMNS = ("row_no", "feature_name", "kinds", "latitude", "longitude")

# Lowercase column names used to detect coordinates when none are configured.
LATITUDE_NAMES = ("latitude", "lat")
LONGITUDE_NAMES = ("longitude", "lon", "lng")

# Caps the size of the field index lookup table that is broadcast to parse raw records.
MAX_LAYOUTS = 10_000


class CoordinateColumns(NamedTuple):
    """An export's coordinate columns: either a numeric latitude/longitude pair or a single point string column."""

    latitude: str | None = None
    longitude: str | None = None
    point: str | None = None


@dataclass(frozen=True)
class PlaceColumns:
    """The exact column names to look for in an export. Any of the columns may be missing.

    Null place names stay null and are excluded from the example names, unless ``null_name`` sets a placeholder.
    """

    name: str = "FEATURE NAME"
    categories: Sequence[str] = ("FACI_DOM", "FACILITY_T", "THEME")
    latitude: str | None = None
    longitude: str | None = None
    point: str | None = None
    null_name: str | None = None

    def coordinates_in(self, header: Sequence[str]) -> CoordinateColumns:
        """Resolve the coordinate columns in ``header``, preferring configured over detected, then pairs over points."""
        if {self.latitude, self.longitude} <= set(header):
            return CoordinateColumns(self.latitude, self.longitude)
        latitude_columns = [name for name in header if name.lower() in LATITUDE_NAMES]
        longitude_columns = [name for name in header if name.lower() in LONGITUDE_NAMES]
        candidates = [
            *[CoordinateColumns(point=name) for name in header if name == self.point],
            *[
                CoordinateColumns(*pair)
                for pair in zip(latitude_columns, longitude_columns)
            ],
            *[
                CoordinateColumns(point=name)
                for name in header
                if "point" in name.lower() or name.lower() == "location"
            ],
        ]
        if not candidates:
            raise ValueError(
                f"No coordinate columns among {list(header)}; name them in PlaceColumns"
            )
        return candidates[0]


TABLE_COLUMNS = PlaceColumns(
    name="feature_name",
    categories=("faci_dom", "facility_t", "theme"),
    point="the_geom",
)
EXPORT_COLUMNS = PlaceColumns(point="the_geom")


def listings_from_table(df: DataFrame, columns: PlaceColumns) -> DataFrame:
    """Convert a table with ``row_no`` to listings. Names are empty strings if the name column is missing."""
    coordinate_columns = columns.coordinates_in(df.columns)
    if coordinate_columns.point:
        latitude, longitude = parse_point(
            quoted_col(coordinate_columns.point).cast("string")
        )
    else:
        latitude, longitude = (
            to_number(quoted_col(name), df.schema[name].dataType)
            for name in coordinate_columns[:2]
        )

    def get_string_column(name: str, default: str | None = None) -> Column:
        return (quoted_col(name) if name in df.columns else lit(default)).cast("string")

    categories = array(*map(get_string_column, columns.categories)).cast(
        "array<string>"
    )
    name = coalesce(get_string_column(columns.name, ""), lit(columns.null_name))
    return df.select("row_no", name, categories, latitude, longitude).toDF(
        *LISTING_COLUMNS
    )


def listings_from_records(records_df: DataFrame, columns: PlaceColumns) -> DataFrame:
    """Parse listings from raw CSV records with ``row_no``, ``header_line`` and ``record_text`` columns.

    Only the distinct headers, at most one per file, are collected to the driver. Each becomes a lookup row of
    field indices, so records of all layouts are parsed in a single pass.
    """
    header_lines = [
        row.header_line
        for row in records_df.select("header_line").distinct().take(MAX_LAYOUTS + 1)
    ]
    if len(header_lines) > MAX_LAYOUTS:
        raise ValueError(
            f"The records have over {MAX_LAYOUTS} different headers; read them in several parts"
        )
    headers = {
        line: next(csv.reader([line.removeprefix("\N{BYTE ORDER MARK}")]))
        for line in header_lines
    }

    def build_layout_row(line: str, header: list[str]) -> tuple:
        source_columns = [
            columns.name,
            *columns.coordinates_in(header),
            *columns.categories,
        ]
        return line, [
            header.index(name) if name in header else None for name in source_columns
        ]

    layouts_df = literal_table(
        records_df.sparkSession,
        [build_layout_row(line, header) for line, header in headers.items()],
        "header_line string, positions array<int>",
    )
    field_names = [
        f"field_{index}" for index in range(max(map(len, headers.values()), default=1))
    ]
    record = from_csv(
        "record_text", ", ".join(f"{name} string" for name in field_names), CSV_DIALECT
    )
    parsed_df = with_expensive_columns(
        records_df.join(broadcast(layouts_df), "header_line"), record=record
    )
    parsed_df = with_expensive_columns(
        parsed_df, fields=array(*[f"record.{name}" for name in field_names])
    )

    name, latitude, longitude, point, *categories = (
        nullify_missing_tokens(get("fields", col("positions")[index]))
        for index in range(4 + len(columns.categories))
    )
    point_latitude, point_longitude = parse_point(point)
    return parsed_df.select(
        "row_no",
        when(col("positions")[0].isNull(), "").otherwise(
            coalesce(name, lit(columns.null_name))
        ),
        array(*categories).cast("array<string>"),
        coalesce(parse_number(latitude), point_latitude),
        coalesce(parse_number(longitude), point_longitude),
    ).toDF(*LISTING_COLUMNS)


def with_parsed_positions(listings_df: DataFrame) -> DataFrame:
    """Ensure coordinates are parsed once rather than once per predicate. Call this before filtering on them."""
    return with_expensive_columns(
        listings_df, latitude=col("latitude"), longitude=col("longitude")
    )


def read_listings(
    spark: SparkSession,
    path: str,
    columns: PlaceColumns = PlaceColumns(),
    multi_line: bool = True,
) -> DataFrame:
    """Read listings from a Parquet table of places or raw records, or from CSV files whose headers may differ.

    With ``multi_line=False``, large CSV files are split across tasks, but fields must not contain line breaks.
    """
    if suffix_of(path) == ".parquet":
        df = repartition_small_scan(with_file_order(spark.read.parquet(path)), path)
        is_raw = {"header_line", "record_text"} <= set(df.columns)
        return (
            listings_from_records(df, columns)
            if is_raw
            else listings_from_table(df, columns)
        )

    files = [unquote(file) for file in spark.read.text(path).inputFiles()]
    if not files:
        raise FileNotFoundError(f"No CSV files at {path}")
    files_by_header = defaultdict(list)
    for file, df in zip(
        files,
        run_concurrently(
            spark, [partial(read_csv_text, spark, file) for file in files]
        ),
    ):
        files_by_header[tuple(df.columns)].append(file)
    scans = [
        read_csv_text(spark, group, multi_line=multi_line)
        for group in files_by_header.values()
    ]
    return union_by_name(
        listings_from_table(with_file_order(scan), columns) for scan in scans
    )


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings from the first export, ``poi_places``."""
    return listings_from_table(read_input(spark, data_dir, "poi_places"), TABLE_COLUMNS)


def arriving_listings(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    return listings_from_table(
        stream_input(spark, data_dir, "poi_places", files_per_batch), TABLE_COLUMNS
    )


def load_later_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings from the later export, ``poi_csv_records``."""
    return listings_from_records(
        read_input(spark, data_dir, "poi_csv_records"), EXPORT_COLUMNS
    )


def poi_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records of the later export, resolving the coordinate columns separately for each file."""
    categories = [
        col("kinds")[index].alias(name.lower())
        for index, name in enumerate(EXPORT_COLUMNS.categories)
    ]
    return load_later_listings(spark, data_dir).select(
        "row_no", "feature_name", *categories, "latitude", "longitude"
    )
