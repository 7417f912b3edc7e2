"""Read republished trip files, stored as one JSON record per row with keys that vary by source file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_position,
    col,
    concat,
    create_map,
    get,
    lit,
    lower,
    map_keys,
    map_values,
    raise_error,
    size,
    transform,
    try_element_at,
    when,
)

from citygrain.functions.casts import parse_number, parse_timestamp
from citygrain.functions.json_text import parse_json
from citygrain.operators.columns import with_expensive_columns
from citygrain.sources.catalog import read_input
from citygrain.sources.trips import (
    COLUMN_ALIASES,
    MEASURE_COLUMNS,
    TIME_COLUMNS,
    ZONE_COLUMNS,
)


def parse_record_fields(record_json: Column) -> Column:
    """Parse a record into a string-to-string map, or null if it is not a JSON object."""
    return parse_json(record_json, "map<string, string>")


def target_column(key: Column) -> Column:
    """Return the canonical trip column name for a JSON key, or null if the key is unmapped."""
    alias_map = create_map(
        *[
            lit(name)
            for target, aliases in COLUMN_ALIASES.items()
            for alias in aliases
            for name in (alias, target)
        ]
    )
    return when(key.isin(*MEASURE_COLUMNS), key).otherwise(
        try_element_at(alias_map, lower(key))
    )


def harmonize_records(records_df: DataFrame) -> DataFrame:
    """Replace ``record_json`` with the typed trip columns and ``date``, parsing each record once.

    Zone IDs are parsed as doubles so that fractional values remain detectable. Fails if two keys in a record map
    to the same column.
    """
    passthrough_columns = [name for name in records_df.columns if name != "record_json"]
    parsed_df = with_expensive_columns(
        records_df, fields=parse_record_fields(col("record_json"))
    )
    parsed_df = with_expensive_columns(
        parsed_df,
        targets=transform(map_keys("fields"), target_column),
        texts=map_values("fields"),
    )
    mapped_names = array_compact("targets")
    collision_error = raise_error(
        concat(
            lit("Two of these keys map to one column: "),
            array_join(map_keys("fields"), ", "),
        )
    )
    validated_df = parsed_df.where(
        when(
            size(mapped_names) > size(array_distinct(mapped_names)), collision_error
        ).otherwise(True)
    )

    parsers = {
        **dict.fromkeys(TIME_COLUMNS, parse_timestamp),
        **dict.fromkeys(ZONE_COLUMNS + MEASURE_COLUMNS, parse_number),
    }
    extracted_df = validated_df.select(
        *passthrough_columns,
        (array_position("targets", "pickup_datetime") > 0).alias("has_pickup"),
        *[
            get("texts", (array_position("targets", name) - 1).cast("int")).alias(name)
            for name in parsers
        ],
    )
    typed_df = with_expensive_columns(
        extracted_df, **{name: parse(col(name)) for name, parse in parsers.items()}
    )
    event_time = when(col("has_pickup"), col("pickup_datetime")).otherwise(
        col("dropoff_datetime")
    )
    return typed_df.select(
        *passthrough_columns, *parsers, event_time.cast("date").alias("date")
    )


def reissues_harmonized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all republished trips with canonical column names and typed values. No rows are filtered out."""
    return harmonize_records(read_input(spark, data_dir, "trip_reissues"))
