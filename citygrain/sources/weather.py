"""Read the weather service's daily records, from tables or from raw JSON responses, as typed *observations*."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    forall,
    isnotnull,
    lit,
    posexplode,
    struct,
)

from citygrain.functions.casts import parse_date, to_number
from citygrain.functions.json_text import parse_json
from citygrain.operators.columns import harmonize_columns, with_expensive_columns
from citygrain.runtime import scratch_path
from citygrain.sources.catalog import read_input, stream_input
from citygrain.sources.files import (
    read_csv_text,
    suffix_of,
    with_file_order,
    write_table,
)

log = logging.getLogger(__name__)

ELEMENTS = ("tmax", "tmin", "prcp", "awnd", "snow")

_ALIASES = {
    "station": ("station",),
    "date": ("date", "obs_date"),
    **{name: (name,) for name in ELEMENTS},
}
_RESPONSE_SCHEMA = (
    "array<struct<" + ", ".join(f"{name.upper()}: string" for name in _ALIASES) + ">>"
)


def project_observations(
    records: DataFrame, passthrough_columns: Sequence[str] = ("row_no", "station")
) -> DataFrame:
    """Select ``passthrough_columns``, ``date`` and the available weather elements, with lowercase column names.

    The date and elements are cast to their types; unparseable values become null.
    """
    renamed = harmonize_columns(records, _ALIASES)
    available_elements = [name for name in ELEMENTS if name in renamed.columns]
    return renamed.select(
        *passthrough_columns,
        parse_date(col("date").cast("string")).alias("date"),
        *[
            to_number(col(name), renamed.schema[name].dataType).alias(name)
            for name in available_elements
        ],
    )


def parse_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows of ``response_no`` and ``body_json`` into observations and malformed responses.

    A body is valid only if it parses entirely as an array of objects, so a truncated body yields no records.
    """
    parsed = with_expensive_columns(
        responses, records=parse_json(col("body_json"), _RESPONSE_SCHEMA)
    )
    is_valid = coalesce(forall("records", isnotnull), lit(False))
    records = (
        parsed.where(is_valid)
        .select("response_no", posexplode("records").alias("position", "record"))
        .select("response_no", (col("position") + 1).alias("record_pos"), "record.*")
    )
    observations = project_observations(
        records, ("response_no", "record_pos", "station")
    )
    return observations, parsed.where(~is_valid).drop("records")


def scan_responses(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Return observations from valid responses and overwrite ``quarantine_path`` with the malformed responses."""
    observations, malformed = parse_responses(responses)
    write_table(malformed, quarantine_path)
    return observations


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read observations from a Parquet or CSV table, or from raw JSON arrays for any other path.

    Without a ``row_no`` column, arrival order is inferred from the file name and the position within the file.
    """
    if suffix_of(path) == ".parquet":
        return project_observations(with_file_order(spark.read.parquet(path)))
    if suffix_of(path) == ".csv":
        return project_observations(with_file_order(read_csv_text(spark, path)))
    bodies = spark.read.text(path, wholetext=True).select(
        "_metadata.file_path", "value"
    )
    observations, malformed = parse_responses(bodies.toDF("response_no", "body_json"))
    malformed_count, example_path = malformed.agg(
        count("*"), F.min("response_no")
    ).first()
    if malformed_count:
        log.warning(
            "Skipping %d unreadable weather responses, such as %s",
            malformed_count,
            example_path,
        )
    return observations.select(
        struct("response_no", "record_pos").alias("row_no"),
        "station",
        "date",
        *ELEMENTS,
    )


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_observations(read_input(spark, data_dir, "weather_observations"))


def arriving_observations(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    return project_observations(
        stream_input(spark, data_dir, "weather_observations", files_per_batch)
    )


def weather_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, unsanitized records from the later weather responses, quarantining malformed bodies."""
    responses = read_input(spark, data_dir, "weather_responses")
    return scan_responses(
        responses, scratch_path(spark, "unreadable_responses.parquet")
    )
