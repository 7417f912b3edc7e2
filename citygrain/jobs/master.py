"""Build the master table from stored facts, features and weather."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from citygrain.jobs.output import Output, publish
from citygrain.plans.facts import FACT_TYPES, ZONE_DATE
from citygrain.plans.features import FEATURE_TYPES
from citygrain.plans.master import ROW_ORDER, MetricPairs, build_master_table
from citygrain.plans.weather import WEATHER_TYPES
from citygrain.runtime import run_concurrently
from citygrain.sources.files import read_table

# Read join keys as strings so that malformed values fail when cast later instead of being read as null.
_CSV_TYPES = {
    **FACT_TYPES,
    **FEATURE_TYPES,
    **WEATHER_TYPES,
    **dict.fromkeys(ZONE_DATE, "string"),
}


def build_master(
    spark: SparkSession,
    fact_paths: Sequence[str],
    features_path: str,
    weather_path: str,
    output_path: str,
    pairs: MetricPairs | None = None,
    input_format: str | None = None,
    output_format: str | None = None,
) -> Output:
    """Join facts, features and weather into the master table and overwrite ``output_path``.

    If fact tables overlap, earlier paths take precedence. ``pairs`` specifies the (metric, mode) columns; by default
    there is one for each pair that has a value.

    Inputs are read as Parquet for a ``.parquet`` extension and CSV otherwise. The output is CSV for ``.csv`` and
    Parquet otherwise. ``input_format`` and ``output_format`` override the inferred formats.
    """
    if not fact_paths:
        raise ValueError("The master table needs at least one fact table")
    *facts, features, weather = run_concurrently(
        spark,
        [
            partial(
                read_table,
                spark,
                path,
                _CSV_TYPES,
                verbatim=["poi_name_examples"],
                file_format=input_format,
            )
            for path in (*fact_paths, features_path, weather_path)
        ],
    )
    # Assign row IDs directly after the file scan so that they are stable across task retries.
    facts_with_ids = [
        df.withColumn(ROW_ORDER, monotonically_increasing_id()) for df in facts
    ]
    master_df = build_master_table(facts_with_ids, features, weather, pairs)
    return publish(
        master_df.sortWithinPartitions(*ZONE_DATE),
        output_path,
        file_format=output_format,
    )
