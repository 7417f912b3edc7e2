"""Maintain the latest weather record for each station and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from citygrain.functions.dates import month_label
from citygrain.operators.ranking import keep_last
from citygrain.plans.weather import (
    STATION_DAY_KEYS,
    WEATHER_TYPES,
    sanitize_observations,
)
from citygrain.runtime import scratch_path
from citygrain.sources.stored_table import ChangeId, StoredTable
from citygrain.sources.weather import arriving_observations
from citygrain.streaming.runner import run_streams

_TYPES = {
    "station": "string",
    "date": "date",
    **WEATHER_TYPES,
    "row_no": "bigint",
    "versions": "bigint",
}


def maintain_weather(
    observations: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert each batch by station and date, keeping the highest ``row_no`` regardless of arrival order.

    The number of keys grows without bound, so they are stored only in the table and not in streaming state.
    """
    table = StoredTable(
        observations.sparkSession, f"{output_dir}/weather", _TYPES, month_label("date")
    )

    def get_latest_records(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return keep_last(
            existing.unionByName(updates),
            STATION_DAY_KEYS,
            ["row_no"],
            versions=F.sum("versions"),
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, get_latest_records, ChangeId("observations", batch_id))

    records = sanitize_observations(observations.where(isnotnull("date"))).withColumn(
        "versions", lit(1)
    )
    run_streams(
        table.spark,
        {"weather": records.writeStream.foreachBatch(upsert_batch)},
        output_dir,
        interval,
    )
    return table.read()


def stream_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sanitized record and the version count for each station and date."""
    return maintain_weather(
        arriving_observations(spark, data_dir), scratch_path(spark, "weather")
    )
