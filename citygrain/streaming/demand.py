"""Sliding-window pickup counts per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, window

from citygrain.functions.dates import month_label
from citygrain.plans.facts import with_pickup_zone
from citygrain.plans.trips import clean_trips
from citygrain.runtime import scratch_path
from citygrain.sources.stored_table import ChangeId, StoredTable
from citygrain.sources.trips import arriving_trips
from citygrain.streaming.runner import run_streams
from citygrain.study import YEAR

WINDOW = "60 minutes"
SLIDE = "15 minutes"

_TYPES = {
    "taxi_zone_id": "bigint",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "trips": "bigint",
}


def monitor_demand(
    trips: DataFrame, output_dir: str, interval: str | None = None, year: int = YEAR
) -> DataFrame:
    """Add each micro-batch's clean pickups to the stored sliding-window counts.

    Late data can update any window in the year, so counts are kept in the table rather than in streaming state.
    Trips are pre-aggregated per slide interval, so only those counts are expanded into the overlapping windows.
    """
    month = month_label(col("window_start").cast("date"))
    table = StoredTable(trips.sparkSession, f"{output_dir}/windows", _TYPES, month)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        slide_start = window("pickup_datetime", SLIDE)["start"].alias("slide")
        slide_counts = batch.groupBy("taxi_zone_id", slide_start).agg(
            count("*").alias("trips")
        )
        windows = slide_counts.withColumn("window", window("slide", WINDOW, SLIDE))
        increments = windows.select(
            "taxi_zone_id", "window.start", "window.end", "trips"
        ).toDF(*_TYPES)
        table.add_counts(increments, "trips", ChangeId("trips", batch_id))

    pickups = with_pickup_zone(clean_trips(trips, year)).select(
        "taxi_zone_id", "pickup_datetime"
    )
    run_streams(
        trips.sparkSession,
        {"windows": pickups.writeStream.foreachBatch(process_batch)},
        output_dir,
        interval,
    )
    return table.read()


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone in one-hour windows sliding every 15 minutes, including late-arriving trips."""
    return monitor_demand(
        arriving_trips(spark, data_dir), scratch_path(spark, "demand")
    )
