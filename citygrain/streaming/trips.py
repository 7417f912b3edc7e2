"""Streaming jobs that enrich or deduplicate individual trips and store the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, xxhash64

from citygrain.functions.dates import month_label
from citygrain.operators.columns import conform_to_schema, union_with_source_index
from citygrain.operators.filters import in_year
from citygrain.operators.prefilter import bitmap_prefilter
from citygrain.plans.facts import FACT_KEYS, with_pickup_zone
from citygrain.plans.features import load_zone_counts
from citygrain.plans.trips import clean_trips, is_valid_zone, rejected_trips
from citygrain.plans.weather import load_city_weather
from citygrain.runtime import materialize, run_concurrently, scratch_path
from citygrain.sources.stored_table import ChangeId, StoredTable
from citygrain.sources.trips import TRIP_TYPES, ZONE_COLUMNS, arriving_trips
from citygrain.streaming.runner import run_streams
from citygrain.study import YEAR


def enrich_trips(
    trips: DataFrame,
    features: DataFrame,
    weather: DataFrame,
    output_dir: str,
    interval: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Append valid trips with zone and weather data to ``enriched``, and rejected ones with a reason to ``quarantine``.

    ``features`` has one row per zone and ``weather`` one per date. They are filtered to the valid zones and the
    year's dates, so at most 263 and 366 rows are broadcast, and the trips are never shuffled.
    """
    spark = trips.sparkSession
    zones = features.where(is_valid_zone("taxi_zone_id")).select(
        "taxi_zone_id", "poi_count_culture_attraction"
    )
    day_weather = weather.where(in_year("date", year)).select(
        "date", "temp_avg", "rainy_day"
    )
    attractions, day_weather = run_concurrently(
        spark, [lambda: materialize(zones), lambda: materialize(day_weather)]
    )

    enriched = clean_trips(trips, year).join(broadcast(day_weather), "date", "left")
    for prefix in ("pickup", "dropoff"):
        zone_lookup = attractions.toDF(f"{prefix}_location_id", f"{prefix}_attractions")
        enriched = enriched.join(
            broadcast(zone_lookup), f"{prefix}_location_id", "left"
        )
    enriched = enriched.select(
        "trip_mode",
        "pickup_datetime",
        *ZONE_COLUMNS,
        "pickup_attractions",
        "dropoff_attractions",
        "temp_avg",
        "rainy_day",
    )
    writers = {
        name: df.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
        for name, df in {
            "enriched": enriched,
            "quarantine": rejected_trips(trips, year),
        }.items()
    }
    run_streams(spark, writers, output_dir, interval)
    return spark.read.schema(enriched.schema).parquet(f"{output_dir}/enriched")


def store_distinct_trips(
    trips: DataFrame, output_dir: str, interval: str | None = None, year: int = YEAR
) -> DataFrame:
    """Deduplicate and append cleaned trips, regardless of how late the duplicates arrive.

    ``dropDuplicates`` would keep a second copy of every trip in streaming state forever, so each batch is compared
    with the target table instead. The table scan is filtered to the batch's dates and hashes, so the shuffle for the
    exact comparison scales with the size of the batch rather than the table.
    """
    schema = {**TRIP_TYPES, "trip_hash": "bigint"}
    table = StoredTable(
        trips.sparkSession, f"{output_dir}/trips", schema, month_label("date")
    )

    def append_new_trips(batch: DataFrame, batch_id: int) -> None:
        dates = (
            [row.date for row in batch.select("date").distinct().collect()]
            if table.partitions()
            else []
        )
        existing = table.read({f"{day:%Y-%m}" for day in dates}).where(
            col("date").isin(dates)
        )
        combined = union_with_source_index(
            [bitmap_prefilter(existing, batch, "trip_hash"), batch], "input_no"
        )
        first_seen = combined.groupBy(*schema).agg(F.min("input_no").alias("at"))
        table.append(first_seen.where(col("at") == 2), ChangeId("trips", batch_id))

    cleaned = conform_to_schema(clean_trips(trips, year), TRIP_TYPES).withColumn(
        "trip_hash", xxhash64(*TRIP_TYPES)
    )
    run_streams(
        trips.sparkSession,
        {"trips": cleaned.writeStream.foreachBatch(append_new_trips)},
        output_dir,
        interval,
    )
    return table.read().drop("trip_hash")


def count_distinct_trips(distinct_trips: DataFrame) -> DataFrame:
    return (
        with_pickup_zone(distinct_trips)
        .groupBy(*FACT_KEYS)
        .agg(count("*").alias("distinct_trips"))
    )


def stream_trip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stream of cleaned trips with pickup and dropoff attraction counts and daily weather."""
    features = load_zone_counts(spark, data_dir)
    weather = load_city_weather(spark, data_dir)
    return enrich_trips(
        arriving_trips(spark, data_dir), features, weather, scratch_path(spark, "trips")
    )


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cleaned trips per date, zone and mode, ignoring duplicate deliveries."""
    return count_distinct_trips(
        store_distinct_trips(
            arriving_trips(spark, data_dir), scratch_path(spark, "distinct")
        )
    )
