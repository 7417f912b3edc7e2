"""Incrementally update the facts and the master table as trips and weather arrive.

Late trips are never dropped, so there is no watermark. State is bounded without one: cleaning restricts the keys to
valid dates and zones, which gives about 100,000 keys per year and mode regardless of trip volume.
"""

from __future__ import annotations

from datetime import MAXYEAR, date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, when
from pyspark.sql.streaming import DataStreamWriter

from citygrain.functions.dates import month_label
from citygrain.incremental.master import MasterStore, YearlyMasters
from citygrain.plans.facts import (
    FACT_KEYS,
    FACT_TYPES,
    ZONE_DATE,
    aggregate_facts,
    with_pickup_zone,
)
from citygrain.plans.features import load_zone_features
from citygrain.plans.master import metric_pairs
from citygrain.plans.trips import clean_trips
from citygrain.plans.weather import latest_per_day, filter_by_station
from citygrain.runtime import scratch_path
from citygrain.sources.stored_table import StoredTable
from citygrain.sources.trips import arriving_trips
from citygrain.sources.weather import arriving_observations
from citygrain.streaming.runner import run_streams
from citygrain.study import CITY_STATION, YEAR

STATE_PARTITIONS = 8


def maintain_facts(
    trips: DataFrame, output_dir: str, interval: str | None = None, year: int = YEAR
) -> DataFrame:
    """Upsert the clean facts changed by each micro-batch of harmonized ``trips``."""
    spark = trips.sparkSession
    table = StoredTable(spark, f"{output_dir}/facts", FACT_TYPES, month_label("date"))
    update_writer = aggregate_facts(clean_trips(trips, year)).writeStream.outputMode(
        "update"
    )
    writer = update_writer.foreachBatch(lambda batch, _: table.upsert(batch, FACT_KEYS))
    run_streams(spark, {"facts": writer}, output_dir, interval, STATE_PARTITIONS)
    return table.read()


def maintain_master(
    trips: DataFrame,
    observations: DataFrame,
    features: DataFrame,
    output_dir: str,
    interval: str | None = None,
    year: int = YEAR,
    station: str = CITY_STATION,
) -> DataFrame:
    """Upsert one year's zone-date rows as ``trips`` arrive, and update their weather as ``observations`` arrive."""
    store = MasterStore(trips.sparkSession, f"{output_dir}/master")
    store.replace_features(features)
    writers = _master_writers(store, trips, observations, station, year, year)
    run_streams(trips.sparkSession, writers, output_dir, interval, STATE_PARTITIONS)
    return store.read()


def maintain_yearly_masters(
    trips: DataFrame,
    observations: DataFrame,
    features: DataFrame,
    output_dir: str,
    interval: str | None = None,
    first_year: int = YEAR,
    station: str = CITY_STATION,
) -> DataFrame:
    """Like ``maintain_master``, but with no end year: each new year's first clean trip creates its master table."""
    stores = YearlyMasters(trips.sparkSession, f"{output_dir}/masters")
    stores.replace_features(features)
    writers = _master_writers(
        stores, trips, observations, station, first_year, MAXYEAR - 1
    )
    run_streams(trips.sparkSession, writers, output_dir, interval, STATE_PARTITIONS)
    return stores.read()


def _master_writers(
    store: MasterStore | YearlyMasters,
    trips: DataFrame,
    observations: DataFrame,
    station: str,
    first_year: int,
    last_year: int,
) -> dict[str, DataStreamWriter]:
    records = filter_by_station(
        observations, station, date(first_year, 1, 1), date(last_year, 12, 31)
    ).where(isnotnull("date"))
    facts_writer = _aggregate_wide_facts(
        clean_trips(trips, first_year, last_year)
    ).writeStream.outputMode("update")
    weather_writer = latest_per_day(records).writeStream.outputMode("update")
    return {
        "facts": facts_writer.foreachBatch(lambda batch, _: store.upsert_facts(batch)),
        "weather": weather_writer.foreachBatch(
            lambda batch, _: store.upsert_weather(batch)
        ),
    }


def _aggregate_wide_facts(trips: DataFrame) -> DataFrame:
    """Aggregate directly to wide format, so an update to one mode emits a row with the metrics for all modes."""

    def aggregate_metric(metric: str, mode: str) -> Column:
        is_mode = col("trip_mode") == mode
        return (
            F.sum(when(is_mode, 1))
            if metric == "trips_pickup"
            else avg(when(is_mode, col(metric)))
        )

    columns = [
        aggregate_metric(metric, mode).alias(f"{metric}_{mode}")
        for metric, mode in metric_pairs()
    ]
    return with_pickup_zone(trips).groupBy(*ZONE_DATE).agg(*columns)


def stream_zone_date_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the clean facts as trip files arrive."""
    return maintain_facts(arriving_trips(spark, data_dir), scratch_path(spark, "facts"))


def stream_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the master table from trip and weather streams, regardless of which arrives first."""
    trips = arriving_trips(spark, data_dir)
    observations = arriving_observations(spark, data_dir)
    return maintain_master(
        trips,
        observations,
        load_zone_features(spark, data_dir),
        scratch_path(spark, "master"),
    )


def stream_master_year_rollover(
    spark: SparkSession,
    data_dir: str,
    first_year: int = YEAR - 1,
    station: str = CITY_STATION,
) -> DataFrame:
    """Build one master table per year, starting at ``first_year``, from streams that cross year boundaries."""
    trips = arriving_trips(spark, data_dir)
    observations = arriving_observations(spark, data_dir)
    features = load_zone_features(spark, data_dir)
    output_dir = scratch_path(spark, "masters")
    return maintain_yearly_masters(
        trips,
        observations,
        features,
        output_dir,
        first_year=first_year,
        station=station,
    )
