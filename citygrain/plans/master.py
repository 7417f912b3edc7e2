"""The master table: one row per date and zone, with per-mode facts, zone features and weather."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citygrain.functions.casts import date_key, zone_key
from citygrain.operators.columns import union_with_source_index
from citygrain.operators.reshape import join_dimension, pivot_first
from citygrain.plans.facts import MEAN_COLUMNS, ZONE_DATE, aggregate_facts
from citygrain.plans.features import load_zone_features
from citygrain.plans.trips import clean_trips, load_clean_trips
from citygrain.plans.weather import load_city_weather
from citygrain.sources.trip_records import reissues_harmonized
from citygrain.study import MODES

# The mean columns available from each mode's source.
MEAN_COLUMNS_BY_MODE = {
    "yellow": MEAN_COLUMNS,
    "green": MEAN_COLUMNS,
    "fhv": (),
    "hvfhv": ("trip_distance",),
}

# Optional fact table column that breaks ties between duplicate keys. Values must be below 2^50.
ROW_ORDER = "row_order"

MetricPairs = Sequence[tuple[str, str]]


def metric_pairs(modes: Iterable[str] = MODES) -> MetricPairs:
    """Return the master table's (metric, mode) pairs for ``modes``, in column order."""
    return sorted(
        (metric, mode)
        for mode in modes
        for metric in ("trips_pickup", *MEAN_COLUMNS_BY_MODE[mode])
    )


def conform_keys(table: DataFrame, keys: Sequence[str] = ZONE_DATE) -> DataFrame:
    """Cast any join keys present to their standard types. An unparseable date or fractional zone id fails the job."""
    casts = {"date": date_key, "taxi_zone_id": zone_key}
    return table.withColumns(
        {
            key: casts[key](col(key), table.schema[key].dataType)
            for key in keys
            if key in table.columns
        }
    )


def pivot_facts(
    fact_tables: Iterable[DataFrame], pairs: MetricPairs | None = None
) -> DataFrame:
    """Union fact tables and pivot modes into ``<metric>_<mode>`` columns.

    Where tables overlap, each metric takes its first non-null value in input order. Without ``pairs``, a Spark job
    finds the pairs that have values. Facts without ``trip_mode`` are unioned but not pivoted.
    """
    facts = union_with_source_index(map(conform_keys, fact_tables), "input_no")
    if ROW_ORDER in facts.columns:
        facts = facts.withColumn(
            "input_no", col("input_no") * 2**50 + col(ROW_ORDER)
        ).drop(ROW_ORDER)
    if "trip_mode" not in facts.columns:
        return facts.drop("input_no")
    return pivot_first(facts, ZONE_DATE, "trip_mode", "input_no", pairs)


def enrich_facts(
    facts: DataFrame, features: DataFrame, weather: DataFrame
) -> DataFrame:
    """Left join zone features and daily weather onto the facts."""
    with_features = join_dimension(
        facts, conform_keys(features, ["taxi_zone_id"]), "taxi_zone_id"
    )
    return join_dimension(with_features, conform_keys(weather, ["date"]), "date")


def build_master_table(
    fact_tables: Iterable[DataFrame],
    features: DataFrame,
    weather: DataFrame,
    pairs: MetricPairs | None = None,
) -> DataFrame:
    """Pivot and enrich the facts. Joins run after aggregation, so they process zone-date rows rather than trips."""
    return enrich_facts(pivot_facts(fact_tables, pairs), features, weather)


def master_pooled_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table with counts and means aggregated across all modes."""
    facts = aggregate_facts(load_clean_trips(spark, data_dir).drop("trip_mode"))
    return build_master_table(
        [facts], load_zone_features(spark, data_dir), load_city_weather(spark, data_dir)
    )


def facts_first_value_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot facts to wide format, preferring values from reissued files and falling back to the originals."""
    trips = [
        clean_trips(reissues_harmonized(spark, data_dir)),
        load_clean_trips(spark, data_dir),
    ]
    return pivot_facts(map(aggregate_facts, trips), metric_pairs())
