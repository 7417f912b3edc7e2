"""Joinability reports: key overlap, join coverage, and join cardinality computed without running the join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    hour,
    inline,
    isnotnull,
    lit,
    nullif,
    pmod,
    posexplode,
    raise_error,
    struct,
    try_divide,
    unix_date,
    when,
)

from citygrain.functions.arithmetic import zero_if_null, sum_where
from citygrain.functions.text import normalize_text
from citygrain.operators.columns import literal_table, union_by_name
from citygrain.operators.filters import all_not_null
from citygrain.operators.overlap import column_overlap
from citygrain.plans.facts import ZONE_DATE, with_pickup_zone
from citygrain.plans.features import load_zone_counts
from citygrain.plans.trips import is_valid_zone, load_clean_trips
from citygrain.plans.weather import latest_per_day, load_city_weather, filter_by_station
from citygrain.sources.places import load_later_listings, load_listings
from citygrain.sources.trips import FILE_KEYS, ZONE_COLUMNS, load_trips
from citygrain.sources.weather import load_observations
from citygrain.sources.zones import load_zones
from citygrain.study import LAST_ZONE, MODES

GRAINS = ("zone", "date", "zone_date", "zone_hour", "route_date")
MODE_PAIRS = list(combinations(sorted(MODES), 2))

_ZONE_SLOTS = LAST_ZONE + 1


def master_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each monthly file that join to a polygon, zone features and weather."""
    counts = (
        with_pickup_zone(load_trips(spark, data_dir))
        .groupBy(*FILE_KEYS, *ZONE_DATE)
        .count()
    )
    dimensions = {
        "with_polygon": load_zones(spark, data_dir).shapes.select("taxi_zone_id"),
        "with_features": load_zone_counts(spark, data_dir).select("taxi_zone_id"),
        "with_weather": load_city_weather(spark, data_dir).select("date"),
    }
    for flag, keys in dimensions.items():
        counts = counts.join(
            keys.distinct().withColumn(flag, lit(True)), keys.columns, "left"
        )
    coverage = counts.groupBy(*FILE_KEYS).agg(
        F.sum("count").alias("trips"),
        sum_where(all_not_null(ZONE_DATE), "count").alias("with_keys"),
        *[sum_where(col(flag), "count").alias(flag) for flag in dimensions],
        sum_where(col("with_features") & col("with_weather"), "count").alias(
            "fully_joined"
        ),
    )
    return coverage.withColumn("joined_share", col("fully_joined") / col("trips"))


def key_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report value containment for each pair of zone, date or name columns in the sources."""

    def select_key_values(
        df: DataFrame, domain: str, column: str, value: Column
    ) -> DataFrame:
        return df.select(lit(domain), lit(column), value.cast("string"), lit(1))

    trips = load_trips(spark, data_dir).withColumn("date", unix_date("date"))
    key_counts = (
        trips.unpivot("trip_mode", [*ZONE_COLUMNS, "date"], "key", "value")
        .groupBy("trip_mode", "key", "value")
        .count()
    )
    domain = when(col("key") == "date", "date").otherwise("zone")
    weather = latest_per_day(filter_by_station(load_observations(spark, data_dir)))
    normalized_name = nullif(normalize_text(col("feature_name")), lit(""))
    sources = [
        key_counts.select(
            domain,
            concat_ws(".", "trip_mode", "key"),
            col("value").cast("string"),
            "count",
        ),
        select_key_values(
            load_zones(spark, data_dir).shapes,
            "zone",
            "taxi_zones.locationid",
            col("taxi_zone_id"),
        ),
        select_key_values(weather, "date", "weather.date", unix_date("date")),
        select_key_values(
            load_listings(spark, data_dir), "name", "poi_places.name", normalized_name
        ),
        select_key_values(
            load_later_listings(spark, data_dir),
            "name",
            "poi_csv_records.name",
            normalized_name,
        ),
    ]
    columns_by_domain = {
        "zone": [
            *[f"{mode}.{zone}" for mode in MODES for zone in ZONE_COLUMNS],
            "taxi_zones.locationid",
        ],
        "date": [*[f"{mode}.date" for mode in MODES], "weather.date"],
        "name": ["poi_places.name", "poi_csv_records.name"],
    }
    overlap = column_overlap(
        union_by_name(
            source.toDF("domain", "column", "value", "rows") for source in sources
        ),
        columns_by_domain,
    )
    left = col("left_distinct")
    right = col("right_distinct")
    shared = col("shared_distinct")
    return overlap.select(
        "left_column",
        "right_column",
        "domain",
        left,
        right,
        shared,
        try_divide(shared, left).alias("containment"),
        try_divide(shared, left + right - shared).alias("jaccard"),
        try_divide("matched_rows", "left_rows").alias("row_coverage"),
    )


def _unpivot_grain_keys(
    df: DataFrame, id_columns: Sequence[str], grain_keys: Mapping[str, Column]
) -> DataFrame:
    wide_df = df.select(
        *id_columns, *[key.alias(grain) for grain, key in grain_keys.items()]
    )
    return wide_df.unpivot(list(id_columns), list(grain_keys), "grain", "key").where(
        isnotnull("key")
    )


def _finest_keys() -> dict[str, Column]:
    zone_date = unix_date("date").cast("long") * _ZONE_SLOTS + col(ZONE_COLUMNS[0])
    route_date = zone_date * _ZONE_SLOTS + col(ZONE_COLUMNS[1])
    return {
        "zone_hour": zone_date * 24 + hour("pickup_datetime"),
        "route_date": route_date,
    }


def _coarser_keys(zone_hour: Column) -> dict[str, Column]:
    zone_date = floor(zone_hour / 24)
    return {
        "zone": pmod(zone_date, _ZONE_SLOTS),
        "date": floor(zone_date / _ZONE_SLOTS),
        "zone_date": zone_date,
    }


def build_grain_keys(trips: DataFrame) -> DataFrame:
    """Return one row per clean trip and ``grain``, with ``trip_mode`` and the join ``key`` encoded as one integer."""
    finest_keys = _finest_keys()
    return _unpivot_grain_keys(
        trips, ["trip_mode"], _coarser_keys(finest_keys["zone_hour"]) | finest_keys
    )


def count_trips_by_grain(trips: DataFrame) -> DataFrame:
    """Count trips per ``grain`` and ``key``, with one column per mode (null if the mode has no trips).

    Trips are counted only at the two finest grains. The other three are rolled up from the hourly counts.
    """
    base_counts = _unpivot_grain_keys(trips, ["trip_mode"], _finest_keys()).groupBy(
        "grain", "key"
    )
    base_counts = base_counts.agg(
        *[F.sum(when(col("trip_mode") == mode, 1)).alias(mode) for mode in MODES]
    )
    base_keys = {
        grain: when(col("grain") == grain, col("key")) for grain in _finest_keys()
    }
    all_grains = _unpivot_grain_keys(
        base_counts, MODES, _coarser_keys(base_keys["zone_hour"]) | base_keys
    )
    return all_grains.groupBy("grain", "key").agg(
        *[F.sum(mode).alias(mode) for mode in MODES]
    )


def build_grain_table(spark: SparkSession) -> DataFrame:
    return literal_table(spark, [[grain] for grain in GRAINS], "grain string")


def compare_modes(counts: DataFrame) -> DataFrame:
    """Compute key counts and join sizes for each pair of modes from the output of ``count_trips_by_grain``.

    Join sizes are decimals because they can overflow a long.
    """

    def build_pair_stats(mode_a: str, mode_b: str) -> Column:
        rows_per_key = col(mode_a).cast("decimal(18,0)") * col(mode_b).cast(
            "decimal(18,0)"
        )
        return struct(
            lit(mode_a).alias("mode_a"),
            lit(mode_b).alias("mode_b"),
            count(mode_a).alias("keys_a"),
            count(mode_b).alias("keys_b"),
            count_if(all_not_null([mode_a, mode_b])).alias("shared_keys"),
            zero_if_null(F.sum(rows_per_key)).alias("join_rows"),
            zero_if_null(F.max(rows_per_key)).alias("largest_key_rows"),
        )

    by_grain = union_by_name([counts, build_grain_table(counts.sparkSession)]).groupBy(
        "grain"
    )
    pair_stats = by_grain.agg(
        array(*[build_pair_stats(*pair) for pair in MODE_PAIRS]).alias("pairs")
    )
    return pair_stats.select("grain", inline("pairs"))


def cast_join_sizes_to_long(pair_stats: DataFrame) -> DataFrame:
    """Cast the join sizes from ``compare_modes`` to long, failing the job on overflow."""
    error_message = format_string(
        "A join of %s and %s by %s has %s rows, too many for a long; use compare_modes, which returns decimals",
        *("mode_a", "mode_b", "grain", "join_rows"),
    )
    overflow_check = when(col("join_rows") > 2**63 - 1, raise_error(error_message))
    size_columns = ("join_rows", "largest_key_rows")
    return pair_stats.withColumns(
        {
            name: overflow_check.otherwise(col(name).try_cast("long"))
            for name in size_columns
        }
    )


def joinability_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key overlap and join cardinality for each grain and pair of trip modes."""
    return cast_join_sizes_to_long(
        compare_modes(count_trips_by_grain(load_clean_trips(spark, data_dir)))
    )


def zone_source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-source counts and the first failed completeness check for each zone id found in any source."""
    trip_endpoints = load_trips(spark, data_dir).select(
        posexplode(array(*ZONE_COLUMNS)).alias("end", "taxi_zone_id")
    )
    sources = [
        load_zones(spark, data_dir).shapes.select(
            "taxi_zone_id", lit(1).alias("polygon_rows")
        ),
        trip_endpoints.select(
            "taxi_zone_id",
            (1 - col("end")).alias("pickups"),
            col("end").alias("dropoffs"),
        ),
        load_zone_counts(spark, data_dir).select(
            "taxi_zone_id", col("poi_count_total").alias("places")
        ),
    ]
    totals = [
        zero_if_null(F.sum(name)).alias(name)
        for name in ("polygon_rows", "pickups", "dropoffs", "places")
    ]
    status = (
        when(~is_valid_zone("taxi_zone_id"), "invalid_id")
        .when(col("polygon_rows") == 0, "no_polygon")
        .when(col("places") == 0, "no_places")
        .when(col("pickups") == 0, "no_pickups")
        .otherwise("complete")
    )
    zone_records = union_by_name(sources).where(isnotnull("taxi_zone_id"))
    return (
        zone_records.groupBy("taxi_zone_id").agg(*totals).withColumn("status", status)
    )
