"""Zone features: place counts by category and example place names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    sort_array,
)

from citygrain.functions.arithmetic import sum_where
from citygrain.operators.ranking import top_k
from citygrain.plans.places import CATEGORIES, load_located_places

MAX_NAME_EXAMPLES = 10
NAME_SEPARATOR = "; "

FEATURE_TYPES = {
    "poi_count_total": "bigint",
    "poi_name_examples": "string",
    **{f"poi_count_{category}": "bigint" for category in CATEGORIES},
}


def _category_counts(place_count: Column, categories: Sequence[str]) -> list[Column]:
    category = col("poi_category")
    return [
        sum_where(category == name, place_count).alias(f"poi_count_{name}")
        for name in categories
    ]


def zone_counts(
    places: DataFrame, categories: Sequence[str] = CATEGORIES, weight: Column | int = 1
) -> DataFrame:
    """Count places per zone and category, skipping the costly name examples. Each row counts as ``weight`` places."""
    return places.groupBy("taxi_zone_id").agg(
        F.sum(lit(weight)).alias("poi_count_total"),
        *_category_counts(lit(weight), categories),
    )


def zone_features(
    places: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    max_examples: int = MAX_NAME_EXAMPLES,
) -> DataFrame:
    """Return the total count, example names and zero-filled category counts for each zone with places.

    Categories and distinct names are counted in a single pass. Each task then keeps only the first names in sort
    order before the shuffle, so no task ever holds all the names of a dense zone.
    """
    zone = "taxi_zone_id"
    category = "poi_category"
    name = "feature_name"
    counts = places.groupingSets(
        [(zone, category), (zone, name)], zone, category, name
    ).agg(count("*").alias("places"))
    # Only the per-name rows are limited: they share a null category, while each per-category row is its own group.
    limited_counts = top_k(
        counts, [zone, category], [asc_nulls_last(name)], max_examples
    )
    return limited_counts.groupBy(zone).agg(
        sum_where(isnotnull(category), "places").alias("poi_count_total"),
        array_join(sort_array(collect_list(name)), NAME_SEPARATOR).alias(
            "poi_name_examples"
        ),
        *_category_counts(col("places"), categories),
    )


def drop_empty_categories(features: DataFrame) -> DataFrame:
    """Drop the count columns of categories with no places in any zone. Triggers a Spark job."""
    count_columns = [
        name
        for name in features.columns
        if name.startswith("poi_count_") and name != "poi_count_total"
    ]
    totals = features.agg(*[F.sum(name) for name in count_columns]).first()
    return features.drop(
        *[name for name, total in zip(count_columns, totals) if not total]
    )


def load_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_counts(load_located_places(spark, data_dir))


def load_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_features(load_located_places(spark, data_dir))
