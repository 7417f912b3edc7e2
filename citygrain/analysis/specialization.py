"""Zone specialization by place category, measured with location quotients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, try_divide

from citygrain.plans.features import load_zone_counts
from citygrain.plans.places import ATTRACTION_CATEGORY, CATEGORIES


def unpivot_category_counts(zone_counts: DataFrame) -> DataFrame:
    """Unpivot category counts into ``places``, with one row per zone and ``poi_category``, keeping other columns."""
    count_columns = [f"poi_count_{category}" for category in CATEGORIES]
    id_columns = [name for name in zone_counts.columns if name not in count_columns]
    return zone_counts.withColumnsRenamed(dict(zip(count_columns, CATEGORIES))).unpivot(
        id_columns, CATEGORIES, "poi_category", "places"
    )


def compute_specialization(zone_counts: DataFrame) -> DataFrame:
    """Compare each category's share of a zone's places with its citywide share."""
    category_window = Window.partitionBy("poi_category")
    places = col("places")
    zone_total = col("poi_count_total")
    city_places = F.sum(places).over(category_window)
    city_total = F.sum(zone_total).over(category_window)
    # Cross-multiply to compare integers, because two equal fractions can differ as doubles.
    is_specialized = (
        places.cast("decimal(18,0)") * city_total
        > zone_total.cast("decimal(18,0)") * city_places
    )
    return unpivot_category_counts(zone_counts).withColumns(
        {
            "zone_share": places / zone_total,
            "location_quotient": try_divide(
                places / zone_total, city_places / city_total
            ),
            "specialized": is_specialized,
            "zone_rank": rank().over(category_window.orderBy(desc(places))),
        }
    )


def load_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``places`` and ``attractions`` counts and the ``attraction_zone`` flag for each zone with places."""
    attractions = compute_specialization(load_zone_counts(spark, data_dir)).where(
        col("poi_category") == ATTRACTION_CATEGORY
    )
    selected = attractions.select(
        "taxi_zone_id", "poi_count_total", "places", "specialized"
    )
    return selected.toDF("taxi_zone_id", "places", "attractions", "attraction_zone")


def zone_category_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, and by how much, each category is overrepresented in each zone relative to the city."""
    return compute_specialization(load_zone_counts(spark, data_dir)).drop(
        "poi_count_total"
    )
