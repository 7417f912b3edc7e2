"""Cluster zones by their hourly pickup profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from citygrain.analysis.demand import zone_hour_profile
from citygrain.operators.k_means import k_means
from citygrain.runtime import materialize

NUM_CLUSTERS = 5
MIN_TRIPS = 20


def cluster_profiles(
    hourly_profile: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    min_trips: int = MIN_TRIPS,
) -> DataFrame:
    """Run k-means on the zones' hourly pickup shares and return each zone's cluster and distance to its centroid.

    ``cluster_id`` is the cluster's minimum zone id. Zones with too few trips for a reliable profile are excluded.
    """
    shares = sort_array(collect_list(struct("weekend", "pickup_hour", "zone_share")))[
        "zone_share"
    ]
    by_zone = hourly_profile.groupBy(col("taxi_zone_id").alias("point_id"))
    profiles = by_zone.agg(F.sum("trips").alias("trips"), shares.alias("vector")).where(
        col("trips") >= min_trips
    )
    return k_means(materialize(profiles), num_clusters).select(
        col("point_id").alias("taxi_zone_id"),
        "trips",
        F.min("point_id").over(Window.partitionBy("cluster")).alias("cluster_id"),
        "distance",
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into five profile clusters that separate tourism and nightlife from residential and office areas."""
    return cluster_profiles(zone_hour_profile(spark, data_dir))
