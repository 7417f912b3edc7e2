"""Zone geometry reports: area, adjacency and spatial autocorrelation of demand."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    isnotnull,
    lit,
    posexplode,
    signum,
    sort_array,
    try_divide,
    when,
)

from citygrain.analysis.panel import load_daily_pickups
from citygrain.functions.arithmetic import zero_if_null
from citygrain.functions.geometry import ring_edges, upward
from citygrain.operators.columns import union_by_name, union_with_source_index
from citygrain.plans.facts import with_pickup_zone
from citygrain.plans.features import load_zone_counts
from citygrain.plans.places import load_places, assign_zones
from citygrain.plans.trips import is_valid_zone, load_clean_trips
from citygrain.runtime import materialize
from citygrain.sources.catalog import input_path
from citygrain.sources.zones import load_zones, read_zone_layer

SQUARE_FEET_PER_SQUARE_MILE = 27_878_400


def extract_zone_edges(shapes: DataFrame) -> DataFrame:
    """Return one row per ring edge, with direction normalized: ``taxi_zone_id``, ``x1``, ``y1``, ``x2``, ``y2``."""
    rings = shapes.select("taxi_zone_id", explode(flatten("polygons")).alias("ring"))
    edges = rings.select("taxi_zone_id", explode(ring_edges(col("ring"))).alias("edge"))
    return edges.withColumn("edge", upward(col("edge"))).select(
        "taxi_zone_id", "edge.*"
    )


def compute_zone_areas(shapes: DataFrame) -> DataFrame:
    """Compute each zone's ``area`` (outer rings minus holes) and centroid using the shoelace formula."""
    rings = (
        shapes.select("taxi_zone_id", explode("polygons").alias("rings"))
        .select("taxi_zone_id", posexplode("rings").alias("ring_no", "ring"))
        .withColumns({"edges": ring_edges(col("ring")), "apex": col("ring")[0]})
    )
    apex = col("apex")

    def area_weighted_sum(value_fn: Callable[[Column], Column]) -> Column:
        """Sum ``value_fn`` over the triangles from the ring's first vertex to each edge, weighted by signed area."""

        def add_triangle(acc: Column, edge: Column) -> Column:
            signed_area = (
                (edge.x1 - apex.x) * (edge.y2 - apex.y)
                - (edge.x2 - apex.x) * (edge.y1 - apex.y)
            ) / 2
            return acc + signed_area * value_fn(edge)

        return aggregate("edges", lit(0.0), add_triangle)

    moments = rings.withColumns(
        {
            "area": area_weighted_sum(lambda edge: lit(1)),
            "x": area_weighted_sum(lambda edge: (apex.x + edge.x1 + edge.x2) / 3),
            "y": area_weighted_sum(lambda edge: (apex.y + edge.y1 + edge.y2) / 3),
        }
    )
    sign = signum("area") * when(col("ring_no") == 0, 1).otherwise(-1)
    area = F.sum(sign * col("area"))
    return moments.groupBy("taxi_zone_id").agg(
        area.alias("area"),
        *[
            try_divide(F.sum(sign * col(axis)), area).alias(f"centroid_{axis}")
            for axis in "xy"
        ],
    )


def find_zone_neighbors(shapes: DataFrame) -> DataFrame:
    """Return each zone's sorted ``neighbor_ids``: the other zones that share an edge with identical endpoints."""
    edges = extract_zone_edges(shapes).where(
        (col("x1") != col("x2")) | (col("y1") != col("y2"))
    )
    zones_by_edge = edges.groupBy("x1", "y1", "x2", "y2").agg(
        sort_array(collect_set("taxi_zone_id")).alias("zones")
    )
    borders = (
        zones_by_edge.select("zones")
        .distinct()
        .select(explode("zones").alias("taxi_zone_id"), "zones")
    )
    neighbor_ids = array_except(flatten(collect_list("zones")), array("taxi_zone_id"))
    all_zones = union_by_name([borders, shapes.select("taxi_zone_id")])
    return all_zones.groupBy("taxi_zone_id").agg(
        sort_array(neighbor_ids).alias("neighbor_ids")
    )


def _load_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``places``, ``attractions`` and ``pickups`` per zone with places or clean trips; missing totals are null."""
    place_counts = load_zone_counts(spark, data_dir).select(
        "taxi_zone_id", "poi_count_total", "poi_count_culture_attraction"
    )
    pickups = with_pickup_zone(load_clean_trips(spark, data_dir)).select(
        "taxi_zone_id", lit(1).alias("pickups")
    )
    combined = union_by_name(
        [place_counts.toDF("taxi_zone_id", "places", "attractions"), pickups]
    )
    return combined.groupBy("taxi_zone_id").agg(
        *[F.sum(name).alias(name) for name in combined.columns[1:]]
    )


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report places, attractions and pickups per square mile, so zones of different sizes can be compared."""
    totals = _load_zone_totals(spark, data_dir)
    sq_miles = col("area") / SQUARE_FEET_PER_SQUARE_MILE
    densities = [
        try_divide(zero_if_null(name), sq_miles).alias(f"{name}_per_sq_mile")
        for name in totals.columns[1:]
    ]
    zones = compute_zone_areas(load_zones(spark, data_dir).shapes).join(
        totals, "taxi_zone_id", "left"
    )
    return zones.select(
        "taxi_zone_id",
        sq_miles.alias("area_sq_miles"),
        "centroid_x",
        "centroid_y",
        *densities,
    )


def zone_neighbor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's neighbors, with their total attractions and mean pickups."""
    neighbors = find_zone_neighbors(load_zones(spark, data_dir).shapes)
    totals = _load_zone_totals(spark, data_dir).withColumnRenamed(
        "taxi_zone_id", "neighbor"
    )
    return (
        neighbors.withColumn("neighbor", explode_outer("neighbor_ids"))
        .join(totals, "neighbor", "left")
        .groupBy(
            "taxi_zone_id",
            array_join(col("neighbor_ids").cast("array<string>"), ",").alias(
                "neighbor_ids"
            ),
        )
        .agg(
            count("neighbor").alias("neighbors"),
            zero_if_null(F.sum("attractions")).alias("neighbor_attractions"),
            try_divide(zero_if_null(F.sum("pickups")), count("neighbor")).alias(
                "neighbor_mean_pickups"
            ),
        )
        .select(
            "taxi_zone_id",
            "neighbors",
            "neighbor_ids",
            "neighbor_attractions",
            "neighbor_mean_pickups",
        )
    )


def morans_i(panel: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute total trips and Moran's I of trip counts per panel date, using only zones that have a geometry."""
    neighbors = find_zone_neighbors(shapes.where(is_valid_zone("taxi_zone_id")))
    mapped_trips = when(isnotnull("neighbor_ids"), col("trips"))
    date_window = Window.partitionBy("date")
    centered = (
        panel.join(neighbors, "taxi_zone_id", "left")
        .withColumn("trips", mapped_trips)
        .withColumn("deviation", col("trips") - avg("trips").over(date_window))
    )
    # Explode each zone's deviation into a row for itself and each neighbor to avoid a self-join of the panel.
    target_zone_ids = coalesce(
        array_append("neighbor_ids", col("taxi_zone_id")), array("taxi_zone_id")
    )
    is_self = col("receiver") == col("taxi_zone_id")
    zone_stats = (
        centered.withColumn("receiver", explode(target_zone_ids))
        .groupBy("date", "receiver")
        .agg(
            F.sum(when(is_self, col("trips"))).alias("trips"),
            F.sum(when(is_self, col("deviation"))).alias("own"),
            F.sum(when(~is_self, col("deviation"))).alias("around"),
            count_if(~is_self).alias("links"),
        )
    )
    numerator = count("own") * F.sum(col("own") * col("around"))
    denominator = F.sum("links") * F.sum(col("own") * col("own"))
    return zone_stats.groupBy("date").agg(
        zero_if_null(F.sum("trips")).alias("trips"),
        try_divide(numerator, denominator).alias("morans_i"),
    )


def demand_spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily spatial autocorrelation of pickups (Moran's I): near 1 if clustered, near 0 if random."""
    return morans_i(
        load_daily_pickups(spark, data_dir), load_zones(spark, data_dir).shapes
    )


def zone_layer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places assigned to each zone by the projected layer, by the GeoJSON layer and by both.

    Low agreement means the two layers have different boundaries, or one uses an unexpected coordinate system.
    """
    places = materialize(
        load_places(spark, data_dir).select("row_no", "latitude", "longitude")
    )
    layers = [
        load_zones(spark, data_dir),
        read_zone_layer(spark, input_path(data_dir, "zone_geojson")),
    ]
    matches = union_with_source_index(
        (assign_zones(places, layer) for layer in layers), "layer"
    ).groupBy("taxi_zone_id", "row_no")
    layer_flags = matches.agg(
        (F.min("layer") == 1).alias("projected"), (F.max("layer") == 2).alias("geojson")
    )
    shared_count = count_if(col("projected") & col("geojson"))
    return layer_flags.groupBy("taxi_zone_id").agg(
        count_if("projected").alias("projected_places"),
        count_if("geojson").alias("geojson_places"),
        shared_count.alias("shared_places"),
        (shared_count / count("*")).alias("agreement"),
    )
