"""Read zone layers: polygons with an id, in one coordinate system."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    map_contains_key,
    map_keys,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from citygrain.functions.casts import parse_number, to_exact_long, zone_key
from citygrain.functions.geometry import make_point
from citygrain.functions.projections import CoordinateSystem
from citygrain.operators.columns import (
    harmonize_columns,
    resolve_key,
    select_available,
    with_expensive_columns,
)
from citygrain.runtime import materialize
from citygrain.sources import filesystem
from citygrain.sources.catalog import input_path, read_input
from citygrain.sources.coordinate_systems import parse_coordinate_system
from citygrain.sources.files import suffix_of
from citygrain.sources.shapefile import read_shapefiles

ID_COLUMN = "LocationID"

# Polygons and multipolygons nest to different depths, so the coordinates stay text until the type is known.
_FEATURE_SCHEMA = (
    "properties map<string, string>, geometry struct<type: string, coordinates: string>"
)
_COLLECTION_SCHEMA = (
    "crs struct<properties: struct<name: string>>, features array<string>"
)


class ZoneLayer(NamedTuple):
    """Zone geometries and their coordinate reference system (CRS).

    ``shapes`` has ``taxi_zone_id`` and ``polygons``, plus ``zone_name`` and ``borough`` if the source provides them.
    """

    shapes: DataFrame
    system: CoordinateSystem


def shapes_from_table(table: DataFrame) -> DataFrame:
    """Extract zone shapes from a table with ``polygons``. Raises if the id column (case-insensitive) is missing."""
    zones = harmonize_columns(
        resolve_key(table, ID_COLUMN, "taxi_zone_id"), {"zone_name": ("zone",)}
    )
    zones = zones.withColumn(
        "taxi_zone_id",
        zone_key(col("taxi_zone_id"), zones.schema["taxi_zone_id"].dataType),
    )
    return select_available(zones, ["taxi_zone_id", "zone_name", "borough", "polygons"])


def shapes_from_geojson(features: DataFrame) -> DataFrame:
    """Parse zone shapes from rows of ``feature_no`` and ``feature_json``, skipping non-polygon geometries."""
    parsed = with_expensive_columns(
        features, feature=from_json("feature_json", _FEATURE_SCHEMA)
    ).select("feature_no", "feature.*")
    polygon_features = _extract_zone_properties(parsed).where(
        col("geometry.type").isin("Polygon", "MultiPolygon")
    )
    return with_expensive_columns(
        polygon_features, polygons=_parse_polygons(col("geometry"))
    ).drop("geometry")


def _extract_zone_properties(features: DataFrame) -> DataFrame:
    """Replace ``properties`` with zone id, zone name and borough columns. Non-integer ids become null.

    Raises ``ValueError`` if the input is non-empty and no feature has an id property.
    """
    id_keys = F.filter(
        map_keys("properties"), lambda key: lower(key) == ID_COLUMN.lower()
    )
    if features.where(size(id_keys) > 0).isEmpty() and not features.isEmpty():
        raise ValueError(
            f"No feature of the zone layer has a {ID_COLUMN} property, in any case"
        )
    id_key = when(map_contains_key("properties", ID_COLUMN), ID_COLUMN).otherwise(
        get(id_keys, 0)
    )
    columns = {
        "taxi_zone_id": to_exact_long(
            parse_number(try_element_at("properties", id_key))
        ),
        "zone_name": try_element_at("properties", lit("zone")),
        "borough": try_element_at("properties", lit("borough")),
    }
    return features.withColumns(columns).drop("properties")


def _parse_polygons(geometry: Column) -> Column:
    wrapped_polygon = concat(lit("["), geometry["coordinates"], lit("]"))
    multipolygon_json = when(geometry["type"] == "Polygon", wrapped_polygon).otherwise(
        geometry["coordinates"]
    )

    def build_ring(positions: Column) -> Column:
        return transform(
            positions, lambda position: make_point(get(position, 0), get(position, 1))
        )

    polygons = from_json(multipolygon_json, "array<array<array<array<double>>>>")
    return transform(polygons, lambda polygon: transform(polygon, build_ring))


def _strip_suffix(path: str) -> str:
    return path[: len(path) - len(suffix_of(path))]


def layer_file_patterns(path: str) -> list[str]:
    """Return glob patterns for a layer's path and its sidecar files."""
    return [path, _strip_suffix(path) + ".{prj,dbf,cpg,DBF,CPG}"]


def read_declared_crs(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a layer's ``.prj`` sidecar file, or ``None`` if it does not exist."""
    prj_path = f"{_strip_suffix(path)}.prj"
    return (
        filesystem.read_text(spark, prj_path)
        if filesystem.exists(spark, prj_path)
        else None
    )


def read_zone_layer(
    spark: SparkSession, path: str, crs: str | None = None
) -> ZoneLayer:
    """Read a shapefile, GeoJSON, or a Parquet table of polygons or of GeoJSON features.

    Uses ``crs`` if given, then the CRS declared by the layer, and defaults to longitude/latitude in degrees.
    """
    crs_definition = crs or read_declared_crs(spark, path)
    if suffix_of(path) == ".shp":
        return ZoneLayer(
            _extract_zone_properties(materialize(read_shapefiles(spark, path))),
            parse_coordinate_system(crs_definition),
        )
    if suffix_of(path) == ".parquet":
        table = spark.read.parquet(path)
        shapes = (
            shapes_from_geojson(table)
            if "feature_json" in table.columns
            else shapes_from_table(table)
        )
        return ZoneLayer(shapes, parse_coordinate_system(crs_definition))

    collections = spark.read.json(
        path, schema=_COLLECTION_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    if not crs_definition:
        crs_names = [
            row.name
            for row in collections.select("crs.properties.name").distinct().take(2)
        ]
        if len(crs_names) > 1:
            raise ValueError(
                f"The files at {path} declare different coordinate systems: {crs_names}"
            )
        crs_definition = next(iter(crs_names), None)
    features = collections.select(
        posexplode("features").alias("feature_no", "feature_json")
    )
    return ZoneLayer(
        shapes_from_geojson(features), parse_coordinate_system(crs_definition)
    )


def zone_table_crs(spark: SparkSession, data_dir: str) -> str:
    """Return the CRS of ``taxi_zones`` from its ``.prj`` file, defaulting to New York State Plane (EPSG:2263)."""
    return read_declared_crs(spark, input_path(data_dir, "taxi_zones")) or "EPSG:2263"


def load_zones(spark: SparkSession, data_dir: str) -> ZoneLayer:
    shapes = shapes_from_table(read_input(spark, data_dir, "taxi_zones"))
    return ZoneLayer(shapes, parse_coordinate_system(zone_table_crs(spark, data_dir)))


def load_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ``borough`` per zone id, taking the minimum when a zone's shapes have conflicting values."""
    return (
        load_zones(spark, data_dir)
        .shapes.groupBy("taxi_zone_id")
        .agg(F.min("borough").alias("borough"))
    )


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids of zones whose name contains "airport" (case-insensitive)."""
    shapes = load_zones(spark, data_dir).shapes
    return (
        shapes.where(col("zone_name").rlike("(?i)airport"))
        .select("taxi_zone_id")
        .distinct()
    )


def explode_vertices(shapes: DataFrame) -> DataFrame:
    """Return one row per vertex (``x``, ``y``), with 1-based ``polygon_no``, ``ring_no`` and ``vertex_no``."""
    df = shapes.withColumnRenamed("polygons", "piece")
    for index_column in ("polygon_no", "ring_no", "vertex_no"):
        other_columns = [name for name in df.columns if name != "piece"]
        df = df.select(
            *other_columns, posexplode("piece").alias(index_column, "piece")
        ).withColumn(index_column, col(index_column) + 1)
    return df.select("*", "piece.*").drop("piece")


def zone_geojson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vertex of the GeoJSON zone layer, with its feature's typed id, zone name and borough."""
    shapes = shapes_from_geojson(read_input(spark, data_dir, "zone_geojson"))
    return explode_vertices(shapes).withColumnsRenamed(
        {"x": "longitude", "y": "latitude"}
    )
