"""Read polygon shapefiles, the usual format for zone layers. Each file is decoded in an executor task."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import first, lower, regexp_extract

from citygrain.runtime import runs_in_tasks

_POLYGON_TYPES = (5, 15, 25)
_SCHEMA = "feature_no long, properties map<string, string>, polygons array<array<array<struct<x: double, y: double>>>>"


def read_shapefiles(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.shp`` files matching ``path`` into one row per polygon record, with ``.dbf`` attributes as strings."""
    files_df = spark.read.format("binaryFile").load(
        path[: -len(".shp")] + ".{shp,dbf,cpg,SHP,DBF,CPG}"
    )
    stem, suffix = (regexp_extract("path", r"(.*)\.(\w+)$", group) for group in (1, 2))
    layers = (
        files_df.withColumn("kind", lower(suffix))
        .groupBy(stem.alias("stem"))
        .pivot("kind", ["shp", "dbf", "cpg"])
    )
    return layers.agg(first("content")).mapInArrow(_decode_shapefiles, _SCHEMA)


@runs_in_tasks
def _decode_shapefiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    point_type = pa.struct({"x": pa.float64(), "y": pa.float64()})
    schema = pa.schema(
        {
            "feature_no": pa.int64(),
            "properties": pa.map_(pa.string(), pa.string()),
            "polygons": pa.list_(pa.list_(pa.list_(point_type))),
        }
    )
    for layer in (layer for batch in batches for layer in batch.to_pylist()):
        if not (layer["shp"] and layer["dbf"]):
            raise ValueError("A shapefile needs both its .shp and its .dbf file")
        encoding = (layer["cpg"] or b"latin-1").decode("ascii").strip()
        records = enumerate(
            zip(_parse_dbf_records(layer["dbf"], encoding), _parse_rings(layer["shp"])),
            1,
        )
        features = [
            {
                "feature_no": feature_no,
                "properties": properties,
                "polygons": _assemble_polygons(rings),
            }
            for feature_no, (properties, rings) in records
            if rings and properties is not None
        ]
        yield pa.RecordBatch.from_pylist(features, schema)


def _parse_dbf_records(
    dbf_bytes: bytes, encoding: str
) -> Iterator[list[tuple[str, str | None]] | None]:
    """Yield the (name, value) pairs of each dBASE record, or None for a record marked as deleted."""
    num_records, header_size, record_size = struct.unpack_from("<IHH", dbf_bytes, 4)
    descriptor_offsets = range(
        32, 32 + 32 * dbf_bytes[32:header_size:32].index(b"\r"), 32
    )
    names = [
        dbf_bytes[offset : offset + 11].partition(b"\0")[0].decode(encoding)
        for offset in descriptor_offsets
    ]
    record_format = "c" + "".join(
        f"{dbf_bytes[offset + 16]}s" for offset in descriptor_offsets
    )
    for index in range(num_records):
        deletion_flag, *fields = struct.unpack_from(
            record_format, dbf_bytes, header_size + index * record_size
        )
        values = [
            field.decode(encoding, "replace").strip(" \0") or None for field in fields
        ]
        yield None if deletion_flag == b"*" else list(zip(names, values))


def _parse_rings(shp_bytes: bytes) -> Iterator[list[np.ndarray]]:
    """Yield the rings of each record, or an empty list for a non-polygon record."""
    offset = 100
    while offset < len(shp_bytes):
        (num_words,), (shape_type,) = struct.unpack_from(
            ">i", shp_bytes, offset + 4
        ), struct.unpack_from("<i", shp_bytes, offset + 8)
        if shape_type in _POLYGON_TYPES:
            num_parts, num_points = struct.unpack_from("<ii", shp_bytes, offset + 44)
            part_starts = np.frombuffer(shp_bytes, "<i4", num_parts, offset + 52)
            points = np.frombuffer(
                shp_bytes, "<f8", 2 * num_points, offset + 52 + 4 * num_parts
            ).reshape(-1, 2)
            yield np.split(points, part_starts)[1:]
        else:
            yield []
        offset += 8 + 2 * num_words


def _assemble_polygons(rings: list[np.ndarray]) -> list[list[list[tuple]]]:
    """Group rings into polygons.

    Clockwise rings are shells (exterior rings). Any other ring is a hole in the smallest shell that contains most
    of its vertices, or a separate polygon if there is no such shell.
    """
    signed_areas = [
        np.sum(np.diff(ring[:, 0]) * (ring[1:, 1] + ring[:-1, 1])) for ring in rings
    ]
    shell_indices = sorted(
        (index for index, area in enumerate(signed_areas) if area > 0),
        key=signed_areas.__getitem__,
    )
    polygons = {index: [rings[index]] for index in sorted(shell_indices)}
    for index, ring in enumerate(rings):
        if index not in shell_indices:
            parent_index = next(
                (i for i in shell_indices if _fraction_inside(ring, rings[i]) > 0.5),
                index,
            )
            polygons.setdefault(parent_index, []).append(ring)
    return [
        [list(map(tuple, ring)) for ring in polygon] for polygon in polygons.values()
    ]


def _fraction_inside(ring: np.ndarray, shell: np.ndarray) -> float:
    (x1, y1), (x2, y2) = shell[:-1].T, shell[1:].T
    crossings = [
        np.sum(
            ((y1 > y) != (y2 > y))
            & (((x2 - x1) * (y - y1) > (y2 - y1) * (x - x1)) == (y2 > y1))
        )
        for x, y in ring[:-1]
    ]
    return np.mean(np.mod(crossings, 2))
