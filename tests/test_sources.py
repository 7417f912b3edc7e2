from __future__ import annotations

import csv
import io
import json
import struct
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citygrain.functions.projections import Geographic
from citygrain.sources.catalog import SCHEMAS
from citygrain.sources.coordinate_systems import CITY_CRS
from citygrain.sources.files import MISSING_TOKENS, read_csv, read_table, write_table
from citygrain.sources.places import (
    CoordinateColumns,
    PlaceColumns,
    listings_from_records,
)
from citygrain.sources.trip_records import harmonize_records
from citygrain.sources.weather import scan_responses
from citygrain.sources.zones import load_zones, read_zone_layer
from citygrain.steps.places import geojson_shapes
from tests.support import assert_rows, feature, rectangle, rows, table, write_geojson


def test_csv_quoting_null_tokens_and_schema_inference(spark, tmp_path):
    path = tmp_path / "table.txt"
    path.write_text('whole,real,"a.b",empty\n1,1.5,"a ""b"",\nc",\nNA, 2 ,null,NA\n')
    df = read_table(spark, str(path))
    assert df.dtypes == [
        ("whole", "bigint"),
        ("real", "double"),
        ("a.b", "string"),
        ("empty", "double"),
    ]
    assert_rows(df, [(1, 1.5, 'a "b",\nc', None), (None, 2.0, None, None)])


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = ["", None, "NA", " padded\t", 'a "b",\nc', "back\\slash", "é青"]
    records = [(text, 1e-7 / 3, date(2025, 3, 9)) for text in texts] + [
        ("x", None, None)
    ]
    path = str(tmp_path / "table.CSV")
    assert_rows(
        write_table(
            table(spark, "text string, number double, day date", records), path
        ),
        records,
    )
    assert_rows(read_csv(spark, path, {"day": "date"}, verbatim=["text"]), records)


@pytest.mark.parametrize(
    ("header", "expected"),
    [
        (["lat", "lon", "geom", "y", "x"], CoordinateColumns("y", "x")),
        (["lat", "lon", "geom", "y"], CoordinateColumns(point="geom")),
        (
            ["Entry Point", "LNG", "lon", "LAT", "latitude"],
            CoordinateColumns("LAT", "LNG"),
        ),
        (
            ["lat", "locations", "Location", "geo_point"],
            CoordinateColumns(point="Location"),
        ),
    ],
)
def test_coordinate_columns_resolve_in_precedence_order(header, expected):
    assert (
        PlaceColumns(latitude="y", longitude="x", point="geom").coordinates_in(header)
        == expected
    )


def test_rejects_header_without_coordinate_columns(spark):
    records = table(
        spark,
        SCHEMAS["poi_csv_records"],
        [(1, "a.csv", "the_geom,lat", "POINT (1 2),2")],
    )
    with pytest.raises(ValueError, match="No coordinate columns"):
        listings_from_records(records, PlaceColumns())


def test_rejects_too_many_distinct_headers_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("citygrain.sources.places.MAX_LAYOUTS", 2)
    records = table(
        spark,
        SCHEMAS["poi_csv_records"],
        [(n, "a.csv", f"lat,lon,c{n}", "1,2") for n in range(3)],
    )
    with pytest.raises(ValueError, match="different headers"):
        listings_from_records(records, PlaceColumns())


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    st.lists(st.text("NA ,\"\n\r\\#'é", max_size=6), min_size=80, max_size=80),
    st.sampled_from([0, csv.QUOTE_ALL]),
)
def test_parses_raw_records_from_python_csv_writer(spark, texts, quoting):
    def to_csv_record(text: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow([text, " 40.7 ", "40.7N", text])
        return buffer.getvalue().removesuffix("\r\n")

    header = '"FEATURE NAME",lat,lon,FACI_DOM,THEME'
    records = [
        (i, "a.csv", header, to_csv_record(text)) for i, text in enumerate(texts)
    ]
    values = [None if text in MISSING_TOKENS else text for text in texts]
    listings = listings_from_records(
        table(spark, SCHEMAS["poi_csv_records"], records), PlaceColumns()
    )
    assert_rows(
        listings,
        [(i, value, [value, None, None], 40.7, None) for i, value in enumerate(values)],
    )


def make_trip_records(spark, *payloads: str):
    records = [(i, "fhv", "2025-05", payload) for i, payload in enumerate(payloads)]
    return harmonize_records(table(spark, SCHEMAS["trip_reissues"], records))


def test_trip_date_falls_back_to_dropoff_only_when_pickup_key_is_absent(spark):
    # Synthetic records; the last two are deliberately malformed.
    trips = make_trip_records(
        spark,
        '{"DropOff_datetime": "2025-05-06T01:00:00", "PUlocationID": " 7 ", "Total_Amount": 5}',
        '{"pickup_datetime": null, "dropoff_datetime": "2025-05-06 01:00:00", "PULocationID": 7.5, "total_amount": 5}',
        '[{"PULocationID": 7}]',
        '{"PULocationID": 7',
    )
    dropoff = datetime(2025, 5, 6, 1)
    expected = [
        (dropoff, dropoff.date(), 7.0, None),
        (dropoff, None, 7.5, 5.0),
        (None,) * 4,
        (None,) * 4,
    ]
    assert_rows(
        trips.select("dropoff_datetime", "date", "pickup_location_id", "total_amount"),
        expected,
    )


def test_rejects_record_keys_mapping_to_same_column(spark):
    with pytest.raises(Exception, match="map to one column: Trip_Miles, trip_distance"):
        make_trip_records(spark, '{"Trip_Miles": 1, "trip_distance": 2}').count()


def test_malformed_responses_are_quarantined_in_full(spark, tmp_path):
    record = '{"STATION": "S", "DATE": "2025-01-02T00:00:00", "TMAX": -1.5, "PRCP": "T", "tmin": "3"}'
    # Synthetic response bodies; all but the first two are deliberately malformed.
    bodies = [
        f"[\n{record},\n{{}}]",
        "[]",
        f"[{record}, {record[:20]}",
        f"[{record}, null]",
        record,
        "",
        None,
    ]
    responses = list(enumerate(bodies))
    path = str(tmp_path / "quarantine.parquet")
    observations = scan_responses(
        table(spark, SCHEMAS["weather_responses"], responses), path
    )
    assert_rows(
        observations,
        [(0, 1, "S", date(2025, 1, 2), -1.5, *[None] * 4), (0, 2, *[None] * 7)],
    )
    assert_rows(spark.read.parquet(path), responses[2:])


def test_reads_geojson_ids_geometries_and_declared_crs(spark, tmp_path):
    square = rectangle(0, 0, 1, 1)
    features = [
        feature({"locationid": 9, "LocationID": "7.0", "zone": "A"}, [square]),
        feature(
            {"LOCATIONID": 8, "locationid": 9, "borough": "B"},
            [square],
            [square, square],
        ),
        feature({"LocationID": 7.5}, [square]),
        {"properties": {"LocationID": 1}, "geometry": None},
        {
            "properties": {"LocationID": 2},
            "geometry": {"type": "Point", "coordinates": [0, 0]},
        },
    ]
    layer = read_zone_layer(spark, write_geojson(tmp_path / "zones.geojson", features))
    assert layer.system == Geographic()
    assert rows(layer.shapes.drop("feature_no")) == [
        (7, "A", None, [[square]]),
        (8, None, "B", [[square], [square, square]]),
        (None, None, None, [[square]]),
    ]
    projected_path = write_geojson(
        tmp_path / "feet.json", features, crs={"properties": {"name": "EPSG:2263"}}
    )
    assert read_zone_layer(spark, projected_path).system == CITY_CRS


def test_geojson_shapes_preserves_geometry_of_each_polygon_feature(spark, tables):
    expected = {}
    for feature_no, feature_json in rows(
        pq.read_table(f"{tables}/zone_geojson.parquet")
    ):
        if geometry := json.loads(feature_json)["geometry"]:
            polygons = (
                [geometry["coordinates"]]
                if geometry["type"] == "Polygon"
                else geometry["coordinates"]
            )
            expected[feature_no] = [
                [[{"x": x, "y": y} for x, y in ring] for ring in polygon]
                for polygon in polygons
            ]
    assert (
        dict(rows(geojson_shapes(spark, tables).select("feature_no", "polygons")))
        == expected
    )


def test_rejects_layer_without_location_ids(spark, tmp_path):
    path = write_geojson(
        tmp_path / "zones.geojson", [feature({"id": 1}, [rectangle(0, 0, 1, 1)])]
    )
    with pytest.raises(ValueError, match="LocationID"):
        read_zone_layer(spark, path)


def write_shapefile(base_path, zones: list[tuple[str, str, list]]) -> None:
    shapes, records = bytes(100), b""
    for record_no, (zone_id, name, rings) in enumerate(zones, 1):
        offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
        coords = [coord for ring in rings for point in ring for coord in point.values()]
        body = struct.pack(
            f"<i32x2i{len(rings)}i{len(coords)}d",
            5,
            len(rings),
            len(coords) // 2,
            *offsets,
            *coords,
        )
        body = body if rings else bytes(4)
        shapes += struct.pack(">ii", record_no, len(body) // 2) + body
        records += b" " + zone_id.encode().rjust(6) + name.encode().ljust(12)
    fields = struct.pack("<11sc4xB15x", b"LocationID", b"N", 6) + struct.pack(
        "<11sc4xB15x", b"zone", b"C", 12
    )
    base_path.with_suffix(".shp").write_bytes(shapes)
    base_path.with_suffix(".dbf").write_bytes(
        struct.pack("<4xIHH20x", len(zones), 97, 19) + fields + b"\r" + records
    )
    base_path.with_suffix(".cpg").write_text("UTF-8")
    base_path.with_suffix(".prj").write_text("EPSG:2263")


def test_shapefile_holes_are_assigned_to_enclosing_ring(spark, tmp_path):
    land = rectangle(0, 0, 10, 10)[::-1]
    island = rectangle(3, 3, 7, 7)[::-1]
    lake = rectangle(2, 2, 8, 8)
    pond = rectangle(4, 4, 5, 5)
    write_shapefile(
        tmp_path / "zones",
        [("7", "Île", [land, pond, island, lake]), ("8", "", []), ("9", "", [land])],
    )
    layer = read_zone_layer(spark, str(tmp_path / "zones.shp"))
    assert layer.system == CITY_CRS
    shapes = layer.shapes.select("taxi_zone_id", "zone_name", "polygons")
    assert rows(shapes) == [
        (7, "Île", [[land, lake], [island, pond]]),
        (9, None, [[land]]),
    ]


def test_published_shapefile_geometries_match_zone_table(spark, data_dir, tmp_path):
    published = (
        pq.read_table(f"{data_dir}/zone_shapefiles.parquet")
        .sort_by("layer_no")
        .to_pylist()[0]
    )
    for extension in ("shp", "dbf", "prj", "cpg"):
        if content := published[extension]:
            (tmp_path / f"zones.{extension}").write_bytes(
                content.encode() if isinstance(content, str) else content
            )
    layers = (
        read_zone_layer(spark, str(tmp_path / "zones.shp")),
        load_zones(spark, data_dir),
    )
    actual, expected = (
        set(map(repr, rows(layer.shapes.select("taxi_zone_id", "polygons"))))
        for layer in layers
    )
    assert actual == expected
