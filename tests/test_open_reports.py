"""Sanity checks for reports that have no single correct result."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from citygrain.analysis.join_discovery import join_path_discovery
from citygrain.analysis.tourism_score import (
    WEIGHTS,
    compute_tourism_scores,
    zone_tourism_score,
)
from citygrain.plans.features import zone_counts
from citygrain.plans.places import (
    ATTRACTION_CATEGORY,
    poi_reprojected,
    poi_reprojected_any_system,
)
from citygrain.plans.trips import load_clean_trips
from citygrain.plans.weather import load_city_weather
from citygrain.sources.coordinate_systems import UnsupportedCoordinateSystem
from tests.support import (
    DataFolder,
    assert_rows,
    rectangle,
    rows,
    select,
    table,
    well_known_text,
    yellow_trip,
)


def test_join_discovery_finds_master_table_join_keys(spark, data_dir):
    top_join_paths = {
        (path.left_table, path.right_table): (
            path.left_key,
            path.right_key,
            path.read_as,
        )
        for path in join_path_discovery(spark, data_dir)
        .where("path_rank = 1")
        .collect()
    }
    spatial_key = "the_geom -> taxi_zones.locationid"
    assert top_join_paths["hvfhv_trips", "taxi_zones"] == (
        "pulocationid",
        "locationid",
        "number",
    )
    assert top_join_paths["hvfhv_trips", "poi_places"] in [
        (key, spatial_key, "number") for key in ("pulocationid", "dolocationid")
    ]
    assert top_join_paths["hvfhv_trips", "weather_observations"][1:] == (
        "obs_date",
        "date",
    )
    assert top_join_paths["poi_places", "taxi_zones"][0].startswith(
        "the_geom -> taxi_zones."
    )


def test_tourism_scores_cover_every_zone_date_and_stay_in_range(spark, tables):
    scores_df = zone_tourism_score(spark, tables)
    expected_counts = select(
        tables,
        "SELECT date, taxi_zone_id, count(*) FROM kept_trips GROUP BY ALL",
        "kept_trips",
    )
    assert_rows(scores_df.select("date", "taxi_zone_id", "trips"), expected_counts)
    shares_df = scores_df.select(
        "tourism_score", "zone_score", *[f"{name}_share" for name in WEIGHTS]
    )
    assert all(0 <= value <= 1 for row in rows(shares_df) for value in row)


def test_saturday_museum_trips_outrank_morning_commutes(spark, tmp_path):
    museum_zone = 1
    residential_zone = 2
    airport_zone = 3
    data = DataFolder(tmp_path)
    trips = [
        ("2025-06-07 14:00", museum_zone, airport_zone),
        ("2025-06-09 08:00", museum_zone, residential_zone),
        ("2025-06-09 08:00", residential_zone, residential_zone),
    ]
    data.deliver("yellow_trips", [yellow_trip(*trip) for trip in trips] * 30)
    places_df = table(
        spark,
        "taxi_zone_id long, poi_category string",
        [(museum_zone, ATTRACTION_CATEGORY), (residential_zone, "other")] * 50,
    )
    scores_df = compute_tourism_scores(
        load_clean_trips(spark, data.path),
        zone_counts(places_df),
        table(spark, "taxi_zone_id long", [(airport_zone,)]),
        load_city_weather(spark, data.path),
    )
    saturday = date(2025, 6, 7)
    monday = date(2025, 6, 9)
    expected = [
        (saturday, museum_zone, 1, 1, 1),
        (monday, museum_zone, 1, 2, 1),
        (monday, residential_zone, 2, 1, 2),
    ]
    assert_rows(
        scores_df.select(
            "date", "taxi_zone_id", "rank_on_date", "rank_in_zone", "zone_rank"
        ),
        expected,
    )


def test_places_are_reprojected_to_zone_layer_crs(spark, tmp_path):
    data = DataFolder(tmp_path)
    data.deliver("poi_places", [(1, "POINT (-74 40.5)"), (2, "POINT (-74 40.9)")])
    data.deliver("taxi_zones", [(1, None, None, [[rectangle(900, -100, 1100, 100)]])])
    projection_params = {
        "central_meridian": -74,
        "latitude_of_origin": 40.5,
        "false_easting": 1000,
    }
    Path(data.path, "taxi_zones.prj").write_text(
        well_known_text("Transverse_Mercator", 1, **projection_params)
    )
    origin_row, north_row = sorted(rows(poi_reprojected_any_system(spark, data.path)))
    assert origin_row == (
        1,
        "TransverseMercator",
        1000,
        pytest.approx(0, abs=1e-6),
        True,
    )
    assert north_row == (
        2,
        "TransverseMercator",
        1000,
        pytest.approx(44_420, abs=5),
        False,
    )
    with pytest.raises(UnsupportedCoordinateSystem):
        poi_reprojected(spark, data.path, "EPSG:27700")
