"""Test reports on small datasets with hand-calculated expected results, so validation does not rely on SQL alone."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from citygrain.analysis.demand import zone_demand_spikes
from citygrain.analysis.flows import peak_concurrent_trips, zone_date_net_flow
from citygrain.analysis.geography import (
    demand_spatial_autocorrelation,
    zone_density,
    zone_layer_agreement,
)
from citygrain.analysis.joinability import compare_modes, cast_join_sizes_to_long
from citygrain.analysis.reissues import reissue_trip_changes
from citygrain.analysis.trip_quality import facts_net_of_reversals
from citygrain.analysis.weather_quality import (
    city_temperature_completed,
    weather_gap_fill,
)
from citygrain.study import CITY_STATION
from tests.support import (
    DataFolder,
    assert_rows,
    feature,
    rectangle,
    table,
    yellow_trip,
)

FEET_PER_MILE = 5280


@pytest.fixture
def data(tmp_path) -> DataFolder:
    return DataFolder(tmp_path)


def january(day: int) -> date:
    return date(2025, 1, 1) + timedelta(days=day - 1)


def test_peak_concurrency_excludes_dropoff_instant_and_spans_midnight(spark, data):
    durations = {
        "08:00": 30,
        "08:10": 10,
        "08:20": 10,
        "08:15": 0,
        "23:50": 24 * 60 + 10,
    }
    data.deliver(
        "yellow_trips",
        [
            yellow_trip(f"2025-01-05 {start}", minutes=minutes)
            for start, minutes in durations.items()
        ],
    )
    expected = [
        ("yellow", january(5), 2, datetime(2025, 1, 5, 8, 10)),
        ("yellow", january(6), 1, datetime(2025, 1, 6)),
    ]
    assert_rows(peak_concurrent_trips(spark, data.path), expected)


def test_reversal_cancels_one_matching_charge(spark, data):
    trips = [
        yellow_trip("2025-01-05", fare_amount=fare)
        for fare in (10, 10, -10, 20, -20, -20, 40, -7, None)
    ]
    data.deliver(
        "yellow_trips", [*trips, yellow_trip("2025-01-05", minutes=11, fare_amount=-40)]
    )
    assert_rows(
        facts_net_of_reversals(spark, data.path),
        [(january(5), 1, "yellow", 5, 2, 3, (10 + 40) / 2)],
    )


def test_net_flow_counts_dropoffs_by_dropoff_date_in_valid_zones(spark, data):
    routes = [("23:55", 1, 2), ("10:00", 1, 264), ("10:00", 2, 1)]
    data.deliver(
        "yellow_trips",
        [yellow_trip(f"2025-12-31 {start}", *zones) for start, *zones in routes],
    )
    dec_31 = date(2025, 12, 31)
    jan_1 = date(2026, 1, 1)
    expected = [
        (dec_31, 1, "yellow", 2, 1, -1),
        (dec_31, 2, "yellow", 1, 0, -1),
        (jan_1, 2, "yellow", 0, 1, 1),
    ]
    assert_rows(zone_date_net_flow(spark, data.path), expected)


def test_spatial_autocorrelation_of_three_zones_in_a_line(spark, data):
    data.deliver(
        "taxi_zones",
        [(zone, None, None, [[rectangle(zone, 0, zone + 1, 1)]]) for zone in (1, 2, 3)],
    )
    data.deliver(
        "yellow_trips",
        [yellow_trip(f"2025-01-0{zone}", zone) for zone in (1, 2, 9)] * 3,
    )
    # Deviations from the mean trip count are (2, -1, -1) on the first day and (-1, 2, -1) on the second.
    expected = [(january(1), 3, 3 / 4 * -2 / 6), (january(2), 3, 3 / 4 * -8 / 6)]
    expected += [(january(day), 0, None) for day in range(3, 366)]
    assert_rows(demand_spatial_autocorrelation(spark, data.path), expected)


def test_zone_density_excludes_polygon_holes(spark, data):
    west, south = 880_000, 100_000

    def make_square(low: int, high: int) -> list[dict]:
        return rectangle(
            west + low * FEET_PER_MILE,
            south + low * FEET_PER_MILE,
            west + high * FEET_PER_MILE,
            south + high * FEET_PER_MILE,
        )

    data.deliver(
        "taxi_zones", [(1, None, None, [[make_square(0, 40), make_square(1, 11)]])]
    )
    data.deliver(
        "poi_places",
        [(1, "POINT (-74 40.7)", "A", "museum"), (2, "POINT (-74 40.7)", "B", "shop")],
    )
    data.deliver("yellow_trips", [yellow_trip("2025-01-05")] * 3)
    centroid_offset = FEET_PER_MILE * (1600 * 20 - 100 * 6) / 1500
    expected = (
        1,
        1500.0,
        west + centroid_offset,
        south + centroid_offset,
        2 / 1500,
        1 / 1500,
        3 / 1500,
    )
    assert_rows(zone_density(spark, data.path), [expected])


def test_gap_fill_forward_fills_temperature_per_station(spark, data):
    readings = [
        ("A", 1, None, None),
        ("A", 2, "10", "0"),
        ("A", 4, "0", "9"),
        ("A", 5, "4", "2"),
        ("B", 3, "30", "20"),
    ]
    records = [
        (i, station, str(january(day)), *values)
        for i, (station, day, *values) in enumerate(readings)
    ]
    data.deliver("weather_observations", records)
    expected = [
        ("A", january(1), True, None, None, None),
        ("A", january(2), True, 5.0, january(2), 0),
        ("A", january(3), False, 5.0, january(2), 1),
        ("A", january(4), True, 5.0, january(2), 2),
        ("A", january(5), True, 3.0, january(5), 0),
        ("B", january(3), True, 25.0, january(3), 0),
    ]
    assert_rows(weather_gap_fill(spark, data.path), expected)


def test_demand_spikes_use_separate_baseline_per_day_type(spark, data):
    # Weekends have 20 trips on Saturdays and 24 on Sundays: a median of 22 and a spread of 2. Weekdays have no trips.
    trip_counts = {
        day: 20 + 4 * (january(day).weekday() - 5)
        for day in range(1, 366)
        if january(day).weekday() >= 5
    }
    trip_counts |= {4: 12, 5: 31, 6: 5, 7: 4}
    data.deliver(
        "yellow_trips",
        [
            yellow_trip(str(january(day)))
            for day, n in trip_counts.items()
            for _ in range(n)
        ],
    )
    data.deliver(
        "weather_observations",
        [(1, CITY_STATION, "2025-01-04", None, None, "8", None, "90")],
    )
    expected = [
        (january(4), 1, 12, 22.0, -5.0, 8.0, 90.0),
        (january(6), 1, 5, 0.0, 5.0, None, None),
    ]
    assert_rows(zone_demand_spikes(spark, data.path), expected)


def test_imputes_missing_temperature_from_most_consistent_station_with_bias_correction(
    spark, data
):
    readings = [(CITY_STATION, day, day) for day in range(1, 31)] + [
        ("brief", day, day) for day in (1, 31, 33)
    ]
    readings += [("steady", day, day + 4) for day in range(1, 32)]
    readings += [("noisy", day, day + (-1) ** day) for day in range(1, 33)]
    records = [
        (i, station, str(january(day)), str(temp), str(temp))
        for i, (station, day, temp) in enumerate(readings)
    ]
    data.deliver("weather_observations", records)
    expected = [
        (january(day), float(day), False, CITY_STATION, 0.0) for day in range(1, 31)
    ]
    expected += [
        (january(31), 31.0, True, "steady", 0.0),
        (january(32), 33.0, True, "noisy", 1.0),
    ]
    expected += [(january(day), None, None, None, None) for day in range(33, 366)]
    assert_rows(city_temperature_completed(spark, data.path), expected)


def test_zone_layers_disagree_where_boundaries_differ(spark, data):
    def make_zones(boundary_lon: float) -> list[tuple]:
        return [
            (1, [rectangle(-74.2, 40.6, boundary_lon, 40.8)]),
            (2, [rectangle(boundary_lon, 40.6, -73.7, 40.8)]),
        ]

    Path(data.path, "taxi_zones.prj").write_text("EPSG:4326")
    data.deliver(
        "taxi_zones",
        [(zone, None, None, [polygon]) for zone, polygon in make_zones(-74)],
    )
    data.deliver(
        "zone_geojson",
        [
            (zone, json.dumps(feature({"LocationID": zone}, polygon)))
            for zone, polygon in make_zones(-73.9)
        ],
    )
    data.deliver(
        "poi_places",
        [
            (i, f"POINT ({lon} 40.7)")
            for i, lon in enumerate((-74.1, -73.95, -73.8, -73.75))
        ],
    )
    assert_rows(
        zone_layer_agreement(spark, data.path),
        [(1, 1, 2, 1, 1 / 2), (2, 3, 2, 2, 2 / 3)],
    )


def test_change_in_any_reissued_column_counts_as_correction(spark, data):
    start = datetime(2025, 1, 5, 12)
    end = datetime(2025, 1, 5, 12, 10)
    base_trip = {"pickup_datetime": start, "dropoff_datetime": end, "dolocationid": 2}
    hvfhv_trips = [
        {**base_trip, "pulocationid": zone, "base_passenger_fare": 10}
        for zone in (1, 2, 3, 4)
    ]
    data.deliver(
        "hvfhv_trips",
        [{**trip, "file_month": "2025-01", "tips": 3} for trip in hvfhv_trips],
    )
    data.deliver(
        "yellow_trips", [yellow_trip(str(start), fare_amount=8, total_amount=9)] * 2
    )

    changes = [
        {},
        {"base_passenger_fare": -500},
        {"pickup_datetime": end},
        {"pulocationid": 5},
    ]
    reissued = [("hvfhv", trip | change) for trip, change in zip(hvfhv_trips, changes)]
    reissued += [
        ("yellow", {**base_trip, "pulocationid": 1, "total_amount": total})
        for total in (9, 11)
    ]
    records = [
        (i, mode, "2025-01", json.dumps(trip, default=str))
        for i, (mode, trip) in enumerate(reissued)
    ]
    data.deliver("trip_reissues", records)
    expected = [
        ("hvfhv", "2025-01", 4, 4, 1, 2, 1, 1),
        ("yellow", "2025-01", 2, 2, 1, 1, 0, 0),
    ]
    assert_rows(reissue_trip_changes(spark, data.path), expected)


def test_large_join_sizes_are_exact_and_raise_on_long_overflow(spark):
    schema = "grain string, key long, yellow long, green long, fhv long, hvfhv long"
    counts_df = table(
        spark,
        schema,
        [("zone", 1, 4 * 10**9, 5 * 10**9, None, None), ("zone", 2, 3, 7, None, None)],
    )
    comparison_df = compare_modes(counts_df).where("shared_keys > 0")
    assert_rows(
        comparison_df,
        [("zone", "green", "yellow", 2, 2, 2, 20 * 10**18 + 21, 20 * 10**18)],
    )
    with pytest.raises(
        Exception, match="green and yellow by zone has 20000000000000000021 rows"
    ):
        cast_join_sizes_to_long(comparison_df).collect()
