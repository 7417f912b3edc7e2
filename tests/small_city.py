"""A synthetic twelve-zone city dataset, small enough to verify by brute force, with edge cases in every table."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from citygrain.study import CITY_STATION
from tests.support import DataFolder, rectangle, yellow_trip

ZONES = range(1, 13)
DAYS = [date(2025, 1, 1) + timedelta(days) for days in range(365)]
PLACE_CATEGORIES = {
    "Museum": "museum",
    "Green": "park",
    "Depot": "station",
    "Academy": "school",
    "Towers": None,
}


def build_small_city(path: Path) -> str:
    """Write the dataset, leaving all modes but yellow and fhv empty. A third of the yellow trips share one route."""
    rng = random.Random(7)
    data = DataFolder(path)
    data.deliver(
        "yellow_trips",
        [
            *[_make_yellow_trip(rng) for _ in range(6000)],
            *_make_edge_case_yellow_trips(),
        ],
    )
    data.deliver("fhv_trips", [_make_fhv_trip(rng) for _ in range(400)])
    data.deliver("taxi_zones", [_make_zone(zone) for zone in (*ZONES[:-1], 3)])
    data.deliver(
        "weather_observations",
        [_make_observation(row_no, day, rng) for row_no, day in enumerate(DAYS * 2)],
    )
    places = [_make_place(row_no, rng) for row_no in range(400)]
    data.deliver(
        "poi_places", [*places, (400, None, "Nowhere"), (401, "POINT EMPTY", None)]
    )
    data.deliver(
        "poi_csv_records",
        [_make_duplicate_listing(place, rng) for place in places[::3]],
    )
    return data.path


def _make_yellow_trip(rng: random.Random) -> dict:
    origin, destination = (
        (1, 2) if rng.random() < 1 / 3 else (rng.choice(ZONES), rng.choice(ZONES))
    )
    [day] = rng.choices(DAYS, [3 if day.weekday() >= 5 else 1 for day in DAYS])
    hour = round(rng.gauss(2 * origin, 2)) % 24
    miles = round(rng.uniform(0.2, 9), 2)
    minutes = round(
        (5 + 2 * miles) * (1.6 if 7 <= hour <= 18 else 1) * rng.uniform(0.9, 1.1), 1
    )
    return yellow_trip(
        f"{day} {hour:02d}:30",
        origin,
        destination,
        minutes,
        trip_distance=miles,
        fare_amount=3 * miles,
    )


def _make_edge_case_yellow_trips() -> list[dict]:
    return [
        {"file_month": "2025-01"},
        *[yellow_trip("2025-03-09 02:30", 4, 200, trip_distance=1.0, total_amount=0.0)]
        * 3,
        yellow_trip("2025-12-31 23:59:59", 263, None, trip_distance=0.01),
        yellow_trip(
            "2025-11-02 01:30", 5, 264, trip_distance=float("nan"), fare_amount=1e9
        ),
        yellow_trip("2025-05-05", 6, 7, tpep_dropoff_datetime=None),
        yellow_trip("2025-05-05", 6, 7, minutes=0),
        yellow_trip("2025-05-05", 6, 7, minutes=5000, trip_distance=4000.0),
        yellow_trip("2025-05-05", 0, 7),
        yellow_trip("2025-05-05", 6, 7, fare_amount=-3.0),
    ]


def _make_fhv_trip(rng: random.Random) -> tuple:
    pickup = datetime.fromisoformat(f"{rng.choice(DAYS)} 12:00")
    dropoff = rng.choice(
        [None, pickup - timedelta(minutes=1), *[pickup + timedelta(minutes=20)] * 8]
    )
    origin, destination = rng.choices([None, None, None, 264, 1, 2, 3, 4], k=2)
    return (
        f"{pickup:%Y-%m}",
        None,
        pickup,
        dropoff,
        origin,
        99 if origin == destination == 264 else destination,
    )


def _make_zone(zone: int) -> tuple:
    west = 970_000 + 3000 * zone
    name = "Airport" if zone == 1 else None
    borough = (None, "East", "West")[zone % 3]
    return zone, name, borough, [[rectangle(west, 200_000, west + 3000, 225_000)]]


def _make_observation(row_no: int, day: date, rng: random.Random) -> tuple:
    tmin = rng.randrange(-5, 22)
    prcp = rng.choice(["0", "0", "0", "2.5", "14", "T", "-9999", None])
    return (
        row_no,
        CITY_STATION,
        "unknown" if day.day == 13 else str(day),
        str(tmin + 7),
        str(tmin),
        prcp,
    )


def _make_place(row_no: int, rng: random.Random) -> tuple:
    is_colocated = row_no % 4 == 0
    longitude, latitude = (
        (-73.98, 40.75)
        if is_colocated
        else (rng.uniform(-74.05, -73.9), rng.uniform(40.72, 40.78))
    )
    suffix = rng.choice(list(PLACE_CATEGORIES))
    name = rng.choice(
        [None, "???", *["".join(rng.choices("abcé", k=3)) + f" {suffix}"] * 18]
    )
    return row_no, f"POINT ({longitude} {latitude})", name, PLACE_CATEGORIES[suffix]


def _make_duplicate_listing(place: tuple, rng: random.Random) -> tuple:
    row_no, point, name, _ = place
    return (
        row_no,
        "later.csv",
        "the_geom,FEATURE NAME",
        f"{point},{(name or 'NA')[rng.randrange(4) :]}",
    )
