"""Default study scope: year, trip modes, zones, bounding box and weather station."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float


YEAR = 2025
MODES = ("yellow", "green", "fhv", "hvfhv")
FIRST_ZONE = 1
LAST_ZONE = 263
CITY_BOUNDING_BOX = BoundingBox(south=40.4, north=41.0, west=-74.3, east=-73.6)
CITY_STATION = "USW00094728"

FIRST_DAY = date(YEAR, 1, 1)
LAST_DAY = date(YEAR, 12, 31)
LAST_TRAINING_DAY = date(YEAR, 10, 31)


def get_year_bounds(year: int) -> tuple[date, date]:
    """Return the first and last date of the year."""
    return date(year, 1, 1), date(year, 12, 31)


def get_year_months(year: int) -> list[str]:
    """Return the twelve months of the year as ``yyyy-MM`` strings."""
    return [f"{year}-{month:02d}" for month in range(1, 13)]


def validate_modes(modes: Iterable[str]) -> list[str]:
    """Return the distinct ``modes`` in input order, raising ``ValueError`` if any is unknown."""
    distinct = list(dict.fromkeys(modes))
    unknown = [mode for mode in distinct if mode not in MODES]
    if unknown:
        raise ValueError(f"Unknown trip modes {unknown}; choose from {list(MODES)}")
    return distinct
