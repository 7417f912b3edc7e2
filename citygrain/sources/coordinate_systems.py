"""Parse a zone layer's coordinate reference system (CRS) definition into a projection."""

from __future__ import annotations

import dataclasses
import math
import re

from citygrain.functions.projections import (
    GRS80,
    WEB_SPHERE,
    WGS84,
    AlbersEqualArea,
    CoordinateSystem,
    Ellipsoid,
    Geographic,
    LambertConformalConic,
    Mercator,
    TransverseMercator,
)

# Projected CRS of the city's zone layer, in US survey feet (EPSG:2263).
CITY_CRS = LambertConformalConic(
    standard_parallel_1=41.0333333333333,
    standard_parallel_2=40.6666666666667,
    latitude_of_origin=40.1666666666667,
    central_meridian=-74.0,
    false_easting=984250.0,
    metres_per_unit=0.304800609601219,
)


def _utm(
    zone: int, ellipsoid: Ellipsoid, false_northing: float = 0.0
) -> TransverseMercator:
    return TransverseMercator(
        ellipsoid=ellipsoid,
        central_meridian=6.0 * zone - 183,
        scale_factor=0.9996,
        false_easting=500_000.0,
        false_northing=false_northing,
    )


_BY_EPSG_CODE = {
    2263: CITY_CRS,
    3395: Mercator(ellipsoid=WGS84),
    3857: Mercator(ellipsoid=WEB_SPHERE),
    4269: Geographic(),
    4326: Geographic(),
    5070: AlbersEqualArea(
        standard_parallel_1=29.5,
        standard_parallel_2=45.5,
        latitude_of_origin=23.0,
        central_meridian=-96.0,
    ),
    32118: dataclasses.replace(CITY_CRS, false_easting=300_000.0, metres_per_unit=1.0),
    **{26900 + zone: _utm(zone, GRS80) for zone in range(1, 24)},
    **{32600 + zone: _utm(zone, WGS84) for zone in range(1, 61)},
    **{
        32700 + zone: _utm(zone, WGS84, false_northing=10_000_000.0)
        for zone in range(1, 61)
    },
}

# Lowercase projection and parameter names used in well-known text (WKT).
_PROJECTION_METHODS = {
    "albers": AlbersEqualArea,
    "albers_conic_equal_area": AlbersEqualArea,
    "lambert_conformal_conic": LambertConformalConic,
    "lambert_conformal_conic_1sp": LambertConformalConic,
    "lambert_conformal_conic_2sp": LambertConformalConic,
    "mercator": Mercator,
    "mercator_1sp": Mercator,
    "mercator_2sp": Mercator,
    "transverse_mercator": TransverseMercator,
}
_PARAMETER_ALIASES = {
    "latitude_of_center": "latitude_of_origin",
    "longitude_of_center": "central_meridian",
}


class UnsupportedCoordinateSystem(ValueError):
    """Raised instead of guessing the CRS, since points in the wrong CRS silently match the wrong zones or none."""


def parse_coordinate_system(definition: str | None) -> CoordinateSystem:
    """Parse a CRS from an EPSG code, a URN or the WKT of a ``.prj`` file. Defaults to geographic coordinates."""
    text = (definition or "").strip()
    if not text or text.upper().endswith("CRS84"):
        return Geographic()
    epsg_match = re.search(
        r'EPSG(?::[\d.]*)?:(\d+)$|AUTHORITY\["EPSG",\s*"(\d+)"\]\s*\]$',
        text,
        re.IGNORECASE,
    )
    if epsg_match and int(epsg_match[epsg_match.lastindex]) in _BY_EPSG_CODE:
        return _BY_EPSG_CODE[int(epsg_match[epsg_match.lastindex])]
    if text.startswith(("PROJCS", "GEOGCS")):
        return _parse_wkt(text)
    raise UnsupportedCoordinateSystem(f"Unsupported coordinate system: {text}")


def _parse_wkt_entries(text: str, keyword: str) -> list[tuple]:
    """Return the lowercase name and numeric values of each ``KEYWORD["name", number, ...]`` entry."""
    matches = re.findall(
        rf'\b{keyword}\[\s*"([^"]*)"((?:\s*,\s*[-+]?[\d.][-+\d.eE]*)*)', text
    )
    return [
        (name.lower(), *map(float, numbers.split(",")[1:])) for name, numbers in matches
    ]


def _parse_wkt(text: str) -> CoordinateSystem:
    spheroids = _parse_wkt_entries(text, "SPHEROID")
    units = _parse_wkt_entries(text, "UNIT")
    if not spheroids or not units or not math.isclose(units[0][1], math.radians(1)):
        raise UnsupportedCoordinateSystem(
            f"Unsupported coordinate system, not based on degrees: {text}"
        )
    ellipsoid = Ellipsoid(*spheroids[0][1:])
    needs_shift = re.search(r"TOWGS84\[[^\]]*[1-9]", text) or any(
        entry[1] for entry in _parse_wkt_entries(text, "PRIMEM")
    )
    if needs_shift or ellipsoid.semi_major_axis != WGS84.semi_major_axis:
        raise UnsupportedCoordinateSystem(
            f"Unsupported datum, which needs a shift from WGS 84: {text}"
        )
    if text.startswith("GEOGCS"):
        return Geographic()

    method = next((entry[0] for entry in _parse_wkt_entries(text, "PROJECTION")), None)
    params = {
        _PARAMETER_ALIASES.get(name, name): value
        for name, value in _parse_wkt_entries(text, "PARAMETER")
    }
    if method == "mercator_auxiliary_sphere" and not params.pop(
        "auxiliary_sphere_type", 0
    ):
        method, ellipsoid = "mercator", WEB_SPHERE
    if method not in _PROJECTION_METHODS:
        raise UnsupportedCoordinateSystem(f"Unsupported projection: {method}")
    if _PROJECTION_METHODS[method] in (LambertConformalConic, AlbersEqualArea):
        params.setdefault("standard_parallel_1", params.get("latitude_of_origin", 0.0))
        params.setdefault("standard_parallel_2", params["standard_parallel_1"])
    unknown_params = set(params) - {
        field.name for field in dataclasses.fields(_PROJECTION_METHODS[method])
    }
    if unknown_params or len(units) < 2:
        raise UnsupportedCoordinateSystem(
            f"Unsupported parameters or unit for {method}: {text}"
        )
    return _PROJECTION_METHODS[method](
        ellipsoid=ellipsoid, metres_per_unit=units[-1][1], **params
    )
