"""Map projections from geographic to planar coordinates, as column expressions.

Uses the ellipsoidal formulas from Snyder, *Map Projections: A Working Manual* (USGS, 1987), and for the
transverse Mercator the series of Krüger as given by Karney (Journal of Geodesy, 2011). No datum shift is applied.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, radians, rint, sin


@dataclass(frozen=True)
class Ellipsoid:
    """A reference ellipsoid. For methods that take ``lib``, pass ``math`` for floats or ``F`` for columns."""

    semi_major_axis: float
    inverse_flattening: float

    @property
    def eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    def parallel_radius(self, latitude: float) -> float:
        """Return the radius of a parallel, in units of the semi-major axis."""
        phi = math.radians(latitude)
        return math.cos(phi) / math.sqrt(1 - (self.eccentricity * math.sin(phi)) ** 2)

    def isometric_latitude(self, latitude, lib=math):
        e = self.eccentricity
        sin_phi = lib.sin(lib.radians(latitude))
        return lib.atanh(sin_phi) - e * lib.atanh(e * sin_phi)

    def zone_area(self, latitude, lib=math):
        """Return the area between the equator and a parallel, in units of pi times the squared semi-major axis."""
        e = self.eccentricity
        sin_phi = lib.sin(lib.radians(latitude))
        return (1 - e * e) * (
            sin_phi / (1 - e * e * sin_phi * sin_phi) + lib.atanh(e * sin_phi) / e
        )


GRS80 = Ellipsoid(6378137.0, 298.257222101)
WGS84 = Ellipsoid(6378137.0, 298.257223563)
WEB_SPHERE = Ellipsoid(6378137.0, math.inf)


class CoordinateSystem(ABC):
    @abstractmethod
    def project(self, longitude: Column, latitude: Column) -> tuple[Column, Column]:
        """Project a longitude and latitude in degrees to x and y."""


@dataclass(frozen=True)
class Geographic(CoordinateSystem):
    """An unprojected coordinate system that returns longitude and latitude unchanged."""

    def project(self, longitude: Column, latitude: Column) -> tuple[Column, Column]:
        return longitude, latitude


@dataclass(frozen=True, kw_only=True)
class Projected(CoordinateSystem):
    """A projected coordinate system with its own origin and unit. False easting and northing are in that unit."""

    ellipsoid: Ellipsoid = GRS80
    central_meridian: float = 0.0
    latitude_of_origin: float = 0.0
    false_easting: float = 0.0
    false_northing: float = 0.0
    scale_factor: float = 1.0
    metres_per_unit: float = 1.0

    def project(self, longitude: Column, latitude: Column) -> tuple[Column, Column]:
        offset = longitude - self.central_meridian
        x, y = self._on_unit_ellipsoid(
            radians(offset - 360 * rint(offset / 360)), latitude
        )
        scale = (
            self.scale_factor * self.ellipsoid.semi_major_axis / self.metres_per_unit
        )
        return self.false_easting + scale * x, self.false_northing + scale * y

    @abstractmethod
    def _on_unit_ellipsoid(
        self, delta_lon: Column, latitude: Column
    ) -> tuple[Column, Column]:
        """Return x and y in semi-major axis units for a point ``delta_lon`` radians east of the central meridian."""


@dataclass(frozen=True, kw_only=True)
class LambertConformalConic(Projected):
    standard_parallel_1: float
    standard_parallel_2: float

    def _on_unit_ellipsoid(
        self, delta_lon: Column, latitude: Column
    ) -> tuple[Column, Column]:
        lat1 = self.standard_parallel_1
        lat2 = self.standard_parallel_2
        parallel_radius = self.ellipsoid.parallel_radius
        isometric_lat = self.ellipsoid.isometric_latitude
        if lat1 == lat2:
            n = math.sin(math.radians(lat1))  # Cone constant, in Snyder's notation.
        else:
            n = math.log(parallel_radius(lat1) / parallel_radius(lat2)) / (
                isometric_lat(lat2) - isometric_lat(lat1)
            )

        def polar_radius(lat, lib):
            return (
                parallel_radius(lat1)
                / n
                * lib.exp(n * (isometric_lat(lat1) - isometric_lat(lat, lib)))
            )

        return _conic_to_cartesian(
            polar_radius(latitude, F),
            n * delta_lon,
            polar_radius(self.latitude_of_origin, math),
        )


@dataclass(frozen=True, kw_only=True)
class AlbersEqualArea(Projected):
    standard_parallel_1: float
    standard_parallel_2: float

    def _on_unit_ellipsoid(
        self, delta_lon: Column, latitude: Column
    ) -> tuple[Column, Column]:
        lat1 = self.standard_parallel_1
        lat2 = self.standard_parallel_2
        parallel_radius = self.ellipsoid.parallel_radius
        zone_area = self.ellipsoid.zone_area
        if lat1 == lat2:
            n = math.sin(math.radians(lat1))  # Cone constant, in Snyder's notation.
        else:
            n = (parallel_radius(lat1) ** 2 - parallel_radius(lat2) ** 2) / (
                zone_area(lat2) - zone_area(lat1)
            )

        def polar_radius(lat, lib):
            return (
                lib.sqrt(
                    parallel_radius(lat1) ** 2
                    + n * (zone_area(lat1) - zone_area(lat, lib))
                )
                / n
            )

        return _conic_to_cartesian(
            polar_radius(latitude, F),
            n * delta_lon,
            polar_radius(self.latitude_of_origin, math),
        )


@dataclass(frozen=True, kw_only=True)
class Mercator(Projected):
    standard_parallel_1: float = 0.0

    def _on_unit_ellipsoid(
        self, delta_lon: Column, latitude: Column
    ) -> tuple[Column, Column]:
        parallel_radius = self.ellipsoid.parallel_radius(self.standard_parallel_1)
        return (
            parallel_radius * delta_lon,
            parallel_radius * self.ellipsoid.isometric_latitude(latitude, F),
        )


@dataclass(frozen=True, kw_only=True)
class TransverseMercator(Projected):
    """Transverse Mercator projection, accurate to about a millimetre within 3,000 km of the central meridian."""

    def _on_unit_ellipsoid(
        self, delta_lon: Column, latitude: Column
    ) -> tuple[Column, Column]:
        x, y = self._from_equator(delta_lon, latitude, F)
        return x, y - self._from_equator(0.0, self.latitude_of_origin, math)[1]

    def _from_equator(self, delta_lon, latitude, lib):
        n = 1 / (2 * self.ellipsoid.inverse_flattening - 1)
        rectifying_radius = (1 + n**2 / 4 + n**4 / 64) / (1 + n)
        coefficients = {
            2: n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16,
            4: 13 * n**2 / 48 - 3 * n**3 / 5,
            6: 61 * n**3 / 240,
        }
        isometric_lat = self.ellipsoid.isometric_latitude(latitude, lib)
        xi = lib.atan2(lib.sinh(isometric_lat), lib.cos(delta_lon))
        eta = lib.atanh(lib.sin(delta_lon) / lib.cosh(isometric_lat))
        x = eta + sum(
            alpha * lib.cos(k * xi) * lib.sinh(k * eta)
            for k, alpha in coefficients.items()
        )
        y = xi + sum(
            alpha * lib.sin(k * xi) * lib.cosh(k * eta)
            for k, alpha in coefficients.items()
        )
        return rectifying_radius * x, rectifying_radius * y


def _conic_to_cartesian(
    radius: Column, angle: Column, origin_radius: float
) -> tuple[Column, Column]:
    return radius * sin(angle), origin_radius - radius * cos(angle)
