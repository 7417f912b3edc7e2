from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from citygrain.functions.projections import (
    AlbersEqualArea,
    Ellipsoid,
    Geographic,
    LambertConformalConic,
    Mercator,
    TransverseMercator,
)
from citygrain.sources.coordinate_systems import (
    CITY_CRS,
    UnsupportedCoordinateSystem,
    parse_coordinate_system,
)
from tests.support import well_known_text

CLARKE_1866 = Ellipsoid(6378206.4, 294.9786982)
CONIC_PARAMS = {
    "ellipsoid": CLARKE_1866,
    "latitude_of_origin": 23.0,
    "central_meridian": -96.0,
}


@pytest.mark.parametrize(
    ("system", "degrees", "expected"),
    [
        # Worked examples from Snyder's map projections manual, in metres.
        (
            LambertConformalConic(
                standard_parallel_1=33, standard_parallel_2=45, **CONIC_PARAMS
            ),
            (-75, 35),
            (1894410.9, 1564649.5),
        ),
        (
            AlbersEqualArea(
                standard_parallel_1=29.5, standard_parallel_2=45.5, **CONIC_PARAMS
            ),
            (-75, 35),
            (1885472.7, 1535925.0),
        ),
        (
            Mercator(ellipsoid=CLARKE_1866, central_meridian=-180),
            (-75, 35),
            (11688673.7, 4139145.6),
        ),
        (
            TransverseMercator(
                ellipsoid=CLARKE_1866, central_meridian=-75, scale_factor=0.9996
            ),
            (-73.5, 40.5),
            (127106.5, 4484124.4),
        ),
        (
            parse_coordinate_system("EPSG:3857"),
            (-90, 66.51326044311186),
            (-10018754.17, 10018754.17),
        ),
        (parse_coordinate_system("EPSG:32618"), (-75, 0), (500000, 0)),
        (CITY_CRS, (-74, 40.1666666666667), (984250, 0)),
        (CITY_CRS, (-73.98, 40.75), (989791.457, 212522.519)),
    ],
)
def test_projections_match_reference_coordinates(spark, system, degrees, expected):
    projected = (
        spark.range(1)
        .select(*system.project(*[lit(float(value)) for value in degrees]))
        .first()
    )
    assert tuple(projected) == pytest.approx(expected, abs=0.1)


def test_parses_crs_from_wkt_and_authority_codes():
    city_wkt = well_known_text(
        "Lambert_Conformal_Conic_2SP",
        CITY_CRS.metres_per_unit,
        **{
            name: getattr(CITY_CRS, name)
            for name in (
                "standard_parallel_1",
                "standard_parallel_2",
                "latitude_of_origin",
                "central_meridian",
            )
        },
        False_Easting=984250,
    )
    assert (
        parse_coordinate_system(city_wkt)
        == parse_coordinate_system("urn:ogc:def:crs:EPSG::2263")
        == CITY_CRS
    )
    utm_wkt = well_known_text(
        "Transverse_Mercator",
        1,
        Central_Meridian=-75,
        Scale_Factor=0.9996,
        False_Easting=5e5,
    )
    assert parse_coordinate_system(utm_wkt) == parse_coordinate_system("epsg:26918")
    assert (
        parse_coordinate_system(None)
        == parse_coordinate_system("urn:ogc:def:crs:OGC:1.3:CRS84")
        == Geographic()
    )


@pytest.mark.parametrize(
    "declaration",
    [
        "EPSG:27700",
        "feet",
        well_known_text("Robinson", 1),
        well_known_text("Transverse_Mercator", 1, Azimuth=30),
        well_known_text("Transverse_Mercator", 1).replace("6378137", "6378206.4"),
    ],
)
def test_rejects_unsupported_crs(declaration):
    with pytest.raises(UnsupportedCoordinateSystem):
        parse_coordinate_system(declaration)
