"""The command line: ``python -m citygrain <job> ...``, or ``spark-submit`` with this package's ``__main__.py``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from citygrain.jobs.facts import build_clean_facts, build_raw_facts
from citygrain.jobs.features import build_zone_features
from citygrain.jobs.full_build import RawInputs, build_all
from citygrain.jobs.landing import land_trips
from citygrain.jobs.master import build_master
from citygrain.jobs.output import publish
from citygrain.jobs.weather import build_weather
from citygrain.plans.weather import Thresholds
from citygrain.queries import all_queries
from citygrain.session import build_session
from citygrain.sources.files import FORMATS
from citygrain.sources.places import PlaceColumns
from citygrain.sources.zones import read_zone_layer
from citygrain.study import CITY_STATION, FIRST_DAY, LAST_DAY, MODES, YEAR


def _land(spark: SparkSession, given: argparse.Namespace) -> None:
    """Split the trip tables into one dataset per mode and month."""
    land_trips(spark, given.trips, given.output, given.year, given.modes).show(
        12 * len(MODES), truncate=False
    )


def _facts(spark: SparkSession, given: argparse.Namespace) -> None:
    """Aggregate each mode's monthly trips into daily facts per zone."""
    shared = (spark, given.trips, given.output, given.year, given.modes)
    if given.uncleaned:
        build_raw_facts(*shared, given.allow_missing, given.time_format)
    else:
        build_clean_facts(*shared, given.time_format)


def _features(spark: SparkSession, given: argparse.Namespace) -> None:
    """Count each zone's places by category."""
    zones = read_zone_layer(spark, given.zones, given.zone_system)
    options = {
        "keep_empty_categories": not given.seen_categories_only,
        "multi_line": not given.one_line_records,
    }
    columns = _place_columns(given)
    build_zone_features(
        spark,
        given.places,
        zones,
        given.output,
        columns,
        output_format=given.format,
        **options,
    )


def _weather(spark: SparkSession, given: argparse.Namespace) -> None:
    """Build one station's sanitized, flagged daily weather."""
    thresholds = Thresholds(given.heavy_rain, tuple(given.pleasant))
    build_weather(
        spark,
        given.weather,
        given.output,
        given.station,
        given.start,
        given.end,
        thresholds,
        given.format,
    )


def _master(spark: SparkSession, given: argparse.Namespace) -> None:
    """Join stored facts, features and weather into the master table."""
    formats = {"input_format": given.input_format, "output_format": given.format}
    build_master(
        spark, given.facts, given.features, given.weather, given.output, **formats
    )


def _all(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run the four stages into one folder, reusing those that are finished and whose inputs have not changed."""
    paths = (given.trips, given.places, given.zones, given.weather)
    inputs = RawInputs(
        *paths,
        _place_columns(given),
        given.station,
        given.zone_system,
        given.time_format,
    )
    build_all(
        spark, inputs, given.output, given.year, given.modes, clean=not given.uncleaned
    )


def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run any query on a data folder and write its result."""
    publish(
        all_queries()[given.name](spark, given.data),
        given.output,
        file_format=given.format,
    )


def _place_columns(given: argparse.Namespace) -> PlaceColumns:
    position = (*given.coordinate_columns, given.point_column)
    return PlaceColumns(
        given.name_column, given.category_columns, *position, given.null_name
    )


def _format_option(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--format", choices=FORMATS, help="of the output, whatever its suffix"
    )


def _cleaning_options(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--uncleaned",
        action="store_true",
        help="count every trip that has a date and a zone",
    )
    job.add_argument(
        "--time-format",
        help="Spark pattern of times that are text, if neither ISO nor American",
    )


def _trip_options(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--trips",
        required=True,
        help="folder of monthly files, or of one table per mode",
    )
    job.add_argument("--year", type=int, default=YEAR)
    job.add_argument("--modes", nargs="+", choices=MODES, default=["yellow"])


def _place_options(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--places", required=True, help="CSV file or folder, or Parquet table"
    )
    job.add_argument(
        "--zones", required=True, help="shapefile, GeoJSON or Parquet table"
    )
    job.add_argument(
        "--zone-system", help="such as EPSG:2263, for a layer that declares none"
    )
    job.add_argument("--name-column", default=PlaceColumns.name)
    job.add_argument("--category-columns", nargs="*", default=PlaceColumns.categories)
    job.add_argument(
        "--coordinate-columns",
        nargs=2,
        metavar=("LATITUDE", "LONGITUDE"),
        default=(None, None),
    )
    job.add_argument("--point-column", help="column of text like POINT (-73.98 40.75)")
    job.add_argument("--null-name", help="text to stand for a missing name")


def _weather_options(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--weather",
        required=True,
        help="JSON responses, or a Parquet or CSV table of records",
    )
    job.add_argument("--station", default=CITY_STATION)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="citygrain")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(run, *shared_options, **settings) -> argparse.ArgumentParser:
        job = jobs.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            **settings,
        )
        job.set_defaults(run=run)
        for add_options in shared_options:
            add_options(job)
        job.add_argument("--output", required=True)
        return job

    add(_land, _trip_options)

    facts = add(_facts, _trip_options, _cleaning_options)
    facts.add_argument(
        "--allow-missing",
        action="store_true",
        help="let an uncleaned run skip missing months",
    )

    features = add(_features, _place_options, _format_option)
    features.add_argument(
        "--seen-categories-only",
        action="store_true",
        help="leave out all-zero category columns",
    )
    features.add_argument(
        "--one-line-records",
        action="store_true",
        help="lets many tasks read one large CSV file",
    )

    weather = add(_weather, _weather_options, _format_option)
    weather.add_argument("--start", type=date.fromisoformat, default=FIRST_DAY)
    weather.add_argument("--end", type=date.fromisoformat, default=LAST_DAY)
    weather.add_argument("--heavy-rain", type=float, default=Thresholds().heavy_rain)
    weather.add_argument(
        "--pleasant",
        type=float,
        nargs=2,
        metavar=("LOW", "HIGH"),
        default=Thresholds().pleasant,
    )

    master = add(_master, _format_option)
    master.add_argument(
        "--input-format", choices=FORMATS, help="of all inputs, whatever their suffixes"
    )
    master.add_argument(
        "--facts",
        nargs="+",
        required=True,
        help="where they overlap, the earlier one wins",
    )
    master.add_argument("--features", required=True)
    master.add_argument("--weather", required=True)

    add(_all, _trip_options, _cleaning_options, _place_options, _weather_options)

    queries = all_queries()
    listing = "\n".join(
        f"{name}\n    {inspect.getdoc(queries[name]).splitlines()[0]}"
        for name in sorted(queries)
    )
    query = add(
        _query,
        _format_option,
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("--data", required=True, help="folder of input tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    given = _parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("citygrain").setLevel(logging.INFO)
    given.run(build_session(), given)
