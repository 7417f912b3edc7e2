"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citygrain.sources import filesystem
from citygrain.sources.catalog import SCHEMAS
from citygrain.sql_definitions import definition, inline_dependencies


def arrow_table(schema: str, records: Iterable) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            r if isinstance(r, dict) else dict(zip(arrow_schema.names, r))
            for r in records
        ],
        arrow_schema,
    )


def table(spark: SparkSession, schema: str, records: Iterable) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(schema, records), StructType.fromDDL(schema)
    )


def evaluate(
    spark: SparkSession, column_fn, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each of ``values``."""
    input_df = table(spark, f"value {data_type}", [(value,) for value in values])
    return (
        input_df.select(column_fn(input_df.value).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so floating-point error cannot misalign compared rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    arrow = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in arrow.columns]))


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual_rows = sorted(rows(result), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def select(data_dir: str | Path, query: str, *dependencies: str) -> list[tuple]:
    """Run a query that depends on the named SQL definitions and return its rows."""
    return rows(
        run_sql(
            data_dir,
            inline_dependencies(
                "".join(f"-- uses: {name}\n" for name in dependencies) + query
            ),
        )
    )


def _sort_table(result: pa.Table) -> pa.Table:
    """Sort by non-float columns first, like ``_row_sort_key``, without converting values to Python objects."""
    non_floats = [
        column for column in result.columns if not pa.types.is_floating(column.type)
    ]
    rounded_floats = [
        column.cast(pa.float32())
        for column in result.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(position): column
            for position, column in enumerate(non_floats + rounded_floats)
        }
    )
    return result.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_tables_match(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for field, actual_col, expected_col in zip(
        expected.schema, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-6,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def assert_matches_sql_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str | Path
) -> None:
    assert_tables_match(result, run_sql(data_dir, definition(name)))


class DataFolder:
    """A data directory of initially empty tables. Each ``deliver`` call appends one Parquet file to a table."""

    def __init__(self, path: Path):
        self.path = str(path)
        for name in SCHEMAS:
            Path(path, f"{name}.parquet").mkdir(parents=True)
            self.deliver(name, [])

    def deliver(self, name: str, records: Iterable | pa.Table) -> None:
        batch = (
            records
            if isinstance(records, pa.Table)
            else arrow_table(SCHEMAS[name], records)
        )
        pq.write_table(
            batch, Path(self.path, f"{name}.parquet", f"{uuid.uuid4().hex}.parquet")
        )


def yellow_trip(
    start: str,
    origin: int | None = 1,
    destination: int | None = 2,
    minutes: float = 10,
    **more,
) -> dict:
    """Build a ``yellow_trips`` row whose ``file_month`` defaults to its pickup month."""
    pickup = datetime.fromisoformat(start)
    return {
        "file_month": start[:7],
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "pulocationid": origin,
        "dolocationid": destination,
        **more,
    }


def ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def rectangle(west: float, south: float, east: float, north: float) -> list[dict]:
    return ring((west, south), (east, south), (east, north), (west, north))


def well_known_text(
    projection: str, metres_per_unit: float, **parameters: float
) -> str:
    """Build the WKT for a projected coordinate system, as stored in a ``.prj`` file."""
    geographic_crs = f'GEOGCS["earth",DATUM["any",SPHEROID["GRS 80",6378137,298.257222101]],UNIT["degree",{math.radians(1)}]]'
    parameters_wkt = "".join(
        f'PARAMETER["{name}",{value}],' for name, value in parameters.items()
    )
    return f'PROJCS["plane",{geographic_crs},PROJECTION["{projection}"],{parameters_wkt}UNIT["unit",{metres_per_unit}]]'


@contextmanager
def moved_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's ``read``, ``shuffled`` and ``wrote`` row counts, populated from the Spark event log on exit."""
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    flush = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    row_counts = Counter()
    flush()
    start_offset = event_log.stat().st_size
    yield row_counts
    flush()
    with event_log.open("rb") as events:
        events.seek(start_offset)
        for task in (
            json.loads(line)
            for line in events
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ):
            row_counts["read"] += task["Task Metrics"]["Input Metrics"]["Records Read"]
            row_counts["shuffled"] += task["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_counts["wrote"] += task["Task Metrics"]["Output Metrics"][
                "Records Written"
            ]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(table_name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to the table, fail the next once its data is written, and expect the block to raise."""
    original_publish = filesystem.publish_text
    allowed_commits = iter(range(after))

    def publish_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if f"/{table_name}/commits/" in path and next(allowed_commits, None) is None:
            raise SimulatedJobFailure("stopped before the commit")
        original_publish(spark, path, text)

    with mock.patch.object(filesystem, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped before the commit"):
            yield


def feature(properties: dict, *polygons: list) -> dict:
    """Build a GeoJSON feature with a Polygon or MultiPolygon geometry."""
    polygon_coords = [
        [[list(point.values()) for point in ring] for ring in polygon]
        for polygon in polygons
    ]
    geometry_type, coordinates = (
        ("Polygon", polygon_coords[0])
        if len(polygon_coords) == 1
        else ("MultiPolygon", polygon_coords)
    )
    return {
        "type": "Feature",
        "properties": properties,
        "geometry": {"type": geometry_type, "coordinates": coordinates},
    }


def write_geojson(path: Path, features: list[dict], **members) -> str:
    path.write_text(
        json.dumps(
            {"type": "FeatureCollection", "features": features, **members}, indent=1
        )
    )
    return str(path)
