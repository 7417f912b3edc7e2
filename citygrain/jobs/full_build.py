"""Run all four pipeline stages, from raw inputs to the master table, as one resumable job."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citygrain.jobs.facts import build_clean_facts, build_raw_facts, facts_path
from citygrain.jobs.features import build_zone_features
from citygrain.jobs.master import build_master
from citygrain.jobs.output import Output, publish
from citygrain.jobs.weather import build_weather
from citygrain.operators.columns import empty_table
from citygrain.plans.facts import FACT_KEYS, FACT_TYPES
from citygrain.plans.master import MEAN_COLUMNS_BY_MODE
from citygrain.runtime import run_concurrently, scratch_path
from citygrain.sources import filesystem
from citygrain.sources.catalog import input_path
from citygrain.sources.places import TABLE_COLUMNS, PlaceColumns
from citygrain.sources.trips import year_pattern
from citygrain.sources.zones import layer_file_patterns, read_zone_layer, zone_table_crs
from citygrain.study import CITY_STATION, MODES, YEAR, validate_modes, get_year_bounds

log = logging.getLogger(__name__)

# Written to a stage's output directory on completion. Spark readers skip files that start with an underscore.
_STAGE_MANIFEST = "_stage.json"


@dataclass(frozen=True)
class RawInputs:
    trips_dir: str
    places_path: str
    zones_path: str
    weather_path: str
    place_columns: PlaceColumns = PlaceColumns()
    station: str = CITY_STATION
    zone_system: str | None = None
    time_format: str | None = None

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> RawInputs:
        paths = [
            input_path(data_dir, table)
            for table in ("poi_places", "taxi_zones", "weather_observations")
        ]
        return cls(
            data_dir, *paths, TABLE_COLUMNS, zone_system=zone_table_crs(spark, data_dir)
        )


def build_all(
    spark: SparkSession,
    inputs: RawInputs,
    output_dir: str,
    year: int = YEAR,
    modes: Iterable[str] = ("yellow",),
    clean: bool = False,
) -> DataFrame:
    """Write facts, features and weather to ``output_dir`` concurrently, then build the master table from them.

    A rerun into the same directory reuses a stage only if it completed with the same arguments and input files.
    Missing months are skipped with a warning. The master table includes the mean columns available for each mode.
    """
    fact_paths = {
        mode: facts_path(output_dir, mode, year) for mode in validate_modes(modes)
    }
    features_path = f"{output_dir}/poi_zone_features.parquet"
    weather_path = f"{output_dir}/weather_{year}.csv"
    master_path = f"{output_dir}/zone_date_master_{year}.parquet"

    def write_facts(mode: str) -> Output:
        build_facts = (
            build_clean_facts if clean else partial(build_raw_facts, allow_missing=True)
        )
        outputs = build_facts(
            spark,
            inputs.trips_dir,
            output_dir,
            year,
            [mode],
            time_format=inputs.time_format,
        )
        default_schema = {
            name: FACT_TYPES[name]
            for name in (*FACT_KEYS, "trips_pickup", *MEAN_COLUMNS_BY_MODE[mode])
        }
        return outputs.get(mode) or publish(
            empty_table(spark, default_schema), fact_paths[mode]
        )

    def write_features() -> Output:
        zones = read_zone_layer(spark, inputs.zones_path, inputs.zone_system)
        return build_zone_features(
            spark, inputs.places_path, zones, features_path, inputs.place_columns
        )

    def write_weather() -> Output:
        return build_weather(
            spark,
            inputs.weather_path,
            weather_path,
            inputs.station,
            *get_year_bounds(year),
        )

    feature_inputs = [inputs.places_path, *layer_file_patterns(inputs.zones_path)]
    trip_arguments = [clean, inputs.time_format]
    stages = [
        _Stage(
            features_path,
            feature_inputs,
            [inputs.place_columns, inputs.zone_system],
            write_features,
        ),
        _Stage(weather_path, [inputs.weather_path], [inputs.station], write_weather),
        *[
            _Stage(
                path,
                [year_pattern(inputs.trips_dir, mode, year)],
                trip_arguments,
                partial(write_facts, mode),
            )
            for mode, path in fact_paths.items()
        ],
    ]
    _, _, *fact_schemas = run_concurrently(
        spark, [partial(stage.ensure, spark) for stage in stages]
    )
    pairs = sorted(
        (name, mode)
        for mode, schema in zip(fact_paths, fact_schemas)
        for name in schema.names
        if name not in FACT_KEYS
    )
    write_master = partial(
        build_master,
        spark,
        list(fact_paths.values()),
        features_path,
        weather_path,
        master_path,
        pairs,
    )
    master_schema = _Stage(
        master_path, [stage.output for stage in stages], pairs, write_master
    ).ensure(spark)
    return spark.read.schema(master_schema).parquet(master_path)


@dataclass(frozen=True)
class _Stage:
    output: str
    inputs: Sequence[str]
    arguments: Sequence
    write: Callable[[], Output]

    def ensure(self, spark: SparkSession) -> StructType:
        """Run the stage unless it already completed with the same inputs and arguments. Return the output schema."""
        input_files = [
            filesystem.describe_files(spark, pattern) for pattern in self.inputs
        ]
        fingerprint = hashlib.sha256(
            json.dumps([self.arguments, input_files], default=vars).encode()
        ).hexdigest()
        manifest_path = f"{self.output}/{_STAGE_MANIFEST}"
        is_complete = filesystem.exists(spark, manifest_path) and filesystem.exists(
            spark, f"{self.output}/_SUCCESS"
        )
        manifest = (
            json.loads(filesystem.read_text(spark, manifest_path))
            if is_complete
            else {}
        )
        if manifest.get("made_from") == fingerprint:
            log.info("Reusing %s", self.output)
        else:
            manifest = {
                "made_from": fingerprint,
                "schema": self.write().table.schema.jsonValue(),
            }
            filesystem.publish_text(spark, manifest_path, json.dumps(manifest))
        return StructType.fromJson(manifest["schema"])


def yellow_master_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the minimal end-to-end pipeline, building the master table from uncleaned yellow taxi trips."""
    return build_all(
        spark, RawInputs.of_folder(spark, data_dir), scratch_path(spark, "processed")
    )


def zone_date_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table by date and zone from all modes' cleaned facts, zone features and daily weather."""
    inputs = RawInputs.of_folder(spark, data_dir)
    return build_all(
        spark, inputs, scratch_path(spark, "processed"), modes=MODES, clean=True
    )
