"""Build one fact table per mode from a year of monthly trip files, and quarantine rejected trips."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, isnotnull, lit, substring

from citygrain.functions.arithmetic import zero_if_null, sum_where
from citygrain.jobs.output import Output, publish
from citygrain.operators.columns import conform_to_schema, empty_table, union_by_name
from citygrain.operators.filters import all_not_null
from citygrain.plans.facts import FACT_TYPES, ZONE_DATE, summarize_pickups
from citygrain.plans.trips import mask_rejected_trips, mask_unless, rejected_trips
from citygrain.runtime import materialize, run_concurrently, scratch_path
from citygrain.sources.trips import (
    TRIP_TYPES,
    ZONE_COLUMNS,
    check_months,
    load_trips,
    read_year,
)
from citygrain.study import MODES, YEAR, validate_modes, get_year_months

log = logging.getLogger(__name__)

REJECTED_TYPES = {**TRIP_TYPES, "file_month": "string", "reason": "string"}


def facts_path(output_dir: str, mode: str, year: int) -> str:
    return f"{output_dir}/{mode}_zone_date_{year}.parquet"


def build_raw_facts(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    year: int = YEAR,
    modes: Iterable[str] = ("yellow",),
    allow_missing: bool = False,
    time_format: str | None = None,
) -> dict[str, Output]:
    """Write facts per mode from all trips with a date and zone. Fail on a missing month unless ``allow_missing``."""
    read_trips = partial(
        read_year,
        spark,
        raw_dir,
        year=year,
        allow_missing=allow_missing,
        time_format=time_format,
    )
    return _for_each_mode(
        spark,
        read_trips,
        output_dir,
        year,
        modes,
        clean=False,
        allow_missing=allow_missing,
    )


def build_clean_facts(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    year: int = YEAR,
    modes: Iterable[str] = ("yellow",),
    time_format: str | None = None,
) -> dict[str, Output]:
    """Write facts per mode from the cleaned trips, skipping missing months, and report cleaning metrics."""
    read_trips = partial(
        read_year,
        spark,
        raw_dir,
        year=year,
        allow_missing=True,
        time_format=time_format,
    )
    return _for_each_mode(
        spark, read_trips, output_dir, year, modes, clean=True, allow_missing=True
    )


def _for_each_mode(
    spark: SparkSession,
    read_trips: Callable[[str], DataFrame | None],
    output_dir: str,
    year: int,
    modes: Iterable[str],
    clean: bool,
    allow_missing: bool,
) -> dict[str, Output]:
    def build_mode_facts(mode: str) -> Output | None:
        trips = read_trips(mode)
        if trips is None:
            log.warning("No %s trips of %d; nothing written", mode, year)
            return None
        masked_trips = (
            mask_rejected_trips(trips, year)
            if clean
            else mask_unless(trips, all_not_null(["date", ZONE_COLUMNS[0]]))
        )
        return _publish_facts(
            masked_trips, facts_path(output_dir, mode, year), mode, year, allow_missing
        )

    modes = validate_modes(modes)
    outputs = run_concurrently(
        spark, [partial(build_mode_facts, mode) for mode in modes]
    )
    return {mode: output for mode, output in zip(modes, outputs) if output}


def _publish_facts(
    masked_trips: DataFrame, path: str, mode: str, year: int, allow_missing: bool
) -> Output:
    """Aggregate trips into facts and write them to ``path``.

    A single scan computes the facts, the report metrics and a bitmask of the input's ``file_month`` values, if any.
    """
    has_file_month = "file_month" in masked_trips.columns
    month = substring("file_month", 6, 2).try_cast("int") if has_file_month else lit(0)
    summary = summarize_pickups(
        masked_trips, bit_or(call_function("shiftleft", lit(1), month)).alias("months")
    )
    observation = Observation()
    summary = summary.observe(
        observation,
        zero_if_null(F.sum("trips_pickup")).alias("rows_before"),
        sum_where(isnotnull("date"), "trips_pickup").alias("rows_after"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        bit_or("months").alias("months"),
    )
    facts = summary.where(isnotnull("date")).drop("months")

    def check_month_coverage() -> None:
        month_bitmask = observation.get["months"]
        present_months = [
            label
            for number, label in enumerate(get_year_months(year), 1)
            if month_bitmask >> number & 1
        ]
        check_months(mode, year, present_months, allow_missing)

    if has_file_month and not allow_missing:
        # Validate first, so a missing month fails the job before any output is overwritten.
        facts = materialize(facts)
        check_month_coverage()
    output = publish(facts.sortWithinPartitions(*ZONE_DATE), path)
    if has_file_month and allow_missing:
        check_month_coverage()
    report = {
        name: value for name, value in observation.get.items() if name != "months"
    }
    if report["rows_before"] and not report["rows_after"]:
        log.warning(
            "None of the %s trips counts; are the year and the time format right?", mode
        )
    return output.reporting(report)


def quarantine_trips(trips: DataFrame, path: str, year: int = YEAR) -> Output:
    """Overwrite the table at ``path`` with the rejected trips and their rejection reasons."""
    return publish(conform_to_schema(rejected_trips(trips, year), REJECTED_TYPES), path)


def read_all_mode_facts(
    spark: SparkSession, outputs: Mapping[str, Output]
) -> DataFrame:
    """Union the written facts for all modes into one long-format DataFrame."""
    return union_by_name(
        [empty_table(spark, FACT_TYPES), *[output.table for output in outputs.values()]]
    )


def zone_date_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw daily pickup facts per zone and mode, including other years, invalid zones and refunds."""
    output_dir = scratch_path(spark, "facts")
    return read_all_mode_facts(
        spark,
        build_raw_facts(spark, data_dir, output_dir, modes=MODES, allow_missing=True),
    )


def zone_date_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pickup facts per zone and mode for the trips that pass the cleaning rules."""
    return read_all_mode_facts(
        spark,
        build_clean_facts(spark, data_dir, scratch_path(spark, "facts"), modes=MODES),
    )


def trips_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected trip with its source file and the first cleaning rule it failed."""
    return quarantine_trips(
        load_trips(spark, data_dir), scratch_path(spark, "rejected_trips.parquet")
    ).table
