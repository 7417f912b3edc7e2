"""Land raw trips as one Parquet dataset per mode and month."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from citygrain.operators.columns import literal_table
from citygrain.runtime import run_concurrently, scratch_path
from citygrain.sources import filesystem
from citygrain.sources.files import write_table
from citygrain.sources.trips import check_months, load_trip_tables, monthly_file_name
from citygrain.study import MODES, YEAR, get_year_months

_REPORT_SCHEMA = "trip_mode string, file_month string, file_name string, status string, row_count bigint"


def land_trips(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str,
    year: int = YEAR,
    modes: Iterable[str] = ("yellow",),
) -> DataFrame:
    """Copy each mode's monthly data unchanged to ``raw_dir`` and return a status report for all twelve months.

    A rerun overwrites each month. Empty months are skipped with a warning.
    """
    tables = load_trip_tables(spark, data_dir, modes)
    counts = run_concurrently(
        spark,
        [
            partial(land_mode, table, raw_dir, mode, year)
            for mode, table in tables.items()
        ],
    )
    report_rows = [
        (
            mode,
            month,
            monthly_file_name(mode, month),
            "landed" if row_count else "missing",
            row_count,
        )
        for mode, counts_by_month in zip(tables, counts)
        for month, row_count in counts_by_month.items()
    ]
    return literal_table(spark, report_rows, _REPORT_SCHEMA)


def land_mode(table: DataFrame, raw_dir: str, mode: str, year: int) -> dict[str, int]:
    """Write one mode's trips to ``raw_dir`` and return row counts by month.

    Monthly partitions are staged in a single pass without a shuffle, then moved to their target paths.
    """
    spark = table.sparkSession
    months = get_year_months(year)
    file_month = col("file_month")
    observation = Observation()
    count_exprs = [count_if(file_month == month).alias(month) for month in months]
    trips = (
        table.where(file_month.isin(months))
        .observe(observation, *count_exprs)
        .withColumn("delivery", file_month)
    )

    with filesystem.temporary_folder(spark, f"{raw_dir}/_landing-") as staging_dir:
        trips.write.partitionBy("delivery").parquet(f"{staging_dir}/{mode}")
        available_months = [month for month, count in observation.get.items() if count]
        check_months(mode, year, available_months, allow_missing=True)
        for month in available_months:
            staged_path, target_path = (
                f"{staging_dir}/{mode}/delivery={month}",
                f"{raw_dir}/{monthly_file_name(mode, month)}",
            )
            if not filesystem.move_if_absent(spark, staged_path, target_path):
                write_table(
                    spark.read.schema(table.schema).parquet(staged_path), target_path
                )
    return observation.get


def monthly_trip_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all four modes and report the status and row count for each month of the year."""
    return land_trips(spark, data_dir, scratch_path(spark, "raw"), modes=MODES)
