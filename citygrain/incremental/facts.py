"""An incremental fact table that ingests monthly batches and reissued files without rereading earlier trips."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnotnull,
    month,
    struct,
    try_divide,
)

from citygrain.functions.dates import month_label
from citygrain.operators.columns import conform_to_schema
from citygrain.plans.facts import FACT_KEYS, FACT_TYPES, MEAN_COLUMNS, with_pickup_zone
from citygrain.plans.trips import mask_rejected_trips
from citygrain.runtime import materialize, scratch_path
from citygrain.sources.stored_table import ChangeId, StoredTable
from citygrain.sources.trip_records import reissues_harmonized
from citygrain.sources.trips import file_id, collect_file_ids, in_files, load_trips
from citygrain.study import YEAR

_FILE_TOTAL_TYPES = {
    "file_month": "string",
    "trips": "bigint",
    **{f"{name}_sum": "double" for name in MEAN_COLUMNS},
    **{f"{name}_count": "bigint" for name in MEAN_COLUMNS},
}
_FILES_SCHEMA = (
    "array<struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in _FILE_TOTAL_TYPES.items())
    + ">>"
)


class FactStore:
    """A table of clean facts, partitioned by month.

    Alongside its means, each row stores the sums and counts from every monthly source file in ``files``. Unlike
    means, these partial aggregates can be merged and retracted.
    """

    def __init__(self, spark: SparkSession, path: str, year: int = YEAR):
        self.year = year
        self.table = StoredTable(
            spark, path, {**FACT_TYPES, "files": _FILES_SCHEMA}, month_label("date")
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*FACT_TYPES)

    def load(self, trips: DataFrame) -> None:
        """Run the initial load from all batches of harmonized ``trips`` at once."""
        if not self.table.applied():
            totals = self._totals(trips)
            self.table.overwrite(
                _aggregate_file_totals(totals), *map(ChangeId, collect_file_ids(totals))
            )

    def backfill(self, trips: DataFrame) -> list[str]:
        """Merge the unprocessed files in ``trips``, one monthly batch at a time, and return the merged months.

        The new trips are read once. Each batch is then committed separately, oldest first, together with its
        file IDs.
        """
        totals = self._totals(trips.where(~in_files(self.table.applied())))
        batches = totals.groupBy("file_month").agg(
            collect_set(file_id()), collect_set(month_label("date"))
        )
        merged_months = []
        for file_month, file_ids, months in sorted(batches.collect()):
            batch = totals.where(col("file_month") == file_month)
            self.table.replace(
                _aggregate_file_totals(self._stored_totals(months).unionByName(batch)),
                months,
                *map(ChangeId, file_ids),
            )
            merged_months.append(file_month)
        return merged_months

    def reissue(
        self,
        trips: DataFrame,
        on_change: Callable[[DataFrame, list[str]], None] | None = None,
    ) -> None:
        """Replace the previously loaded version of each file (mode and ``file_month``) in ``trips``.

        ``on_change`` is called before the commit with the new facts for the affected months and the list of those
        months, so a downstream table cannot miss an update if the job fails between the two steps.
        """
        totals = self._totals(trips)
        file_ids = collect_file_ids(totals)
        is_reissued = in_files(file_ids)
        months = self.table.partitions_of(
            self._stored_totals().where(is_reissued).unionByName(totals)
        )
        facts = _aggregate_file_totals(
            self._stored_totals(months).where(~is_reissued).unionByName(totals)
        )
        if on_change:
            on_change(facts.select(*FACT_TYPES), months)
        self.table.replace(facts, months, *map(self.table.next_change, file_ids))

    def _totals(self, trips: DataFrame) -> DataFrame:
        """Compute sums and counts per fact key and source file.

        Rejected trips are kept with a null date, so a file with only rejected trips is still tracked.
        """
        conformed = conform_to_schema(
            with_pickup_zone(mask_rejected_trips(trips, self.year)),
            {**FACT_TYPES, "file_month": "string"},
        )
        totals = conformed.groupBy(*FACT_KEYS, "file_month").agg(
            count("*").alias("trips"),
            *[F.sum(name).alias(f"{name}_sum") for name in MEAN_COLUMNS],
            *[count(name).alias(f"{name}_count") for name in MEAN_COLUMNS],
        )
        return materialize(totals)

    def _stored_totals(self, months: list[str] | None = None) -> DataFrame:
        return self.table.read(months).select(*FACT_KEYS, inline("files"))


def _aggregate_file_totals(totals: DataFrame) -> DataFrame:
    """Aggregate per-file totals into facts.

    The number of facts per month is bounded, so each month is processed by one task and written as one file.
    """
    by_month = (
        totals.where(isnotnull("date"))
        .withColumn("month", month("date"))
        .repartitionById(12, "month")
    )
    return by_month.groupBy("month", *FACT_KEYS).agg(
        F.sum("trips").alias("trips_pickup"),
        *[
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in MEAN_COLUMNS
        ],
        collect_list(struct(*_FILE_TOTAL_TYPES)).alias("files"),
    )


def facts_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the clean facts in monthly batches and return them with each row's first and last source month."""
    store = FactStore(spark, scratch_path(spark, "facts"))
    store.backfill(load_trips(spark, data_dir))
    return store.table.read().select(
        *FACT_TYPES,
        array_min("files.file_month").alias("first_file_month"),
        array_max("files.file_month").alias("last_file_month"),
    )


def facts_reissue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reissued files and return the clean facts with their previous counts. Deleted facts have null metrics."""
    store = FactStore(spark, scratch_path(spark, "facts"))
    store.load(load_trips(spark, data_dir))
    old_counts = store.read().select(
        *FACT_KEYS, col("trips_pickup").alias("old_trips_pickup")
    )
    store.reissue(reissues_harmonized(spark, data_dir))
    return store.read().join(old_counts, list(FACT_KEYS), "full")
