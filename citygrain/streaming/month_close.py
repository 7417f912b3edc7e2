"""Publish each month's final daily counts once, and store late-arriving trips separately."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, count, lit

from citygrain.functions.arithmetic import zero_if_null
from citygrain.functions.dates import month_label, month_start, months_apart
from citygrain.operators.columns import conform_to_schema, union_by_name
from citygrain.plans.facts import FACT_KEYS, FACT_TYPES, with_pickup_zone
from citygrain.plans.trips import clean_trips
from citygrain.runtime import scratch_path
from citygrain.sources.stored_table import ChangeId, StoredTable
from citygrain.sources.trips import TRIP_TYPES, arriving_trips
from citygrain.streaming.runner import run_streams
from citygrain.study import MODES, YEAR, validate_modes

# A month stays open until the deliveries for this many subsequent months are complete.
GRACE_MONTHS = 1

_COUNT_TYPES = {name: FACT_TYPES[name] for name in (*FACT_KEYS, "trips_pickup")}


class MonthlyClose:
    """Manage the month-end close using three tables: running counts, append-only ``final`` counts and ``late`` trips.

    A month closes once every mode in ``modes`` has delivered data beyond that month's grace period. Include only
    modes that deliver data, since an idle mode keeps months from closing.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        year: int = YEAR,
        modes: Iterable[str] = MODES,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.year = year
        self.modes = validate_modes(modes)
        month = month_label("date")
        self._running = StoredTable(
            spark,
            f"{output_dir}/running",
            {**_COUNT_TYPES, "file_month": "string"},
            month,
        )
        self.final = StoredTable(spark, f"{output_dir}/final", _COUNT_TYPES, month)
        self.late = StoredTable(
            spark, f"{output_dir}/late", {**TRIP_TYPES, "file_month": "string"}
        )

    def follow(self, trips: DataFrame, interval: str | None = None) -> None:
        """Consume a stream of harmonized trips. Each mode's deliveries should arrive in ascending ``file_month``."""
        cleaned = conform_to_schema(clean_trips(trips, self.year), self.late.types)
        run_streams(
            self.spark,
            {"trips": cleaned.writeStream.foreachBatch(self._take)},
            self.output_dir,
            interval,
        )

    def close_all(self) -> None:
        """Close all remaining open months at the end of the input."""
        self._close(self._running.partitions())

    def counts(self) -> DataFrame:
        """Return the final pickup counts and late-trip counts per date, zone and mode."""
        late = with_pickup_zone(self.late.read()).select(
            *FACT_KEYS, lit(1).alias("late_trips")
        )
        totals = [
            zero_if_null(F.sum(name)).alias(name)
            for name in ("trips_pickup", "late_trips")
        ]
        return union_by_name([self.final.read(), late]).groupBy(*FACT_KEYS).agg(*totals)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        change_id = ChangeId("trips", batch_id)
        delivery_month = month_start("file_month")
        # The second condition catches out-of-order deliveries for a month that is already closed.
        is_late = (months_apart("date", delivery_month) > GRACE_MONTHS) | month_label(
            "date"
        ).isin(self.final.partitions())
        self.late.append(batch.where(is_late), change_id)

        on_time = with_pickup_zone(batch.where(~is_late)).groupBy(
            *FACT_KEYS, "file_month"
        )
        self._running.add_counts(
            on_time.agg(count("*").alias("trips_pickup")), "trips_pickup", change_id
        )

        # Treat each mode's latest delivery as incomplete, since more of its files may still arrive.
        first_open_month = month_label(add_months(F.max(delivery_month), -GRACE_MONTHS))
        first_open_by_mode = dict(
            self._running.read().groupBy("trip_mode").agg(first_open_month).collect()
        )
        cutoff_month = min(first_open_by_mode.get(mode, "") for mode in self.modes)
        self._close(
            [month for month in self._running.partitions() if month < cutoff_month]
        )

    def _close(self, months: Sequence[str]) -> None:
        months_to_close = set(months) - set(self.final.partitions())
        if months_to_close:
            counts = (
                self._running.read(months_to_close)
                .groupBy(*FACT_KEYS)
                .agg(F.sum("trips_pickup").alias("trips_pickup"))
            )
            self.final.append(counts)


def stream_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup counts published at month close and the late-trip counts, per date, zone and mode."""
    monthly_close = MonthlyClose(spark, scratch_path(spark, "close"))
    monthly_close.follow(arriving_trips(spark, data_dir))
    monthly_close.close_all()
    return monthly_close.counts()
