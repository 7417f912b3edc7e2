"""Test that streaming jobs produce correct results despite out-of-order batches and mid-run failures."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from citygrain.functions.projections import Geographic
from citygrain.jobs.facts import REJECTED_TYPES
from citygrain.plans.features import load_zone_counts, load_zone_features
from citygrain.plans.weather import load_city_weather
from citygrain.runtime import materialize
from citygrain.sources.places import arriving_listings
from citygrain.sources.trips import arriving_trips
from citygrain.sources.weather import arriving_observations
from citygrain.sources.zones import load_zones
from citygrain.streaming.demand import monitor_demand
from citygrain.streaming.facts import maintain_facts, maintain_yearly_masters
from citygrain.streaming.features import maintain_features
from citygrain.streaming.month_close import MonthlyClose
from citygrain.streaming.trips import (
    count_distinct_trips,
    enrich_trips,
    store_distinct_trips,
)
from citygrain.streaming.weather import maintain_weather
from citygrain.study import MODES
from tests.support import (
    DataFolder,
    assert_matches_sql_definition,
    assert_rows,
    moved_rows,
    rectangle,
    stopping_at_commit,
    yellow_trip,
)

TRIP_TABLES = [f"{mode}_trips" for mode in MODES]
WEATHER_TABLES = ["weather_observations"]


class TwoBatchSource(DataFolder):
    """An input directory that receives the given tables in two randomly split batches."""

    def __init__(self, path, source_dir: str):
        super().__init__(path / "data")
        self.source = source_dir
        self.output = str(path / "output")

    def arrive(self, table_names: list[str], batch_no: int) -> None:
        for name in table_names:
            full_table = pq.read_table(f"{self.source}/{name}.parquet")
            self.deliver(
                name,
                full_table.filter(
                    np.random.default_rng(0).integers(2, size=len(full_table))
                    == batch_no
                ),
            )

    def run_with_a_stop(
        self, table_names: list[str], run_job: Callable, failing_table: str
    ):
        self.arrive(table_names, 0)
        run_job()
        self.arrive(table_names, 1)
        with stopping_at_commit(failing_table):
            run_job()
        return run_job()

    def forget_last_batch(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash right after the last table commit."""
        for commits_dir in Path(self.output).glob("checkpoints/*/commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            latest_commit.unlink()
            latest_commit.with_name(f".{latest_commit.name}.crc").unlink(
                missing_ok=True
            )


@pytest.fixture
def feed(tmp_path, data_dir) -> TwoBatchSource:
    return TwoBatchSource(tmp_path, data_dir)


def test_sliding_demand_is_idempotent_on_batch_replay(spark, feed):
    def run_job():
        return monitor_demand(arriving_trips(spark, feed.path), feed.output)

    feed.run_with_a_stop(TRIP_TABLES, run_job, "windows")
    feed.forget_last_batch()
    assert_matches_sql_definition(run_job(), "stream_sliding_demand", feed.source)


def test_latest_weather_is_idempotent_on_batch_replay(spark, feed):
    def run_job():
        return maintain_weather(
            arriving_observations(spark, feed.path, files_per_batch=1), feed.output
        )

    feed.run_with_a_stop(WEATHER_TABLES, run_job, "weather")
    feed.forget_last_batch()
    assert_matches_sql_definition(run_job(), "stream_weather_latest", feed.source)


def test_redelivered_trips_are_deduplicated(spark, feed):
    def run_job():
        return store_distinct_trips(arriving_trips(spark, feed.path), feed.output)

    feed.run_with_a_stop(TRIP_TABLES, run_job, "trips")
    feed.arrive(TRIP_TABLES, 0)
    assert_matches_sql_definition(
        count_distinct_trips(run_job()), "stream_trip_dedup", feed.source
    )


def test_enrichment_and_quarantine(spark, feed):
    features = materialize(load_zone_counts(spark, feed.source))
    weather = load_city_weather(spark, feed.source)
    for batch_no in (0, 1):
        feed.forget_last_batch()
        feed.arrive(TRIP_TABLES, batch_no)
        enriched = enrich_trips(
            arriving_trips(spark, feed.path), features, weather, feed.output
        )
    assert_matches_sql_definition(enriched, "stream_trip_enrichment", feed.source)
    quarantine = spark.read.parquet(f"{feed.output}/quarantine").select(*REJECTED_TYPES)
    assert_matches_sql_definition(quarantine, "trips_rejected", feed.source)


def test_late_arriving_earlier_listing_can_empty_a_zone(spark, feed):
    west = [[rectangle(-74.1, 40.6, -74, 40.8)]]
    east = [[rectangle(-74, 40.6, -73.9, 40.8)]]
    feed.deliver("taxi_zones", [(1, None, None, west), (2, None, None, east)])
    zones = load_zones(spark, feed.path)._replace(system=Geographic())
    for listing in [
        (9, "POINT (-74.0000001 40.7)", "MILL", "park"),
        (3, "POINT (-73.9999999 40.7)", "Mill", "clinic"),
    ]:
        feed.deliver("poi_places", [listing])
        features = maintain_features(
            arriving_listings(spark, feed.path), zones, feed.output
        )
    assert_rows(
        features.select("taxi_zone_id", "poi_name_examples", "poi_count_health"),
        [(2, "Mill", 1)],
    )


def assert_cost_scales_with_batch_size(
    spark, write_batch: Callable[[int], None], run_job: Callable[[], object]
) -> None:
    """Assert that the last of ten equal batches shuffles and writes under 1.25x as many rows as the second."""
    costs = []
    for batch_numbers in ([0], [1], range(2, 9), [9]):
        for batch_no in batch_numbers:
            write_batch(batch_no)
        with moved_rows(spark) as metrics:
            run_job()
        costs.append(metrics)
    assert all(
        0 < costs[3][metric] < 1.25 * costs[1][metric]
        for metric in ("shuffled", "wrote")
    )


def test_deduplication_does_not_reshuffle_stored_trips(spark, feed):
    def write_batch(batch_no: int) -> None:
        fares = range(500 * batch_no, 500 * batch_no + 520)
        feed.deliver(
            "yellow_trips",
            [
                yellow_trip(f"2025-01-0{fare % 9 + 1}", fare_amount=fare)
                for fare in fares
            ],
        )

    def run_job():
        return store_distinct_trips(
            arriving_trips(spark, feed.path, ["yellow"]), feed.output
        )

    assert_cost_scales_with_batch_size(spark, write_batch, run_job)
    assert run_job().count() == 5020


def test_features_update_incrementally_and_replace_superseded_name_example(spark, feed):
    feed.deliver(
        "taxi_zones", [(1, None, None, [[rectangle(-74.1, 40.6, -73.9, 40.8)]])]
    )
    zones = load_zones(spark, feed.path)._replace(system=Geographic())

    def write_batch(batch_no: int) -> None:
        feed.deliver(
            "poi_places",
            [
                (n + 1, "POINT (-74 40.7)", f"P{n:04d}")
                for n in range(batch_no, 5000, 10)
            ],
        )

    def run_job():
        return maintain_features(
            arriving_listings(spark, feed.path), zones, feed.output
        )

    assert_cost_scales_with_batch_size(spark, write_batch, run_job)
    feed.deliver("poi_places", [(0, "POINT (-74 40.7)", "p0003", "clinic")])
    names = "; ".join(f"P{n:04d}" for n in range(11) if n != 3)
    assert_rows(
        run_job().select("poi_count_total", "poi_count_health", "poi_name_examples"),
        [(5000, 1, names)],
    )


def test_streams_support_custom_years_and_stations(spark, feed):
    def update_masters():
        trips = arriving_trips(spark, feed.path)
        observations = arriving_observations(spark, feed.path)
        return maintain_yearly_masters(
            trips, observations, features, feed.output, first_year=2025, station="B"
        )

    features = materialize(load_zone_features(spark, feed.path))
    feed.deliver("yellow_trips", map(yellow_trip, ["2024-12-31", "2025-12-31"]))
    records = [
        (1, "B", "2026-01-01", "3"),
        (2, "A", "2026-01-01", "9"),
        (3, "B", "2027-01-01", "1"),
    ]
    feed.deliver("weather_observations", records)
    update_masters()
    feed.deliver("yellow_trips", map(yellow_trip, ["2025-12-31", "2026-01-01"]))
    feed.deliver("weather_observations", [(4, "B", "2025-12-31", "2")])
    assert_rows(
        update_masters().select("study_year", "trips_pickup_yellow", "tmax"),
        [(2025, 2, 2.0), (2026, 1, 3.0)],
    )
    assert sorted(
        path.name for path in Path(feed.output, "masters", "years").iterdir()
    ) == ["2025", "2026"]

    facts = maintain_facts(
        arriving_trips(spark, feed.path), f"{feed.output}/next", year=2026
    )
    assert_rows(facts.select("date", "trips_pickup"), [(date(2026, 1, 1), 1)])


def test_closed_months_are_never_rewritten(spark, feed):
    def write_trips(predicate) -> None:
        for name in TRIP_TABLES:
            feed.deliver(
                name, pq.read_table(f"{feed.source}/{name}.parquet").filter(predicate)
            )

    monthly_close = MonthlyClose(spark, feed.output)
    write_trips(pc.field("file_month") <= "2025-04")
    monthly_close.follow(arriving_trips(spark, feed.path))
    assert monthly_close.final.partitions() == ["2025-01", "2025-02"]
    published_files = set(monthly_close.final.read().inputFiles())

    write_trips(pc.field("file_month") > "2025-04")
    with stopping_at_commit("final"):
        monthly_close.follow(arriving_trips(spark, feed.path))
    monthly_close.follow(arriving_trips(spark, feed.path))
    monthly_close.close_all()
    assert published_files < set(monthly_close.final.read().inputFiles())
    assert_matches_sql_definition(
        monthly_close.counts(), "stream_month_close", feed.source
    )


def test_month_close_waits_for_slowest_mode(spark, feed):
    for pickup_date in ("2025-01-05", "2025-01-05", "2025-01-05", "2025-03-05"):
        feed.deliver("yellow_trips", [yellow_trip(pickup_date)])
        time.sleep(0.01)
    feed.deliver(
        "fhv_trips",
        [
            {
                "file_month": "2025-06",
                "pickup_datetime": datetime(2025, 6, 5),
                "pulocationid": 1,
            }
        ],
    )
    monthly_close = MonthlyClose(spark, feed.output, modes=["yellow", "fhv"])
    monthly_close.follow(
        arriving_trips(spark, feed.path, monthly_close.modes, files_per_batch=1)
    )
    assert_rows(monthly_close.counts(), [(date(2025, 1, 5), 1, "yellow", 3, 0)])


def test_trips_arriving_after_month_close_are_counted_as_late(spark, feed):
    monthly_close = MonthlyClose(spark, feed.output, modes=["yellow"])
    for pickup_dates in (["2025-01-05", "2025-03-05"], ["2025-01-05"]):
        feed.deliver("yellow_trips", map(yellow_trip, pickup_dates))
        monthly_close.follow(arriving_trips(spark, feed.path))
    assert_rows(monthly_close.counts(), [(date(2025, 1, 5), 1, "yellow", 1, 1)])
