from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, floor

from citygrain.incremental.facts import FactStore
from citygrain.incremental.weather import WeatherStore
from citygrain.sources.catalog import read_input
from citygrain.sources.stored_table import ChangeId, StoredTable
from citygrain.sources.trip_records import reissues_harmonized
from citygrain.sources.trips import load_trips
from citygrain.sources.weather import load_observations
from tests.support import (
    DataFolder,
    assert_matches_sql_definition,
    assert_rows,
    stopping_at_commit,
    table,
    yellow_trip,
)


@pytest.fixture
def counts(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(
        spark,
        str(tmp_path / "counts"),
        {"key": "int", "n": "bigint"},
        floor(col("key") / 10),
    )
    stored_table.append(table(spark, "key int, n long", [(1, 1), (2, 2), (11, 3)]))
    return stored_table


def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshots(
    spark, counts
):
    snapshot_df = counts.read()
    unaffected_files = counts.read(["1"]).inputFiles()
    counts.upsert(table(spark, "key int, n long", [(2, 9), (25, 9)]), ["key"])
    assert_rows(counts.read(), [(1, 1), (2, 9), (11, 3), (25, 9)])
    assert_rows(snapshot_df, [(1, 1), (2, 2), (11, 3)])
    assert counts.read(["1"]).inputFiles() == unaffected_files


def test_add_counts_is_atomic_and_idempotent(spark, counts):
    increments_df = table(spark, "key int, n long", [(1, 5)])
    with stopping_at_commit("counts"):
        counts.add_counts(increments_df, "n", ChangeId("feed", 0))
    assert_rows(counts.read(["0"]), [(1, 1), (2, 2)])
    assert len(counts.superseded_folders()) == 1
    for _ in range(2):
        counts.add_counts(increments_df, "n", ChangeId("feed", 0))
    assert_rows(counts.read(["0"]), [(1, 6), (2, 2)])


@pytest.fixture
def deliveries(tmp_path) -> DataFolder:
    data = DataFolder(tmp_path / "data")
    trips = [
        yellow_trip("2025-01-05", fare_amount=10),
        yellow_trip("2025-01-05", fare_amount=20),
        yellow_trip("2025-01-05", fare_amount=60, file_month="2025-02"),
        yellow_trip("2025-02-05"),
        yellow_trip("2025-03-05"),
    ]
    data.deliver("yellow_trips", trips)
    return data


def read_counts_and_fares(store: FactStore):
    return store.read().select("date", "trips_pickup", "fare_amount")


def reissue(data: DataFolder, month: str, zone: float) -> None:
    record = json.dumps(
        {"Pickup_DateTime": "2025-01-06 00:00:00", "PULocationID": zone}
    )
    data.deliver("trip_reissues", [(1, "yellow", month, record)])


def test_backfill_resumes_from_first_uncommitted_month(spark, deliveries, tmp_path):
    trips = load_trips(spark, deliveries.path)
    path = str(tmp_path / "facts")
    with stopping_at_commit("facts", after=1):
        FactStore(spark, path).backfill(trips)
    store = FactStore(spark, path)
    assert_rows(read_counts_and_fares(store), [(date(2025, 1, 5), 2, 15.0)])
    assert store.backfill(trips) == ["2025-02", "2025-03"]
    assert store.backfill(trips) == []
    expected = [
        (date(2025, 1, 5), 3, 30.0),
        (date(2025, 2, 5), 1, None),
        (date(2025, 3, 5), 1, None),
    ]
    assert_rows(read_counts_and_fares(store), expected)


def test_backfill_adds_late_arriving_mode_to_loaded_month(spark, deliveries, tmp_path):
    store = FactStore(spark, str(tmp_path / "facts"))
    store.load(load_trips(spark, deliveries.path))
    deliveries.deliver(
        "fhv_trips", [("2025-01", None, datetime(2025, 1, 5), None, 1, 2)]
    )
    assert store.backfill(load_trips(spark, deliveries.path)) == ["2025-01"]
    assert_rows(
        store.read().groupBy("trip_mode").sum("trips_pickup"),
        [("yellow", 5), ("fhv", 1)],
    )


@pytest.mark.parametrize(
    ("zone", "inserted"), [(1, [(date(2025, 1, 6), 1, None)]), (999, [])]
)
def test_reissue_updates_inserts_and_deletes(
    spark, deliveries, tmp_path, zone, inserted
):
    store = FactStore(spark, str(tmp_path / "facts"))
    store.load(load_trips(spark, deliveries.path))
    march_files = store.table.read(["2025-03"]).inputFiles()
    reissue(deliveries, "2025-02", zone)
    for _ in range(2):
        store.reissue(reissues_harmonized(spark, deliveries.path))
    assert_rows(
        read_counts_and_fares(store),
        [(date(2025, 1, 5), 2, 15.0), *inserted, (date(2025, 3, 5), 1, None)],
    )
    assert store.table.read(["2025-03"]).inputFiles() == march_files


def test_backfill_skips_original_file_if_already_reissued(spark, deliveries, tmp_path):
    store = FactStore(spark, str(tmp_path / "facts"))
    reissue(deliveries, "2025-02", 1)
    store.reissue(reissues_harmonized(spark, deliveries.path))
    store.backfill(load_trips(spark, deliveries.path))
    expected = [
        (date(2025, 1, 5), 2, 15.0),
        (date(2025, 1, 6), 1, None),
        (date(2025, 3, 5), 1, None),
    ]
    assert_rows(read_counts_and_fares(store), expected)


def test_reissue_rejects_fractional_zone_id(spark, deliveries, tmp_path):
    reissue(deliveries, "2025-02", 7.5)
    with pytest.raises(Exception, match="Fractional zone id: 7.5"):
        FactStore(spark, str(tmp_path / "facts")).reissue(
            reissues_harmonized(spark, deliveries.path)
        )


def test_weather_upsert_keeps_latest_response_when_out_of_order(
    spark, data_dir, tmp_path
):
    store = WeatherStore(spark, str(tmp_path))
    store.load(load_observations(spark, data_dir))
    responses_df = read_input(spark, data_dir, "weather_responses")
    for parity in (1, 0, 1):
        store.revise(responses_df.where(col("response_no") % 2 == parity))
    assert_matches_sql_definition(store.read(), "weather_refetch_upsert", data_dir)
