"""Test sketches against exact counts and models against held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, month, when

from citygrain.analysis import sketches
from citygrain.models.demand_forecast import (
    forecast_demand,
    load_forecast_panel,
    zone_demand_forecast,
)
from citygrain.models.place_categories import predict_categories
from citygrain.models.trip_durations import predict_durations, trip_duration_model
from citygrain.models.weather_effects import zone_weather_regression
from citygrain.models.zone_rhythms import cluster_profiles, zone_profile_clusters
from citygrain.operators.k_means import k_means
from citygrain.plans.places import load_places
from citygrain.plans.trips import duration_seconds, load_clean_trips
from citygrain.plans.weather import load_city_weather
from citygrain.runtime import materialize
from tests.support import assert_rows, rows, select, table


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=3)


def test_approx_quantiles_are_within_rank_error(spark, tables):
    statement = """SELECT trip_mode, taxi_zone_id, name, list(value ORDER BY value)
                   FROM kept_trips UNPIVOT (value FOR name IN (trip_distance, fare_amount, total_amount,
                                                               base_passenger_fare))
                   GROUP BY ALL"""
    groups = {row[:3]: row[3] for row in select(tables, statement, "kept_trips")}
    actual = rows(sketches.approx_measure_quantiles(spark, tables))
    assert sorted(row[:4] for row in actual) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in actual:
        values = groups[row[:3]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert values.index(estimate) <= (quantile + 0.002) * len(values) + 1
            assert (
                np.searchsorted(values, estimate, "right")
                >= (quantile - 0.002) * len(values) - 1
            )


def test_distinct_routes(spark, tables):
    statement = """SELECT trip_mode, period, count(*), count(DISTINCT (pickup_location_id, dropoff_location_id))
                   FROM (SELECT *, unnest([strftime(date, '%Y-%m'), '2025-Q' || quarter(date), '2025']) AS period
                         FROM kept_trips WHERE dropoff_location_id IS NOT NULL)
                   GROUP BY ALL"""
    expected = [
        (*row[:3], approx_count(row[3]))
        for row in sorted(select(tables, statement, "kept_trips"))
    ]
    assert sorted(rows(sketches.approx_distinct_routes(spark, tables))) == expected


def test_key_overlap(spark, tables):
    exact_counts = sorted(
        select(tables, "FROM joinability_by_grain", "joinability_by_grain")
    )
    assert sorted(rows(sketches.approx_key_overlap(spark, tables))) == [
        (
            *pair,
            approx_count(a),
            approx_count(b),
            pytest.approx(shared / (a + b - shared), abs=0.05) if a + b else None,
        )
        for *pair, a, b, shared, _, _ in exact_counts
    ]


def test_weather_regression_matches_numpy(spark, tables):
    statement = """SELECT taxi_zone_id, list([1, weekend, rainy_day, temp_avg, trips]) FROM daily_pickups
                   WHERE temp_avg + prcp IS NOT NULL GROUP BY ALL HAVING sum(trips) > 0"""
    expected = []
    for zone, days in select(tables, statement, "daily_pickups"):
        design_matrix = np.array(days)[:, :-1]
        trips = np.array(days)[:, -1]
        coefficients, (residual,), *_ = np.linalg.lstsq(design_matrix, trips)
        expected.append(
            (zone, len(days), *coefficients, 1 - residual / len(days) / trips.var())
        )
    assert_rows(zone_weather_regression(spark, tables), expected)


def test_each_zone_is_assigned_to_nearest_centroid(spark, tables):
    statement = """SELECT taxi_zone_id, sum(trips)::BIGINT, list(zone_share ORDER BY weekend, pickup_hour)
                   FROM zone_hour_profile GROUP BY ALL HAVING sum(trips) >= 20"""
    zones, trips, profiles = map(
        np.array, zip(*sorted(select(tables, statement, "zone_hour_profile")))
    )
    actual = np.array(sorted(rows(zone_profile_clusters(spark, tables))))
    cluster_ids = np.unique(actual[:, 2])
    assert [zones[actual[:, 2] == cluster].min() for cluster in cluster_ids] == list(
        cluster_ids
    ) and len(cluster_ids) == 5
    centroids = np.array(
        [profiles[actual[:, 2] == cluster].mean(axis=0) for cluster in cluster_ids]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    expected = np.c_[
        zones, trips, cluster_ids[distances.argmin(axis=1)], distances.min(axis=1)
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-9)


@pytest.mark.parametrize(("last_share", "last_cluster"), [(0.7, 3), (0.1, 2)])
def test_cluster_count_does_not_exceed_distinct_profiles(
    spark, last_share, last_cluster
):
    shares = {4: 0.1, 2: 0.1, 9: 0.1, 3: last_share}
    records = [
        (zone, 0, hour, 10, abs(hour - share))
        for zone, share in shares.items()
        for hour in (0, 1)
    ]
    profile_df = table(
        spark,
        "taxi_zone_id long, weekend int, pickup_hour int, trips long, zone_share double",
        records,
    )
    expected = [
        (2, 20, 2, 0.0),
        (4, 20, 2, 0.0),
        (9, 20, 2, 0.0),
        (3, 20, last_cluster, 0.0),
    ]
    assert_rows(cluster_profiles(profile_df), expected)


def test_clusters_do_not_depend_on_partitioning(spark):
    vectors = np.random.default_rng(0).random((40, 3)).tolist()
    points_df = table(spark, "point_id long, vector array<double>", enumerate(vectors))
    single_partition, multi_partition = (
        rows(k_means(points_df.repartition(n), 4).drop("vector")) for n in (1, 5)
    )
    assert sorted(single_partition) == sorted(multi_partition) and {
        row[1] for row in single_partition
    } == {1, 2, 3, 4}


def test_forecast_beats_zone_mean_baseline(spark, tables):
    forecast_df = zone_demand_forecast(spark, tables)
    statement = "SELECT taxi_zone_id, avg(trips) FROM daily_pickups WHERE month(date) <= 10 GROUP BY ALL"
    means = dict(select(tables, statement, "daily_pickups"))
    errors = np.array(
        [
            (trips - predicted, trips - means[zone])
            for _, zone, trips, predicted in rows(forecast_df)
        ]
    )
    assert len(errors) == 263 * 61
    assert np.linalg.norm(errors[:, 0]) < np.linalg.norm(errors[:, 1])


def test_forecast_has_no_target_leakage(spark, small_city):
    panel_df = materialize(load_forecast_panel(spark, small_city))
    masked_df = panel_df.withColumn(
        "trips", when(month("date") > 10, 999).otherwise(col("trips"))
    )
    assert_rows(
        forecast_demand(masked_df).drop("trips"),
        rows(forecast_demand(panel_df).drop("trips")),
    )


def test_duration_model_beats_constant_pace_baseline(spark, tables):
    predictions_df = trip_duration_model(spark, tables)
    statement = """SELECT sum(duration) / sum(trip_distance) FROM kept_trips
                   WHERE month(date) <= 10 AND trip_distance > 0 AND trip_distance <= 100
                     AND duration BETWEEN 60 AND 10800"""
    [(pace,)] = select(tables, statement, "kept_trips")
    miles, seconds, predicted = np.array([row[4:] for row in rows(predictions_df)]).T
    assert (
        np.abs(seconds - predicted).mean()
        <= 0.8 * np.abs(seconds - pace * miles).mean()
    )


def test_duration_model_has_no_target_leakage(spark, small_city):
    trips_df = load_clean_trips(spark, small_city)
    weather_df = load_city_weather(spark, small_city)
    is_held_out = (month("date") > 10) & duration_seconds().between(60, 10_800)
    masked_dropoff = when(
        is_held_out, expr("pickup_datetime + INTERVAL 1 HOUR")
    ).otherwise(col("dropoff_datetime"))
    masked_predictions_df = predict_durations(
        trips_df.withColumn("dropoff_datetime", masked_dropoff), weather_df
    )
    assert_rows(
        masked_predictions_df.drop("duration_seconds"),
        rows(predict_durations(trips_df, weather_df).drop("duration_seconds")),
    )


def test_categories_are_predicted_from_names_only(spark, tables):
    places_df = materialize(load_places(spark, tables))
    predictions_df = predict_categories(places_df).join(
        places_df.select("row_no", "feature_name_norm"), "row_no"
    )
    actual = rows(predictions_df)
    assert (
        np.mean(
            [
                category == predicted
                for _, category, role, predicted, _ in actual
                if role == "test"
            ]
        )
        >= 0.8
    )
    assert len({row[3:] for row in actual}) == len({row[4] for row in actual})
    assert {row[3] for row in actual} <= {row[1] for row in actual if row[2] == "train"}


@pytest.mark.parametrize(
    ("row_no", "role", "predicted"), [(5, "test", None), (6, "train", "health")]
)
def test_categories_with_zero_or_one_training_row(spark, row_no, role, predicted):
    records = [
        (row_no, "health", "old clinic"),
        (1, "other", " "),
        (2, "education", ""),
    ]
    places_df = table(
        spark, "row_no long, poi_category string, feature_name_norm string", records
    )
    assert_rows(
        predict_categories(places_df),
        [(row_no, "health", role, predicted), (1, "other", "unlabeled", predicted)],
    )
