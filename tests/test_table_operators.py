from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import count, lit

from citygrain.operators import filters
from citygrain.operators.columns import (
    derive_date,
    harmonize_columns,
    resolve_key,
    select_available,
    union_by_name,
)
from citygrain.operators.overlap import column_overlap
from citygrain.operators.quantiles import exact_quantiles
from citygrain.operators.ranking import (
    keep_first,
    keep_last,
    sort_by_keys,
    top_k_distinct,
)
from citygrain.operators.regression import least_squares
from citygrain.operators.reshape import join_dimension, pivot_first
from citygrain.sources.trips import COLUMN_ALIASES, TIME_COLUMNS
from citygrain.study import CITY_BOUNDING_BOX
from tests.support import assert_rows, rows, table


def test_only_aliases_match_case_insensitively(spark):
    source_df = table(
        spark,
        "PULocationID long, Trip_Miles double, Total_Amount double, tips double",
        [],
    )
    selected_df = select_available(
        harmonize_columns(source_df, COLUMN_ALIASES),
        ["tips", "total_amount", *COLUMN_ALIASES],
    )
    assert selected_df.columns == ["tips", "pickup_location_id", "trip_distance"]


@pytest.mark.parametrize(
    "schema",
    ["trip_miles int, trip_distance int", "PULocationID int, pickup_location_id int"],
)
def test_rejects_columns_mapping_to_same_name(spark, schema):
    with pytest.raises(ValueError, match="all map to"):
        harmonize_columns(table(spark, schema, []), COLUMN_ALIASES)


def test_resolve_key_prefers_exact_over_case_insensitive_match(spark):
    df = spark.range(1).select(lit(1).alias("LOCATIONID"), lit(2).alias("LocationID"))
    assert resolve_key(df, "LocationID", "key").first().key == 2
    assert resolve_key(df, "locationid", "key").first().key == 1
    with pytest.raises(ValueError, match="No zone column"):
        resolve_key(df, "zone", "key")


def test_derive_date_falls_back_on_missing_column_not_null_value(spark):
    schema = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    trips = table(spark, schema, [(None, datetime(2025, 5, 6))])
    assert derive_date(trips, TIME_COLUMNS).first().date is None
    assert derive_date(trips.drop(TIME_COLUMNS[0]), TIME_COLUMNS).first().date == date(
        2025, 5, 6
    )
    assert derive_date(trips.drop(*TIME_COLUMNS), TIME_COLUMNS).first().date is None


def test_union_widens_types_fills_missing_columns_and_keeps_duplicates(spark):
    input_dfs = [
        table(spark, "a int", [(1,), (1,)]),
        table(spark, "b string, a double", [("x", 2.5)]),
    ]
    assert_rows(union_by_name(input_dfs), [(1.0, None), (1.0, None), (2.5, "x")])


def test_year_and_bounding_box_filters_are_inclusive(spark):
    days = table(
        spark,
        "date date",
        [(date(2024, 12, 31),), (date(2025, 1, 1),), (date(2026, 1, 1),), (None,)],
    )
    assert_rows(days.where(filters.in_year("date", 2025)), [(date(2025, 1, 1),)])
    in_bounds = [(40.4, -74.3), (41.0, -73.6)]
    positions = table(
        spark,
        "latitude double, longitude double",
        [*in_bounds, (41.0000001, -74.0), (None, -74.0)],
    )
    assert_rows(positions.where(filters.in_box(CITY_BOUNDING_BOX)), in_bounds)


def test_column_pair_validation_allows_nulls(spark):
    pairs = table(spark, "low int, high int", [(0, 0), (9, 5), (None, 5), (-1, None)])
    assert_rows(
        pairs.where(filters.none_negative(["low", "high"])), [(0, 0), (9, 5), (None, 5)]
    )
    assert_rows(
        pairs.where(filters.in_time_order("low", "high")),
        [(0, 0), (None, 5), (-1, None)],
    )
    assert_rows(
        filters.nullify_inverted_pair(pairs, "low", "high"),
        [(0, 0), (None, None), (None, 5), (-1, None)],
    )
    assert_rows(
        filters.nullify_negatives(pairs, ["low", "absent"]),
        [(0, 0), (9, 5), (None, 5), (None, None)],
    )


def test_keep_first_and_keep_last_return_entire_row(spark):
    records = table(
        spark,
        "key string, n int, value string",
        [("a", 2, None), ("a", 1, "x"), (None, 3, "y")],
    )
    assert_rows(keep_last(records, ["key"], ["n"]), [("a", 2, None), (None, 3, "y")])
    assert_rows(
        keep_first(records, ["key"], ["n"], copies=count("*")),
        [("a", 1, "x", 2), (None, 3, "y", 1)],
    )


def test_names_are_ordered_by_code_point_and_nulls_sort_last(spark):
    names = table(
        spark,
        "key int, name string",
        [(1, name) for name in ["b", "B", "a", "É", "b", "10", "9", None]],
    )
    expected = [
        (1, name, rank) for rank, name in enumerate(["10", "9", "B", "a", "b"], 1)
    ]
    assert_rows(top_k_distinct(names, ["key"], "name", 5), expected)
    assert rows(sort_by_keys(names, ["name"]))[-2:] == [(1, "É"), (1, None)]


def test_pivot_takes_first_non_null_value_and_drops_empty_rows_and_columns(spark):
    valid_rows = [(1, "x", 2, 5, 9.0), (1, "x", 1, 3, None), (1, "y", 1, 4, None)]
    invalid_rows = [(2, "x", 1, None, None), (None, "x", 1, 1, 1.0)]
    long_df = table(
        spark,
        "key int, mode string, n int, trips long, fare double",
        valid_rows + invalid_rows,
    )
    wide_df = pivot_first(long_df, ["key"], "mode", "n")
    assert wide_df.columns == ["key", "fare_x", "trips_x", "trips_y"]
    assert_rows(wide_df, [(1, 9.0, 3, 4)])


def test_join_dimension_keeps_all_facts_and_suffixes_conflicting_columns(spark):
    facts = table(spark, "value int, key int", [(10, 1), (20, 2), (30, None)])
    joined_df = join_dimension(
        facts, table(spark, "key int, value int", [(1, 7), (1, 8), (None, 9)]), "key"
    )
    assert joined_df.columns == ["value_x", "key", "value_y"]
    assert_rows(joined_df, [(10, 1, 7), (10, 1, 8), (20, 2, None), (30, None, 9)])


@pytest.mark.parametrize("values_per_task", [600, 1_000_000])
def test_exact_quantiles_match_numpy_regardless_of_values_per_task(
    spark, values_per_task
):
    rng = np.random.default_rng(1)
    skewed = np.concatenate(
        [rng.lognormal(0, 3, 30_000), 5 + rng.random(9_000) * 1e-9, np.full(8_000, 2.0)]
    )
    groups = {
        "crowd": skewed,
        "pair": [1.0, 4.0],
        "one": [7.0],
        "ties": [1.0, 1.0, 1.0, 9.0],
    }
    values = table(
        spark,
        "key string, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    histogram = values.groupBy("key", "value").agg(count("*").alias("weight"))
    quantiles = {"least": 0.0, "median": 0.5, "p80": 0.8, "most": 1.0}
    expected = [
        (key, len(group), *np.quantile(group, list(quantiles.values())))
        for key, group in groups.items()
    ]
    assert_rows(
        exact_quantiles(histogram, ["key"], quantiles, values_per_task), expected
    )


def test_column_overlap_counts_null_rows_and_includes_empty_columns(spark):
    records = [
        ("d", "a", "1", 2),
        ("d", "a", "2", 1),
        ("d", "a", None, 4),
        ("d", "b", "1", 1),
        ("d", "b", None, 1),
    ]
    values = table(
        spark, "domain string, column string, value string, rows long", records
    )
    overlap = column_overlap(values, {"d": ["a", "b", "c"]})
    column_a_overlap = overlap.where("left_column = 'a'").drop("left_column", "domain")
    assert overlap.count() == 6
    assert_rows(column_a_overlap, [("b", 1, 2, 2, 1, 7), ("c", 0, 0, 2, 0, 7)])


def test_least_squares_matches_numpy_and_returns_null_when_rank_deficient(spark):
    a, b, y = np.random.default_rng(2).normal(size=(3, 30))
    groups = {
        "fit": (a, b, y),
        "flat": (a, b, [0.1] * 30),
        "tied": (a, 3 * a + 1, y),
        "fixed": (a, [0.1] * 30, y),
    }
    records = [
        (key, *values) for key, columns in groups.items() for values in zip(*columns)
    ]
    fits = least_squares(
        table(spark, "key string, a double, b double, y double", records),
        ["key"],
        ["a", "b"],
        "y",
    )
    coefficients, (residual,), *_ = np.linalg.lstsq(np.c_[np.ones(30), a, b], y)
    expected = [
        ("fit", *coefficients, 1 - residual / (30 * y.var())),
        ("flat", 0.1, 0.0, 0.0, None),
    ]
    assert_rows(
        fits.drop("rows", "target_mean"),
        [*expected, ("tied", *[None] * 4), ("fixed", *[None] * 4)],
    )
