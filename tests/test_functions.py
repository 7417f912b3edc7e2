from __future__ import annotations

import re
from datetime import date, datetime, timezone

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit
from pyspark.sql.types import DoubleType, StringType, TimestampType

from citygrain.functions import casts, dates, geometry, text, weather
from citygrain.functions.arithmetic import correlation
from citygrain.functions.json_text import parse_json
from citygrain.plans.places import CATEGORY_RULES, OTHER_CATEGORY
from tests.support import assert_rows, evaluate, table


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_parse_number(spark):
    valid = {"7": 7.0, " -1.5 ": -1.5, "+.5": 0.5, "3.": 3.0, "1.2e+2": 120.0}
    invalid = [
        "",
        "T",
        "NaN",
        "Infinity",
        "12f",
        "3d",
        "1,5",
        "0x1p3",
        "--",
        "1e",
        "1 2",
        None,
    ]
    assert_expression_results(spark, casts.parse_number, valid | dict.fromkeys(invalid))


def test_nan_becomes_null(spark):
    values = [float("nan"), -1.0, None]
    assert evaluate(
        spark, lambda value: casts.to_number(value, DoubleType()), values, "double"
    ) == [None, -1.0, None]


def test_parse_date(spark):
    valid = dict.fromkeys(
        ["2025-03-09", "2025-03-09T02:30:00", "2025-03-09 23:59"], date(2025, 3, 9)
    )
    invalid = [
        "2025-02-30",
        "2025-13-01",
        "2025-3-9",
        "2025",
        "2025-03-09x",
        "2025-03-09 soon",
        "",
        "unknown",
        None,
    ]
    assert_expression_results(spark, casts.parse_date, valid | dict.fromkeys(invalid))


def test_parse_timestamp_preserves_times_in_dst_gap(spark):
    valid = dict.fromkeys(
        ["2025-03-09 02:30:00", "2025-03-09T02:30:00"], datetime(2025, 3, 9, 2, 30)
    )
    invalid = [
        "2025-03-09",
        "2025-02-30 10:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 10:00:60",
        "",
    ]
    assert_expression_results(
        spark, casts.parse_timestamp, valid | dict.fromkeys(invalid)
    )


def test_to_timestamp_converts_instants_and_formatted_strings(spark):
    instant_cases = {
        datetime(2025, 11, 2, 5, 30, tzinfo=timezone.utc): datetime(2025, 11, 2, 5, 30)
    }
    assert_expression_results(
        spark,
        lambda value: casts.to_timestamp(value, TimestampType()),
        instant_cases,
        "timestamp",
    )
    string_cases = {
        "03/09/2025 02:30 AM": datetime(2025, 3, 9, 2, 30),
        "13/09/2025 02:30 AM": None,
        None: None,
    }
    assert_expression_results(
        spark,
        lambda value: casts.to_timestamp(value, StringType(), "MM/dd/yyyy hh:mm a"),
        string_cases,
    )


def test_zone_keys(spark):
    def to_zone_key(value):
        return casts.zone_key(value, StringType())

    assert_expression_results(
        spark, to_zone_key, {"7": 7, "7.0": 7, "x": None, None: None}
    )
    with pytest.raises(Exception, match="Fractional zone id: 7.5"):
        evaluate(spark, to_zone_key, ["7.5"])


def test_date_keys(spark):
    def to_date_key(value):
        return casts.date_key(value, StringType())

    assert_expression_results(
        spark,
        to_date_key,
        {
            "2025-01-02": date(2025, 1, 2),
            "2025-01-02 23:00:00": date(2025, 1, 2),
            None: None,
        },
    )
    with pytest.raises(Exception, match="Unreadable date: soon"):
        evaluate(spark, to_date_key, ["soon"])


def test_durations_use_wall_clock_time(spark):
    start = lit("2025-03-09 01:30:00").cast("timestamp_ntz")
    cases = {
        datetime(2025, 3, 9, 3, 30, 0, 500_000): 7200.5,
        datetime(2025, 3, 9, 2, 30): 3600.0,
        None: None,
    }
    assert_expression_results(
        spark, lambda end: dates.seconds_between(start, end), cases, "timestamp_ntz"
    )


def test_display_names(spark):
    assert_expression_results(
        spark,
        text.display_name,
        {"\t A  b\N{NO-BREAK SPACE}\n": "A  b", "\N{EM SPACE} ": "", None: None},
    )


def test_normalize_text(spark):
    cases = {
        " St. Mary's  PARK ": "st marys park",
        "Pier 17 !": "pier 17 ",
        "CAFÉ_1": "café_1",
        "Cafe\N{COMBINING ACUTE ACCENT} \N{TICKET}": "cafe ",
        "???": "",
        None: "",
    }
    assert_expression_results(spark, text.normalize_text, cases)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("aZ9_ .-'\t\nÉßİΣЖ青½\N{NO-BREAK SPACE}\N{TICKET}"),
        min_size=50,
        max_size=50,
    )
)
def test_normalize_text_matches_python_reference(spark, names):
    def normalize_in_python(name: str) -> str:
        cleaned = "".join(
            char
            for char in name.strip().lower()
            if char.isalnum() or char.isspace() or char == "_"
        )
        return re.sub(r"\s+", " ", cleaned)

    assert_expression_results(
        spark, text.normalize_text, {name: normalize_in_python(name) for name in names}
    )


def test_classify_keywords_uses_first_matching_rule_and_does_not_span_fields(spark):
    cases = {
        ("Historic Park",): "culture_attraction",
        ("park", "MUSEUM"): "culture_attraction",
        (None, "Parking Lot"): "park_recreation",
        ("Fire Station",): "transport_hub",
        ("University Hospital",): "education",
        ("Theatre",): "other",
        ("mus", "eum"): "other",
        (): "other",
    }

    def classify(category_fields):
        return text.classify_keywords(
            text.to_search_text(category_fields), CATEGORY_RULES, OTHER_CATEGORY
        )

    assert_expression_results(spark, classify, cases, "array<string>")


def test_parse_point(spark):
    valid = dict.fromkeys(
        ["POINT(-73.98 40.75)", "SRID=4326;POINT  (-73.98  40.75) x"], [40.75, -73.98]
    )
    invalid = [
        "point (1 2)",
        "POINT ( 1 2)",
        "POINT (1e1 2)",
        "POINT (+1 2)",
        "POINT (1 2 3)",
        "POINT EMPTY",
        None,
    ]
    cases = (
        valid | dict.fromkeys(invalid, [None, None]) | {"POINT (1.2.3 4)": [4.0, None]}
    )
    assert_expression_results(
        spark, lambda value: array(*geometry.parse_point(value)), cases
    )


def test_coordinate_rounding_matches_numpy(spark):
    ties = [40.75 + step * 1e-6 + 5e-7 for step in range(200)]
    assert evaluate(spark, geometry.round_coordinate, ties, "double") == list(
        np.round(ties, 6)
    )


def test_weather_flags_handle_boundary_values_and_are_zero_for_null(spark):
    assert_expression_results(
        spark, weather.rainy_day, {None: 0, 0.0: 0, 0.1: 1}, "double"
    )
    assert_expression_results(
        spark, weather.heavy_rain_day, {None: 0, 9.9: 0, 10.0: 1}, "double"
    )
    assert_expression_results(
        spark,
        weather.pleasant_temp_day,
        {None: 0, 14.9: 0, 15.0: 1, 27.0: 1, 27.1: 0},
        "double",
    )


def test_parse_json_returns_null_for_invalid_input(spark):
    invalid = [
        '[{"a": 1}] x',
        '[{"a": 1}][]',
        '{"a": 1}',
        '[{"a": 1}, 2]',
        '[{"a": 1}, {"a"',
        "[{'a': 1}]",
        "",
        None,
    ]
    invalid += ['[{"a": 1}]}', '[{"a": 1}]]', '[{"a": 1}],']
    invalid += [
        '[{"a": 1}],"x":1',
        '[],"value":[]',
        '[]},{"value":[]',
        "[]}, null] x",
        '[{"a": NaN}]',
    ]
    cases = {' [\n{"a": 1}]\n': [{"a": "1"}], "[]": []} | dict.fromkeys(invalid)
    assert_expression_results(
        spark, lambda value: parse_json(value, "array<struct<a: string>>"), cases
    )


def test_correlation_is_null_for_constant_column(spark):
    pairs_df = table(
        spark,
        "key int, x double, y double",
        [(1, 1, 2), (1, 2, 0), (2, 0.1, 1), (2, 0.1, 5), (3, 1, 1)],
    )
    assert_rows(
        pairs_df.groupBy("key").agg(correlation("x", "y")),
        [(1, -1.0), (2, None), (3, None)],
    )
