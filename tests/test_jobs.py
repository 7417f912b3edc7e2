from __future__ import annotations

import json
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from citygrain.cli import main
from citygrain.jobs.facts import build_clean_facts, build_raw_facts, quarantine_trips
from citygrain.jobs.features import build_zone_features
from citygrain.jobs.full_build import RawInputs, build_all
from citygrain.jobs.landing import land_trips
from citygrain.jobs.master import build_master
from citygrain.jobs.text_times import ingest_text_trips
from citygrain.jobs.weather import build_weather
from citygrain.sources.trips import load_trips
from citygrain.study import CITY_STATION
from tests.support import (
    DataFolder,
    arrow_table,
    assert_matches_sql_definition,
    assert_rows,
    feature,
    rectangle,
    write_geojson,
    yellow_trip,
)


@pytest.fixture
def monthly_files(tmp_path) -> str:
    """Write two monthly files with schema drift: different column names, types and sets of columns."""
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    noon = datetime(2025, 1, 5, 12)
    january = arrow_table(
        "tpep_pickup_datetime timestamp_ntz, PULocationID int, fare_amount long, tips double",
        [
            (noon, 7, 10, None),
            (noon, 7, None, float("nan")),
            (noon, 7, 99, -1),
            (noon, 264, 5, 0),
            (None, 7, 5, 0),
        ],
    )
    february = arrow_table(
        "DROPOFF_DATETIME string, pickup_location_id double, fare_amount string, Trip_Miles float",
        [
            ("2025-01-05 23:59:59", 7.0, " 20 ", 2.0),
            ("2026-01-01 00:00:00", 7.0, "12f", 1.0),
        ],
    )
    pq.write_table(january, raw_dir / "yellow_tripdata_2025-01.parquet")
    pq.write_table(february, raw_dir / "yellow_tripdata_2025-02.parquet")
    return str(raw_dir)


@pytest.fixture
def exports(tmp_path) -> str:
    folder = tmp_path / "place exports"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "FEATURE NAME,THEME,lat,lon\n"
        "Old Mill,park,40.75,-73.95\n"
        '" OLD  MILL!",museum,40.7500001,-73.95\n'
        "NA,clinic,40.76,-73.95\n"
        "Pier,ferry,40.5,-73.95\n"
        "Abroad,park,10,10\n"
    )
    (folder / "b.csv").write_text(
        'Location,FEATURE NAME\nPOINT (-73.95 40.75),old mill\nPOINT (-73.91 40.71),"A ""B"",\nC"\n'
    )
    return str(folder)


@pytest.fixture
def zones(tmp_path) -> str:
    return write_geojson(
        tmp_path / "zones.geojson",
        [feature({"LocationID": 7}, [rectangle(-74, 40.7, -73.9, 40.8)])],
    )


@pytest.fixture
def responses(tmp_path) -> str:
    folder = tmp_path / "responses"
    folder.mkdir()
    records_by_file = {
        "1.json": [
            ("2025-01-06", "9", "1", "0"),
            ("2025-01-05", "1", "0", "3"),
            ("soon", "5", "9", "-1"),
        ],
        "2.json": [
            ("2025-01-05", "0", "0", "0"),
            ("2025-01-05", "20", "10", "10"),
            ("2024-12-31", "1", "1", "1"),
        ],
    }
    for name, records in records_by_file.items():
        observations = [
            dict(zip(("DATE", "TMAX", "TMIN", "PRCP"), record), STATION=CITY_STATION)
            for record in records
        ]
        (folder / name).write_text(
            json.dumps(
                [*observations, {"STATION": "elsewhere", "DATE": "2025-01-07"}],
                indent=1,
            )
        )
    return str(folder)


def write_month(folder: str | Path, month: str, pickups: list[str]) -> None:
    trips = arrow_table(
        "pickup_datetime string, PULocationID int", [(pickup, 7) for pickup in pickups]
    )
    pq.write_table(trips, Path(folder, f"yellow_tripdata_2025-{month}.parquet"))


def read_csv_lines(folder: Path) -> list[str]:
    return [
        line
        for part in sorted(folder.glob("*.csv"))
        for line in part.read_text().splitlines()
    ]


def test_landing_is_idempotent_and_reports_missing_months(spark, tmp_path, caplog):
    data = DataFolder(tmp_path / "data")
    data.deliver("yellow_trips", [yellow_trip("2009-01-01", file_month="2025-02")] * 2)
    for _ in range(2):
        report_df = land_trips(spark, data.path, str(tmp_path / "raw"))
    assert report_df.count() == 12
    assert_rows(
        report_df.where("row_count > 0"),
        [("yellow", "2025-02", "yellow_tripdata_2025-02.parquet", "landed", 2)],
    )
    assert [pq.read_table(path).num_rows for path in (tmp_path / "raw").iterdir()] == [
        2
    ]
    assert "yellow_tripdata_2025-03.parquet" in caplog.text
    with pytest.raises(ValueError, match="Unknown trip modes"):
        land_trips(spark, data.path, str(tmp_path / "raw"), modes=["bus"])


def test_clean_facts_handle_schema_drift(spark, monthly_files, tmp_path):
    outputs = build_clean_facts(
        spark, monthly_files, str(tmp_path / "out"), modes=["yellow", "green"]
    )
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        "yellow_zone_date_2025.parquet"
    ]
    facts_df = spark.read.parquet(outputs["yellow"].path)
    day = date(2025, 1, 5)
    assert facts_df.columns == [
        "date",
        "taxi_zone_id",
        "trip_mode",
        "trips_pickup",
        "trip_distance",
        "fare_amount",
    ]
    assert_rows(facts_df, [(day, 7, "yellow", 3, 2.0, 15.0)])
    assert outputs["yellow"].report == {
        "rows_before": 7,
        "rows_after": 3,
        "first_date": day,
        "last_date": day,
    }


def test_raw_facts_keep_invalid_trips_and_require_all_months(
    spark, monthly_files, tmp_path
):
    with pytest.raises(FileNotFoundError, match="yellow_tripdata_2025-03"):
        build_raw_facts(spark, monthly_files, str(tmp_path / "out"))
    facts_df = build_raw_facts(
        spark, monthly_files, str(tmp_path / "out"), allow_missing=True
    )["yellow"].table
    expected = [
        (date(2025, 1, 5), 7, 4),
        (date(2025, 1, 5), 264, 1),
        (date(2026, 1, 1), 7, 1),
    ]
    assert_rows(facts_df.select("date", "taxi_zone_id", "trips_pickup"), expected)


def test_quarantine_overwrites_output_and_records_first_failed_rule(spark, tmp_path):
    data = DataFolder(tmp_path / "data")
    trips = [
        {"file_month": "2025-01"},
        yellow_trip("2024-12-31 23:59:59", origin=0),
        yellow_trip("2025-01-01", origin=None, fare_amount=-1),
        yellow_trip("2025-01-01", minutes=-1, fare_amount=-1),
        yellow_trip("2025-01-01", minutes=-1),
        yellow_trip("2025-01-01", destination=999, minutes=0, tip_amount=-1),
    ]
    data.deliver("yellow_trips", trips)
    for _ in range(2):
        rejected_df = quarantine_trips(
            load_trips(spark, data.path), str(tmp_path / "rejected")
        ).table
    reasons = [
        "no_date",
        "wrong_year",
        "bad_pickup_zone",
        "negative_measure",
        "ends_before_start",
    ]
    assert_rows(rejected_df.select("reason"), zip(reasons))


def test_features_from_csv_files_with_different_schemas(
    spark, exports, zones, tmp_path
):
    output = build_zone_features(
        spark,
        exports,
        zones,
        str(tmp_path / "features.csv"),
        keep_empty_categories=False,
    )
    assert output.table.columns[3:] == [
        "poi_count_health",
        "poi_count_other",
        "poi_count_park_recreation",
    ]
    assert_rows(output.table, [(7, 3, 'A "B",\nC; Old Mill', 1, 1, 1)])
    assert output.report == {
        "points_before_join": 4,
        "rows_after_join": 3,
        "matched_points": 3,
        "unmatched_points": 1,
    }


def test_features_report_unmatched_points_when_join_is_empty(spark, exports, tmp_path):
    disjoint_zones = write_geojson(
        tmp_path / "far.geojson", [feature({"LocationID": 7}, [rectangle(0, 0, 1, 1)])]
    )
    output = build_zone_features(
        spark, exports, disjoint_zones, str(tmp_path / "features")
    )
    assert output.table.isEmpty()
    assert output.report == {
        "points_before_join": 4,
        "rows_after_join": 0,
        "matched_points": 0,
        "unmatched_points": 4,
    }


def test_features_report_counts_point_in_overlapping_zones_once(
    spark, exports, tmp_path
):
    shapes = [
        feature({"LocationID": zone}, [rectangle(-74, 40.7, -73.9, 40.8)])
        for zone in (7, 8)
    ]
    output = build_zone_features(
        spark,
        exports,
        write_geojson(tmp_path / "z.json", shapes),
        str(tmp_path / "features"),
    )
    assert output.report == {
        "points_before_join": 4,
        "rows_after_join": 6,
        "matched_points": 3,
        "unmatched_points": 1,
    }


def test_weather_writes_sorted_csv_from_landed_responses(
    spark, responses, tmp_path, caplog
):
    # Simulate a truncated JSON response.
    Path(responses, "3.json").write_text(
        f'[{{"STATION": "{CITY_STATION}", "DATE": "2025-01-05"}}, {{'
    )
    build_weather(spark, responses, str(tmp_path / "weather.txt"))
    assert "Skipping 1 unreadable" in caplog.text
    header = "date,tmax,tmin,prcp,awnd,snow,temp_avg,rainy_day,heavy_rain_day,pleasant_temp_day"
    expected_lines = [
        "2025-01-05,20.0,10.0,10.0,,,15.0,1,1,1",
        "2025-01-06,9.0,1.0,0.0,,,5.0,0,0,0",
        ",,,,,,,0,0,0",
    ]
    assert read_csv_lines(tmp_path / "weather.txt") == [header, *expected_lines]
    build_weather(spark, responses, str(tmp_path / "weather.txt"), station="unknown")
    assert read_csv_lines(tmp_path / "weather.txt") == [header]


def test_weather_outputs_only_columns_derivable_from_source(spark, tmp_path):
    (tmp_path / "rain.csv").write_text(
        f"STATION,DATE,PRCP\n{CITY_STATION},2025-01-05,3\n"
    )
    weather_df = build_weather(
        spark, str(tmp_path / "rain.csv"), str(tmp_path / "weather.parquet")
    ).table
    assert weather_df.columns == ["date", "prcp", "rainy_day", "heavy_rain_day"]


def build_master_table(spark, folder: Path, *fact_csvs: str):
    csv_contents = [
        *fact_csvs,
        "taxi_zone_id,poi_name_examples\n7.0,NA\n",
        "date,rainy_day\n2025-01-05,1\n,0\n",
    ]
    paths = [folder / f"{index}.csv" for index in range(len(csv_contents))]
    for path, content in zip(paths, csv_contents):
        path.write_text(content)
    *fact_paths, features_path, weather_path = map(str, paths)
    return build_master(
        spark, fact_paths, features_path, weather_path, str(folder / "master")
    ).table


def test_master_takes_first_non_null_value_in_input_and_row_order(spark, tmp_path):
    header = "date,taxi_zone_id,trip_mode,trips_pickup,fare_amount\n"
    first_csv = (
        header
        + "2025-01-05,7.0,yellow,3,\n2025-01-05,7,yellow,4,\n2025-01-05,x,yellow,1,1\n"
    )
    second_csv = header + "2025-01-05,7,yellow,5,9\n2025-01-06,8,fhv,2,\n"
    master_df = build_master_table(spark, tmp_path, first_csv, second_csv)
    assert master_df.columns[2:5] == [
        "fare_amount_yellow",
        "trips_pickup_fhv",
        "trips_pickup_yellow",
    ]
    expected = [
        (date(2025, 1, 5), 7, 9.0, None, 3, "NA", 1),
        (date(2025, 1, 6), 8, None, 2, None, None, None),
    ]
    assert_rows(master_df, expected)


def test_master_skips_pivot_without_trip_mode_column(spark, tmp_path):
    master_df = build_master_table(
        spark, tmp_path, "date,taxi_zone_id,riders\n2025-01-05,7,3\n2025-01-05,x,4\n"
    )
    assert_rows(
        master_df,
        [(date(2025, 1, 5), 7, 3, "NA", 1), (date(2025, 1, 5), None, 4, None, 1)],
    )


@pytest.mark.parametrize(
    ("row", "error"),
    [("2025-01-05,7.5", "Fractional zone"), ("2025-02-30,7", "Unreadable date")],
)
def test_master_rejects_invalid_join_keys(spark, tmp_path, row, error):
    with pytest.raises(Exception, match=error):
        build_master_table(
            spark, tmp_path, f"date,taxi_zone_id,trip_mode,trips_pickup\n{row},fhv,1\n"
        )


def test_restart_reuses_completed_stages_and_rebuilds_partial_output(
    spark, data_dir, tmp_path
):
    def get_marker_mtimes() -> dict[str, int]:
        return {
            marker.parent.name: marker.stat().st_mtime_ns
            for marker in tmp_path.glob("*/_SUCCESS")
        }

    inputs = RawInputs.of_folder(spark, data_dir)
    build_all(spark, inputs, str(tmp_path))
    initial_mtimes = get_marker_mtimes()
    (tmp_path / "weather_2025.csv" / "_SUCCESS").unlink()
    # Simulate a partial file left by a killed writer.
    (tmp_path / "weather_2025.csv" / "part-9.csv").write_text(
        "date,tmax\n2025-01-01,99"
    )

    assert_matches_sql_definition(
        build_all(spark, inputs, str(tmp_path)), "yellow_master_end_to_end", data_dir
    )
    rebuilt_outputs = {
        name
        for name, mtime in get_marker_mtimes().items()
        if mtime != initial_mtimes[name]
    }
    assert rebuilt_outputs == {"weather_2025.csv", "zone_date_master_2025.parquet"}


def test_rerun_rebuilds_stages_with_changed_arguments_or_inputs(
    spark, monthly_files, exports, zones, responses, tmp_path
):
    output_dir = tmp_path / "out"

    def run_pipeline(*options: str):
        input_args = [
            "--trips",
            monthly_files,
            "--places",
            exports,
            "--zones",
            zones,
            "--weather",
            responses,
        ]
        main(["all", *input_args, "--output", str(output_dir), *options])
        return pq.read_table(output_dir / "zone_date_master_2025.parquet")

    assert sorted(run_pipeline("--uncleaned")["trips_pickup_yellow"].to_pylist()) == [
        1,
        1,
        4,
    ]
    feature_files = set((output_dir / "poi_zone_features.parquet").iterdir())
    clean_master = run_pipeline()
    assert clean_master.column_names[2:5] == [
        "fare_amount_yellow",
        "trip_distance_yellow",
        "trips_pickup_yellow",
    ]
    assert clean_master["trips_pickup_yellow"].to_pylist() == [3]

    write_month(monthly_files, "03", ["2025-01-05 08:00:00"])
    assert run_pipeline()["trips_pickup_yellow"].to_pylist() == [4]
    assert set((output_dir / "poi_zone_features.parquet").iterdir()) == feature_files


def test_clean_facts_parse_us_timestamps_and_accept_custom_formats(
    spark, tmp_path, caplog
):
    write_month(
        tmp_path, "01", ["01/05/2025 12:00:00 PM", "1/5/2025 0:30", "05.01.2025 12.00"]
    )
    for time_format, expected_counts in (
        (None, [2]),
        ("dd.MM.yyyy HH.mm", [1]),
        ("yyyyMMdd", []),
    ):
        output = build_clean_facts(
            spark, str(tmp_path), str(tmp_path / "out"), time_format=time_format
        )["yellow"]
        assert_rows(
            output.table.select("date", "trips_pickup"),
            [(date(2025, 1, 5), count) for count in expected_counts],
        )
    assert caplog.text.count("None of the yellow trips counts") == 1


def test_timestamp_format_is_inferred_per_file(spark, tmp_path, caplog):
    write_month(
        tmp_path, "01", ["3/9/2025 2:30:00", "2/30/2025 1:00:00", "3/9/2025 24:00:00"]
    )
    write_month(
        tmp_path,
        "02",
        ["03/09/2025 12:05:00 AM", "03/09/2025 12:05:00 PM", "2025-03-09 08:00:00"],
    )
    write_month(tmp_path, "03", ["unknown", "13:00:00 PM"])
    report_df = ingest_text_trips(
        spark, str(tmp_path), str(tmp_path / "out"), modes=["yellow", "fhv"]
    )
    make_timestamp = partial(datetime, 2025, 3, 9)
    expected = [
        (
            "yellow",
            "2025-01",
            "us_24h",
            3,
            2,
            make_timestamp(2, 30),
            make_timestamp(2, 30),
            1,
            0,
        ),
        (
            "yellow",
            "2025-02",
            "us_12h",
            3,
            0,
            make_timestamp(0, 5),
            make_timestamp(12, 5),
            3,
            0,
        ),
        ("yellow", "2025-03", None, 2, 2, None, None, 0, 0),
    ]
    assert_rows(report_df, expected)
    assert "yellow_tripdata_2025-03.parquet can be read" in caplog.text
    assert_rows(
        pq.read_table(tmp_path / "out" / "yellow_zone_date_2025.parquet"),
        [(date(2025, 3, 9), 7, "yellow", 4)],
    )


def test_partially_written_month_fails_job(spark, monthly_files, tmp_path):
    Path(monthly_files, "yellow_tripdata_2025-03.parquet", "_temporary").mkdir(
        parents=True
    )
    with pytest.raises(OSError, match="half written"):
        build_clean_facts(spark, monthly_files, str(tmp_path / "out"))


def test_aggregation_detects_months_missing_from_source_table(spark, tmp_path, caplog):
    data = DataFolder(tmp_path / "data")
    data.deliver(
        "yellow_trips",
        [
            yellow_trip(f"2025-{month:02d}-05", origin=month % 2)
            for month in range(1, 12)
        ],
    )
    with pytest.raises(
        FileNotFoundError, match="files: yellow_tripdata_2025-12.parquet$"
    ):
        build_raw_facts(spark, data.path, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    build_clean_facts(spark, data.path, str(tmp_path / "out"))
    assert [line.split()[-1] for line in caplog.messages if "missing" in line] == [
        "yellow_tripdata_2025-12.parquet"
    ]


def test_format_options_override_file_extensions(
    spark, exports, zones, responses, tmp_path
):
    facts_path, features_path, weather_path, master_path = (
        str(tmp_path / name) for name in ("facts", "f", "w", "m.parquet")
    )
    pq.write_table(
        arrow_table("date date, taxi_zone_id long", [(date(2025, 1, 5), 7)]), facts_path
    )
    main(
        [
            "features",
            "--places",
            exports,
            "--zones",
            zones,
            "--null-name",
            "?",
            "--output",
            features_path,
        ]
    )
    main(
        [
            "weather",
            "--weather",
            responses,
            "--format",
            "parquet",
            "--output",
            weather_path,
        ]
    )
    input_args = [
        "--facts",
        facts_path,
        "--features",
        features_path,
        "--weather",
        weather_path,
        "--input-format",
        "parquet",
    ]
    main(["master", *input_args, "--format", "csv", "--output", master_path])
    assert read_csv_lines(Path(master_path))[1].startswith('2025-01-05,7,3,"?; A')


def test_cli_runs_stages_individually(
    spark, monthly_files, exports, zones, responses, tmp_path
):
    facts_path, features_path, weather_path, master_path = (
        str(tmp_path / name)
        for name in ("yellow_zone_date_2025.parquet", "f.parquet", "w.csv", "m.parquet")
    )
    main(["facts", "--trips", monthly_files, "--output", str(tmp_path)])
    main(["features", "--places", exports, "--zones", zones, "--output", features_path])
    main(
        [
            "weather",
            "--weather",
            responses,
            "--heavy-rain",
            "11",
            "--output",
            weather_path,
        ]
    )
    main(
        [
            "master",
            "--facts",
            facts_path,
            "--features",
            features_path,
            "--weather",
            weather_path,
            "--output",
            master_path,
        ]
    )
    master_df = spark.read.parquet(master_path).select(
        "trips_pickup_yellow", "poi_count_total", "prcp", "heavy_rain_day"
    )
    assert_rows(master_df, [(3, 3, 10.0, 0)])


def test_cli_runs_query_by_name(spark, data_dir, tmp_path):
    main(
        ["query", "poi_names", "--data", data_dir, "--output", str(tmp_path / "names")]
    )
    assert_matches_sql_definition(
        spark.read.parquet(str(tmp_path / "names")), "poi_names", data_dir
    )
