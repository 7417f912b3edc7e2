"""Test the properties jobs need to run on a cluster: query plan shape and storage of intermediate results."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from citygrain.analysis.joinability import joinability_by_grain
from citygrain.jobs import output
from citygrain.jobs.facts import build_clean_facts
from citygrain.jobs.features import poi_zone_features
from citygrain.plans.facts import aggregate_facts
from citygrain.plans.features import load_zone_features
from citygrain.plans.master import master_pooled_modes
from citygrain.plans.places import poi_categories, poi_names
from citygrain.plans.trips import clean_trips, load_clean_trips
from citygrain.runtime import materialize, scratch_path
from citygrain.sources.trip_records import reissues_harmonized
from citygrain.sources.trips import in_files, load_trips
from tests.support import moved_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_facts_push_down_filters_and_shuffle_once(spark, data_dir, plan_of):
    plan = plan_of(aggregate_facts(load_clean_trips(spark, data_dir)))
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert len(pushed_filters) == 4
    assert all(
        "pickup_datetime,2025-01-01" in filters and "pulocationid,263" in filters
        for filters in pushed_filters
    )
    assert "tip_amount" not in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


@pytest.fixture
def written_plans(monkeypatch, plan_of) -> list[str]:
    """Capture the query plan of each table that a job writes."""
    plans, original_write = [], output.write_table

    def explain_and_write(df, *destination):
        plans.append(plan_of(df, "simple"))
        return original_write(df, *destination)

    monkeypatch.setattr(output, "write_table", explain_and_write)
    return plans


def test_facts_job_scans_source_table_once(spark, data_dir, tmp_path, written_plans):
    with moved_rows(spark) as row_counts:
        report = build_clean_facts(spark, data_dir, str(tmp_path), modes=["hvfhv"])[
            "hvfhv"
        ].report
    (plan,) = written_plans
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1
        and "dispatching_base_num" not in plan
    )
    batch_size = int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize"))
    assert (
        report["rows_before"]
        <= row_counts["read"]
        <= report["rows_before"] + batch_size
    )


def test_joinability_scans_trips_once_for_all_grains(spark, data_dir):
    with moved_rows(spark) as row_counts:
        joinability_by_grain(spark, data_dir).collect()
    # The constant list of grains counts as one extra input row.
    assert 0 < row_counts["read"] <= load_trips(spark, data_dir).count() + 1


def test_feature_metrics_are_collected_after_last_shuffle(
    spark, data_dir, written_plans
):
    poi_zone_features(spark, data_dir)
    last_stage, earlier_stages = written_plans[0].split("Exchange", 1)
    assert "CollectMetrics" in last_stage and "CollectMetrics" not in earlier_stages


@pytest.mark.parametrize("query", [poi_names, poi_categories])
def test_unused_geometry_column_is_pruned(spark, data_dir, plan_of, query):
    assert "the_geom" not in plan_of(query(spark, data_dir))


def test_already_loaded_files_filter_is_pushed_down(spark, data_dir, plan_of):
    plan = plan_of(
        load_trips(spark, data_dir).where(
            ~in_files(["fhv/2025-01", "fhv/2025-02", "green/2025-01"])
        )
    )
    assert (
        "Not(In(file_month, [2025-01,2025-02]))" in plan
        and "Not(EqualTo(file_month,2025-01))" in plan
    )


def test_master_plan_has_no_python_udfs_and_only_equi_joins(spark, data_dir, plan_of):
    plan = plan_of(master_pooled_modes(spark, data_dir))
    assert not re.search("Python|Arrow|NestedLoop|Cartesian|SinglePartition", plan)


def test_names_are_limited_to_ten_per_zone_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(load_zone_features(spark, data_dir), "simple")
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
    assert plan.count("poi_places.parquet") == 1


def test_cleaning_parses_json_once_for_all_rules(spark, data_dir, plan_of):
    assert (
        plan_of(clean_trips(reissues_harmonized(spark, data_dir)), "simple").count(
            "from_json"
        )
        == 1
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")
