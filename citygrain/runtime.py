"""Shared scratch space, lineage truncation and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from citygrain.sources import filesystem

Result = TypeVar("Result")
Store = Callable[[DataFrame], DataFrame]


def _scratch_prefix(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = Path(tempfile.gettempdir()).resolve().as_uri()
    return f"{shared_dir.rstrip('/')}/citygrain-"


def scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path ending in ``name``, under ``spark.checkpoint.dir``. It lasts as long as the application."""
    return f"{filesystem.create_temp_folder(spark, _scratch_prefix(spark))}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the actual size of the
    result, so it broadcasts only small tables.
    """
    return _materialize_to_parquet(rows, scratch_path(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit, so they do not accumulate across micro-batches."""
    with filesystem.temporary_folder(
        rows.sparkSession, _scratch_prefix(rows.sparkSession)
    ) as temp_dir:
        yield _materialize_to_parquet(rows, f"{temp_dir}/rows")


@contextmanager
def workspace() -> Iterator[Store]:
    """Yield a function that materializes the intermediate results of a long job. They are deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows that are far more expensive to process than their size suggests.

    The partition count is explicit because AQE would coalesce partitions by byte size and leave most cores idle.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so straggler tasks in one do not leave executors idle."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor() as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]


def runs_in_tasks(function: Callable[..., Result]) -> Callable[..., Result]:
    """Register the function's module for pickling by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
