"""Start checkpointed streaming queries and wait for them to terminate.

Every streaming job stores its tables and checkpoints under one ``output_dir`` and resumes when rerun with that
directory. By default it processes the available data and returns; with an ``interval`` such as ``"5 minutes"`` it
keeps running.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_stream_start_lock = Lock()


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    output_dir: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run the named streams concurrently. If one fails, the others are stopped and its error is raised.

    A stateful stream maintains one state store per shuffle partition and commits each after every batch. When the
    state is known to stay small, ``state_partitions`` overrides the session's shuffle partition count, which is sized
    for the raw data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with ExitStack() as cleanup:
        queries = []
        with _override_shuffle_partitions(spark, state_partitions):
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{output_dir}/checkpoints/{name}"
                    )
                )
                cleanup.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count.

    A stream copies the session config on startup, so the override is only needed while it starts.
    """
    with _stream_start_lock:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, partitions or original_partitions)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
