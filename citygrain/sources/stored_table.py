"""A partitioned Parquet table with atomic, idempotent commits.

Overwriting partitions in place would corrupt the table if a write were interrupted. Instead, each change writes
the affected partitions to a new folder, then commits a small JSON manifest that lists the active folders::

    <path>/data/<unique name>/part=<value>/*.parquet
    <path>/commits/<number>.json

Concurrent writers are not supported. DataFrames created before a commit continue to read their original snapshot.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from citygrain.operators.columns import empty_table
from citygrain.runtime import materialized
from citygrain.sources import filesystem


class ChangeId(NamedTuple):
    """Idempotency key for a change: its source and an increasing sequence number, such as a streaming batch ID."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)


class StoredTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        partition_by: Column | None = None,
    ):
        """Open the table at ``path``, which is empty until its first commit.

        ``partition_by`` is the partition expression, such as a row's month. It should have low cardinality.
        """
        self.spark = spark
        self.path = path
        self.types = types
        self._seen: _Commit | None = None
        self._partition = lit("all")
        if partition_by is not None:
            self._partition = coalesce(partition_by.cast("string"), lit("none"))

    def partitions(self) -> list[str]:
        return sorted(self._latest().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``. Triggers a Spark job."""
        return [row[0] for row in df.select(self._partition).distinct().collect()]

    def applied(self) -> dict[str, int]:
        """Return the highest committed sequence number for each source."""
        return dict(self._latest().applied)

    def next_change(self, source: str) -> ChangeId:
        return ChangeId(source, self.applied().get(source, -1) + 1)

    def has_applied(self, change: ChangeId) -> bool:
        return change.number < self.next_change(change.source).number

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally restricted to the given partitions."""
        paths = [
            f"{self.path}/data/{folder}/part={partition}"
            for partition, folders in self._latest().folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        if not paths:
            return empty_table(self.spark, self.types)
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, df: DataFrame, *changes: ChangeId) -> None:
        self.replace(df, (), *changes)

    def overwrite(self, df: DataFrame, *changes: ChangeId) -> None:
        self.replace(df, self.partitions(), *changes)

    def replace(
        self, df: DataFrame, partitions: Collection[str], *changes: ChangeId
    ) -> None:
        """Atomically drop ``partitions``, append ``df`` and record ``changes``.

        This is a no-op if any of the changes has already been applied.
        """
        if any(map(self.has_applied, changes)):
            return
        commit = self._latest()
        folder = uuid.uuid4().hex
        output_df = df.select(*self.types, self._partition.alias("part"))
        output_df.write.partitionBy("part").parquet(f"{self.path}/data/{folder}")

        folders = {
            partition: list(names)
            for partition, names in commit.folders.items()
            if partition not in partitions
        }
        for name in filesystem.list_names(self.spark, f"{self.path}/data/{folder}"):
            if name.startswith("part="):
                folders.setdefault(name.removeprefix("part="), []).append(folder)
        commit = _Commit(commit.number + 1, folders, commit.applied | dict(changes))
        filesystem.publish_text(
            self.spark, self._commit_path(commit.number), json.dumps(asdict(commit))
        )
        self._seen = commit

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *changes: ChangeId,
    ) -> None:
        """Rewrite the partitions affected by ``df`` with the result of ``merge_fn(existing_df, df)``."""
        if any(map(self.has_applied, changes)):
            return
        with materialized(df) as updates_df:
            affected_partitions = self.partitions_of(updates_df)
            if affected_partitions:
                self.replace(
                    merge_fn(self.read(affected_partitions), updates_df),
                    affected_partitions,
                    *changes,
                )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Replace existing rows that match ``df`` on ``keys`` and insert new rows. This operation is idempotent."""

        def upsert_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            merged_df = existing_df.join(
                updates_df, list(keys), "left_anti"
            ).unionByName(updates_df.select(*self.types))
            # Rebalance to avoid every task writing a small file to every partition.
            return merged_df.withColumn("part", self._partition).hint(
                "rebalance", "part"
            )

        self.merge(df, upsert_rows)

    def add_counts(self, df: DataFrame, count_column: str, change: ChangeId) -> None:
        """Merge ``df`` into the table, summing ``count_column`` across rows that match on all other columns."""
        keys = [name for name in self.types if name != count_column]

        def sum_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(updates_df)
                .groupBy(keys)
                .agg(F.sum(count_column).alias(count_column))
            )

        self.merge(df, sum_counts, change)

    def superseded_folders(self) -> list[str]:
        """List data folders that the latest commit does not reference.

        A retention job can expire them once they have no active readers.
        """
        active_folders = {
            folder for folders in self._latest().folders.values() for folder in folders
        }
        names = filesystem.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in names if name not in active_folders
        ]

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commits/{number:012d}.json"

    def _latest(self) -> _Commit:
        """Return the latest commit. The commit log is listed once; later calls only probe for the next number."""
        commit = self._seen
        if commit is None:
            name = filesystem.max_matching_name(
                self.spark, f"{self.path}/commits/*.json"
            )
            commit = (
                self._read_commit(f"{self.path}/commits/{name}") if name else _Commit()
            )
        while filesystem.exists(
            self.spark, next_path := self._commit_path(commit.number + 1)
        ):
            commit = self._read_commit(next_path)
        self._seen = commit
        return commit

    def _read_commit(self, path: str) -> _Commit:
        return _Commit(**json.loads(filesystem.read_text(self.spark, path)))
