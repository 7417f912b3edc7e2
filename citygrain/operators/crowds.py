"""Detect hot (skewed) keys so that the remaining keys can use a cheaper execution path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from citygrain.runtime import materialize


class HotKeys:
    """The values of ``keys`` that occur more than ``size`` times in ``rows``.

    Only key hashes are counted and shuffled, so a collision may mark a rare key as hot, but does so consistently
    across DataFrames. The hashes are materialized so that Spark knows their size and broadcasts them only if small.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], size: int):
        # Cast first: another DataFrame may store the same keys with different types, which would hash differently.
        self._hash = xxhash64(
            *[col(key).try_cast(rows.schema[key].dataType) for key in keys]
        )
        key_counts = rows.groupBy(self._hash.alias("crowd")).count()
        self._hashes = materialize(
            key_counts.where(col("count") > size).select("crowd")
        )

    def is_empty(self) -> bool:
        return self._hashes.isEmpty()

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have a hot key."""
        return df.join(self._hashes, self._hash == self._hashes["crowd"], "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that do not have a hot key."""
        return df.join(self._hashes, self._hash == self._hashes["crowd"], "left_anti")
