"""Deduplication and top-k selection for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, struct


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by``. Null is treated as a regular key value.

    ``aggregates`` are computed over all rows of a key and replace any column with the same name. This uses an
    aggregation rather than a window, so duplicates of a hot key are combined before the shuffle.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate like ``keep_first``, but keep the row with the highest ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, F.max, aggregates)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_cols = [
        name for name in df.columns if name not in {*keys, *order_by, *aggregates}
    ]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("picked"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return deduplicated.select(*keys, "picked.*", *aggregates).select(
        *dict.fromkeys([*df.columns, *aggregates])
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per key, ranked from 1. Each task shuffles at most ``k`` rows per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def top_k_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int
) -> DataFrame:
    """Return the ``k`` smallest distinct non-null values of ``value_col`` per key, with their ``rank``."""
    return top_k(
        df.select(*keys, value_col).where(isnotnull(value_col)).distinct(),
        keys,
        [value_col],
        k,
    )


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` ascending, with nulls last. This requires a shuffle, so use it only just before a sink."""
    return df.orderBy([asc_nulls_last(key) for key in keys])
