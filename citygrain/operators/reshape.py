"""Pivot long tables, join dimensions and fill in missing rows of sparse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
    when,
)

from citygrain.functions.arithmetic import any_of
from citygrain.operators.columns import quoted_col
from citygrain.operators.filters import all_not_null

MAX_PIVOT_LABELS = 1000


def collect_non_null_pairs(
    df: DataFrame, label_col: str, metrics: Sequence[str]
) -> list[tuple[str, str]]:
    """Return the sorted (metric, label) pairs that have at least one non-null value. This triggers a Spark job."""
    counts = (
        df.where(isnotnull(label_col))
        .groupBy(label_col)
        .agg(*[F.count(quoted_col(name)) for name in metrics])
    )
    rows = counts.take(MAX_PIVOT_LABELS + 1)
    if len(rows) > MAX_PIVOT_LABELS:
        raise ValueError(
            f"{label_col} has more than {MAX_PIVOT_LABELS} values, too many to become columns"
        )
    return sorted(
        (metric, row[0])
        for row in rows
        for metric, count in zip(metrics, row[1:])
        if count
    )


def pivot_first(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    order_by: str,
    pairs: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Pivot to one row per key, with each pair's first non-null value by ``order_by`` in ``<metric>_<label>``.

    Each metric is selected independently, and values are never summed. Rows with a null key, a null label or only
    null metrics are dropped. If ``pairs`` is omitted, all remaining columns are metrics and all-null pairs are skipped.
    """
    metrics = [name for name in df.columns if name not in {*keys, label_col, order_by}]
    valid_df = df.where(
        all_not_null([*keys, label_col])
        & any_of(quoted_col(name).isNotNull() for name in metrics)
    )
    if pairs is None:
        pairs = collect_non_null_pairs(valid_df, label_col, metrics)
    if not pairs:
        return valid_df.select(*keys).distinct()

    def first_value(metric: str, label: str) -> Column:
        sort_key = when(
            (col(label_col) == label) & quoted_col(metric).isNotNull(), col(order_by)
        )
        return min_by(quoted_col(metric), sort_key).alias(f"{metric}_{label}")

    return valid_df.groupBy(*keys).agg(
        *[first_value(metric, label) for metric, label in pairs]
    )


def join_dimension(facts: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Left-join a dimension, keeping the fact columns first. Shared non-key columns get ``_x`` and ``_y`` suffixes.

    The join is null-safe, and duplicate dimension keys produce duplicate fact rows. No broadcast hint is set:
    Spark broadcasts the dimension if its measured size allows, and shuffles it otherwise.
    """
    shared_cols = (set(facts.columns) & set(dimension.columns)) - {join_key}
    left = facts.withColumnsRenamed({name: f"{name}_x" for name in shared_cols})
    right = dimension.withColumnsRenamed(
        {join_key: "dimension_key", **{name: f"{name}_y" for name in shared_cols}}
    )
    return left.join(
        right, col(join_key).eqNullSafe(col("dimension_key")), "left"
    ).drop("dimension_key")


def zero_fill_counts(
    counts: DataFrame, keys: Sequence[str], bin_col: str, bins: Column, count_col: str
) -> DataFrame:
    """Return a row for each key and each value of the constant array ``bins``, filling missing counts with 0.

    ``counts`` has one row per key and bin, so the map collected for each key is no larger than ``bins``.
    """
    count_maps = counts.groupBy(*keys).agg(
        map_from_entries(collect_list(struct(bin_col, count_col))).alias("by_slot")
    )
    return count_maps.select(*keys, "by_slot", explode(bins).alias(bin_col)).select(
        *keys,
        bin_col,
        coalesce(try_element_at("by_slot", bin_col), lit(0)).alias(count_col),
    )
