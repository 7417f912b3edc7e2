"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, percentile_approx, size, when

from citygrain.functions.arithmetic import any_of
from citygrain.operators.columns import union_by_name
from citygrain.runtime import materialize

# Groups with more distinct values than this are compacted before being sorted in a single task.
VALUES_PER_TASK = 1_000_000
_NUM_RANGES = 128


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return each group's ``total_weight`` and named quantiles, interpolating linearly between adjacent values.

    ``histogram`` has non-null ``keys`` and one row per distinct ``value`` with its ``weight``. It is read more than
    once, so it should be materialized. The built-in ``percentile`` would hold a whole group in one task's memory.
    """
    while True:
        large_groups = (
            histogram.groupBy(*keys)
            .count()
            .where(col("count") > max(values_per_task, 4 * _NUM_RANGES))
        )
        if large_groups.isEmpty():
            break
        histogram = materialize(
            _compact_histogram(
                histogram, list(keys), large_groups.drop("count"), quantiles.values()
            )
        )

    def interpolate(quantile: float) -> Column:
        lower, upper = (
            F.max(when(condition, col("value")))
            for condition in _quantile_bound_conditions(quantile)
        )
        fraction = quantile * (F.sum("weight") - 1) % 1
        return when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    quantile_cols = [
        interpolate(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return (
        _with_ranks(histogram, keys, "value")
        .groupBy(*keys)
        .agg(F.sum("weight").alias("total_weight"), *quantile_cols)
    )


def _with_ranks(histogram: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    return histogram.withColumns(
        {
            "through": F.sum("weight").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum("weight").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def _quantile_bound_conditions(quantile: float) -> list[Column]:
    """Return conditions matching the ranked rows that contain the quantile's lower and upper interpolation bounds."""
    position = quantile * (col("total") - 1)
    cumulative_weight = col("through")
    return [
        rank.between(cumulative_weight - col("weight"), cumulative_weight - 1)
        for rank in (floor(position), ceil(position))
    ]


def _compact_histogram(
    histogram: DataFrame,
    keys: list[str],
    large_groups: DataFrame,
    quantiles: Collection[float],
) -> DataFrame:
    """Bin large groups into value ranges, and collapse each range that contains no target rank into one row.

    The range boundaries are approximate but the weights are exact, so every target rank still maps to the same value.
    """
    large_group_rows = histogram.join(materialize(large_groups), keys, "left_semi")
    probabilities = [i / _NUM_RANGES for i in range(1, _NUM_RANGES)]
    boundaries = materialize(
        large_group_rows.groupBy(*keys).agg(
            percentile_approx("value", probabilities).alias("cuts")
        )
    )
    range_index = size(F.filter("cuts", lambda boundary: boundary <= col("value")))
    binned = histogram.join(boundaries, keys).select(
        *keys, "value", "weight", range_index.alias("range")
    )

    range_totals = binned.groupBy(*keys, "range").agg(
        F.min("value").alias("value"), F.sum("weight").alias("weight")
    )
    has_target_rank = any_of(
        condition
        for quantile in quantiles
        for condition in _quantile_bound_conditions(quantile)
    )
    ranges = materialize(
        _with_ranks(range_totals, keys, "range").withColumn("wanted", has_target_rank)
    )
    parts = [
        histogram.join(boundaries, keys, "left_anti"),
        binned.join(ranges.where("wanted"), [*keys, "range"], "left_semi"),
        ranges.where(~col("wanted")),
    ]
    return union_by_name(part.select(*keys, "value", "weight") for part in parts)
