"""Compute global running totals without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from citygrain.operators.columns import literal_table
from citygrain.runtime import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add the column ``name``: the sum of the integer ``value`` over all preceding rows in ``order``.

    Rows are range-partitioned, and only one total per shuffle partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    totals = dict(sorted(partitioned.groupBy("_range").agg(F.sum(value)).collect()))
    offsets = zip(totals, accumulate(totals.values(), initial=0))
    partitioned = partitioned.join(
        broadcast(literal_table(df.sparkSession, offsets, "_range int, _start long")),
        "_range",
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(
        name, col("_start") + F.sum(value).over(window) - value
    ).drop("_range", "_start")
