"""Compute the exact value overlap between columns, for all pairs at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    sort_array,
    struct,
    when,
)

from citygrain.operators.columns import literal_table


def column_overlap(
    value_counts: DataFrame, columns_by_domain: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return overlap statistics for each ordered pair of distinct columns in a domain, including empty columns.

    ``value_counts`` has ``domain``, ``column``, ``value`` (null if missing) and the row count ``rows``. The result
    has the distinct counts ``left_distinct``, ``right_distinct`` and ``shared_distinct``, and the row counts
    ``left_rows`` and ``matched_rows``.

    To avoid pairwise joins, each value is reduced to the set of columns that contain it, and only the few distinct
    sets are expanded into pairs.
    """
    counts = value_counts.groupBy("domain", "column", "value").agg(
        F.sum("rows").alias("rows")
    )
    columns_by_value = counts.groupBy("domain", "value").agg(
        sort_array(collect_list(struct("column", "rows"))).alias("by")
    )
    column_set = when(isnull("value"), array("column")).otherwise(col("by.column"))
    counts_by_set = (
        columns_by_value.select("*", inline("by"))
        .groupBy("domain", "column", column_set.alias("partners"))
        .agg(count("value").alias("shared"), F.sum("rows").alias("rows"))
    )
    all_pairs = literal_table(
        value_counts.sparkSession,
        [
            (domain, *pair, 0, 0)
            for domain, columns in columns_by_domain.items()
            for pair in product(columns, repeat=2)
        ],
        "domain string, left_column string, right_column string, shared bigint, rows bigint",
    )
    pair_counts = (
        all_pairs.union(
            counts_by_set.select(
                "domain", "column", explode("partners"), "shared", "rows"
            )
        )
        .groupBy("left_column", "right_column", "domain")
        .agg(
            F.sum("shared").alias("shared_distinct"),
            F.sum("rows").alias("matched_rows"),
        )
    )
    # A column's largest overlap is with itself, so the window maximum gives its totals.
    left_window, right_window = (
        Window.partitionBy("domain", side) for side in ("left_column", "right_column")
    )
    totals = {
        "left_distinct": F.max("shared_distinct").over(left_window),
        "right_distinct": F.max("shared_distinct").over(right_window),
        "left_rows": F.max("matched_rows").over(left_window),
    }
    return pair_counts.withColumns(totals).where(
        col("left_column") != col("right_column")
    )
