"""Validation rules. Predicates filter rows; the ``nullify_`` operators keep the row and set invalid values to null."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, least, lit, when

from citygrain.functions.arithmetic import all_of
from citygrain.study import BoundingBox


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(isnotnull(name) for name in col_names)


def in_year(date_col: str, year: int, end_year: int | None = None) -> Column:
    """Check that the date falls in ``year``, or in ``year`` through ``end_year`` if given.

    Unlike ``year(date)``, a range predicate is pushed down to the Parquet scan.
    """
    return col(date_col).between(date(year, 1, 1), date(end_year or year, 12, 31))


def none_negative(col_names: Iterable[str]) -> Column:
    """Check that none of the given columns is negative; nulls pass."""
    zero = lit(0.0)
    return least(zero, zero, *col_names) >= 0


def in_time_order(start_col: str, end_col: str) -> Column:
    """Check that ``end_col`` is not before ``start_col``; equal and null timestamps pass."""
    return coalesce(col(end_col) >= col(start_col), lit(True))


def in_box(box: BoundingBox) -> Column:
    """Check that ``latitude`` and ``longitude`` fall within the bounding box; nulls fail."""
    return col("latitude").between(box.south, box.north) & col("longitude").between(
        box.west, box.east
    )


def nullify_out_of_range(
    df: DataFrame, col_name: str, low: float, high: float
) -> DataFrame:
    """Set values outside ``[low, high]`` to null, if the column exists."""
    if col_name not in df.columns:
        return df
    return df.withColumn(
        col_name, when(col(col_name).between(low, high), col(col_name))
    )


def nullify_negatives(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Set negative values in the given columns to null, skipping missing columns."""
    existing_cols = [name for name in col_names if name in df.columns]
    return df.withColumns(
        {name: when(col(name) >= 0, col(name)) for name in existing_cols}
    )


def nullify_inverted_pair(df: DataFrame, low: str, high: str) -> DataFrame:
    """Set both values to null where ``high`` is less than ``low``, since either could be the invalid one."""
    if low not in df.columns or high not in df.columns:
        return df
    is_inverted = col(high) < col(low)
    return df.withColumns(
        {name: when(is_inverted, None).otherwise(col(name)) for name in (low, high)}
    )
