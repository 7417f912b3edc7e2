"""Ratio and aggregate helpers that return null instead of raising, or zero instead of null."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the group's rows that match ``condition``, returning 0 if there are none."""
    return zero_if_null(
        F.sum(when(condition, col(value) if isinstance(value, str) else value))
    )


def has_multiple_values(value: Column | str) -> Column:
    """Return whether the group has at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the group's Pearson correlation, or null if either input is constant (``corr`` raises in ANSI mode)."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )
