"""Grouped ordinary least squares regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    count,
    covar_pop,
    element_at,
    get,
    pandas_udf,
    when,
)

from citygrain.functions.arithmetic import has_multiple_values
from citygrain.runtime import runs_in_tasks

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def least_squares(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Fit a linear model per key, returning ``rows``, ``intercept``, coefficients, ``r_squared`` and ``target_mean``.

    Spark aggregates each group to its means and covariances, so only a small matrix per group is sent to Python.
    Estimates are null if there is no unique solution, and ``r_squared`` is also null if the target is constant.
    """
    columns = [*features, target]
    covariances = [
        when(
            has_multiple_values(a) & has_multiple_values(b), covar_pop(a, b)
        ).otherwise(0.0)
        for a in columns
        for b in columns
    ]
    moments = df.groupBy(*keys).agg(
        count("*").alias("rows"),
        array(*map(avg, columns)).alias("means"),
        array(*covariances).alias("spread"),
    )
    fitted = moments.withColumn(
        "fit", pandas_udf(_solve_coefficients, "array<double>")("means", "spread")
    )
    estimates = [
        get("fit", index).alias(name)
        for index, name in enumerate(["intercept", *features, "r_squared"])
    ]
    return fitted.select(
        *keys, "rows", *estimates, element_at("means", -1).alias("target_mean")
    )


@runs_in_tasks
def _solve_coefficients(means: pd.Series, spreads: pd.Series) -> pd.Series:
    def fit(mean: np.ndarray, covariances: np.ndarray) -> list[float]:
        cov_matrix = covariances.reshape(len(mean), len(mean))
        cov_xx = cov_matrix[:-1, :-1]
        cov_xy = cov_matrix[:-1, -1]
        var_y = cov_matrix[-1, -1]
        std_x = np.sqrt(cov_xx.diagonal())
        if not (np.isfinite(cov_matrix).all() and std_x.all()):
            return []
        if (
            np.linalg.eigvalsh(cov_xx / np.outer(std_x, std_x))[0]
            < _COLLINEARITY_TOLERANCE
        ):
            return []
        coefficients = np.linalg.solve(cov_xx, cov_xy)
        r_squared = [coefficients @ cov_xy / var_y] if var_y else []
        return [mean[-1] - coefficients @ mean[:-1], *coefficients, *r_squared]

    return pd.Series(map(fit, means, spreads), dtype=object)
