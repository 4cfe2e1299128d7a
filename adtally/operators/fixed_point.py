"""Fixed-point iteration over a table of values."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, col, get, greatest, least, lit

from adtally.session import materialize_with_metrics

# Number of past results combined into the next estimate, and its maximum distance from the latest result.
_HISTORY_SIZE = 8
_MAX_EXTRAPOLATION = 0.5


def solve_fixed_point(
    initial_values: DataFrame,
    key: str,
    update: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_sweeps: int = 500,
) -> DataFrame:
    """Apply ``update`` to rows of ``key`` and ``value`` until every value changes by less than ``tolerance``.

    Uses Anderson acceleration (Anderson, 1965): each estimate combines recent results with weights that
    minimize the combined residual, which converges much faster than plain iteration. The history stays
    in the DataFrame; only the inner products of the residuals are collected to the driver.
    """
    empty_history = array().cast("array<double>")
    state = initial_values.select(
        key,
        col("value").alias("guess"),
        empty_history.alias("results"),
        empty_history.alias("steps"),
    )
    gram_matrix = np.zeros((0, 0))
    for _ in range(max_sweeps):
        updated = state.join(
            update(state.select(key, col("guess").alias("value"))), key
        ).withColumns(
            {
                "results": F.slice(
                    array_prepend("results", col("value")), 1, _HISTORY_SIZE
                ),
                "steps": F.slice(
                    array_prepend("steps", col("value") - col("guess")),
                    1,
                    _HISTORY_SIZE,
                ),
            }
        )
        depth = min(len(gram_matrix) + 1, _HISTORY_SIZE)
        residuals = [get("steps", lag) for lag in range(depth)]
        state, metrics = materialize_with_metrics(
            updated,
            longest=F.max(F.abs(residuals[0])),
            products=array(*(F.sum(residuals[0] * residual) for residual in residuals)),
        )
        if (metrics["longest"] or 0.0) < tolerance:
            return state.select(key, "value")
        gram_matrix = np.pad(gram_matrix, (1, 0))[:depth, :depth]
        gram_matrix[0] = gram_matrix[:, 0] = metrics["products"]
        state = state.select(
            key, _anderson_mix(gram_matrix).alias("guess"), "results", "steps"
        )
    raise RuntimeError(f"no fixed point within {tolerance} after {max_sweeps} sweeps")


def _anderson_mix(gram_matrix: np.ndarray) -> Column:
    scale = 1 / np.sqrt(gram_matrix.diagonal())
    weights = scale * np.linalg.solve(
        gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(scale)), scale
    )
    latest = col("value")
    extrapolation = sum(
        float(weight / weights.sum()) * (get("results", lag) - latest)
        for lag, weight in enumerate(weights)
    )
    return latest + greatest(
        lit(-_MAX_EXTRAPOLATION), least(lit(_MAX_EXTRAPOLATION), extrapolation)
    )
