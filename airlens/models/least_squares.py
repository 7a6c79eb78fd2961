"""Batched least squares: solve one small regression per row of centred sums."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf

# Predictors count as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def column_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Return the column pairs in the scatter matrix's upper triangle, in row-major order."""
    return list(combinations_with_replacement(columns, 2))


def scatter_matrix_agg(columns: Sequence[str]) -> Column:
    """Aggregate the centred sum of products for each of ``column_pairs`` into an array.

    Merging partial aggregates introduces floating-point error even for a constant column, so
    entries involving one are explicitly set to 0.
    """
    sum_exprs = (
        f"IF(min({x}) < max({x}) AND min({y}) < max({y}), regr_sxy({x}, {y}), 0)"
        for x, y in column_pairs(columns)
    )
    return expr(f"array({', '.join(sum_exprs)})")


def solve_slopes(scatter_col: str, num_predictors: int, ridge: float = 0.0) -> Column:
    """Compute least-squares slopes from ``scatter_matrix_agg``, with the last variable as target.

    Returns null if the solution is not unique. A ``ridge`` penalty on the standardised predictors
    makes it unique, and gives a constant predictor a slope of 0.
    """
    size = num_predictors + 1
    tolerance = _COLLINEARITY_TOLERANCE

    @pandas_udf("array<double>")
    def solve(upper_triangles: pd.Series) -> pd.Series:
        rows, columns = np.triu_indices(size)
        scatter = np.empty((len(upper_triangles), size, size))
        scatter[:, rows, columns] = scatter[:, columns, rows] = np.stack(
            upper_triangles
        )
        scatter[~np.isfinite(scatter).all(axis=(1, 2))] = 0
        scale = np.sqrt(np.diagonal(scatter, axis1=1, axis2=2)[:, :-1])
        scale[scale == 0] = 1
        correlations = scatter[:, :-1, :-1] / scale[:, :, None] / scale[:, None, :]
        system = correlations + ridge * np.eye(size - 1)
        is_full_rank = np.linalg.eigvalsh(system)[:, 0] > tolerance
        system[~is_full_rank] = np.eye(size - 1)
        slopes = (
            np.linalg.solve(system, (scatter[:, :-1, -1] / scale)[..., None])[..., 0]
            / scale
        )
        return pd.Series(
            [row if is_valid else None for row, is_valid in zip(slopes, is_full_rank)]
        )

    return solve(scatter_col)
