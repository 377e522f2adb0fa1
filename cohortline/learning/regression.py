"""Fit many small linear models from cross-product matrices aggregated in Spark.

A single pass reduces each group to a square matrix with one row and column per variable. That
matrix is sufficient for a least-squares fit on any subset of the variables, at any row count.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, posexplode


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model and its sum of squared errors on the training data."""

    coefficients: dict[str, float]
    squared_error: float


@dataclass(frozen=True)
class CrossProducts:
    """Pairwise products of the variables, summed over the rows of one group."""

    names: list[str]
    sums: np.ndarray

    def fit(
        self,
        target: str,
        penalties: Mapping[str, float],
        non_negative: Collection[str] = (),
    ) -> LinearFit:
        """Fit a ridge regression of `target`; `penalties` maps each feature to its L2 penalty."""
        feature_idx = [self.names.index(name) for name in penalties]
        target_idx = self.names.index(target)
        gram = self.sums[np.ix_(feature_idx, feature_idx)]
        moments = self.sums[feature_idx, target_idx]
        is_constrained = np.array([name in non_negative for name in penalties])
        solution = _solve_normal_equations(
            gram + np.diag(list(penalties.values())), moments, is_constrained
        )
        sse = (
            self.sums[target_idx, target_idx]
            - 2 * solution @ moments
            + solution @ gram @ solution
        )
        return LinearFit(
            dict(zip(penalties, solution.tolist(), strict=True)), max(float(sse), 0.0)
        )


def compute_cross_products(
    df: DataFrame,
    group_cols: Sequence[str],
    variables: Mapping[str, Column],
    weight: Column | float = 1,
) -> dict[tuple, CrossProducts]:
    """Collect the weighted cross-products of non-null `variables` for a small number of groups."""
    names = list(variables)
    vector = array(*variables.values()).cast("array<double>")
    products_sql = ", ".join(
        f"sum(weight * factor * vector[{i}])" for i in range(len(names))
    )
    matrix_rows_df = (
        df.select(*group_cols, vector.alias("vector"), lit(weight).alias("weight"))
        .select("*", posexplode("vector").alias("line", "factor"))
        .groupBy(*group_cols, "line")
        .agg(expr(f"array({products_sql})"))
    )
    sums: dict[tuple, np.ndarray] = defaultdict(
        lambda: np.zeros((len(names), len(names)))
    )
    for *group, row_idx, totals in matrix_rows_df.collect():
        sums[tuple(group)][row_idx] = totals
    return {group: CrossProducts(names, matrix) for group, matrix in sums.items()}


def _solve_normal_equations(
    gram: np.ndarray, moments: np.ndarray, is_constrained: np.ndarray
) -> np.ndarray:
    """Solve the normal equations by Murty's pivoting rule, keeping constrained unknowns >= 0."""
    tolerance = 1e-9 * max(np.abs(moments).max(), 1.0)
    is_free = np.ones(len(moments), dtype=bool)
    while True:
        solution = np.zeros(len(moments))
        solution[is_free] = np.linalg.solve(
            gram[np.ix_(is_free, is_free)], moments[is_free]
        )
        can_reduce_loss = moments - gram @ solution > tolerance
        violations = np.flatnonzero(
            is_constrained & np.where(is_free, solution < 0, can_reduce_loss)
        )
        if not violations.size:
            return solution
        is_free[violations[0]] ^= True
