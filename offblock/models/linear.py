"""Regularised linear regression from the Gram matrix of the features and the label.

The Gram matrix is a sufficient statistic for least squares. Spark computes it in one scan, after
which every penalty and cross-validation fold is a 14 by 14 problem. Fitting each one separately
would rescan the data every time.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, lit, posexplode

from offblock.errors import NotConvergedError
from offblock.models.features import FEATURES
from offblock.schema import LABEL
from offblock.sources.tables import create_small_table

_COLUMNS = (*FEATURES, LABEL)
_VARIANCE_EPSILON = 1e-13
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 2_000


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model, with coefficients in the original units of the ``FEATURES``."""

    intercept: float
    coefficients: np.ndarray

    def terms(self) -> list[tuple[str, float]]:
        return [
            *zip(FEATURES, self.coefficients.tolist()),
            ("intercept", self.intercept),
        ]


@dataclass(frozen=True)
class Moments:
    """The Gram matrix sum(z z'), where z is 1 followed by the features and label minus ``origin``.

    The origin is one of the input rows. Subtracting it keeps the sums well conditioned and makes
    them exactly 0 for a constant column.
    """

    origin: np.ndarray
    sums: np.ndarray

    @classmethod
    def by_group(
        cls, df: DataFrame, group_col: Column, columns: Sequence[str] = _COLUMNS
    ) -> dict[int, "Moments"]:
        """Compute the moments per value of ``group_col``, which must have low cardinality (e.g. a fold ID)."""
        first_row = df.select(*columns).first()
        if first_row is None:
            return {}
        origin = np.array(first_row, dtype=float)
        z = array(
            lit(1.0),
            *(col(name) - shift for name, shift in zip(columns, origin.tolist())),
        )
        size = len(columns) + 1

        # Group by matrix row, as one aggregate column per cell would be too wide for code generation.
        # The matrix is symmetric, so each row only needs the half starting at its diagonal, wrapping around.
        offsets = range(size // 2 + 1)
        half_rows_df = (
            df.select(group_col.alias("key"), z.alias("z"))
            .select(
                "key",
                concat("z", "z").alias("twice"),
                posexplode("z").alias("position", "factor"),
            )
            .groupBy("key", "position")
            .agg(
                *(
                    expr(f"sum(factor * twice[position + {offset}])")
                    for offset in offsets
                )
            )
        )
        matrices = defaultdict(lambda: np.zeros((size, size)))
        for key, row_index, *sums in half_rows_df.collect():
            col_indices = [(row_index + offset) % size for offset in offsets]
            matrices[key][row_index, col_indices] = matrices[key][
                col_indices, row_index
            ] = sums
        return {key: cls(origin, sums) for key, sums in matrices.items()}

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str] = _COLUMNS) -> "Moments | None":
        """Compute the moments over all rows, or return None if ``df`` is empty."""
        return cls.by_group(df, lit(0), columns).get(0)

    @classmethod
    def pooled(cls, groups: Iterable["Moments"]) -> "Moments":
        """Merge the moments of several groups, which must come from the same ``by_group`` call."""
        groups = list(groups)
        return cls(groups[0].origin, sum(group.sums for group in groups))

    @property
    def n_rows(self) -> int:
        return round(self.sums[0, 0])

    def fit(self, penalty: float, l1_share: float) -> LinearFit:
        """Fit an elastic net on standardised features with an unpenalised intercept, using MLlib's objective.

        With s the population standard deviation of a column, and w = s b for a feature, this minimises
        ``MSE / 2 + penalty * (l1_share * sum(|w|) + (1 - l1_share) * sum(w^2) / (2 s_label))``.
        A constant feature gets a coefficient of 0. If the label is constant, all coefficients are 0.
        """
        means, stds, correlation = self.standardised()
        nonconstant = np.flatnonzero(stds[:-1] * stds[-1])
        coefficients = np.zeros(len(FEATURES))
        if nonconstant.size:
            scaled_penalty = penalty / stds[-1]
            hessian = correlation[np.ix_(nonconstant, nonconstant)] + np.eye(
                nonconstant.size
            ) * scaled_penalty * (1 - l1_share)
            weights = _run_coordinate_descent(
                hessian, correlation[nonconstant, -1], scaled_penalty * l1_share
            )
            coefficients[nonconstant] = weights * stds[-1] / stds[nonconstant]
        return LinearFit(float(means[-1] - coefficients @ means[:-1]), coefficients)

    def rmse(self, model: LinearFit) -> float:
        """Return the RMSE of any linear model on the rows summarised by these moments."""
        offset = (
            model.intercept + model.coefficients @ self.origin[:-1] - self.origin[-1]
        )
        residual_weights = np.concatenate([[offset], model.coefficients, [-1.0]])
        return math.sqrt(
            max(residual_weights @ self.sums @ residual_weights, 0.0) / self.sums[0, 0]
        )

    def equivalent_rows(self, spark: SparkSession) -> DataFrame:
        """Return 30 synthetic rows of features and label with the same means and covariances, two per principal axis.

        Any least-squares estimator fits the same model to these rows as to the original data.
        """
        means, stds, correlation = self.standardised()
        eigenvalues, eigenvectors = np.linalg.eigh(correlation)
        offsets = (
            eigenvectors * np.sqrt(eigenvalues.clip(min=0) * means.size)
        ).T * stds
        rows = np.concatenate([means + offsets, means - offsets])
        return create_small_table(
            spark, rows.tolist(), ", ".join(f"{name} double" for name in _COLUMNS)
        ).coalesce(1)

    def standardised(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return means, population standard deviations and correlations. The last two are 0 for a constant column."""
        mean_products = self.sums / self.sums[0, 0]
        shifted_means = mean_products[0, 1:]
        covariance = mean_products[1:, 1:] - np.outer(shifted_means, shifted_means)
        has_variance = (
            np.diag(covariance) > _VARIANCE_EPSILON * np.diag(mean_products)[1:]
        )
        stds = np.sqrt(np.where(has_variance, np.diag(covariance), 0))
        scale = np.outer(stds, stds)
        return (
            self.origin + shifted_means,
            stds,
            np.divide(covariance, scale, out=np.zeros_like(scale), where=scale > 0),
        )


def _run_coordinate_descent(
    hessian: np.ndarray, linear_term: np.ndarray, l1: float
) -> np.ndarray:
    """Minimise ``w' hessian w / 2 - linear_term' w + l1 |w|`` by coordinate descent (Friedman et al., 2010).

    Coordinate descent converges slowly on nearly collinear features, such as the two departure times. Each sweep is
    therefore followed by a Newton step on the non-zero weights, truncated so that no weight changes sign.
    """
    weights = np.zeros(linear_term.size)
    for _ in range(_MAX_ITERATIONS):
        previous_weights = weights.copy()
        for j in range(linear_term.size):
            residual = (
                linear_term[j] - hessian[j] @ weights + hessian[j, j] * weights[j]
            )
            weights[j] = (residual - np.clip(residual, -l1, l1)) / hessian[j, j]
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            return weights
        active = np.flatnonzero(weights)
        neg_gradient = (linear_term - hessian @ weights - l1 * np.sign(weights))[active]
        step = np.linalg.lstsq(
            hessian[np.ix_(active, active)], neg_gradient, rcond=_TOLERANCE
        )[0]
        is_shrinking = (step * weights[active] < 0) & (l1 > 0)
        weights[active] += step * np.min(
            -weights[active][is_shrinking] / step[is_shrinking], initial=1.0
        )
    raise NotConvergedError(
        f"the elastic net did not settle in {_MAX_ITERATIONS} sweeps"
    )
