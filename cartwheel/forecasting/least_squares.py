"""Linear forecasters fitted from sufficient statistics.

The squared error of a linear model depends on its samples only through the cross-product sums of (1, inputs,
targets). Spark aggregates these in one pass, for any number of samples and series; fitting, scoring and gradients
then need only a 10x10 matrix. Weights are 7x3: the intercept, then the inputs (oldest first), for each forecast step.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    expr,
    lit,
    pandas_udf,
    transform,
    zip_with,
)

from cartwheel.forecasting.samples import HORIZON, NUM_LAGS, SAMPLE_LENGTH

NUM_TERMS = 1 + NUM_LAGS


def cross_product_sums(weight_expr: str = "1D") -> Column:
    """Aggregate samples into the upper triangle of the weighted cross-product matrix, as input to ``Moments``."""
    terms = ["1D", *(f"double(run[{index}])" for index in range(SAMPLE_LENGTH))]
    sum_exprs = (
        f"sum({weight_expr} * {left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    return expr(f"array({', '.join(sum_exprs)})")


class Moments:
    """The cross-product (Gram) matrix of a set of samples. An empty set gives a zero matrix."""

    def __init__(self, sums):
        upper = np.zeros((1 + SAMPLE_LENGTH, 1 + SAMPLE_LENGTH))
        upper[np.triu_indices_from(upper)] = np.nan_to_num(
            np.asarray(sums, dtype=float)
        )
        self.matrix = upper + np.triu(upper, 1).T
        self.weight = self.matrix[0, 0]
        self.count = int(self.weight)

    def has_unique_fit(self) -> bool:
        """Return whether the centered inputs have full rank, meaning none is constant or collinear with the others."""
        return np.linalg.matrix_rank(self._scatter()[:NUM_LAGS, :NUM_LAGS]) == NUM_LAGS

    def fit(self, penalty: float = 0.0) -> np.ndarray:
        """Return the least-squares weights with an L2 (ridge) ``penalty`` on the input weights.

        If the solution is not unique, return the one whose input weights have the minimum norm.
        """
        scatter = self._scatter()
        means = self.matrix[0, 1:] / self.weight
        normal_matrix = scatter[:NUM_LAGS, :NUM_LAGS] + self.weight * penalty * np.eye(
            NUM_LAGS
        )
        slopes = np.linalg.lstsq(normal_matrix, scatter[:NUM_LAGS, NUM_LAGS:])[0]
        return np.vstack([means[NUM_LAGS:] - means[:NUM_LAGS] @ slopes, slopes])

    def errors(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean squared error of each forecast step."""
        residual_weights = np.vstack([weights, -np.eye(HORIZON)])
        return np.maximum(
            (residual_weights * (self.matrix @ residual_weights)).sum(axis=0)
            / self.count,
            0.0,
        )

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean squared error over all forecast steps."""
        residual_weights = np.vstack([weights, -np.eye(HORIZON)])
        return 2 * self.matrix[:NUM_TERMS] @ residual_weights / (self.count * HORIZON)

    def _scatter(self) -> np.ndarray:
        """Return the centered scatter matrix, scaled by the total sample weight so that integer values stay exact."""
        sums = self.matrix[0, 1:]
        return self.weight * self.matrix[1:, 1:] - np.outer(sums, sums)


def naive_weights() -> np.ndarray:
    """Return the weights of the naive forecast, which repeats the last observed count."""
    weights = np.zeros((NUM_TERMS, HORIZON))
    weights[-1] = 1.0
    return weights


def fit_weights(sums: Column, penalty: float) -> Column:
    """Fit a model to each row's cross-product sums, returning one weight array per forecast step."""

    @pandas_udf("array<array<double>>")
    def fit_batch(batch: pd.Series) -> pd.Series:
        return batch.map(lambda row: Moments(row).fit(penalty).T.tolist())

    return fit_batch(sums)


def predict_counts(weights: Column, input_window: Column) -> Column:
    """Predict the next three counts from six input counts, given one weight array per forecast step."""
    terms = concat(array(lit(1.0)), input_window.cast("array<double>"))
    return transform(
        weights,
        lambda step_weights: aggregate(
            zip_with(step_weights, terms, lambda w, x: w * x),
            lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
