"""Logistic regression on a small number of features using Newton's method, with one aggregation per iteration.

Spark ML's L-BFGS is adequate when only the predictions matter. When accurate coefficients are needed, it takes
several times as many passes, and a single extreme outlier can make it stop before reaching the minimum.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 100
# Stop once the predicted relative loss reduction is below this: smaller gains are lost in floating-point error.
TOLERANCE = 1e-11


class _Loss(NamedTuple):
    """The loss, gradient and Hessian for a given weight vector."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_logistic(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], penalty: float
) -> dict[str, float]:
    """Fit the ``intercept`` and weights that minimise total log loss plus ``penalty / 2 * sum(weights ** 2)``.

    Labels must be 0 or 1, and features must be non-null. Returns an empty dict unless both classes are present,
    since there is no minimum otherwise.
    """
    positive_rate = df.agg(F.avg(label_col)).first()[0]
    if positive_rate in (None, 0, 1):
        return {}
    weights = np.array(
        [np.log(positive_rate / (1 - positive_rate)), *[0.0] * len(feature_cols)]
    )
    loss = _compute_loss(df, label_col, feature_cols, penalty, weights)
    step_size = 1.0
    for _ in range(MAX_ITERATIONS):
        step = np.linalg.solve(loss.hessian, loss.gradient)
        if step @ loss.gradient <= TOLERANCE * loss.value:
            return dict(zip(["intercept", *feature_cols], (weights - step).tolist()))
        trial_loss = _compute_loss(
            df, label_col, feature_cols, penalty, weights - step_size * step
        )
        if trial_loss.value <= loss.value:
            weights = weights - step_size * step
            loss = trial_loss
            step_size = 1.0
        else:
            step_size /= 2
    raise ArithmeticError(f"the weights did not settle in {MAX_ITERATIONS} passes")


def _compute_loss(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    penalty: float,
    weights: np.ndarray,
) -> _Loss:
    inputs = [F.lit(1.0), *[F.col(name).cast("double") for name in feature_cols]]
    log_odds = F.col("_log_odds")
    probability = F.col("_chance")
    label = F.col(label_col)
    scored_df = df.withColumn(
        "_log_odds",
        sum(value * weight for value, weight in zip(inputs, weights.tolist())),
    )
    upper_indices = np.triu_indices(len(inputs))
    error = probability - label
    variance = probability * (1 - probability)
    value, gradient, hessian_entries = (
        scored_df.withColumn("_chance", 1 / (1 + F.exp(-log_odds)))
        .agg(
            F.sum(
                F.log1p(F.exp(-F.abs(log_odds)))
                + (F.greatest(log_odds, F.lit(0.0)) - label * log_odds)
            ),
            F.array(*[F.sum(error * value) for value in inputs]),
            F.array(
                *[
                    F.sum(variance * inputs[i] * inputs[j])
                    for i, j in zip(*upper_indices)
                ]
            ),
        )
        .first()
    )
    hessian = np.zeros((len(inputs), len(inputs)))
    ridge = np.diag([0.0, *[penalty] * len(feature_cols)])
    hessian[upper_indices] = hessian.T[upper_indices] = hessian_entries
    return _Loss(
        value + weights @ ridge @ weights / 2,
        gradient + ridge @ weights,
        hessian + ridge,
    )
