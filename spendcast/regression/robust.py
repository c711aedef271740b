"""Huber regression, which is robust to misbooked revenue: squared loss for small errors, absolute loss for large ones.

MLlib's Huber regression estimates its own scale, so it can't minimize the loss at a fixed threshold in currency units.
"""

from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.regression.aggregation import collect_summaries, summarize, summarize_all
from spendcast.regression.basis import LABEL, PolynomialBasis
from spendcast.regression.model import RevenueModel
from spendcast.regression.summary import Summary
from spendcast.session import cached

HUBER_THRESHOLD = 50_000.0

_INITIAL_DAMPING = 0.1
_MIN_DAMPING = 1e-6
_LOSS_TOLERANCE = 1e-12


class NotConvergedError(RuntimeError):
    """Raised when the robust fit does not converge within the iteration limit."""


class RobustFit(NamedTuple):
    """The fitted model, its mean Huber loss, and the mean Huber loss of the least-squares baseline."""

    model: RevenueModel | None
    row_count: int
    robust_loss: float | None
    least_squares_loss: float | None
    iterations: int


class _HuberEvaluation(NamedTuple):
    """A model with summaries of its inliers (`near`) and outliers (`far`, weighted by threshold / |error|)."""

    model: RevenueModel
    near: Summary
    far: Summary
    loss: float


def fit_huber(
    df: DataFrame,
    basis: PolynomialBasis,
    threshold: float = HUBER_THRESHOLD,
    tolerance: float = 1e-7,
    max_iterations: int = 200,
) -> RobustFit:
    """Minimize the mean Huber loss over complete rows with damped Newton steps, scanning the cached input once per step.

    The fit converges when a step would change the predictions by at most `tolerance * threshold`.
    """
    with cached(df.select(*basis.features, LABEL)) as cached_df:
        summary = summarize_all(cached_df, basis)
        if not summary.count:
            return RobustFit(None, 0, None, None, 0)
        best = least_squares = _evaluate_model(cached_df, summary.fit(), threshold)
        damping = _INITIAL_DAMPING
        for iteration in range(max_iterations + 1):
            model, rms_change = _damped_newton_step(best, damping)
            if rms_change <= tolerance * threshold:
                best = min(best, least_squares, key=lambda evaluation: evaluation.loss)
                return RobustFit(
                    best.model, summary.count, best.loss, least_squares.loss, iteration
                )
            candidate = _evaluate_model(cached_df, model, threshold)
            if damping == 1 or candidate.loss <= best.loss * (1 + _LOSS_TOLERANCE):
                best, damping = candidate, max(damping / 10, _MIN_DAMPING)
            else:
                damping = min(damping * 4, 1)
    raise NotConvergedError(
        f"The robust fit did not converge in {max_iterations} iterations"
    )


def _evaluate_model(
    df: DataFrame, model: RevenueModel, threshold: float
) -> _HuberEvaluation:
    abs_error = F.col("error")
    weighted_df = df.withColumn(
        "error", F.abs(model.predict() - F.col(LABEL))
    ).withColumns(
        {
            "is_far": abs_error > threshold,
            "weight": threshold / F.greatest(abs_error, F.lit(threshold)),
        }
    )
    inliers, outliers = collect_summaries(
        summarize(weighted_df, ["is_far"], model.basis, "weight"), model.basis, 2
    )
    loss = (
        inliers.error_norm(model) ** 2 / 2
        + outliers.error_norm(model) ** 2
        - outliers.count * threshold**2 / 2
    )
    return _HuberEvaluation(
        model, inliers, outliers, loss / (inliers.count + outliers.count)
    )


def _damped_newton_step(
    current: _HuberEvaluation, damping: float
) -> tuple[RevenueModel, float]:
    """Return the updated model and the weighted root mean square change in its predictions.

    Outliers add no curvature to the loss, so a damping of 0 gives the Newton step. A damping of 1 gives the iteratively
    reweighted least squares (IRLS) step, which converges more slowly but never increases the loss.
    """
    model = current.model
    x_inliers = current.near.regressors(model)
    x_outliers = current.far.regressors(model)
    gradient = x_inliers.T @ current.near.errors(
        model
    ) + x_outliers.T @ current.far.errors(model)
    inv_hessian_factor = np.linalg.pinv(
        np.vstack([x_inliers, np.sqrt(damping) * x_outliers]), rcond=1e-11
    )
    step = -inv_hessian_factor @ (inv_hessian_factor.T @ gradient)
    rms_change = np.linalg.norm(np.vstack([x_inliers, x_outliers]) @ step) / np.hypot(
        x_inliers[0, 0], x_outliers[0, 0]
    )
    weights = tuple((model.weights + step[1:]).tolist())
    return replace(
        model, intercept=float(model.intercept + step[0]), weights=weights
    ), float(rms_change)
