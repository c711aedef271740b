"""Prediction intervals for budget forecasts."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.units import budget_to_spend_exprs
from spendcast.regression.model import weighted_sum_sql
from spendcast.regression.summary import Summary

Z_95 = 1.96


def with_prediction_interval(
    budgets_df: DataFrame, train_summary: Summary, z: float = Z_95
) -> DataFrame:
    """Add each budget's least-squares `predicted_revenue` and its prediction interval half-width, `margin`.

    The margin is z * s * sqrt(1 + leverage), so it widens for budgets far from the training data. Both columns are null
    if the fit isn't unique or leaves no degrees of freedom to estimate the residual standard error s.
    """
    residual_dof = train_summary.count - len(train_summary.basis.powers) - 1
    if residual_dof <= 0 or not train_summary.has_unique_fit():
        return budgets_df.withColumns(
            dict.fromkeys(("predicted_revenue", "margin"), F.lit(None).cast("double"))
        )

    model = train_summary.fit()
    residual_std = train_summary.error_norm(model) / math.sqrt(residual_dof)
    # Non-nullable terms halve the generated code, which keeps it small enough for the JVM to compile.
    standardized = enumerate(model.standardized_sql(budget_to_spend_exprs()))
    terms = {
        f"term_{i}": F.expr(f"coalesce({sql}, double('NaN'))")
        for i, sql in standardized
    }
    # With X = QR, the leverage x' inv(X'X) x is the squared norm of x' inv(R), where inv(R) is triangular.
    r_inv = np.linalg.inv(train_summary.regressors(model)[:-1])
    components = (
        weighted_sum_sql(column[: i + 1], ["1", *terms][: i + 1])
        for i, column in enumerate(r_inv.T)
    )
    margin = (
        z
        * residual_std
        * F.sqrt(
            1 + F.expr(" + ".join(f"power({component}, 2)" for component in components))
        )
    )
    forecast_cols = {
        "predicted_revenue": model.predict(budget_to_spend_exprs()),
        "margin": F.nanvl(margin, F.lit(None)),
    }
    return budgets_df.withColumns(terms).withColumns(forecast_cols).drop(*terms)
