"""Batch scoring of budgets. The model is an expression in the query plan, so scoring needs no join or shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.channels import BUDGET_COLUMNS
from spendcast.functions.numeric import percent_change
from spendcast.functions.sliders import SLIDER_STEP, SLIDER_VALUES
from spendcast.functions.units import budget_to_spend_exprs, forecast_roi
from spendcast.operators.budgets import LAST_MONTH, PLANNED_MONTH, baseline_roi
from spendcast.regression.model import RevenueModel


def budget_grid(spark: SparkSession) -> DataFrame:
    """Generate all 194,481 slider combinations by decoding each row ID's base-21 digits as slider positions."""
    base = len(SLIDER_VALUES)
    budget_exprs = (
        f"id DIV {base**i} % {base} * {SLIDER_STEP} AS {name}"
        for i, name in enumerate(BUDGET_COLUMNS)
    )
    return spark.range(base ** len(BUDGET_COLUMNS)).selectExpr(*budget_exprs)


def predicted_revenue(model: RevenueModel, **deltas: int) -> Column:
    """Return the signed revenue prediction for a row's budgets, after adding `deltas` to the named budget columns."""
    return model.predict(budget_to_spend_exprs(**deltas))


def with_forecast(budgets: DataFrame, model: RevenueModel) -> DataFrame:
    """Add `predicted_revenue` and `roi`; both are null where a budget is missing."""
    predictions = budgets.withColumn("predicted_revenue", predicted_revenue(model))
    return predictions.withColumn("roi", forecast_roi(F.col("predicted_revenue")))


def as_planned_budgets(
    budgets: DataFrame, model: RevenueModel, planned_month: str = PLANNED_MONTH
) -> DataFrame:
    """Add the `month` and forecast `roi` columns required by the budget table."""
    return budgets.withColumns(
        {"month": F.lit(planned_month), "roi": forecast_roi(predicted_revenue(model))}
    )


def with_change_vs_last_month(
    forecasts: DataFrame, budgets: DataFrame, last_month: str = LAST_MONTH
) -> DataFrame:
    """Add last month's ROI from the saved budgets as `baseline_roi`, and each forecast's `change_pct` against it."""
    with_baseline = forecasts.withColumn(
        "baseline_roi", baseline_roi(budgets, last_month).scalar()
    )
    return with_baseline.withColumn(
        "change_pct", percent_change(F.col("roi"), F.col("baseline_roi"))
    )


def rescore_planned_month(
    budgets: DataFrame, model: RevenueModel, planned_month: str = PLANNED_MONTH
) -> DataFrame:
    """Recompute `roi` for the planned month's complete budgets, adding `previous_roi` and `rescored` to every row."""
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in BUDGET_COLUMNS))
    should_rescore = F.col("month").eqNullSafe(planned_month) & is_complete
    roi = F.when(should_rescore, forecast_roi(predicted_revenue(model))).otherwise(
        F.col("roi")
    )
    return budgets.withColumns(
        {"roi": roi, "previous_roi": F.col("roi"), "rescored": should_rescore}
    )
