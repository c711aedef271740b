"""Conversions between the model's currency units and the budget and ROI units used by planners."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendcast.channels import CHANNELS
from spendcast.functions.numeric import round_to_bigint

# One budget unit is 1,000 in spend. One ROI unit is 100,000 in revenue; ROI here is not a ratio to cost.
SPEND_PER_BUDGET_UNIT = 1_000
REVENUE_PER_ROI_UNIT = 100_000


def budget_to_spend_exprs(**deltas: int) -> dict[str, str]:
    """Return SQL expressions that convert each channel's budget to spend, after adding `deltas` by budget column.

    Spend is computed as a double to avoid overflow.
    """
    return {
        channel.spend: f"({channel.budget} + {deltas.get(channel.budget, 0)}) * {SPEND_PER_BUDGET_UNIT}D"
        for channel in CHANNELS
    }


def spend_to_budget(spend: Column) -> Column:
    """Convert spend to budget units, rounded to an integer."""
    return round_to_bigint(spend / SPEND_PER_BUDGET_UNIT)


def actual_roi(revenue: Column) -> Column:
    """Convert actual revenue to ROI units without rounding, preserving the sign."""
    return revenue / REVENUE_PER_ROI_UNIT


def displayed_revenue(predicted_revenue: Column) -> Column:
    """Return the rounded absolute value of a prediction, as displayed to planners."""
    return F.round(F.abs(predicted_revenue))


def forecast_roi(predicted_revenue: Column) -> Column:
    """Convert a prediction to ROI units. The sign is dropped, so check the raw prediction to detect a loss."""
    return displayed_revenue(predicted_revenue) / REVENUE_PER_ROI_UNIT
