"""Reshape saved budgets for display in the planning app."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.channels import BUDGET_COLUMNS, CHANNEL_CODES, CHANNELS
from spendcast.functions.numeric import is_finite
from spendcast.functions.periods import month_name, month_number
from spendcast.functions.units import actual_roi, spend_to_budget
from spendcast.operators.monthly import filter_complete_months
from spendcast.operators.ranking import with_sort_position

# The month being planned and the last booked month. The budget table stores month names without a year.
PLANNED_MONTH = "July"
LAST_MONTH = "June"


class BudgetHistory(NamedTuple):
    """Past budgets as (month, channel, budget, roi) rows, plus three derived views."""

    budgets: DataFrame
    allocations: DataFrame
    roi_per_month: DataFrame
    last_month: DataFrame


def unpivot_budgets(budgets: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one (month, channel code, budget, roi) row per non-null budget, with any `id_columns` first."""
    value_columns = [F.col(channel.budget).alias(channel.code) for channel in CHANNELS]
    long_df = budgets.unpivot(
        [*id_columns, "month", "roi"], value_columns, "channel", "budget"
    ).filter(F.col("budget").isNotNull())
    return long_df.select(*id_columns, "month", "channel", "budget", "roi")


def with_channel_labels(long_budgets: DataFrame) -> DataFrame:
    """Replace channel codes with their display labels, leaving other values unchanged."""
    return long_budgets.replace(
        list(CHANNEL_CODES), [channel.label for channel in CHANNELS], "channel"
    )


def filter_past_budgets(
    budgets: DataFrame, planned_month: str = PLANNED_MONTH
) -> DataFrame:
    """Exclude the planned month and rows with a null month."""
    return budgets.filter(F.col("month") != planned_month)


def filter_budgets_by_month(budgets: DataFrame, month: str = LAST_MONTH) -> DataFrame:
    """Keep rows whose month name exactly matches `month`."""
    return budgets.filter(F.col("month") == month)


def history(
    budgets: DataFrame, planned_month: str = PLANNED_MONTH, last_month: str = LAST_MONTH
) -> BudgetHistory:
    """Return the budget history that the planning app loads at startup."""
    long_df = unpivot_budgets(filter_past_budgets(budgets, planned_month))
    return BudgetHistory(
        budgets=long_df,
        allocations=long_df.drop("roi"),
        roi_per_month=long_df.select("month", "roi").distinct(),
        last_month=filter_budgets_by_month(long_df, last_month),
    )


def with_calendar_order(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add `month_number` and a `sort_position` in calendar order. Unknown month names and nulls sort last."""
    sort_keys = [
        F.asc_nulls_last(name) for name in ("month_number", "month", *tie_breakers)
    ]
    return with_sort_position(
        df.withColumn("month_number", month_number(F.col("month"))), *sort_keys
    )


def baseline_roi(budgets: DataFrame, last_month: str = LAST_MONTH) -> DataFrame:
    """Return one row with last month's ROI: the maximum finite value if it was restated, or null if there is none."""
    return (
        filter_budgets_by_month(budgets, last_month)
        .filter(is_finite("roi"))
        .agg(F.max("roi").alias("baseline_roi"))
    )


def build_timeline(
    budgets: DataFrame, forecasts: DataFrame, planned_month: str = PLANNED_MONTH
) -> DataFrame:
    """Return chart rows in calendar order: past budgets, plus each forecast proposal under the planned month."""
    past = filter_past_budgets(budgets, planned_month).withColumn(
        "source_split", F.spark_partition_id()
    )
    planned = forecasts.select(
        "proposal_id", *BUDGET_COLUMNS, "roi", F.lit(planned_month).alias("month")
    )
    # Range partitioning keeps equal keys together, so sorting by month alone would send each month to a single task.
    # The unpivot preserves order, so sorting before it shuffles only a quarter of the rows.
    sorted_df = (
        past.unionByName(planned, allowMissingColumns=True)
        .withColumn("month_number", month_number(F.col("month")))
        .orderBy(F.asc_nulls_last("month_number"), "proposal_id", "source_split")
    )
    long_df = with_channel_labels(
        unpivot_budgets(sorted_df, "proposal_id", "month_number")
    )
    return long_df.select(
        "proposal_id", "month", "month_number", "channel", "budget", "roi"
    )


def history_from_actuals(
    spend_and_revenue: DataFrame, num_months: int = 6
) -> DataFrame:
    """Convert the latest complete months of actual spend and revenue to budget table rows."""
    complete_months = filter_complete_months(spend_and_revenue).filter(
        is_finite("revenue")
    )
    latest_months = complete_months.orderBy(F.desc("year"), F.desc("month")).limit(
        num_months
    )
    return latest_months.select(
        "year",
        F.col("month").alias("month_number"),
        month_name(F.col("month")).alias("month"),
        *(
            spend_to_budget(F.col(channel.spend)).alias(channel.budget)
            for channel in CHANNELS
        ),
        actual_roi(F.col("revenue")).alias("roi"),
    )
