"""Queries that provide budget history and slider values for the planning app."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.channels import CHANNELS
from spendcast.functions.sliders import label_to_code
from spendcast.functions.units import REVENUE_PER_ROI_UNIT, budget_to_spend_exprs
from spendcast.operators import budgets, sliders
from spendcast.operators.forecasts import with_change_vs_last_month
from spendcast.plans.monthly import spend_and_revenue_per_month
from spendcast.sources.tables import BUDGETS, SLIDER_MOVES
from spendcast.sources.warehouse import Warehouse


def budgets_in_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the saved budgets of all months to one row per budget and channel."""
    return budgets.unpivot_budgets(_read_budgets(spark, data_dir))


def budgets_under_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the budget columns to the model's feature names, so that channels are matched by name."""
    return _read_budgets(spark, data_dir).withColumnsRenamed(
        {channel.budget: channel.spend for channel in CHANNELS}
    )


def budgets_in_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every saved budget to spend amounts, and its ROI to revenue."""
    spends = (F.expr(sql).alias(name) for name, sql in budget_to_spend_exprs().items())
    return _read_budgets(spark, data_dir).select(
        "month", *spends, (F.col("roi") * REVENUE_PER_ROI_UNIT).alias("revenue")
    )


def past_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved budgets, excluding the planned month."""
    return budgets.filter_past_budgets(_read_budgets(spark, data_dir))


def last_month_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List last month's budgets in long form."""
    return budgets.history(_read_budgets(spark, data_dir)).last_month


def budget_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List past budgets in long form, one row per channel code."""
    return budgets.history(_read_budgets(spark, data_dir)).budgets


def labeled_budget_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List past budgets in long form with channel display labels."""
    return budgets.with_channel_labels(budget_history(spark, data_dir))


def budget_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List past budgets in long form without their ROI, for the chart's bars."""
    return budgets.history(_read_budgets(spark, data_dir)).allocations


def month_and_roi_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct ROI values saved for each past month."""
    return budgets.history(_read_budgets(spark, data_dir)).roi_per_month


def roi_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each past month's ROI values in calendar order, for the chart's revenue line."""
    numbered = budgets.with_calendar_order(month_and_roi_pairs(spark, data_dir), "roi")
    return numbered.select("sort_position", "month", "month_number", "roi")


def months_in_calendar_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved budgets per month name in calendar order. Misspelled months sort last."""
    counts = (
        _read_budgets(spark, data_dir)
        .groupBy("month")
        .agg(F.count("*").alias("budget_count"))
    )
    return budgets.with_calendar_order(counts)


def last_month_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List last month's budgets with channel display labels, as initial values for the sliders."""
    return budgets.with_channel_labels(last_month_budgets(spark, data_dir))


def last_month_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline ROI against which forecasts are compared."""
    return budgets.baseline_roi(_read_budgets(spark, data_dir))


def planned_change_on_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved ROI of each budget for the planned month with last month's ROI."""
    saved_budgets = _read_budgets(spark, data_dir)
    return with_change_vs_last_month(
        budgets.filter_budgets_by_month(saved_budgets, budgets.PLANNED_MONTH),
        saved_budgets,
    )


def budget_history_from_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive six months of history from actual spend and revenue, in the budget table's units."""
    return budgets.history_from_actuals(spend_and_revenue_per_month(spark, data_dir))


def slider_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log of slider moves into each planner's current budget."""
    return sliders.current_budgets(Warehouse(spark, data_dir).read(SLIDER_MOVES))


def slider_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels in the slider log with their row counts and codes, to find labels that match no channel."""
    by_label = Warehouse(spark, data_dir).read(SLIDER_MOVES).groupBy("slider_label")
    return by_label.agg(F.count("*").alias("row_count")).withColumn(
        "code", label_to_code("slider_label")
    )


def _read_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(BUDGETS)
