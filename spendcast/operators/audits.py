"""Audit reports on data that is dropped or double-counted between the base tables and the training table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.channels import SPEND_COLUMNS
from spendcast.functions.periods import PERIOD_COLUMNS, period_columns
from spendcast.operators.monthly import model_channel, revenue_per_month
from spendcast.operators.skew import count_duplicates


def month_coverage(spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Assign each month in either table a `status`: 'used' for training, or the first applicable exclusion reason."""
    has_cost = {
        name: F.count(F.when(F.col("channel") == name, F.col("total_cost"))) > 0
        for name in SPEND_COLUMNS
    }
    spend_months = spend.groupBy(*period_columns("date")).agg(
        F.count("*").alias("spend_rows"),
        *(expr.alias(name) for name, expr in has_cost.items()),
    )
    revenue_months = revenue.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("revenue_rows"), F.sum("revenue").alias("revenue")
    )
    missing_channels = F.concat_ws(
        ",", *(F.when(F.col(name), None).otherwise(name) for name in SPEND_COLUMNS)
    )
    status = (
        F.when(F.col("spend_rows").isNull(), "no_spend")
        .when(F.col("revenue_rows").isNull(), "no_revenue")
        .when(missing_channels != "", "missing_channel")
        .when(F.col("revenue").isNull() | F.isnan("revenue"), "missing_revenue")
        .otherwise("used")
    )
    return (
        spend_months.join(revenue_months, list(PERIOD_COLUMNS), "full")
        .dropna(subset=PERIOD_COLUMNS)
        .select(
            *PERIOD_COLUMNS,
            F.zeroifnull("spend_rows").alias("spend_rows"),
            F.zeroifnull("revenue_rows").alias("revenue_rows"),
            missing_channels.alias("missing_channels"),
            status.alias("status"),
        )
    )


def spend_reconciliation(spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Reconcile all spend rows by year and `outcome`: 'in_features', or the first applicable exclusion reason."""
    totals = spend.groupBy(*period_columns("date"), model_channel()).agg(
        F.count("*").alias("row_count"), F.sum("total_cost").alias("total_cost")
    )
    # `totals` has at most one row per month and channel, so window partitions are tiny and spend is scanned only once.
    channels_with_cost = F.count_if(
        F.col("channel").isNotNull() & F.col("total_cost").isNotNull()
    )
    monthly_totals = totals.withColumn(
        "costed_channels", channels_with_cost.over(Window.partitionBy(*PERIOD_COLUMNS))
    )
    is_complete = (
        (F.col("costed_channels") == len(SPEND_COLUMNS))
        & F.col("revenue").isNotNull()
        & ~F.isnan("revenue")
    )
    outcome = (
        F.when(F.col("year").isNull(), "no_date")
        .when(F.col("channel").isNull(), "other_channel")
        .when(is_complete, "in_features")
        .otherwise("month_dropped")
    )
    return (
        monthly_totals.join(revenue_per_month(revenue), list(PERIOD_COLUMNS), "left")
        .groupBy("year", outcome.alias("outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("total_cost").alias("total_cost"),
        )
    )


def find_duplicate_spend(spend: DataFrame) -> DataFrame:
    """Return duplicated rows with their occurrence count (`copies`) and the excess cost from the duplicates."""
    duplicates = count_duplicates(spend).filter(F.col("copies") > 1)
    return duplicates.withColumn(
        "excess_cost", (F.col("copies") - 1) * F.col("total_cost")
    )
