"""Aggregate daily spend and revenue postings to one row per month.

Both inputs are pre-aggregated by month before any shuffle or join, so neither table size nor skew across months
affects the stages after the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.channels import SPEND_COLUMNS
from spendcast.functions.periods import PERIOD_COLUMNS, period_columns


def model_channel(channels: Sequence[str] = SPEND_COLUMNS) -> Column:
    """Return `channel` if it exactly matches one of `channels`, otherwise null."""
    return F.when(F.col("channel").isin(*channels), F.col("channel")).alias("channel")


def channel_sums(channels: Sequence[str] = SPEND_COLUMNS) -> list[Column]:
    """Return one cost sum per channel, null if the channel has no cost. Unlike `pivot`, this needs only one shuffle."""
    return [
        F.sum(F.when(F.col("channel") == name, F.col("total_cost"))).alias(name)
        for name in channels
    ]


def spend_per_channel(spend: DataFrame) -> DataFrame:
    """Sum cost by month and channel, including channels that the model does not use."""
    return spend.groupBy(*period_columns("date"), "channel").agg(
        F.sum("total_cost").alias("total_cost")
    )


def pivot_channels(
    channel_totals: DataFrame, channels: Sequence[str] = SPEND_COLUMNS
) -> DataFrame:
    """Pivot monthly totals to one column per channel. Months with only unlisted channels are kept, with null totals."""
    return channel_totals.groupBy(*PERIOD_COLUMNS).agg(*channel_sums(channels))


def spend_per_month(
    spend: DataFrame, channels: Sequence[str] = SPEND_COLUMNS
) -> DataFrame:
    """Sum daily spend by month, with one column per channel. Rows with a null date are grouped under null keys."""
    # Aggregating in long format first updates one decimal sum per input row instead of one per channel.
    return pivot_channels(
        spend_per_channel(spend.withColumn("channel", model_channel(channels))),
        channels,
    )


def revenue_per_month(revenue: DataFrame) -> DataFrame:
    """Sum revenue postings by their recorded year and month. A NaN posting makes the monthly total NaN."""
    return revenue.groupBy(*PERIOD_COLUMNS).agg(F.sum("revenue").alias("revenue"))


def with_revenue(monthly_spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Inner join monthly spend with total monthly revenue."""
    return monthly_spend.join(revenue_per_month(revenue), list(PERIOD_COLUMNS))


def filter_complete_months(spend_and_revenue: DataFrame) -> DataFrame:
    """Drop months with any null or NaN value, since they cannot be used for training."""
    return spend_and_revenue.dropna()


def training_months(spend_and_revenue: DataFrame) -> DataFrame:
    """Return complete months, replacing the period columns with a `row_id` (e.g. 202406) used as the split key."""
    return (
        filter_complete_months(spend_and_revenue)
        .withColumn("row_id", F.expr("year * 100L + month"))
        .drop(*PERIOD_COLUMNS)
    )


def merge_monthly_spend(
    existing: DataFrame, updates: DataFrame, channels: Sequence[str] = SPEND_COLUMNS
) -> DataFrame:
    """Return the months in `updates` with any existing spend added; `merge_action` is 'updated' or 'inserted'."""
    combined = existing.select(
        *PERIOD_COLUMNS, *channels, F.lit(False).alias("is_new")
    ).unionByName(
        updates.select(*PERIOD_COLUMNS, *channels, F.lit(True).alias("is_new"))
    )
    totals = combined.groupBy(*PERIOD_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in channels),
        F.when(F.bool_and("is_new"), "inserted")
        .when(F.bool_or("is_new"), "updated")
        .alias("merge_action"),
    )
    return totals.filter(F.col("merge_action").isNotNull())
