"""Queries that aggregate daily spend and revenue postings into monthly tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.channels import CHANNELS
from spendcast.functions.periods import PERIOD_COLUMNS, period_columns
from spendcast.jobs import refresh
from spendcast.jobs.loading import REVENUE_FEED, SPEND_FEED, load_files
from spendcast.operators import monthly
from spendcast.operators.profiling import preview
from spendcast.operators.ranking import with_sort_position
from spendcast.session import create_literal_df
from spendcast.sources.tables import (
    CAMPAIGN_SPEND,
    FEATURES,
    MONTHLY_REVENUE,
    REVENUE_FILES,
    SPEND_AND_REVENUE_PER_MONTH,
    SPEND_FILES,
    SPEND_PER_MONTH,
)
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming.loading import start_file_correction_stream
from spendcast.streaming.monthly import (
    start_monthly_spend_stream,
    start_monthly_spend_and_revenue_stream,
)
from spendcast.streaming.runner import ONCE


def spend_with_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the calendar year and month to every spend row."""
    return (
        Warehouse(spark, data_dir)
        .read(CAMPAIGN_SPEND)
        .select("*", *period_columns("date"))
    )


def spend_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend by month and channel in long format, including channels that the model ignores."""
    return monthly.spend_per_channel(Warehouse(spark, data_dir).read(CAMPAIGN_SPEND))


def spend_per_channel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten monthly channel totals."""
    return preview(spend_per_channel(spark, data_dir), [*PERIOD_COLUMNS, "channel"], 10)


def spend_per_channel_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the display label to each monthly channel total; it is null for a channel that the model ignores."""
    labels_df = create_literal_df(
        spark,
        [(channel.spend, channel.label) for channel in CHANNELS],
        "channel string, label string",
    )
    return spend_per_channel(spark, data_dir).join(
        F.broadcast(labels_df), "channel", "left"
    )


def spend_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend by month, pivoted to one column per channel."""
    return monthly.spend_per_month(Warehouse(spark, data_dir).read(CAMPAIGN_SPEND))


def spend_per_month_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort monthly spend by period, nulls first, and add a row number."""
    return with_sort_position(spend_per_month(spark, data_dir), *PERIOD_COLUMNS)


def spend_under_budget_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the monthly spend columns to match the budget table that planners use."""
    spend_columns = (F.col(channel.spend).alias(channel.budget) for channel in CHANNELS)
    return spend_per_month(spark, data_dir).select(*PERIOD_COLUMNS, *spend_columns)


def revenue_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue postings by month and add a row number ordered by period, nulls first."""
    return with_sort_position(
        monthly.revenue_per_month(Warehouse(spark, data_dir).read(MONTHLY_REVENUE)),
        *PERIOD_COLUMNS
    )


def spend_and_revenue_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join monthly spend per channel with monthly revenue."""
    return monthly.with_revenue(
        spend_per_month(spark, data_dir),
        Warehouse(spark, data_dir).read(MONTHLY_REVENUE),
    )


def complete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with no missing spend or revenue values."""
    return monthly.filter_complete_months(spend_and_revenue_per_month(spark, data_dir))


def spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild `spend_per_month` and return it."""
    target = Warehouse.scratch(spark, "spend")
    refresh.save_spend_per_month(
        Warehouse(spark, data_dir).read(CAMPAIGN_SPEND), target
    )
    return target.read(SPEND_PER_MONTH)


def revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild `spend_per_month`, then `spend_and_revenue_per_month` from it, and return the latter."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "revenue")
    refresh.refresh_monthly_tables(
        source.read(CAMPAIGN_SPEND), source.read(MONTHLY_REVENUE), target
    )
    return target.read(SPEND_AND_REVENUE_PER_MONTH)


def scheduled_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a scheduled refresh before and after loading the delivered files, and return the joined table."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "refresh")
    spend_df = source.read(CAMPAIGN_SPEND)
    revenue_df = source.read(MONTHLY_REVENUE)
    refresh.refresh_monthly_tables(spend_df, revenue_df, target)
    load_files(source.read(SPEND_FILES), SPEND_FEED, target)
    load_files(source.read(REVENUE_FILES), REVENUE_FEED, target)
    refresh.refresh_monthly_tables(
        spend_df.unionByName(target.read(CAMPAIGN_SPEND)),
        revenue_df.unionByName(target.read(MONTHLY_REVENUE)),
        target,
    )
    return target.read(SPEND_AND_REVENUE_PER_MONTH)


def features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature table from the spend and revenue base tables and return it."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "features")
    refresh.rebuild_features(
        source.read(CAMPAIGN_SPEND), source.read(MONTHLY_REVENUE), target
    )
    return target.read(FEATURES)


def spend_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered files into the monthly spend, marking each month as kept, updated or inserted."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "merge")
    refresh.start_incremental_spend(source.read(CAMPAIGN_SPEND), target)
    refresh.merge_spend_files(source.read(SPEND_FILES), target)
    return target.read(refresh.MERGED_SPEND).drop("last_load")


def spend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily spend into `spend_per_month` and return the table when the stream finishes."""
    target = Warehouse.scratch(spark, "spend-stream")
    start_monthly_spend_stream(
        Warehouse(spark, data_dir).read_stream(CAMPAIGN_SPEND), target, ONCE
    ).awaitTermination()
    return target.read(SPEND_PER_MONTH, missing_ok=True)


def spend_and_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream spend and revenue into `spend_and_revenue_per_month` and return the table when the stream finishes."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "monthly-stream")
    spend_df = source.read_stream(CAMPAIGN_SPEND)
    revenue_df = source.read_stream(MONTHLY_REVENUE)
    start_monthly_spend_and_revenue_stream(
        spend_df, revenue_df, target, ONCE
    ).awaitTermination()
    return target.read(SPEND_AND_REVENUE_PER_MONTH, missing_ok=True)


def corrected_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream spend and revenue files, applying redeliveries as corrections, and return the joined monthly table."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "corrected-stream")
    spend_files_df = source.read_stream(SPEND_FILES)
    revenue_files_df = source.read_stream(REVENUE_FILES)
    start_file_correction_stream(
        spend_files_df, revenue_files_df, target, ONCE
    ).awaitTermination()
    return target.read(SPEND_AND_REVENUE_PER_MONTH, missing_ok=True)
