"""Queries that explore and audit the daily spend."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import audits, campaigns, profiling
from spendcast.sources.tables import CAMPAIGN_SPEND, MONTHLY_REVENUE
from spendcast.sources.warehouse import Warehouse


def campaign_spend_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each campaign's spend per month, with one column per channel."""
    return campaigns.campaign_spend_per_month(_read_spend(spark, data_dir))


def campaign_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute efficiency metrics, such as click rate and cost per click, for each campaign and channel."""
    return campaigns.campaign_efficiency(_read_spend(spark, data_dir))


def campaign_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in each campaign's spend."""
    return campaigns.campaign_spend_change(_read_spend(spark, data_dir))


def top_campaigns_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by cost for each month and channel."""
    return campaigns.top_campaigns_per_month(_read_spend(spark, data_dir))


def campaign_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's revenue to its campaigns in proportion to their spend."""
    return campaigns.campaign_revenue_share(
        _read_spend(spark, data_dir), _read_revenue(spark, data_dir)
    )


def cost_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of daily cost per year and channel, to detect spend outliers."""
    return profiling.cost_quantiles(_read_spend(spark, data_dir))


def active_campaigns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active campaigns in each channel per month, per year and overall."""
    return profiling.active_campaigns(_read_spend(spark, data_dir))


def month_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each month is included in or excluded from the training table."""
    return audits.month_coverage(
        _read_spend(spark, data_dir), _read_revenue(spark, data_dir)
    )


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each year's spend with the training table, breaking down excluded spend by reason."""
    return audits.spend_reconciliation(
        _read_spend(spark, data_dir), _read_revenue(spark, data_dir)
    )


def repeated_spend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate spend rows and the excess cost they add to the totals."""
    return audits.find_duplicate_spend(_read_spend(spark, data_dir))


def _read_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(CAMPAIGN_SPEND)


def _read_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(MONTHLY_REVENUE)
