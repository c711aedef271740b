"""Streaming aggregations that maintain the monthly tables. The state is one running total per month and channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.functions.periods import PERIOD_COLUMNS, period_columns
from spendcast.operators.monthly import (
    channel_sums,
    model_channel,
    pivot_channels,
    spend_per_channel,
)
from spendcast.sources.tables import SPEND_AND_REVENUE_PER_MONTH, SPEND_PER_MONTH
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming.runner import (
    REFRESH_INTERVAL,
    resolve_checkpoint_path,
    start_monthly_aggregation,
)


def start_monthly_spend_stream(
    spend: DataFrame, target: Warehouse, trigger_interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain `spend_per_month` so that it matches a full rebuild over all spend received so far."""

    def write_batch(totals: DataFrame, _batch_id: int) -> None:
        target.overwrite(SPEND_PER_MONTH, pivot_channels(totals))

    totals = spend_per_channel(spend.withColumn("channel", model_channel()))
    return start_monthly_aggregation(
        totals,
        write_batch,
        resolve_checkpoint_path(SPEND_PER_MONTH.name, [spend], target),
        trigger_interval,
    )


def start_monthly_spend_and_revenue_stream(
    spend: DataFrame,
    revenue: DataFrame,
    target: Warehouse,
    trigger_interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain `spend_and_revenue_per_month`, regardless of whether a month's spend or revenue arrives first."""

    def write_batch(totals: DataFrame, _batch_id: int) -> None:
        target.overwrite(
            SPEND_AND_REVENUE_PER_MONTH, get_months_with_spend_and_revenue(totals)
        )

    checkpoint = resolve_checkpoint_path(
        SPEND_AND_REVENUE_PER_MONTH.name, [spend, revenue], target
    )
    return start_monthly_aggregation(
        aggregate_monthly_totals(spend, revenue),
        write_batch,
        checkpoint,
        trigger_interval,
    )


def aggregate_monthly_totals(spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Union both streams and sum by month. A stream-stream join without a watermark would keep every row in state."""
    spend_rows = spend.select(
        *period_columns("date"),
        F.lit(True).alias("is_spend"),
        model_channel(),
        "total_cost"
    )
    revenue_rows = revenue.select(
        *PERIOD_COLUMNS, F.lit(False).alias("is_spend"), "revenue"
    )
    return (
        spend_rows.unionByName(revenue_rows, allowMissingColumns=True)
        .dropna(subset=PERIOD_COLUMNS)
        .groupBy(*PERIOD_COLUMNS, "is_spend", "channel")
        .agg(F.sum("total_cost").alias("total_cost"), F.sum("revenue").alias("revenue"))
    )


def get_months_with_spend_and_revenue(totals: DataFrame) -> DataFrame:
    """Pivot the output of `aggregate_monthly_totals` to one row per month that has both spend and revenue rows."""
    has_both = (F.bool_or("is_spend") & ~F.bool_and("is_spend")).alias("has_both")
    monthly_df = totals.groupBy(*PERIOD_COLUMNS).agg(
        *channel_sums(), F.sum("revenue").alias("revenue"), has_both
    )
    return monthly_df.filter("has_both").drop("has_both")
