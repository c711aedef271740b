"""Campaign spend reports. Each report aggregates before shuffling, so large campaigns do not cause skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.channels import SPEND_COLUMNS
from spendcast.functions.numeric import is_finite, safe_divide
from spendcast.functions.periods import PERIOD_COLUMNS, period_columns
from spendcast.operators.monthly import channel_sums, revenue_per_month

MEASURES = ("total_clicks", "total_cost", "ads_served")


def filter_modeled_spend(spend: DataFrame, *required_columns: str) -> DataFrame:
    """Keep rows for the model's channels where `date` and all `required_columns` are non-null."""
    modeled_spend = spend.filter(F.col("channel").isin(*SPEND_COLUMNS))
    return modeled_spend.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in ("date", *required_columns))
    )


def campaign_spend_per_month(spend: DataFrame) -> DataFrame:
    """Sum spend by campaign and month, with one column per channel."""
    return spend.groupBy("campaign", *period_columns("date")).agg(*channel_sums())


def campaign_efficiency(spend: DataFrame) -> DataFrame:
    """Report active days, totals, click rate and cost per click for each campaign and channel.

    Each ratio uses only rows where both its numerator and denominator are non-null.
    """
    measure_exprs = {
        **{name: F.col(name) for name in MEASURES},
        "clicks_on_ads": _when_not_null("total_clicks", "ads_served"),
        "ads_with_clicks": _when_not_null("ads_served", "total_clicks"),
        "cost_of_clicks": _when_not_null("total_cost", "total_clicks"),
        "clicks_with_cost": _when_not_null("total_clicks", "total_cost"),
    }
    # A bitmap gives an exact distinct day count while shuffling one row per 64 days instead of one per day.
    epoch_day = F.unix_date("date")
    day_buckets = spend.groupBy("campaign", "channel", F.shiftright(epoch_day, 6)).agg(
        F.bit_or(
            F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), F.pmod(epoch_day, F.lit(64))
            )
        ).alias("days"),
        *(F.sum(expr).alias(name) for name, expr in measure_exprs.items()),
    )
    return day_buckets.groupBy("campaign", "channel").agg(
        F.zeroifnull(F.sum(F.bit_count("days"))).alias("active_days"),
        *(F.sum(name).alias(name) for name in MEASURES),
        safe_divide(F.sum("clicks_on_ads"), F.sum("ads_with_clicks")).alias(
            "click_rate"
        ),
        safe_divide(F.sum("cost_of_clicks"), F.sum("clicks_with_cost")).alias(
            "cost_per_click"
        ),
    )


def campaign_spend_change(spend: DataFrame) -> DataFrame:
    """Compare each campaign's monthly cost with its cost in the previous calendar month."""
    totals = (
        spend.filter("campaign IS NOT NULL AND date IS NOT NULL")
        .groupBy("campaign", *period_columns("date"))
        .agg(F.sum("total_cost").alias("total_cost"))
    )
    prev_month_window = (
        Window.partitionBy("campaign")
        .orderBy(F.col("year") * 12 + F.col("month"))
        .rangeBetween(-1, -1)
    )
    change_pct = (
        safe_divide(
            F.col("total_cost") - F.col("previous_cost"), F.col("previous_cost")
        )
        * 100
    )
    return totals.withColumn(
        "previous_cost", F.max("total_cost").over(prev_month_window)
    ).withColumn("change_pct", change_pct)


def top_campaigns_per_month(spend: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` campaigns by cost for each month and channel, breaking ties by campaign name."""
    totals = (
        filter_modeled_spend(spend, "campaign", "total_cost")
        .groupBy(*period_columns("date"), "channel", "campaign")
        .agg(F.sum("total_cost").alias("total_cost"))
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives a whole month.
    rank = F.row_number().over(
        Window.partitionBy(*PERIOD_COLUMNS, "channel").orderBy(
            F.desc("total_cost"), "campaign"
        )
    )
    ranked = totals.select(
        *PERIOD_COLUMNS, "channel", rank.alias("cost_rank"), "campaign", "total_cost"
    )
    return ranked.filter(F.col("cost_rank") <= top_n)


def campaign_revenue_share(spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Allocate monthly revenue to campaigns in proportion to cost, for months with finite revenue and positive cost."""
    campaign_totals = (
        filter_modeled_spend(spend, "total_cost")
        .groupBy(*period_columns("date"), "campaign")
        .agg(F.sum("total_cost").alias("total_cost"))
    )
    monthly_totals = (
        campaign_totals.groupBy(*PERIOD_COLUMNS)
        .agg(F.sum("total_cost").alias("month_cost"))
        .join(revenue_per_month(revenue), list(PERIOD_COLUMNS))
        .filter((F.col("month_cost") > 0) & is_finite("revenue"))
    )
    share = safe_divide(F.col("total_cost"), F.col("month_cost"))
    # Safe to broadcast: there is only one row per calendar month in the spend data.
    return campaign_totals.join(
        F.broadcast(monthly_totals), list(PERIOD_COLUMNS)
    ).select(
        *PERIOD_COLUMNS,
        "campaign",
        "total_cost",
        share.alias("cost_share"),
        (share * F.col("revenue")).alias("revenue_share"),
    )


def _when_not_null(value_column: str, required_column: str) -> Column:
    return F.when(F.col(required_column).isNotNull(), F.col(value_column))
