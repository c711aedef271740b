"""Data profiling for large tables: previews, column profiles, control totals and sketches."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions import sketches
from spendcast.functions.periods import PERIOD_COLUMNS, period_columns
from spendcast.operators.campaigns import MEASURES, filter_modeled_spend
from spendcast.session import checkpoint_reliably


def preview(df: DataFrame, order_by: list[str], num_rows: int = 20) -> DataFrame:
    """Return the first `num_rows` rows by `order_by`, nulls last, with a `sort_position`. Tie order is undefined."""
    # Each task keeps its local top N rows, which are then merged into a single sorted partition.
    top_rows = df.orderBy(*map(F.asc_nulls_last, order_by)).limit(num_rows)
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("sort_position"), "*"
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, nulls and exact distinct values of every column.

    Each column is scanned separately. On Parquet this reads no more than one full scan and keeps shuffle keys narrow.
    """
    profiles = (
        _profile_column(table_name, df, column)
        for table_name, df in tables.items()
        for column in df.columns
    )
    return reduce(DataFrame.unionByName, profiles)


def control_totals(spend_with_period: DataFrame) -> DataFrame:
    """Return each month's row count, date range and sums, for reconciling two copies of the spend data."""
    return spend_with_period.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *(F.sum(name).alias(name) for name in MEASURES),
    )


def cost_quantiles(spend: DataFrame) -> DataFrame:
    """Estimate daily cost quantiles per year and channel. Each quantile is a cost observed in that group."""
    cost = F.col("total_cost")
    group_keys = ["year", "channel"]
    costs = filter_modeled_spend(spend, "total_cost").select(
        F.year("date").alias("year"), "channel", cost
    )
    partial_sketches = costs.groupBy(*group_keys, sketches.merge_share()).agg(
        F.count("*").alias("row_count"),
        F.min(cost).alias("min_cost"),
        F.max(cost).alias("max_cost"),
        sketches.quantile_sketch(cost).alias("sketch"),
    )
    # Sketches are non-deterministic, so checkpoint the estimates before using them twice.
    estimates = checkpoint_reliably(
        partial_sketches.groupBy(*group_keys).agg(
            F.sum("row_count").alias("row_count"),
            F.min("min_cost").alias("min_cost"),
            *(
                estimate.alias(name)
                for name, estimate in sketches.merged_quantiles("sketch").items()
            ),
            F.max("max_cost").alias("max_cost"),
        )
    )
    quantile_exprs = {
        name: F.coalesce(F.col("exact")[name], F.col(name).try_cast("bigint"))
        for name in sketches.QUANTILES
    }
    resolved = estimates.join(
        _resolve_large_quantiles(costs, estimates), group_keys, "left"
    )
    return resolved.withColumns(quantile_exprs).drop("exact")


def active_campaigns(spend: DataFrame) -> DataFrame:
    """Estimate the distinct campaign count per channel for each month ('yyyy-MM'), each year ('yyyy') and 'all'.

    Sketches are built only per month, then merged for the longer periods.
    """
    monthly_sketches = (
        filter_modeled_spend(spend, "campaign")
        .groupBy("channel", *period_columns("date"), sketches.merge_share())
        .agg(
            F.count("*").alias("row_count"),
            sketches.distinct_sketch("campaign").alias("sketch"),
        )
    )
    periods = F.array(
        F.format_string("%04d-%02d", *PERIOD_COLUMNS),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period_name", F.explode(periods))
        .groupBy("channel", "period_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            sketches.merged_distinct_count("sketch").alias("campaign_count"),
        )
    )


def _resolve_large_quantiles(costs: DataFrame, estimates: DataFrame) -> DataFrame:
    """Resolve estimates of magnitude >= 2**53, where many costs round to one double, to the cost closest in rank.

    There are only a few estimates per calendar year. If none is that large, adaptive execution skips this second scan.
    """
    group_keys = ["year", "channel"]
    quantile_keys = ["year", "channel", "name"]
    stack_args = ", ".join(
        f"'{name}', {name}, {probability}D * row_count"
        for name, probability in sketches.QUANTILES.items()
    )
    targets = estimates.selectExpr(
        *group_keys,
        f"stack({len(sketches.QUANTILES)}, {stack_args}) AS (name, estimate, wanted_rank)",
    )
    candidates = (
        costs.join(F.broadcast(targets.filter(F.abs("estimate") >= 2**53)), group_keys)
        .filter("double(total_cost) <= estimate")
        .groupBy(
            *quantile_keys,
            "wanted_rank",
            F.expr("IF(double(total_cost) = estimate, total_cost, NULL) AS cost"),
        )
        .count()
        .withColumn(
            "last_rank",
            F.sum("count").over(
                Window.partitionBy(*quantile_keys).orderBy(F.asc_nulls_first("cost"))
            ),
        )
    )
    closest_cost = F.expr(
        "coalesce(min(cost) FILTER (WHERE last_rank >= wanted_rank), max(cost)) AS cost"
    )
    cost_by_quantile = F.map_from_entries(
        F.collect_list(F.struct("name", "cost"))
    ).alias("exact")
    return (
        candidates.groupBy(*quantile_keys)
        .agg(closest_cost)
        .groupBy(*group_keys)
        .agg(cost_by_quantile)
    )


def _profile_column(table_name: str, df: DataFrame, column: str) -> DataFrame:
    value_counts = df.groupBy(F.col(column).alias("value")).count()
    return value_counts.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.expr("coalesce(sum(count), 0) AS row_count"),
        F.expr("coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_count"),
        F.count("value").alias("distinct_count"),
    )
