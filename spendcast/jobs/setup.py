"""Jobs that create and populate the base tables from scratch."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.jobs.loading import (
    REVENUE_FEED,
    SPEND_FEED,
    file_count_aggs,
    load_files,
    read_load_history,
)
from spendcast.session import create_literal_df
from spendcast.sources.csv_folder import read_deliveries
from spendcast.sources.tables import (
    BASE_TABLES,
    BUDGETS,
    CAMPAIGN_SPEND,
    MONTHLY_REVENUE,
    Table,
)
from spendcast.sources.warehouse import Warehouse

DATABASE = "spendcast"

# Seed data for a new installation: month, the four budgets in channel order, and ROI.
SEED_BUDGETS = (
    ("January", 35, 50, 35, 85, 8.22),
    ("February", 75, 50, 35, 85, 13.90),
    ("March", 15, 50, 35, 15, 7.34),
    ("April", 25, 80, 40, 90, 13.23),
    ("May", 95, 95, 10, 95, 6.246),
    ("June", 35, 50, 35, 85, 8.22),
)


def create_seed_budgets(spark: SparkSession) -> DataFrame:
    """Return `SEED_BUDGETS` as a DataFrame with the budget table's schema."""
    return create_literal_df(spark, SEED_BUDGETS, BUDGETS.ddl)


def initialize_base_tables(
    spend_files: str | DataFrame,
    revenue_files: str | DataFrame,
    target: Warehouse,
    budgets: DataFrame | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Create or replace the three base tables, populate them, and return a summary of each.

    Spend and revenue can each be a directory of CSV files or a DataFrame of deliveries. `budgets` defaults to the seed
    budgets. Data from earlier runs is discarded. These tables, and any that jobs later write to the warehouse, are
    registered in the catalog under `database`.
    """
    spark = target.spark
    target.register(database)
    for table in BASE_TABLES:
        target.create(table)
    for files, feed in ((spend_files, SPEND_FEED), (revenue_files, REVENUE_FEED)):
        load_files(
            files if isinstance(files, DataFrame) else read_deliveries(spark, files),
            feed,
            target,
        )
    target.append(BUDGETS, create_seed_budgets(spark) if budgets is None else budgets)
    return summarize_base_tables(target)


def summarize_base_tables(target: Warehouse) -> DataFrame:
    """Return each base table's row count, loaded and rejected file counts, and the sum of its main amount column."""

    def summarize_table(table: Table, amount_column: str) -> DataFrame:
        aggs = F.count("*").alias("row_count"), F.sum(amount_column).cast(
            "double"
        ).alias("amount_total")
        return target.read(table).agg(F.lit(table.name).alias("table_name"), *aggs)

    summaries = [
        summarize_table(CAMPAIGN_SPEND, "total_cost"),
        summarize_table(MONTHLY_REVENUE, "revenue"),
        summarize_table(BUDGETS, "roi"),
    ]
    for feed in (SPEND_FEED, REVENUE_FEED):
        summaries.append(
            read_load_history(feed, target).agg(
                F.lit(feed.table.name).alias("table_name"), *file_count_aggs()
            )
        )
    count_aggs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("row_count", "files_loaded", "files_rejected")
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return combined.groupBy("table_name").agg(
        *count_aggs, F.sum("amount_total").alias("amount_total")
    )
