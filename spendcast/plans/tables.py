"""Queries that inspect, copy or write whole tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.channels import SPEND_COLUMNS
from spendcast.functions.units import REVENUE_PER_ROI_UNIT
from spendcast.jobs.refresh import export_spend
from spendcast.jobs.setup import create_seed_budgets
from spendcast.operators import profiling
from spendcast.operators.budgets import filter_past_budgets
from spendcast.operators.campaigns import MEASURES
from spendcast.sources.catalog import register_external_table
from spendcast.sources.sql import run_sql
from spendcast.sources.tables import (
    BASE_TABLES,
    BUDGETS,
    CAMPAIGN_SPEND,
    MONTHLY_REVENUE,
    SPEND_EXPORT,
)
from spendcast.sources.warehouse import Warehouse

# Catalog databases where these queries register their tables.
INPUT_DATABASE = "spendcast_inputs"
SCRATCH_DATABASE = "spendcast_scratch"

_DAILY_TOTALS = """
    SELECT date, channel, count(*) AS row_count,
           sum(total_clicks) AS total_clicks, sum(total_cost) AS total_cost, sum(ads_served) AS ads_served
    FROM campaign_spend
    WHERE channel IN (?, ?, ?, ?)
    GROUP BY date, channel
"""
_YEARLY_ROI = "SELECT year, count(*) AS postings, sum(revenue) / :unit AS roi FROM monthly_revenue GROUP BY year"


def spend_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL query for daily totals, binding the model's channels as positional parameters."""
    return run_sql(Warehouse(spark, data_dir), _DAILY_TOTALS, list(SPEND_COLUMNS))


def revenue_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL query for yearly revenue in ROI units, binding the unit as a named parameter."""
    return run_sql(
        Warehouse(spark, data_dir), _YEARLY_ROI, {"unit": REVENUE_PER_ROI_UNIT}
    )


def spend_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest spend rows in a deterministic order."""
    spend_df = Warehouse(spark, data_dir).read(CAMPAIGN_SPEND)
    return profiling.preview(spend_df, ["date", "campaign", "channel", *MEASURES])


def base_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, nulls and distinct values of every column of the base tables."""
    source = Warehouse(spark, data_dir)
    return profiling.profile_tables(
        {table.name: source.read(table) for table in BASE_TABLES}
    )


def base_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each base table, reading only Parquet footers."""
    source = Warehouse(spark, data_dir)
    row_count = F.count("*").alias("row_count")
    count_dfs = (
        source.read(table).agg(F.lit(table.name).alias("table_name"), row_count)
        for table in BASE_TABLES
    )
    return reduce(DataFrame.unionByName, count_dfs)


def spend_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export spend partitioned by year and month, then read the export back and return its control totals."""
    target = Warehouse.scratch(spark, "export")
    export_spend(Warehouse(spark, data_dir).read(CAMPAIGN_SPEND), target)
    return profiling.control_totals(target.read(SPEND_EXPORT))


def revenue_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the revenue postings from Parquet with an explicit schema."""
    return Warehouse(spark, data_dir).read(MONTHLY_REVENUE)


def spend_by_table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the spend data as an external table and read it by name."""
    register_external_table(
        spark,
        INPUT_DATABASE,
        CAMPAIGN_SPEND,
        Warehouse(spark, data_dir).path(CAMPAIGN_SPEND),
    )
    return spark.table(f"{INPUT_DATABASE}.{CAMPAIGN_SPEND.name}")


def revenue_in_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty catalog table with a schema and comments, append the revenue postings, and read it by name."""
    target = Warehouse.scratch(spark, "new-table")
    target.create(MONTHLY_REVENUE)
    target.register(SCRATCH_DATABASE, [MONTHLY_REVENUE])
    target.append(MONTHLY_REVENUE, revenue_postings(spark, data_dir))
    return spark.table(f"{SCRATCH_DATABASE}.{MONTHLY_REVENUE.name}")


def budgets_with_starting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the six seed budgets to a working copy of the budget table and return the whole table."""
    target = Warehouse(spark, data_dir).working_copy(BUDGETS)
    target.append(BUDGETS, create_seed_budgets(spark))
    return target.read(BUDGETS)


def budgets_reset_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset planning by overwriting a working copy of the budget table with only the historical months."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy(BUDGETS)
    target.overwrite(BUDGETS, filter_past_budgets(source.read(BUDGETS)))
    return target.read(BUDGETS)
