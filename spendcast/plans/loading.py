"""Queries that load delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.jobs import loading
from spendcast.jobs.appending import append_valid_rows, build_length_report
from spendcast.jobs.loading import REVENUE_FEED, SPEND_FEED, Feed
from spendcast.jobs.setup import initialize_base_tables
from spendcast.sources.tables import (
    BUDGETS,
    CAMPAIGN_SPEND,
    CORRECTED_SPEND,
    REVENUE_FILES,
    SPEND_FILES,
)
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming.loading import start_delivery_ingestion
from spendcast.streaming.runner import ONCE

# Use a separate database so a trial setup does not overwrite the production catalog entries.
TRIAL_DATABASE = "spendcast_trial"


def setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three base tables from the delivered files and source budgets, and return their totals."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "setup")
    return initialize_base_tables(
        source.read(SPEND_FILES),
        source.read(REVENUE_FILES),
        target,
        source.read(BUDGETS),
        TRIAL_DATABASE,
    )


def spend_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each valid spend file once and return the typed rows with their source file path."""
    return _load_deliveries(Warehouse(spark, data_dir).read(SPEND_FILES), SPEND_FEED)


def revenue_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each valid revenue file once and return the typed rows with their source file path."""
    return _load_deliveries(
        Warehouse(spark, data_dir).read(REVENUE_FILES), REVENUE_FEED
    )


def spend_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid spend lines with a rejection reason so the sender can correct them."""
    return _load_quarantined_lines(
        Warehouse(spark, data_dir).read(SPEND_FILES), SPEND_FEED
    )


def revenue_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid revenue lines with a rejection reason so the sender can correct them."""
    return _load_quarantined_lines(
        Warehouse(spark, data_dir).read(REVENUE_FILES), REVENUE_FEED
    )


def spend_redelivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid redeliveries as corrections and return the rows of the latest valid file per path."""
    target = Warehouse.scratch(spark, "corrections")
    loading.apply_corrections(Warehouse(spark, data_dir).read(SPEND_FILES), target)
    return target.read(CORRECTED_SPEND)


def spend_file_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the spend files as a stream and return delivered, loaded and rejected totals per path."""
    target = Warehouse.scratch(spark, "file-stream")
    start_delivery_ingestion(
        Warehouse(spark, data_dir).read_stream(SPEND_FILES), SPEND_FEED, target, ONCE
    ).awaitTermination()
    return loading.summarize_loads_by_path(target)


def length_checked_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append source and delivered rows that meet the length constraints, and report on each constrained column."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "length-check")
    delivered_df = loading.parse_well_formed_rows(source.read(SPEND_FILES), SPEND_FEED)
    spend_df = source.read(CAMPAIGN_SPEND).unionByName(delivered_df)
    for table, df in ((CAMPAIGN_SPEND, spend_df), (BUDGETS, source.read(BUDGETS))):
        target.create(table)
        append_valid_rows(df, table, target)
    return build_length_report(CAMPAIGN_SPEND, target).union(
        build_length_report(BUDGETS, target)
    )


def _load_deliveries(deliveries_df: DataFrame, feed: Feed) -> DataFrame:
    target = Warehouse.scratch(deliveries_df.sparkSession, "load")
    loading.load_files(deliveries_df, feed, target)
    return target.read(feed.loaded_rows).select("file_path", *feed.table.columns)


def _load_quarantined_lines(deliveries_df: DataFrame, feed: Feed) -> DataFrame:
    target = Warehouse.scratch(deliveries_df.sparkSession, "quarantine")
    loading.quarantine_bad_lines(deliveries_df, feed, target)
    return target.read(feed.quarantine)
