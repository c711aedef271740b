"""Tests for full rebuilds and incremental merges of the monthly tables."""

from pathlib import Path

import pytest

from spendcast.jobs import refresh
from spendcast.plans import monthly_sql
from spendcast.sources.tables import (
    CAMPAIGN_SPEND,
    MONTHLY_REVENUE,
    SPEND_AND_REVENUE_PER_MONTH,
    SPEND_EXPORT,
    SPEND_FILES,
    SPEND_PER_MONTH,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import run_with_failing_write, inject_failure_at_each_write

MERGED_TOTALS_SQL = (
    f"SELECT * EXCLUDE (merge_action) FROM ({monthly_sql.MERGED_SPEND_PER_MONTH})"
)


def test_refresh_retry_after_write_failure_updates_both_tables(
    spark, odd, odd_dir, tmp_path
):
    def run(warehouse, rows=10_000):
        refresh.refresh_monthly_tables(
            odd.read(CAMPAIGN_SPEND).limit(rows), odd.read(MONTHLY_REVENUE), warehouse
        )

    for warehouse in inject_failure_at_each_write(
        spark, tmp_path, run, lambda wh: run(wh, rows=8)
    ):
        run(warehouse)
        assert_matches_sql(
            warehouse.read(SPEND_PER_MONTH), monthly_sql.SPEND_PER_MONTH, odd_dir
        )
        joined_df = warehouse.read(SPEND_AND_REVENUE_PER_MONTH)
        assert_matches_sql(joined_df, monthly_sql.SPEND_AND_REVENUE_PER_MONTH, odd_dir)


def test_revenue_join_raises_after_failed_spend_rebuild(odd, target):
    spend_df = odd.read(CAMPAIGN_SPEND)
    revenue_df = odd.read(MONTHLY_REVENUE)
    assert run_with_failing_write(
        lambda: refresh.refresh_monthly_tables(spend_df, revenue_df, target), 1
    )
    with pytest.raises(FileNotFoundError, match="half written"):
        refresh.save_spend_and_revenue(revenue_df, target)
    assert not target.exists(SPEND_AND_REVENUE_PER_MONTH)


def test_incremental_merges_match_full_rebuild(odd, odd_dir, target):
    refresh.start_incremental_spend(odd.read(CAMPAIGN_SPEND), target)
    for predicate in ("delivery_id > 3", "delivery_id < 8", "true"):
        refresh.merge_spend_files(odd.read(SPEND_FILES).filter(predicate), target)
    assert_matches_sql(target.read(SPEND_PER_MONTH), MERGED_TOTALS_SQL, odd_dir)


def test_merge_retry_after_write_failure_does_not_double_count_files(
    spark, odd, odd_dir, tmp_path
):
    def initialize(warehouse):
        refresh.start_incremental_spend(odd.read(CAMPAIGN_SPEND), warehouse)

    def merge(warehouse):
        refresh.merge_spend_files(odd.read(SPEND_FILES), warehouse)

    for warehouse in inject_failure_at_each_write(spark, tmp_path, merge, initialize):
        merge(warehouse)
        merged_df = warehouse.read(refresh.MERGED_SPEND).drop("last_load")
        assert_matches_sql(merged_df, monthly_sql.MERGED_SPEND_PER_MONTH, odd_dir)


def test_merge_rejects_table_without_load_metadata(odd, target):
    refresh.save_spend_per_month(odd.read(CAMPAIGN_SPEND), target)
    with pytest.raises(RuntimeError, match="wasn't built for merging"):
        refresh.merge_spend_files(odd.read(SPEND_FILES), target)


def test_export_overwrites_directory_and_preserves_all_rows(spark, odd, sample, target):
    spend_df = odd.read(CAMPAIGN_SPEND)
    refresh.export_spend(sample.read(CAMPAIGN_SPEND).limit(5), target)
    refresh.export_spend(spend_df, target)
    export_dir = target.path(SPEND_EXPORT)
    exported_df = spark.read.parquet(export_dir).drop("year", "month")
    assert exported_df.dtypes == spend_df.dtypes
    assert_same_rows(exported_df, spend_df)
    assert len(list(Path(export_dir, "year=2024", "month=2").glob("*.parquet"))) == 1
