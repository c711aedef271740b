"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql import functions as F

from spendcast.jobs.loading import SPEND_FEED, load_files
from spendcast.operators.splits import split_into_hashed_folds
from spendcast.plans import (
    budgets,
    campaigns,
    forecasts,
    loading,
    monthly,
    scoring,
    training,
)
from spendcast.sources import storage
from spendcast.sources.tables import SPEND_FILES, SPEND_OUTCOMES


@pytest.fixture
def plan_of(spark, larger_dir, capsys):
    def explain(query):
        result_df = query(spark, larger_dir)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_monthly_spend_prunes_columns_and_aggregates_before_shuffle(plan_of):
    plan = plan_of(monthly.spend_per_month)
    assert (
        "ReadSchema: struct<channel:string,date:date,total_cost:decimal(38,0)>" in plan
    )
    assert extract_operators(plan).index("HashAggregate") < extract_operators(
        plan
    ).index("Exchange")


def test_repeated_spend_audit_shuffles_once_before_aggregating(plan_of):
    operators = extract_operators(plan_of(campaigns.repeated_spend_audit))
    assert operators.count("Exchange") == 1
    assert operators.index("Exchange") < operators.index("HashAggregate")


def test_budget_history_filter_is_pushed_down(plan_of):
    plan = plan_of(budgets.budget_history)
    assert "Not(EqualTo(month,July))" in plan
    assert "Exchange" not in extract_operators(plan)


@pytest.mark.parametrize(
    "query", [scoring.batch_predict, scoring.prediction_errors, training.split_weighted]
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert set(extract_operators(plan_of(query))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }


def test_top_campaigns_are_limited_before_the_shuffle(plan_of):
    assert (
        extract_operators(plan_of(campaigns.top_campaigns_per_month)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_revenue_share_scans_spend_table_once(spark, larger_dir, capsys):
    shares_df = campaigns.campaign_revenue_share(spark, larger_dir)
    shares_df.collect()
    shares_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet [campaign") == 1


@pytest.mark.parametrize(
    "query",
    [
        monthly.revenue_per_month,
        budgets.roi_per_month,
        budgets.slider_budgets,
        campaigns.spend_reconciliation,
        training.split_exact,
        forecasts.budget_timeline,
        forecasts.budget_grid_usage,
        forecasts.cheapest_matching_budget,
        forecasts.budget_rebalance_search,
        forecasts.slider_forecast_trail,
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_exchanges(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", plan_of(query)
    )


@pytest.mark.parametrize(
    "query", [loading.spend_redelivery_upsert, forecasts.slider_forecast_stream]
)
def test_initial_upsert_avoids_cross_joins(
    spark, sample_dir, capsys, monkeypatch, query
):
    def spy_writer(df, original=storage.writer):
        df.explain()
        return original(df)

    monkeypatch.setattr(storage, "writer", spy_writer)
    query(spark, sample_dir)
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans
    assert not re.search("CartesianProduct|NestedLoopJoin", plans)


def test_load_reads_new_csv_text_once_without_shuffling_or_sorting_it(
    spark, odd, target, setting, capsys, monkeypatch
):
    def spy_writer(df, original=storage.writer):
        df.explain("formatted")
        return original(df)

    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda text: read_count.add(1) or text, "string")
    load_files(odd.read(SPEND_FILES).filter("delivery_id < 4"), SPEND_FEED, target)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(storage, "writer", spy_writer)
    status_df = load_files(
        odd.read(SPEND_FILES).withColumn("csv_text", count_reads_udf("csv_text")),
        SPEND_FEED,
        target,
    )
    assert read_count.value == status_df.count() > 0
    plans = capsys.readouterr().out
    assert "csv_text" in plans
    assert not re.search(
        r"^\(\d+\) \w*(Exchange|Sort)\b.*\nInput.*csv_text", plans, re.MULTILINE
    )


def test_hashed_folds_need_no_shuffle(plan_of, sample):
    assert "Exchange" not in extract_operators(
        plan_of(lambda *_: split_into_hashed_folds(sample.read(SPEND_OUTCOMES)))
    )
