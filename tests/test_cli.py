"""End-to-end tests that invoke the CLI commands as a scheduler would."""

import json

import pytest

from spendcast.cli import main
from spendcast.sources import tables


@pytest.fixture
def run(spark, sample_dir, target, capsys):
    def run_command(*args, source=sample_dir):
        main(["--warehouse", target.root, "--source", source, *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_builds_monthly_tables_from_csv_directories(run, target, tmp_path):
    # Synthetic CSV data.
    for feed, line in {
        "spend": "a,video,2024-01-05,1,20,3",
        "revenue": "2024,1,2.5",
    }.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "first.csv").write_text(f"header\n{line}\n")
    run("setup", tmp_path / "spend", tmp_path / "revenue")
    (tmp_path / "spend" / "second.csv").write_text("header\na,video,2024-01-06,1,1,3\n")
    (tmp_path / "spend" / "third.csv").write_text("header\na,video,never,1,1,3\n")
    assert "date" in run("check", "spend", tmp_path / "spend")
    assert "rejected" in run("load", "spend", tmp_path / "spend")
    run("stream-files", "spend", tmp_path / "spend", "--once")
    run("refresh", source=target.root)
    assert target.read(tables.SPEND_AND_REVENUE_PER_MONTH).collect() == [
        (2024, 1, None, None, 21, None, 2.5)
    ]
    query = "SELECT sum(total_cost) FROM campaign_spend WHERE channel = ?"
    assert "|21 " in run("sql", query, "video", source=target.root)


def test_trains_model_and_saves_forecast_budgets(run, target):
    assert not json.loads(run("retrain", "--test-threshold", "0.9999"))["model_saved"]
    assert json.loads(run("train", "--folds", "3"))["model_saved"]
    assert "v1" in run("publish")
    target.create(tables.BUDGETS)
    for command in ("forecast", "save-budgets", "forecast-from-actuals", "rescore"):
        run(command)
    budgets_df = target.read(tables.BUDGETS).drop("month")
    assert not budgets_df.isEmpty()
    for table in (tables.FORECAST_LOOKUP, tables.PROPOSAL_FORECASTS):
        assert budgets_df.subtract(
            target.read(table).select(budgets_df.columns)
        ).isEmpty()


def test_tune_score_and_sql_accept_table_names(run, target):
    assert "|campaign " in run("append", "campaign_spend", "campaign_spend")
    run("forecast-from-actuals")
    tuning_result = json.loads(
        run("tune", "--table", "marketing_budgets_features", "--degrees", 1, 2)
    )
    run("score", "spend_per_month", "scored")
    prediction_expr = (
        "predict_roi(search_engine, social_media, video, email).predicted_revenue"
    )
    output = run(
        "sql",
        f"SELECT DISTINCT version_name, predicted_revenue <=> {prediction_expr} FROM scored",
    )
    assert (
        tuning_result["version_name"] in output
        and "true" in output
        and "false" not in output
    )


def test_query_writes_output_to_parquet(spark, run, tmp_path):
    run("query", "tables.base_table_row_counts", "--output", tmp_path / "counts")
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 3


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream-spend", tables.SPEND_PER_MONTH),
        ("stream-months", tables.SPEND_AND_REVENUE_PER_MONTH),
        ("stream-proposals", tables.LATEST_PLANS),
        ("stream-corrections", tables.SPEND_AND_REVENUE_PER_MONTH),
        ("stream-forecasts", tables.STREAMED_FORECASTS),
        ("stream-sliders", tables.LIVE_FORECASTS),
        ("stream-scores", tables.MONTHLY_SCORES),
        ("stream-training", tables.INCREMENTAL_FIT_METRICS),
        ("stream-retraining", tables.TRAINING_REPORTS),
    ],
)
def test_stream_with_once_flag_populates_target_table(run, target, command, table):
    run(command, "--once")
    assert not target.read(table).isEmpty()
