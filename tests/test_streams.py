"""Final streaming output must match the batch result regardless of arrival order, batch boundaries or failures."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendcast.jobs.loading import (
    SPEND_FEED,
    load_files,
    read_load_history,
    summarize_loads_by_path,
)
from spendcast.jobs.setup import initialize_base_tables
from spendcast.jobs.training import TrainingSettings
from spendcast.operators.monthly import spend_per_month
from spendcast.plans import (
    forecasts_sql,
    loading_sql,
    monthly_sql,
    scoring_sql,
    training,
)
from spendcast.regression.training import Gate
from spendcast.sources import tables
from spendcast.sources.model_store import ModelStore
from spendcast.sources.tables import (
    BUDGET_PROPOSALS,
    CAMPAIGN_SPEND,
    MONTHLY_REVENUE,
    SLIDER_MOVES,
    SPEND_OUTCOMES,
)
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming import loading, models, monthly, planning
from spendcast.streaming.runner import ONCE
from tests import small_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.small_tables import NOON
from tests.stops import (
    run_with_failing_write,
    run_without_committing,
    run_without_publishing,
)


@pytest.fixture
def inbox(spark, tmp_path):
    """Return the landing warehouse for streaming source files."""
    return Warehouse(spark, str(tmp_path / "inbox"))


@pytest.fixture
def stored(odd):
    return ModelStore(odd).load()


def deliver_part(source, inbox, table, part, num_parts):
    """Copy every nth row into one inbox file, so that rows arrive out of order across files.

    Each part's modification time is a year before the previous one's, to simulate a backfill or restore.
    """
    rows = pq.read_table(source.path(table))
    Path(inbox.path(table)).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows.take(list(range(part, len(rows), num_parts))),
        f"{inbox.path(table)}/{part}.parquet",
    )
    os.utime(
        f"{inbox.path(table)}/{part}.parquet",
        (time.time(), time.time() - part * 365 * 86_400),
    )


def deliver_with_failures(source, inbox, table, start_query, num_writes):
    """Deliver a table in parts, restarting the query for each. Inject a failure at each write and one before commit."""

    def resume_query():
        return start_query(inbox.read_stream(table))

    for part in range(num_writes + 2):
        deliver_part(source, inbox, table, part, num_writes + 2)
        if part > num_writes:
            run_without_committing(resume_query)
        elif part:
            assert run_with_failing_write(
                lambda: resume_query().awaitTermination(), part
            )
        resume_query().awaitTermination()


def test_monthly_spend(odd, odd_dir, inbox, target):
    deliver_with_failures(
        odd,
        inbox,
        CAMPAIGN_SPEND,
        lambda df: monthly.start_monthly_spend_stream(df, target, ONCE),
        1,
    )
    assert_matches_sql(
        target.read(tables.SPEND_PER_MONTH), monthly_sql.SPEND_PER_MONTH, odd_dir
    )


def test_monthly_stream_limits_state_store_partitions(spark, odd, target, setting):
    setting("spark.sql.shuffle.partitions", "500")
    query = monthly.start_monthly_spend_stream(
        odd.read_stream(CAMPAIGN_SPEND), target, ONCE
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numStateStoreInstances"] == 8


def test_processing_time_trigger_picks_up_new_files(odd, odd_dir, inbox, target):
    inbox.create(CAMPAIGN_SPEND)
    query = monthly.start_monthly_spend_stream(
        inbox.read_stream(CAMPAIGN_SPEND, files_per_batch=1), target, "100 milliseconds"
    )
    try:
        for predicate in ("total_clicks IS NULL", "total_clicks IS NOT NULL"):
            inbox.append(CAMPAIGN_SPEND, odd.read(CAMPAIGN_SPEND).filter(predicate))
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        target.read(tables.SPEND_PER_MONTH), monthly_sql.SPEND_PER_MONTH, odd_dir
    )


def test_spend_and_revenue_join_is_independent_of_arrival_order(
    odd, odd_dir, inbox, target
):
    def run_query():
        streams = inbox.read_stream(CAMPAIGN_SPEND), inbox.read_stream(MONTHLY_REVENUE)
        monthly.start_monthly_spend_and_revenue_stream(
            *streams, target, ONCE
        ).awaitTermination()

    inbox.create(CAMPAIGN_SPEND)
    for table, part in (
        (MONTHLY_REVENUE, 0),
        (CAMPAIGN_SPEND, 1),
        (CAMPAIGN_SPEND, 0),
        (MONTHLY_REVENUE, 1),
    ):
        deliver_part(odd, inbox, table, part, 2)
        assert run_with_failing_write(run_query, 1)
        run_query()
    joined_df = target.read(tables.SPEND_AND_REVENUE_PER_MONTH)
    assert_matches_sql(joined_df, monthly_sql.SPEND_AND_REVENUE_PER_MONTH, odd_dir)


def test_file_loads(odd, odd_dir, inbox, target):
    def start_query(files_df):
        return loading.start_delivery_ingestion(files_df, SPEND_FEED, target, ONCE)

    deliver_with_failures(odd, inbox, tables.SPEND_FILES, start_query, 2)
    assert_matches_sql(
        summarize_loads_by_path(target), loading_sql.LOAD_TOTALS_PER_PATH, odd_dir
    )


def test_folder_polling_detects_backdated_empty_and_corrected_files(target, tmp_path):
    (tmp_path / "drop").mkdir()
    make_csv = "header\n{},video,2024-01-05,1,2,3\n".format
    for year, files in (
        (30, {"a.csv": make_csv("a"), "b.csv": "h\nbroken"}),
        (29, {"b.csv": make_csv("b"), "c.csv": ""}),
    ):
        for name, text in files.items():
            (tmp_path / "drop" / name).write_text(text)
            os.utime(tmp_path / "drop" / name, (0, year * 365 * 86_400))
        loading.start_folder_polling(
            str(tmp_path / "drop"), SPEND_FEED, target, ONCE
        ).awaitTermination()
    loaded_df = target.read(SPEND_FEED.loaded_rows).select("file_path", "campaign")
    assert_same_rows(loaded_df, [("a.csv", "a"), ("b.csv", "b")])
    expected_statuses = [
        ("a.csv", "loaded"),
        ("b.csv", "rejected"),
        ("b.csv", "loaded"),
        ("c.csv", "loaded"),
    ]
    assert_same_rows(
        read_load_history(SPEND_FEED, target).select("file_path", "status"),
        expected_statuses,
    )


def test_stream_from_loaded_table_counts_rows_exactly_once(odd, inbox, target):
    def assert_stream_equals_rebuild():
        monthly.start_monthly_spend_stream(
            inbox.read_stream(CAMPAIGN_SPEND), target, ONCE
        ).awaitTermination()
        assert_same_rows(
            target.read(tables.SPEND_PER_MONTH),
            spend_per_month(inbox.read(CAMPAIGN_SPEND)),
        )

    files_df = odd.read(tables.SPEND_FILES)
    load_files(files_df.filter("delivery_id < 3"), SPEND_FEED, inbox)
    run_without_publishing(lambda: load_files(files_df, SPEND_FEED, inbox))
    assert_stream_equals_rebuild()
    load_files(files_df, SPEND_FEED, inbox)
    assert_stream_equals_rebuild()
    initialize_base_tables(
        files_df, odd.read(tables.REVENUE_FILES), inbox, database="streamed"
    )
    assert_stream_equals_rebuild()


def test_running_stream_fails_when_source_table_is_overwritten(odd, inbox, target):
    inbox.create(CAMPAIGN_SPEND)
    query = monthly.start_monthly_spend_stream(
        inbox.read_stream(CAMPAIGN_SPEND), target, "100 milliseconds"
    )
    try:
        inbox.overwrite(CAMPAIGN_SPEND, odd.read(CAMPAIGN_SPEND))
        with pytest.raises(StreamingQueryException, match="was replaced"):
            query.awaitTermination(60)
    finally:
        query.stop()


def test_corrections_retract_totals_from_earlier_batches(odd, odd_dir, inbox, target):
    def resume_query():
        streams = inbox.read_stream(tables.SPEND_FILES), inbox.read_stream(
            tables.REVENUE_FILES
        )
        return loading.start_file_correction_stream(*streams, target, ONCE)

    for part in range(3):
        for table in (tables.SPEND_FILES, tables.REVENUE_FILES):
            deliver_part(odd, inbox, table, part, 3)
        if part == 1:
            assert run_with_failing_write(lambda: resume_query().awaitTermination(), 3)
        if part == 2:
            run_without_committing(resume_query)
        resume_query().awaitTermination()
    joined_df = target.read(tables.SPEND_AND_REVENUE_PER_MONTH)
    assert_matches_sql(
        joined_df, monthly_sql.SPEND_AND_REVENUE_AFTER_CORRECTIONS, odd_dir
    )
    rejected_df = target.read(tables.SPEND_FILE_LOAD_STATUS).filter(
        "status = 'rejected'"
    )
    assert sorted(row.delivery_id for row in rejected_df.collect()) == [5, 9, 10, 11]


def test_latest_plans(odd, odd_dir, inbox, target, stored):
    def start_query(proposals_df):
        return planning.start_latest_plans_stream(
            proposals_df, lambda: stored, target, ONCE
        )

    deliver_with_failures(odd, inbox, BUDGET_PROPOSALS, start_query, 2)
    plans_df = target.read(tables.LATEST_PLANS).drop("submitted_at", "version_name")
    assert_matches_sql(plans_df, forecasts_sql.LATEST_PLANS, odd_dir)
    assert_matches_sql(
        target.read(tables.STREAMED_INVALID_PROPOSALS),
        forecasts_sql.INVALID_PROPOSALS,
        odd_dir,
    )


def test_running_stream_uses_new_model_version_without_rescoring(inbox, target, stored):
    def write_proposals(name, *proposals):
        rows = [
            (proposal_id, 1, NOON, budget, 0, 0, 0, False)
            for proposal_id, budget in proposals
        ]
        small_tables.write_parquet_file(
            Path(inbox.path(BUDGET_PROPOSALS), f"{name}.parquet"),
            BUDGET_PROPOSALS,
            rows,
        )

    def load_latest_then_publish():
        latest_version = store.load()
        store.publish(stored.model)
        return latest_version

    def resume_query(load_model):
        proposals_df = inbox.read_stream(BUDGET_PROPOSALS, files_per_batch=1)
        return planning.start_proposal_forecast_stream(
            proposals_df, load_model, target, ONCE
        )

    store = ModelStore(target)
    store.publish(stored.model)
    write_proposals("a", (1, 5), (9, 7))
    write_proposals("b", (1, 5), (2, 5), (9, 7))
    resume_query(load_latest_then_publish).awaitTermination()
    write_proposals("c", (2, 5), (3, 5))
    run_without_committing(lambda: resume_query(load_latest_then_publish))
    resume_query(store.load).awaitTermination()
    forecasts_df = target.read(tables.STREAMED_FORECASTS).select(
        "proposal_id", "version_name"
    )
    assert_same_rows(forecasts_df, [(1, "v1"), (2, "v2"), (3, "v3")])
    assert_same_rows(
        target.read(tables.UNFORECAST_PROPOSALS).select("proposal_id", "reason"),
        [(9, "off_step")],
    )


def test_live_forecasts(odd, odd_dir, inbox, target, stored):
    def start_query(moves_df):
        return planning.start_live_forecast_stream(
            moves_df, lambda: stored, target, ONCE
        )

    deliver_with_failures(odd, inbox, SLIDER_MOVES, start_query, 2)
    forecasts_df = target.read(tables.LIVE_FORECASTS).drop(
        "changed_in_batch", "version_name"
    )
    assert_matches_sql(forecasts_df, forecasts_sql.LIVE_FORECASTS, odd_dir)


def test_forecast_is_emitted_only_when_budget_changes(inbox, target, stored):
    def resume_query():
        return planning.start_live_forecast_stream(
            inbox.read_stream(SLIDER_MOVES), lambda: stored, target, ONCE
        )

    initial_moves = [
        (10 + planner_id, planner_id, NOON, "Video", 5) for planner_id in (1, 2, 3)
    ]
    changed = (21, 1, NOON, "Video", 10)
    unchanged = (22, 2, NOON, "Video", 5)
    stale = (3, 3, NOON, "Video", 50)
    for batch_id, moves in enumerate([initial_moves, [changed, unchanged, stale]]):
        small_tables.write_parquet_file(
            Path(inbox.path(SLIDER_MOVES), f"{batch_id}.parquet"), SLIDER_MOVES, moves
        )
        run_without_committing(resume_query)
        resume_query().awaitTermination()
    updates_df = target.read(tables.FORECAST_UPDATES).select(
        "changed_in_batch", "planner_id", "video"
    )
    assert_same_rows(updates_df, [(0, 1, 5), (0, 2, 5), (0, 3, 5), (1, 1, 10)])
    last_batch_id = target.last_batch(tables.LIVE_FORECASTS)
    assert (
        target.read_batches(tables.LIVE_FORECASTS, last_batch_id, last_batch_id).count()
        == 1
    )


def test_monthly_scores(odd, odd_dir, inbox, target, stored):
    deliver_with_failures(
        odd,
        inbox,
        SPEND_OUTCOMES,
        lambda df: models.start_model_monitoring(df, stored, target, ONCE),
        1,
    )
    assert_matches_sql(
        target.read(tables.MONTHLY_SCORES), scoring_sql.MONTHLY_SCORES, odd_dir
    )


def test_incremental_fit_matches_batch_fit(spark, sample, sample_dir, inbox, target):
    deliver_with_failures(
        sample,
        inbox,
        SPEND_OUTCOMES,
        lambda df: models.start_incremental_training(df, target, ONCE),
        2,
    )
    assert_same_rows(
        models.get_latest_fit_metrics(target),
        training.model_refresh_stream(spark, sample_dir),
    )
    (saved_version,) = ModelStore(target).load_each()
    assert_same_rows(
        saved_version.model.parameters(spark),
        training.linear_regression(spark, sample_dir),
    )


def test_batch_failing_quality_gate_leaves_saved_model_unchanged(sample, inbox, target):
    def run_training(part, gate):
        deliver_part(sample, inbox, SPEND_OUTCOMES, part, 2)
        settings = TrainingSettings(gate=gate)
        models.start_incremental_training(
            inbox.read_stream(SPEND_OUTCOMES), target, ONCE, settings
        ).awaitTermination()
        return models.get_latest_fit_metrics(target).first().passes, list(
            ModelStore(target).load_each()
        )

    passed, saved_versions = run_training(0, Gate())
    assert passed and len(saved_versions) == 1
    assert run_training(1, Gate(test=0.9999)) == (False, saved_versions)


def test_retraining_logs_every_run_and_publishes_only_passing_models(
    sample, inbox, target
):
    def run_retraining(gate):
        streams = inbox.read_stream(CAMPAIGN_SPEND), inbox.read_stream(MONTHLY_REVENUE)
        models.start_continuous_retraining(
            *streams, target, ONCE, TrainingSettings(gate=gate)
        ).awaitTermination()

    deliver_part(sample, inbox, CAMPAIGN_SPEND, 0, 1)
    deliver_part(sample, inbox, MONTHLY_REVENUE, 0, 2)
    run_retraining(Gate(train=0.999))
    deliver_part(sample, inbox, MONTHLY_REVENUE, 1, 2)
    assert run_with_failing_write(lambda: run_retraining(Gate()), 3)
    run_retraining(Gate())
    reports_df = target.read(tables.TRAINING_REPORTS).select(
        "run", "model_saved", "version_name"
    )
    assert_same_rows(reports_df, [(0, False, None), (1, True, "run-1")])
    assert [version.version_name for version in ModelStore(target).load_each()] == [
        "run-1"
    ]
