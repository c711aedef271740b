"""Streaming jobs that monitor and retrain the revenue model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.functions.periods import PERIOD_COLUMNS
from spendcast.jobs.refresh import save_features
from spendcast.jobs.training import (
    TrainingSettings,
    save_if_gate_passes,
    train_on_saved_months,
)
from spendcast.operators.features import filter_complete_rows
from spendcast.operators.splits import split_weighted
from spendcast.regression.evaluation import score_groups
from spendcast.regression.summary import Summary
from spendcast.regression.training import R2_THRESHOLD, fit_and_score, summarize_split
from spendcast.session import create_literal_df
from spendcast.sources.model_store import ModelStore, StoredModel
from spendcast.sources.tables import (
    MONTHLY_SCORES,
    INCREMENTAL_FIT_METRICS,
    TRAINING_REPORTS,
)
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming.monthly import (
    get_months_with_spend_and_revenue,
    aggregate_monthly_totals,
)
from spendcast.streaming.runner import (
    REFRESH_INTERVAL,
    RETRAINING_INTERVAL,
    resolve_checkpoint_path,
    start,
    start_monthly_aggregation,
)

REFRESHED_VERSION = "refreshed"


def start_model_monitoring(
    outcomes: DataFrame,
    stored_model: StoredModel,
    target: Warehouse,
    trigger_interval: str | None = REFRESH_INTERVAL,
    threshold: float = R2_THRESHOLD,
) -> StreamingQuery:
    """Track a model's monthly accuracy in `monthly_model_scores` and flag months below the threshold.

    Each model version has its own checkpoint, so a new version is scored on all rows without inheriting earlier errors.
    """

    def write_batch(scores: DataFrame, _batch_id: int) -> None:
        meets_threshold = F.col("r2").between(threshold, 1).eqNullSafe(True)
        target.overwrite(
            MONTHLY_SCORES, scores.withColumn("needs_retraining", ~meets_threshold)
        )

    scores = score_groups(
        filter_complete_rows(outcomes, *PERIOD_COLUMNS),
        stored_model.model,
        PERIOD_COLUMNS,
    )
    checkpoint = resolve_checkpoint_path(
        f"{MONTHLY_SCORES.name}_{stored_model.version_id}", [outcomes], target
    )
    return start_monthly_aggregation(scores, write_batch, checkpoint, trigger_interval)


def start_incremental_training(
    outcomes: DataFrame,
    target: Warehouse,
    trigger_interval: str | None = RETRAINING_INTERVAL,
    settings: TrainingSettings = TrainingSettings(),
) -> StreamingQuery:
    """Refit on all labeled rows so far after each micro-batch, replacing the stored model if the quality gate passes.

    Each batch merges its summary statistics with the previous batch's in `running_fits`, so no row is read twice.
    """
    basis = settings.basis

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        train_summary, test_summary = summarize_split(batch_df, basis)
        if batch_id:
            previous_fit = target.read_batches(
                INCREMENTAL_FIT_METRICS, batch_id, batch_id
            ).first()
            train_summary += Summary.from_bytes(
                basis, previous_fit.n_train, previous_fit.train_summary
            )
            test_summary += Summary.from_bytes(
                basis, previous_fit.n_test, previous_fit.test_summary
            )
        fit = fit_and_score(train_summary, test_summary)
        save_if_gate_passes(fit, ModelStore(target), settings, REFRESHED_VERSION)
        scores = fit.r2_train, fit.r2_test
        row = (
            fit.n_train,
            fit.n_test,
            *scores,
            settings.gate.passes(*scores),
            train_summary.to_bytes(),
            test_summary.to_bytes(),
        )
        target.append_once(
            INCREMENTAL_FIT_METRICS,
            create_literal_df(target.spark, [row], INCREMENTAL_FIT_METRICS.ddl),
            batch_id + 1,
        )

    checkpoint = resolve_checkpoint_path(
        INCREMENTAL_FIT_METRICS.name, [outcomes], target, [INCREMENTAL_FIT_METRICS]
    )
    return start(
        split_weighted(filter_complete_rows(outcomes)),
        write_batch,
        checkpoint,
        trigger_interval,
    )


def get_latest_fit_metrics(target: Warehouse) -> DataFrame:
    """Return the latest row counts and scores written by `start_incremental_training`."""
    batch_id = target.last_batch(INCREMENTAL_FIT_METRICS)
    return target.read_batches(
        INCREMENTAL_FIT_METRICS, max(batch_id, 1), batch_id
    ).drop("train_summary", "test_summary")


def start_continuous_retraining(
    spend: DataFrame,
    revenue: DataFrame,
    target: Warehouse,
    trigger_interval: str | None = RETRAINING_INTERVAL,
    settings: TrainingSettings = TrainingSettings(),
) -> StreamingQuery:
    """Rebuild the monthly features and retrain whenever new spend or revenue data arrives.

    Each run appends a row to `training_reports` and publishes version 'run-<number>' if the quality gate passes.
    """

    def write_batch(totals: DataFrame, batch_id: int) -> None:
        save_features(get_months_with_spend_and_revenue(totals), target, keep_key=True)
        version = f"run-{batch_id}"
        report = train_on_saved_months(target, settings, version)
        row = (batch_id, *report, version if report.model_saved else None)
        target.append_once(
            TRAINING_REPORTS,
            create_literal_df(target.spark, [row], TRAINING_REPORTS.ddl),
            batch_id + 1,
        )

    checkpoint = resolve_checkpoint_path(
        TRAINING_REPORTS.name, [spend, revenue], target, [TRAINING_REPORTS]
    )
    return start_monthly_aggregation(
        aggregate_monthly_totals(spend, revenue),
        write_batch,
        checkpoint,
        trigger_interval,
    )
