"""Queries that list, apply and evaluate stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.channels import SPEND_COLUMNS
from spendcast.functions.units import SPEND_PER_BUDGET_UNIT, displayed_revenue
from spendcast.jobs.refresh import refresh_derived_tables
from spendcast.jobs.scoring import score_table
from spendcast.jobs.training import save_market_models
from spendcast.operators.campaigns import campaign_spend_per_month
from spendcast.operators.features import filter_complete_rows
from spendcast.operators.splits import split_weighted
from spendcast.regression import evaluation
from spendcast.regression.markets import predict_by_market
from spendcast.sources.model_store import ModelStore
from spendcast.sources.sql import run_sql
from spendcast.sources.tables import (
    CAMPAIGN_SPEND,
    MARKET_MODELS,
    MONTHLY_REVENUE,
    MONTHLY_SCORES,
    SPEND_OUTCOMES,
    table_named,
)
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming.models import start_model_monitoring
from spendcast.streaming.runner import ONCE

MODEL_FUNCTION = "predict_roi"

_SAVED_BUDGET_PREDICTIONS = f"""
    WITH budgets AS (
        SELECT DISTINCT searchengine, socialmedia, video, email
        FROM budget_allocations_and_roi
        WHERE searchengine IS NOT NULL AND socialmedia IS NOT NULL AND video IS NOT NULL AND email IS NOT NULL
    ), called AS (
        SELECT *, {MODEL_FUNCTION}(searchengine * :unit, socialmedia * :unit, video * :unit, email * :unit) AS result
        FROM budgets
    )
    SELECT * EXCEPT (result), result.predicted_revenue, bigint(round(abs(result.predicted_revenue))) AS predicted_roi
    FROM called
"""
_PREDICTED_VS_ACTUAL = f"""
    WITH months AS (
        SELECT spend.*, booked.revenue,
               {MODEL_FUNCTION}(spend.search_engine, spend.social_media, spend.video, spend.email) AS result
        FROM spend_per_month AS spend LEFT JOIN spend_and_revenue_per_month AS booked USING (year, month)
    ), features AS (
        SELECT DISTINCT *, true AS in_features FROM marketing_budgets_features
    )
    SELECT year, month, search_engine, social_media, video, email, revenue, in_features IS TRUE AS in_features,
           result.predicted_revenue,
           IF(greatest(abs(revenue), abs(result.predicted_revenue)) < double('infinity'),
              revenue - result.predicted_revenue, NULL) AS residual
    FROM months LEFT JOIN features USING (search_engine, social_media, video, email, revenue)
"""


def model_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored model versions with their logged metrics, flagging the latest (default) version of each model."""
    return ModelStore(Warehouse(spark, data_dir)).listing()


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest model's signed prediction to every labeled row; it is null if any spend value is missing."""
    source = Warehouse(spark, data_dir)
    model_version = ModelStore(source).load()
    features_df = source.read(SPEND_OUTCOMES).select("row_id", *SPEND_COLUMNS)
    return model_version.model.transform(
        features_df.withColumn("version_name", F.lit(model_version.version_name))
    )


def market_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save per-market models, then score every row, falling back to the latest global model."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "markets")
    outcomes_df = source.read(SPEND_OUTCOMES)
    save_market_models(outcomes_df, target)
    predictions_df = predict_by_market(
        outcomes_df, target.read(MARKET_MODELS), ModelStore(source).load().model
    )
    return predictions_df.select(
        "row_id", "market_id", "model_used", "predicted_revenue"
    )


def displayed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signed prediction with the rounded absolute value displayed to planners."""
    display_column = (
        displayed_revenue(F.col("predicted_revenue"))
        .cast("bigint")
        .alias("displayed_revenue")
    )
    return batch_predict(spark, data_dir).select(
        "row_id", "predicted_revenue", display_column
    )


def sql_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the latest model from SQL on every distinct saved budget."""
    source = Warehouse(spark, data_dir)
    ModelStore(source).load().model.register_function(spark, MODEL_FUNCTION)
    return run_sql(
        source, _SAVED_BUDGET_PREDICTIONS, {"unit": float(SPEND_PER_BUDGET_UNIT)}
    )


def named_tables_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the three derived tables, then query them and the model by name to compare predicted and actual revenue."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "named-tables")
    refresh_derived_tables(
        source.read(CAMPAIGN_SPEND), source.read(MONTHLY_REVENUE), target
    )
    return run_sql([target, source], _PREDICTED_VS_ACTUAL, models=ModelStore(source))


def score_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly spend per campaign as a named table, batch score it, and return the output table."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "scoring")
    target.overwrite(
        table_named("campaign_months"),
        campaign_spend_per_month(source.read(CAMPAIGN_SPEND)),
    )
    score_table(
        target, "campaign_months", target, "scored_campaign_months", ModelStore(source)
    )
    return target.read(table_named("scored_campaign_months"))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted minus actual revenue for each complete row, using the model's SQL function."""
    source = Warehouse(spark, data_dir)
    ModelStore(source).load().model.register_function(spark, MODEL_FUNCTION)
    prediction = F.call_function(MODEL_FUNCTION, *SPEND_COLUMNS).getField(
        "predicted_revenue"
    )
    return _read_labeled_rows(source).select(
        "row_id", (prediction - F.col("revenue")).alias("error")
    )


def current_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest model on the train and test splits."""
    source = Warehouse(spark, data_dir)
    return evaluation.score_groups(
        split_weighted(_read_labeled_rows(source)),
        ModelStore(source).load().model,
        ["split_name"],
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored version on the current labeled data and flag those that pass the quality gate."""
    source = Warehouse(spark, data_dir)
    return evaluation.gate_versions(
        split_weighted(_read_labeled_rows(source)), ModelStore(source).versions()
    )


def model_error_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of the latest and previous model versions by market."""
    source = Warehouse(spark, data_dir)
    store = ModelStore(source)
    current = store.load()
    previous = store.load_previous(current)
    return evaluation.compare_by_market(
        _read_labeled_rows(source), current.model, previous.model if previous else None
    )


def forecast_error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the absolute error for every stored version."""
    source = Warehouse(spark, data_dir)
    models = (
        (model_version.version_id, model_version.model)
        for model_version in ModelStore(source).load_each()
    )
    return evaluation.error_quantiles(_read_labeled_rows(source), models)


def model_error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest model by month on streaming labeled rows and flag months that fail the quality gate."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "error-stream")
    start_model_monitoring(
        source.read_stream(SPEND_OUTCOMES), ModelStore(source).load(), target, ONCE
    ).awaitTermination()
    return target.read(MONTHLY_SCORES, missing_ok=True)


def _read_labeled_rows(source: Warehouse) -> DataFrame:
    return filter_complete_rows(source.read(SPEND_OUTCOMES))
