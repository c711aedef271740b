"""Queries that forecast and optimize budgets. They use the latest stored model unless they train their own."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.channels import BUDGET_COLUMNS
from spendcast.jobs import planning
from spendcast.operators import budget_search, budgets, forecasts, sliders
from spendcast.operators.features import filter_complete_rows
from spendcast.operators.proposals import invalid_proposals, filter_valid_proposals
from spendcast.regression.aggregation import summarize_all
from spendcast.regression.basis import PolynomialBasis
from spendcast.regression.intervals import with_prediction_interval
from spendcast.regression.model import RevenueModel
from spendcast.sources import tables
from spendcast.sources.model_store import ModelStore
from spendcast.sources.tables import BUDGET_PROPOSALS, BUDGETS, SLIDER_MOVES
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming.planning import (
    start_latest_plans_stream,
    start_live_forecast_stream,
)
from spendcast.streaming.runner import ONCE


def budget_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the ROI of every valid proposal and its change from last month, quarantining invalid proposals."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "forecast")
    forecast = planning.forecast_proposals(
        source.read(BUDGET_PROPOSALS), _load_model(source), target
    )
    return forecasts.with_change_vs_last_month(forecast, source.read(BUDGETS))


def invalid_proposal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid proposals with the rejection reason, so that their planners can be notified."""
    return invalid_proposals(Warehouse(spark, data_dir).read(BUDGET_PROPOSALS))


def budget_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart data: past budgets and forecast proposals as labeled rows in calendar order."""
    source = Warehouse(spark, data_dir)
    return budgets.build_timeline(
        source.read(BUDGETS),
        forecasts.with_forecast(_read_valid_proposals(source), _load_model(source)),
    )


def past_and_proposed_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union past budgets and forecast proposals, using the budget table's schema."""
    source = Warehouse(spark, data_dir)
    planned = forecasts.as_planned_budgets(
        _read_valid_proposals(source), _load_model(source)
    ).drop("proposal_id")
    return budgets.filter_past_budgets(source.read(BUDGETS)).unionByName(planned)


def budget_save_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each saved proposal with its forecast to a working copy of the budget table, and return the table."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy(BUDGETS)
    planning.save_budgets(source.read(BUDGET_PROPOSALS), _load_model(source), target)
    return target.read(BUDGETS)


def slider_budgets_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each planner's complete slider setting with its forecast to a working copy of the budget table."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy(BUDGETS)
    complete_budgets = sliders.latest_slider_values(source.read(SLIDER_MOVES)).dropna()
    target.append(
        BUDGETS, forecasts.as_planned_budgets(complete_budgets, _load_model(source))
    )
    return target.read(BUDGETS)


def saved_forecast_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the planned month's forecasts in a working copy of the budget table, and return old and new ROI."""
    source = Warehouse(spark, data_dir)
    target = source.working_copy(BUDGETS)
    planning.rescore_saved_budgets(_load_model(source), target)
    return target.read(planning.TRACKED_BUDGETS).drop("proposal_id")


def budget_grid_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every slider setting with the number of valid proposals that use it."""
    counts = (
        _read_valid_proposals(Warehouse(spark, data_dir))
        .groupBy(*BUDGET_COLUMNS)
        .agg(F.count("*").alias("proposal_count"))
    )
    return (
        forecasts.budget_grid(spark)
        .join(counts, list(BUDGET_COLUMNS), "left")
        .fillna({"proposal_count": 0})
    )


def budget_grid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast of every slider setting to a lookup table, and return it."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "lookup")
    planning.save_forecast_lookup(source.read(BUDGETS), _load_model(source), target)
    return target.read(tables.FORECAST_LOOKUP)


def spend_to_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model from daily spend and revenue postings, then forecast every valid proposal."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "chain")
    spend = source.read(tables.CAMPAIGN_SPEND)
    revenue = source.read(tables.MONTHLY_REVENUE)
    planning.forecast_from_actuals(
        spend, revenue, source.read(BUDGET_PROPOSALS), target
    )
    return target.read(tables.PROPOSAL_FORECASTS).drop(*BUDGET_COLUMNS)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each valid proposal with a 95% prediction interval, from a model fitted on all complete labeled rows."""
    source = Warehouse(spark, data_dir)
    training_stats = summarize_all(
        filter_complete_rows(source.read(tables.SPEND_OUTCOMES)),
        PolynomialBasis.of_degree(),
    )
    return with_prediction_interval(_read_valid_proposals(source), training_stats).drop(
        *BUDGET_COLUMNS
    )


def best_budget_per_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best channel mix for every total budget, and the proposals' mean revenue shortfall against it."""
    source = Warehouse(spark, data_dir)
    return budget_search.shortfall_per_total(
        _read_valid_proposals(source), _load_model(source)
    )


def cheapest_matching_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid proposal, find the cheapest slider setting with at least the same predicted revenue."""
    source = Warehouse(spark, data_dir)
    return budget_search.find_cheapest_matching_budget(
        _read_valid_proposals(source), _load_model(source)
    )


def budget_marginal_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid proposal, compute the marginal revenue of one more slider step in each channel."""
    source = Warehouse(spark, data_dir)
    return budget_search.marginal_gains(
        _read_valid_proposals(source), _load_model(source)
    )


def budget_rebalance_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance each valid proposal by hill climbing one slider step at a time, keeping its total budget fixed."""
    source = Warehouse(spark, data_dir)
    return budget_search.rebalance(_read_valid_proposals(source), _load_model(source))


def slider_forecast_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the slider log, and return the planner's budget and forecast after each move."""
    source = Warehouse(spark, data_dir)
    history = forecasts.with_forecast(
        sliders.budgets_after_each_move(source.read(SLIDER_MOVES)), _load_model(source)
    )
    return history.select("move_id", "planner_id", *BUDGET_COLUMNS, "roi")


def latest_plan_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the proposals, and return each planner's latest saved plan with its forecast."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "plan-stream")
    start_latest_plans_stream(
        source.read_stream(BUDGET_PROPOSALS), ModelStore(source).load, target, ONCE
    ).awaitTermination()
    return target.read(tables.LATEST_PLANS, missing_ok=True).drop(
        "submitted_at", "version_name"
    )


def slider_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the slider moves, and return each planner's live budget with its forecast."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "slider-stream")
    start_live_forecast_stream(
        source.read_stream(SLIDER_MOVES), ModelStore(source).load, target, ONCE
    ).awaitTermination()
    return target.read(tables.LIVE_FORECASTS, missing_ok=True).drop(
        "changed_in_batch", "version_name"
    )


def _load_model(source: Warehouse) -> RevenueModel:
    return ModelStore(source).load().model


def _read_valid_proposals(source: Warehouse) -> DataFrame:
    return filter_valid_proposals(source.read(BUDGET_PROPOSALS))
