"""Forecast budget proposals and keep the budget table up to date."""

from pyspark.sql import DataFrame

from spendcast.jobs.refresh import KEYED_FEATURES, refresh_derived_tables
from spendcast.jobs.training import TrainingSettings, train_and_publish
from spendcast.operators import forecasts
from spendcast.operators.budgets import PLANNED_MONTH
from spendcast.operators.proposals import invalid_proposals, filter_valid_proposals
from spendcast.regression.model import RevenueModel
from spendcast.sources import tables
from spendcast.sources.model_store import ModelStore
from spendcast.sources.warehouse import Warehouse

# The budget table, extended with each row's source proposal id and audit columns from the last rescoring.
TRACKED_BUDGETS = tables.BUDGETS.with_columns(
    previous_roi="double", rescored="boolean", proposal_id="bigint"
)


def forecast_proposals(
    proposals: DataFrame, model: RevenueModel, target: Warehouse
) -> DataFrame:
    """Quarantine invalid proposals in `invalid_proposals` and return a forecast for each valid one."""
    quarantine_invalid_proposals(proposals, target)
    return forecasts.with_forecast(filter_valid_proposals(proposals), model)


def quarantine_invalid_proposals(proposals: DataFrame, target: Warehouse) -> None:
    """Overwrite `invalid_proposals` with the proposals that have invalid slider values, and the reason for each."""
    target.overwrite(tables.INVALID_PROPOSALS, invalid_proposals(proposals))


def save_budgets(
    proposals: DataFrame,
    model: RevenueModel,
    target: Warehouse,
    planned_month: str = PLANNED_MONTH,
) -> None:
    """Append each valid, saved proposal to the budget table with its forecast ROI.

    The append is idempotent: proposals whose `proposal_id` is already in the table are skipped.
    """
    quarantine_invalid_proposals(proposals, target)
    new_proposals = filter_valid_proposals(proposals.filter("saved")).join(
        target.read(TRACKED_BUDGETS), "proposal_id", "left_anti"
    )
    planned_budgets = forecasts.as_planned_budgets(new_proposals, model, planned_month)
    target.append(tables.BUDGETS.with_columns(proposal_id="bigint"), planned_budgets)


def rescore_saved_budgets(
    model: RevenueModel, target: Warehouse, planned_month: str = PLANNED_MONTH
) -> None:
    """Update the forecast ROI of the planned month's saved budgets after a new model has been published."""
    target.update(
        TRACKED_BUDGETS,
        lambda budgets: forecasts.rescore_planned_month(budgets, model, planned_month),
    )


def save_forecast_lookup(
    budgets: DataFrame, model: RevenueModel, target: Warehouse
) -> None:
    """Rebuild `forecast_lookup` so the app can serve a forecast for any slider setting without calling the model."""
    grid = forecasts.with_forecast(forecasts.budget_grid(target.spark), model)
    target.overwrite(
        tables.FORECAST_LOOKUP, forecasts.with_change_vs_last_month(grid, budgets)
    )


def forecast_from_actuals(
    spend: DataFrame,
    revenue: DataFrame,
    proposals: DataFrame,
    target: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
) -> None:
    """Refresh the monthly tables and features, train and publish a model, and use it to write `proposal_forecasts`."""
    refresh_derived_tables(spend, revenue, target)
    store = ModelStore(target)
    version, _ = train_and_publish(target.read(KEYED_FEATURES), store, settings)
    model = store.load(settings.model_name, version).model
    target.overwrite(
        tables.PROPOSAL_FORECASTS, forecast_proposals(proposals, model, target)
    )
