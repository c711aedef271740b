"""Streaming jobs that process planner events from the app.

Each micro-batch calls `model_provider` (for example, a model store's `load`), so a running stream picks up newly
published versions. Every forecast records the model version that produced it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.functions.sliders import has_valid_slider_values
from spendcast.operators.forecasts import with_forecast
from spendcast.operators.proposals import (
    invalid_proposals,
    latest_per_planner,
    filter_saved_plans,
)
from spendcast.operators.sliders import latest_slider_values
from spendcast.session import cached
from spendcast.sources import tables
from spendcast.sources.model_store import StoredModel
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming.runner import REFRESH_INTERVAL, resolve_checkpoint_path, start

_MAX_PLANNERS_TO_BROADCAST = 1_000_000

ModelProvider = Callable[[], StoredModel]


def start_latest_plans_stream(
    proposals: DataFrame,
    model_provider: ModelProvider,
    target: Warehouse,
    trigger_interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Upsert each planner's latest saved plan and its forecast into `latest_plans`, and quarantine invalid proposals.

    Each batch writes only its own plans. The table deduplicates by submission time, so a late-arriving plan never
    overwrites a newer one.
    """

    def upsert_plans(valid_df: DataFrame, _batch_id: int) -> None:
        target.upsert(
            tables.LATEST_PLANS,
            _with_versioned_forecast(
                latest_per_planner(filter_saved_plans(valid_df)), model_provider()
            ),
        )

    saved_or_invalid_df = proposals.filter(F.col("saved") | ~has_valid_slider_values())
    output_tables = tables.LATEST_PLANS, tables.STREAMED_INVALID_PROPOSALS
    return _start_deduplicated_proposal_stream(
        saved_or_invalid_df, upsert_plans, *output_tables, target, trigger_interval
    )


def start_proposal_forecast_stream(
    proposals: DataFrame,
    model_provider: ModelProvider,
    target: Warehouse,
    trigger_interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Append one immutable forecast per valid proposal to `streamed_forecasts`, and quarantine invalid proposals."""

    def append_forecasts(valid_df: DataFrame, batch_id: int) -> None:
        target.append_once(
            tables.STREAMED_FORECASTS,
            _with_versioned_forecast(valid_df, model_provider()),
            batch_id + 1,
        )

    output_tables = tables.STREAMED_FORECASTS, tables.UNFORECAST_PROPOSALS
    return _start_deduplicated_proposal_stream(
        proposals, append_forecasts, *output_tables, target, trigger_interval
    )


def start_live_forecast_stream(
    slider_events: DataFrame,
    model_provider: ModelProvider,
    target: Warehouse,
    trigger_interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Append a forecast to `forecast_updates` whenever a planner's budget changes, and upsert it into `live_forecasts`.

    The state is the latest event for each of a planner's four sliders. Each batch writes only the planners that changed.
    """
    live_table = tables.LIVE_FORECASTS
    changelog_table = tables.FORECAST_UPDATES

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as sliders:
            existing_df = target.read(live_table, missing_ok=True)
            if sliders.count() <= _MAX_PLANNERS_TO_BROADCAST:
                existing_df = existing_df.join(
                    F.broadcast(sliders.select("planner_id")), "planner_id", "left_semi"
                )
            changed_df = (
                sliders.subtract(existing_df.select(*sliders.columns))
                if target.exists(live_table)
                else sliders
            )
            updates = _with_versioned_forecast(changed_df, model_provider()).withColumn(
                "changed_in_batch", F.lit(batch_id)
            )
            target.append_once(changelog_table, updates, batch_id + 1)
        target.upsert(
            live_table, target.read_batches(changelog_table, batch_id + 1, batch_id + 1)
        )

    checkpoint = resolve_checkpoint_path(
        live_table.name, [slider_events], target, [live_table, changelog_table]
    )
    return start(
        latest_slider_values(slider_events),
        write_batch,
        checkpoint,
        trigger_interval,
        "update",
    )


def _start_deduplicated_proposal_stream(
    proposals: DataFrame,
    write_valid: Callable[[DataFrame, int], None],
    output_table: tables.Table,
    quarantine_table: tables.Table,
    target: Warehouse,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Deduplicate proposals, write the valid ones and quarantine the rest.

    Every proposal ID is kept in state, so duplicates are dropped regardless of the batch they arrive in.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_proposals:
            # Materialize the batch to commit its state, even on a replay where all writes are skipped.
            new_proposals.count()
            target.append_once(
                quarantine_table, invalid_proposals(new_proposals), batch_id + 1
            )
            write_valid(new_proposals.filter(has_valid_slider_values()), batch_id)

    checkpoint = resolve_checkpoint_path(
        output_table.name, [proposals], target, [output_table, quarantine_table]
    )
    return start(
        proposals.dropDuplicates(["proposal_id"]),
        write_batch,
        checkpoint,
        trigger_interval,
    )


def _with_versioned_forecast(
    budgets: DataFrame, stored_model: StoredModel
) -> DataFrame:
    return with_forecast(budgets, stored_model.model).withColumn(
        "version_name", F.lit(stored_model.version_name)
    )
