"""Tests for budget history, forecasts, budget search and the jobs that update the budget table."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from spendcast.channels import BUDGET_COLUMNS
from spendcast.functions.numeric import percent_change, round_to_bigint
from spendcast.functions.units import forecast_roi
from spendcast.jobs import planning
from spendcast.jobs.setup import create_seed_budgets
from spendcast.operators import budget_search, budgets, forecasts
from spendcast.operators.proposals import filter_valid_proposals
from spendcast.plans import forecasts_sql
from spendcast.regression.basis import PolynomialBasis
from spendcast.regression.model import RevenueModel
from spendcast.session import create_literal_df
from spendcast.sources import tables
from spendcast.sources.model_store import ModelStore
from spendcast.sources.tables import BUDGET_PROPOSALS, BUDGETS, INVALID_PROPOSALS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.small_tables import NOON
from tests.stops import inject_failure_at_each_write

# Each channel maps to different digits of the prediction, so swapped channels are detectable.
PLACE_VALUE_MODEL = RevenueModel(
    PolynomialBasis.of_degree(1), 0.0, (0.0,) * 4, (1.0,) * 4, (1e6, 1e4, 1e2, 1.0)
)


def test_seed_budget_history(spark):
    history = budgets.history(create_seed_budgets(spark))
    assert [view.count() for view in history] == [24, 24, 6, 4]
    sliders_df = budgets.with_channel_labels(history.last_month).select(
        "channel", "budget"
    )
    assert dict(sliders_df.collect()) == {
        "Search engine": 35,
        "Social media": 50,
        "Video": 35,
        "Email": 85,
    }
    assert budgets.baseline_roi(create_seed_budgets(spark)).first()[0] == 8.22


def test_revenue_and_percentage_rounding(spark):
    values_df = create_literal_df(spark, [(2.5,), (-2.5,), (3e9,)], "value double")
    rounded_df = values_df.select(
        round_to_bigint(F.col("value")), forecast_roi(F.col("value"))
    )
    assert rounded_df.collect() == [(3, 3e-5), (-3, 3e-5), (3_000_000_000, 3e4)]

    pairs_df = create_literal_df(
        spark,
        [(8.5, 8.0), (9.5, 8.0), (1.0, 0.0), (1.0, None)],
        "value double, baseline double",
    )
    changes_df = pairs_df.select(percent_change(F.col("value"), F.col("baseline")))
    assert [change for (change,) in changes_df.collect()] == [6.2, 18.8, None, None]


def test_channel_mapping_is_preserved_in_forecast_timeline_and_saved_budgets(
    spark, target
):
    proposals_df = create_literal_df(
        spark,
        [(i, 1, NOON, 10, 20, 30, 40, True) for i in (1, 2)],
        BUDGET_PROPOSALS.ddl,
    )
    roi = 10_203_040_000 / 100_000
    target.overwrite(BUDGETS, create_seed_budgets(spark))
    planning.save_budgets(
        proposals_df.select(*reversed(proposals_df.columns)), PLACE_VALUE_MODEL, target
    )
    assert_same_rows(
        target.read(BUDGETS).filter("month = 'July'"),
        [("July", 10, 20, 30, 40, roi)] * 2,
    )

    forecast_df = forecasts.with_forecast(
        filter_valid_proposals(proposals_df.limit(1)), PLACE_VALUE_MODEL
    )
    timeline_rows = budgets.build_timeline(target.read(BUDGETS), forecast_df).collect()
    assert len(timeline_rows) == 28
    budget_by_channel = {
        row.channel: row.budget for row in timeline_rows[24:] if row.roi == roi
    }
    assert budget_by_channel == {
        "Search engine": 10,
        "Social media": 20,
        "Video": 30,
        "Email": 40,
    }


def test_timeline_is_sorted_by_month_across_partitions(odd, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    forecast_df = forecasts.with_forecast(
        filter_valid_proposals(odd.read(BUDGET_PROPOSALS)), PLACE_VALUE_MODEL
    )
    months = [
        row.month_number or 99
        for row in budgets.build_timeline(odd.read(BUDGETS), forecast_df).collect()
    ]
    assert months == sorted(months)
    assert set(months) == {1, 6, 7, 12, 99}


def test_save_budgets_is_idempotent_across_write_failures_and_reruns(
    spark, odd, odd_dir, tmp_path
):
    model = ModelStore(odd).load().model

    def save(warehouse, predicate="true"):
        planning.save_budgets(
            odd.read(BUDGET_PROPOSALS).filter(predicate), model, warehouse
        )

    def seed_warehouse(warehouse):
        warehouse.overwrite(BUDGETS, odd.read(BUDGETS))
        save(warehouse, "proposal_id > 80")

    for warehouse in inject_failure_at_each_write(
        spark, tmp_path, save, seed_warehouse
    ):
        save(warehouse)
        save(warehouse)
        assert_matches_sql(
            warehouse.read(BUDGETS), forecasts_sql.BUDGETS_WITH_SAVED_PROPOSALS, odd_dir
        )
        assert_matches_sql(
            warehouse.read(INVALID_PROPOSALS), forecasts_sql.INVALID_PROPOSALS, odd_dir
        )


def test_rescoring_is_idempotent_and_preserves_saved_proposal_tracking(odd):
    target = odd.working_copy(BUDGETS)
    planning.save_budgets(
        odd.read(BUDGET_PROPOSALS), ModelStore(odd).load().model, target
    )
    planning.rescore_saved_budgets(PLACE_VALUE_MODEL, target)
    first_run_rows = target.read(BUDGETS).collect()
    planning.save_budgets(odd.read(BUDGET_PROPOSALS), PLACE_VALUE_MODEL, target)
    planning.rescore_saved_budgets(PLACE_VALUE_MODEL, target)
    assert_same_rows(target.read(BUDGETS), first_run_rows)


def test_cheapest_matching_budget_agrees_with_exhaustive_search(sample):
    model = ModelStore(sample).load().model
    grid = np.array(list(itertools.product(range(0, 101, 5), repeat=4)))
    terms = np.column_stack(
        [((grid * 1e3) ** powers).prod(axis=1) for powers in model.basis.powers]
    )
    revenue = np.rint(
        model.intercept + (terms - model.means) / model.scales @ model.weights
    ).astype(int)
    ranked_indices = np.lexsort((-revenue, grid.sum(axis=1)))
    proposals_df = filter_valid_proposals(sample.read(BUDGET_PROPOSALS))

    def find_cheapest_match(proposal_id, *budget):
        proposal_revenue = revenue[
            np.ravel_multi_index(np.array(budget) // 5, (21,) * 4)
        ]
        best_idx = ranked_indices[
            np.argmax(revenue[ranked_indices] >= proposal_revenue)
        ]
        return tuple(
            map(
                int,
                (
                    proposal_id,
                    proposal_revenue,
                    *grid[best_idx],
                    revenue[best_idx],
                    sum(budget) - grid[best_idx].sum(),
                ),
            )
        )

    expected = itertools.starmap(
        find_cheapest_match,
        proposals_df.select("proposal_id", *BUDGET_COLUMNS).collect(),
    )
    assert_same_rows(
        budget_search.find_cheapest_matching_budget(proposals_df, model), expected
    )


def test_pipeline_stops_at_failed_step_and_rerun_produces_same_forecasts(
    spark, sample, target, tmp_path
):
    def run_pipeline(warehouse):
        inputs = map(
            sample.read,
            (tables.CAMPAIGN_SPEND, tables.MONTHLY_REVENUE, BUDGET_PROPOSALS),
        )
        planning.forecast_from_actuals(*inputs, warehouse)

    output_tables = [
        *tables.DERIVED_TABLES,
        tables.STORED_MODELS,
        INVALID_PROPOSALS,
        tables.PROPOSAL_FORECASTS,
    ]
    run_pipeline(target)
    for completed_writes, warehouse in enumerate(
        inject_failure_at_each_write(spark, tmp_path, run_pipeline)
    ):
        assert (
            list(filter(warehouse.exists, output_tables))
            == output_tables[:completed_writes]
        )
        if completed_writes in (1, 4):
            run_pipeline(warehouse)
            assert_same_rows(
                warehouse.read(tables.PROPOSAL_FORECASTS),
                target.read(tables.PROPOSAL_FORECASTS),
            )
