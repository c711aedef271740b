"""Each query with a SQL equivalent must match DuckDB's result on sample, edge-case and empty tables."""

import pytest

from spendcast.plans import (
    budgets,
    budgets_sql,
    campaigns,
    campaigns_sql,
    forecasts,
    forecasts_sql,
    loading,
    loading_sql,
    monthly,
    monthly_sql,
    scoring,
    scoring_sql,
    tables,
    tables_sql,
    training,
    training_sql,
)
from tests.compare import assert_matches_sql
from tests.prefetch import prefetched

SQL_BY_QUERY = {
    loading.setup_job: loading_sql.BASE_TABLE_TOTALS,
    loading.spend_csv_load: loading_sql.LOADED_SPEND,
    loading.revenue_csv_load: loading_sql.LOADED_REVENUE,
    loading.spend_csv_rejects: loading_sql.BAD_SPEND_LINES,
    loading.revenue_csv_rejects: loading_sql.BAD_REVENUE_LINES,
    loading.spend_redelivery_upsert: loading_sql.CORRECTED_SPEND,
    loading.spend_file_stream_load: loading_sql.LOAD_TOTALS_PER_PATH,
    tables.spend_sql_query: tables_sql.DAILY_TOTALS,
    tables.spend_preview: tables_sql.FIRST_SPEND_ROWS,
    tables.base_table_profile: tables_sql.COLUMN_PROFILES,
    tables.spend_partitioned_export: tables_sql.CONTROL_TOTALS,
    tables.revenue_in_new_table: tables_sql.REVENUE_POSTINGS,
    tables.budgets_with_starting_rows: tables_sql.BUDGETS_WITH_STARTING_ROWS,
    tables.spend_by_table_name: tables_sql.ALL_SPEND,
    tables.revenue_postings: tables_sql.REVENUE_POSTINGS,
    tables.revenue_sql_query: tables_sql.YEARLY_ROI,
    tables.budgets_reset_to_history: budgets_sql.PAST_BUDGETS,
    tables.base_table_row_counts: tables_sql.ROW_COUNTS,
    monthly.spend_job: monthly_sql.SPEND_PER_MONTH,
    monthly.revenue_job: monthly_sql.SPEND_AND_REVENUE_PER_MONTH,
    monthly.scheduled_refresh_job: monthly_sql.SPEND_AND_REVENUE_AFTER_LOADS,
    monthly.features_job: monthly_sql.FEATURES,
    monthly.spend_incremental_upsert: monthly_sql.MERGED_SPEND_PER_MONTH,
    monthly.spend_per_channel: monthly_sql.SPEND_PER_CHANNEL,
    monthly.revenue_per_month: monthly_sql.REVENUE_PER_MONTH,
    monthly.spend_refresh: monthly_sql.SPEND_PER_MONTH,
    monthly.spend_and_revenue_stream: monthly_sql.SPEND_AND_REVENUE_PER_MONTH,
    monthly.spend_with_period: monthly_sql.SPEND_WITH_PERIOD,
    monthly.spend_per_month: monthly_sql.SPEND_PER_MONTH,
    monthly.spend_and_revenue_per_month: monthly_sql.SPEND_AND_REVENUE_PER_MONTH,
    monthly.complete_months: monthly_sql.COMPLETE_MONTHS,
    monthly.spend_under_budget_names: monthly_sql.SPEND_UNDER_BUDGET_NAMES,
    monthly.spend_per_month_in_order: monthly_sql.SPEND_PER_MONTH_IN_ORDER,
    monthly.spend_per_channel_preview: monthly_sql.FIRST_CHANNEL_TOTALS,
    monthly.spend_per_channel_label: monthly_sql.SPEND_PER_CHANNEL_LABEL,
    campaigns.campaign_spend_per_month: campaigns_sql.CAMPAIGN_SPEND_PER_MONTH,
    campaigns.campaign_efficiency: campaigns_sql.CAMPAIGN_EFFICIENCY,
    campaigns.campaign_spend_change: campaigns_sql.CAMPAIGN_SPEND_CHANGE,
    campaigns.top_campaigns_per_month: campaigns_sql.TOP_CAMPAIGNS_PER_MONTH,
    campaigns.campaign_revenue_share: campaigns_sql.CAMPAIGN_REVENUE_SHARE,
    campaigns.month_coverage_audit: campaigns_sql.MONTH_COVERAGE,
    campaigns.spend_reconciliation: campaigns_sql.SPEND_RECONCILIATION,
    campaigns.repeated_spend_audit: campaigns_sql.DUPLICATE_SPEND,
    budgets.budget_history: budgets_sql.BUDGET_HISTORY,
    budgets.roi_per_month: budgets_sql.ROI_PER_MONTH,
    budgets.last_month_allocation: budgets_sql.LAST_MONTH_ALLOCATION,
    budgets.budget_history_from_actuals: budgets_sql.HISTORY_FROM_ACTUALS,
    budgets.slider_budgets: budgets_sql.SLIDER_BUDGETS,
    budgets.budgets_in_long_form: budgets_sql.BUDGETS_IN_LONG_FORM,
    budgets.budgets_under_feature_names: budgets_sql.BUDGETS_UNDER_FEATURE_NAMES,
    budgets.budgets_in_currency: budgets_sql.BUDGETS_IN_CURRENCY,
    budgets.past_budgets: budgets_sql.PAST_BUDGETS,
    budgets.last_month_budgets: budgets_sql.LAST_MONTH_BUDGETS,
    budgets.labeled_budget_history: budgets_sql.LABELED_BUDGET_HISTORY,
    budgets.budget_allocations: budgets_sql.BUDGET_ALLOCATIONS,
    budgets.month_and_roi_pairs: budgets_sql.MONTH_AND_ROI_PAIRS,
    budgets.months_in_calendar_order: budgets_sql.MONTHS_IN_CALENDAR_ORDER,
    budgets.last_month_roi: budgets_sql.LAST_MONTH_ROI,
    budgets.planned_change_on_last_month: budgets_sql.PLANNED_CHANGE_VS_LAST_MONTH,
    budgets.slider_label_codes: budgets_sql.SLIDER_LABEL_CODES,
    forecasts.budget_forecast: forecasts_sql.PROPOSAL_FORECASTS,
    forecasts.invalid_proposal_report: forecasts_sql.INVALID_PROPOSALS,
    forecasts.budget_timeline: forecasts_sql.TIMELINE,
    forecasts.budget_save_job: forecasts_sql.BUDGETS_WITH_SAVED_PROPOSALS,
    forecasts.saved_forecast_rescore: forecasts_sql.RESCORED_BUDGETS,
    forecasts.budget_grid_forecast: forecasts_sql.GRID_FORECASTS,
    forecasts.best_budget_per_total: forecasts_sql.BEST_BUDGET_PER_TOTAL,
    forecasts.cheapest_matching_budget: forecasts_sql.CHEAPEST_MATCHING_BUDGET,
    forecasts.budget_marginal_gain: forecasts_sql.MARGINAL_GAINS,
    forecasts.budget_rebalance_search: forecasts_sql.REBALANCED_PROPOSALS,
    forecasts.slider_forecast_trail: forecasts_sql.SLIDER_TRAIL,
    forecasts.latest_plan_stream: forecasts_sql.LATEST_PLANS,
    forecasts.slider_forecast_stream: forecasts_sql.LIVE_FORECASTS,
    forecasts.past_and_proposed_budgets: forecasts_sql.PAST_AND_PROPOSED_BUDGETS,
    forecasts.slider_budgets_saved: forecasts_sql.BUDGETS_WITH_SLIDER_SETTINGS,
    forecasts.budget_grid_usage: forecasts_sql.GRID_USAGE,
    training.split_weighted: training_sql.WEIGHTED_SPLIT,
    training.split_exact: training_sql.EXACT_SPLIT,
    training.polynomial_features: training_sql.POLYNOMIAL_TERMS,
    training.standard_scale: training_sql.STANDARDIZED_TERMS,
    training.feature_correlation: training_sql.CORRELATIONS,
    training.feature_vectors: training_sql.FEATURE_VECTORS,
    scoring.model_listing: scoring_sql.MODEL_LISTING,
    scoring.batch_predict: scoring_sql.PREDICTIONS,
    scoring.sql_model_predict: scoring_sql.SAVED_BUDGET_PREDICTIONS,
    scoring.quality_gate: scoring_sql.GATED_VERSIONS,
    scoring.model_error_by_market: scoring_sql.ERROR_BY_MARKET,
    scoring.model_error_stream: scoring_sql.MONTHLY_SCORES,
    scoring.displayed_predictions: scoring_sql.DISPLAYED_PREDICTIONS,
    scoring.prediction_errors: scoring_sql.PREDICTION_ERRORS,
    loading.length_checked_append_job: loading_sql.LIMITED_COLUMN_REPORT,
    monthly.corrected_files_stream: monthly_sql.SPEND_AND_REVENUE_AFTER_CORRECTIONS,
    scoring.score_table_job: scoring_sql.SCORED_CAMPAIGN_MONTHS,
    scoring.named_tables_sql_job: scoring_sql.PREDICTED_VS_ACTUAL,
    scoring.current_model_scores: scoring_sql.SCORES_PER_SPLIT,
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    with prefetched(spark, data_dir, SQL_BY_QUERY) as results:
        yield results


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result_of, data_dir, query):
    assert_matches_sql(result_of(query), SQL_BY_QUERY[query], data_dir)
