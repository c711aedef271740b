"""DuckDB reference SQL for the model scoring queries."""

from spendcast.plans.campaigns_sql import CAMPAIGN_SPEND_PER_MONTH
from spendcast.plans.monthly_sql import (
    FEATURES,
    SPEND_AND_REVENUE_PER_MONTH,
    SPEND_PER_MONTH,
)
from spendcast.plans.shared_sql import (
    BUDGET_LIST,
    BUDGET_PREDICTION,
    BUDGETS,
    CURRENT_MODEL,
    LABELED_ROWS,
    SPENDS,
    expand_template,
    prediction_sql,
    r2,
)

_ERRORS = f"(SELECT labeled.*, {prediction_sql()} - revenue AS error FROM {LABELED_ROWS} labeled, {CURRENT_MODEL})"
_SCORES = (
    f"count(*) AS row_count, sqrt(avg(error * error)) AS rmse, {r2('error')} AS r2"
)
_LOGGED_SCORE = "CASE WHEN json_type(scores, '$.R2_@') SIMILAR TO 'U?BIGINT|DOUBLE' THEN scores->>'$.R2_@' END::DOUBLE"

PREDICTION_ERRORS = f"SELECT row_id, error FROM {_ERRORS}"
SCORES_PER_SPLIT = f"SELECT split_name, {_SCORES} FROM {_ERRORS} GROUP BY split_name"

MODEL_LISTING = f"""
    SELECT version_id, model_name, version_name, remark, {expand_template(f"{_LOGGED_SCORE} AS r2_@", ("train", "test"))},
           count(*) OVER same_name AS version_count, version_id = max(version_id) OVER same_name AS is_latest
    FROM (SELECT *, try_cast(metrics AS JSON) AS scores FROM stored_models)
    WINDOW same_name AS (PARTITION BY model_name)
"""
PREDICTIONS = f"""
    SELECT row_id, {", ".join(SPENDS)}, version_name, {prediction_sql()} AS predicted_revenue
    FROM spend_outcomes, {CURRENT_MODEL}
"""
DISPLAYED_PREDICTIONS = f"""
    SELECT row_id, predicted_revenue, abs(round(predicted_revenue)::BIGINT) AS displayed_revenue FROM ({PREDICTIONS})
"""
SAVED_BUDGET_PREDICTIONS = f"""
    SELECT DISTINCT {BUDGET_LIST}, {BUDGET_PREDICTION} AS predicted_revenue,
           round(abs(predicted_revenue))::BIGINT AS predicted_roi
    FROM budget_allocations_and_roi, {CURRENT_MODEL} WHERE {expand_template("@ IS NOT NULL", BUDGETS, " AND ")}
"""
GATED_VERSIONS = f"""
    SELECT version_id, model_name, version_name, r2_train, r2_test,
           (r2_train >= 0.85 AND r2_test >= 0.85) IS TRUE AS passes
    FROM stored_models
    LEFT JOIN (
        SELECT version_id, {r2("error", "split_name = 'train'")} AS r2_train,
               {r2("error", "split_name = 'test'")} AS r2_test
        FROM (
            SELECT version_id, split_name, revenue, {prediction_sql()} - revenue AS error
            FROM {LABELED_ROWS}, stored_models model
        )
        GROUP BY version_id
    ) USING (version_id)
"""
ERROR_BY_MARKET = f"""
    SELECT market_id, count(*) AS row_count, avg(error) AS current_bias, sqrt(avg(error * error)) AS current_rmse,
           sqrt(avg(pow({prediction_sql(model="previous")} - revenue, 2))) AS previous_rmse,
           current_rmse < previous_rmse AS improved
    FROM {_ERRORS}
    LEFT JOIN (
        SELECT * FROM stored_models WHERE model_name = 'PREDICT_ROI' ORDER BY version_id DESC LIMIT 1 OFFSET 1
    ) previous ON true
    GROUP BY market_id
"""
MONTHLY_SCORES = f"""
    SELECT year, month, {_SCORES}, (r2 >= 0.85) IS NOT TRUE AS needs_retraining
    FROM {_ERRORS} WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
"""

_PREDICTION_IF_COMPLETE = (
    f"if({expand_template('@ IS NOT NULL', SPENDS, ' AND ')}, {prediction_sql()}, NULL)"
)

SCORED_CAMPAIGN_MONTHS = f"""
    SELECT months.*, model_name, version_name, {_PREDICTION_IF_COMPLETE} AS predicted_revenue
    FROM ({CAMPAIGN_SPEND_PER_MONTH}) months, {CURRENT_MODEL}
"""
PREDICTED_VS_ACTUAL = f"""
    SELECT months.*,
           EXISTS (FROM ({FEATURES}) f WHERE {expand_template("f.@ = months.@", SPENDS, " AND ")}
                   AND (f.revenue = months.revenue OR abs(f.revenue / months.revenue - 1) < 1e-12)) AS in_features,
           {_PREDICTION_IF_COMPLETE} AS predicted_revenue,
           if(isfinite(revenue) AND isfinite(predicted_revenue), revenue - predicted_revenue, NULL) AS residual
    FROM (
        FROM ({SPEND_PER_MONTH})
        LEFT JOIN (SELECT year, month, revenue FROM ({SPEND_AND_REVENUE_PER_MONTH})) USING (year, month)
    ) months, {CURRENT_MODEL}
"""
