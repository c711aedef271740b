"""DuckDB SQL equivalents of the forecast queries."""

from spendcast.plans.budgets_sql import (
    LABELED_BUDGET_HISTORY,
    LAST_MONTH_ROI,
    PAST_BUDGETS,
    SLIDER_BUDGETS,
)
from spendcast.plans.shared_sql import (
    BUDGET_LIST,
    BUDGET_PREDICTION,
    BUDGET_ROI,
    BUDGETS,
    CHANNEL_LABEL,
    VALID_MOVES,
    CURRENT_MODEL,
    MONTH_NUMBER,
    VALID_BUDGET_PREDICATE,
    VALID_PROPOSALS,
    change_pct,
    expand_template,
    prediction_sql,
)

_GRID = f"(SELECT * FROM {expand_template('range(0, 101, 5) AS @_slider(@)', BUDGETS)})"
_SCORED_GRID = f"""
    SELECT {BUDGET_LIST}, {" + ".join(BUDGETS)} AS total_budget, round({BUDGET_PREDICTION})::BIGINT AS revenue
    FROM {_GRID}, {CURRENT_MODEL}
"""
_SEARCH_TABLES = f"""
    grid AS MATERIALIZED ({_SCORED_GRID}),
    proposals AS (SELECT proposal_id, grid.* FROM {VALID_PROPOSALS} JOIN grid USING ({BUDGET_LIST})),
    best AS (FROM grid QUALIFY row_number() OVER (PARTITION BY total_budget ORDER BY revenue DESC, {BUDGET_LIST}) = 1)
"""


def _forecasts_vs_baseline_sql(columns: str, budgets: str) -> str:
    return f"""
        SELECT *, {change_pct("roi", "baseline_roi")} AS change_pct
        FROM (
            SELECT {columns}, {BUDGET_PREDICTION} AS predicted_revenue, {BUDGET_ROI} AS roi
            FROM {budgets}, {CURRENT_MODEL}
        ), ({LAST_MONTH_ROI})
    """


def _planned_budgets_sql(budgets: str) -> str:
    return f"SELECT 'July', {BUDGET_LIST}, {BUDGET_ROI} FROM {budgets}, {CURRENT_MODEL}"


def _gain(raised: str) -> str:
    revenue = prediction_sql(
        [f"({name} + {5 * (name == raised)}) * 1e3" for name in BUDGETS]
    )
    return f"CASE WHEN {raised} < 100 THEN round({revenue})::BIGINT - proposal_revenue END AS {raised}_gain"


PROPOSAL_FORECASTS = _forecasts_vs_baseline_sql(
    f"proposal_id, {BUDGET_LIST}", VALID_PROPOSALS
)
GRID_FORECASTS = _forecasts_vs_baseline_sql(BUDGET_LIST, _GRID)
PAST_AND_PROPOSED_BUDGETS = (
    f"{PAST_BUDGETS} UNION ALL {_planned_budgets_sql(VALID_PROPOSALS)}"
)
BUDGETS_WITH_SAVED_PROPOSALS = f"FROM budget_allocations_and_roi UNION ALL {_planned_budgets_sql(VALID_PROPOSALS)} WHERE saved"
LIVE_FORECASTS = f"SELECT planner_id, {BUDGET_LIST}, {BUDGET_ROI} AS roi FROM ({SLIDER_BUDGETS}), {CURRENT_MODEL}"

BUDGETS_WITH_SLIDER_SETTINGS = f"""
    FROM budget_allocations_and_roi UNION ALL {_planned_budgets_sql(f"({SLIDER_BUDGETS})")} WHERE {VALID_BUDGET_PREDICATE}
"""
INVALID_PROPOSALS = f"""
    SELECT DISTINCT *,
           CASE WHEN {expand_template("@ IS NULL", BUDGETS, " OR ")} THEN 'missing'
                WHEN {expand_template("@ NOT BETWEEN 0 AND 100", BUDGETS, " OR ")} THEN 'out_of_range'
                ELSE 'off_step' END AS reason
    FROM budget_proposals WHERE ({VALID_BUDGET_PREDICATE}) IS NOT TRUE
"""
GRID_USAGE = f"""
    SELECT {BUDGET_LIST}, count(proposal_id) AS proposal_count
    FROM {_GRID} LEFT JOIN {VALID_PROPOSALS} USING ({BUDGET_LIST}) GROUP BY ALL
"""
TIMELINE = f"""
    WITH planned AS (
        SELECT proposal_id, unnest([{expand_template("upper('@')", BUDGETS)}]) AS channel, unnest([{BUDGET_LIST}]) AS budget,
               {BUDGET_ROI} AS roi
        FROM {VALID_PROPOSALS}, {CURRENT_MODEL}
    )
    SELECT proposal_id, month, {MONTH_NUMBER} AS month_number, channel, budget, roi
    FROM (
        {LABELED_BUDGET_HISTORY}
        UNION ALL BY NAME SELECT 'July' AS month, * REPLACE ({CHANNEL_LABEL} AS channel) FROM planned
    )
"""
RESCORED_BUDGETS = f"""
    SELECT month, {BUDGET_LIST}, if(rescored, forecast, old) AS roi, old AS previous_roi, rescored
    FROM (
        SELECT month, {BUDGET_LIST}, roi AS old, {BUDGET_ROI} AS forecast,
               (month = 'July' AND {expand_template("@ IS NOT NULL", BUDGETS, " AND ")}) IS TRUE AS rescored
        FROM budget_allocations_and_roi, {CURRENT_MODEL}
    )
"""
BEST_BUDGET_PER_TOTAL = f"""
    WITH {_SEARCH_TABLES}
    SELECT total_budget, {expand_template("best.@", BUDGETS)}, best.revenue AS best_revenue,
           count(proposal_id) AS proposal_count, avg(best.revenue - proposals.revenue) AS mean_shortfall
    FROM best LEFT JOIN proposals USING (total_budget) GROUP BY ALL
"""
CHEAPEST_MATCHING_BUDGET = f"""
    WITH {_SEARCH_TABLES}
    SELECT proposal_id, proposals.revenue AS proposal_revenue, {expand_template("best.@", BUDGETS)},
           best.revenue AS matched_revenue, proposals.total_budget - best.total_budget AS budget_saved
    FROM proposals JOIN best ON best.revenue >= proposals.revenue
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY best.total_budget) = 1
"""
MARGINAL_GAINS = f"""
    SELECT *, CASE greatest({expand_template("@_gain", BUDGETS)})
                  {expand_template("WHEN @_gain THEN upper('@')", BUDGETS, " ")} END AS best_channel
    FROM (
        SELECT proposal_id, round({BUDGET_PREDICTION})::BIGINT AS proposal_revenue, {", ".join(map(_gain, BUDGETS))}
        FROM {VALID_PROPOSALS}, {CURRENT_MODEL}
    )
"""
REBALANCED_PROPOSALS = f"""
    WITH RECURSIVE {_SEARCH_TABLES},
    mixes AS (SELECT [{BUDGET_LIST}] AS mix, revenue FROM grid),
    steps AS (
        SELECT mix, revenue, giver, taker,
               [budget - 5 * (place = giver)::INT + 5 * (place = taker)::INT FOR budget, place IN mix] AS next_mix
        FROM mixes, range(1, 5) AS givers(giver), range(1, 5) AS takers(taker) WHERE giver <> taker
    ),
    best_steps AS MATERIALIZED (
        SELECT steps.mix, next_mix, reached.revenue AS next_revenue
        FROM steps JOIN mixes reached ON reached.mix = next_mix AND reached.revenue > steps.revenue
        QUALIFY row_number() OVER (PARTITION BY steps.mix ORDER BY reached.revenue DESC, giver, taker) = 1
    ),
    walk AS (
        SELECT proposal_id, [{BUDGET_LIST}] AS mix, revenue AS start_revenue, revenue AS final_revenue, 0 AS move_count
        FROM proposals
        UNION ALL
        SELECT proposal_id, next_mix, start_revenue, next_revenue, move_count + 1 FROM walk JOIN best_steps USING (mix)
    )
    SELECT proposal_id, mix[1] AS searchengine, mix[2] AS socialmedia, mix[3] AS video, mix[4] AS email,
           start_revenue, final_revenue, move_count
    FROM walk QUALIFY move_count = max(move_count) OVER (PARTITION BY proposal_id)
"""
SLIDER_TRAIL = f"""
    SELECT trail.*, {BUDGET_ROI} AS roi
    FROM (
        SELECT move_id, planner_id,
               {expand_template("last_value(if(code = upper('@'), budget, NULL) IGNORE NULLS) OVER so_far AS @", BUDGETS)}
        FROM {VALID_MOVES}
        WINDOW so_far AS (PARTITION BY planner_id ORDER BY moved_at, move_id)
    ) trail, {CURRENT_MODEL}
"""
LATEST_PLANS = f"""
    SELECT planner_id, proposal_id, {BUDGET_LIST}, {BUDGET_ROI} AS roi
    FROM {VALID_PROPOSALS}, {CURRENT_MODEL} WHERE saved AND planner_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY planner_id ORDER BY submitted_at DESC, proposal_id DESC) = 1
"""
