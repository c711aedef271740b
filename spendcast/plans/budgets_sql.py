"""DuckDB SQL equivalents of the budget queries."""

from spendcast.plans.monthly_sql import COMPLETE_MONTHS
from spendcast.plans.shared_sql import (
    BUDGETS,
    CHANNEL_LABEL,
    VALID_MOVES,
    MONTH_NUMBER,
    change_pct,
    expand_template,
)

BUDGETS_IN_LONG_FORM = expand_template(
    "SELECT month, upper('@') AS channel, @ AS budget, roi FROM budget_allocations_and_roi WHERE @ IS NOT NULL",
    BUDGETS,
    " UNION ALL ",
)
PAST_BUDGETS = "SELECT * FROM budget_allocations_and_roi WHERE month <> 'July'"
BUDGET_HISTORY = f"SELECT * FROM ({BUDGETS_IN_LONG_FORM}) WHERE month <> 'July'"
LABELED_BUDGET_HISTORY = (
    f"SELECT * REPLACE ({CHANNEL_LABEL} AS channel) FROM ({BUDGET_HISTORY})"
)
BUDGET_ALLOCATIONS = f"SELECT month, channel, budget FROM ({BUDGET_HISTORY})"
MONTH_AND_ROI_PAIRS = f"SELECT DISTINCT month, roi FROM ({BUDGET_HISTORY})"
LAST_MONTH_BUDGETS = f"SELECT * FROM ({BUDGET_HISTORY}) WHERE month = 'June'"
LAST_MONTH_ALLOCATION = f"SELECT * FROM ({LABELED_BUDGET_HISTORY}) WHERE month = 'June'"

LAST_MONTH_ROI = """
    SELECT max(roi) AS baseline_roi FROM budget_allocations_and_roi WHERE month = 'June' AND isfinite(roi)
"""
BUDGETS_UNDER_FEATURE_NAMES = """
    SELECT * RENAME (searchengine AS search_engine, socialmedia AS social_media) FROM budget_allocations_and_roi
"""
BUDGETS_IN_CURRENCY = """
    SELECT month, searchengine * 1e3 AS search_engine, socialmedia * 1e3 AS social_media, video * 1e3 AS video,
           email * 1e3 AS email, roi * 1e5 AS revenue
    FROM budget_allocations_and_roi
"""
ROI_PER_MONTH = f"""
    SELECT row_number() OVER (ORDER BY month_number, month, roi) AS sort_position, *
    FROM (SELECT month, {MONTH_NUMBER} AS month_number, roi FROM ({MONTH_AND_ROI_PAIRS}))
"""
MONTHS_IN_CALENDAR_ORDER = f"""
    SELECT *, row_number() OVER (ORDER BY month_number, month) AS sort_position
    FROM (
        SELECT month, count(*) AS budget_count, {MONTH_NUMBER} AS month_number FROM budget_allocations_and_roi
        GROUP BY month
    )
"""
PLANNED_CHANGE_VS_LAST_MONTH = f"""
    SELECT *, {change_pct("roi", "baseline_roi")} AS change_pct
    FROM budget_allocations_and_roi, ({LAST_MONTH_ROI}) WHERE month = 'July'
"""
HISTORY_FROM_ACTUALS = f"""
    SELECT year, months.month AS month_number, monthname(make_date(year, months.month, 1)) AS month,
           round(search_engine / 1e3)::BIGINT AS searchengine, round(social_media / 1e3)::BIGINT AS socialmedia,
           round(video / 1e3)::BIGINT AS video, round(email / 1e3)::BIGINT AS email, revenue / 1e5 AS roi
    FROM ({COMPLETE_MONTHS}) months WHERE isfinite(revenue)
    ORDER BY year DESC, month_number DESC LIMIT 6
"""
SLIDER_BUDGETS = f"""
    SELECT planner_id, {expand_template("last(budget ORDER BY moved_at, move_id) FILTER (code = upper('@')) AS @", BUDGETS)},
           count(*) AS move_count
    FROM {VALID_MOVES} GROUP BY planner_id
"""
SLIDER_LABEL_CODES = """
    SELECT slider_label, count(*) AS row_count, upper(replace(slider_label, ' ', '')) AS code FROM slider_moves
    GROUP BY slider_label
"""
