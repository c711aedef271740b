"""DuckDB reference SQL for the monthly queries."""

from spendcast.plans.loading_sql import (
    CORRECTED_REVENUE,
    CORRECTED_SPEND,
    LOADED_REVENUE,
    LOADED_SPEND,
)
from spendcast.plans.shared_sql import (
    CHANNEL_SUMS,
    SPENDS,
    YEAR_AND_MONTH,
    expand_template,
)

_PERIOD_SORT_POSITION = (
    "row_number() OVER (ORDER BY year NULLS FIRST, month NULLS FIRST) AS sort_position"
)
_OLD_AND_NEW_SPEND = f"(SELECT * FROM campaign_spend UNION ALL BY NAME {LOADED_SPEND})"
_OLD_AND_NEW_REVENUE = (
    f"(SELECT * FROM monthly_revenue UNION ALL BY NAME {LOADED_REVENUE})"
)


def _spend_and_revenue_sql(spend_source: str, revenue_source: str) -> str:
    return f"""
        SELECT * FROM (SELECT {YEAR_AND_MONTH}, {CHANNEL_SUMS} FROM {spend_source} GROUP BY ALL)
        JOIN (SELECT year, month, sum(revenue) AS revenue FROM {revenue_source} GROUP BY ALL) USING (year, month)
    """


SPEND_WITH_PERIOD = f"SELECT *, {YEAR_AND_MONTH} FROM campaign_spend"
SPEND_PER_CHANNEL = f"SELECT {YEAR_AND_MONTH}, channel, sum(total_cost) AS total_cost FROM campaign_spend GROUP BY ALL"
SPEND_PER_MONTH = (
    f"SELECT {YEAR_AND_MONTH}, {CHANNEL_SUMS} FROM campaign_spend GROUP BY ALL"
)
SPEND_PER_MONTH_IN_ORDER = f"SELECT *, {_PERIOD_SORT_POSITION} FROM ({SPEND_PER_MONTH})"
SPEND_AND_REVENUE_PER_MONTH = _spend_and_revenue_sql(
    "campaign_spend", "monthly_revenue"
)
SPEND_AND_REVENUE_AFTER_LOADS = _spend_and_revenue_sql(
    _OLD_AND_NEW_SPEND, _OLD_AND_NEW_REVENUE
)
SPEND_AND_REVENUE_AFTER_CORRECTIONS = _spend_and_revenue_sql(
    f"({CORRECTED_SPEND})", f"({CORRECTED_REVENUE})"
)

REVENUE_PER_MONTH = f"""
    SELECT year, month, sum(revenue) AS revenue, {_PERIOD_SORT_POSITION} FROM monthly_revenue GROUP BY year, month
"""
FIRST_CHANNEL_TOTALS = f"""
    SELECT row_number() OVER (ORDER BY year, month, channel)::INT AS sort_position, * FROM ({SPEND_PER_CHANNEL})
    QUALIFY sort_position <= 10
"""
SPEND_PER_CHANNEL_LABEL = f"""
    SELECT channel, year, month, total_cost,
           CASE WHEN channel IN {SPENDS} THEN upper(channel[1]) || replace(channel[2:], '_', ' ') END AS label
    FROM ({SPEND_PER_CHANNEL})
"""
SPEND_UNDER_BUDGET_NAMES = f"""
    SELECT * RENAME (search_engine AS searchengine, social_media AS socialmedia) FROM ({SPEND_PER_MONTH})
"""
COMPLETE_MONTHS = f"""
    SELECT * FROM ({SPEND_AND_REVENUE_PER_MONTH})
    WHERE {expand_template("@ IS NOT NULL", SPENDS, " AND ")} AND NOT isnan(revenue)
"""
FEATURES = f"SELECT * EXCLUDE (year, month) FROM ({COMPLETE_MONTHS})"
MERGED_SPEND_PER_MONTH = f"""
    SELECT {YEAR_AND_MONTH}, {CHANNEL_SUMS},
           CASE count(file_path) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS merge_action
    FROM {_OLD_AND_NEW_SPEND} GROUP BY ALL
"""
