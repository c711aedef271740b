"""DuckDB SQL equivalents of the campaign and audit queries."""

from spendcast.plans.monthly_sql import COMPLETE_MONTHS, SPEND_WITH_PERIOD
from spendcast.plans.shared_sql import (
    CHANNEL_SUMS,
    MEASURE_SUMS,
    SPENDS,
    YEAR_AND_MONTH,
    expand_template,
)

CAMPAIGN_SPEND_PER_MONTH = f"SELECT campaign, {YEAR_AND_MONTH}, {CHANNEL_SUMS} FROM campaign_spend GROUP BY ALL"

CAMPAIGN_EFFICIENCY = f"""
    SELECT campaign, channel, count(DISTINCT date) AS active_days, {MEASURE_SUMS},
           sum(total_clicks) FILTER (ads_served IS NOT NULL)::DOUBLE
               / nullif(sum(ads_served) FILTER (total_clicks IS NOT NULL), 0) AS click_rate,
           sum(total_cost) FILTER (total_clicks IS NOT NULL)::DOUBLE
               / nullif(sum(total_clicks) FILTER (total_cost IS NOT NULL), 0) AS cost_per_click
    FROM campaign_spend GROUP BY campaign, channel
"""
CAMPAIGN_SPEND_CHANGE = """
    WITH totals AS (
        SELECT campaign, date_trunc('month', date) AS start, sum(total_cost) AS total_cost FROM campaign_spend
        WHERE campaign IS NOT NULL AND date IS NOT NULL GROUP BY ALL
    )
    SELECT this.campaign, year(this.start)::INT AS year, month(this.start)::INT AS month, this.total_cost,
           earlier.total_cost AS previous_cost,
           (this.total_cost - earlier.total_cost)::DOUBLE / nullif(earlier.total_cost, 0) * 100 AS change_pct
    FROM totals this
    LEFT JOIN totals earlier ON earlier.campaign = this.campaign AND earlier.start = this.start - INTERVAL 1 MONTH
"""
TOP_CAMPAIGNS_PER_MONTH = f"""
    SELECT year, month, channel,
           row_number() OVER (PARTITION BY year, month, channel ORDER BY total_cost DESC, campaign)::INT AS cost_rank,
           campaign, total_cost
    FROM (SELECT {YEAR_AND_MONTH}, channel, campaign, sum(total_cost) AS total_cost FROM campaign_spend GROUP BY ALL)
    WHERE channel IN {SPENDS} AND campaign IS NOT NULL AND year IS NOT NULL AND total_cost IS NOT NULL
    QUALIFY cost_rank <= 10
"""
CAMPAIGN_REVENUE_SHARE = f"""
    SELECT year, month, campaign, total_cost, total_cost::DOUBLE / sum(total_cost) OVER whole_month AS cost_share,
           cost_share * revenue AS revenue_share
    FROM (
        SELECT {YEAR_AND_MONTH}, campaign, sum(total_cost) AS total_cost FROM campaign_spend
        WHERE channel IN {SPENDS} AND total_cost IS NOT NULL GROUP BY ALL
    )
    JOIN (SELECT year, month, sum(revenue) AS revenue FROM monthly_revenue GROUP BY ALL) USING (year, month)
    WHERE isfinite(revenue)
    WINDOW whole_month AS (PARTITION BY year, month)
    QUALIFY sum(total_cost) OVER whole_month > 0
"""
MONTH_COVERAGE = f"""
    SELECT year, month, coalesce(spends, 0) AS spend_rows, coalesce(postings, 0) AS revenue_rows,
           concat_ws(',', {expand_template("CASE WHEN @ IS NULL THEN '@' END", SPENDS)}) AS missing_channels,
           CASE WHEN spend_rows = 0 THEN 'no_spend' WHEN revenue_rows = 0 THEN 'no_revenue'
                WHEN missing_channels <> '' THEN 'missing_channel'
                WHEN revenue IS NULL OR isnan(revenue) THEN 'missing_revenue' ELSE 'used' END AS status
    FROM (SELECT {YEAR_AND_MONTH}, count(*) AS spends, {CHANNEL_SUMS} FROM campaign_spend GROUP BY ALL)
    FULL JOIN (
        SELECT year, month, count(*) AS postings, sum(revenue) AS revenue FROM monthly_revenue GROUP BY ALL
    ) USING (year, month)
    WHERE year IS NOT NULL AND month IS NOT NULL
"""
SPEND_RECONCILIATION = f"""
    SELECT year,
           CASE WHEN date IS NULL THEN 'no_date' WHEN channel IS NULL OR channel NOT IN {SPENDS} THEN 'other_channel'
                WHEN revenue IS NULL THEN 'month_dropped' ELSE 'in_features' END AS outcome,
           count(*) AS row_count, sum(total_cost) AS total_cost
    FROM ({SPEND_WITH_PERIOD}) LEFT JOIN ({COMPLETE_MONTHS}) USING (year, month)
    GROUP BY ALL
"""
DUPLICATE_SPEND = """
    SELECT *, ((copies - 1) * total_cost)::DECIMAL(38, 0) AS excess_cost
    FROM (SELECT *, count(*) AS copies FROM campaign_spend GROUP BY ALL) WHERE copies > 1
"""
