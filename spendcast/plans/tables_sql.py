"""DuckDB reference SQL for the table queries."""

from spendcast.plans.shared_sql import (
    BUDGETS,
    MEASURE_SUMS,
    SPENDS,
    YEAR_AND_MONTH,
    expand_template,
)

_COLUMNS = {
    "campaign_spend": (
        "campaign",
        "channel",
        "date",
        "total_clicks",
        "total_cost",
        "ads_served",
    ),
    "monthly_revenue": ("year", "month", "revenue"),
    "budget_allocations_and_roi": ("month", *BUDGETS, "roi"),
}

ALL_SPEND = "SELECT * FROM campaign_spend"
REVENUE_POSTINGS = "SELECT * FROM monthly_revenue"
ROW_COUNTS = expand_template(
    "SELECT '@' AS table_name, count(*) AS row_count FROM @",
    list(_COLUMNS),
    " UNION ALL ",
)
YEARLY_ROI = "SELECT year, count(*) AS postings, sum(revenue) / 100000 AS roi FROM monthly_revenue GROUP BY ALL"

DAILY_TOTALS = f"""
    SELECT date, channel, count(*) AS row_count, {MEASURE_SUMS} FROM campaign_spend
    WHERE channel IN {SPENDS} GROUP BY ALL
"""
FIRST_SPEND_ROWS = """
    SELECT row_number() OVER earliest::INT AS sort_position, * FROM campaign_spend
    WINDOW earliest AS (ORDER BY date, campaign, channel, total_clicks, total_cost, ads_served)
    QUALIFY sort_position <= 20
"""
COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
        FROM {table}"""
    for table, columns in _COLUMNS.items()
    for column in columns
)
CONTROL_TOTALS = f"""
    SELECT {YEAR_AND_MONTH}, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date, {MEASURE_SUMS}
    FROM campaign_spend GROUP BY ALL
"""
BUDGETS_WITH_STARTING_ROWS = """
    SELECT * FROM budget_allocations_and_roi
    UNION ALL VALUES
        ('January', 35, 50, 35, 85, 8.22), ('February', 75, 50, 35, 85, 13.90), ('March', 15, 50, 35, 15, 7.34),
        ('April', 25, 80, 40, 90, 13.23), ('May', 95, 95, 10, 95, 6.246), ('June', 35, 50, 35, 85, 8.22)
"""
