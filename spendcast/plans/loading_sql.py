"""DuckDB reference SQL for the loading queries."""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _data_lines_sql(files_table: str, field_count: int) -> str:
    """Build a subquery of each delivery's data lines, with a `well_formed` flag and unquoted fields f1, f2, etc."""
    pattern = ",".join([_CSV_FIELD_PATTERN] * field_count)
    raw_fields = (
        f"regexp_extract(raw_line, '^{pattern}$', {i + 1})" for i in range(field_count)
    )
    fields = ", ".join(
        f"""nullif(if(starts_with({raw}, '"'), replace({raw}[2:-2], '""', '"'), {raw}), '') AS f{i + 1}"""
        for i, raw in enumerate(raw_fields)
    )
    return rf"""(
        SELECT *, regexp_full_match(raw_line, '{pattern}') AS well_formed, {fields}
        FROM (
            SELECT delivery_id, file_path, unnest(lines) AS raw_line, generate_subscripts(lines, 1)::INT AS line_no
            FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM {files_table})
        )
        WHERE line_no > 1 AND raw_line <> ''
    )"""


def _spend_lines_sql(max_length: str) -> str:
    """Build a subquery of delivered spend lines, with typed fields and a rejection `reason` for invalid lines."""
    return rf"""(
        SELECT delivery_id, line_no, file_path, raw_line, f1 AS campaign, f2 AS channel, try_cast(f3 AS DATE) AS date,
               try_cast(f4 AS DECIMAL(38, 0)) AS total_clicks, try_cast(f5 AS DECIMAL(38, 0)) AS total_cost,
               try_cast(f6 AS DECIMAL(38, 0)) AS ads_served,
               CASE WHEN NOT well_formed THEN 'fields'
                    WHEN length(f1) > {max_length} OR length(f2) > {max_length} THEN 'length'
                    WHEN f3 IS NOT NULL AND (length(f3) <> 10 OR try_cast(f3 AS DATE)::VARCHAR IS DISTINCT FROM f3)
                        THEN 'date'
                    WHEN list_bool_or([NOT regexp_full_match(f, '-?[0-9]{{1,38}}') FOR f IN [f4, f5, f6]]) THEN 'number'
               END AS reason
        FROM {_data_lines_sql("spend_files", 6)}
    )"""


_SPEND_LINES = _spend_lines_sql("60")
_REVENUE_LINES = rf"""(
    SELECT delivery_id, line_no, file_path, raw_line,
           try_cast(f1 AS INT) AS year, try_cast(f2 AS INT) AS month, try_cast(f3 AS DOUBLE) AS revenue,
           CASE WHEN NOT well_formed THEN 'fields'
                WHEN list_bool_or([NOT regexp_full_match(f, '-?[0-9]{{1,9}}') FOR f IN [f1, f2]])
                  OR NOT regexp_full_match(f3, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') THEN 'number'
           END AS reason
    FROM {_data_lines_sql("revenue_files", 3)}
)"""


def _deliveries(files_table: str, lines_sql: str) -> str:
    """Build a subquery that flags whether each delivery is the first for its path and content, and is valid."""
    return f"""(
        SELECT delivery_id, file_path, arrived_at,
               delivery_id = min(delivery_id) OVER (PARTITION BY file_path, csv_text) AS is_first,
               delivery_id NOT IN (SELECT delivery_id FROM {lines_sql} WHERE reason IS NOT NULL) AS is_good
        FROM {files_table}
    )"""


_SPEND_DELIVERIES = _deliveries("spend_files", _SPEND_LINES)
_REVENUE_DELIVERIES = _deliveries("revenue_files", _REVENUE_LINES)
_SPEND_VALUES = "campaign, channel, date, total_clicks, total_cost, ads_served"
_FILE_COUNTS = """count(*) FILTER (is_first AND is_good) AS files_loaded,
                  count(*) FILTER (is_first AND NOT is_good) AS files_rejected"""

LOADED_SPEND = f"""
    SELECT file_path, {_SPEND_VALUES} FROM {_SPEND_LINES}
    WHERE delivery_id IN (SELECT delivery_id FROM {_SPEND_DELIVERIES} WHERE is_first AND is_good)
"""
LOADED_REVENUE = f"""
    SELECT file_path, year, month, revenue FROM {_REVENUE_LINES}
    WHERE delivery_id IN (SELECT delivery_id FROM {_REVENUE_DELIVERIES} WHERE is_first AND is_good)
"""
BAD_SPEND_LINES = f"""
    SELECT delivery_id, line_no, file_path, reason, raw_line FROM {_SPEND_LINES}
    WHERE reason IS NOT NULL AND delivery_id IN (SELECT delivery_id FROM {_SPEND_DELIVERIES} WHERE is_first)
"""
BAD_REVENUE_LINES = f"""
    SELECT delivery_id, line_no, file_path, reason, raw_line FROM {_REVENUE_LINES}
    WHERE reason IS NOT NULL AND delivery_id IN (SELECT delivery_id FROM {_REVENUE_DELIVERIES} WHERE is_first)
"""
CORRECTED_SPEND = f"""
    SELECT file_path, delivery_id, {_SPEND_VALUES} FROM {_SPEND_LINES}
    WHERE delivery_id IN (
        SELECT last(delivery_id ORDER BY arrived_at, delivery_id) FROM {_SPEND_DELIVERIES}
        WHERE is_good GROUP BY file_path
    )
"""
CORRECTED_REVENUE = f"""
    SELECT year, month, revenue FROM {_REVENUE_LINES}
    WHERE delivery_id IN (
        SELECT last(delivery_id ORDER BY arrived_at, delivery_id) FROM {_REVENUE_DELIVERIES}
        WHERE is_good GROUP BY file_path
    )
"""
LIMITED_COLUMN_REPORT = f"""
    WITH offered AS (
        SELECT campaign, channel FROM campaign_spend
        UNION ALL
        SELECT campaign, channel FROM {_spend_lines_sql("NULL")}
        WHERE reason IS NULL AND delivery_id IN (SELECT delivery_id FROM {_SPEND_DELIVERIES} WHERE is_first)
    ), lengths AS (
        SELECT unnest(['campaign', 'channel']) AS column_name, unnest([length(campaign), length(channel)]) AS size,
               (greatest(length(campaign), length(channel)) > 60) IS NOT TRUE AS fits
        FROM offered
        UNION ALL
        SELECT 'month', length(month), (length(month) > 30) IS NOT TRUE FROM budget_allocations_and_roi
    )
    SELECT table_name, column_name, max_length, count(*) FILTER (size > max_length) AS too_long,
           count(*) FILTER (fits) AS row_count, coalesce(sum(size) FILTER (fits), 0)::BIGINT AS total_length
    FROM (
        VALUES ('campaign_spend', 'campaign', 60), ('campaign_spend', 'channel', 60),
               ('budget_allocations_and_roi', 'month', 30)
    ) limits(table_name, column_name, max_length)
    LEFT JOIN lengths USING (column_name)
    GROUP BY table_name, column_name, max_length
"""
LOAD_TOTALS_PER_PATH = f"""
    SELECT files.*, coalesce(rows_loaded, 0) AS rows_loaded, total_cost
    FROM (SELECT file_path, count(*) AS delivery_count, {_FILE_COUNTS} FROM {_SPEND_DELIVERIES} GROUP BY ALL) files
    LEFT JOIN (
        SELECT file_path, count(*) AS rows_loaded, sum(total_cost) AS total_cost FROM ({LOADED_SPEND}) GROUP BY ALL
    ) USING (file_path)
"""
BASE_TABLE_TOTALS = f"""
    SELECT 'campaign_spend' AS table_name, row_count, files.*, amount_total
    FROM (SELECT count(*) AS row_count, sum(total_cost)::DOUBLE AS amount_total FROM ({LOADED_SPEND})),
         (SELECT {_FILE_COUNTS} FROM {_SPEND_DELIVERIES}) files
    UNION ALL
    SELECT 'monthly_revenue', row_count, files.*, amount_total
    FROM (SELECT count(*) AS row_count, sum(revenue) AS amount_total FROM ({LOADED_REVENUE})),
         (SELECT {_FILE_COUNTS} FROM {_REVENUE_DELIVERIES}) files
    UNION ALL
    SELECT 'budget_allocations_and_roi', count(*), 0, 0, sum(roi) FROM budget_allocations_and_roi
"""
