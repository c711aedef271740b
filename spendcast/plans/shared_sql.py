"""DuckDB SQL fragments shared by the reference queries.

Channel names and constants are duplicated on purpose: importing them from the library under test would mask its bugs.
"""

from collections.abc import Sequence

SPENDS = ("search_engine", "social_media", "video", "email")
BUDGETS = ("searchengine", "socialmedia", "video", "email")
BUDGET_LIST = ", ".join(BUDGETS)


def expand_template(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing every '@' with that name, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def prediction_sql(spend_exprs: Sequence[str] = SPENDS, model: str = "model") -> str:
    """Build the prediction SQL for four spend expressions, using the `stored_models` row aliased as `model`."""
    product = " * ".join(
        f"pow({expr}, t.{name}_power)"
        for name, expr in zip(SPENDS, spend_exprs, strict=True)
    )
    return f"({model}.intercept + list_sum([t.weight * ({product} - t.mean) / t.scale FOR t IN {model}.terms]))"


def r2(error: str, condition: str = "true") -> str:
    """Build an R-squared aggregate over the rows matching `condition`; it is null if their revenue is constant."""
    filter_clause = f"FILTER ({condition})"
    return f"""CASE WHEN min(revenue) {filter_clause} < max(revenue) {filter_clause}
                    THEN 1 - avg(pow({error}, 2)) {filter_clause} / var_pop(revenue) {filter_clause} END"""


def change_pct(value: str, baseline: str) -> str:
    """Build the percent change SQL, rounding its shortest decimal representation half-to-even to one decimal place."""
    change = f"(({value} / nullif({baseline}, 0) - 1) * 100)"
    decimal_change = f"{change}::VARCHAR::DECIMAL(38, 20)"
    tie_rounds_toward_zero = f"abs({decimal_change}) % 0.2 = 0.05"
    return f"""CASE WHEN NOT isfinite({change}) THEN {change}
                    WHEN {tie_rounds_toward_zero} THEN trunc({decimal_change}, 1)::DOUBLE ELSE round({decimal_change}, 1)::DOUBLE END"""


CURRENT_MODEL = "(SELECT * FROM stored_models WHERE model_name = 'PREDICT_ROI' ORDER BY version_id DESC LIMIT 1) model"
BUDGET_PREDICTION = prediction_sql([f"{name} * 1000e0" for name in BUDGETS])
BUDGET_ROI = f"round(abs({BUDGET_PREDICTION})) / 100000"

VALID_BUDGET_PREDICATE = expand_template(
    "@ BETWEEN 0 AND 100 AND @ % 5 = 0", BUDGETS, " AND "
)
VALID_PROPOSALS = (
    f"(SELECT DISTINCT * FROM budget_proposals WHERE {VALID_BUDGET_PREDICATE})"
)

VALID_MOVES = """(
    SELECT DISTINCT move_id, planner_id, moved_at, budget, upper(replace(slider_label, ' ', '')) AS code
    FROM slider_moves
    WHERE code IN ('SEARCHENGINE', 'SOCIALMEDIA', 'VIDEO', 'EMAIL') AND budget BETWEEN 0 AND 100 AND budget % 5 = 0
)"""

LABELED_ROWS = f"""(
    SELECT *, if(('0x' || md5('0:' || row_id)[:8])::BIGINT % 100 < 80, 'train', 'test') AS split_name
    FROM spend_outcomes
    WHERE {expand_template("@ IS NOT NULL", SPENDS, " AND ")} AND isfinite(revenue)
)"""

CHANNEL_SUMS = expand_template("sum(total_cost) FILTER (channel = '@') AS @", SPENDS)
MEASURE_SUMS = expand_template(
    "sum(@) AS @", ("total_clicks", "total_cost", "ads_served")
)
YEAR_AND_MONTH = "year(date)::INT AS year, month(date)::INT AS month"
MONTH_NUMBER = "list_position([monthname(make_date(2000, m, 1)) FOR m IN range(1, 13)], month)::INT"
CHANNEL_LABEL = """CASE channel WHEN 'SEARCHENGINE' THEN 'Search engine' WHEN 'SOCIALMEDIA' THEN 'Social media'
                                WHEN 'VIDEO' THEN 'Video' WHEN 'EMAIL' THEN 'Email' END"""
