"""DuckDB reference SQL for the feature preparation queries. Model fits are tested against NumPy instead."""

from itertools import combinations

from spendcast.plans.shared_sql import LABELED_ROWS, SPENDS, expand_template


def _polynomial_terms_sql() -> dict[str, str]:
    terms = {}
    for i, name in enumerate(SPENDS):
        terms[name] = f"{name}::DOUBLE"
        terms.update(
            {f"{other}_x_{name}": f"{other}::DOUBLE * {name}" for other in SPENDS[:i]}
        )
        terms[f"{name}_sq"] = f"{name}::DOUBLE * {name}"
    return terms


_TERMS = ", ".join(f"{sql} AS {name}" for name, sql in _polynomial_terms_sql().items())
_TRAIN_WINDOW = "FILTER (split_name = 'train') OVER ()"
_STANDARDIZED = f"(@ - avg(@) {_TRAIN_WINDOW}) / coalesce(nullif(stddev_pop(@) {_TRAIN_WINDOW}, 0), 1) AS @"

WEIGHTED_SPLIT = f"SELECT row_id, split_name FROM {LABELED_ROWS}"
POLYNOMIAL_TERMS = f"SELECT row_id, {_TERMS}, revenue FROM {LABELED_ROWS}"

EXACT_SPLIT = f"""
    SELECT row_id, if(place < 0, 'test', 'train') AS split_name, if(place < 0, NULL, place % 10)::INT AS fold
    FROM (
        SELECT row_id,
               row_number() OVER (ORDER BY md5('42:' || row_id), row_id) - 1 - ceil(count(*) OVER () / 5) AS place
        FROM {LABELED_ROWS}
    )
"""
FEATURE_VECTORS = f"""
    SELECT row_id, {", ".join(f"{name}::DOUBLE AS feature_{i}" for i, name in enumerate(SPENDS))}, revenue
    FROM {LABELED_ROWS}
"""
STANDARDIZED_TERMS = f"""
    SELECT row_id, split_name, {expand_template(_STANDARDIZED, list(_polynomial_terms_sql()))}
    FROM (SELECT row_id, split_name, {_TERMS} FROM {LABELED_ROWS})
"""
CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS row_count,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM {LABELED_ROWS}""" for a, b in combinations((*SPENDS, "revenue"), 2)
)
