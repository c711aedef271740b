"""Check every row of each model-fitting query against a NumPy reference implementation."""

import numpy as np
import pandas as pd
import pytest

from spendcast.plans import (
    forecasts,
    monthly_sql,
    scoring,
    scoring_sql,
    shared_sql,
    training,
)
from tests import brute_force
from tests.brute_force import (
    SPEND_COLUMNS,
    cv_r2,
    exact_split,
    fit,
    folds,
    r2,
    regressors,
    rmse,
    weighted_split,
)
from tests.compare import assert_same_rows, connect
from tests.prefetch import prefetched

QUERIES = (
    training.training_job,
    training.retraining_job,
    training.gated_retraining_stream,
    training.train_and_publish_job,
    training.publish_next_version,
    training.model_refresh_stream,
    training.linear_regression,
    training.mllib_predictions,
    training.cv_fold_scores,
    training.grid_search_cv,
    training.channel_importance,
    training.rolling_backtest,
    training.per_market_models,
    scoring.market_model_predict,
    training.robust_revenue_fit,
    forecasts.forecast_intervals,
    forecasts.spend_to_forecast_job,
)


@pytest.fixture(scope="module", params=["sample_dir", "larger_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    with prefetched(spark, data_dir, QUERIES) as get_result:
        yield get_result


@pytest.fixture
def rows(data_dir):
    return brute_force.read_labeled_outcomes(data_dir)


@pytest.fixture
def months(data_dir):
    with connect(data_dir) as connection:
        return connection.sql(
            f"SELECT *, year * 100 + month AS row_id FROM ({monthly_sql.COMPLETE_MONTHS})"
        ).df()


@pytest.fixture
def proposals(data_dir):
    spend_exprs = ", ".join(
        f"{budget_col} * 1000 AS {spend_col}"
        for budget_col, spend_col in zip(shared_sql.BUDGETS, SPEND_COLUMNS)
    )
    with connect(data_dir) as connection:
        return connection.sql(
            f"SELECT proposal_id, {spend_exprs} FROM {shared_sql.VALID_PROPOSALS}"
        ).df()


def compute_expected_gated_report(rows):
    train, test = exact_split(rows)
    scores = r2(fit(train), train), r2(fit(train), test)
    return (
        len(train),
        len(test),
        cv_r2(train),
        scores[0],
        0.85,
        scores[1],
        0.85,
        min(scores) >= 0.85,
    )


def test_training_job(result_of, rows):
    assert_same_rows(
        result_of(training.training_job), [compute_expected_gated_report(rows)]
    )


def test_retraining_job(result_of, months):
    assert_same_rows(
        result_of(training.retraining_job), [compute_expected_gated_report(months)]
    )


def test_gated_retraining_stream(result_of, months):
    report = compute_expected_gated_report(months)
    assert_same_rows(
        result_of(training.gated_retraining_stream),
        [(0, *report, "run-0" if report[-1] else None)],
    )


def test_train_and_publish_job(result_of, rows):
    train, test = weighted_split(rows)
    model = fit(train)
    predictions = model(
        pd.DataFrame(training.SAMPLE_SPENDS, columns=SPEND_COLUMNS)
    ).tolist()
    model_metadata = "PREDICT_ROI", "v1", r2(model, train), r2(model, test)
    expected = [
        (*spends, predicted, *model_metadata)
        for spends, predicted in zip(training.SAMPLE_SPENDS, predictions)
    ]
    assert_same_rows(result_of(training.train_and_publish_job), expected)


def test_publish_next_version(result_of, rows):
    train, test = weighted_split(rows)
    latest_df = result_of(training.publish_next_version).where(
        "model_name = 'PREDICT_ROI' AND is_latest"
    )
    expected = [("v12", r2(fit(train), train), r2(fit(train), test))]
    assert_same_rows(latest_df.select("version_name", "r2_train", "r2_test"), expected)


def test_model_refresh_stream(result_of, rows):
    train, test = weighted_split(rows)
    scores = r2(fit(train), train), r2(fit(train), test)
    expected = [(len(train), len(test), *scores, min(scores) >= 0.85)]
    assert_same_rows(result_of(training.model_refresh_stream), expected)


def test_linear_regression(result_of, rows):
    train, _ = weighted_split(rows)
    terms = train[SPEND_COLUMNS].copy()
    for i, first in enumerate(SPEND_COLUMNS):
        for second in SPEND_COLUMNS[i:]:
            terms[f"{first}_sq" if first == second else f"{first}_x_{second}"] = (
                train[first] * train[second]
            )
    means, scales = terms.mean(), terms.std(ddof=0)
    weights = np.linalg.lstsq((terms - means) / scales, train.revenue)[0]
    expected = [
        ("intercept", None, None, float(train.revenue.mean())),
        *zip(terms, means, scales, weights.tolist()),
    ]
    assert_same_rows(result_of(training.linear_regression), expected)


def test_mllib_predictions(result_of, rows):
    expected = zip(rows.row_id.tolist(), fit(weighted_split(rows)[0])(rows).tolist())
    assert_same_rows(result_of(training.mllib_predictions).drop("split_name"), expected)


def test_cv_fold_scores(result_of, rows):
    expected = [
        (
            fold,
            len(train),
            len(validation),
            r2(fit(train), train),
            r2(fit(train), validation),
        )
        for fold, (train, validation) in enumerate(folds(weighted_split(rows)[0]))
    ]
    assert_same_rows(result_of(training.cv_fold_scores), expected)


def test_grid_search_cv(result_of, rows):
    train, test = weighted_split(rows)
    scores = {degree: cv_r2(train, degree) for degree in (1, 2, 3)}
    best_degree = max(scores, key=scores.get)
    expected = [
        (
            degree,
            score,
            degree == best_degree,
            r2(fit(train, best_degree), test) if degree == best_degree else None,
        )
        for degree, score in scores.items()
    ]
    assert_same_rows(result_of(training.grid_search_cv), expected)


def test_channel_importance(result_of, rows):
    train, test = weighted_split(rows)
    baseline_score = r2(fit(train), test)
    ablation_scores = {
        name: r2(
            fit(train, 2, [other for other in SPEND_COLUMNS if other != name]), test
        )
        for name in SPEND_COLUMNS
    }
    expected = [
        (name, baseline_score, score, baseline_score - score)
        for name, score in ablation_scores.items()
    ]
    assert_same_rows(result_of(training.channel_importance), expected)


def test_rolling_backtest(result_of, rows):
    expected, history = [], rows.iloc[:0]
    for (year, month), month_rows in rows.groupby(["year", "month"]):
        if len(history) >= 100:
            scores = rmse(fit(history), month_rows), r2(fit(history), month_rows)
            expected.append(
                (int(year), int(month), len(history), len(month_rows), *scores)
            )
        history = pd.concat([history, month_rows])
    assert_same_rows(result_of(training.rolling_backtest), expected)


def test_per_market_models(result_of, rows):
    expected = []
    for market_id, train in rows.groupby("market_id"):
        score, error = (
            (r2(fit(train), train), rmse(fit(train), train))
            if len(train) >= 30
            else (None, None)
        )
        expected.append(
            (
                int(market_id),
                len(train),
                score,
                error,
                score is not None and score >= 0.85,
            )
        )
    assert_same_rows(result_of(training.per_market_models), expected)


def test_market_model_predict(result_of, data_dir, rows):
    with connect(data_dir) as connection:
        general_predictions = connection.sql(
            f"SELECT row_id, predicted_revenue FROM ({scoring_sql.PREDICTIONS})"
        ).fetchall()
    expected = {
        row_id: ("general", predicted) for row_id, predicted in general_predictions
    }
    outcomes_by_market = brute_force.read_outcomes(data_dir).groupby("market_id")
    for market_id, train in rows.groupby("market_id"):
        if len(train) >= 30 and (r2(fit(train), train) or 0) >= 0.85:
            scoring_rows = outcomes_by_market.get_group(market_id)
            predictions = (
                None if np.isnan(predicted) else predicted
                for predicted in fit(train)(scoring_rows).tolist()
            )
            expected.update(
                {
                    row_id: ("market", value)
                    for row_id, value in zip(scoring_rows.row_id.tolist(), predictions)
                }
            )
    actual_df = result_of(scoring.market_model_predict).drop("market_id")
    assert_same_rows(
        actual_df, [(row_id, *values) for row_id, values in expected.items()]
    )


def test_robust_revenue_fit(result_of, rows):
    expected = [(len(rows), *brute_force.compute_huber_losses(rows))]
    assert_same_rows(result_of(training.robust_revenue_fit).drop("rounds"), expected)


def test_forecast_intervals(result_of, rows, proposals):
    x_train = regressors(rows)
    x_proposals = regressors(proposals)
    residual_std_error = rmse(fit(rows), rows) * np.sqrt(len(rows) / (len(rows) - 15))
    margins = (
        1.96
        * residual_std_error
        * np.sqrt(
            1
            + (x_proposals @ np.linalg.inv(x_train.T @ x_train) * x_proposals).sum(
                axis=1
            )
        )
    )
    expected = zip(
        proposals.proposal_id.tolist(), fit(rows)(proposals).tolist(), margins.tolist()
    )
    assert_same_rows(result_of(forecasts.forecast_intervals), expected)


def test_spend_to_forecast_job(result_of, months, proposals):
    predictions = fit(weighted_split(months)[0])(proposals)
    rois = np.floor(np.abs(predictions) + 0.5) / 100_000
    expected = zip(proposals.proposal_id.tolist(), predictions.tolist(), rois.tolist())
    assert_same_rows(result_of(forecasts.spend_to_forecast_job), expected)
