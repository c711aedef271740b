"""Tests for regression summaries, model fitting and the quality gate on ill-conditioned and edge-case data."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator

from spendcast.operators.features import (
    filter_complete_rows,
    correlations,
    standardize,
    with_polynomial_terms,
)
from spendcast.operators.splits import split_exact
from spendcast.regression import mllib
from spendcast.regression.aggregation import summarize_all
from spendcast.regression.basis import PolynomialBasis
from spendcast.regression.intervals import with_prediction_interval
from spendcast.regression.robust import NotConvergedError, fit_huber
from spendcast.regression.summary import Summary, total
from spendcast.regression.training import Gate, cross_validate
from spendcast.session import create_literal_df
from spendcast.sources.tables import BUDGETS, SPEND_OUTCOMES
from tests import brute_force
from tests.brute_force import SPEND_COLUMNS

BASIS = PolynomialBasis.of_degree(2)


def make_noisy_rows(num_rows, seed=0):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        rng.integers(0, 100_000, (num_rows, 4)).astype(float), columns=SPEND_COLUMNS
    )
    return pdf.assign(
        revenue=2e5
        + pdf @ np.array([6, 4, 3, 2])
        - pdf.video**2 / 4e4
        + rng.normal(0, 3e4, num_rows)
    )


def build_summary(pdf):
    matrix = np.column_stack(
        [np.ones(len(pdf)), BASIS.expand(pdf[SPEND_COLUMNS].to_numpy()), pdf.revenue]
    )
    return Summary.empty(BASIS).with_rows(len(pdf), matrix)


@settings(deadline=None, database=None)
@given(
    split_points=st.lists(st.integers(0, 60), max_size=8), seed=st.integers(0, 1_000)
)
def test_fit_is_independent_of_partitioning(split_points, seed):
    pdf = make_noisy_rows(60, seed)
    bounds = [0, *sorted(split_points), 60]
    summaries = (
        build_summary(pdf.iloc[start:end]) for start, end in zip(bounds, bounds[1:])
    )
    merged = total(
        (
            Summary.from_bytes(BASIS, summary.count, summary.to_bytes())
            for summary in summaries
        ),
        BASIS,
    )
    assert merged.count == 60
    assert merged.r2(merged.fit()) == pytest.approx(
        brute_force.r2(brute_force.fit(pdf), pdf), abs=1e-12
    )


def test_exact_fit_is_numerically_stable_with_spend_outlier():
    pdf = make_noisy_rows(100)
    pdf.loc[0, "video"] = 3e10
    pdf["revenue"] = 2e5 + 6 * pdf.search_engine + 3 * pdf.video
    model = build_summary(pdf).fit()
    predictions = brute_force.predict_from_stored_model(
        model.intercept, model.to_terms(), pdf
    )
    assert predictions == pytest.approx(pdf.revenue.to_numpy(), rel=1e-8)


def test_constant_columns_stay_constant_after_many_merges():
    pdf = make_noisy_rows(5_000).assign(video=33_333.0, revenue=812_345.1)
    merged = total([build_summary(pdf)] * 20_000, BASIS)
    model = merged.fit()
    video_index = BASIS.names.index("video")
    assert (model.scales[video_index], model.weights[video_index]) == (
        1,
        pytest.approx(0),
    )
    assert merged.r2(model) is None
    assert not merged.has_unique_fit()


def test_empty_input_produces_no_model_or_scores(spark, sample):
    result = cross_validate(split_exact(sample.read(SPEND_OUTCOMES).limit(0)), BASIS)
    assert result.refit == (None, 0, 0, None, None)
    assert result.cv_r2 is None
    with pytest.raises(ValueError, match="no complete rows"):
        Summary.empty(BASIS).fit()


@pytest.mark.parametrize(
    ("scores", "passes"),
    [
        ((0.85, 0.85), True),
        ((0.99, 0.849), False),
        ((0.849, 0.99), False),
        ((math.nan, 1), False),
        ((1, None), False),
    ],
)
def test_quality_gate_thresholds(scores, passes):
    assert Gate().passes(*scores) is passes


def test_cross_validation_matches_mllib(sample):
    split_df = split_exact(filter_complete_rows(sample.read(SPEND_OUTCOMES)), folds=3)
    evaluator = RegressionEvaluator(
        labelCol="revenue", predictionCol="predicted_revenue", metricName="r2"
    )
    validator = CrossValidator(
        estimator=mllib.revenue_estimator(),
        estimatorParamMaps=[{}],
        evaluator=evaluator,
        numFolds=3,
        foldCol="fold",
    )
    cv_model = validator.fit(split_df.where("split_name = 'train'"))
    result = cross_validate(split_df, BASIS, folds=3)
    assert result.cv_r2 == pytest.approx(cv_model.avgMetrics[0], abs=1e-10)
    test_score = evaluator.evaluate(
        cv_model.transform(split_df.where("split_name = 'test'"))
    )
    assert result.refit.r2_test == pytest.approx(test_score, abs=1e-10)


def test_polynomial_terms_support_any_features_and_degree_without_overflow(spark):
    df = with_polynomial_terms(
        create_literal_df(spark, [(2**40, 3, 9)], "a bigint, b int, other int"),
        ["a", "b"],
        3,
    )
    assert df.columns == [
        "other",
        "a",
        "a_sq",
        "a_pow3",
        "b",
        "a_x_b",
        "a_sq_x_b",
        "b_sq",
        "a_x_b_sq",
        "b_pow3",
    ]
    assert df.select("a_pow3", "a_x_b_sq").first() == (2.0**120, 9 * 2.0**40)


def test_constant_column_is_only_centered_and_has_null_correlation(spark):
    df = create_literal_df(
        spark, [(0.1, 1.0), (0.1, 3.0), (2.1, 6.0)], "flat double, rising double"
    )
    is_train = df.rising < 5
    assert standardize(df, df.columns, is_train).collect() == [(0, -1), (0, 1), (2, 4)]
    assert correlations(df.where(is_train), df.columns).collect() == [
        ("flat", "rising", 2, None)
    ]


@pytest.mark.parametrize(
    "rows",
    [make_noisy_rows(15), make_noisy_rows(50).assign(video=0.0)],
    ids=["too few", "not unique"],
)
def test_intervals_require_unique_fit_and_residual_degrees_of_freedom(spark, odd, rows):
    forecasts = with_prediction_interval(
        odd.read(BUDGETS), summarize_all(spark.createDataFrame(rows), BASIS)
    )
    assert forecasts.select("predicted_revenue", "margin").distinct().collect() == [
        (None, None)
    ]


def test_incomplete_budget_has_null_prediction_interval(odd):
    forecasts = with_prediction_interval(
        odd.read(BUDGETS).where("socialmedia IS NULL"),
        build_summary(make_noisy_rows(50)),
    )
    assert forecasts.select("predicted_revenue", "margin").distinct().collect() == [
        (None, None)
    ]


@pytest.mark.parametrize("misbooked", [1e7, 1e12])
def test_huber_fit_is_robust_to_revenue_outliers(spark, misbooked):
    pdf = make_noisy_rows(600)
    holdout_summary = build_summary(make_noisy_rows(300, seed=1))
    pdf.loc[::20, "revenue"] = misbooked
    result = fit_huber(spark.createDataFrame(pdf), BASIS)
    assert (result.robust_loss, result.least_squares_loss) == pytest.approx(
        brute_force.compute_huber_losses(pdf), rel=1e-10
    )
    assert holdout_summary.r2(result.model) > 0.97
    assert holdout_summary.r2(build_summary(pdf).fit()) < 0


def test_huber_fit_converges_with_few_inliers_and_collinear_terms(spark):
    pdf = make_noisy_rows(200).assign(video=0.0)
    result = fit_huber(spark.createDataFrame(pdf), BASIS, threshold=500)
    assert result.robust_loss == pytest.approx(
        brute_force.compute_huber_losses(pdf, 500, steps=5_000)[0], rel=1e-9
    )


def test_huber_fit_raises_when_max_iterations_reached(spark):
    with pytest.raises(NotConvergedError):
        fit_huber(
            spark.createDataFrame(make_noisy_rows(200)),
            BASIS,
            threshold=500,
            max_iterations=1,
        )
