"""Tests for publishing and loading models, and for the training jobs that use the model store."""

import hashlib
import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.jobs import training
from spendcast.jobs.refresh import KEYED_FEATURES
from spendcast.jobs.training import TrainingSettings
from spendcast.operators.features import filter_complete_rows
from spendcast.operators.splits import split_exact, split_weighted_into_folds
from spendcast.regression.basis import PolynomialBasis
from spendcast.regression.model import RevenueModel
from spendcast.regression.training import Gate, grid_search
from spendcast.sources.model_store import (
    ModelStore,
    UnknownModelError,
    VersionExistsError,
)
from spendcast.sources.tables import (
    CAMPAIGN_SPEND,
    MARKET_MODELS,
    MONTHLY_REVENUE,
    SPEND_OUTCOMES,
    STORED_MODELS,
)
from tests import brute_force
from tests.compare import assert_same_rows
from tests.stops import inject_failure_at_each_write

OLD_MODEL = RevenueModel(
    PolynomialBasis.of_degree(1),
    1.5,
    (1.0, 2.0, 3.0, 4.0),
    (0.1, 0.2, 0.3, 0.4),
    (1e-30, -2.0, 3.0, 1e30),
)
NEW_MODEL = replace(OLD_MODEL, intercept=-7.0)


def test_published_model_round_trips_exactly(target):
    store = ModelStore(target)
    assert (
        store.publish(
            OLD_MODEL,
            version="v9",
            metrics={"R2_train": 0.9, "R2_test": None},
            comment="First",
        )
        == "v9"
    )
    assert store.publish(NEW_MODEL) == "v10"
    assert store.publish(OLD_MODEL, name="OTHER") == "v1"
    assert (store.load().model, store.load(version="v9").model) == (
        NEW_MODEL,
        OLD_MODEL,
    )
    assert store.load_previous(store.load()).version_name == "v9"
    versions_df = (
        store.listing()
        .filter("model_name = 'PREDICT_ROI'")
        .drop("version_id", "model_name")
    )
    assert_same_rows(
        versions_df,
        [("v9", "First", 0.9, None, 2, False), ("v10", None, None, None, 2, True)],
    )


def test_overwriting_a_version_requires_replace_flag(target):
    store = ModelStore(target)
    store.publish(OLD_MODEL, version="v1")
    with pytest.raises(VersionExistsError):
        store.publish(NEW_MODEL, version="v1")
    assert store.load().model == OLD_MODEL
    store.publish(NEW_MODEL, version="v1", replace=True)
    assert [stored.model for stored in store.load_each()] == [NEW_MODEL]


@pytest.mark.parametrize(
    ("name", "version"), [("Predict_Roi", None), ("PREDICT_ROI", "v1")]
)
def test_load_raises_for_unknown_name_or_version(odd, name, version):
    with pytest.raises(UnknownModelError):
        ModelStore(odd).load(name, version)


def test_publish_is_atomic_on_write_failure(spark, tmp_path):
    def publish(warehouse, model=NEW_MODEL):
        ModelStore(warehouse).publish(model, version="v1", replace=True)

    for warehouse in inject_failure_at_each_write(
        spark, tmp_path, publish, lambda wh: publish(wh, OLD_MODEL)
    ):
        assert [stored.model for stored in ModelStore(warehouse).load_each()] in (
            [OLD_MODEL],
            [NEW_MODEL],
        )


@pytest.mark.parametrize(
    "settings",
    [TrainingSettings(gate=Gate(test=0.999)), TrainingSettings(save_model=False)],
)
def test_store_is_unchanged_when_quality_gate_fails_or_saving_is_disabled(
    sample, target, settings
):
    store = ModelStore(target)
    store.publish(OLD_MODEL, version=training.RETRAINED_VERSION)
    assert not training.train_and_gate(
        sample.read(SPEND_OUTCOMES), store, settings
    ).model_saved
    assert [stored.model for stored in store.load_each()] == [OLD_MODEL]


def test_training_uses_configured_folds_and_degree(sample, sample_dir, target):
    store = ModelStore(target)
    report = training.train_and_gate(
        sample.read(SPEND_OUTCOMES), store, TrainingSettings(folds=4, degree=3)
    )
    train, _ = brute_force.exact_split(brute_force.read_labeled_outcomes(sample_dir))
    assert report.cv_r2 == pytest.approx(
        brute_force.cv_r2(train, degree=3, count=4), abs=1e-10
    )
    assert len(store.load().model.weights) == 34


def test_training_without_row_id_is_independent_of_row_and_column_order(sample, target):
    outcomes_df = sample.read(SPEND_OUTCOMES).drop("row_id")
    shuffled_df = outcomes_df.repartition(5).select(*reversed(outcomes_df.columns))
    report, shuffled_report = (
        training.train_and_gate(df, ModelStore(target))
        for df in (outcomes_df, shuffled_df)
    )
    assert report.model_saved
    assert_same_rows([report], [shuffled_report])


def test_retraining_is_idempotent_after_write_failure(spark, sample, target, tmp_path):
    def retrain(warehouse):
        return training.retrain(
            sample.read(CAMPAIGN_SPEND), sample.read(MONTHLY_REVENUE), warehouse
        )

    expected = json.loads(retrain(target).to_json())
    assert expected["model_saved"] is True
    for warehouse in [target, *inject_failure_at_each_write(spark, tmp_path, retrain)]:
        assert json.loads(retrain(warehouse).to_json()) == pytest.approx(
            expected, abs=1e-12
        )
        assert ModelStore(warehouse).versions().count() == 1


def test_stored_market_models_reproduce_reported_rmse(odd, odd_dir, target):
    training.save_market_models(odd.read(SPEND_OUTCOMES), target)
    outcomes = brute_force.read_labeled_outcomes(odd_dir)
    markets = target.read(MARKET_MODELS).collect()
    assert {market.model_saved for market in markets} == {True, False}
    for market in markets:
        assert market.model_saved == (market.terms is not None)
        if market.model_saved:
            market_outcomes = outcomes[outcomes.market_id == market.market_id]
            predictions = brute_force.predict_from_stored_model(
                market.intercept, market.terms, market_outcomes
            )
            assert (
                (predictions - market_outcomes.revenue) ** 2
            ).mean() ** 0.5 == pytest.approx(market.rmse)


def test_month_with_infinite_revenue_is_counted_and_fails_quality_gate(sample, target):
    spend_df = sample.read(CAMPAIGN_SPEND)
    revenue_df = sample.read(MONTHLY_REVENUE)
    baseline_report = training.retrain(spend_df, revenue_df, target)
    for split_name, month in (
        split_exact(target.read(KEYED_FEATURES))
        .groupBy("split_name")
        .min("row_id")
        .collect()
    ):
        corrupt_df = revenue_df.withColumn(
            "revenue",
            F.expr(f"IF(year * 100 + month = {month}, double('inf'), revenue)"),
        )
        report = training.retrain(spend_df, corrupt_df, target)
        assert (report.n_train, report.n_test) == (
            baseline_report.n_train,
            baseline_report.n_test,
        )
        assert report.n_train + report.n_test == target.read(KEYED_FEATURES).count()
        assert (report.r2_train is None, report.r2_test, report.model_saved) == (
            split_name == "train",
            None,
            False,
        )


def test_stored_robust_model_reproduces_reported_huber_loss(sample, sample_dir, target):
    fit = training.train_robust(sample.read(SPEND_OUTCOMES), ModelStore(target))
    model = ModelStore(target).load(training.ROBUST_MODEL_NAME).model
    outcomes = brute_force.read_labeled_outcomes(sample_dir)
    errors = np.abs(
        brute_force.predict_from_stored_model(
            model.intercept, model.to_terms(), outcomes
        )
        - outcomes.revenue
    )
    huber_losses = np.where(errors <= 50_000, errors**2 / 2, 50_000 * (errors - 25_000))
    assert huber_losses.mean() == pytest.approx(fit.robust_loss)


def test_grid_search_uses_configured_degrees_and_folds(sample, sample_dir):
    search = grid_search(
        split_weighted_into_folds(
            filter_complete_rows(sample.read(SPEND_OUTCOMES)), folds=3
        ),
        (4, 1),
        3,
    )
    train, _ = brute_force.weighted_split(brute_force.read_labeled_outcomes(sample_dir))
    expected = {degree: brute_force.cv_r2(train, degree, count=3) for degree in (1, 4)}
    assert {
        degree: result.cv_r2 for degree, result in search.candidates.items()
    } == pytest.approx(expected, abs=1e-9)


def test_tuning_publishes_only_the_best_model(sample, sample_dir):
    outcomes = brute_force.read_labeled_outcomes(sample_dir)
    keys = (
        ":".join(map(str, (0, *spends)))
        for spends in outcomes[brute_force.SPEND_COLUMNS].astype(int).to_numpy()
    )
    hashes = np.array(
        [int(hashlib.md5(key.encode()).hexdigest()[:8], 16) for key in keys]
    )
    train = outcomes[hashes % 100 < 80]
    test = outcomes[hashes % 100 >= 80]
    fold = hashes[hashes % 100 < 80] // 100 % 4
    cv_scores = {
        degree: np.mean(
            [
                brute_force.r2(
                    brute_force.fit(train[fold != k], degree), train[fold == k]
                )
                for k in range(4)
            ]
        )
        for degree in (1, 3)
    }
    best_degree = max(cv_scores, key=cv_scores.get)
    refit_scores = (
        brute_force.r2(brute_force.fit(train, best_degree), split)
        for split in (train, test)
    )

    store = ModelStore(sample.working_copy(STORED_MODELS))
    report = training.tune_and_publish(sample, "Spend_Outcomes", store, (1, 3), folds=4)
    expected = (
        best_degree,
        float(cv_scores[best_degree]),
        len(train),
        len(test),
        {1: 4, 3: 34}[best_degree],
        *refit_scores,
    )
    assert_same_rows([report], [(*expected, store.load().version_name)])
    assert_same_rows(
        store.versions().filter(f"version_id != {store.load().version_id}"),
        sample.read(STORED_MODELS),
    )
