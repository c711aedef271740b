"""Jobs that train and publish the revenue model."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.channels import SPEND_COLUMNS
from spendcast.jobs.refresh import KEYED_FEATURES, rebuild_features
from spendcast.operators.features import filter_complete_rows
from spendcast.operators.splits import (
    FOLDS,
    split_exact,
    split_into_hashed_folds,
    with_row_id,
)
from spendcast.regression.basis import DEGREE, LABEL, PolynomialBasis
from spendcast.regression.markets import fit_markets
from spendcast.regression.robust import HUBER_THRESHOLD, RobustFit, fit_huber
from spendcast.regression.training import (
    CrossValidationResult,
    FitResult,
    Gate,
    cross_validate,
    grid_search,
)
from spendcast.session import create_literal_df
from spendcast.sources.model_store import MODEL_NAME, ModelStore
from spendcast.sources.tables import MARKET_MODELS, TRAINING_REPORTS, table_named
from spendcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Scheduled retraining overwrites this version, so the store doesn't accumulate one model per run.
RETRAINED_VERSION = "retrained"
ROBUST_MODEL_NAME = f"{MODEL_NAME}_ROBUST"
CANDIDATE_DEGREES = (1, 2, 3)


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration, including whether to save a model that passes the quality gate."""

    folds: int = FOLDS
    degree: int = DEGREE
    gate: Gate = Gate()
    save_model: bool = True
    model_name: str = MODEL_NAME

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError(
                f"Cross-validation needs at least 2 folds, not {self.folds}"
            )

    @property
    def basis(self) -> PolynomialBasis:
        """The polynomial basis for the configured degree."""
        return PolynomialBasis.of_degree(self.degree)


class TrainingReport(NamedTuple):
    """Metrics, quality gate thresholds and outcome of a training run."""

    n_train: int
    n_test: int
    cv_r2: float | None
    r2_train: float | None
    threshold_train: float
    r2_test: float | None
    threshold_test: float
    model_saved: bool

    def to_json(self) -> str:
        """Serialize the report as a JSON object."""
        return json.dumps(self._asdict())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a single-row DataFrame."""
        ddl = ", ".join(
            f"{name} {TRAINING_REPORTS.columns[name]}" for name in self._fields
        )
        return create_literal_df(spark, [self], ddl)


class TuningReport(NamedTuple):
    """Metrics for the best model of a grid search over degrees, evaluated after reloading it from the store."""

    degree: int
    cv_r2: float
    n_train: int
    n_test: int
    term_count: int
    r2_train: float | None
    r2_test: float | None
    version_name: str


def train_and_gate(
    features: DataFrame,
    store: ModelStore,
    settings: TrainingSettings = TrainingSettings(),
    version: str = RETRAINED_VERSION,
) -> TrainingReport:
    """Hold out exactly 20% of the complete rows, cross-validate, refit, and save the model if it passes the gate.

    The model overwrites any existing one with the same version. If the quality gate fails, the store is unchanged.
    """
    return _train_and_gate(
        with_row_id(filter_complete_rows(features)), store, settings, version
    )


def train_on_saved_months(
    target: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
    version: str = RETRAINED_VERSION,
) -> TrainingReport:
    """Train and gate on all months in the saved feature table. Infinite revenue isn't filtered and fails the gate."""
    return _train_and_gate(
        target.read(KEYED_FEATURES), ModelStore(target), settings, version
    )


def save_if_gate_passes(
    fit: FitResult, store: ModelStore, settings: TrainingSettings, version: str
) -> bool:
    """Publish the fitted model, overwriting `version`, if saving is enabled and the quality gate passes."""
    should_save = settings.save_model and settings.gate.passes(
        fit.r2_train, fit.r2_test
    )
    if should_save:
        store.publish(
            fit.model,
            settings.model_name,
            version,
            _get_fit_metrics(fit),
            "Passed the quality gate",
            replace=True,
        )
    return should_save


def retrain(
    spend: DataFrame,
    revenue: DataFrame,
    target: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingReport:
    """Rebuild the monthly features, train, and apply the quality gate. Intended to be scheduled every 5 minutes."""
    rebuild_features(spend, revenue, target, keep_key=True)
    report = train_on_saved_months(target, settings)
    log.info("%s", report.to_json())
    return report


def train_and_publish(
    features: DataFrame,
    store: ModelStore,
    settings: TrainingSettings = TrainingSettings(),
    version: str | None = None,
    comment: str = "Revenue from spend per channel",
) -> tuple[str, CrossValidationResult]:
    """Train on about 80% of the rows and publish a new version, ignoring the gate. Return the version and scores."""
    split_df = split_into_hashed_folds(
        with_row_id(filter_complete_rows(features)), folds=settings.folds
    )
    cv_result = cross_validate(split_df, settings.basis, settings.folds)
    if cv_result.refit.model is None:
        raise ValueError(
            "There are no complete training rows, so there is no model to publish"
        )
    metrics = {**_get_fit_metrics(cv_result.refit), "R2_cv": cv_result.cv_r2}
    return (
        store.publish(
            cv_result.refit.model, settings.model_name, version, metrics, comment
        ),
        cv_result,
    )


def tune_and_publish(
    source: Warehouse,
    table_name: str,
    store: ModelStore,
    degrees: Sequence[int] = CANDIDATE_DEGREES,
    folds: int = FOLDS,
    model_name: str = MODEL_NAME,
) -> TuningReport:
    """Select the degree by cross-validation on a table of spend and revenue, and publish only the best model.

    Rows are split by a hash of their spend values, so the table needs no key, and rows with identical spend values
    always land in the same split.
    """
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
    features = filter_complete_rows(
        source.read(table_named(table_name)).select(*SPEND_COLUMNS, LABEL)
    )
    split_df = split_into_hashed_folds(
        features.withColumn("spends", F.concat_ws(":", *SPEND_COLUMNS)), "spends", folds
    )
    search = grid_search(split_df, degrees, folds)
    if (degree := search.best_degree) is None:
        raise ValueError(f"{table_name} has too few complete rows to choose a degree")
    cv_r2 = search.candidates[degree].cv_r2
    comment = f"Degree {degree}, the best of {sorted(degrees)} over {folds} folds of {table_name}"
    store.publish(
        search.best.model,
        model_name,
        None,
        {**_get_fit_metrics(search.best), "R2_cv": cv_r2},
        comment,
    )
    stored = store.load(model_name)
    train = search.train
    test = search.test
    scores = train.r2(stored.model), test.r2(stored.model)
    return TuningReport(
        degree,
        cv_r2,
        train.count,
        test.count,
        len(stored.model.weights),
        *scores,
        stored.version_name,
    )


def save_market_models(
    features: DataFrame, target: Warehouse, degree: int = DEGREE
) -> None:
    """Rebuild `market_models` with every market's scores and the parameters of the models that fit well."""
    target.overwrite(
        MARKET_MODELS,
        fit_markets(
            filter_complete_rows(features, "market_id"),
            PolynomialBasis.of_degree(degree),
        ),
    )


def train_robust(
    features: DataFrame,
    store: ModelStore,
    model_name: str = ROBUST_MODEL_NAME,
    degree: int = DEGREE,
    threshold: float = HUBER_THRESHOLD,
) -> RobustFit:
    """Fit a Huber regression on all complete rows and publish the model. Raises if the fit doesn't converge."""
    fit = fit_huber(
        filter_complete_rows(features), PolynomialBasis.of_degree(degree), threshold
    )
    if fit.model:
        store.publish(
            fit.model,
            model_name,
            metrics={"huber_loss": fit.robust_loss, "huber_threshold": threshold},
        )
    return fit


def _train_and_gate(
    keyed_features: DataFrame,
    store: ModelStore,
    settings: TrainingSettings,
    version: str,
) -> TrainingReport:
    cv_result = cross_validate(
        split_exact(keyed_features, folds=settings.folds),
        settings.basis,
        settings.folds,
    )
    fit, gate = cv_result.refit, settings.gate
    saved = save_if_gate_passes(fit, store, settings, version)
    return TrainingReport(
        fit.n_train,
        fit.n_test,
        cv_result.cv_r2,
        fit.r2_train,
        gate.train,
        fit.r2_test,
        gate.test,
        saved,
    )


def _get_fit_metrics(fit: FitResult) -> dict[str, float | None]:
    return {"R2_train": fit.r2_train, "R2_test": fit.r2_test}
