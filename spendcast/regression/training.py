"""Model fitting, cross-validation, degree selection and the quality gate, all from a single scan of the split data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.channels import SPEND_COLUMNS
from spendcast.operators.splits import FOLDS, TEST
from spendcast.regression.aggregation import collect_summaries, summarize
from spendcast.regression.basis import PolynomialBasis
from spendcast.regression.model import RevenueModel
from spendcast.regression.summary import Summary, total

# Minimum R-squared on both the training and test sets for a model to be accepted.
R2_THRESHOLD = 0.85


@dataclass(frozen=True)
class Gate:
    """Minimum training and test R-squared required to accept a model."""

    train: float = R2_THRESHOLD
    test: float = R2_THRESHOLD

    def passes(self, r2_train: float | None, r2_test: float | None) -> bool:
        """Return whether both scores meet their thresholds. None and NaN always fail."""
        return (
            r2_train is not None
            and r2_test is not None
            and r2_train >= self.train
            and r2_test >= self.test
        )


class FitResult(NamedTuple):
    """A fitted model with its training and test metrics.

    `model` is None if the training set is empty or contains a non-finite value.
    """

    model: RevenueModel | None
    n_train: int
    n_test: int
    r2_train: float | None
    r2_test: float | None


class CrossValidationResult(NamedTuple):
    """One fit per held-out fold, plus a refit on the full training set evaluated on the test set."""

    folds: list[FitResult]
    refit: FitResult

    @property
    def cv_r2(self) -> float | None:
        """The mean validation R-squared, ignoring folds without a score."""
        scores = [fold.r2_test for fold in self.folds if fold.r2_test is not None]
        return fmean(scores) if scores else None


class GridSearchResult(NamedTuple):
    """Cross-validation results by degree, with training and test summaries for evaluating any candidate model."""

    candidates: dict[int, CrossValidationResult]
    train: Summary
    test: Summary

    @property
    def best_degree(self) -> int | None:
        """The degree with the highest mean validation R-squared. Ties go to the lower degree."""
        scores = {
            degree: result.cv_r2
            for degree, result in sorted(self.candidates.items())
            if result.cv_r2 is not None
        }
        return max(scores, key=scores.get, default=None)

    @property
    def best(self) -> FitResult | None:
        """The result of refitting the best degree on the full training set."""
        return self.candidates[self.best_degree].refit if self.best_degree else None


def summarize_split(split_df: DataFrame, basis: PolynomialBasis) -> list[Summary]:
    """Return the training and test summaries, in that order."""
    flagged_df = split_df.withColumn("held_out", F.col("split_name") == TEST)
    return collect_summaries(summarize(flagged_df, ["held_out"], basis), basis, 2)


def fit_and_score(train: Summary, test: Summary) -> FitResult:
    """Fit on the training set and evaluate on both sets. Terms are standardized with training statistics only."""
    if not train.count or not train.is_finite:
        return FitResult(None, train.count, test.count, None, None)
    model = train.fit()
    return FitResult(model, train.count, test.count, train.r2(model), test.r2(model))


def cross_validate(
    folds_df: DataFrame, basis: PolynomialBasis, folds: int = FOLDS
) -> CrossValidationResult:
    """Cross-validate and refit. The `fold` column is in [0, `folds`) for training rows and null for test rows."""
    return _cross_validate(_summarize_folds(folds_df, basis, folds), basis)


def grid_search(
    folds_df: DataFrame,
    degrees: Sequence[int],
    folds: int = FOLDS,
    features: Sequence[str] = SPEND_COLUMNS,
) -> GridSearchResult:
    """Cross-validate each degree. One scan is enough because the highest degree includes all lower-degree terms."""
    summaries = _summarize_folds(
        folds_df, PolynomialBasis.of_degree(max(degrees), features), folds
    )
    candidates = {}
    for degree in degrees:
        basis = PolynomialBasis.of_degree(degree, features)
        candidates[degree] = _cross_validate(
            [summary.restricted_to(basis) for summary in summaries], basis
        )
    return GridSearchResult(
        candidates, total(summaries[:-1], summaries[-1].basis), summaries[-1]
    )


def run_feature_ablation(
    split_df: DataFrame, basis: PolynomialBasis
) -> tuple[FitResult, dict[str, FitResult]]:
    """Return the full fit and, for each feature, a refit that excludes all terms involving it."""
    summaries = summarize_split(split_df, basis)

    def refit(candidate_basis: PolynomialBasis) -> FitResult:
        return fit_and_score(
            *(summary.restricted_to(candidate_basis) for summary in summaries)
        )

    return refit(basis), {
        feature: refit(basis.without(feature)) for feature in basis.features
    }


def _summarize_folds(
    folds_df: DataFrame, basis: PolynomialBasis, folds: int
) -> list[Summary]:
    """Return one summary per fold, followed by the test summary."""
    return collect_summaries(
        summarize(folds_df.fillna({"fold": folds}), ["fold"], basis), basis, folds + 1
    )


def _cross_validate(
    summaries: Sequence[Summary], basis: PolynomialBasis
) -> CrossValidationResult:
    *folds, test = summaries
    fits = [
        fit_and_score(total(folds[:i] + folds[i + 1 :], basis), held_out)
        for i, held_out in enumerate(folds)
    ]
    return CrossValidationResult(fits, fit_and_score(total(folds, basis), test))
