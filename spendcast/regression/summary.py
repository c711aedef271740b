"""Fixed-size sufficient statistics for fitting and evaluating least squares models.

Let A be the data matrix with columns (1, terms, label). The triangular factor R of its QR decomposition satisfies
|Rv| = |Av| for every v, so R gives the same squared error as the original rows for any model. Two factors are merged
by stacking them and decomposing again (TSQR; Demmel, Grigori, Hoemmen and Langou, 2012).

A single scan therefore yields a summary per fold, month or market, and fitting and scoring need no further scans.
Unlike the normal equations, QR doesn't square the condition number, which matters when a mistyped spend value is an
extreme outlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from spendcast.regression.basis import PolynomialBasis
from spendcast.regression.model import RevenueModel

# Relative tolerances below which a centered column norm or a singular value is treated as rounding error.
_CONSTANT_TOLERANCE = 1e-13
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True, eq=False)
class Summary:
    """The row count and R factor of a dataset. Adding two summaries gives the summary of the combined rows."""

    basis: PolynomialBasis
    count: int
    factor: np.ndarray

    @classmethod
    def empty(cls, basis: PolynomialBasis) -> Summary:
        """Return the summary of an empty dataset."""
        num_columns = len(basis.powers) + 2
        return cls(basis, 0, np.zeros((num_columns, num_columns)))

    @classmethod
    def from_bytes(
        cls, basis: PolynomialBasis, count: int, factor_bytes: bytes
    ) -> Summary:
        """Build a summary from a factor serialized by `to_bytes`."""
        factor = cls.empty(basis).factor
        factor[np.triu_indices_from(factor)] = np.frombuffer(factor_bytes, "<f8")
        return cls(basis, int(count), factor)

    @property
    def is_finite(self) -> bool:
        """Whether all summarized values were finite."""
        return bool(np.isfinite(self.factor).all())

    def to_bytes(self) -> bytes:
        """Serialize the factor's upper triangle for storage in a binary column."""
        return self.factor[np.triu_indices_from(self.factor)].astype("<f8").tobytes()

    def with_rows(self, count: int, matrix: np.ndarray) -> Summary:
        """Return a summary with `count` more rows, given as their (1, terms, label) matrix or its R factor."""
        return Summary(
            self.basis,
            self.count + count,
            np.linalg.qr(np.vstack([self.factor, matrix]), mode="r"),
        )

    def __add__(self, other: Summary) -> Summary:
        return self.with_rows(other.count, other.factor)

    def restricted_to(self, basis: PolynomialBasis) -> Summary:
        """Return the summary of the same rows for the subset of terms in `basis`."""
        column_indices = [
            0,
            *(1 + self.basis.powers.index(term) for term in basis.powers),
            -1,
        ]
        return Summary.empty(basis).with_rows(
            self.count, self.factor[:, column_indices]
        )

    def fit(self) -> RevenueModel:
        """Fit least squares on standardized terms, using the minimum-norm solution if terms are collinear."""
        if not self.count:
            raise ValueError("There are no complete rows to fit a model on")
        *means, mean_label = (self.factor[0, 1:] / self.factor[0, 0]).tolist()
        terms, scales = self._standardized_terms()
        weights = np.linalg.lstsq(
            terms, self.factor[1:, -1], rcond=_COLLINEARITY_TOLERANCE
        )[0]
        return RevenueModel(
            self.basis,
            mean_label,
            tuple(means),
            tuple(scales.tolist()),
            tuple(weights.tolist()),
        )

    def has_unique_fit(self) -> bool:
        """Return whether the design matrix, including the intercept, has full column rank."""
        terms, _ = self._standardized_terms()
        singular_values = np.linalg.svd(terms, compute_uv=False)
        return bool(singular_values[-1] > _COLLINEARITY_TOLERANCE * singular_values[0])

    def regressors(self, model: RevenueModel) -> np.ndarray:
        """Return the factor of the columns (1, standardized model terms). The summary must include those terms."""
        intercept_column = self.factor[:, 0]
        terms = self.factor[
            :, [1 + self.basis.powers.index(term) for term in model.basis.powers]
        ]
        return np.column_stack(
            [
                intercept_column,
                (terms - np.outer(intercept_column, model.means)) / model.scales,
            ]
        )

    def errors(self, model: RevenueModel) -> np.ndarray:
        """Return the model's residuals under the same orthogonal transformation as the factor."""
        return (
            self.regressors(model) @ (model.intercept, *model.weights)
            - self.factor[:, -1]
        )

    def error_norm(self, model: RevenueModel) -> float:
        """Return the L2 norm of the model's residuals."""
        return math.hypot(*self.errors(model))

    def rmse(self, model: RevenueModel) -> float | None:
        """Return the model's root mean squared error, or None if the summary is empty."""
        return self.error_norm(model) / math.sqrt(self.count) if self.count else None

    def r2(self, model: RevenueModel) -> float | None:
        """Return R-squared relative to this summary's mean label, or None for a constant label or non-finite data."""
        centered_label_norm = self._spreads()[-1] if self.is_finite else 0
        return (
            float(1 - np.square(self.error_norm(model) / centered_label_norm))
            if centered_label_norm
            else None
        )

    def _spreads(self) -> np.ndarray:
        """Return the centered norm of each term and the label. The factor's first row encodes only the means."""
        centered_norms = np.hypot.reduce(self.factor[1:, 1:], axis=0)
        return np.where(
            centered_norms > _CONSTANT_TOLERANCE * np.abs(self.factor[0, 1:]),
            centered_norms,
            0,
        )

    def _standardized_terms(self) -> tuple[np.ndarray, np.ndarray]:
        centered_norms = self._spreads()[:-1]
        scales = np.where(
            centered_norms > 0, centered_norms / math.sqrt(max(self.count, 1)), 1
        )
        return self.factor[1:, 1:-1] / scales * (centered_norms > 0), scales


def total(summaries: Iterable[Summary], basis: PolynomialBasis) -> Summary:
    """Merge summaries into one."""
    return sum(summaries, Summary.empty(basis))
