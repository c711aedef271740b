"""Polynomial basis for feature expansion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np

from spendcast.channels import SPEND_COLUMNS

LABEL = "revenue"
DEGREE = 2

Powers = tuple[int, ...]


@dataclass(frozen=True)
class PolynomialBasis:
    """Polynomial terms over the features, each defined by one exponent per feature."""

    features: tuple[str, ...]
    powers: tuple[Powers, ...]

    @classmethod
    def of_degree(
        cls, degree: int = DEGREE, features: Sequence[str] = SPEND_COLUMNS
    ) -> PolynomialBasis:
        """Build the basis of all terms of degree 1 through `degree`, in MLlib's order: a, a^2, b, ab, b^2, c, etc."""
        if degree < 1:
            raise ValueError(f"The degree must be at least 1, not {degree}")
        indices = range(len(features))
        products = (
            factors
            for size in range(degree)
            for factors in combinations_with_replacement(indices, size + 1)
        )
        powers = (tuple(factors.count(i) for i in indices) for factors in products)
        return cls(tuple(features), tuple(sorted(powers, key=lambda term: term[::-1])))

    @property
    def names(self) -> list[str]:
        """Column names such as `video`, `video_sq` and `video_x_email`."""
        suffixes = {1: "", 2: "_sq"}
        return [
            "_x_".join(
                name + suffixes.get(power, f"_pow{power}")
                for name, power in self._factors(term)
            )
            for term in self.powers
        ]

    def without(self, feature: str) -> PolynomialBasis:
        """Return a basis that excludes every term involving `feature`."""
        feature_idx = self.features.index(feature)
        return PolynomialBasis(
            self.features, tuple(term for term in self.powers if term[feature_idx] == 0)
        )

    def sql(self, feature_exprs: Mapping[str, str] | None = None) -> list[str]:
        """Return SQL for each term as a double. `feature_exprs` maps features to SQL (default: same-named columns)."""
        cast_exprs = {
            name: f"CAST({feature_exprs[name] if feature_exprs else f'`{name}`'} AS DOUBLE)"
            for name in self.features
        }
        return [
            " * ".join(
                cast_exprs[name]
                for name, power in self._factors(term)
                for _ in range(power)
            )
            or "1D"
            for term in self.powers
        ]

    def expand(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Expand a matrix with one column per feature into a matrix with one column per term."""
        terms = np.ones((len(feature_matrix), len(self.powers)), order="F")
        for term_idx, term in enumerate(self.powers):
            for feature_idx in np.repeat(np.arange(len(term)), term):
                terms[:, term_idx] *= feature_matrix[:, feature_idx]
        return terms

    def _factors(self, term: Powers) -> list[tuple[str, int]]:
        return [
            (name, power)
            for name, power in zip(self.features, term, strict=True)
            if power
        ]
