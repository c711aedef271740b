"""The fitted revenue model and its Spark SQL prediction expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.channels import SPEND_COLUMNS
from spendcast.regression.basis import PolynomialBasis
from spendcast.session import create_literal_df


@dataclass(frozen=True)
class RevenueModel:
    """A fitted model combining polynomial expansion, standardization and linear regression.

    The prediction is the intercept plus `weight * (term - mean) / scale` for each term of the basis.
    """

    basis: PolynomialBasis
    intercept: float
    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]

    @classmethod
    def from_terms(cls, intercept: float, terms: Iterable[Mapping]) -> RevenueModel:
        """Deserialize a model from the `intercept` and `terms` columns of a model table."""
        terms = list(terms)
        powers = tuple(
            tuple(int(term[f"{name}_power"]) for name in SPEND_COLUMNS)
            for term in terms
        )
        params = (
            tuple(term[field] for term in terms)
            for field in ("mean", "scale", "weight")
        )
        return cls(PolynomialBasis(SPEND_COLUMNS, powers), intercept, *params)

    def to_terms(self) -> list[dict]:
        """Serialize the model's terms for the `terms` column of a model table."""
        if set(self.basis.features) != set(SPEND_COLUMNS):
            raise ValueError(
                f"A model table holds models of {SPEND_COLUMNS}, not of {self.basis.features}"
            )
        fields = [
            *(f"{name}_power" for name in self.basis.features),
            "mean",
            "scale",
            "weight",
        ]
        return [
            dict(zip(fields, (*powers, *params), strict=True))
            for powers, *params in self._beside(self.basis.powers)
        ]

    def coefficients(self, basis: PolynomialBasis) -> np.ndarray:
        """Return the intercept and coefficients for the unscaled terms of `basis`, which must include the model's terms."""
        slopes = np.divide(self.weights, self.scales)
        term_indices = np.array(
            [basis.powers.index(term) for term in self.basis.powers], int
        )
        return np.r_[
            self.intercept - slopes @ self.means,
            np.bincount(term_indices, slopes, len(basis.powers)),
        ]

    def standardized_sql(
        self, feature_exprs: Mapping[str, str] | None = None
    ) -> list[str]:
        """Return SQL for each standardized term. See `PolynomialBasis.sql` for `feature_exprs`."""
        terms = self._beside(self.basis.sql(feature_exprs))
        return [
            f"({term} - {_double_literal(mean)}) / {_double_literal(scale)}"
            for term, mean, scale, _ in terms
        ]

    def sql(self, feature_exprs: Mapping[str, str] | None = None) -> str:
        """Return SQL for the prediction, which may be negative. Any null feature, even an unused one, makes it null."""
        feature_exprs = feature_exprs or {
            name: f"`{name}`" for name in self.basis.features
        }
        prediction = weighted_sum_sql(
            (self.intercept, *self.weights),
            ("1", *self.standardized_sql(feature_exprs)),
        )
        unused_features = [
            name
            for name in self.basis.features
            if self.basis.without(name) == self.basis
        ]
        null_check = " OR ".join(
            f"({feature_exprs[name]}) IS NULL" for name in unused_features
        )
        return (
            f"IF({null_check}, NULL, {prediction})" if unused_features else prediction
        )

    def predict(self, feature_exprs: Mapping[str, str] | None = None) -> Column:
        """Return the prediction as a column. Values may be negative."""
        return F.expr(self.sql(feature_exprs))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `predicted_revenue` to a DataFrame that contains the feature columns."""
        return df.withColumn("predicted_revenue", self.predict())

    def register_function(self, spark: SparkSession, name: str) -> None:
        """Make the model callable from SQL as `name(features in order).predicted_revenue`. Spark inlines the call."""
        parameters = ", ".join(f"`{feature}` DOUBLE" for feature in self.basis.features)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION `{name.replace('`', '``')}`({parameters})"
            f" RETURNS STRUCT<predicted_revenue: DOUBLE> RETURN named_struct('predicted_revenue', {self.sql()})"
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and each term's mean, scale and weight."""
        rows = [
            ("intercept", None, None, self.intercept),
            *self._beside(self.basis.names),
        ]
        return create_literal_df(
            spark,
            rows,
            "term string, term_mean double, term_scale double, weight double",
        )

    def _beside(self, term_values: Iterable) -> Iterable[tuple]:
        return zip(term_values, self.means, self.scales, self.weights, strict=True)


def collect_basis(models_df: DataFrame) -> PolynomialBasis:
    """Collect a model table's distinct terms into a basis. Its size depends on the degrees, not on the row count."""
    powers_df = (
        models_df.select(F.inline("terms"))
        .select(*(f"{name}_power" for name in SPEND_COLUMNS))
        .distinct()
    )
    return PolynomialBasis(
        SPEND_COLUMNS, tuple(sorted(map(tuple, powers_df.collect())))
    )


def stored_coefficients(basis: PolynomialBasis) -> Column:
    """Return `RevenueModel.coefficients` as an array for each row of a model table."""
    powers = ", ".join(f"t.{name}_power" for name in basis.features)
    intercept = (
        "aggregate(terms, intercept, (total, t) -> total - t.weight / t.scale * t.mean)"
    )
    slopes = (
        f"aggregate(terms, 0D, (total, t) -> total + IF(array({powers}) = array{term}, t.weight / t.scale, 0))"
        for term in basis.powers
    )
    return F.expr(f"array({', '.join([intercept, *slopes])})")


def weighted_sum_sql(weights: Iterable[float], exprs: Iterable[str]) -> str:
    """Return SQL for a weighted sum. Expressions are not parenthesized, so each must be a product or quotient."""
    return " + ".join(
        f"{_double_literal(weight)} * {expr}"
        for weight, expr in zip(weights, exprs, strict=True)
    )


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"
