"""Brute-force NumPy reference implementations of the fits, splits and metrics, independent of the library code."""

import hashlib
import math
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd

SPEND_COLUMNS = ["search_engine", "social_media", "video", "email"]

Predictor = Callable[[pd.DataFrame], np.ndarray]


def read_outcomes(data_dir: str) -> pd.DataFrame:
    """Read `spend_outcomes`, with NaN for missing numeric values."""
    rows = pd.read_parquet(
        f"{data_dir}/spend_outcomes.parquet", dtype_backend="numpy_nullable"
    )
    return rows.astype(dict.fromkeys([*SPEND_COLUMNS, "revenue"], float))


def read_labeled_outcomes(data_dir: str) -> pd.DataFrame:
    """Read the rows of `spend_outcomes` whose spend and revenue values are all finite."""
    rows = read_outcomes(data_dir)
    return rows[np.isfinite(rows[[*SPEND_COLUMNS, "revenue"]]).all(axis=1)]


def weighted_split(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return an approximate 80/20 train/test split by hash bucket, in hash order."""
    rows = _sort_by_digest(rows, 0)
    train_mask = np.array([int(digest[:8], 16) % 100 < 80 for digest in rows.digest])
    return rows[train_mask], rows[~train_mask]


def exact_split(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return a train/test split that holds out the first 20% of rows in hash order."""
    rows, n_test = _sort_by_digest(rows, 42), math.ceil(len(rows) / 5)
    return rows.iloc[n_test:], rows.iloc[:n_test]


def folds(
    train: pd.DataFrame, count: int = 10
) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    """Return the training and validation rows for each cross-validation fold."""
    fold_ids = np.arange(len(train)) % count
    return [
        (train[fold_ids != fold_id], train[fold_ids == fold_id])
        for fold_id in range(count)
    ]


def regressors(
    rows: pd.DataFrame, degree: int = 2, features: Sequence[str] = SPEND_COLUMNS
) -> np.ndarray:
    """Return the polynomial design matrix, including an intercept column, with spend in units of 50,000."""
    spends = rows[list(features)].to_numpy(float) / 50_000
    feature_indices = range(len(features))
    terms = (
        factors
        for term_degree in range(degree + 1)
        for factors in combinations_with_replacement(feature_indices, term_degree)
    )
    return np.column_stack([spends[:, list(factors)].prod(axis=1) for factors in terms])


def fit(
    rows: pd.DataFrame, degree: int = 2, features: Sequence[str] = SPEND_COLUMNS
) -> Predictor:
    """Fit a least-squares model and return its prediction function."""
    coefficients = np.linalg.lstsq(
        regressors(rows, degree, features), rows.revenue.to_numpy(), rcond=1e-13
    )[0]
    return lambda new_rows: regressors(new_rows, degree, features) @ coefficients


def rmse(predict: Predictor, rows: pd.DataFrame) -> float:
    """Return the root mean squared error."""
    return math.sqrt(np.mean((predict(rows) - rows.revenue.to_numpy()) ** 2))


def r2(predict: Predictor, rows: pd.DataFrame) -> float | None:
    """Return R², or None if the revenue is constant."""
    return (
        float(1 - rmse(predict, rows) ** 2 / rows.revenue.var(ddof=0))
        if rows.revenue.nunique() > 1
        else None
    )


def cv_r2(train: pd.DataFrame, degree: int = 2, count: int = 10) -> float:
    """Return the mean cross-validated R²."""
    return float(
        np.mean(
            [
                r2(fit(train_fold, degree), validation_fold)
                for train_fold, validation_fold in folds(train, count)
            ]
        )
    )


def compute_huber_losses(
    rows: pd.DataFrame, threshold: float = 50_000, steps: int = 200
) -> tuple[float, float]:
    """Return the minimum mean Huber loss, found by iteratively reweighted least squares, and the OLS fit's loss."""
    design_matrix = regressors(rows)
    revenue = rows.revenue.to_numpy()
    sqrt_weights, losses = np.ones(len(rows)), []
    for _ in range(steps):
        errors = np.abs(
            design_matrix
            @ np.linalg.lstsq(
                design_matrix * sqrt_weights[:, None], revenue * sqrt_weights
            )[0]
            - revenue
        )
        losses.append(
            np.where(
                errors <= threshold, errors**2 / 2, threshold * (errors - threshold / 2)
            ).mean()
        )
        sqrt_weights = np.sqrt(threshold / np.maximum(errors, threshold))
    return float(losses[-1]), float(losses[0])


def predict_from_stored_model(
    intercept: float, terms: Sequence[dict], rows: pd.DataFrame
) -> np.ndarray:
    """Compute predictions from the intercept and terms stored in a model table row."""
    spends = rows[SPEND_COLUMNS].to_numpy(float)
    products = [
        (spends ** [term[f"{name}_power"] for name in SPEND_COLUMNS]).prod(axis=1)
        for term in terms
    ]
    return intercept + sum(
        term["weight"] * (p - term["mean"]) / term["scale"]
        for term, p in zip(terms, products)
    )


def _sort_by_digest(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    digests = [
        hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest() for row_id in rows.row_id
    ]
    return rows.assign(digest=digests).sort_values(["digest", "row_id"])
