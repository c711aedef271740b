"""Per-market model training and prediction."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.operators.skew import find_skewed_keys
from spendcast.regression.aggregation import (
    batch_records,
    merge_sorted,
    summarize_partitions,
)
from spendcast.regression.basis import PolynomialBasis
from spendcast.regression.model import RevenueModel, stored_coefficients, collect_basis
from spendcast.regression.training import R2_THRESHOLD
from spendcast.sources.tables import MARKET_MODELS

MIN_MARKET_ROWS = 30


def fit_markets(
    df: DataFrame,
    basis: PolynomialBasis,
    min_rows: int = MIN_MARKET_ROWS,
    r2_threshold: float = R2_THRESHOLD,
    tasks: int | None = None,
) -> DataFrame:
    """Fit and evaluate each market with enough complete rows, keeping parameters for fits that meet `r2_threshold`.

    Skewed markets are salted. Each salt bucket is pre-aggregated into a summary, so the task that fits a market
    receives only summaries rather than raw rows.
    """
    salted_df = _with_salt(df, find_skewed_keys(df, "market_id", tasks))
    partitioned_df = salted_df.repartition("market_id", "salt").sortWithinPartitions(
        "market_id"
    )
    summaries_df = summarize_partitions(partitioned_df, ["market_id"], basis)

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for (market_id,), summary in merge_sorted(batches, basis):
            if summary.count < min_rows:
                yield market_id, summary.count, None, None, False, None, None
                continue
            model = summary.fit()
            r2 = summary.r2(model)
            accepted = r2 is not None and r2 >= r2_threshold
            parameters = (
                (model.intercept, model.to_terms()) if accepted else (None, None)
            )
            yield market_id, summary.count, r2, summary.rmse(
                model
            ), accepted, *parameters

    by_market_df = summaries_df.repartition("market_id").sortWithinPartitions(
        "market_id"
    )
    return by_market_df.mapInPandas(
        lambda batches: batch_records(fit_partition(batches)), MARKET_MODELS.ddl
    )


def predict_by_market(
    df: DataFrame,
    market_models_df: DataFrame,
    fallback_model: RevenueModel,
    tasks: int | None = None,
) -> DataFrame:
    """Add `predicted_revenue` and `model_used`, using each row's market model or `fallback_model` if none was saved.

    The model table grows with the number of markets, so it has no broadcast hint. A skewed market's model is
    replicated across its salt values for the join.
    """
    skewed_keys_df = find_skewed_keys(df, "market_id", tasks)
    saved_models_df = market_models_df.where("model_saved")
    basis = collect_basis(saved_models_df)
    replicated_models_df = (
        saved_models_df.select("market_id", stored_coefficients(basis).alias("own"))
        .join(F.broadcast(skewed_keys_df), "market_id", "left")
        .selectExpr(
            "market_id", "own", "explode(sequence(0L, coalesce(pieces, 1) - 1)) AS salt"
        )
    )
    terms = ["1", *basis.sql()]
    market_prediction = F.expr(
        " + ".join(f"own[{i}] * {term}" for i, term in enumerate(terms))
    )
    has_market_model = F.col("own").isNotNull()
    return (
        _with_salt(df, skewed_keys_df)
        .join(replicated_models_df, ["market_id", "salt"], "left")
        .select(
            *df.columns,
            F.when(has_market_model, "market").otherwise("general").alias("model_used"),
            F.when(has_market_model, market_prediction)
            .otherwise(fallback_model.predict())
            .alias("predicted_revenue"),
        )
    )


def _with_salt(df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    """Add each row's `salt` bucket within its market. Null market IDs never match in a join, so any salt works."""
    salt = F.expr(
        "IF(market_id IS NULL, row_id, pmod(xxhash64(row_id), coalesce(pieces, 1)))"
    )
    return df.join(F.broadcast(skewed_keys_df), "market_id", "left").select(
        *df.columns, salt.alias("salt")
    )
