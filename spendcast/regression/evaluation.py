"""Evaluation of stored models on labeled rows, without refitting. Input rows must have no missing features or label."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.channels import SPEND_COLUMNS
from spendcast.functions import sketches
from spendcast.functions.numeric import has_multiple_values
from spendcast.regression.aggregation import batch_records
from spendcast.regression.basis import LABEL, PolynomialBasis
from spendcast.regression.model import RevenueModel, collect_basis
from spendcast.regression.training import Gate, summarize_split
from spendcast.session import create_literal_df

_MODELS_PER_SCAN = 64


def score_groups(df: DataFrame, model: RevenueModel, keys: Sequence[str]) -> DataFrame:
    """Return `row_count`, `rmse` and `r2` per group of a table or stream. `r2` is null if the label is constant."""
    mse = F.avg(F.pow(_prediction_error(model), 2))
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.sqrt(mse).alias("rmse"),
        F.when(
            has_multiple_values(LABEL), 1 - F.try_divide(mse, F.var_pop(LABEL))
        ).alias("r2"),
    )


def compare_by_market(
    df: DataFrame, current_model: RevenueModel, previous_model: RevenueModel | None
) -> DataFrame:
    """Return per-market error metrics for both models. `improved` is true if the current model has a lower RMSE."""
    errors_df = df.select(
        "market_id",
        _prediction_error(current_model).alias("current"),
        (
            _prediction_error(previous_model)
            if previous_model
            else F.lit(None).cast("double")
        ).alias("previous"),
    )
    metrics_df = errors_df.groupBy("market_id").agg(
        F.count("*").alias("row_count"),
        F.avg("current").alias("current_bias"),
        *(
            F.sqrt(F.avg(F.pow(name, 2))).alias(f"{name}_rmse")
            for name in ("current", "previous")
        ),
    )
    return metrics_df.withColumn(
        "improved", F.col("current_rmse") < F.col("previous_rmse")
    )


def gate_versions(
    split_df: DataFrame, versions_df: DataFrame, quality_gate: Gate = Gate()
) -> DataFrame:
    """Evaluate each model version on the training and test sets and flag whether it passes the quality gate.

    The labeled rows are summarized once over all terms in use, so the scan costs the same for any number of versions.
    """
    train_summary, test_summary = summarize_split(split_df, collect_basis(versions_df))

    def evaluate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for pdf in batches:
            for *identifiers, intercept, terms in pdf.itertuples(index=False):
                model = RevenueModel.from_terms(intercept, terms)
                r2_scores = train_summary.r2(model), test_summary.r2(model)
                yield *identifiers, *r2_scores, quality_gate.passes(*r2_scores)

    return versions_df.select(
        "version_id", "model_name", "version_name", "intercept", "terms"
    ).mapInPandas(
        lambda batches: batch_records(evaluate_partition(batches)),
        "version_id bigint, model_name string, version_name string, r2_train double, r2_test double, passes boolean",
    )


def error_quantiles(
    df: DataFrame, models: Iterable[tuple[int, RevenueModel]]
) -> DataFrame:
    """Estimate absolute error quantiles for each (version ID, model) pair. The mean and maximum are exact."""
    quantile_dfs = (
        _error_quantiles_for_batch(df, dict(batch))
        for batch in batched(models, _MODELS_PER_SCAN)
    )
    return reduce(DataFrame.unionByName, quantile_dfs)


def _error_quantiles_for_batch(
    df: DataFrame, models: Mapping[int, RevenueModel]
) -> DataFrame:
    """Evaluate a batch of models in one scan. Uses NumPy, as SQL for this many models exceeds JVM compilation limits."""
    basis = PolynomialBasis(
        SPEND_COLUMNS,
        tuple(
            sorted({term for model in models.values() for term in model.basis.powers})
        ),
    )
    coefficients = np.column_stack(
        [model.coefficients(basis) for model in models.values()]
    )

    def compute_absolute_errors(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            predictions = (
                coefficients[0]
                + basis.expand(pdf[list(SPEND_COLUMNS)].to_numpy(float))
                @ coefficients[1:]
            )
            yield pd.DataFrame(np.abs(predictions - pdf[[LABEL]].to_numpy()))

    error_cols = [f"error_{i}" for i in range(len(models))]
    ddl = ", ".join(f"{name} double" for name in error_cols)
    errors_df = df.select(*SPEND_COLUMNS, LABEL).mapInPandas(
        compute_absolute_errors, ddl
    )
    model_aggs = (
        F.struct(
            F.lit(version_id).cast("bigint").alias("version_id"),
            F.sum(name).alias("summed"),
            F.max(name).alias("largest"),
            sketches.quantile_sketch(F.col(name)).alias("sketch"),
        )
        for version_id, name in zip(models, error_cols, strict=True)
    )
    partials_df = errors_df.groupBy(sketches.merge_share()).agg(
        F.count("*").alias("rows"), F.array(*model_aggs).alias("models")
    )
    metrics_df = (
        partials_df.select("rows", F.inline("models"))
        .groupBy("version_id")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("summed") / F.sum("rows")).alias("mean_error"),
            *(
                estimate.alias(name)
                for name, estimate in sketches.merged_quantiles("sketch").items()
            ),
            F.max("largest").alias("max_error"),
        )
    )
    versions_df = create_literal_df(df.sparkSession, zip(models), "version_id bigint")
    return versions_df.join(metrics_df, "version_id", "left").fillna({"row_count": 0})


def _prediction_error(model: RevenueModel) -> Column:
    return model.predict() - F.col(LABEL)
