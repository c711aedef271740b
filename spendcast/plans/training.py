"""Queries that prepare labeled rows and fit the revenue model."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.channels import SPEND_COLUMNS
from spendcast.functions.periods import PERIOD_COLUMNS
from spendcast.jobs import training as jobs
from spendcast.operators import features, splits
from spendcast.regression import backtest, mllib, training
from spendcast.regression.basis import LABEL, PolynomialBasis
from spendcast.session import create_literal_df
from spendcast.sources.model_store import MODEL_NAME, ModelStore
from spendcast.sources.tables import (
    CAMPAIGN_SPEND,
    MARKET_MODELS,
    MONTHLY_REVENUE,
    SPEND_OUTCOMES,
    STORED_MODELS,
    TRAINING_REPORTS,
    table_named,
)
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming.models import (
    start_incremental_training,
    get_latest_fit_metrics,
    start_continuous_retraining,
)
from spendcast.streaming.runner import ONCE

# Sample spend values, in feature order, used to smoke-test a newly published model.
SAMPLE_SPENDS = (
    (250_000, 250_000, 200_000, 450_000),
    (500_000, 500_000, 500_000, 500_000),
    (8_500, 9_500, 2_000, 500),
)


def split_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete labeled rows into training and test sets, approximately 80/20."""
    return splits.split_weighted(_read_labeled_rows(spark, data_dir)).select(
        "row_id", "split_name"
    )


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the complete labeled rows and assign the rest to ten equal folds."""
    return splits.split_exact(_read_labeled_rows(spark, data_dir)).select(
        "row_id", "split_name", "fold"
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the spend columns into an MLlib vector and return its elements as columns, along with the label."""
    vectors_df = mllib.feature_assembler().transform(
        _read_labeled_rows(spark, data_dir)
    )
    feature_cols = (
        F.col("places")[i].alias(f"feature_{i}") for i in range(len(SPEND_COLUMNS))
    )
    return vectors_df.withColumn("places", vector_to_array("features")).select(
        "row_id", *feature_cols, LABEL
    )


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the spend columns into all polynomial terms up to degree 2, leaving the label unchanged."""
    return features.with_polynomial_terms(_read_labeled_rows(spark, data_dir)).select(
        "row_id", *PolynomialBasis.of_degree().names, LABEL
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the polynomial terms of all labeled rows using statistics from the training set only."""
    term_names = PolynomialBasis.of_degree().names
    terms_df = features.with_polynomial_terms(
        splits.split_weighted(_read_labeled_rows(spark, data_dir))
    )
    scaled_df = features.standardize(
        terms_df, term_names, learn_from=F.col("split_name") == splits.TRAIN
    )
    return scaled_df.select("row_id", "split_name", *term_names)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the spend columns and revenue."""
    return features.correlations(_read_labeled_rows(spark, data_dir))


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on the training set and return its parameters."""
    train_summary, _ = training.summarize_split(
        splits.split_weighted(_read_labeled_rows(spark, data_dir)),
        PolynomialBasis.of_degree(),
    )
    return train_summary.fit().parameters(spark)


def mllib_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an MLlib pipeline of expansion, scaling and regression on the training set, then score all rows."""
    split_df = splits.split_weighted(_read_labeled_rows(spark, data_dir))
    pipeline_model = mllib.revenue_estimator().fit(
        split_df.filter(F.col("split_name") == splits.TRAIN)
    )
    return (
        mllib.to_revenue_model(pipeline_model)
        .transform(split_df)
        .select("row_id", "split_name", "predicted_revenue")
    )


def cv_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold metrics of 10-fold cross-validation to assess model stability."""
    cv_result = training.cross_validate(
        splits.split_weighted_into_folds(_read_labeled_rows(spark, data_dir)),
        PolynomialBasis.of_degree(),
    )
    rows = (
        (fold, fit.n_train, fit.n_test, fit.r2_train, fit.r2_test)
        for fold, fit in enumerate(cv_result.folds)
    )
    return create_literal_df(
        spark,
        rows,
        "fold int, n_fit bigint, n_held bigint, r2_fit double, r2_held double",
    )


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the polynomial degree by cross-validation. Only the best model is evaluated on the test set."""
    search = training.grid_search(
        splits.split_weighted_into_folds(_read_labeled_rows(spark, data_dir)),
        jobs.CANDIDATE_DEGREES,
    )
    best_degree = search.best_degree
    rows = (
        (
            degree,
            cv_result.cv_r2,
            degree == best_degree,
            search.best.r2_test if degree == best_degree else None,
        )
        for degree, cv_result in search.candidates.items()
    )
    return create_literal_df(
        spark, rows, "degree int, cv_r2 double, is_best boolean, r2_test double"
    )


def channel_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in test R-squared when the model is refitted without each channel."""
    split_df = splits.split_weighted(_read_labeled_rows(spark, data_dir))
    full_fit, ablated_fits = training.run_feature_ablation(
        split_df, PolynomialBasis.of_degree()
    )
    rows = (
        (channel, full_fit.r2_test, fit.r2_test)
        for channel, fit in ablated_fits.items()
    )
    metrics_df = create_literal_df(
        spark, rows, "channel string, r2_full double, r2_without double"
    )
    return metrics_df.withColumn("r2_drop", F.col("r2_full") - F.col("r2_without"))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each month with a model fitted only on earlier months."""
    return backtest.rolling_backtest(
        _read_labeled_rows(spark, data_dir, *PERIOD_COLUMNS),
        PolynomialBasis.of_degree(),
    )


def per_market_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per market, save those that meet the R-squared threshold, and return metrics for all markets."""
    target = Warehouse.scratch(spark, "markets")
    jobs.save_market_models(_read_outcomes(spark, data_dir), target)
    return target.read(MARKET_MODELS).drop("intercept", "terms")


def robust_revenue_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model that is robust to misbooked revenue, and compare its loss with the least-squares fit's."""
    fit = jobs.train_robust(
        _read_outcomes(spark, data_dir), _create_scratch_store(spark)
    )
    row = fit.row_count, fit.robust_loss, fit.least_squares_loss, fit.iterations
    return create_literal_df(
        spark,
        [row],
        "row_count bigint, robust_loss double, least_squares_loss double, rounds int",
    )


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labeled rows, save the model if it passes the quality gate, and return the report."""
    return jobs.train_and_gate(
        _read_outcomes(spark, data_dir), _create_scratch_store(spark)
    ).to_frame(spark)


def retraining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monthly features, retrain, save the model if it passes the quality gate, and return the report."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "retraining")
    return jobs.retrain(
        source.read(CAMPAIGN_SPEND), source.read(MONTHLY_REVENUE), target
    ).to_frame(spark)


def train_and_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the first model version, then reload it from the store and score three sample inputs."""
    store = _create_scratch_store(spark)
    version, cv_result = jobs.train_and_publish(
        _read_outcomes(spark, data_dir), store, version="v1"
    )
    stored = store.load(MODEL_NAME, version)
    samples_df = create_literal_df(
        spark, SAMPLE_SPENDS, ", ".join(f"{name} bigint" for name in SPEND_COLUMNS)
    )
    return stored.model.transform(samples_df).withColumns(
        {
            "model_name": F.lit(stored.model_name),
            "version_name": F.lit(stored.version_name),
            "r2_train": F.lit(cv_result.refit.r2_train).cast("double"),
            "r2_test": F.lit(cv_result.refit.r2_test).cast("double"),
        }
    )


def publish_next_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the next version to a working copy of the model store, then list the stored versions."""
    store = ModelStore(Warehouse(spark, data_dir).working_copy(STORED_MODELS))
    jobs.train_and_publish(_read_outcomes(spark, data_dir), store)
    return store.listing()


def tune_and_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the degree on a named feature table, publish the best model to a copy of the store, and return the report."""
    target = Warehouse(spark, data_dir).working_copy(STORED_MODELS)
    target.overwrite(
        table_named("outcome_features"),
        _read_labeled_rows(spark, data_dir).select(*SPEND_COLUMNS, LABEL),
    )
    report = jobs.tune_and_publish(target, "outcome_features", ModelStore(target))
    counts_ddl = "n_train bigint, n_test bigint, term_count int"
    return create_literal_df(
        spark,
        [report],
        f"degree int, cv_r2 double, {counts_ddl}, r2_train double, r2_test double, version_name string",
    )


def model_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refit the model on a stream of labeled rows and return the latest fit's metrics."""
    target = Warehouse.scratch(spark, "model-stream")
    start_incremental_training(
        Warehouse(spark, data_dir).read_stream(SPEND_OUTCOMES), target, ONCE
    ).awaitTermination()
    return get_latest_fit_metrics(target)


def gated_retraining_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on monthly features as spend and revenue stream in, and return each run's report."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark, "retraining-stream")
    spend_stream = source.read_stream(CAMPAIGN_SPEND)
    revenue_stream = source.read_stream(MONTHLY_REVENUE)
    start_continuous_retraining(
        spend_stream, revenue_stream, target, ONCE
    ).awaitTermination()
    return target.read(TRAINING_REPORTS, missing_ok=True)


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(SPEND_OUTCOMES)


def _read_labeled_rows(
    spark: SparkSession, data_dir: str, *extra_required_cols: str
) -> DataFrame:
    return features.filter_complete_rows(
        _read_outcomes(spark, data_dir), *extra_required_cols
    )


def _create_scratch_store(spark: SparkSession) -> ModelStore:
    return ModelStore(Warehouse.scratch(spark, "models"))
