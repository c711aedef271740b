"""The revenue model as an MLlib pipeline, for teams that tune or serve models with MLlib."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression

from spendcast.channels import SPEND_COLUMNS
from spendcast.regression.basis import DEGREE, LABEL, PolynomialBasis
from spendcast.regression.model import RevenueModel


def feature_assembler(features: Sequence[str] = SPEND_COLUMNS) -> VectorAssembler:
    """Return the stage that assembles the feature columns, in order, into the vector column `features`."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def revenue_estimator(
    features: Sequence[str] = SPEND_COLUMNS, degree: int = DEGREE
) -> Pipeline:
    """Build a pipeline of vector assembly, polynomial expansion, standardization and linear regression."""
    expansion = PolynomialExpansion(
        degree=degree, inputCol="features", outputCol="terms"
    )
    scaler = StandardScaler(
        withMean=True, withStd=True, inputCol="terms", outputCol="scaled"
    )
    regression = LinearRegression(
        featuresCol="scaled",
        labelCol=LABEL,
        predictionCol="predicted_revenue",
        solver="normal",
    )
    return Pipeline(stages=[feature_assembler(features), expansion, scaler, regression])


def to_revenue_model(pipeline_model: PipelineModel) -> RevenueModel:
    """Convert a fitted `revenue_estimator` pipeline so it can be published, called from SQL and used in forecasts."""
    assembler, expansion, scaler, regression = pipeline_model.stages
    return RevenueModel(
        basis=PolynomialBasis.of_degree(
            expansion.getDegree(), assembler.getInputCols()
        ),
        intercept=regression.intercept,
        means=tuple(scaler.mean.toArray().tolist()),
        scales=tuple(std or 1.0 for std in scaler.std.toArray().tolist()),
        weights=tuple(regression.coefficients.toArray().tolist()),
    )
