"""Tree ensembles trained with MLlib and compiled to SQL expressions that score each text's array of candidates.

Training rows have `features`, an array of doubles, and a boolean `label`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.session import checkpoint_reliably

MAX_TRAINING_ROWS = 200_000

_SEED = 0
_CALIBRATION_MODULUS = 4


@dataclass(frozen=True)
class TreeModel:
    """A model as two SQL expressions: `raw` scores `candidate.features`, and `probability` calibrates that score.

    `probability` refers to the score by the name `raw`. Both are plain strings, so a model can be persisted to a table
    or file and reused without MLlib.
    """

    raw: str
    probability: str = "raw"

    def probabilities(self, candidates_col: str) -> Column:
        """Return a probability for each element of the named array column."""
        return F.expr(
            f"transform(transform({candidates_col}, candidate -> {self.raw}), raw -> {self.probability})"
        )


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into an array of doubles, replacing nulls with 0."""
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def fit_forest(
    labeled_df: DataFrame,
    num_trees: int,
    max_depth: int,
    max_rows: int = MAX_TRAINING_ROWS,
) -> TreeModel:
    """Fit a random forest on at most `max_rows` rows. The probability is the fraction of trees predicting positive."""
    forest = RandomForestClassifier(
        featuresCol="vector",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        seed=_SEED,
    ).fit(_sample_training_rows(labeled_df, max_rows))
    return TreeModel(
        f"({' + '.join(_tree_to_sql(tree.toDebugString) for tree in forest.trees)}) / {num_trees}"
    )


def fit_boosted_trees(
    labeled_df: DataFrame,
    num_trees: int,
    max_depth: int,
    max_rows: int = MAX_TRAINING_ROWS,
) -> TreeModel:
    """Fit gradient-boosted trees on 75% of at most `max_rows` rows, holding out the rest for isotonic calibration."""
    sample_df = _sample_training_rows(labeled_df, max_rows)
    is_holdout = F.pmod(F.xxhash64("row"), F.lit(_CALIBRATION_MODULUS)) == 0
    gbt = GBTClassifier(
        featuresCol="vector",
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=3,
    )
    gbt_model = gbt.setSeed(_SEED).fit(sample_df.filter(~is_holdout))
    weighted_trees = zip(gbt_model.treeWeights, gbt_model.trees)
    terms = (
        f"{weight!r}D * {_tree_to_sql(tree.toDebugString)}"
        for weight, tree in weighted_trees
    )
    raw_score_sql = " + ".join(terms)
    holdout_df = sample_df.filter(is_holdout).withColumn(
        "candidates", F.array(F.struct("features"))
    )
    scored_df = holdout_df.select(
        "label", TreeModel(raw_score_sql).probabilities("candidates")[0].alias("raw")
    )
    calibrator = IsotonicRegression(featuresCol="raw").fit(scored_df)
    points = zip(
        calibrator.boundaries.toArray().tolist(),
        calibrator.predictions.toArray().tolist(),
    )
    return TreeModel(raw_score_sql, _piecewise_linear_sql(list(points)))


def _sample_training_rows(labeled_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample rows deterministically by a hash of all columns, so the model doesn't depend on the partitioning."""
    hashed_df = (
        labeled_df.dropna(subset="label")
        .select(F.xxhash64("*").alias("draw"), "features", "label")
        .distinct()
    )
    sample_df = checkpoint_reliably(
        hashed_df.orderBy("draw")
        .limit(max_rows)
        .select(
            "features",
            array_to_vector("features").alias("vector"),
            F.col("label").cast("double"),
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    if tuple(sample_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("Training needs both true and false examples")
    return sample_df


def _tree_to_sql(debug_string: str) -> str:
    """Convert an MLlib tree's debug string to a SQL expression.

    The string has a header line followed by lines like `If (feature 3 <= 0.5)`, `Else (...)` and `Predict: 1.0`.
    """

    def parse_node(lines: Iterator[str]) -> str:
        tokens = next(lines).strip(" )").split()
        if tokens[0] == "Predict:":
            return f"{tokens[1]}D"
        left = parse_node(lines)
        _ = next(lines)
        right = parse_node(lines)
        return f"if(candidate.features[{tokens[2]}] <= {tokens[4]}D, {left}, {right})"

    return parse_node(iter(debug_string.splitlines()[1:]))


def _piecewise_linear_sql(points: list[tuple[float, float]]) -> str:
    """Build SQL that interpolates linearly between the points and clamps to the endpoint values outside their range."""
    if not points:
        raise ValueError("There are too few examples to calibrate on")
    clauses = (
        f"WHEN raw <= {x2!r}D THEN {y1!r}D + (raw - {x1!r}D) * {(y2 - y1) / (x2 - x1)!r}D"
        for (x1, y1), (x2, y2) in pairwise(points)
    )
    return f"CASE WHEN raw <= {points[0][0]!r}D THEN {points[0][1]!r}D {' '.join(clauses)} ELSE {points[-1][1]!r}D END"
