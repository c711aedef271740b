"""Feature preparation and exploration, with channel spend as the features and revenue as the label."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.channels import SPEND_COLUMNS
from spendcast.functions.numeric import is_finite, has_multiple_values
from spendcast.regression.basis import DEGREE, LABEL, PolynomialBasis


def filter_complete_rows(
    df: DataFrame, *required_columns: str, features: Sequence[str] = SPEND_COLUMNS
) -> DataFrame:
    """Keep rows with a finite label and no nulls in `features` or `required_columns`."""
    not_null_sql = " AND ".join(
        f"`{name}` IS NOT NULL" for name in (*features, *required_columns)
    )
    return df.filter(not_null_sql).filter(is_finite(LABEL))


def with_polynomial_terms(
    df: DataFrame, features: Sequence[str] = SPEND_COLUMNS, degree: int = DEGREE
) -> DataFrame:
    """Replace the feature columns with their polynomial expansion up to `degree`, as doubles."""
    basis = PolynomialBasis.of_degree(degree, features)
    terms = (
        F.expr(sql).alias(name)
        for name, sql in zip(basis.names, basis.sql(), strict=True)
    )
    return df.select(*(name for name in df.columns if name not in features), *terms)


def standardize(df: DataFrame, columns: Sequence[str], learn_from: Column) -> DataFrame:
    """Standardize columns using the mean and population standard deviation of the rows matching `learn_from`.

    A column that is constant in those rows is only centered.
    """
    stat_exprs = (
        F.when(
            has_multiple_values(name), F.array(F.avg(name), F.stddev_pop(name))
        ).otherwise(F.array(F.min(name), F.lit(1.0)))
        for name in columns
    )
    column_stats = zip(
        columns, df.filter(learn_from).agg(*stat_exprs).first(), strict=True
    )
    return df.withColumns(
        {name: (F.col(name) - mean) / stddev for name, (mean, stddev) in column_stats}
    )


def correlations(
    df: DataFrame, columns: Sequence[str] = (*SPEND_COLUMNS, LABEL)
) -> DataFrame:
    """Compute the Pearson correlation of each column pair in a single scan; null if either column is constant."""
    pairs = (
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.count("*").alias("row_count"),
            F.when(
                has_multiple_values(a) & has_multiple_values(b),
                F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)),
            ).alias("correlation"),
        )
        for a, b in combinations(columns, 2)
    )
    return df.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))
