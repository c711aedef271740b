"""Numeric helpers that handle NaN, infinity, division by zero and constant columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and both infinities. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(value) < math.inf


def round_to_bigint(value: Column) -> Column:
    """Round half away from zero to a bigint; a plain cast would truncate."""
    return F.round(value).cast("bigint")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division keeps only six decimal places. Division by zero returns null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the percent change from a baseline, rounded half to even to one decimal; null for a zero baseline."""
    return F.bround((F.try_divide(value, baseline) - 1) * 100, 1)


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: whether a column is non-constant. Avoids variance, which rounding error can make nonzero."""
    return F.min(value) < F.max(value)
