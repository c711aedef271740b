"""SQL expressions for array columns, designed to avoid quadratic run time on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlined in a lambda, it would be re-evaluated for every element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers in [0, `count`), or an empty array if `count` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array()
    )


def total(values: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan (e.g. running sum or maximum) in log2(n) passes, doubling the stride in each."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            index_range(F.ceil(F.log2(F.size(arr)))), arr, scan_step
        ),
    )
