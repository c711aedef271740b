"""Approximate quantiles and distinct counts using mergeable sketches.

Every input partition produces one sketch per group, which on a large table is far too many for one task to merge.
Aggregation therefore runs in two stages: build sketches per `merge_share` bucket, then merge the buckets.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MERGE_BUCKETS = 64

# Quantile rank error is at most 1 in 4,000 with 99% confidence. Distinct counts have a standard error of about 0.8%.
_QUANTILE_SKETCH_SIZE = 12_000
_DISTINCT_SKETCH_BITS = 14


def merge_share() -> Column:
    """Return a salt key that distributes the input partitions across `MERGE_BUCKETS` merge tasks."""
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("merge_share")


def quantile_sketch(value: Column) -> Column:
    """Aggregate: a KLL sketch of the values as doubles."""
    return F.kll_sketch_agg_double(value.cast("double"), _QUANTILE_SKETCH_SIZE)


def merged_quantiles(sketch_col: str) -> dict[str, Column]:
    """Aggregate: estimates of the `QUANTILES` from a group's sketches. Each estimate is an actual input value."""
    merged = F.kll_merge_agg_double(sketch_col, _QUANTILE_SKETCH_SIZE)
    return {
        name: F.kll_sketch_get_quantile_double(merged, F.lit(rank))
        for name, rank in QUANTILES.items()
    }


def distinct_sketch(value_col: str) -> Column:
    """Aggregate: a HyperLogLog sketch. Values are hashed first because the sketch would skip empty strings."""
    return F.hll_sketch_agg(F.xxhash64(value_col), _DISTINCT_SKETCH_BITS)


def merged_distinct_count(sketch_col: str) -> Column:
    """Aggregate: the approximate distinct count from a group's sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
