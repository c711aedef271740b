"""Per-key operations for skewed data, where a single key may hold a large share of all rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.session import checkpoint_reliably, shuffle_partitions

SKEW_ROW_THRESHOLD = 100_000
COUNTED_ROWS_PER_TASK = 2_000_000

_SPLITS_PER_TASK = 4
_HASH_BUCKETS = 1 << 15


def find_skewed_keys(df: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """Return the non-null keys with more rows than the per-task average, with each key's split count in `pieces`.

    There are fewer such keys than `tasks`, which defaults to the shuffle partition count, so the result is safe to
    broadcast or collect. It only guides partitioning and never changes query results.
    """
    avg_task_rows = max(df.count(), 1) / (tasks or shuffle_partitions(df.sparkSession))
    splits = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.ceil(F.count("*") / avg_task_rows).alias("pieces"))
    )
    return splits.filter(F.col("pieces") > 1)


def count_duplicates(
    df: DataFrame, rows_per_task: int = COUNTED_ROWS_PER_TASK
) -> DataFrame:
    """Return each distinct row with its count in `copies`, for a table in which most rows may be unique.

    A plain groupBy holds all distinct rows of an input split, and a highly compressed split has very many. To avoid
    that, the rows are first repartitioned, with the partition count scaled to the row count. Only skewed hash buckets
    are pre-aggregated before the shuffle, so that a heavily duplicated row never overloads a single task.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    skewed_buckets = [
        key
        for key, size in bucket_sizes.items()
        if size > total / _HASH_BUCKETS + SKEW_ROW_THRESHOLD
    ]
    tasks = max(
        math.ceil(total / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )

    def count_copies(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    if not skewed_buckets:
        return count_copies(df.repartition(tasks, *df.columns))
    is_skewed = bucket.isin(skewed_buckets)
    return count_copies(df.filter(~is_skewed).repartition(tasks, *df.columns)).union(
        count_copies(df.filter(is_skewed))
    )


def with_duplicate_index(
    df: DataFrame, piece_rows: int = SKEW_ROW_THRESHOLD
) -> DataFrame:
    """Add `copy`, a 0-based index among identical rows. Rows are counted, then exploded in chunks to avoid skew."""
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    chunks = counts.withColumn(
        "first_copy", F.expr(f"explode(sequence(0L, copies - 1, {piece_rows}L))")
    )
    duplicate_index = F.expr(
        f"explode(sequence(first_copy, least(first_copy + {piece_rows}, copies) - 1))"
    )
    return chunks.repartition(*df.columns, "first_copy").select(
        *df.columns, duplicate_index.alias("copy")
    )


def repartition_with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by low-cardinality `columns`, salting any group that is too large for a single task."""
    group_hash = F.xxhash64(*columns)
    sizes = dict(df.groupBy(group_hash).count().collect())
    max_rows = max(
        sum(sizes.values()) / (_SPLITS_PER_TASK * shuffle_partitions(df.sparkSession)),
        SKEW_ROW_THRESHOLD,
    )
    salt_counts = ", ".join(
        f"{key}L, {math.ceil(size / max_rows)}"
        for key, size in sizes.items()
        if size > max_rows
    )
    if not salt_counts:
        return df.hint("rebalance", *columns)
    salt = F.pmod(
        F.hash(*df.columns, F.spark_partition_id()),
        F.expr(f"map({salt_counts})")[group_hash],
    )
    return df.withColumn("salt", salt).hint("rebalance", *columns, "salt").drop("salt")


def last_non_null(column: str, order_by: Sequence[str]) -> Column:
    """Aggregate to a column's last non-null value by `order_by`. Unlike a window, this reduces before the shuffle."""
    return F.max_by(
        column, F.when(F.col(column).isNotNull(), F.struct(*order_by))
    ).alias(column)


def forward_fill(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    crowded: Sequence = (),
) -> DataFrame:
    """Replace each null in `columns` with the last preceding non-null value for the same key.

    Rows with the same key and `order_by` values must be exact duplicates, and are deduplicated.

    `crowded` lists the skewed keys. Their rows are range-partitioned into segments that are filled in parallel. Each
    segment's leading nulls are then filled with the last non-null values of the preceding segments.
    """
    is_skewed = F.col(key).isin(list(crowded)).eqNullSafe(True)
    # Deduplication and the window share a single shuffle by key.
    unskewed = _forward_fill_within_group(
        df.filter(~is_skewed).repartition(key).distinct(), [key], order_by, columns
    )
    if not crowded:
        return unskewed

    segmented = checkpoint_reliably(
        df.filter(is_skewed)
        .distinct()
        .repartitionByRange(key, *order_by)
        .withColumn("segment", F.spark_partition_id())
    )
    # Safe to broadcast: at most one row per skewed key plus one per shuffle partition.
    carryover = F.broadcast(
        _segment_carryover_values(segmented, key, order_by, columns)
    )
    filled = (
        _forward_fill_within_group(segmented, [key, "segment"], order_by, columns)
        .join(carryover, [key, "segment"])
        .withColumns({name: F.coalesce(name, f"inherited.{name}") for name in columns})
    )
    return unskewed.unionByName(filled.select(*df.columns))


def _forward_fill_within_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in columns}
    )


def _segment_carryover_values(
    segmented: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    last_values = segmented.groupBy(key, "segment").agg(
        *(last_non_null(name, order_by) for name in columns)
    )
    preceding_segments = (
        Window.partitionBy(key)
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    values = (
        F.last(name, ignorenulls=True).over(preceding_segments).alias(name)
        for name in columns
    )
    return last_values.select(key, "segment", F.struct(*values).alias("inherited"))
