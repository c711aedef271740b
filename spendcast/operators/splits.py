"""Deterministic train/test splits and cross-validation folds based only on row keys.

`randomSplit` returns different rows when the partitioning changes. The MD5 digest of '<seed>:<key>' is the same on
every cluster and in every engine, and a retried task produces the same split. Keys must be unique and non-null.
"""

import math
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.ranking import count_rows_per_partition, rank_from_monotonic_id
from spendcast.operators.skew import with_duplicate_index
from spendcast.session import shuffle_partitions

TRAIN = "train"
TEST = "test"

FOLDS = 10
TEST_PERCENT = 20
WEIGHTED_SEED = 0
EXACT_SEED = 42

# Avoid spreading a small table, such as the monthly features, over every task of a large cluster.
_MIN_ROWS_PER_TASK = 25_000
_MIN_TASKS = 4


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add a `row_id` column if missing, derived from each row's values rather than its position."""
    if "row_id" in rows.columns:
        return rows
    return (
        with_duplicate_index(rows)
        .withColumn("row_id", F.xxhash64(*sorted(rows.columns), "copy"))
        .drop("copy")
    )


def split_weighted(
    rows: DataFrame,
    key: str = "row_id",
    test_percent: int = TEST_PERCENT,
    seed: int = WEIGHTED_SEED,
) -> DataFrame:
    """Add `split_name`, holding out about `test_percent` of rows. Adding or removing rows never reassigns others."""
    is_train = _leading_bits(_digest(key, seed)) % 100 < 100 - test_percent
    return rows.withColumn("split_name", F.when(is_train, TRAIN).otherwise(TEST))


def split_weighted_into_folds(
    rows: DataFrame,
    key: str = "row_id",
    folds: int = FOLDS,
    test_percent: int = TEST_PERCENT,
    seed: int = WEIGHTED_SEED,
) -> DataFrame:
    """Split like `split_weighted`, and assign the training rows to equal-sized folds round-robin in digest order."""
    is_train = F.col("split_name") == TRAIN
    ranked, _ = _rank_by_digest(
        split_weighted(rows, key, test_percent, seed), key, seed, among=is_train
    )
    return ranked.withColumn("fold", (F.col("rank") % folds).cast("int")).drop("rank")


def split_into_hashed_folds(
    rows: DataFrame,
    key: str = "row_id",
    folds: int = FOLDS,
    test_percent: int = TEST_PERCENT,
    seed: int = WEIGHTED_SEED,
) -> DataFrame:
    """Split like `split_weighted`, and derive folds from other hash digits. Avoids a sort, but fold sizes may vary."""
    fold = (F.floor(_leading_bits(_digest(key, seed)) / 100) % folds).cast("int")
    return split_weighted(rows, key, test_percent, seed).withColumn(
        "fold", F.when(F.col("split_name") == TRAIN, fold)
    )


def split_exact(
    rows: DataFrame,
    key: str = "row_id",
    folds: int = FOLDS,
    test_percent: int = TEST_PERCENT,
    seed: int = EXACT_SEED,
) -> DataFrame:
    """Add `split_name`, holding out exactly `test_percent` (rounded up), and a round-robin `fold` for training rows."""
    ranked, row_count = _rank_by_digest(rows, key, seed, among=F.lit(True))
    training_rank = F.col("rank") - (row_count * test_percent + 99) // 100
    return ranked.withColumns(
        {
            "split_name": F.when(training_rank >= 0, TRAIN).otherwise(TEST),
            "fold": F.when(training_rank >= 0, training_rank % folds).cast("int"),
        }
    ).drop("rank")


def _digest(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def _leading_bits(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def _rank_by_digest(
    rows: DataFrame, key: str, seed: int, among: Column
) -> tuple[DataFrame, int]:
    """Add a 0-based `rank` in digest order for rows matching `among`, null otherwise. Also return the match count.

    Digests are uniformly distributed, so equal-width range buckets are balanced. Unlike a global sort, this needs
    neither sampling nor a checkpoint, and the counts come from a scan that reads only what is needed to get the keys.
    """
    num_buckets = shuffle_partitions(rows.sparkSession)
    bucket = F.shiftright(_leading_bits(_digest(key, seed)) * num_buckets, 32)
    bucket_sizes = count_rows_per_partition(rows.filter(among), bucket)
    buckets_per_task = math.ceil(
        num_buckets / max(sum(bucket_sizes) // _MIN_ROWS_PER_TASK, _MIN_TASKS)
    )
    partition_sizes = [sum(batch) for batch in batched(bucket_sizes, buckets_per_task)]
    sorted_df = (
        rows.withColumns(
            {"digest": F.when(among, F.unhex(_digest(key, seed))), "slice": bucket}
        )
        .repartitionById(
            math.ceil(num_buckets / buckets_per_task),
            (F.col("slice") / buckets_per_task).cast("int"),
        )
        .sortWithinPartitions(F.asc_nulls_last("digest"), key)
        .withColumn("place", F.monotonically_increasing_id())
    )
    rank = F.when(
        F.col("digest").isNotNull(), rank_from_monotonic_id("place", partition_sizes)
    )
    return sorted_df.withColumn("rank", rank).drop("digest", "slice", "place"), sum(
        bucket_sizes
    )
