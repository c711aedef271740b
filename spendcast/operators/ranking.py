"""Global row numbering without moving all rows to a single partition.

The rows are range-partitioned. Each partition numbers its own rows, offset by the row count of all preceding
partitions, so only one count per partition is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.session import checkpoint_reliably

# monotonically_increasing_id stores the row offset in this many low bits, and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def with_sort_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort the rows and add `sort_position`, a 1-based global row number."""
    # A sort samples its partition bounds at random, so checkpoint to count and number over the same partitions.
    sorted_df = checkpoint_reliably(
        df.orderBy(*order_by).withColumn("place", F.monotonically_increasing_id())
    )
    partition_sizes = count_rows_per_partition(
        sorted_df, F.shiftright("place", _ROW_OFFSET_BITS)
    )
    return sorted_df.withColumn(
        "sort_position", rank_from_monotonic_id("place", partition_sizes) + 1
    ).drop("place")


def count_rows_per_partition(df: DataFrame, partition_id: Column) -> list[int]:
    """Return the row count for each `partition_id`, from 0 to the highest ID present."""
    counts = dict(df.groupBy(partition_id).count().collect())
    return [counts.get(index, 0) for index in range(max(counts, default=0) + 1)]


def rank_from_monotonic_id(id_column: str, partition_sizes: Sequence[int]) -> Column:
    """Convert a column of `monotonically_increasing_id` values to consecutive 0-based ranks."""
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(partition_sizes, initial=0)
    )
    partition_id = f"int(shiftright({id_column}, {_ROW_OFFSET_BITS}))"
    return F.expr(
        f"get(array({offsets}), {partition_id}) + ({id_column} & {2**_ROW_OFFSET_BITS - 1})"
    )
