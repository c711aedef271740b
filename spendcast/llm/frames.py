"""Column and join helpers that handle arbitrary input columns, duplicate rows and skewed keys."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.skew import find_skewed_keys

DOCUMENT_KEY = ("doc_id", "text_key")
MAX_BROADCAST_ROWS = 500_000


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with any input column."""
    return (
        f"_work_{uuid.uuid4().hex.translate(str.maketrans('0123456789', 'ghijklmnop'))}"
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator, so the optimizer can't inline it into later filters and projections."""
    return rows.withColumn(name, F.explode(F.array(value)))


def flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def with_backup_columns(rows: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Copy each column to a temporary name so it can't be overwritten. Also return expressions to restore them."""
    backup_names = {name: temp_column_name() for name in rows.columns}
    backup_df = rows.select(
        "*",
        *(
            F.col(f"`{name.replace('`', '``')}`").alias(backup)
            for name, backup in backup_names.items()
        ),
    )
    return backup_df, {
        name: F.col(backup).alias(name) for name, backup in backup_names.items()
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_key` and `text`. The first two identify a document even if ids are null or reused."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )


def join_by_document(
    docs: DataFrame, results: DataFrame, how: str = "left", text_key: str | None = None
) -> DataFrame:
    """Join results that have one row per `DOCUMENT_KEY` back to their source documents.

    `text_key` names a column with a precomputed hash of each text, so upstream joins don't have to carry the texts.
    """
    left_key = temp_column_name()
    right_id = temp_column_name()
    right_key = temp_column_name()
    result_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
    results = results.withColumnsRenamed({"doc_id": right_id, "text_key": right_key})
    join_condition = F.col("doc_id").eqNullSafe(F.col(right_id)) & (
        F.col(left_key) == F.col(right_key)
    )
    keyed_df = docs.withColumn(
        left_key, F.col(text_key) if text_key else F.xxhash64("text")
    ).drop(*result_cols)
    return keyed_df.join(results, join_condition, how).drop(
        left_key, right_id, right_key
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if there are at most `max_rows` rows.

    This triggers a count, so the input should be narrow and checkpointed.
    """
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def look_up(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two narrow, checkpointed tables, using a broadcast join if `lookup_df` is small and a salted join if not."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, find_skewed_keys(rows, key), how)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, crowded: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the skewed keys of `rows` so that none overloads a task.

    `crowded` lists the skewed join keys, fewer than there are tasks, and their number of salt buckets (`pieces`). The
    rows of a skewed key are spread over its buckets, and its matching rows in `lookup_df` are replicated to each one.
    """
    join_key = crowded.columns[0]
    skewed_keys = crowded.toArrow()
    if not skewed_keys.num_rows:
        return rows.join(lookup_df, join_key, how)
    salt_col = temp_column_name()
    crowded = F.broadcast(
        rows.sparkSession.createDataFrame(skewed_keys).toDF(join_key, salt_col)
    )
    num_buckets = F.coalesce(salt_col, F.lit(1))
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), num_buckets)
    salted_df = rows.join(crowded, join_key, "left").withColumn(salt_col, salt)
    replicated_df = lookup_df.join(crowded, join_key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [join_key, salt_col], how).drop(salt_col)
