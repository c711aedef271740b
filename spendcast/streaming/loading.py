"""Streaming ingestion of CSV files. The only state is the load history, which is shared with batch loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.jobs.loading import Feed, load_files, load_folder
from spendcast.jobs.refresh import refresh_from_corrected_files
from spendcast.session import new_working_dir
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming.runner import REFRESH_INTERVAL, resolve_checkpoint_path, start


def start_delivery_ingestion(
    deliveries: DataFrame,
    feed: Feed,
    target: Warehouse,
    trigger_interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Ingest each delivered file exactly once. If the feed's table is recreated, all files are reloaded."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_files(batch_df, feed, target)

    if not target.exists(feed.table):
        target.create(feed.table)
    stream_name = f"{feed.history.name}-{target.generation(feed.table)}"
    return start(
        deliveries,
        write_batch,
        resolve_checkpoint_path(stream_name, [deliveries], target),
        trigger_interval,
    )


def start_folder_polling(
    folder: str,
    feed: Feed,
    target: Warehouse,
    trigger_interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Poll a folder on each trigger and load new files. Unlike a file stream, this detects files modified in place."""

    def poll_folder(_batch_df: DataFrame, _batch_id: int) -> None:
        load_folder(folder, feed, target)

    rate_stream = (
        target.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(
        rate_stream,
        poll_folder,
        new_working_dir(target.spark, "ticks"),
        trigger_interval,
    )


def start_file_correction_stream(
    spend_files: DataFrame,
    revenue_files: DataFrame,
    target: Warehouse,
    trigger_interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Update both monthly tables as files arrive, matching a full rebuild from the latest valid file for each path."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        refresh_from_corrected_files(
            batch_df.filter("is_spend"), batch_df.filter("NOT is_spend"), target
        )

    spend = spend_files.withColumn("is_spend", F.lit(True))
    revenue = revenue_files.withColumn("is_spend", F.lit(False))
    all_files = spend.unionByName(revenue)
    return start(
        all_files,
        write_batch,
        resolve_checkpoint_path(
            "corrected_files", [spend_files, revenue_files], target
        ),
        trigger_interval,
    )
