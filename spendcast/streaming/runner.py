"""Helpers for starting streaming queries with a `foreachBatch` sink."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendcast.session import SHUFFLE_PARTITIONS_SETTING, shuffle_partitions
from spendcast.sources import storage
from spendcast.sources.tables import Table
from spendcast.sources.warehouse import Warehouse, get_stream_generation

# Default trigger intervals for refreshing tables and retraining models.
REFRESH_INTERVAL = "3 minutes"
RETRAINING_INTERVAL = "5 minutes"

# Pass as the trigger interval to process all available data and then stop (`availableNow`).
ONCE = None

_MONTHLY_SHUFFLE_PARTITIONS = 8

BatchWriter = Callable[[DataFrame, int], None]


def resolve_checkpoint_path(
    stream_name: str,
    sources: Sequence[DataFrame],
    target: Warehouse,
    tables_to_reset: Sequence[Table] = (),
) -> str:
    """Return the stream's checkpoint location, which is specific to the generation of each source table.

    Overwriting a source gives the stream a new checkpoint, so it restarts from the beginning. Whenever the checkpoint
    is new, `tables_to_reset` are truncated.
    """
    path = target.checkpoint_path(
        "-".join(
            [stream_name, *(str(get_stream_generation(source)) for source in sources)]
        )
    )
    if not storage.exists(target.spark, path):
        for table in filter(target.exists, tables_to_reset):
            target.create(table)
    return path


def start(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the stream, or resume it from its checkpoint."""
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )


def start_monthly_aggregation(
    totals: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a monthly aggregation in complete output mode, with a capped number of shuffle partitions.

    A query has one state store per shuffle partition, fixed when it first starts. A few hundred rows don't need the
    thousands of partitions used on a large cluster, each of which would write a file per batch.
    """
    spark = totals.sparkSession
    original_partitions = shuffle_partitions(spark)
    spark.conf.set(
        SHUFFLE_PARTITIONS_SETTING,
        min(original_partitions, _MONTHLY_SHUFFLE_PARTITIONS),
    )
    try:
        return start(totals, write_batch, checkpoint, trigger_interval, "complete")
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, original_partitions)
