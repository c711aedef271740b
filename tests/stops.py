"""Fault injection helpers for testing how a job recovers from a partial run."""

from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendcast.sources import storage
from spendcast.sources.warehouse import Warehouse

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


def run_with_failing_write(job: Callable[[], object], write_number: int) -> bool:
    """Run a job and fail its nth write after that write has started. Return whether the failure was triggered."""
    original_writer = storage.writer
    write_counter = count(1)

    def failing_writer(df: DataFrame) -> DataFrameWriter:
        if next(write_counter) == write_number:
            failing_df = (
                df.sparkSession.range(1)
                .filter(f"assert_true(id < 0, '{_INJECTED_FAILURE_MESSAGE}') IS NULL")
                .drop("id")
            )
            df = df.unionByName(failing_df, allowMissingColumns=True)
        return original_writer(df)

    with patch.object(storage, "writer", failing_writer):
        try:
            job()
        except (PySparkException, Py4JJavaError) as error:
            if _INJECTED_FAILURE_MESSAGE not in str(error):
                raise
            return True
    assert next(write_counter) <= write_number, "the job hid a failed write"
    return False


def run_without_publishing(job: Callable[[], object]) -> None:
    """Run a job and fail it after all files of its first write are complete, but before they are published."""
    with patch.object(
        storage, "publish", side_effect=RuntimeError(_INJECTED_FAILURE_MESSAGE)
    ), pytest.raises(RuntimeError, match=_INJECTED_FAILURE_MESSAGE):
        job()


def run_without_committing(start_stream: Callable[[], StreamingQuery]) -> None:
    """Run a stream and fail it between writing and committing a micro-batch, so Spark replays the batch on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(
        writer: DataStreamWriter, write_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        def write_then_fail(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(batch_df, batch_id)
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

        return original_foreach_batch(writer, write_then_fail)

    with patch.object(
        DataStreamWriter, "foreachBatch", failing_foreach_batch
    ), pytest.raises(PySparkException, match=_INJECTED_FAILURE_MESSAGE):
        start_stream().awaitTermination()


def inject_failure_at_each_write(
    spark: SparkSession,
    base_dir: Path,
    job: Callable[[Warehouse], object],
    prepare: Callable[[Warehouse], object] = lambda warehouse: None,
) -> Iterator[Warehouse]:
    """For each write in the job, prepare a fresh warehouse, fail that write and yield the resulting warehouse."""
    for write_number in count(1):
        warehouse = Warehouse(spark, str(base_dir / f"stop-{write_number}"))
        prepare(warehouse)
        if not run_with_failing_write(lambda: job(warehouse), write_number):
            assert write_number > 1, "the job wrote nothing"
            return
        yield warehouse
