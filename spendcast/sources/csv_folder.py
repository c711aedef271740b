"""Read a directory of CSV files as a table of deliveries.

Spark's built-in file sources silently skip empty files and names starting with `_` or `.`, but a load must account for
every file. Tasks therefore list and read the directory directly through Arrow file systems. Files are split into byte
ranges and read in parallel; compressed files (gz, bz2, zst, lz4) are each decompressed by a single task.

`file_path` is relative to the directory, `arrived_at` is the modification time, and a change in modification time or
size produces a new `delivery_id`. Files must not change during a load.
"""

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.operators.csv_files import DELIVERY_KEY
from spendcast.session import checkpoint_reliably, shuffle_partitions
from spendcast.sources import storage

BYTES_PER_BLOCK = 2 << 20

_LISTING_SCHEMA = "file_path string, is_folder boolean, size bigint, modified_ns bigint"
_BLOCK_SCHEMA = "delivery_id bigint, file_path string, arrived_at timestamp_ntz, lines_before bigint, block binary"
_COMPRESSED_FILE_PATTERN = r"\.(?:gz|bz2|zst|lz4)$"
# Hidden files count as deliveries only if they are CSV; the rest are markers, checksums and in-progress uploads.
_HIDDEN = r"(?:^|/)[_.]"
_CSV_NAME = rf"(?i:\.csv)(?:$|{_COMPRESSED_FILE_PATTERN})"
_STAGING_DIR_PATTERN = r"(?:^|/)(?:_temporary|\.spark-staging[^/]*)$"
# A task can't know how many lines precede its split, so `lines_before` reserves this many per preceding block.
_LINE_NUMBER_STRIDE = 1 << 32
# Sentinel content for a binary or corrupt file. It is invalid UTF-8, which causes the file to be rejected.
_UNREADABLE_MARKER = b"\xff"


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List `folder` recursively and return one delivery per file, with `folder` and `size` instead of `csv_text`."""
    if storage.is_file(spark, folder) or not storage.exists(spark, folder):
        raise NotADirectoryError(f"{folder} must be a folder, not a file or a pattern")
    folder, schema = storage.qualify_path(spark, folder), to_arrow_schema(
        StructType.fromDDL(_LISTING_SCHEMA)
    )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = storage.resolve_arrow_path(folder)
        for subdir in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            infos = file_system.get_file_info(fs.FileSelector(f"{root}/{subdir}"))
            rows = [
                (
                    info.path[len(root) :].lstrip("/"),
                    not info.is_file,
                    info.size,
                    info.mtime_ns,
                )
                for info in infos
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    dirs_df = spark.sql("SELECT '' AS file_path")
    listing_df = None
    while num_dirs := dirs_df.count():
        # AQE would coalesce such a small DataFrame into one partition, however many files the directories contain.
        num_partitions = min(num_dirs, spark.sparkContext.defaultParallelism)
        entries_df = checkpoint_reliably(
            dirs_df.repartition(num_partitions).mapInArrow(
                list_entries, _LISTING_SCHEMA
            )
        )
        listing_df = entries_df if listing_df is None else listing_df.union(entries_df)
        dirs_df = entries_df.where(
            F.col("is_folder") & ~F.col("file_path").rlike(_STAGING_DIR_PATTERN)
        )
    path = F.col("file_path")
    return listing_df.where(
        ~F.col("is_folder") & (~path.rlike(_HIDDEN) | path.rlike(_CSV_NAME))
    ).select(
        F.xxhash64(path, "modified_ns", "size").alias("delivery_id"),
        path,
        F.expr(
            "timestampadd(MICROSECOND, modified_ns DIV 1000, TIMESTAMP_NTZ '1970-01-01')"
        ).alias("arrived_at"),
        F.lit(folder).alias("folder"),
        "size",
    )


def read_blocks(
    deliveries: DataFrame, bytes_per_block: int = BYTES_PER_BLOCK
) -> DataFrame:
    """Read the delivered files as line-aligned blocks, like `csv_files.split_into_blocks`."""
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_cache, buffer, buffered_bytes = {}, [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            if split["folder"] not in root_cache:
                root_cache[split["folder"]] = storage.resolve_arrow_path(
                    split["folder"]
                )
            file_system, root = root_cache[split["folder"]]
            for block_index, block in _read_file_blocks(
                file_system,
                f"{root}/{split['file_path']}",
                split["number"],
                bytes_per_block,
            ):
                buffer.append(
                    split
                    | {
                        "lines_before": block_index * _LINE_NUMBER_STRIDE,
                        "block": block,
                    }
                )
                buffered_bytes += len(block) + len(split["file_path"])
                if buffered_bytes >= BYTES_PER_BLOCK:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    last_index = F.when(
        F.col("file_path").rlike(_COMPRESSED_FILE_PATTERN), 0
    ).otherwise(F.expr(f"size DIV {bytes_per_block}"))
    splits_df = deliveries.withColumn(
        "number", F.explode(F.sequence(F.lit(0), last_index))
    )
    # Set the partition count explicitly, because AQE would base it on the split metadata rather than the file sizes.
    num_partitions = shuffle_partitions(deliveries.sparkSession)
    blocks_df = splits_df.repartition(num_partitions, "file_path", "number").mapInArrow(
        read_partition, _BLOCK_SCHEMA
    )
    return blocks_df.withColumn("block", F.col("block").cast("string"))


def with_contiguous_line_numbers(
    lines_df: DataFrame, blocks_df: DataFrame
) -> DataFrame:
    """Convert sparse `line_no` values from `read_blocks` to actual line numbers using cumulative block line counts."""
    preceding_window = (
        Window.partitionBy(*DELIVERY_KEY)
        .orderBy("lines_before")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = blocks_df.select(
        *DELIVERY_KEY,
        "lines_before",
        F.regexp_count("block", F.lit("\n")).alias("lines"),
    )
    offsets_df = counts_df.select(
        *DELIVERY_KEY,
        "lines_before",
        F.zeroifnull(F.sum("lines").over(preceding_window)).alias("truly_before"),
    )
    return (
        lines_df.withColumn(
            "lines_before", F.expr(f"line_no - line_no % {_LINE_NUMBER_STRIDE}")
        )
        .join(offsets_df, [*DELIVERY_KEY, "lines_before"])
        .withColumn("line_no", F.expr("line_no - lines_before + truly_before"))
        .select(*lines_df.columns)
    )


def _read_file_blocks(
    file_system: fs.FileSystem, path: str, block_index: int, block_size: int
) -> Iterator[tuple[int, bytes]]:
    """Yield (index, block) pairs for one split, or for the whole file if it is compressed."""
    if re.search(_COMPRESSED_FILE_PATTERN, path):
        blocks = _read_compressed_blocks(file_system, path, block_size)
    else:
        blocks = [
            (
                block_index,
                _read_split(file_system, path, block_index * block_size, block_size),
            )
        ]
    for block_index, block in blocks:
        # Any header text is allowed, but a NUL byte indicates an archive, a spreadsheet or UTF-16.
        is_binary = block_index == 0 and b"\0" in block.partition(b"\n")[0]
        yield (
            (block_index + 1, _UNREADABLE_MARKER)
            if is_binary or block is _UNREADABLE_MARKER
            else (block_index, block)
        )


def _read_split(
    file_system: fs.FileSystem, path: str, start: int, block_size: int
) -> bytes:
    with io.BufferedReader(file_system.open_input_file(path)) as file:
        if start:
            file.seek(start - 1)
            file.readline()
        return _read_whole_lines(file, start + block_size - file.tell())


def _read_compressed_blocks(
    file_system: fs.FileSystem, path: str, block_size: int
) -> Iterator[tuple[int, bytes]]:
    with io.BufferedReader(file_system.open_input_stream(path)) as file:
        try:
            yield 0, _read_whole_lines(file, block_size)
            yield from enumerate(
                iter(lambda: _read_whole_lines(file, block_size), b""), start=1
            )
        except OSError as error:
            # Only decompression errors indicate a corrupt file. Others, such as a lost connection, must fail the task.
            if not re.search("compress|zlib", str(error), re.IGNORECASE):
                raise
            yield 0, _UNREADABLE_MARKER


def _read_whole_lines(file: io.BufferedReader, num_bytes: int) -> bytes:
    block = file.read(max(num_bytes, 0))
    return block + file.readline() if block and not block.endswith(b"\n") else block
