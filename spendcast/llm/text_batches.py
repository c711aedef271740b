"""Helpers for processing texts in size-bounded Arrow slices, and for vectorized word splitting."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.llm.frames import temp_column_name, flatten_struct
from spendcast.llm.hashing import hash_ranges

WHITESPACE = b" \t\n\x0b\x0c\r"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPACE = ord(" ")

ColumnBatch = dict[str, np.ndarray | pa.Array | list]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `BATCH_BYTES` unless the session already sets a limit. Spark's default suits narrow rows."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory at the end of a task. An executor's idle Python workers would otherwise each retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_text_results(
    docs: DataFrame,
    compute_columns: Callable[[pa.Array], ColumnBatch],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute_columns` to each slice of the `text` column and add the resulting columns, declared by `ddl`."""
    limit_arrow_batch_size(docs.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def text_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = (
            compute_columns(texts[rows])
            for texts in batches
            for rows in _iter_row_slices(texts, slice_bytes)
        )
        return (
            batch.to_struct_array() for batch in _to_record_batches(results, schema)
        )

    # Mark the UDF nondeterministic so it runs once no matter how many filters use its results. It is pruned if unused.
    temp_col = temp_column_name()
    return flatten_struct(
        docs.withColumn(temp_col, text_results.asNondeterministic()("text")), temp_col
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's record batches and return its output as a DataFrame with schema `ddl`."""
    limit_arrow_batch_size(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)
    return df.mapInArrow(lambda batches: _to_record_batches(func(batches), schema), ddl)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with at most `slice_bytes` of text, excluding their last row."""
    for batch in batches:
        yield from (
            batch[rows] for rows in _iter_row_slices(batch["text"], slice_bytes)
        )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its value offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over `values`, split at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive run lengths, return each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in `data` with ASCII letters lowercased and one space after each word.

    Word i starts at byte `starts[i]`. Text t covers word indices `first[t]` to `first[t + 1]`, end exclusive.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split texts on the given ASCII separators, which must include the space character."""
        raw_bytes, offsets = flatten_bytes(texts)
        translation = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = np.frombuffer(
            np.insert(raw_bytes, offsets[1:], _SPACE).tobytes().translate(translation),
            np.uint8,
        )
        keep_mask = data != _SPACE
        ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[ends] = True
        data = data[keep_mask]
        starts = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        return cls(
            data, starts, np.searchsorted(ends, offsets + np.arange(len(offsets)))
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self, first_word_idx: np.ndarray, sizes: int | np.ndarray) -> np.ndarray:
        """Return the XXH64 hash of each space-joined word n-gram. Sizes must be at least 1."""
        return hash_ranges(
            self.data,
            self.starts[first_word_idx],
            self.starts[first_word_idx + sizes] - 1,
        )

    def phrases(self, first_word_idx: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return space-joined word n-grams as a binary array. Sizes must be at least 1."""
        phrase_starts = self.starts[first_word_idx]
        lengths = self.starts[first_word_idx + sizes] - 1 - phrase_starts
        phrase_idx, positions = enumerate_runs(lengths)
        return to_binary_array(
            self.data[phrase_starts[phrase_idx] + positions], sizes_to_offsets(lengths)
        )


def _to_record_batches(
    column_batches: Iterable[ColumnBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    yield from (pa.record_batch(columns, schema=schema) for columns in column_batches)
    release_memory()


def _iter_row_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    _, offsets = flatten_bytes(texts)
    _, start_rows = np.unique(offsets[:-1] // slice_bytes, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*start_rows.tolist(), len(texts)])
    )
