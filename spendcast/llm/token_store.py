"""Store token ids in raw binary shards, with an index for constant-time document lookup.

A store is a folder with three kinds of files. All binary data is little-endian.

- `shard-N.ids`: token ids only, 16-bit if the vocabulary fits and 32-bit otherwise. Read in shard order, the files
  contain all documents sorted by `doc_id`, so a training job can memory-map them directly.
- `index-N.mph`: the index for one hash bucket of keys. It contains an 8-byte length header, a serialized minimal
  perfect hash function, and one `SLOT_DTYPE` record per key. Slot fingerprints reject keys that aren't in the store.
- `store.json`: size metadata. It is written last, so a store without it is incomplete and cannot be opened.

Tasks write to a unique temporary file and then move it into place, so retries are idempotent. They access the folder
through Arrow file systems: local or mounted folders, HDFS, S3 and GCS.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.hashing import hash_ranges, mix64
from spendcast.llm.perfect_hash import PerfectHash
from spendcast.llm.text_batches import (
    BATCH_BYTES,
    ColumnBatch,
    to_binary_array,
    map_batches,
    sizes_to_offsets,
    iter_text_slices,
)
from spendcast.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary
from spendcast.operators.skew import find_skewed_keys
from spendcast.session import checkpoint_reliably, create_literal_df
from spendcast.sources import storage

# `offset` is a document's token offset within its shard, and `start` is its token offset within the whole store.
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
        ("offset", "<u8"),
        ("start", "<u8"),
    ]
)

_LOCATION_FIELDS = SLOT_DTYPE.names[1:]
_LOCATION_COLUMNS = "doc_id long, shard long, n_tokens long, offset long, start long"
_HEADER_BYTES = 8


@dataclass(frozen=True)
class TokenStore:
    """A handle to a fully written token store."""

    folder: str
    id_type: str
    bucket_count: int
    n_documents: int
    n_tokens: int

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store at an absolute path or URI. Does not require a Spark session."""
        with _open_input(f"{folder}/store.json") as file:
            return cls(**(json.loads(file.read()) | {"folder": folder}))

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return `doc_id`, `shard`, `n_tokens`, `offset` and `start` for each distinct key found in the store."""

        def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            reader = TokenReader(self, max_open_buckets=1)
            for bucket, batch in _split_batches_by_key(batches, "bucket"):
                doc_ids, slots = reader.find(bucket, batch["doc_id"].to_numpy())
                yield {"doc_id": doc_ids} | {
                    name: slots[name].astype(np.int64) for name in _LOCATION_FIELDS
                }

        distinct_keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        by_bucket = distinct_keys.withColumn(
            "bucket", _bucket(self.bucket_count)
        ).repartition("bucket")
        return map_batches(
            by_bucket.sortWithinPartitions("bucket"), probe_index, _LOCATION_COLUMNS
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the columns of `locate` plus `ids`, each document's token ids packed as 32-bit integers."""

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            reader = TokenReader(self)
            for shard, locations in _split_batches_by_key(batches, "shard"):
                chunk_ids = pa.array(
                    sizes_to_offsets(locations["n_tokens"].to_numpy())[:-1]
                    * TOKEN_ID_DTYPE.itemsize
                    // BATCH_BYTES
                )
                for _, chunk in _split_batches_by_key(
                    [locations.append_column("portion", chunk_ids)], "portion"
                ):
                    sizes = chunk["n_tokens"].to_numpy()
                    ids = to_binary_array(
                        reader.read(shard, chunk["offset"].to_numpy(), sizes),
                        sizes_to_offsets(sizes),
                    )
                    yield {name: chunk[name] for name in locations.schema.names} | {
                        "ids": ids
                    }

        sorted_locations = (
            self.locate(keys)
            .repartition("shard")
            .sortWithinPartitions("shard", "offset")
        )
        return map_batches(
            sorted_locations, read_tokens, f"{_LOCATION_COLUMNS}, ids binary"
        )


class TokenReader:
    """Single-process reader for lookups by key. A lookup takes two reads once the bucket's hash function is cached."""

    def __init__(self, store: TokenStore, max_open_buckets: int = 1024):
        self._store = store
        self._max_open_buckets = max_open_buckets
        self._functions: dict[int, tuple[PerfectHash, int]] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it isn't in the store."""
        key = np.array([doc_id], "<i8")
        bucket = (
            hash_ranges(key.view(np.uint8), np.array([0]), np.array([8])).view(np.int64)
            % self._store.bucket_count
        )
        _, slots = self.find(int(bucket[0]), key)
        return (
            self.read(int(slots["shard"][0]), slots["offset"], slots["n_tokens"])
            if len(slots)
            else None
        )

    def find(self, bucket: int, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `doc_ids` in one bucket's index and return the ids found, along with their slots."""
        with _open_input(_index_path(self._store.folder, bucket)) as file:
            perfect_hash, slots_offset = self._function(bucket, file)
            slot_idx = perfect_hash.slots(doc_ids.view(np.uint64))
            doc_ids, slot_idx = doc_ids[slot_idx >= 0], slot_idx[slot_idx >= 0]
            if not len(slot_idx):
                return doc_ids, np.zeros(0, SLOT_DTYPE)
            min_slot = int(slot_idx.min())
            slot_count = int(np.ptp(slot_idx)) + 1
            slot_bytes = file.read_at(
                slot_count * SLOT_DTYPE.itemsize,
                slots_offset + min_slot * SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(slot_bytes, SLOT_DTYPE)[slot_idx - min_slot]
        is_match = slots["fingerprint"] == _fingerprints(doc_ids)
        return doc_ids[is_match], slots[is_match]

    def read(self, shard: int, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids of the given shard ranges. Adjacent ranges are coalesced into one read."""
        id_type = np.dtype(self._store.id_type)
        starts = offsets * id_type.itemsize
        ends = (offsets + sizes) * id_type.itemsize
        has_gap = starts[1:] != ends[:-1]
        byte_ranges = zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
        with _open_input(_shard_path(self._store.folder, shard)) as file:
            data = b"".join(
                file.read_at(end - start, start) for start, end in byte_ranges
            )
        return np.frombuffer(data, id_type).astype(TOKEN_ID_DTYPE)

    def _function(self, bucket: int, file: pa.NativeFile) -> tuple[PerfectHash, int]:
        if bucket not in self._functions:
            if len(self._functions) >= self._max_open_buckets:
                del self._functions[next(iter(self._functions))]
            size = int.from_bytes(file.read_at(_HEADER_BYTES, 0), "little")
            self._functions[bucket] = (
                PerfectHash.from_bytes(file.read_at(size, _HEADER_BYTES)),
                _HEADER_BYTES + size,
            )
        return self._functions[bucket]


def write_token_store(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, keys_per_bucket: int = 65_536
) -> TokenStore:
    """Tokenize documents into a store in a new folder, range-partitioned by `doc_id` with one shard per partition.

    An empty or null text is stored as just the end-of-document token. Rows are deduplicated by `doc_id`, keeping the
    text that sorts first. Rows with a null `doc_id` are dropped because they cannot be looked up.
    """
    spark = docs.sparkSession
    folder = _reserve_store_folder(spark, folder)
    id_type = "<u2" if vocabulary.highest_id < 2**16 else "<u4"
    locations = checkpoint_reliably(_write_shards(docs, vocabulary, folder, id_type))

    shards = sorted(
        locations.groupBy("shard")
        .agg(F.sum("n_tokens").alias("ids"), F.count("*").alias("docs"))
        .collect()
    )
    n_documents = sum(shard.docs for shard in shards)
    starts = [0, *accumulate(shard.ids for shard in shards)]
    store = TokenStore(
        folder, id_type, n_documents // keys_per_bucket + 1, n_documents, starts[-1]
    )
    # Small enough to broadcast: at most one row per shuffle partition.
    shard_starts = create_literal_df(
        spark, zip((shard.shard for shard in shards), starts), "shard long, start long"
    )
    _write_index(
        locations.join(F.broadcast(shard_starts), "shard").withColumn(
            "start", F.expr("start + offset")
        ),
        store,
    )
    with _open_atomic_output(f"{folder}/store.json") as file:
        file.write(json.dumps(asdict(store)).encode())
    return store


def _reserve_store_folder(spark: SparkSession, folder: str) -> str:
    if storage.exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists; a token store is written to a new folder"
        )
    folder = storage.qualify_path(spark, folder)
    file_system, path = storage.resolve_arrow_path(folder)
    file_system.create_dir(path)
    return folder


def _write_shards(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, id_type: str
) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        slices = iter_text_slices(_deduplicate_sorted_ids(batches), BATCH_BYTES)
        if (first_slice := next(slices, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with _open_atomic_output(_shard_path(folder, shard)) as file:
            for batch in chain([first_slice], slices):
                token_ids, offsets = vocabulary.encoder.encode(batch["text"])
                file.write(token_ids.astype(id_type))
                locations = {
                    "shard": [shard] * len(batch),
                    "n_tokens": np.diff(offsets),
                    "offset": tokens_written + offsets[:-1],
                }
                yield {"doc_id": batch["doc_id"]} | locations
                tokens_written += len(token_ids)

    return map_batches(
        _range_partition_by_id(docs),
        write_partition,
        "doc_id long, shard long, n_tokens long, offset long",
    )


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition by `doc_id` and sort each partition by id and text.

    Range partitioning can't split a key, so skewed ids are pre-aggregated to the text that sorts first.
    """
    keyed_docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    if skewed_ids := [
        row.doc_id for row in find_skewed_keys(keyed_docs, "doc_id").collect()
    ]:
        is_skewed = F.col("doc_id").isin(skewed_ids)
        deduplicated = (
            keyed_docs.filter(is_skewed)
            .groupBy("doc_id")
            .agg(F.min(F.coalesce("text", F.lit(""))))
        )
        keyed_docs = keyed_docs.filter(~is_skewed).union(deduplicated)
    return keyed_docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )


def _write_index(locations: DataFrame, store: TokenStore) -> None:
    def write_bucket(bucket: pa.Table, rows: pa.Table) -> pa.Table:
        doc_ids = rows["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(doc_ids.view(np.uint64))
        slots = np.zeros(len(rows), SLOT_DTYPE)
        slot_idx = perfect_hash.slots(doc_ids.view(np.uint64))
        slots["fingerprint"][slot_idx] = _fingerprints(doc_ids)
        for name in _LOCATION_FIELDS:
            slots[name][slot_idx] = rows[name].to_numpy()
        serialized_hash = perfect_hash.to_bytes()
        with _open_atomic_output(
            _index_path(store.folder, bucket["id"][0].as_py())
        ) as file:
            file.write(
                len(serialized_hash).to_bytes(_HEADER_BYTES, "little")
                + serialized_hash
                + slots.tobytes()
            )
        return bucket

    all_buckets = locations.sparkSession.range(store.bucket_count).groupBy("id")
    by_bucket = locations.withColumn("bucket", _bucket(store.bucket_count)).groupBy(
        "bucket"
    )
    all_buckets.cogroup(by_bucket).applyInArrow(write_bucket, "id long").write.format(
        "noop"
    ).mode("append").save()


def _deduplicate_sorted_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous_id = None
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        yield batch.filter(
            np.append(doc_ids[0] != previous_id, doc_ids[1:] != doc_ids[:-1])
        )
        previous_id = doc_ids[-1]


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield a (key, slice) pair for each distinct key in each batch. Batches must be sorted by `key_col`."""
    for batch in batches:
        for key, start, size in zip(
            *np.unique(batch[key_col].to_numpy(), return_index=True, return_counts=True)
        ):
            yield int(key), batch.slice(start, size)


def _bucket(bucket_count: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(bucket_count))


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.view(np.uint64))


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.ids"


def _index_path(folder: str, bucket: int) -> str:
    return f"{folder}/index-{bucket:08d}.mph"


def _open_input(location: str) -> pa.NativeFile:
    file_system, path = storage.resolve_arrow_path(location)
    return file_system.open_input_file(path)


@contextmanager
def _open_atomic_output(location: str) -> Iterator[pa.NativeFile]:
    file_system, path = storage.resolve_arrow_path(location)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        yield file
    file_system.move(temp_path, path)
