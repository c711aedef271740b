"""Encode texts with a `tokenizers` vocabulary. Token ids are packed in binary columns as little-endian uint32."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from spendcast.llm.hashing import hash_ranges
from spendcast.llm.text_batches import (
    BATCH_BYTES,
    ColumnBatch,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    with_text_results,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 64 << 20
_WORD_BATCH_SIZE = 512
# Bytes that never start a whitespace character. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_VISIBLE_BYTES = bytes(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})
_PROBE_TEXTS = (
    "It's a  test of the\n\n text, , \t isn't it ? 1 23 ",
    " x \u00a0 y \u0301e ΟΔΟΣ Σ 's",
    "a\n b.\nC,d!\n\ne?",
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    shared: Broadcast
    end_id: int
    highest_id: int
    word_by_word: bool

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from `folder` (default: $TOKENIZER_DIR). Only the driver needs access to the file."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8"
        ) as file:
            definition = file.read()
        tokenizer = _tokenizer(definition)
        highest_id = max(end_id, *tokenizer.get_vocab().values())
        broadcast = spark.sparkContext.broadcast({"definition": definition})
        return cls(
            broadcast, end_id, highest_id, _supports_per_word_encoding(tokenizer)
        )

    @property
    def encoder(self) -> "Encoder":
        """The per-process encoder. It is cached in the broadcast value, which a worker reuses across tasks."""
        worker_state = self.shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                _tokenizer(worker_state["definition"]), self.end_id, self.word_by_word
            )
        return worker_state["encoder"]


class Encoder:
    """Encodes texts within one process. Special token strings in the input are treated as ordinary text.

    Most tokenizers never merge across word boundaries. When the probe texts confirm this, each distinct word is
    encoded once and stored in a size-bounded cache, which produces the same token ids several times faster.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int, word_by_word: bool):
        self._tokenizer = tokenizer
        self._end_id = end_id
        self._word_by_word = word_by_word
        self._cache = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the text boundary offsets."""
        data, offsets = flatten_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._word_by_word
            else np.unique(offsets)
        )
        ids, word_offsets = flatten_bytes(
            self._look_up(to_binary_array(data, boundaries))
        )
        token_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.insert(
            ids.view(TOKEN_ID_DTYPE), token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._cache.size > _CACHE_BYTES:
            self._cache = _WordCache()
        dict_encoded = words.dictionary_encode()
        return self._cache.ids_of(dict_encoded.dictionary, self._encode_each).take(
            dict_encoded.indices
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
            sizes_to_offsets(list(map(len, ids))),
        )


class _WordCache:
    """Caches words and their token ids in two parallel Arrow arrays, indexed by sorted hashes.

    A Python dict would use four times the memory.
    """

    def __init__(self) -> None:
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    @property
    def size(self) -> int:
        return (
            self._words.nbytes
            + self._ids.nbytes
            + self._hashes.nbytes
            + self._rows.nbytes
        )

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding and inserting any cache misses."""
        data, offsets = flatten_bytes(words)
        hashes = hash_ranges(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows = np.empty(len(words), np.int32)
        rows[order] = self._rows[positions]
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )[order]
        miss_idx = order[is_miss]
        new_words = words.take(order[is_miss])
        rows[miss_idx] = len(self._words) + np.arange(len(miss_idx))
        new_ids = [
            encode(new_words.slice(i, _WORD_BATCH_SIZE))
            for i in range(0, len(miss_idx), _WORD_BATCH_SIZE)
        ]
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[miss_idx])
        self._rows = np.insert(self._rows, positions[is_miss], rows[miss_idx])
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(rows)


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids`, the token ids of the full text followed by `end_id`. Empty and null texts get only `end_id`."""

    def encode(texts: pa.Array) -> ColumnBatch:
        return {"ids": to_binary_array(*vocabulary.encoder.encode(texts))}

    return with_text_results(docs, encode, "ids binary", BATCH_BYTES)


def _tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Boundaries fall between texts, before a space or newline that precedes a word, and between a letter and punctuation.
    """
    raw_bytes = data.tobytes()

    def is_in(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_in(b" \n")[:-1] & is_in(_VISIBLE_BYTES)[1:]
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= is_in(ascii_letters.encode())[:-1] & is_in(b".,;:!?")[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    def encode_segments(segments: list[str]) -> list[int]:
        return [
            token_id
            for segment in segments
            for token_id in tokenizer.encode(segment, add_special_tokens=False).ids
        ]

    def split_words(text: str) -> list[str]:
        data, offsets = flatten_bytes(pa.array([text]))
        return (
            to_binary_array(data, _find_word_boundaries(data, offsets))
            .cast(pa.large_string())
            .to_pylist()
        )

    encodings_match = (
        encode_segments(split_words(text)) == encode_segments([text])
        for text in _PROBE_TEXTS
    )
    return tokenizer.pre_tokenizer is not None and all(encodings_match)
