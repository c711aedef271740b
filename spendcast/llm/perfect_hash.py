"""A minimal perfect hash function based on BBHash (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array with two bits per key. Keys that don't collide set their bit, and colliding keys move
to the next, smaller array. A key's slot is the rank of its bit (the number of set bits before it), so n keys map to
slots 0 to n - 1. This takes about 3.3 bits and 1.6 probes per key.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from spendcast.llm.hashing import map_to_range, mix64

_WORD_DTYPE = np.dtype("<u8")
_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class PerfectHash:
    """The concatenated bit arrays of all levels, and the size of each level in 64-bit words."""

    words: np.ndarray
    level_sizes: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for distinct, unsigned 64-bit keys."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            num_bits = 64 * (len(keys) // _KEYS_PER_WORD + 1)
            positions = _places(keys, len(levels), num_bits)
            has_single_key = np.bincount(positions, minlength=num_bits) == 1
            levels.append(
                np.packbits(has_single_key, bitorder="little").view(_WORD_DTYPE)
            )
            keys = keys[~has_single_key[positions]]
        return cls(
            np.concatenate([np.zeros(0, _WORD_DTYPE), *levels]),
            np.array([len(level) for level in levels], _WORD_DTYPE),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of `to_bytes`."""
        values = np.frombuffer(data, _WORD_DTYPE)
        level_sizes, words = np.split(values[1:], [int(values[0])])
        return cls(words, level_sizes)

    def to_bytes(self) -> bytes:
        """Serialize the number of levels, their sizes and their words as little-endian 64-bit integers."""
        return (
            np.array(len(self.level_sizes), _WORD_DTYPE).tobytes()
            + self.level_sizes.tobytes()
            + self.words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original key set gets -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            positions = _places(keys[pending], level, 64 * size)
            word_idx = level_offset + (positions >> 6)
            shifted_words = self.words[word_idx] >> (positions & 63).view(np.uint64)
            found = (shifted_words & 1) == 1
            slots[pending[found]] = (
                self._bits_through[word_idx] - np.bitwise_count(shifted_words)
            )[found]
            pending = pending[~found]
            level_offset = level_offset + size
            if not len(pending):
                break
        return slots

    @cached_property
    def _bits_through(self) -> np.ndarray:
        return np.cumsum(np.bitwise_count(self.words), dtype=np.int64)


def _places(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return map_to_range(mix64(keys, level + 1), num_bits)
