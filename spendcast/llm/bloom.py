"""A log-frequency Bloom filter (Talbot and Osborne, 2007), sharded by key range.

Each count is quantized to a level on a logarithmic scale, and the events (key, 1) to (key, level) are inserted. A
lookup probes successive levels until one is absent. It never underestimates the level, and overestimates it for about
one in eighty keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spendcast.llm.hashing import map_to_range, mix64


@dataclass(frozen=True)
class LogFrequencyBloom:
    """Parameters of a log-frequency Bloom filter. Counts grow by a factor of `base` from one level to the next."""

    base: float = 2.0
    bits_per_event: int = 10
    probes_per_event: int = 4

    def __post_init__(self) -> None:
        if self.base < 1.2:
            raise ValueError(
                "The base must be at least 1.2, so that a level fits in a byte"
            )

    def levels_of(self, counts: np.ndarray) -> np.ndarray:
        """Quantize counts to levels. Only a count of 0 maps to level 0."""
        return np.searchsorted(self._lowest_counts(), counts, side="right")

    def counts_of(self, levels: np.ndarray) -> np.ndarray:
        """Return the estimated count for each level: the geometric mean of its bounds."""
        lower_bounds = self._lowest_counts()
        return np.concatenate(
            [
                [0],
                np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1)),
                lower_bounds[-1:],
            ]
        )[levels]

    def build(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build one shard from distinct keys and their counts, sized by the number of events."""
        levels = self.levels_of(counts)
        bits = np.zeros((int(levels.sum()) * self.bits_per_event // 64 + 1) * 64, bool)
        for level in range(1, levels.max(initial=0) + 1):
            for bit_positions in self._places(keys, level, len(bits)):
                bits[bit_positions] = True
            keys = keys[levels > level]
            levels = levels[levels > level]
        return np.packbits(bits, bitorder="little").tobytes()

    def look_up(
        self, keys: np.ndarray, shards: bytes, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the level of each key. `shards` holds the concatenated shards and `offsets` their byte boundaries."""
        data = np.frombuffer(shards, np.uint8)
        shard_ids = map_to_range(keys, len(offsets) - 1)
        bit_offsets = 8 * offsets[shard_ids]
        bit_counts = (8 * np.diff(offsets)).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.flatnonzero(bit_counts)
        for level in range(1, len(self._lowest_counts()) + 1):
            present = np.ones(len(active_indices), np.uint8)
            active_offsets = bit_offsets[active_indices]
            for bit_positions in self._places(
                keys[active_indices], level, bit_counts[active_indices]
            ):
                bit_positions += active_offsets
                present &= data[bit_positions >> 3] >> (
                    bit_positions.astype(np.uint8) & 7
                )
            active_indices = active_indices[present.view(bool)]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels

    def _lowest_counts(self) -> np.ndarray:
        return np.unique(np.ceil(self.base ** np.arange(63 / np.log2(self.base))))

    def _places(
        self, keys: np.ndarray, level: int, bit_count: int | np.ndarray
    ) -> Iterator[np.ndarray]:
        hashes = mix64(keys, level)
        step = hashes << 32
        for _ in range(self.probes_per_event):
            yield map_to_range(hashes, bit_count)
            hashes += step


def find_shard_boundaries(
    sorted_keys: np.ndarray, shard_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the shards that the keys map to, and the offsets of the shard boundaries in `sorted_keys`."""
    shard_ids = map_to_range(sorted_keys, shard_count)
    start_offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[start_offsets], np.append(start_offsets, len(sorted_keys))
