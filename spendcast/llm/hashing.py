"""Vectorized 64-bit hashing."""

import numpy as np
import xxhash

# Matches the seed of Spark's xxhash64, so a string hashes to the same value in SQL and in Python.
SEED = 42

# The five primes of XXH64.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 of each `data[start:end]`. Short ranges, by far the most common, use a vectorized path."""
    padded = data.tobytes() + bytes(8)
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) + (_P5 + SEED)
    for offset in (0, 8, 16):
        rows = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(lanes[starts[rows] + offset] * _P2, 31) * _P1
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 27) * _P1 + _P4
    tails = lanes[starts + (lengths & ~7)]
    rows = np.flatnonzero((lengths & 4) > 0)
    hashes[rows] = (
        _rotate_left(hashes[rows] ^ ((tails[rows] & 0xFFFFFFFF) * _P1), 23) * _P2 + _P3
    )
    tails[rows] >>= 32
    for offset in range(3):
        rows = np.flatnonzero((lengths & 3) > offset)
        hashes[rows] = (
            _rotate_left(
                hashes[rows] ^ (((tails[rows] >> (8 * offset)) & 0xFF) * _P5), 11
            )
            * _P1
        )
    hashes = mix64(hashes)
    rows = np.flatnonzero(lengths >= _STRIPE_BYTES)
    ranges = zip(starts[rows].tolist(), ends[rows].tolist())
    hashes[rows] = np.array(
        [xxhash.xxh64_intdigest(padded[start:end], SEED) for start, end in ranges],
        np.uint64,
    )
    return hashes


def mix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values. For a given salt, distinct values never collide."""
    mixed = values + (salt * _P1) % 2**64
    mixed ^= mixed >> 33
    mixed *= _P2
    mixed ^= mixed >> 29
    mixed *= _P3
    mixed ^= mixed >> 32
    return mixed


def map_to_range(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to `[0, size)`, preserving their order. `size` must be at most 2**32."""
    return (((hashes >> 32) * size) >> 32).view(np.int64)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
