"""Unit tests for the executor-side helpers, checked against plain Python."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm.bloom import LogFrequencyBloom
from spendcast.llm.hashing import hash_ranges, mix64
from spendcast.llm.packing import pack_best_fit
from spendcast.llm.perfect_hash import PerfectHash
from spendcast.llm.text_batches import Words
from tests.llm.corpora import lower, split_words


def test_hash_ranges_matches_xxh64_across_lengths():
    data = np.random.default_rng(0).integers(0, 256, 200, np.uint8)
    starts = np.arange(100)
    expected = [
        xxhash.xxh64_intdigest(data[start : 2 * start].tobytes(), 42)
        for start in starts
    ]
    assert hash_ranges(data, starts, 2 * starts).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text(" \t\n\x00aZÄ😀\u00a0", max_size=12), min_size=1, max_size=6
    )
)
def test_word_tokenization_matches_regex(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [split_words(lower(text)) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    actual = words.phrases(np.arange(words.first[-1]), 1).to_pylist()
    assert actual == [word.encode() for doc_words in expected for word in doc_words]


@pytest.mark.parametrize("base", [1.3, 2.0])
def test_bloom_filter_never_underestimates_and_rarely_overestimates(base):
    bloom = LogFrequencyBloom(base)
    keys = mix64(np.arange(60_000, dtype=np.uint64))
    counts = np.concatenate([30_000 // np.arange(1, 30_001), np.zeros(30_000)])
    bits = bloom.build(keys[:30_000], counts[:30_000])
    level_errors = bloom.look_up(
        keys, bits, np.array([0, len(bits)])
    ) - bloom.levels_of(counts)
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.015
    ratios = bloom.counts_of(bloom.levels_of(counts[:30_000])) / counts[:30_000]
    assert base**-0.5 <= ratios.min() and ratios.max() <= base**0.5


@pytest.mark.parametrize("count", [0, 1, 2, 63, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = np.arange(count, dtype=np.uint64) * 7
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) < 3.5 * count + 1024


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert pack_best_fit([5, 7, 3, 5, 10], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 5, 0])
