"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Every n-gram in the training data, including singletons, is counted and stored in about 1.5 bytes, so the filter grows
with the corpus. Up to a size limit the filter is broadcast and scoring needs no shuffle. Above the limit, lookup
requests are shuffled to the filter's shards instead, which produces identical scores.

The counts and the lookup requests are each larger than the compressed texts. To limit disk usage, the counts' shuffle
files are deleted once the filter is built, and lookups run in waves, each freeing its shuffle files before the next.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.bloom import LogFrequencyBloom, find_shard_boundaries
from spendcast.llm.frames import DOCUMENT_KEY, join_by_document, select_keyed_texts
from spendcast.llm.ngrams import TokenCounts, Tokens, count_tokens, iter_partial_counts
from spendcast.llm.text_batches import (
    SLICE_BYTES,
    ColumnBatch,
    to_binary_array,
    flatten_bytes,
    map_batches,
    sizes_to_offsets,
    release_memory,
    with_text_results,
)
from spendcast.session import checkpoint_and_clean_shuffles, shuffle_partitions

MAX_BROADCAST_BYTES = 192 << 20

_SCORE_COLUMNS = "n_tokens long, score double"
_BLOCK_BYTES = 4 * SLICE_BYTES
_BLOCKS_PER_PROBE_TASK = 2
_SHARDS_PER_BUILD_TASK = 8
_WAVES = 4


@dataclass(frozen=True)
class Smoothing:
    """Parameters for two-stage smoothing (Zhai and Lafferty, 2002), which requires only n-gram counts.

    If p is a token's probability given the next shorter history, its probability given a known history is
    (1 - backoff_share) * (count + prior_count * p) / (history count + prior_count) + backoff_share * p.
    Unigrams, including the unknown token, use additive smoothing with the pseudocount `added_count`.
    """

    added_count: float = 0.5
    prior_count: float = 100.0
    backoff_share: float = 0.4


@dataclass(frozen=True)
class ProbabilityEstimator:
    """Converts Bloom filter lookup results into smoothed probabilities."""

    order: int
    bloom: LogFrequencyBloom
    smoothing: Smoothing
    total_tokens: int
    distinct_tokens: int

    def score(
        self, texts: pa.Array, lookup_fn: Callable[[np.ndarray], np.ndarray]
    ) -> ColumnBatch:
        """Score texts. `lookup_fn` is called once to get the frequency levels of their sorted, distinct n-gram keys."""
        tokens = Tokens.of(texts)
        smoothing = self.smoothing
        keys, inverse = np.unique(tokens.ngrams(self.order), return_inverse=True)
        ngram_counts = np.minimum(
            self.bloom.counts_of(lookup_fn(keys)), self.total_tokens
        )[inverse]
        counts, higher_order_counts = np.split(ngram_counts, [len(tokens.keys)])
        smoothed_total = self.total_tokens + smoothing.added_count * (
            self.distinct_tokens + 1
        )
        probability = (counts + smoothing.added_count) / smoothed_total
        for n in range(2, self.order + 1):
            has_history = tokens.reaches_back(n)
            history_counts = np.roll(counts, 1) * has_history
            raw_counts = np.zeros(len(counts))
            raw_counts[has_history], higher_order_counts = np.split(
                higher_order_counts, [has_history.sum()]
            )
            # An n-gram can't be more frequent than its prefix or suffix, so capping corrects many false positives.
            counts = np.minimum(raw_counts, np.minimum(history_counts, counts))
            conditional_prob = (counts + smoothing.prior_count * probability) / (
                history_counts + smoothing.prior_count
            )
            probability = (
                1 - smoothing.backoff_share
            ) * conditional_prob + smoothing.backoff_share * probability
        return {
            "n_tokens": tokens.sum_per_text(),
            "score": tokens.sum_per_text(np.log10(probability)),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `shards` holds the Bloom filter `bits` of each non-empty `shard`."""

    estimator: ProbabilityEstimator
    token_counts: TokenCounts
    shards: DataFrame
    shard_count: int
    filter_bytes: int


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    bloom: LogFrequencyBloom = LogFrequencyBloom(),
    smoothing: Smoothing = Smoothing(),
    ngrams_per_shard: int = 2_000_000,
) -> LanguageModel:
    """Count all n-grams of up to `order` tokens, including those in duplicate rows, and store them in a Bloom filter.

    Tasks pre-aggregate their n-grams and send them to the shards as packed arrays, so a frequent n-gram is shuffled
    only once per chunk of text. A model trained on an empty corpus assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    token_counts = count_tokens(docs)
    shard_count = max(1, math.ceil(order * token_counts.total / ngrams_per_shard))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for keys, counts in iter_partial_counts(batches, order):
            shards, offsets = find_shard_boundaries(keys, shard_count)
            counts = to_binary_array(counts.astype(np.uint32), offsets)
            yield {
                "shard": shards,
                "keys": to_binary_array(keys, offsets),
                "counts": counts,
            }

    def build_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "shard": [group_key[0].as_py()],
                "bits": [bloom.build(*_sum_counts_by_key(batches))],
            }
        )
        release_memory()

    partial_counts_df = map_batches(
        docs.select("text"), count_partition, "shard int, keys binary, counts binary"
    )
    # Each task sorts the counts of its shards, so limit the shards per task to avoid spilling.
    num_tasks = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(shard_count / _SHARDS_PER_BUILD_TASK),
    )
    # Shards are equal in size, so round-robin assignment balances tasks better than hash partitioning.
    partitioned_df = partial_counts_df.repartitionById(
        min(shard_count, num_tasks), "shard"
    )
    shards_df = checkpoint_and_clean_shuffles(
        partitioned_df.groupBy("shard").applyInArrow(
            build_shard, "shard long, bits binary"
        )
    )
    (filter_bytes,) = shards_df.agg(F.sum(F.length("bits"))).first()
    estimator = ProbabilityEstimator(
        order, bloom, smoothing, token_counts.total, token_counts.distinct
    )
    return LanguageModel(
        estimator, token_counts, shards_df, shard_count, filter_bytes or 0
    )


def with_model_score(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_tokens`, `score` (the log10 probability of the whole text) and `perplexity`.

    An empty or null text is scored as a single end token.
    """
    score_fn = (
        _score_by_broadcast
        if model.filter_bytes <= max_broadcast_bytes
        else _score_by_shard_lookup
    )
    return score_fn(docs, model).withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _score_by_broadcast(docs: DataFrame, model: LanguageModel) -> DataFrame:
    shard_sizes = dict(model.shards.select("shard", F.length("bits")).collect())
    offsets = sizes_to_offsets(
        np.array([shard_sizes.get(shard, 0) for shard in range(model.shard_count)])
    )
    filter_buffer = bytearray(model.filter_bytes)
    for shard, bits in model.shards.coalesce(
        model.filter_bytes // _BLOCK_BYTES + 1
    ).toLocalIterator():
        filter_buffer[offsets[shard] : offsets[shard + 1]] = bits
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(filter_buffer)
    estimator = model.estimator

    def score_batch(texts: pa.Array) -> ColumnBatch:
        return estimator.score(
            texts,
            lambda keys: estimator.bloom.look_up(keys, broadcast_filter.value, offsets),
        )

    return with_text_results(docs, score_batch, _SCORE_COLUMNS)


def _score_by_shard_lookup(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts in blocks by sending each block's distinct n-grams to the shards and combining the responses."""
    estimator = model.estimator
    shard_count = model.shard_count
    (text_bytes,) = docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()
    num_blocks = (text_bytes or 0) // _BLOCK_BYTES + 1
    num_waves = min(_WAVES, num_blocks)
    # Replicate each shard enough times to bound the number of lookups per replica.
    num_replicas = math.ceil(
        num_blocks / (num_waves * _BLOCKS_PER_PROBE_TASK * shard_count)
    )

    def build_requests(group_key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        keys = np.unique_counts(
            Tokens.of(block["text"].combine_chunks()).ngrams(estimator.order)
        ).values
        shards, offsets = find_shard_boundaries(keys, shard_count)
        packed = to_binary_array(keys, offsets).cast(pa.binary())
        return pa.table(
            {
                "asker": pa.repeat(group_key[0], len(shards)),
                "shard": shards,
                "keys": packed,
            }
        )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        bits = b"".join(shard["bits"].to_pylist())
        keys, offsets = flatten_bytes(requests["keys"].combine_chunks())
        levels = estimator.bloom.look_up(
            keys.view(np.uint64), bits, np.array([0, len(bits)])
        )
        packed = to_binary_array(levels, offsets // 8).cast(pa.binary())
        return requests.select(["asker", "shard"]).append_column("levels", packed)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        levels = _unpack(
            responses.sort_by("shard")["levels"].combine_chunks(), np.uint8
        )
        scores = estimator.score(block["text"].combine_chunks(), lambda _: levels)
        return pa.table({name: block[name] for name in DOCUMENT_KEY} | scores)

    blocks_df = select_keyed_texts(docs).withColumn(
        "block", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(num_blocks))
    )
    replicas_df = model.shards.withColumn(
        "copy", F.expr(f"explode(sequence(0L, {num_replicas - 1}L))")
    )

    def score_wave(wave: int) -> DataFrame:
        # Shuffle the texts once and reuse the partitioning for deduplication, lookup requests and scoring.
        texts_df = (
            blocks_df.filter(F.col("block") % num_waves == wave)
            .repartition("block")
            .distinct()
        )
        requests_df = texts_df.groupBy("block").applyInArrow(
            build_requests, "asker long, shard long, keys binary"
        )
        responses_df = (
            requests_df.withColumn(
                "copy", F.expr(f"asker DIV {num_waves} % {num_replicas}")
            )
            .groupBy("shard", "copy")
            .cogroup(replicas_df.groupBy("shard", "copy"))
            .applyInArrow(probe_shard, "asker long, shard long, levels binary")
        )
        cogrouped = texts_df.groupBy("block").cogroup(responses_df.groupBy("asker"))
        return cogrouped.applyInArrow(
            score_block, f"doc_id long, text_key long, {_SCORE_COLUMNS}"
        )

    # The last wave is evaluated lazily, since no later wave needs its disk space.
    checkpointed_waves = [
        checkpoint_and_clean_shuffles(score_wave(wave)) for wave in range(num_waves - 1)
    ]
    return join_by_document(
        docs, reduce(DataFrame.union, checkpointed_waves, score_wave(num_waves - 1))
    )


def _sum_counts_by_key(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.zeros(0, np.uint64), np.zeros(0)
    for batch in batches:
        keys, inverse = np.unique(
            np.append(keys, _unpack(batch["keys"], np.uint64)), return_inverse=True
        )
        counts = np.bincount(
            inverse, np.append(counts, _unpack(batch["counts"], np.uint32))
        )
    return keys, counts


def _unpack(packed: pa.Array, dtype: type) -> np.ndarray:
    return flatten_bytes(packed)[0].view(dtype)
