"""Tokens and n-grams as 64-bit keys, exact token counts, and the unigram score used as a baseline for other models.

Texts are split on ASCII whitespace, ASCII letters are lowercased, and one end token is appended to each text.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.frames import DOCUMENT_KEY, join_by_document, select_keyed_texts
from spendcast.llm.hashing import mix64
from spendcast.llm.text_batches import (
    ColumnBatch,
    Words,
    enumerate_runs,
    map_batches,
    sizes_to_offsets,
    iter_text_slices,
    with_text_results,
)
from spendcast.session import checkpoint_reliably, checkpoint_and_clean_shuffles

_END_TOKEN = 0
_COUNT_BATCH_SIZE = 2_000_000


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens of a batch of texts: their hashes (`keys`), text indices (`text`) and positions (`place`)."""

    keys: np.ndarray
    text: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts. An empty or null text produces only the end token."""
        words = Words.of(texts)
        keys = np.insert(
            words.hashes(np.arange(words.first[-1]), 1), words.first[1:], _END_TOKEN
        )
        return cls(keys, *enumerate_runs(words.counts + 1))

    def reaches_back(self, n: int) -> np.ndarray:
        """Return a mask of tokens that end an n-gram of length `n`. The end token before a text marks its start."""
        return self.place >= n - 2

    def ngrams(self, order: int) -> np.ndarray:
        """Return the keys of all n-grams of up to `order` tokens, ordered by length and then by end position."""
        keys, keys_by_order = self.keys, [self.keys]
        for n in range(2, order + 1):
            keys = mix64(np.roll(keys, 1), n) + self.keys
            keys_by_order.append(keys[self.reaches_back(n)])
        return np.concatenate(keys_by_order)

    def sum_per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-token `values` for each text, or count its tokens if no values are given."""
        return np.bincount(self.text, values)


@dataclass(frozen=True)
class TokenCounts:
    """The `count` of each `token` key in a corpus, their `total`, and the number of `distinct` tokens."""

    table: DataFrame
    total: int
    distinct: int


def count_tokens(docs: DataFrame) -> TokenCounts:
    """Count the tokens in all texts, including duplicate rows. Counts are pre-aggregated before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for keys, counts in iter_partial_counts(batches, order=1):
            yield {"token": keys.view(np.int64), "count": counts}

    partial_counts_df = map_batches(
        docs.select("text"), count_partition, "token long, count long"
    )
    counts_df = checkpoint_and_clean_shuffles(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total, distinct = counts_df.agg(F.sum("count"), F.count("*")).first()
    return TokenCounts(counts_df, total or 0, distinct)


def iter_partial_counts(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted n-gram keys and their counts, processing the texts in chunks of bounded size."""
    pending = []
    for batch in iter_text_slices(batches):
        pending.append(Tokens.of(batch["text"]).ngrams(order))
        if sum(map(len, pending)) >= _COUNT_BATCH_SIZE:
            keys, pending = np.concatenate(pending), []
            yield np.unique(keys, return_counts=True)
    if pending:
        yield np.unique(np.concatenate(pending), return_counts=True)


def with_unigram_score(
    docs: DataFrame,
    counts: TokenCounts,
    pseudocount: float = 0.1,
    max_frequent_tokens: int = 2_000_000,
) -> DataFrame:
    """Add `n_known`, the number of in-vocabulary tokens, and `base_score`, the text's exact log10 probability.

    A token with count c has probability (c + pseudocount) / (total + pseudocount * (distinct + 1)).

    Tokens with a count above `total / max_frequent_tokens` are broadcast; there are fewer than `max_frequent_tokens` of
    them. Only the remaining tokens are joined with their counts, so frequent words can't skew the join.
    """
    is_frequent = F.col("count") > counts.total / max_frequent_tokens
    frequent = counts.table.filter(is_frequent).toArrow().sort_by("token")
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        (frequent["token"].to_numpy(), frequent["count"].to_numpy())
    )

    def score_frequent_tokens(texts: pa.Array) -> ColumnBatch:
        frequent_keys, frequent_counts = broadcast_counts.value
        tokens = Tokens.of(texts)
        keys, inverse = np.unique(tokens.keys.view(np.int64), return_inverse=True)
        indices = np.searchsorted(frequent_keys, keys)
        is_matched = np.searchsorted(frequent_keys, keys, side="right") > indices
        gains = np.zeros(len(keys))
        gains[is_matched] = np.log10(
            frequent_counts[indices[is_matched]] / pseudocount + 1
        )
        rare_idx = np.flatnonzero(~is_matched[inverse])
        n_tokens = tokens.sum_per_text()
        rare_tokens = pa.ListArray.from_arrays(
            np.searchsorted(rare_idx, sizes_to_offsets(n_tokens)),
            keys[inverse[rare_idx]],
        )
        return {
            "n_tokens": n_tokens,
            "gain": tokens.sum_per_text(gains[inverse]),
            "rare": rare_tokens,
        }

    scored_df = with_text_results(
        select_keyed_texts(docs),
        score_frequent_tokens,
        "n_tokens long, gain double, rare array<long>",
    )
    scored_df = checkpoint_reliably(
        scored_df.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    rare_gains_df = (
        scored_df.select("row", F.explode("rare").alias("token"))
        .join(counts.table.filter(~is_frequent), "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") / pseudocount + 1)).alias("rare_gain"),
        )
    )
    unknown_log_prob = math.log10(
        pseudocount / (counts.total + pseudocount * (counts.distinct + 1))
    )
    results_df = (
        scored_df.withColumn("known", F.col("n_tokens") - F.size("rare"))
        .join(rare_gains_df, "row", "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.max(F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
            F.max(
                F.col("n_tokens") * unknown_log_prob
                + F.col("gain")
                + F.zeroifnull("rare_gain")
            ).alias("base_score"),
        )
    )
    return join_by_document(docs, results_df)
