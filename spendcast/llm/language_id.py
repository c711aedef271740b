"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in its longest known context. If it
was never seen in that context, the coder adds the cost of an escape and backs off to the next shorter context,
excluding the bytes already ruled out (method C with exclusion). Counts are not updated during scoring, and the
predicted language is the one that encodes the whole text in the fewest bits. ASCII letters are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.frames import broadcast_if_small, with_backup_columns
from spendcast.llm.text_batches import (
    SLICE_BYTES,
    ColumnBatch,
    flatten_bytes,
    map_batches,
    iter_text_slices,
    with_text_results,
)
from spendcast.session import checkpoint_reliably

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# An n-gram is packed into an integer as a 1 followed by its bytes, so dropping the last byte gives its packed context.
_MAX_NGRAM_BYTES = 7


@dataclass(frozen=True)
class ContextTree:
    """PPM counts for one language. `runs` holds the sorted n-grams (context plus next byte), `counts` their counts.

    For each of the sorted `contexts`, `totals` is the sum of its counts, `escapes` is its number of distinct next
    bytes, and `ruled_out` is the total count of those bytes in the next shorter context.
    """

    runs: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    ruled_out: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build the tree from the sorted, packed n-grams of all orders and their counts."""
        contexts, context_idx, escapes = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        lengths = _ngram_lengths(ngrams)
        backoff_counts = counts[
            np.searchsorted(ngrams, _ngram_suffixes(ngrams, np.maximum(lengths - 1, 1)))
        ]
        return cls(
            ngrams,
            counts,
            contexts,
            np.bincount(context_idx, counts),
            escapes,
            np.bincount(context_idx, backoff_counts),
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        lengths = _ngram_lengths(ngrams)
        bits = np.zeros(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        is_pending = np.ones(len(ngrams), bool)
        for n in range(lengths.max(), 0, -1):
            rows = np.flatnonzero(is_pending & (lengths >= n))
            suffixes = _ngram_suffixes(ngrams[rows], n)
            context_idx, has_context = _lookup_sorted(self.contexts, suffixes >> 8)
            rows = rows[has_context]
            context_idx = context_idx[has_context]
            ngram_idx, has_ngram = _lookup_sorted(self.runs, suffixes[has_context])
            denominator = (
                self.totals[context_idx]
                - excluded_counts[rows]
                + self.escapes[context_idx]
            )
            bits[rows] += np.log2(
                denominator
                / np.where(has_ngram, self.counts[ngram_idx], self.escapes[context_idx])
            )
            excluded_counts[rows], is_pending[rows] = (
                self.ruled_out[context_idx],
                ~has_ngram,
            )
        bits[is_pending] += np.log2(max(256 - self.escapes[0], 1))
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """A context tree for each language, with contexts of up to `order` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits, one column per language. N-grams are deduplicated before scoring."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_byte_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            non_empty = np.flatnonzero(np.diff(offsets))
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[non_empty, lang_idx] += np.add.reduceat(
                    tree.code_lengths(distinct)[inverse], offsets[non_empty]
                )
        return bits


def train_identifier(
    labeled_df: DataFrame, order: int = 4, max_training_bytes: int = 8 << 20
) -> LanguageIdentifier:
    """Train on rows that have both `text` and `lang`. Texts are deduplicated within each language.

    `max_training_bytes` is split evenly across languages. Whole texts are sampled in hash order until a language's
    budget is reached. This bounds the size of the broadcast model regardless of corpus size.
    """
    if not 0 <= order < _MAX_NGRAM_BYTES:
        raise ValueError(f"The order must be from 0 to {_MAX_NGRAM_BYTES - 1}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in iter_text_slices(batches):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for longest_ngrams, _ in _iter_byte_ngrams(texts, order):
                    ngrams, counts = _add_lower_order_ngrams(
                        *np.unique(longest_ngrams, return_counts=True)
                    )
                    yield {
                        "lang": pa.repeat(language, len(ngrams)),
                        "run": ngrams,
                        "count": counts,
                    }

    partial_counts_df = map_batches(
        _sample_per_language(labeled_df, max_training_bytes),
        count_partition,
        "lang string, run long, count long",
    )
    ngram_counts = (
        partial_counts_df.groupBy("lang", "run")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for language in sorted(ngram_counts["lang"].unique().to_pylist()):
        lang_counts = ngram_counts.filter(
            pc.equal(ngram_counts["lang"], language)
        ).sort_by("run")
        trees[language] = ContextTree.of(
            lang_counts["run"].to_numpy(), lang_counts["count"].to_numpy()
        )
    return LanguageIdentifier(order, trees)


def with_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score` among the trained languages, and `bits_per_byte`.

    Only `text` is used. Ties go to the language that sorts first. Texts that are null or contain no letters get `und`,
    a score of 0 and null `bits_per_byte`, as do all texts if the model has no languages.
    """
    order = identifier.order
    languages = pa.array(identifier.trees, pa.string())
    broadcast_trees = docs.sparkSession.sparkContext.broadcast(
        {name: vars(tree) for name, tree in identifier.trees.items()}
    )

    def predict_batch(texts: pa.Array) -> ColumnBatch:
        trees = {
            name: ContextTree(**arrays)
            for name, arrays in broadcast_trees.value.items()
        }
        bits = LanguageIdentifier(order, trees).code_lengths(texts)
        min_bits = bits.min(axis=1)
        return {
            "lang_pred": languages.take(bits.argmin(axis=1)),
            "score": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": min_bits / np.maximum(np.diff(flatten_bytes(texts)[1]), 1),
        }

    defaults = {
        "lang_pred": F.lit(UNDETERMINED),
        "score": F.lit(0.0),
        "bits_per_byte": F.lit(None).cast("double"),
    }
    if not identifier.trees:
        return docs.withColumns(defaults)
    predictions_df = with_text_results(
        docs, predict_batch, "lang_pred string, score double, bits_per_byte double"
    )
    has_letter = F.col("text").rlike(_LETTER_PATTERN)
    return predictions_df.withColumns(
        {
            name: F.when(has_letter, F.col(name)).otherwise(default)
            for name, default in defaults.items()
        }
    )


def drop_unidentified(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Filter to rows written in one of the trained languages, leaving their columns unchanged.

    A row is dropped if its text has no letters, scores below `min_score`, or exceeds `max_bits_per_byte` even in the
    best language, as happens with an unseen script. If the model has no languages, only the first check applies.
    """
    if not identifier.trees:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    docs, original_cols = with_backup_columns(docs)
    is_identified = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    return (
        with_language(docs, identifier)
        .filter(is_identified)
        .select(*original_cols.values())
    )


def _sample_per_language(labeled_df: DataFrame, max_bytes: int) -> DataFrame:
    """Sample each language up to its byte budget. A hash prefilter limits the shuffle to about twice that budget."""
    valid_df = labeled_df.filter("lang IS NOT NULL AND text != ''").selectExpr(
        "string(lang) AS lang",
        "text",
        "octet_length(text) AS bytes",
        "xxhash64(text) / pow(2, 64) + 0.5 AS draw",
    )
    agg_exprs = F.sum("bytes").alias("all_bytes"), F.min("draw").alias("lowest")
    lang_stats_df = checkpoint_reliably(valid_df.groupBy("lang").agg(*agg_exprs))
    byte_budget = max_bytes / max(lang_stats_df.count(), 1)
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        valid_df.join(broadcast_if_small(lang_stats_df), "lang")
        .filter(
            F.col("draw") <= F.greatest(2 * byte_budget / F.col("all_bytes"), "lowest")
        )
        .distinct()
        .withColumn("bytes_before", F.zeroifnull(F.sum("bytes").over(preceding_window)))
        .filter(F.col("bytes_before") < byte_budget)
        .select("lang", "text")
    )


def _iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the packed n-gram ending at each byte and the text boundary offsets, in chunks of bounded size."""
    data, offsets = flatten_bytes(texts)
    padded = bytes(7) + data.tobytes().lower()
    sliding_windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    for start in range(0, len(data), 2 * SLICE_BYTES):
        ngrams = _ngram_suffixes(
            sliding_windows[start : start + 2 * SLICE_BYTES].astype(np.int64), order + 1
        )
        for position in range(order):
            truncated_idx = offsets[:-1][np.diff(offsets) > position] + position - start
            truncated_idx = truncated_idx[
                (truncated_idx >= 0) & (truncated_idx < len(ngrams))
            ]
            ngrams[truncated_idx] = _ngram_suffixes(ngrams[truncated_idx], position + 1)
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _add_lower_order_ngrams(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths = _ngram_lengths(ngrams)
    suffix_counts = [
        (_ngram_suffixes(ngrams[lengths >= n], n), counts[lengths >= n])
        for n in range(1, lengths.max() + 1)
    ]
    ngrams, counts = map(np.concatenate, zip(*suffix_counts))
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)


def _ngram_lengths(ngrams: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        256 ** np.arange(1, _MAX_NGRAM_BYTES + 1), ngrams, side="right"
    )


def _ngram_suffixes(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    sentinel_bit = 1 << (8 * length)
    return (ngrams & (sentinel_bit - 1)) | sentinel_bit


def _lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values
