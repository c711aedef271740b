"""Detection of benchmark passages in a corpus using a prefix-filtered set similarity join.

Benchmark items are split into sliding *windows*, each a set of word shingles at known offsets. A document span of the
same length that contains at least k of a window's m shingles must contain one of any m - k + 1 of them, so only the
m - k + 1 rarest in the corpus are joined with the documents. Length and position filters prune candidates that don't
fit in their document, and the rest are verified word by word. Hashes are used only for candidate generation.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. Null text has no words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.arrays import index_range, let
from spendcast.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_small,
    join_by_document,
    select_keyed_texts,
    salted_join,
)
from spendcast.llm.text_batches import (
    ColumnBatch,
    Words,
    enumerate_runs,
    map_batches,
    iter_text_slices,
    with_text_results,
)
from spendcast.session import checkpoint_reliably, shuffle_partitions

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PREFILTER_BITS_PER_SHINGLE = 4096
_POSTINGS_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and join size limits. The size limits never affect the result.

    A window is `window_words` consecutive words of an item, or a whole shorter item with at least one word. It matches
    where at least `min_percent` of its shingles occur at their expected offsets; 100 requires an exact word match.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100
    max_sieve_bytes: int = 16 << 20
    max_broadcast_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Windows and shingles need a word at least, and the share must be from 1 to 100 percent"
            )


def find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return every occurrence of a window of `benchmark` (`item_id`, `text`) in every row of `docs`.

    The output columns are `doc_id`, `text_key`, `first_word` (zero-based), `window_size`, and `item_ids`: the distinct
    ids, as strings, of the items that contain the window. Items with a null id are matched but not listed.

    The corpus is scanned twice and never shuffled: tasks emit only the few context words around each candidate.
    """
    windows = checkpoint_reliably(_build_benchmark_windows(benchmark, config))
    shingles = windows.select(
        "window_id",
        "shingle_size",
        "spare",
        F.posexplode(_shingle_hashes()).alias("offset", "shingle"),
    )
    by_frequency = Window.partitionBy("window_id").orderBy(
        F.zeroifnull("frequency"), "shingle", "offset"
    )
    prefixes = checkpoint_reliably(
        shingles.join(
            _count_shingle_frequencies(docs, _Sieve.of(shingles, config)),
            "shingle",
            "left",
        )
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(F.col("rank") <= F.col("spare") + 1)
        .select("window_id", "shingle", "offset", "frequency")
        .join(windows, "window_id")
    )
    postings = _build_postings(docs, _Sieve.of(prefixes, config), config.window_words)
    matches = (
        _find_candidates(postings, prefixes, config.max_broadcast_bytes)
        .withColumns(
            {
                "first_word": F.col("position") - F.col("offset"),
                "window_size": F.size("words"),
            }
        )
        .filter(
            "window_size <= n_words AND first_word BETWEEN 0 AND n_words - window_size"
        )
        .filter(_count_missing_shingles() <= F.col("spare"))
    )
    if config.min_percent < 100:
        matches = matches.dropDuplicates([*DOCUMENT_KEY, "first_word", "window_id"])
    return matches.select(*DOCUMENT_KEY, "first_word", "window_size", "item_ids")


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `n_words`, `n_hit` (the number of words in any match), the sorted matching `item_ids`, and `contaminated`."""
    spans = F.collect_set(
        F.expr("struct(first_word AS first, first_word + window_size - 1 AS last)")
    )
    matched_positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
    )
    match_stats = (
        find_matches(docs, benchmark, config)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.size(F.array_distinct(matched_positions)).cast("long").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    with_word_counts = with_text_results(
        docs,
        lambda texts: {"n_words": Words.of(texts, _SEPARATORS).counts},
        "n_words long",
    )
    return join_by_document(with_word_counts, match_stats).withColumns(
        {
            "contaminated": F.col("n_hit").isNotNull(),
            "n_hit": F.zeroifnull("n_hit"),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose text matches any benchmark window, leaving the other rows unchanged."""
    contaminated_keys = checkpoint_reliably(
        find_matches(docs, benchmark, config).select(*DOCUMENT_KEY).distinct()
    )
    return join_by_document(docs, broadcast_if_small(contaminated_keys), "left_anti")


@dataclass(frozen=True)
class _Sieve:
    """A size-bounded bitmap prefilter for shingles. It has no false negatives; saturation only adds false positives."""

    bitmap: Broadcast
    shingle_sizes: list[int]

    @classmethod
    def of(cls, shingles: DataFrame, config: MatchConfig) -> "_Sieve":
        shingle_count, shingle_sizes = shingles.agg(
            F.count("*"), F.collect_set("shingle_size")
        ).first()
        max_cells = min(
            shingle_count * _PREFILTER_BITS_PER_SHINGLE // 64,
            config.max_sieve_bytes // 8,
        )
        cell_count = 1 << (max(max_cells, 1).bit_length() - 1)
        cell_index = F.expr(f"shiftrightunsigned(shingle, 6) & {cell_count - 1}").alias(
            "cell"
        )
        cell_masks = (
            shingles.groupBy(cell_index)
            .agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63)))").alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(cell_count, np.int64)
        bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(shingles.sparkSession.sparkContext.broadcast(bitmap), shingle_sizes)

    def sift(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the hashes, text indices and positions of the shingles that pass the prefilter, in bounded batches."""
        bitmap = self.bitmap.value
        for size in self.shingle_sizes:
            text_indices, positions = enumerate_runs(
                np.maximum(words.counts - size + 1, 0)
            )
            hashes = words.hashes(words.first[text_indices] + positions, size).view(
                np.int64
            )
            hit_indices = np.flatnonzero(
                (bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63)) & 1
            )
            for start in range(0, len(hit_indices), _POSTINGS_BATCH_SIZE):
                batch_indices = hit_indices[start : start + _POSTINGS_BATCH_SIZE]
                yield hashes[batch_indices], text_indices[batch_indices], positions[
                    batch_indices
                ]


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the distinct benchmark windows, each with the number of shingles that a match may miss (`spare`)."""

    def split_into_windows(words: Column) -> Column:
        size = F.least(F.size(words), F.lit(config.window_words))
        window_count = F.when(size > 0, F.size(words) - size + 1)
        return F.transform(
            index_range(window_count), lambda start: F.slice(words, start + 1, size)
        )

    words = F.regexp_extract_all(
        F.translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        F.lit(_WORD_PATTERN),
        0,
    )
    return (
        benchmark.select(
            F.col("item_id").cast("string"),
            F.explode(let(words, split_into_windows)).alias("words"),
        )
        .groupBy("words")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("window_id", F.monotonically_increasing_id())
        .withColumn(
            "shingle_size", F.least(F.size("words"), F.lit(config.shingle_words))
        )
        .withColumn(
            "spare",
            F.expr(
                f"(size(words) - shingle_size + 1) * {100 - config.min_percent} DIV 100"
            ),
        )
    )


def _shingles(words: Column) -> Column:
    size = F.col("shingle_size")
    return F.transform(
        index_range(F.size(words) - size + 1),
        lambda i: F.array_join(F.slice(words, i + 1, size), " "),
    )


def _shingle_hashes() -> Column:
    return F.transform(_shingles(F.col("words")), lambda shingle: F.xxhash64(shingle))


def _count_missing_shingles() -> Column:
    # The optimizer may evaluate this before the bounds check, so a span that starts before the document must not raise.
    start = F.greatest(F.col("first_word") - F.col("context_start"), F.lit(0))
    span = F.slice(
        F.split(F.col("context").cast("string"), " "), start + 1, F.col("window_size")
    )
    match_flags = F.zip_with(
        let(span, _shingles),
        _shingles(F.col("words")),
        lambda actual, expected: actual.eqNullSafe(expected),
    )
    return F.size(F.array_remove(match_flags, True))


def _find_candidates(
    postings: DataFrame, prefixes: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Join postings to prefixes on `shingle`. Broadcast the prefixes if they fit; otherwise salt frequent shingles."""
    (prefix_bytes,) = prefixes.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + 16 * F.size("words"))
    ).first()
    if (prefix_bytes or 0) <= max_broadcast_bytes:
        return postings.join(F.broadcast(prefixes), "shingle")
    frequencies = prefixes.select("shingle", "frequency").distinct()
    rows_per_partition = (
        frequencies.agg(F.sum("frequency")).first()[0] or 1
    ) / shuffle_partitions(postings.sparkSession)
    salt_counts = frequencies.select(
        "shingle", F.ceil(F.col("frequency") / rows_per_partition).alias("pieces")
    )
    return salted_join(postings, prefixes, salt_counts.filter("pieces > 1"))


def _count_shingle_frequencies(docs: DataFrame, prefilter: _Sieve) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in iter_text_slices(batches):
            for hashes, _, _ in prefilter.sift(Words.of(batch["text"], _SEPARATORS)):
                yield dict(
                    zip(("shingle", "frequency"), np.unique(hashes, return_counts=True))
                )

    partial_counts = map_batches(
        docs.select("text"), count_partition, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _build_postings(docs: DataFrame, prefilter: _Sieve, window_words: int) -> DataFrame:
    """Return a posting per shingle that passes the prefilter, with all context words that a window could cover."""

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in iter_text_slices(batches):
            words = Words.of(batch["text"], _SEPARATORS)
            for hashes, text_indices, positions in prefilter.sift(words):
                n_words = words.counts[text_indices]
                start = np.maximum(positions - window_words + 1, 0)
                end = np.minimum(positions + window_words, n_words)
                yield {
                    name: batch[name].take(text_indices) for name in DOCUMENT_KEY
                } | {
                    "n_words": n_words,
                    "shingle": hashes,
                    "position": positions,
                    "context_start": start,
                    "context": words.phrases(
                        words.first[text_indices] + start, end - start
                    ),
                }

    schema = "doc_id long, text_key long, n_words int, shingle long, position int, context_start int, context binary"
    return map_batches(select_keyed_texts(docs), generate_postings, schema)
