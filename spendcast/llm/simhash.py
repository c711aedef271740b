"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints at a small Hamming distance.

Documents are aggregated by fingerprint before pairing, so a group of exact duplicates takes one trie leaf regardless
of its size. Texts are scanned once to compute fingerprints; only ids and fingerprints are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.components import connected_components
from spendcast.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_small,
    join_by_document,
    select_keyed_texts,
    look_up,
)
from spendcast.llm.text_batches import (
    ColumnBatch,
    Words,
    enumerate_runs,
    with_text_results,
)
from spendcast.llm.trie_join import hamming_links
from spendcast.session import checkpoint_reliably

SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `fingerprint`, a long whose bits are those set in more than half of the text's XXH64 shingle hashes.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. Every occurrence of a shingle counts. A text
    shorter than `shingle_words` words forms a single shingle. Null texts and texts without words get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> ColumnBatch:
        words = Words.of(texts)
        shingle_sizes = np.clip(words.counts, 1, shingle_words)
        shingle_counts = words.counts - shingle_sizes + 1
        text_idx, positions = enumerate_runs(shingle_counts)
        hashes = words.hashes(
            words.first[text_idx] + positions, shingle_sizes[text_idx]
        )
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        histograms = (
            np.bincount(256 * text_idx + byte, minlength=256 * len(texts))
            for byte in _transpose_hash_bytes(hashes)
        )
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
        )
        majority_bits = np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
        )
        return {"fingerprint": majority_bits.view("<i8").ravel()}

    return with_text_results(docs, compute_fingerprints, "fingerprint long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row with `doc_id`, `text_key`, `fingerprint`, `component_id` (the group's smallest id,
    null only if all ids are null), `group_size` (a row count) and `is_first`, which flags the rows of the group's
    representative document. Texts without words form a single group.
    """
    fingerprinted = checkpoint_reliably(
        with_fingerprint(select_keyed_texts(docs), shingle_words).drop("text")
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    leaves = checkpoint_reliably(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
    )
    components = connected_components(
        hamming_links(leaves.select("fingerprint"), max_distance, spanning=True)
    )
    duplicate_leaves = checkpoint_reliably(
        leaves.join(components.toDF("fingerprint", "component"), "fingerprint", "left")
        .filter("size > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_stats = checkpoint_reliably(
        duplicate_leaves.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("size").alias("size")
        )
    )
    groups = checkpoint_reliably(
        look_up(
            duplicate_leaves.select("fingerprint", "component"),
            component_stats,
            "component",
        )
    )
    representative = F.coalesce("first", sort_key)
    return look_up(fingerprinted, groups, "fingerprint", "left").select(
        *DOCUMENT_KEY,
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (representative == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the smallest id, with ties broken arbitrarily."""
    duplicate_groups = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    duplicate_keys = checkpoint_reliably(
        duplicate_groups.groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    unique_docs = join_by_document(
        docs, broadcast_if_small(duplicate_keys.select(*DOCUMENT_KEY)), "left_anti"
    )
    repeated_representative_keys = duplicate_keys.filter("is_first").select(
        *DOCUMENT_KEY
    )
    if not repeated_representative_keys.count():
        return unique_docs
    repeated_representatives = join_by_document(
        docs, broadcast_if_small(repeated_representative_keys), "left_semi"
    )
    return unique_docs.union(
        repeated_representatives.dropDuplicates(["doc_id", "text"])
    )


def _transpose_hash_bytes(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
