"""Hamming distance self-join of 64-bit fingerprints, using pairwise traversal of a binary trie.

Each node pair tracks the Hamming distance between its prefixes and is pruned once that exceeds the limit. Spark
traverses the top of the trie with joins and keeps descending wherever a node is still too large, so dense clusters are
split as deeply as needed. Pairs of small nodes are then traversed locally within tasks.

Near the root almost every node exists, so the full distance limit would prune little there. However, a matching pair
has at most half of the allowed mismatches in its first half, or fewer than half in its second (Mihov and Schulz, 2004).
The join therefore uses two tries, one with the halves swapped, and applies the tighter limit to the first 32 levels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.components import Edges, contract_to_stars
from spendcast.llm.frames import broadcast_if_small
from spendcast.llm.text_batches import ColumnBatch, map_batches
from spendcast.session import checkpoint_reliably

MAX_NODE_SIZE = 65_536

_BITS = 64
_HALF_BITS = 32
_LEVELS_PER_JOIN = 4
_PAIR_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class _DistanceLimits:
    """Maximum Hamming distances for a full trie path and for its first half."""

    whole: int

    def first_half(self, swapped: bool) -> int:
        return (self.whole - swapped) // 2

    def allows(self, diff_bits: Column) -> Column:
        half_limit = F.when(F.col("swapped"), self.first_half(True)).otherwise(
            self.first_half(False)
        )
        return (F.bit_count(diff_bits) <= self.whole) & (
            F.bit_count(F.shiftrightunsigned(diff_bits, _HALF_BITS)) <= half_limit
        )


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    spanning: bool = False,
    max_node_size: int = MAX_NODE_SIZE,
) -> DataFrame:
    """Return one edge (`a`, `b`) for each pair of the distinct `fingerprint` values within `max_distance` bits.

    With `spanning`, each task reduces its edges to a smaller set with the same connected components.
    """
    if max_distance < 0 or max_node_size < 1:
        raise ValueError(
            "The distance can't be negative, and a node must hold a fingerprint at least"
        )
    limits = _DistanceLimits(max_distance)

    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for swapped, depth, *nodes in zip(*batch.columns):
                left, right = sorted(
                    (np.sort(node.values.to_numpy().view(np.uint64)) for node in nodes),
                    key=np.min,
                )
                edges = _traverse_subtries(
                    left, right, depth.as_py(), limits, swapped.as_py()
                )
                yield from (
                    {"a": a, "b": b}
                    for a, b in ([contract_to_stars(edges)] if spanning else edges)
                )

    swapped_halves = f"shiftleft(fingerprint, {_HALF_BITS}) | shiftrightunsigned(fingerprint, {_HALF_BITS})"
    paths = fingerprints.selectExpr(
        f"stack(2, false, fingerprint, true, {swapped_halves}) AS (swapped, path)"
    )
    small_pairs = reduce(
        DataFrame.union, _small_node_pairs(paths, limits, max_node_size)
    )
    return map_batches(small_pairs, traverse_batches, "a long, b long")


def _small_node_pairs(
    paths: DataFrame, limits: _DistanceLimits, max_node_size: int
) -> Iterator[DataFrame]:
    """For each depth, yield the unpruned node pairs that are small enough for one task, with their paths."""
    pairs = paths.sparkSession.sql(
        "SELECT explode(array(false, true)) AS swapped, 0L AS left, 0L AS right"
    )
    for depth in range(_LEVELS_PER_JOIN, _BITS + 1, _LEVELS_PER_JOIN):
        paths = paths.withColumn("node", _prefix("path", depth))
        nodes = checkpoint_reliably(
            paths.groupBy("swapped", "node").agg(
                (F.count("*") <= max_node_size).alias("small")
            )
        )
        pairs = checkpoint_reliably(_child_pairs(pairs, nodes, depth, limits))
        subtries = (
            paths.join(
                broadcast_if_small(nodes.filter("NOT small")),
                ["swapped", "node"],
                "left_anti",
            )
            .groupBy("swapped", "node")
            .agg(F.collect_list("path"))
        )
        yield (
            pairs.filter("small")
            .join(subtries.toDF("swapped", "left", "left_paths"), ["swapped", "left"])
            .join(
                subtries.toDF("swapped", "right", "right_paths"), ["swapped", "right"]
            )
            .select("swapped", F.lit(depth).alias("depth"), "left_paths", "right_paths")
        )
        pairs = pairs.filter("NOT small")
        if not pairs.count():
            return
        pending_nodes = pairs.selectExpr(
            "swapped", "explode(array(left, right)) AS node"
        ).distinct()
        paths = checkpoint_reliably(
            paths.join(
                broadcast_if_small(pending_nodes), ["swapped", "node"], "left_semi"
            )
        )


def _child_pairs(
    pairs: DataFrame, nodes: DataFrame, depth: int, limits: _DistanceLimits
) -> DataFrame:
    """Expand each node pair into the pairs of existing children that are within the distance limits."""
    parents = pairs.select(
        "swapped", F.col("left").alias("parent"), F.col("right").alias("partner")
    )
    parent = _prefix("left", depth - _LEVELS_PER_JOIN)
    children = nodes.toDF("swapped", "left", "left_small").withColumn("parent", parent)
    branches_sql = f"transform(sequence(0L, {2**_LEVELS_PER_JOIN - 1}L), way -> partner | shiftleft(way, {_BITS - depth}))"
    return (
        parents.join(children, ["swapped", "parent"])
        .withColumn("right", F.explode(F.expr(branches_sql)))
        .filter(
            (F.col("left") <= F.col("right"))
            & limits.allows(F.col("left").bitwiseXOR(F.col("right")))
        )
        .join(nodes.toDF("swapped", "right", "right_small"), ["swapped", "right"])
        .select(
            "swapped",
            "left",
            "right",
            (F.col("left_small") & F.col("right_small")).alias("small"),
        )
    )


def _prefix(column: str, depth: int) -> Column:
    return F.col(column).bitwiseAND(
        F.lit(-1 << (_BITS - depth) if depth else 0).cast("long")
    )


def _traverse_subtries(
    left: np.ndarray,
    right: np.ndarray,
    depth: int,
    limits: _DistanceLimits,
    swapped: bool,
) -> Iterator[Edges]:
    """Traverse two subtries to their leaves and yield matching pairs. Both are sorted path arrays, the lower one first.

    A node is an index range into its array. Each column of a frontier is a node pair: the left range, the right range,
    and the Hamming distance between their prefixes.
    """
    distance = (int(left[0] ^ right[0]) >> (_BITS - depth)).bit_count()
    stack = [(depth, np.array([[0], [len(left)], [0], [len(right)], [distance]]))]
    while stack:
        depth, frontier = stack.pop()
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        a, b = _filter_matching_pairs(
            left[frontier[0, is_leaf_pair]],
            right[frontier[2, is_leaf_pair]],
            limits,
            swapped,
        )
        if len(a):
            yield a, b
        if is_leaf_pair.all():
            continue
        left_start, left_end, right_start, right_end, distance = frontier[
            :, ~is_leaf_pair
        ]
        right_children = _child_ranges(right, right_start, right_end, depth)
        frontier = np.hstack(
            [
                np.stack(
                    [*left_child, *right_child, distance + (left_bit != right_bit)]
                )
                for left_bit, left_child in enumerate(
                    _child_ranges(left, left_start, left_end, depth)
                )
                for right_bit, right_child in enumerate(right_children)
            ]
        )
        max_distance = (
            limits.first_half(swapped) if depth < _HALF_BITS else limits.whole
        )
        frontier = frontier[
            :,
            (frontier[0] < frontier[1])
            & (frontier[2] < frontier[3])
            & (frontier[4] <= max_distance),
        ]
        # Drop symmetric duplicates: a node paired with itself produces each child pair in both orders.
        frontier = frontier[:, left[frontier[0]] <= right[frontier[2]]]
        for start in range(0, frontier.shape[1], _PAIR_BATCH_SIZE):
            stack.append((depth + 1, frontier[:, start : start + _PAIR_BATCH_SIZE]))


def _child_ranges(
    paths: np.ndarray, start: np.ndarray, end: np.ndarray, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    shift = _BITS - 1 - depth
    split = np.searchsorted(paths, ((paths[start] >> shift) | 1) << shift)
    return [(start, split), (split, end)]


def _filter_matching_pairs(
    a: np.ndarray, b: np.ndarray, limits: _DistanceLimits, swapped: bool
) -> Edges:
    """Return the matching path pairs as fingerprints. The swapped trie emits only pairs that the other trie prunes."""
    if swapped:
        a = (a << _HALF_BITS) | (a >> _HALF_BITS)
        b = (b << _HALF_BITS) | (b >> _HALF_BITS)
    exceeds_half_limit = np.bitwise_count((a ^ b) >> _HALF_BITS) > limits.first_half(
        False
    )
    is_match = (
        (a != b)
        & (np.bitwise_count(a ^ b) <= limits.whole)
        & (exceeds_half_limit == swapped)
    )
    return a[is_match].view(np.int64), b[is_match].view(np.int64)
