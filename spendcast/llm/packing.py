"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Pieces are distributed over partitions of bounded size, and each partition is packed using best-fit decreasing. Nearly
full bins are final. Underfilled bins from several partitions become the items of a parent partition, which packs them
the same way, and so on up a tree. Packing uses only row ids and lengths, never the token ids.
"""

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.arrays import index_range, let
from spendcast.llm.frames import temp_column_name
from spendcast.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary, with_token_ids
from spendcast.session import checkpoint_reliably


@dataclass(frozen=True)
class PackingConfig:
    """The sequence capacity in tokens and the shape of the packing tree.

    A bin is final once its fill ratio reaches `full_share`. To keep about `partition_items` items per partition at
    every level, each passes at most `partition_items // fan_in` of its emptiest bins to its parent. The rest are final.
    """

    capacity: int = 4096
    full_share: float = 0.998
    partition_items: int = 16_384
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.partition_items:
            raise ValueError(
                "The capacity must be positive, and the fan-in from 2 to the items of a partition"
            )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and split each row, returning `doc_id`, `piece` (zero-based), `start`, `length` and `ids`.

    Only documents over the capacity are split, into full pieces and a remainder. An empty or null text produces one
    piece containing the end token id. Duplicate rows and rows with a null id are processed like any other.
    """
    piece_bytes = config.capacity * TOKEN_ID_DTYPE.itemsize

    def split_ids(ids: Column) -> Column:
        piece_indices = index_range(F.ceil(F.length(ids) / piece_bytes))
        return F.transform(
            piece_indices, lambda i: F.substring(ids, i * piece_bytes + 1, piece_bytes)
        )

    tokenized_df = with_token_ids(docs.select("doc_id", "text"), vocabulary)
    return tokenized_df.select(
        "doc_id", F.posexplode(let(F.col("ids"), split_ids)).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {config.capacity}L AS start",
        f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
    )


def with_placement(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add `sequence_id` and `offset` to each piece. Its `length` must be between 0 and the capacity.

    The pieces of a sequence are contiguous from offset 0. Pieces of equal length are placed in input order.
    """
    id_col = temp_column_name()
    # Partition by checkpointed row id rather than content, so a large source or group of duplicates can't cause skew.
    pieces = checkpoint_reliably(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    num_pieces, num_valid = pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(0, config.capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 0 to {config.capacity}"
        )

    num_partitions = max(1, math.ceil(num_pieces / config.partition_items))
    items_df = pieces.selectExpr(
        f"{id_col} AS item",
        "bigint(length)",
        f"pmod(xxhash64({id_col}), {num_partitions}) AS part",
    )
    levels = [_pack_level(items_df, config)]
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / config.fan_in)
        underfilled_df = levels[-1].filter("passed_up AND item = bin")
        items_df = underfilled_df.selectExpr(
            "item", "bin_length AS length", f"part DIV {config.fan_in} AS part"
        )
        levels.append(_pack_level(items_df, config))

    placements_df = levels.pop().select("item", "bin", "offset")
    for level_df in reversed(levels):
        placements_df = level_df.join(
            placements_df.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        ).selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + zeroifnull(outer_offset) AS offset",
        )
    return pieces.join(
        placements_df.toDF(id_col, "sequence_id", "offset"), id_col
    ).drop(id_col)


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Concatenate placed pieces into one row per `sequence_id`, with `length`, `ids`, `doc_ids` and their `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    # Casting to strings lets the binary values be concatenated byte for byte in linear time.
    ids = F.concat_ws("", F.col("pieces.ids").cast("array<string>")).cast("binary")
    return (
        placed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .withColumns(
            {
                "ids": ids,
                "doc_ids": F.col("pieces.doc_id"),
                "offsets": F.col("pieces.offset"),
            }
        )
        .drop("pieces")
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign items in order to the fullest bin they fit. Return their bin ids (the bin's first item) and offsets."""
    open_bins: list[tuple[int, int]] = []
    bins, offsets = [], []
    for item_idx, length in enumerate(lengths):
        best_fit_idx = bisect_left(open_bins, (length,))
        free_space, bin_id = (
            open_bins.pop(best_fit_idx)
            if best_fit_idx < len(open_bins)
            else (capacity, item_idx)
        )
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins, offsets


def _pack_level(items_df: DataFrame, config: PackingConfig) -> DataFrame:
    """Pack each partition independently. A bin takes the id of its first item, so bin ids are unique."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = partition["length"].to_numpy()
        bins, offsets = pack_best_fit(lengths.tolist(), config.capacity)
        unique_bins, bin_idx = np.unique(bins, return_inverse=True)
        bin_lengths = np.bincount(bin_idx, lengths).astype(np.int64)
        emptiest_bins = np.argsort(bin_lengths, kind="stable")[
            : config.partition_items // config.fan_in
        ]
        needs_repacking = np.zeros(len(unique_bins), bool)
        needs_repacking[emptiest_bins] = (
            bin_lengths[emptiest_bins] < config.full_share * config.capacity
        )
        placement = {
            "bin": partition["item"].take(bins),
            "offset": offsets,
            "bin_length": bin_lengths[bin_idx],
        }
        passthrough_cols = {name: partition[name] for name in ("item", "part")}
        return pa.table(
            passthrough_cols | placement | {"passed_up": needs_repacking[bin_idx]}
        )

    schema = "item long, part long, bin long, offset long, bin_length long, passed_up boolean"
    return checkpoint_reliably(
        items_df.groupBy("part").applyInArrow(pack_partition, schema)
    )
