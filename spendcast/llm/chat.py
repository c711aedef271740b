"""Conversion of chat logs to training texts, dropping snapshots that are contained in a later log entry.

Many services log the whole conversation after each turn, which would overrepresent early turns in training. A rolling
hash identifies every prefix of every conversation, and an anti-join keeps the conversations that are not a prefix of
a longer one. This step shuffles only digests, and both sides of the anti-join are deduplicated, so a greeting that
opens a third of all chats is a single row and causes no skew. Everything runs in Spark SQL.

The input has one row per message: `conv_id`, `turn`, `role` and `text`. Duplicate rows count once. A null role becomes
`unknown`, null text is treated as empty, and all rows with a null `conv_id` form one conversation. Messages are sorted
by `turn`, nulls first, then by role and the MD5 of the text. Only this order matters, not the turn numbers themselves.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.arrays import let, prefix_scan
from spendcast.session import checkpoint_reliably

TURNS_PER_PART = 4096

_MESSAGE_KEY = ["conversation", "message"]
_SEGMENT_KEY = ["conversation", "segment"]


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `opening`, role, `after_role`, text, `closing`, then `after_message`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_message: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column) -> Column:
        """Escape template markers in `text` by inserting a space, so that the text cannot inject another message."""
        for marker in (self.opening, self.closing):
            if len(marker.strip()) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one, keeping the smallest id among duplicates.

    The output columns are `conv_id`, `part`, `n_turns`, `n_copies` (the number of identical conversations, including
    this one), `text`, and `trained_spans`: the `start` and exclusive `end`, in code points, of each trained role's text
    and closing marker. Conversations with more than `turns_per_part` messages are split into parts to bound row size.
    """
    messages = _build_messages(turns)
    prefixes = _compute_prefix_hashes(messages.select(_MESSAGE_KEY).distinct())
    maximal_segments = checkpoint_reliably(
        prefixes.select(_SEGMENT_KEY)
        .distinct()
        .join(_filter_maximal_conversations(prefixes), "conversation")
    )
    message_positions = prefixes.join(maximal_segments, _SEGMENT_KEY).select(
        *_MESSAGE_KEY, "position", "n_copies"
    )
    header = F.concat(
        F.lit(template.opening),
        template.defused(F.col("message.role")),
        F.lit(template.after_role),
    )
    body = F.concat(template.defused(F.col("text")), F.lit(template.closing))
    rendered_message = F.struct(
        "position",
        F.concat(header, body, F.lit(template.after_message)).alias("text"),
        F.when(
            F.col("message.role").isin(*template.trained_roles), F.length(body)
        ).alias("trained_length"),
    )
    parts = (
        messages.dropDuplicates(_MESSAGE_KEY)
        .join(message_positions, _MESSAGE_KEY)
        .groupBy(
            "conversation",
            "n_copies",
            F.expr(f"position DIV {turns_per_part}").alias("part"),
        )
        .agg(F.sort_array(F.collect_list(rendered_message)).alias("messages"))
    )
    return parts.select(
        "conversation.conv_id",
        "part",
        F.size("messages").cast("long").alias("n_turns"),
        "n_copies",
        F.concat_ws("", "messages.text").alias("text"),
        _training_spans(F.col("messages"), len(template.after_message)).alias(
            "trained_spans"
        ),
    )


def _build_messages(turns: DataFrame) -> DataFrame:
    """Build each message's join keys and text. The keys are structs, which match in a join even if a field is null."""
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct("turn", role.alias("role"), F.md5(text).alias("digest")).alias(
            "message"
        ),
        text.alias("text"),
    )


def _compute_prefix_hashes(messages: DataFrame) -> DataFrame:
    """Return each message's `position` and the 128-bit prefix hashes including (`prefix`) and excluding (`before`) it.

    A prefix hash is the XOR of its message hashes, each salted with its position. Messages are range-partitioned into
    one `segment` per task. Window functions run within a segment and are combined with the aggregates of the
    conversation's preceding segments, so a huge conversation is spread across tasks however its turns are numbered.
    """
    segment_window = Window.partitionBy(_SEGMENT_KEY).orderBy("message")
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hash_halves = ("high", "low")

    # Range boundaries come from a random sample, so checkpoint to give all later steps the same partitioning.
    segmented = checkpoint_reliably(
        messages.repartitionByRange(*_MESSAGE_KEY).withColumn(
            "segment", F.spark_partition_id()
        )
    )
    numbered = _with_preceding_segment_aggs(
        segmented.withColumn("one", F.lit(1)), F.sum, ["one"]
    )
    numbered = numbered.withColumn(
        "position", F.col("earlier_one") + F.row_number().over(segment_window) - 1
    )
    message_hash = {
        half: F.xxhash64(F.lit(half), "position", "message.role", "message.digest")
        for half in hash_halves
    }
    hashed = numbered.withColumns(message_hash).withColumns(
        {f"rolled_{half}": F.bit_xor(half).over(running_window) for half in hash_halves}
    )
    prefix_hash = {
        half: F.col(f"rolled_{half}").bitwiseXOR(F.col(f"earlier_{half}"))
        for half in hash_halves
    }
    return _with_preceding_segment_aggs(
        checkpoint_reliably(hashed), F.bit_xor, hash_halves
    ).select(
        *_MESSAGE_KEY,
        "segment",
        "position",
        F.struct(*(prefix_hash[half].alias(half) for half in hash_halves)).alias(
            "prefix"
        ),
        F.struct(
            *(
                prefix_hash[half].bitwiseXOR(F.col(half)).alias(half)
                for half in hash_halves
            )
        ).alias("before"),
    )


def _with_preceding_segment_aggs(
    df: DataFrame, agg_func: Callable[[str], Column], columns: Sequence[str]
) -> DataFrame:
    """Add `earlier_<column>`: the aggregate over the conversation's preceding segments, or 0 in its first segment."""
    preceding_window = (
        Window.partitionBy("conversation")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    output_columns = [f"earlier_{name}" for name in columns]
    segment_aggs = df.groupBy(_SEGMENT_KEY).agg(
        *(agg_func(name).alias(name) for name in columns)
    )
    preceding_aggs = segment_aggs.select(
        *_SEGMENT_KEY, *(agg_func(name).over(preceding_window) for name in columns)
    )
    # Only a segment's first conversation can have started earlier, so at most one row per shuffle partition remains.
    preceding_aggs = checkpoint_reliably(
        preceding_aggs.toDF(*_SEGMENT_KEY, *output_columns).dropna(
            subset=output_columns
        )
    )
    return df.join(F.broadcast(preceding_aggs), _SEGMENT_KEY, "left").fillna(
        0, output_columns
    )


def _filter_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    full_hashes = prefixes.groupBy("conversation").agg(
        F.max_by("prefix", "position").alias("prefix")
    )
    deduplicated = full_hashes.groupBy("prefix").agg(
        F.min("conversation").alias("conversation"), F.count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefixes.filter("position > 0")
        .select(F.col("before").alias("prefix"))
        .distinct()
    )
    return deduplicated.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _training_spans(messages: Column, suffix_length: int) -> Column:
    def build_span(message: Column, end: Column) -> Column:
        return F.struct(
            (end - suffix_length - message["trained_length"]).alias("start"),
            (end - suffix_length).alias("end"),
        )

    end_offsets = prefix_scan(
        F.transform(messages, lambda message: F.length(message["text"])), operator.add
    )
    return let(
        F.zip_with(messages, end_offsets, build_span),
        lambda spans: F.filter(spans, lambda span: span["start"].isNotNull()),
    )
