"""Test conversation deduplication and formatting against a pairwise reference. All chat turns are synthetic."""

import random
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from spendcast.llm import chat, queries
from spendcast.llm.chat import ChatTemplate, format_conversations
from spendcast.session import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import assert_no_python_udfs


def create_turns_df(spark, rows):
    turns_df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys(("conversation", "message", "position", "part"), F.lit("clash"))
    )


def format_chatml(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def compute_expected_rows(conversations, turns_per_part):
    for conv_id, turns in conversations.items():
        duplicate_ids = [
            other_id
            for other_id, messages in conversations.items()
            if messages == turns
        ]
        is_prefix = any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations.values()
        )
        if conv_id == min(duplicate_ids) and not is_prefix:
            for part, start in enumerate(range(0, len(turns), turns_per_part)):
                messages = turns[start : start + turns_per_part]
                yield conv_id, part, len(messages), len(duplicate_ids), format_chatml(
                    messages
                )


@pytest.mark.parametrize("turns_per_part", [3, 4096])
def test_removes_duplicate_and_prefix_conversations(
    spark, large_table_plans, turns_per_part
):
    rng = random.Random(0)
    choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    conversations = {
        conv_id: rng.choices(choices, k=rng.randint(1, 7)) for conv_id in range(150)
    }
    conversations |= {150 + i: conversations[i][:5] for i in range(50)}
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in zip(
            sorted(rng.sample(range(-3, 20), len(messages))), messages
        )
    ]
    result_df = format_conversations(
        create_turns_df(spark, rows + rows[::7]), turns_per_part=turns_per_part
    )
    assert_same_rows(
        result_df.drop("trained_spans"),
        compute_expected_rows(conversations, turns_per_part),
    )


def test_skewed_turn_is_split_across_tasks(spark, large_table_plans):
    texts = sorted(
        (f"message {i}" for i in range(6000)),
        key=lambda text: md5(text.encode()).hexdigest(),
    )
    skewed_messages = [("user", text) for text in texts]
    conversations = {
        1: skewed_messages[:1500],
        2: skewed_messages,
        3: [("user", "again")],
    }
    rows = [
        (conv_id, 0, *message)
        for conv_id, messages in conversations.items()
        for message in messages
    ]
    result_df = format_conversations(
        create_turns_df(spark, rows + rows[-1:] * 6000), turns_per_part=50
    )
    assert_same_rows(
        result_df.drop("trained_spans"), compute_expected_rows(conversations, 50)
    )
    segment_counts_df = (
        chat._compute_prefix_hashes(chat._build_messages(create_turns_df(spark, rows)))
        .groupBy("segment")
        .count()
    )
    assert max(size for _, size in segment_counts_df.collect()) < len(rows) / 4


def test_handles_nulls_ties_special_tokens_and_long_texts(spark):
    long_text = "é" * 1_500_000
    rows = [
        (None, 1, "assistant", "😀 <|im_end|> yes"),
        (None, None, None, None),
        (1, 0, "user", "tied"),
        (1, 0, "assistant", long_text),
        (1, 1, "assistant", ""),
    ]
    expected = {
        None: [("unknown", ""), ("assistant", "😀 < |im_end|> yes")],
        1: [("assistant", long_text), ("user", "tied"), ("assistant", "")],
    }
    actual = format_conversations(create_turns_df(spark, rows)).collect()
    assert {row.conv_id: row.text for row in actual} == {
        conv_id: format_chatml(messages) for conv_id, messages in expected.items()
    }
    for row in actual:
        responses = [
            f"{text}<|im_end|>"
            for role, text in expected[row.conv_id]
            if role == "assistant"
        ]
        assert [row.text[start:end] for start, end in row.trained_spans] == responses


def test_handles_custom_template_and_empty_input(spark):
    template = ChatTemplate("### ", ": ", "</s>", "", trained_roles=("bot",))
    (row,) = format_conversations(
        create_turns_df(spark, [(1, 0, "user", "hi"), (1, 1, "bot", "ho")]), template
    ).collect()
    assert (row.text, row.trained_spans) == (
        "### user: hi</s>### bot: ho</s>",
        [(25, 31)],
    )
    assert format_conversations(create_turns_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, larger_dir):
    conversations = {}
    for conv_id, _, *message in sorted(
        queries.read_table(spark, larger_dir, "conversations").collect()
    ):
        conversations.setdefault(conv_id, []).append(message)
    result_df = queries.rendered_conversations(spark, larger_dir)
    assert_same_rows(
        result_df.drop("trained_spans"), compute_expected_rows(conversations, 4096)
    )
    assert_no_python_udfs(result_df, shuffles=True)
