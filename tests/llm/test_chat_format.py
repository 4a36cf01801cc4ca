"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest

from slabledger.llm import chat_format
from tests.llm.corpora import with_conflicting_columns
from tests.support import iter_executed_nodes, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def create_turns_df(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_drops_conversations_that_are_prefixes_of_others(spark, turns_per_part):
    rng = random.Random(1)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [tuple(rng.choices(choices, k=rng.randrange(1, 7))) for _ in range(300)]
    rows = [
        (conv_id, conv_id % 3 + position * (1 + conv_id % 2), *turn)
        for conv_id, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    expected = [
        (chats.index(chat), len(chat), chats.count(chat))
        for chat in set(chats) - prefixes
    ]
    turns_df = create_turns_df(spark, rng.sample(rows, len(rows)) + rows[:50])
    assert collect_sorted_rows(
        chat_format.drop_prefix_conversations(turns_df, turns_per_part)
    ) == sorted(expected)


def test_loss_spans_cover_assistant_turns(spark):
    turns = [
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "<|im_end|>x"),
        ("assistant", None),
    ]
    rows = [(7, n, *turn) for n, turn in enumerate(turns)] + [(3, 0, *turns[0])]
    (chat,) = chat_format.format_chats(create_turns_df(spark, rows)).collect()
    assert chat.conv_id == 7 and chat.text == (
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n< |im_end|>x<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    span_texts = [chat.text[start:end] for start, end in chat.learned_spans]
    assert span_texts == ["Hello<|im_end|>\n", "<|im_end|>\n"]

    parts_df = chat_format.format_chats(create_turns_df(spark, rows), turns_per_part=3)
    parts = collect_sorted_rows(parts_df, "part", "text")
    assert len(parts) == 2 and "".join(text for _, text in parts) == chat.text


def test_handles_nulls_ties_and_long_texts(spark):
    long_text = "x" * 1_000_000
    rows = [
        *[(None, 0, "user", long_text), (None, None, None, None)],
        *[
            (1, 0, "user", "a"),
            (1, 0, "user", "b"),
            (2, 5, "user", "b"),
            (2, 5, "user", "a"),
        ],
        *[(3, 0, "ab", "c"), (4, 0, "a", "bc")],
    ]
    plain_template = chat_format.ChatTemplate(
        opening="", after_role=": ", closing="\n", markers=()
    )
    formatted_df = chat_format.format_chats(
        create_turns_df(spark, rows), plain_template
    )
    chats = {row.conv_id: row for row in formatted_df.collect()}
    assert {conv_id: chat.copies for conv_id, chat in chats.items()} == {
        None: 1,
        1: 2,
        3: 1,
        4: 1,
    }
    assert chats[None].text == f"unknown: \nuser: {long_text}\n"


def test_text_of_prefix_conversations_is_not_shuffled(spark):
    rows = [
        (100 * chat + length, turn, "user", f"{chat} {turn} " * 500)
        for chat in range(3)
        for length in range(1, 21)
        for turn in range(length)
    ]
    chats_df = chat_format.format_chats(create_turns_df(spark, rows))
    assert collect_sorted_rows(chats_df, "conv_id", "n_turns") == [
        (20, 20),
        (120, 20),
        (220, 20),
    ]
    exchanges = [
        node for node in iter_executed_nodes(chats_df) if node.nodeName() == "Exchange"
    ]
    shuffle_bytes = sum(node.metrics().apply("dataSize").value() for node in exchanges)
    retained_bytes = sum(
        len(text) for conv_id, _, _, text in rows if conv_id % 100 == 20
    )
    assert retained_bytes < shuffle_bytes < 1.2 * retained_bytes


def test_empty_input_returns_no_chats(spark):
    assert chat_format.format_chats(create_turns_df(spark, [])).isEmpty()
