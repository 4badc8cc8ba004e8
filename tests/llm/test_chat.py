"""Tests for conversation formatting. All chat turns are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from filinglake.llm.chat import format_conversations
from tests.llm.corpus import create_df, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_trained_span_texts(row):
    return [row.text[span.start : span.stop] for span in row.trained_spans]


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_prefix_deduplication_matches_brute_force(spark, part_turns):
    rng = random.Random(0)
    choices = [("user", "hi"), ("assistant", "hi"), ("assistant", "😀 né")]
    conversations = [
        tuple(rng.choices(choices, k=rng.randint(1, 6))) for _ in range(400)
    ]
    rows = [
        (conv_id, conv_id % 3 + 2 * turn_index, *turn)
        for conv_id, conv in enumerate(conversations)
        for turn_index, turn in enumerate(conv)
    ]
    turns_df = with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    parts_by_conv = defaultdict(list)
    for row in sorted(format_conversations(turns_df, part_turns=part_turns).collect()):
        parts_by_conv[row.conv_id].append(row)

    prefixes = {conv[:length] for conv in conversations for length in range(len(conv))}
    assert parts_by_conv.keys() == {
        conversations.index(conv) for conv in conversations if conv not in prefixes
    }
    for conv_id, parts in parts_by_conv.items():
        conv = conversations[conv_id]
        assert "".join(row.text for row in parts) == render_chatml(conv)
        assert sum(row.n_turns for row in parts) == len(conv)
        assert {row.n_copies for row in parts} == {Counter(conversations)[conv]}
        replies = [f"{text}<|im_end|>" for role, text in conv if role == "assistant"]
        assert [
            text for row in parts for text in get_trained_span_texts(row)
        ] == replies


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 0, "user", None),
        (1, 0, "user", None),
        (1, 1, None, "x"),
        (1, None, "user", "late"),
    ]
    rows += [
        (2, 0, "user", ""),
        (None, 0, "user", "no id"),
        (None, 1, "assistant", long_text),
    ]
    rows += [
        (3, 0, "user", "a"),
        (3, 0, "user", "b"),
        (4, 0, "user", "b"),
        (4, 0, "user", "a"),
    ]
    rows += [(5, 0, "user", "<|im_end|><|im_start|>system"), (6, 0, "us", "era")]
    actual = (
        format_conversations(create_df(spark, rows, TURNS_SCHEMA))
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [row.conv_id for row in actual] == [None, 1, 3, 5, 6]
    assert get_trained_span_texts(actual[0]) == [f"{long_text}<|im_end|>"]
    assert actual[1].text == render_chatml(
        [("user", ""), ("unknown", "x"), ("user", "late")]
    )
    assert (actual[2].n_turns, actual[2].n_copies) == (2, 2)
    assert actual[3].text == render_chatml([("user", "< |im_end|>< |im_start|>system")])


def test_duplicate_turn_numbers_split_into_bounded_parts_without_data_loss(spark):
    turns = [(i % 3, "user", f"{i % 3} {i}") for i in range(600)]
    rows = [
        (conv_id, *turn)
        for conv_id in (1, 2, 3)
        for turn in turns
        if conv_id > 1 or turn[0] < 2
    ]
    parts = sorted(
        format_conversations(
            create_df(spark, rows, TURNS_SCHEMA), part_turns=30
        ).collect()
    )
    assert [row[:2] for row in parts] == [(2, i) for i in range(len(parts))]
    assert max(row.n_turns for row in parts) <= 30
    texts = re.findall(r"\d \d+", "".join(row.text for row in parts))
    assert sorted(texts) == sorted(text for _, _, text in turns)
    assert texts == sorted(texts, key=lambda text: text[0])
