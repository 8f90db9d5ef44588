"""Tests that formatted conversations round-trip exactly. All turns are synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.chat import (
    ChatTemplate,
    format_conversations,
    compute_conversation_checksums,
)
from tests.support import assert_same_rows, make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *ChatTemplate().controls,
    "\\",
    "\n",
    "<",
    ">",
    "|",
    "/",
    "s",
    "[",
    "é",
    "🙂",
    "assistant",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escape_removes_control_strings_and_round_trips(text):
    template = ChatTemplate()
    escaped = template.escape(pa.array([text]))[0].as_py()
    assert not any(control in escaped for control in template.controls)
    assert template.unescape(escaped) == text


def test_formats_text_and_loss_spans_for_short_conversation(spark):
    turns_df = make_df(
        spark, TURN_SCHEMA, [(1, 1, "assistant", "a</s>"), (1, 0, "user", "é?")]
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == "<|user|>\né?</s>\n<|assistant|>\na<\\/s></s>\n"
    assert row.loss_spans == [(30, 6)]


def test_edge_case_and_large_conversations_round_trip_in_bounded_parts(spark):
    rng = random.Random(5)
    roles = ["user", "assistant", "assistant", "system", None, "|>\n<|assistant", ">x<"]
    rows = [
        (
            rng.choice([None, 1, 1, 1, rng.randrange(40)]),
            rng.choice([None, 0, rng.randrange(-20, 200)]),
            rng.choice(roles),
            rng.choice([None, "", *["".join(rng.choices(FRAGMENTS, k=6))] * 4]),
        )
        for _ in range(600)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long </s> " * 300_000)]
    turns_df = make_df(spark, TURN_SCHEMA, rows).withColumns(
        {"place": F.lit("mine"), "part": F.lit("mine")}
    )
    formatted_df = format_conversations(turns_df, part_turns=8)

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert_same_rows(
        compute_conversation_checksums(formatted_df).drop("formatted_chars"), expected
    )
    assert max(row.text.count("</s>") for row in formatted_df.collect()) == 8


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_checksums(
        format_conversations(make_df(spark, TURN_SCHEMA, []))
    ).isEmpty()


@pytest.mark.parametrize(
    "options", [{"turn_end": "\n"}, {"controls": ("<|", "|>", "</s>", "##")}]
)
def test_rejects_template_that_cannot_round_trip(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)
