"""Tests for chat formatting: lossless round trips and template edge cases, on synthetic turns."""

from __future__ import annotations

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starboard.llm import chat
from starboard.llm.chat import Span, Template, Turn, render_incrementally
from starboard.workspace import create_small_df
from tests import support
from tests.llm.support import LARGE_SCALE_SETTINGS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIALOGUE = [Turn("user", "Hi"), Turn("assistant", "[hm]Hello"), Turn("user", "Bye")]

FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<",
    "|",
    "\\",
    "\n",
    "assistant",
    "🙂",
    chat._PLACEHOLDER,
]
tricky_text = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def get_loss_segments(text, spans):
    return [text[span.text_start : span.text_end] for span in spans if span.in_loss]


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript, len(loss_text), loss_digest


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.builds(Turn, st.just("assistant") | tricky_text, tricky_text), max_size=5
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(turns):
    text, rewrites_history, spans = render_incrementally(turns)
    assert not rewrites_history and chat.parse_chatml(text) == turns
    assert text.count("<|") == 2 * len(turns)
    for span, turn in zip(spans, turns, strict=True):
        assert chat.parse_chatml(text[span.start : span.end]) == [turn]
    assistant_texts = [turn.text for turn in turns if turn.role == "assistant"]
    assert (
        list(map(chat.unescape_chatml, get_loss_segments(text, spans)))
        == assistant_texts
    )


def test_renders_template_with_preamble_numbering_and_quoting():
    def render(turns):
        return "BEGIN " + "".join(
            f"{n}:{json.dumps(turn.text)};" for n, turn in enumerate(turns)
        )

    turns = [Turn("user", "1"), Turn("assistant", '1:"')]
    text, rewrites_history, spans = render_incrementally(turns, Template(render))
    assert (text, rewrites_history) == (r'BEGIN 0:"1";1:"1:\"";', False)
    assert spans == [
        Span("user", 0, 12, 9, 10),
        Span("assistant", 12, 21, 15, 19, True),
    ]


def test_detects_template_that_drops_earlier_reasoning():
    def render(turns):
        history = [turn.text.removeprefix("[hm]") for turn in turns[:-1]]
        return "".join(f"({text})" for text in [*history, turns[-1].text])

    turns = [*DIALOGUE, Turn("assistant", "[hm]Ciao")]
    text, rewrites_history, spans = render_incrementally(turns, Template(render))
    assert rewrites_history and spans[:2] == [
        Span("user", 0, 4, 1, 3),
        Span("assistant"),
    ]
    assert get_loss_segments(text, spans) == ["[hm]Ciao"]


def test_loss_mask_excludes_text_omitted_by_template():
    text, rewrites_history, spans = render_incrementally(
        DIALOGUE, Template(lambda turns: "." * len(turns))
    )
    assert not rewrites_history and get_loss_segments(text, spans) == []


def test_handles_nulls_ties_duplicates_and_very_long_turns(spark):
    long_text = "<|" * 500_000
    rows = [
        (1, None, "user", "unnumbered"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "assistant", None),
        (1, -2, None, "first"),
        (None, 0, "assistant", long_text),
        (None, 0, "assistant", long_text),
    ]
    turns_df = create_small_df(spark, rows, TURNS_SCHEMA).withColumn(
        "part", lit("clashing")
    )
    formatted_df = chat.format_conversations(turns_df)
    ordered_turns = [
        ("", "first"),
        ("assistant", ""),
        ("user", "a"),
        ("user", "b"),
        rows[0][2:],
    ]
    expected = [
        expected_digests(1, ordered_turns),
        expected_digests(None, [("assistant", long_text)] * 2),
    ]
    actual_df = chat.digest_conversations(formatted_df).drop(
        "formatted_chars", "rewrites_history"
    )
    support.assert_rows(actual_df, expected)


def test_skew_handling_preserves_conversation_parts(spark):
    turn_counts = {1: 500, 2: 2, None: 40}
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(500)]
    rows = [
        (conv_id, 3 * n, *turns[n])
        for conv_id, count in turn_counts.items()
        for n in range(count)
    ]
    turns_df = create_small_df(spark, rows[::-1], TURNS_SCHEMA).repartition(4)
    baseline_rows = chat.format_conversations(turns_df, turns_per_part=16).collect()
    assert max(len(row.spans) for row in baseline_rows) == 16
    with support.settings(spark, LARGE_SCALE_SETTINGS):
        formatted_df = chat.format_conversations(turns_df, turns_per_part=16)
        support.assert_rows(formatted_df, baseline_rows)
        actual_df = chat.digest_conversations(formatted_df).drop(
            "formatted_chars", "rewrites_history"
        )
        support.assert_rows(
            actual_df,
            [
                expected_digests(conv_id, turns[:n])
                for conv_id, n in turn_counts.items()
            ],
        )


def test_flags_history_rewrites_per_conversation(spark):
    rows = [(1, 0, "user", "alone"), (2, 0, "user", "one"), (2, 1, "assistant", "two")]
    last_turn_template = Template(lambda turns: turns[-1].text)
    formatted_df = chat.format_conversations(
        create_small_df(spark, rows, TURNS_SCHEMA), last_turn_template
    )
    support.assert_rows(
        formatted_df.select("conv_id", "rewrites_history"), [(1, False), (2, True)]
    )


@pytest.mark.parametrize("options", [{}, LARGE_SCALE_SETTINGS])
def test_renders_each_turn_of_long_conversation_with_full_history(spark, options):
    limit = chat.TURNS_PER_PART

    def render_numbered(turns):
        return "BEGIN " + "".join(f"{n}:{turn.text};" for n, turn in enumerate(turns))

    def render_truncated(turns):
        return "".join(f"({turn.text})" for turn in turns[-limit:])

    # Synthetic test turns.
    turns = [
        Turn(("user", "assistant")[n % 2], f"turn {n}") for n in range(2 * limit + 9)
    ]
    turns_df = create_small_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    for template, rewrites_history in (
        (Template(render_numbered), False),
        (Template(render_truncated), True),
    ):
        with support.settings(spark, options):
            (row,) = chat.format_conversations(turns_df, template).collect()
        assert (row.text, row.rewrites_history) == (
            template.render(turns),
            rewrites_history,
        )
        assert (
            list(map(Span._make, row.spans)) == render_incrementally(turns, template)[2]
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.digest_conversations(
            chat.format_conversations(create_small_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
