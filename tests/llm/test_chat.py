"""Tests for chat formatting. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import table, collect_sorted_tuples
from voxelmill.llm.chat import format_chats, locate_turns
from voxelmill.llm.chat_templates import (
    escape,
    bounded_look_back,
    parse_instructions,
    render_instructions,
)
from voxelmill.llm.jobs import chat_digests

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = ["<s>", "</s>", "[INST]", "[/INST]", "<|", "|>"]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [*CONTROL_TOKENS, "&", "&lt;", "amp;", " ", "\n", "a", "user", "😀"]
    ),
    max_size=6,
).map("".join)


def make_messages(*turns: tuple[str, str]) -> list[dict]:
    return [{"role": role, "content": content} for role, content in turns]


def extract_span_contents(part) -> list[str]:
    return [
        part["text"][span["content_start"] : span["content_end"]]
        for span in part["spans"]
    ]


def numbered_template(said):
    return "".join(
        f"{number} {turn['role']}: {turn['content'].strip()}a\n"
        for number, turn in enumerate(said)
    )


def history_rewriting_template(said):
    texts = [turn["content"].split("</think>")[-1] for turn in said[:-1]] + [
        said[-1]["content"]
    ]
    return "".join(f"[{text}]" for text in texts)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        min_size=1,
        max_size=5,
    )
)
def test_conversations_round_trip_with_exact_spans(turns):
    (part,) = locate_turns(
        render_instructions, [], make_messages(*turns), {"assistant"}
    )
    assert parse_instructions(part["text"]) == make_messages(*turns)
    assert extract_span_contents(part) == [escape(text) for _, text in turns]
    assert (
        "".join(part["text"][span["start"] : span["end"]] for span in part["spans"])
        == part["text"]
    )
    assert not part["rewrites_history"] and not any(
        token in text
        for text in extract_span_contents(part)
        for token in CONTROL_TOKENS
    )


def test_locates_spans_for_custom_template():
    (part,) = locate_turns(
        numbered_template,
        [],
        make_messages(("user", "  a  "), ("assistant", "user: aa"), ("user", "")),
        {"user"},
    )
    assert extract_span_contents(part) == ["a", "user: aa", ""]
    assert [
        (span["start"], span["end"], span["in_loss"]) for span in part["spans"]
    ] == [
        (0, 11, True),
        (11, 34, False),
        (34, 44, True),
    ]


def test_detects_history_rewriting_and_emits_one_span_per_turn():
    turns = make_messages(
        ("user", "q1"),
        ("assistant", "hm</think>a1"),
        ("user", "q2"),
        ("assistant", "so</think>a2"),
    )
    first, second = locate_turns(history_rewriting_template, [], turns, {"assistant"})
    assert (first["text"], first["rewrites_history"]) == ("[q1][hm</think>a1]", False)
    assert (second["text"], second["rewrites_history"]) == (
        "[q1][a1][q2][so</think>a2]",
        True,
    )
    assert extract_span_contents(first) + extract_span_contents(second) == [
        turn["content"] for turn in turns
    ]


def test_long_conversation_parts_concatenate_to_full_text(spark):
    turn_numbers = [*range(-3, 30), *[50] * 11, 1000, 10**7, 10**7 + 9, 10**9, None]
    rows = [
        (
            1,
            turn_number,
            ["user", "assistant"][turn_number != 50 and index % 2],
            f"t{index:03}",
        )
        for index, turn_number in enumerate(turn_numbers)
    ]
    parts = (
        format_chats(table(spark, rows[::-1], TURN_SCHEMA), window=4)
        .orderBy("segment", "part")
        .collect()
    )
    assert "".join(part.text for part in parts) == render_instructions(
        make_messages(*(row[2:] for row in rows))
    )
    assert [text for part in parts for text in extract_span_contents(part)] == [
        row[3] for row in rows
    ]
    assert max(len(part.spans) for part in parts) == 4


def test_custom_templates_render_long_and_sparsely_numbered_conversations_in_full(
    spark,
):
    messages = [
        ("system", "rules"),
        *(
            (("assistant", f"hm</think>a{i}"), ("user", f"q{i}"))[i % 2]
            for i in range(99)
        ),
    ]
    turns_df = table(
        spark,
        [
            (step, i * step, *turn)
            for step in (1, 100)
            for i, turn in enumerate(messages)
        ],
        TURN_SCHEMA,
    )

    def render_parts(template):
        return [
            part.text
            for part in format_chats(turns_df, template)
            .orderBy("conv_id", "segment", "part")
            .collect()
        ]

    @bounded_look_back(3)
    def quoting_template(turns):
        return "".join(
            f"{turn['content']} (see {turns[max(i - 3, 0)]['content']})"
            for i, turn in enumerate(turns)
        )

    assert render_parts(numbered_template) == 2 * [
        numbered_template(make_messages(*messages))
    ]
    assert render_parts(history_rewriting_template) == 2 * [
        history_rewriting_template(make_messages(*messages[:end]))
        for end in range(2, 101, 2)
    ]
    assert len(quoted := render_parts(quoting_template)) == 8 and "".join(
        quoted
    ) == 2 * quoting_template(make_messages(*messages))
    with pytest.raises(Exception, match="looks back further"):
        render_parts(bounded_look_back(2)(quoting_template))


def test_digests_handle_edge_case_conversations(spark):
    long_text = "é<" * 200_000
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 0, "user", None),
        (2, None, "assistant", "last"),
        (2, 0, None, "no role"),
        (2, 1, "assistant", "b"),
        (2, 1, "assistant", "a"),
        (2, 1, "assistant", "a"),
        (None, 0, "assistant", long_text),
        (3, 0, "system", ""),
    ]

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    digests_df = chat_digests(format_chats(table(spark, rows, TURN_SCHEMA)))
    assert collect_sorted_tuples(digests_df.drop("formatted_chars")) == [
        (
            1,
            2,
            digest("user\n\nassistant\n</s>[INST] ok [/INST]\n"),
            21,
            digest("</s>[INST] ok [/INST]"),
        ),
        (
            2,
            5,
            digest(
                "\nno role\nassistant\na\nassistant\na\nassistant\nb\nassistant\nlast\n"
            ),
            7,
            digest("aablast"),
        ),
        (3, 1, digest("system\n\n"), 0, digest("")),
        (None, 1, digest(f"assistant\n{long_text}\n"), 400_000, digest(long_text)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(format_chats(table(spark, [], TURN_SCHEMA))).isEmpty()
