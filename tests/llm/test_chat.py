"""Tests for chat template rendering and parsing. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tierflow.llm.chat import (
    INSTRUCT_TEMPLATE,
    GrammarError,
    ChatTemplate,
    Turn,
    format_conversations,
    digest_conversations,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    *"[INST] [/INST] </s> <s> [REPLY] [TEXT] &#91; &#38; & #60; [ INST] 😀".split(),
    " ",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


def expected_digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_turns_round_trip_without_control_token_injection(turns):
    rendered = "".join(map(INSTRUCT_TEMPLATE.render, turns))
    assert [turn for turn, _ in INSTRUCT_TEMPLATE.parse(rendered)] == turns
    assert (
        rendered.count("</s>") == sum(turn.role == "assistant" for turn in turns)
        and "<s>" not in rendered
    )


def test_only_conflicting_content_is_escaped():
    rendered = [
        INSTRUCT_TEMPLATE.render(Turn("user", text))
        for text in ("a[0] < b & c", "<s> &", "<s> &#60;")
    ]
    assert rendered == [
        "[INST]a[0] < b & c[/INST]",
        "[INST]&#60;s> &[/INST]",
        "[INST]&#60;s> &#38;#60;[/INST]",
    ]


@pytest.mark.parametrize(
    "text",
    ["x", "[INST]a", "[INST]a</s>", "[/INST]", "[INST]a[/INST]b", "[ROLE]a[/ROLE]"],
)
def test_parser_rejects_malformed_conversations(text):
    with pytest.raises(GrammarError):
        list(INSTRUCT_TEMPLATE.parse(text))


def test_template_rejects_duplicate_role_prefixes():
    with pytest.raises(ValueError, match="own opening"):
        ChatTemplate(
            {"a": ("<t>", "</a>"), "b": ("<t>", "</b>")}, ("<r>", "<x>", "</r>")
        )


def test_loss_spans_cover_only_assistant_text(frame):
    formatted = format_conversations(
        frame([(1, 1, "assistant", "é😀"), (1, 0, "user", "hi")], TURNS_SCHEMA)
    ).first()
    assert formatted.text == "[INST]hi[/INST][REPLY]é😀</s>"
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == ["é😀"]


def test_handles_edge_case_rows_and_splits_long_conversations(frame):
    edge_case_rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    long_conversation = [
        ("assistant", "</s>" * (200_000 if turn == 7 else turn)) for turn in range(60)
    ]
    rows = [
        *edge_case_rows,
        (None, 0, "tool", "x"),
        *[(2, turn - 20, *message) for turn, message in enumerate(long_conversation)][
            ::-1
        ],
    ]
    turns = frame(rows, TURNS_SCHEMA).selectExpr("*", "'extra' AS section")
    formatted = format_conversations(turns, turns_per_section=8, chars_per_piece=300)
    ordered_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    expected = [
        expected_digests(1, ordered_turns),
        expected_digests(None, [("tool", "x")]),
        expected_digests(2, long_conversation),
    ]
    assert_rows(digest_conversations(formatted).drop("formatted_chars"), expected)
    assert formatted.where("conv_id = 2").count() > 10


def test_empty_input_returns_no_conversations(frame):
    assert_rows(digest_conversations(format_conversations(frame([], TURNS_SCHEMA))), [])
