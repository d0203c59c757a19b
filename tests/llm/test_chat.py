"""Tests that formatted chats round-trip exactly. All conversations are synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayledger.llm.chat import ChatTemplate, assemble, format_chats
from stayledger.llm.chat_audit import compute_chat_digests
from stayledger.session import create_small_df
from tests.llm.corpora import generate_text, records, with_conflicting_columns
from tests.support import assert_rows

TURN_TYPE = pa.struct(
    {"role": pa.string(), "content": pa.string(), "trained": pa.bool_()}
)


def create_conversations_df(spark, turns):
    return create_small_df(
        spark, turns, "conv_id bigint, turn bigint, role string, text string"
    )


def compute_digests(conv_id, turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (full_text, assistant_text)
    )
    return conv_id, len(turns), full_digest, len(assistant_text), assistant_digest


@given(
    st.lists(
        st.lists(st.tuples(st.text(), st.text(), st.booleans()), min_size=1), min_size=2
    )
)
def test_assemble_matches_string_concatenation(chats):
    rendered = assemble(
        ChatTemplate("«a»", "[b]", "{c}\n"), pa.array(chats, pa.list_(TURN_TYPE))[1:]
    )
    for turns, row in zip(chats[1:], rendered.to_pylist(), strict=True):
        assert row["text"] == "".join(
            f"«a»{role}[b]{text}{{c}}\n" for role, text, _ in turns
        )
        loss_texts = [
            row["text"][span["start"] : span["end"]] for span in row["loss_spans"]
        ]
        assert loss_texts == [text for _, text, trained in turns if trained]


def test_formats_short_chat_with_loss_spans(spark):
    turns = [(1, 1, "assistant", "é </turn>"), (1, 0, "user", "a\\b")]
    (row,) = records(format_chats(create_conversations_df(spark, turns)))
    assert (
        row["text"]
        == "<turn>user<text>a\\\\b</turn>\n<turn>assistant<text>é <\\/turn></turn>\n"
    )
    assert row["loss_spans"] == [{"start": 49, "end": 59}] and row["whole"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|s|>", "<|m|>\n", "<|e|>\n")]
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(2)
    markers = [template.opening, template.separator, template.closing]
    fragments = [*markers, *"".join(markers), "\\", "\\\\", "$0", "😀", "assistant"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    def generate_turn() -> tuple[str, str]:
        return (
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )

    chats = [[generate_turn(), generate_turn(), generate_turn()] for _ in range(200)]
    turns = [
        (conv_id, turn_index, *chat[turn_index])
        for conv_id, chat in enumerate(chats)
        for turn_index in range(3)
    ]
    digests_df = compute_chat_digests(
        format_chats(create_conversations_df(spark, turns), template), template
    )
    assert_rows(
        digests_df.drop("formatted_chars"),
        [compute_digests(*indexed_chat) for indexed_chat in enumerate(chats)],
    )


def test_splits_large_conversation_without_data_loss(spark):
    chat = [(("user", "assistant")[n % 2], generate_text(n, 30)) for n in range(900)]
    turn_rows = [(1, n, *turn) for n, turn in enumerate(chat)]
    turns_df = create_conversations_df(spark, [*turn_rows, (2, 0, *chat[0])])
    parts_df = format_chats(turns_df, section_turns=100, part_bytes=5000)
    sorted_parts = records(parts_df.filter("conv_id = 1").orderBy("section", "part"))
    assert max(len(row["text"]) for row in sorted_parts) < 5400
    assert len({row["section"] for row in sorted_parts}) == 9
    (unsplit_row,) = records(format_chats(turns_df).filter("conv_id = 1"))
    assert "".join(row["text"] for row in sorted_parts) == unsplit_row["text"]
    expected = [compute_digests(1, chat), compute_digests(2, chat[:1])]
    assert_rows(compute_chat_digests(parts_df).drop("formatted_chars"), expected)


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(1, 500_000)
    turns = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -1, None, None),
        (None, 0, "assistant", long_text),
        (None, 1, "assistant", ""),
    ]
    expected = [
        compute_digests(
            1,
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", "last"),
            ],
        ),
        compute_digests(None, [("assistant", long_text), ("assistant", "")]),
    ]
    formatted_df = format_chats(
        with_conflicting_columns(create_conversations_df(spark, turns))
    )
    assert_rows(compute_chat_digests(formatted_df).drop("formatted_chars"), expected)
    assert (
        records(compute_chat_digests(format_chats(create_conversations_df(spark, []))))
        == []
    )


@pytest.mark.parametrize("opening", ["###", "<", "\\t", "<text>", "<text>!", ">x"])
def test_rejects_ambiguous_markers(opening):
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(opening)
