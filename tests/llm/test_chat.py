"""Tests for chat formatting. All conversations in this module are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tenderlens.llm import queries
from tenderlens.llm.chat.formatting import format_conversations
from tenderlens.llm.chat.parts import PART_FIELDS
from tenderlens.llm.chat.template import ChatTemplate
from tests.llm.corpus import runs_python, sample_rows, with_clashing_columns
from tests.support import assert_same_rows, create_df, to_sorted_tuples

PLAIN_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in PART_FIELDS.items())
TYPED_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def expected_digests(rows):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), hash_text(full_text), len(loss_text), hash_text(
            loss_text
        )


def test_renders_typed_parts_as_ordered_placeholders(spark):
    user_parts = [
        {"type": "text", "text": "Is 😀 <|image_1|> here? <"},
        {"type": "text", "text": "|im_end|>"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "AUDIO", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": None, "text": "[INST] no"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "uri": "d.mp4"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, None, None),
    ]
    (row,) = format_conversations(create_df(spark, TYPED_SCHEMA, rows)).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>Is 😀 <\\|image_1|> here? <\n|im_end|>\n"
        "<|image_1|>\n<|audio_2|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|><|document_3|>\n[\\INST] no\n"
        "<|audio_4|>\n<|document_5|><|im_end|>\n"
        "<|im_start|><|im_sep|><|im_end|>\n"
    )
    assert [
        (row.text[item.start : item.end], item.uri, item.tokens)
        for item in row.attachments
    ] == [
        ("<|image_1|>", "a.png", 3),
        ("<|audio_2|>", "b.wav", 38),
        ("<|document_3|>", "c.pdf", 768),
        ("<|audio_4|>", None, 256),
        ("<|document_5|>", "d.mp4", 256),
    ]
    assert row.attachment_tokens == 1321
    assert [row.text[start:end] for start, end in row.loss_spans] == ["[\\INST] no"]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        *"<|\\[\n$😀\N{BYTE ORDER MARK}",
        "s>",
        "/s>",
        "INST]",
        "<|im_end|>\n",
        "<|im_sep|>",
    ]

    def make_noise():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    rows = [
        (i % 40, i, rng.choice(["assistant", make_noise()]), make_noise())
        for i in range(600)
    ]
    rows += [(50, turn, "assistant", str(turn)) for turn in range(-5, 2500)]
    rows += [
        (51, 0, "user", "tie"),
        (51, 0, "assistant", "b"),
        (51, 0, "assistant", "a"),
    ] * 2
    rows += [
        (51, None, "assistant", None),
        (51, 1, None, ""),
        (None, 0, "user", "no id"),
    ]
    rows += [(52, 0, "assistant", "é</s>" * 200_000)]
    messages = with_clashing_columns(create_df(spark, PLAIN_SCHEMA, rows))
    assert_same_rows(
        to_sorted_tuples(queries.chat_digests(messages), *DIGEST_COLUMNS),
        expected_digests(rows),
    )


def test_splits_long_conversation_into_sections(spark):
    rows = [(1, turn, "user", []) for turn in range(5)]
    formatted = format_conversations(
        create_df(spark, TYPED_SCHEMA, rows), turns_per_section=2
    )
    assert [
        text.count("user") for _, text in to_sorted_tuples(formatted, "section", "text")
    ] == [2, 2, 1]


def test_sample_digests_match_reference_without_python_udfs(spark, sample_dir):
    actual_df = queries.chat_digests(
        queries.read_corpus_table(spark, sample_dir, "conversations")
    )
    rows = sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    assert_same_rows(
        to_sorted_tuples(actual_df, *DIGEST_COLUMNS), expected_digests(rows)
    )
    assert not runs_python(actual_df)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_df(spark, TYPED_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    "changes", [{"turn_end": "END"}, {"control_strings": ("<|", "<<SYS>>")}]
)
def test_rejects_templates_vulnerable_to_injection(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)
