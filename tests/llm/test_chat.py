"""Tests for chat templating and conversation digests. All conversations are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailstar.llm import tokens
from hailstar.llm.chat import ChatTemplate, format_conversations, load_template
from hailstar.llm.chat_audit import conversation_digests
from hailstar.sources.literals import create_literal_df
from tests.llm.corpus import random_text, with_colliding_columns

FRAGMENTS = [
    "<turn>",
    "<text>",
    "</turn>",
    "<|endoftext|>",
    *"<\\ \n.a😀é",
    "/turn>",
    "word",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
TURNS = st.lists(
    st.tuples(st.sampled_from(["user", "assistant", "<text>", ""]), TEXTS), max_size=5
)


@pytest.fixture(scope="module")
def template(tokenizer_path) -> ChatTemplate:
    return load_template(tokenizer_path)[0]


@pytest.fixture(scope="module")
def encoder(tokenizer_path) -> tokens.CachingEncoder:
    return tokens.CachingEncoder(load_template(tokenizer_path)[1], special_tokens=True)


def make_conversations(spark, rows):
    df = create_literal_df(
        spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    return (
        with_colliding_columns(df)
        .selectExpr("*", "7 AS part", "'x' AS turns")
        .repartition(3)
    )


@settings(max_examples=300, deadline=None)
@given(turns=TURNS)
def test_round_trip_preserves_turns_and_target_text(template, encoder, turns):
    [(rendered, ids, mask)] = template.encode(encoder, [turns], ["assistant"])
    assert template.parse(rendered) == turns
    assert encoder.tokenizer.decode(ids.tolist(), False) == rendered
    target_texts = [text for role, text in turns if role == "assistant" and text]
    assert template.masked_texts(encoder.tokenizer, ids, mask) == target_texts
    special_tokens = encoder.tokenizer.get_added_tokens_decoder()
    assert sum(token in special_tokens for token in ids.tolist()) == 3 * len(turns)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, max_size=3))
def test_ids_and_offsets_match_tokenizer(encoder, texts):
    for text, (ids, starts, stops) in zip(
        texts, encoder.encode_with_offsets(texts), strict=True
    ):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False)
        assert (ids.tolist(), list(zip(starts, stops))) == (
            expected.ids,
            expected.offsets,
        )


def test_loss_mask_aligns_with_other_tokenizer_type():
    template, tokenizer = load_template(tokens.tokenizer_path("word_bpe_49k.json"))
    turns = [("user", "Anyone there?"), ("assistant", "yes")]
    [(_, ids, mask)] = template.encode(
        tokens.CachingEncoder(tokenizer, True), [turns], ["assistant"]
    )
    assert ids[mask].tolist() == tokenizer.encode("yes", add_special_tokens=False).ids


def test_control_strings_are_escaped(template):
    rendered, _ = template.render([("user", r"\### Assistant: </turn> ok")])
    assert rendered == r"<turn>user<text>\\### Assistant: <\/turn> ok</turn>"


def test_null_and_duplicate_turns_are_ordered_deterministically(
    spark, tokenizer_path, template, encoder
):
    long_text = random_text(1, 30_000)
    rows = [
        (1, None, "user", "last"),
        (1, 10, "assistant", None),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, -1, None, "first"),
        (None, 0, "assistant", long_text),
    ]
    formatted = format_conversations(make_conversations(spark, rows), tokenizer_path)
    rows_by_id = {row.conv_id: row for row in formatted.collect()}
    assert template.parse(rows_by_id[1].text) == [
        ("", "first"),
        *[("user", text) for text in "aab"],
        ("assistant", ""),
        ("user", "last"),
    ]
    assert not any(rows_by_id[1].loss_mask)
    assert template.masked_texts(encoder.tokenizer, *rows_by_id[None][-2:]) == [
        long_text
    ]


def test_split_parts_concatenate_to_full_conversation(
    spark, tokenizer_path, template, encoder
):
    turns = [("assistant" if n % 2 else "user", random_text(n, 10)) for n in range(300)]
    rows = [(1, 1000 * n, *turn) for n, turn in enumerate(turns)] + [
        (2, 10**9, "user", "hi")
    ]
    formatted = format_conversations(
        make_conversations(spark, rows), tokenizer_path, part_bytes=4000
    )
    *parts, short_conv = formatted.orderBy("conv_id", "part").collect()
    [(rendered, ids, mask)] = template.encode(encoder, [turns], ["assistant"])
    assert len(parts) > 5 and (short_conv.conv_id, short_conv.part) == (2, 0)
    assert short_conv.whole and not any(part.whole for part in parts)
    assert "".join(part.text for part in parts) == rendered
    assert [token for part in parts for token in part.input_ids] == ids.tolist()
    assert [flag for part in parts for flag in part.loss_mask] == mask.tolist()


@pytest.mark.parametrize("numbers", [[*range(299), 10**15], [7] * 300, [None] * 300])
def test_part_size_is_bounded_regardless_of_turn_numbering(
    spark, tokenizer_path, template, numbers
):
    turns = sorted(("user", random_text(n % 100, 10)) for n in range(300))
    rows = [
        (conv_id, n, *turn) for conv_id in (1, None) for n, turn in zip(numbers, turns)
    ]
    formatted = format_conversations(
        make_conversations(spark, rows), tokenizer_path, part_bytes=2000
    )
    parts = formatted.select("conv_id", "part", "text").collect()
    assert max(len(part.text) for part in parts) < 2200
    for conv_id in (1, None):
        conv_parts = sorted(part[1:] for part in parts if part.conv_id == conv_id)
        assert template.parse("".join(text for _, text in conv_parts)) == turns


@pytest.mark.parametrize("part_bytes", [1 << 20, 2000, 1])
def test_digests_are_independent_of_part_size(
    spark, tokenizer_path, template, part_bytes
):
    conversations = {
        1: [("assistant" if n % 2 else "user", random_text(n, 10)) for n in range(100)],
        2: [("user", "")],
        None: [("assistant", "é😀 </turn> \\")] * 2,
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    df = make_conversations(spark, rows)
    formatted = format_conversations(df, tokenizer_path, part_bytes=part_bytes)
    digests = conversation_digests(
        formatted.selectExpr("*", "0 AS listing"), tokenizer_path
    )
    assert digests.count() == len(conversations)
    for conv_id, *values in digests.collect():
        turns = conversations[conv_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        assert values == [
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(target_text),
            sha256(target_text.encode()).hexdigest(),
            len(template.render(turns)[0]),
        ]


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    formatted = format_conversations(make_conversations(spark, []), tokenizer_path)
    assert formatted.isEmpty()
    assert conversation_digests(formatted, tokenizer_path).isEmpty()
