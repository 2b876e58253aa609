from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailstar.llm import configurations, packing, tokens
from tests.compare import assert_same_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_colliding_columns,
)

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u180e\u3000'.,1é×ªжs😀",
    "\u0301",
    "word",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    loaded = tokens.load_tokenizer(tokenizer_path)
    loaded.encode_special_tokens = True
    return loaded


@pytest.fixture(scope="module")
def encoder(tokenizer) -> tokens.CachingEncoder:
    return tokens.CachingEncoder(tokenizer)


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def packed_lengths(plan: dict) -> Counter:
    length_counts = Counter()
    for lengths, count in plan.items():
        for length in lengths:
            length_counts[length] += count
    return length_counts


@settings(max_examples=1000, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [unpack_token_ids(ids) for ids in encoder.encode(texts)] == expected


def test_malformed_bytes_are_encoded_as_replacement_characters(
    spark, tokenizer, tokenizer_path
):
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61ff2062') AS text")
    [piece] = packing.tokenize_and_split(docs, tokenizer_path, 64, end_id=2).collect()
    assert tokenizer.decode(
        unpack_token_ids(piece.token_ids)[:-1]
    ) == b"a\xff b".decode(errors="replace")


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    other_tokenizer = tokens.load_tokenizer(tokens.tokenizer_path("word_bpe_49k.json"))
    [ids] = tokens.CachingEncoder(other_tokenizer).encode(["It's  TWO words"])
    assert (
        unpack_token_ids(ids)
        == other_tokenizer.encode("It's  TWO words", add_special_tokens=False).ids
    )


def test_pricing_finds_highest_value_configuration_per_length():
    prices = np.array([0, 0, 0, 4.0, 5.0, 0, 0, 10.0, 0, 0, 0])
    assert configurations.best_configurations(prices) == [(14, (7, 3)), (13, (4, 3, 3))]


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(0, 10**9)))
def test_plan_assigns_every_item_exactly_once(histogram):
    plan = configurations.plan_bins(histogram, 24)
    assert packed_lengths(plan) == +Counter(histogram)
    assert all(0 < sum(lengths) <= 24 and count > 0 for lengths, count in plan.items())


def test_plan_is_near_optimal_on_best_fit_decreasing_worst_case():
    # The optimal packing uses 9,000 bins; best-fit decreasing uses 11,000.
    plan = configurations.plan_bins({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert sum(plan.values()) <= 9090


def test_plan_is_near_lower_bound_for_typical_lengths():
    rng = random.Random(1)
    histogram = Counter(int(rng.lognormvariate(5, 1)) % 256 + 1 for _ in range(50_000))
    min_bins = math.ceil(
        sum(length * count for length, count in histogram.items()) / 256
    )
    assert sum(configurations.plan_bins(histogram, 256).values()) <= min_bins * 1.001


def test_split_pack_and_assemble_preserve_all_tokens(
    spark, as_on_a_cluster, tokenizer, tokenizer_path
):
    rows = [(n, random_text(n, n % 40)) for n in range(200)] + EDGE_CASE_ROWS
    rows += [(300 + count, " a" * count) for count in (62, 63, 64, 127)]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, stop in enumerate(reversed(range(len(ids), 0, -64))):
            piece_tokens = ids[max(stop - 64, 0) : stop]
            expected.append(
                (
                    doc_id,
                    piece,
                    stop - len(piece_tokens),
                    len(piece_tokens),
                    piece_tokens,
                )
            )

    docs = with_colliding_columns(documents(spark, rows))
    packed = packing.pack(
        packing.tokenize_and_split(docs, tokenizer_path, 64, end_id=2), 64
    )
    packed_rows = packed.orderBy("sequence_id", "offset").collect()
    assert_same_records(
        [(*row[:4], unpack_token_ids(row.token_ids)) for row in packed_rows], expected
    )

    sequences = defaultdict(list)
    for row in packed_rows:
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += unpack_token_ids(row.token_ids)
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= sum(row.length for row in packed_rows) / 64 + 6
    assembled = packing.assemble_sequences(packed).collect()
    assert {
        row.sequence_id: unpack_token_ids(row.token_ids) for row in assembled
    } == sequences


def test_empty_input_returns_no_rows(no_docs, tokenizer_path):
    assert packing.pack(
        packing.tokenize_and_split(no_docs, tokenizer_path, 64, 2), 64
    ).isEmpty()
