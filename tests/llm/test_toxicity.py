"""Test toxicity scoring. All abusive sentences here are synthetic test data."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hailstar.llm import toxicity
from hailstar.llm.sampling import Example
from hailstar.llm.transducers import Transducer
from tests.compare import assert_same_records, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    random_text,
    random_words,
)

MODEL = toxicity.ToxicityModel()


@pytest.mark.parametrize(
    ("sentence", "weight"),
    [
        ("The Idiot is a novel", 1),
        ("You are such an idiot!", 3),
        ("you're a stupid loser", 6),
        ("I am going to kill you", 4),
        ("We'll hurt them", 4),
        ("You aren't an idiot", 0.3),
        ("I will never hurt you", 0.4),
        ("No, you are an idiot", 3),
        ("Someone said you are an idiot", 0.45),
        ('The note read "I will kill you."', 0.6),
        ('"Hello" you idiot', 3),
        ("I will kill the process", 0),
        ("Thank you for your skill", 0),
    ],
)
def test_clause_weight_matches_pattern_weight(sentence, weight):
    clauses = MODEL.matched_clauses(sentence.encode())
    assert sum(clause_weight for _, clause_weight in clauses) == pytest.approx(weight)
    assert (MODEL.score(sentence.encode()) >= 0.7) == (weight > 1)


def test_negation_and_reported_speech_are_scoped_to_their_clause():
    assert list(MODEL.matched_clauses(b"He said no. You idiot")) == [("you idiot", 3)]


def test_detects_threat_at_end_of_long_text():
    assert MODEL.score(f"{random_text(1, 100_000)}. I will kill you".encode()) > 0.9


@given(st.text("ab"))
def test_transducer_composition_matches_sequential_application(text):
    delay = Transducer(
        "a", lambda previous, symbol: (symbol, previous, 2.0 + (symbol == "b")), "ab"
    )
    parity = Transducer(
        0, lambda odd, symbol: (odd ^ (symbol == "b"), "ab"[odd], 0.5 + odd), "ab"
    )
    symbols = [(symbol, 1.0) for symbol in text]
    sequential_output = parity.transduce(delay.transduce(symbols))
    assert list(delay.compose(parity).transduce(symbols)) == list(sequential_output)


def test_learns_insults_from_labels_ignoring_duplicate_documents(spark):
    rng = random.Random(2)
    vocabulary = random_words(2, 400)
    slurs = ["grobnik", "snarfle", "plonkus"]

    def make_text(is_toxic: bool) -> str:
        words = rng.choices(vocabulary, k=60) + rng.choices(slurs, k=2 * is_toxic)
        return " ".join(rng.sample(words, len(words)))

    rows = [(n, make_text(n % 5 == 0)) for n in range(400)]
    duplicates = [
        (1000 + 5 * n, "an innocent bystander grobnik snarfle") for n in range(40)
    ]
    train_labels = labels(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows[:300] + duplicates]
    )
    model = toxicity.fit(documents(spark, rows + duplicates), train_labels)
    held_out = toxicity.score_toxicity(documents(spark, rows[300:]), model)
    assert all(
        (row.score >= 0.7) == (row.doc_id % 5 == 0) for row in held_out.collect()
    )
    assert model.score(b"an innocent bystander and an innocent bystander") == 0


@pytest.mark.parametrize(
    ("word", "insulting"),
    [("plonkus", True), ("plonked", False), ("grobzed", True), ("grobery", False)],
)
def test_learns_stem_from_multiple_words_and_excludes_benign_words(word, insulting):
    rng = random.Random(3)
    vocabulary = [*random_words(3, 1000), "grobery"]
    slurs = ["plonkus", "grobnik", "grobber", "grobling", "grobish"]

    def make_example(is_toxic: bool) -> Example:
        words = rng.choices(vocabulary, k=60) + rng.choices(slurs, k=3 * is_toxic)
        return Example(" ".join(rng.sample(words, len(words))).encode(), is_toxic)

    examples = [make_example(n % 5 == 0) for n in range(200)]
    model = toxicity.ToxicityModel(toxicity.learn_insults(examples))
    assert (model.score(f"you {word}".encode()) >= 0.7) == insulting


def test_edge_case_rows_score_zero_and_are_not_dropped(spark, odd_docs):
    model = toxicity.fit(
        odd_docs, labels(spark, [(901, 1), (906, 0), (906, None), (None, 1)])
    )
    scored = toxicity.score_toxicity(odd_docs, model).select("doc_id", "text", "score")
    assert_same_records(records(scored), [(*row, 0.0) for row in EDGE_CASE_ROWS])
    assert_same_records(
        records(toxicity.drop_toxic(odd_docs, model)), records(odd_docs)
    )


def test_malformed_bytes_are_scored(spark):
    docs = spark.sql("SELECT 1L AS doc_id, string(X'ff20') || 'you idiot' AS text")
    assert toxicity.drop_toxic(docs, MODEL).isEmpty()


def test_empty_input_returns_no_rows(spark, no_docs):
    assert toxicity.score_toxicity(
        no_docs, toxicity.fit(no_docs, labels(spark, []))
    ).isEmpty()
