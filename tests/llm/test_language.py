from __future__ import annotations

import random

import numpy as np
import pytest

from hailstar.llm import language
from hailstar.llm.sampling import Example
from tests.llm.corpus import documents, labels

# Synthetic languages with real language codes. Languages in a family share most syllables.
SYLLABLES = {
    "de": "ber sch ung ein ver ach",
    "nl": "ber sch ung ein ver ijk",
    "es": "la men te ra co ción",
    "pt": "la men te ra co ção",
    "xx": "кот дом лес",
}


def make_language_text(code: str, seed: int, word_count: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[code].split(), k=3)) for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def model() -> language.LanguageModel:
    pairs = ((code, seed) for code in SYLLABLES for seed in range(30))
    return language.train(
        [Example(make_language_text(code, seed).encode(), code) for code, seed in pairs]
    )


def test_distinguishes_similar_languages_within_a_family(spark):
    codes = list(SYLLABLES) * 40
    rows = [(n, make_language_text(code, n)) for n, code in enumerate(codes)]
    fitted = language.fit(
        documents(spark, rows), labels(spark, enumerate(codes[:120]), "STRING")
    )
    assert {
        family: classifier.classes for family, classifier in fitted.languages.items()
    } == {
        "germanic": ["de", "nl"],
        "romance": ["es", "pt"],
        "xx": ["xx"],
    }
    for row in language.identify_language(
        documents(spark, rows[120:]), fitted
    ).collect():
        assert row.lang_pred == codes[row.doc_id] and 0.5 < row.score <= 1
        assert row.lang_pred in fitted.languages[row.family].classes


def test_prediction_uses_full_text_not_just_prefix(model):
    text = f"{make_language_text('de', 1, 2000)} {make_language_text('pt', 2, 200_000)}"
    assert model.identify(text.encode())[0] == "pt"


def test_svm_converges_to_analytical_optimum():
    # Minimising w^2 / 2 + 2 * (1 - w)^2 gives w = 0.8.
    weights = language.train_svm([np.array([1.0])], [np.array([-1.0])])
    assert weights[0] == pytest.approx(0.8, abs=0.02)


@pytest.mark.parametrize("text", ["", " \n", "12 + 3 = 15 ½ €", "😀 _"])
def test_text_without_letters_is_undetermined(model, text):
    assert model.identify(text.encode()) == ("und", None, 0.0)


def test_handles_edge_case_rows(odd_docs, model):
    predictions = language.identify_language(odd_docs, model).collect()
    assert len(predictions) == 12 and all(0 <= row.score <= 1 for row in predictions)
    assert all(
        (row.lang_pred == "und") == (not (row.text or "").strip())
        for row in predictions
    )


def test_handles_empty_input_and_single_language(spark, no_docs):
    empty_model = language.fit(no_docs, labels(spark, [], "STRING"))
    assert empty_model.identify(b"word")[0] == "und"
    assert language.identify_language(no_docs, empty_model).isEmpty()
    assert language.train([Example(b"word", "en")]).identify(b"mot") == (
        "en",
        "germanic",
        1.0,
    )
