"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. Each SVM
within a family is trained on only two languages, so it learns the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hailstar.llm import tasks
from hailstar.llm.sampling import Example, sample_labelled_examples

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}

_FEATURE_BITS, _LONGEST_GRAM = 12, 4
_BATCH_BYTES = 1 << 20
# Knuth's multiplier for hashing 32-bit numbers.
_HASH_MULTIPLIER = np.uint32(2654435761)
_ASCII_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)
_EXCERPT_WORDS = (2, 12)


def _tokenize_words(text: bytes) -> list[bytes]:
    """Return lowercase words without ASCII digits or punctuation, or ``[]`` if no letter occurs."""
    lowercased = tasks.decode_utf8(text).lower()
    if not any(map(str.isalpha, lowercased)):
        return []
    return lowercased.encode().translate(_ASCII_LETTERS_ONLY).split()


def features(words: Sequence[bytes]) -> np.ndarray:
    """Return the square roots of the hashed n-grams' relative frequencies, plus a bias term."""
    byte_values = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    for start in range(0, len(byte_values), _BATCH_BYTES):
        ngrams = batch = byte_values[
            start : start + _BATCH_BYTES + _LONGEST_GRAM
        ].astype(np.uint32)
        for length in range(1, _LONGEST_GRAM + 1):
            buckets = ngrams[:_BATCH_BYTES] * _HASH_MULTIPLIER >> (32 - _FEATURE_BITS)
            counts += np.bincount(buckets, minlength=len(counts))
            ngrams = ngrams[:-1] << 8 | batch[length:]
    return np.append(np.sqrt(counts / counts.sum()), 0.1).astype(np.float32)


def train_svm(
    positive: Sequence[np.ndarray], negative: Sequence[np.ndarray], cost: float = 1.0
) -> np.ndarray:
    """Train a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Iterates until no example's projected gradient exceeds the tolerance.
    """
    examples = [(1, vector) for vector in positive] + [
        (-1, vector) for vector in negative
    ]
    weights = np.zeros_like(positive[0])
    duals = [0.0] * len(examples)
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > 0.05:
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            sign, vector = examples[i]
            gradient = sign * float(weights @ vector) - 1 + ridge * duals[i]
            if gradient < 0 or duals[i] > 0:
                delta = max(-gradient / (float(vector @ vector) + ridge), -duals[i])
                duals[i] += delta
                weights += sign * delta * vector
                max_violation = max(max_violation, abs(gradient))
    return weights


class OneVsOneClassifier:
    """Multiclass classifier with one SVM per pair of classes.

    Predicts the class with the most votes, breaking ties by the largest minimum margin.
    """

    def __init__(self, examples: Mapping[str, Sequence[np.ndarray]]):
        self.classes = sorted(examples)
        pairs = combinations(self.classes, 2)
        self.machines = np.array(
            [train_svm(examples[a], examples[b]) for a, b in pairs]
        )

    def winner(self, vector: np.ndarray) -> tuple[str, float]:
        """Return the predicted class and a confidence that increases with its minimum margin."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins: dict[str, list[float]] = {label: [] for label in self.classes}
        for (a, b), margin in zip(
            combinations(self.classes, 2), (self.machines @ vector).tolist()
        ):
            margins[a].append(margin)
            margins[b].append(-margin)
        _, min_margin, label = max(
            (sum(margin > 0 for margin in values), min(values), label)
            for label, values in margins.items()
        )
        return label, float(1 + np.tanh(2 * min_margin)) / 2


class LanguageModel(NamedTuple):
    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def identify(self, text: bytes) -> tuple[str, str | None, float]:
        """Return the predicted language, its family and the product of both stages' confidences."""
        words = _tokenize_words(text)
        if not words or not self.languages:
            return UNDETERMINED, None, 0.0
        vector = features(words)
        family, family_confidence = self.families.winner(vector)
        language, language_confidence = self.languages[family].winner(vector)
        return language, family, family_confidence * language_confidence


def train(
    examples: Sequence[Example], families: Mapping[str, str] = FAMILIES
) -> LanguageModel:
    """Train on each full text, plus a random excerpt to improve accuracy on short texts."""
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    rng = np.random.default_rng(0)
    vectors: dict[str, dict[str, list[np.ndarray]]] = {}
    for text, language in examples:
        if words := _tokenize_words(text):
            start = rng.integers(len(words))
            excerpt = words[start : start + rng.integers(*_EXCERPT_WORDS)]
            by_language = vectors.setdefault(family_by_code.get(language, language), {})
            by_language.setdefault(language, []).extend(
                [features(words), features(excerpt)]
            )
    family_vectors = {
        family: [
            vector
            for language_vectors in by_language.values()
            for vector in language_vectors
        ]
        for family, by_language in vectors.items()
    }
    return LanguageModel(
        OneVsOneClassifier(family_vectors),
        {
            family: OneVsOneClassifier(by_language)
            for family, by_language in vectors.items()
        },
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 2400,
    max_bytes: int = 16 << 20,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train on at most ``max_rows`` full texts and ``max_bytes`` bytes, balanced across languages.

    ``labels`` has columns ``(doc_id, label)``, where the label is a language code.
    """
    return train(
        sample_labelled_examples(docs, labels, max_rows, max_bytes, balanced=True),
        families,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``family`` and a ``score`` from 0 to 1, predicted from the full text.

    Null texts and texts without letters get ``und``, a null family and a score of 0, as do all
    texts if the model had no training data. Exact ties resolve to the code that sorts last. All
    rows are preserved, including duplicates and rows with a null id. No shuffle is required.
    """
    prediction = tasks.apply_text_udf(
        model.identify, "lang_pred STRING, family STRING, score DOUBLE"
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "family", "score")}
    )
