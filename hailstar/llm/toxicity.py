"""Toxicity scoring with a weighted finite-state grammar of abusive clauses.

A lexicon maps each word to a class, the grammar weights each clause, and the clause weights are
aggregated into a document score. The built-in insult lexicon can be extended, in any language,
from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame

from hailstar.llm import abuse_grammar, tasks
from hailstar.llm.abuse_grammar import HARM, INSULT, MATCH, WORD, WORD_CLASSES
from hailstar.llm.sampling import Example, sample_labelled_examples

_CLAUSE_END = re.compile(r"[.!?;\n]+[\"”»]?")
_TOKEN = re.compile(r"[^\W_]+|[,\"“”„«»]")
_STEM_LENGTHS = range(4, 8)

# Model parameters for learned weights: the prior odds that a term is an insult, the prior odds for
# a word with an insulting stem, and the ratio of an insult's frequency in toxic to clean text.
_PRIOR_ODDS = 0.001
_ODDS_UNDER_STEM = 100
_RATE_RATIO = 100
_MIN_OBSERVED_RATIO = 15
_MIN_WEIGHT = 0.1

# Length normalisation: the summed match weight is discounted as a text grows past this many words.
_DILUTION_WORDS = 1000


def _normalise_text(text: bytes) -> str:
    return tasks.decode_utf8(text).lower().replace("n't", " not").replace("n’t", " not")


def _stems(word: str) -> Iterator[tuple[str, str]]:
    """Yield ``(stem, next letter)`` pairs, where a stem is a proper prefix plus an asterisk."""
    return (
        (f"{word[:length]}*", word[length])
        for length in _STEM_LENGTHS
        if length < len(word)
    )


def _stem_weight(word: str, insults: Mapping[str, float]) -> float:
    return max((insults.get(stem, 0.0) for stem, _ in _stems(word)), default=0.0)


class ToxicityModel:
    """A toxicity scorer that combines the clause grammar with a lexicon.

    ``insults`` adds words and stems, weighted from 0 to 1. Exact words take precedence over stems.
    """

    def __init__(self, insults: Mapping[str, float] | None = None):
        self.insults = dict(insults or {})
        self._grammar = abuse_grammar.clause_grammar()
        self._classes = {
            w: name for name, words in WORD_CLASSES.items() for w in words.split()
        }
        # Prefilter: a clause without any of these substrings can't match, so it isn't parsed.
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (
            *self.insults,
            *WORD_CLASSES[INSULT].split(),
            *WORD_CLASSES[HARM].split(),
        ):
            self._triggers.add_word(term.removesuffix("*"))
        self._triggers.make_automaton()

    def _may_match(self, text: str) -> bool:
        return any(self._triggers.iter(text))

    def _symbol(self, word: str) -> tuple[str, float]:
        if word in self._classes:
            return self._classes[word], 1.0
        weight = (
            self.insults[word]
            if word in self.insults
            else _stem_weight(word, self.insults)
        )
        return (INSULT, weight) if weight else (WORD, 1.0)

    def matched_clauses(self, text: bytes) -> Iterator[tuple[str, float]]:
        """Yield each lowercased clause that matches the grammar, with its weight."""
        normalised = _normalise_text(text)
        if self._may_match(normalised):
            for clause in filter(self._may_match, _CLAUSE_END.split(normalised)):
                outputs = self._grammar.transduce(
                    map(self._symbol, _TOKEN.findall(clause))
                )
                if total := sum(
                    weight for symbol, weight in outputs if symbol == MATCH
                ):
                    yield clause.strip(), total

    def score(self, text: bytes) -> float:
        """Return 0 for no match, 0.5 for a lone insult, near 1 for targeted or repeated abuse."""
        weights = [weight for _, weight in self.matched_clauses(text)]
        if not weights:
            return 0.0
        normalised_weight = sum(weights) / math.sqrt(
            1 + text.count(b" ") / _DILUTION_WORDS
        )
        odds = max(normalised_weight, *weights) ** 4
        return odds / (1 + odds)


def _count_independent_occurrences(texts: Sequence[bytes]) -> Counter[str]:
    """Count word occurrences, deduplicated by text and by context.

    A word counts at most once per text and once per pair of neighbouring words, so neither
    duplicate texts nor repetition within a text can inflate its count.
    """
    vocab: dict[str, int] = {}
    word_contexts = [np.empty(0, np.int64)]
    for text in texts:
        words = filter(str.isalnum, _TOKEN.findall(_normalise_text(text)))
        word_ids = np.array(
            [vocab.setdefault(word, len(vocab)) for word in words], np.int64
        )
        context_hashes = (np.roll(word_ids, 1) * 1_000_003 + np.roll(word_ids, -1)) % (
            1 << 32
        )
        unique_ids, first_indices = np.unique(word_ids, return_index=True)
        word_contexts.append(unique_ids << 32 | context_hashes[first_indices])
    counts = np.bincount(
        np.unique(np.concatenate(word_contexts)) >> 32, minlength=len(vocab)
    )
    return Counter(dict(zip(vocab, counts.tolist())))


def _count_stem_continuations(
    word_counts: Mapping[str, int],
) -> defaultdict[str, Counter[str]]:
    """Count how often each letter follows each stem."""
    continuations: defaultdict[str, Counter[str]] = defaultdict(Counter)
    for word, count in word_counts.items():
        for stem, letter in _stems(word):
            continuations[stem][letter] += count
    return continuations


def learn_insults(examples: Sequence[Example]) -> dict[str, float]:
    """Learn words and stems that indicate toxicity, each with its probability of being an insult.

    A stem must be significant without its most common continuation, so "pathetic" alone doesn't
    flag "paths". A word that the examples show to be harmless gets a low weight despite its stem.
    """
    toxic = _count_independent_occurrences([text for text, label in examples if label])
    clean = _count_independent_occurrences(
        [text for text, label in examples if not label]
    )
    if not toxic or not clean:
        return {}
    base_ratio = toxic.total() / clean.total()
    clean_log_ratio = math.log((1 + base_ratio) / (1 + _RATE_RATIO * base_ratio))
    toxic_log_ratio = math.log(_RATE_RATIO) + clean_log_ratio

    def posterior(n_toxic: int, n_clean: int, prior_odds: float) -> float:
        log_odds = (
            n_toxic * toxic_log_ratio + n_clean * clean_log_ratio + math.log(prior_odds)
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    def select_terms(term_counts: Iterable[tuple[str, int, int]]) -> dict[str, float]:
        weights = (
            (term, posterior(n_toxic, n_clean, _PRIOR_ODDS))
            for term, n_toxic, n_clean in term_counts
            if n_toxic >= _MIN_OBSERVED_RATIO * base_ratio * n_clean
        )
        return {term: weight for term, weight in weights if weight >= _MIN_WEIGHT}

    clean_continuations = _count_stem_continuations(clean)
    stem_weights = select_terms(
        (stem, counts.total() - max(counts.values()), clean_continuations[stem].total())
        for stem, counts in _count_stem_continuations(toxic).items()
    )
    word_weights = select_terms(
        (word, n_toxic, clean[word]) for word, n_toxic in toxic.items()
    )
    for word in toxic.keys() | clean.keys():
        if stem_weight := _stem_weight(word, stem_weights):
            adjusted_weight = stem_weight * posterior(
                toxic[word], clean[word], _ODDS_UNDER_STEM
            )
            word_weights[word] = max(word_weights.get(word, 0.0), adjusted_weight)
    return stem_weights | word_weights


def fit(
    docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_bytes: int = 24 << 20
) -> ToxicityModel:
    """Extend the lexicon from a sample of at most ``max_rows`` texts and ``max_bytes`` bytes.

    ``labels`` is ``(doc_id, label)``, with 1 for toxic. Terms are added only if both classes occur.
    """
    return ToxicityModel(
        learn_insults(sample_labelled_examples(docs, labels, max_rows, max_bytes))
    )


def _score(model: ToxicityModel) -> Column:
    return tasks.apply_text_udf(model.score, "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, computed solely from each document's full text.

    Null and empty texts score 0. All rows are kept, including duplicates and rows with a null id.
    No shuffle is required.
    """
    return docs.withColumn("score", _score(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, unchanged."""
    return docs.filter(_score(model) < threshold)
