"""Clause-level grammar for abuse detection, composed of five transducers over word classes.

The first three rewrite patterns as weighted ``MATCH`` symbols, and the last two down-weight matches
in negated or reported speech. A standalone insult has weight 1.
"""

from __future__ import annotations

from functools import reduce

from hailstar.llm.transducers import Transducer

WORD = "word"
LINK = "link"
TARGET = "target"
SPEAKER = "speaker"
INSULT, INTENT, HARM = "insult", "intent", "harm"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
AIMED_INSULT, MATCH = "aimed insult", "match"

# Built-in lexicon for each word class: English, then German, French and Spanish.
WORD_CLASSES = {
    INSULT: """asshole bastard cretin dumb dumbass fool idiot idiotic idiots imbecile jerk loser
        losers moron morons pathetic scum scumbag stupid worthless
        abschaum arschloch dummkopf trottel vollidiot
        abruti connard crétin imbécile ordure
        estúpido gilipollas idiota imbécil pendejo""",
    HARM: """destroy hurt kill murder punch shoot stab strangle
        töten umbringen  frapper tuer  golpear matar""",
    TARGET: """you your yourself yourselves he him she her they them
        du dich dir  tu te toi vous  tú usted eres""",
    SPEAKER: "i we  ich wir  je nous  yo voy vamos",
    INTENT: "will ll shall going gonna want wanna  werde werden  vais allons  quiero",
    NEGATION: "no not never nobody neither nor  nicht nie kein keine  pas jamais  nunca",
    REPORT: """said says wrote writes called calls calling claimed shouted told quoted
        sagte nannte  dit traité  dijo llamó""",
    LINK: """a an the am are is was were be m re s to all so such very really just complete total
        absolute utter little ever would
        bist ist ein eine  es êtes un une  una""",
    QUOTE: '" “ ” „ « »',
}

AIMED_WEIGHT, THREAT_WEIGHT = 3.0, 4.0
NEGATED_FACTOR, REPORTED_FACTOR = 0.1, 0.15


def _target_rule(aimed: bool, symbol: str) -> tuple[bool, str, float]:
    """Mark the insults in ``TARGET LINK* INSULT+`` as targeted."""
    if symbol == INSULT:
        return aimed, AIMED_INSULT if aimed else INSULT, 1.0
    return symbol == TARGET or (aimed and symbol in (LINK, NEGATION)), symbol, 1.0


def _threat_rule(seen: str, symbol: str) -> tuple[str, str, float]:
    """Match ``SPEAKER INTENT HARM TARGET`` as a threat and ``HARM TARGET`` as a possible threat."""
    if symbol == TARGET and seen in ("harm", "intended harm"):
        return "nothing", MATCH, THREAT_WEIGHT if seen == "intended harm" else 1.0
    if symbol == HARM:
        seen = "intended harm" if seen == "intent" else "harm"
    elif symbol == INTENT:
        seen = "intent" if seen in ("speaker", "intent") else "nothing"
    elif symbol not in (LINK, NEGATION):
        seen = "speaker" if symbol == SPEAKER else "nothing"
    return seen, symbol, 1.0


def _insult_rule(state: None, symbol: str) -> tuple[None, str, float]:
    """Emit a match for every insult, with a higher weight for targeted insults."""
    if symbol in (INSULT, AIMED_INSULT):
        return state, MATCH, AIMED_WEIGHT if symbol == AIMED_INSULT else 1.0
    return state, symbol, 1.0


def _negation_rule(negated: bool, symbol: str) -> tuple[bool, str, float]:
    """Down-weight matches after a negation, up to the next out-of-vocabulary word or quote."""
    weight = NEGATED_FACTOR if negated and symbol == MATCH else 1.0
    return (
        symbol == NEGATION or (negated and symbol not in (WORD, QUOTE)),
        symbol,
        weight,
    )


def _reported_speech_rule(voice: str, symbol: str) -> tuple[str, str, float]:
    """Down-weight matches in reported speech: inside quotation marks or after a reporting verb."""
    if symbol == QUOTE:
        voice = "own" if voice == "quoted" else "quoted"
    elif symbol == REPORT and voice == "own":
        voice = "reported"
    return voice, symbol, REPORTED_FACTOR if voice != "own" and symbol == MATCH else 1.0


def clause_grammar() -> Transducer:
    alphabet = (WORD, *WORD_CLASSES, AIMED_INSULT, MATCH)
    stages = (
        (False, _target_rule),
        ("nothing", _threat_rule),
        (None, _insult_rule),
        (False, _negation_rule),
        ("own", _reported_speech_rule),
    )
    return reduce(
        Transducer.compose, (Transducer(*stage, alphabet) for stage in stages)
    )
