"""Deterministic weighted finite-state transducers, and their composition."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator

# Transition function: (state, input symbol) -> (next state, output symbol, arc weight).
Rule = Callable[[Hashable, str], tuple[Hashable, str, float]]


class Transducer:
    """A transition table of the states reachable from ``start`` via ``rule``, numbered from 0."""

    def __init__(self, start: Hashable, rule: Rule, alphabet: Iterable[str]):
        self.alphabet = tuple(alphabet)
        self.arcs: list[dict[str, tuple[int, str, float]]] = []
        states, state_ids = [start], {start: 0}
        while len(self.arcs) < len(states):
            outgoing_arcs = {}
            for symbol in self.alphabet:
                target, output, weight = rule(states[len(self.arcs)], symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                outgoing_arcs[symbol] = state_ids[target], output, weight
            self.arcs.append(outgoing_arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output to ``other``, multiplying weights."""

        def rule(
            state: tuple[int, int], symbol: str
        ) -> tuple[tuple[int, int], str, float]:
            next_state, intermediate, weight = self.arcs[state[0]][symbol]
            other_next_state, output, other_weight = other.arcs[state[1]][intermediate]
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer((0, 0), rule, self.alphabet)

    def transduce(
        self, symbols: Iterable[tuple[str, float]]
    ) -> Iterator[tuple[str, float]]:
        """Yield a weighted output symbol for each weighted input symbol."""
        state = 0
        for symbol, weight in symbols:
            state, output, arc_weight = self.arcs[state][symbol]
            yield output, weight * arc_weight
