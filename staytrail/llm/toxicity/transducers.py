"""Deterministic weighted finite-state transducers. Weights are log-odds and are summed along a path."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

# Transition table: table[state][input symbol] = (next state, output symbol, weight). State 0 is the start state.
ArcTable = list[dict[str, tuple[int, str, float]]]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer whose ``arc(state, symbol)`` returns the next state, output symbol and arc weight."""

    start: Hashable
    arc: Callable[[Hashable, str], tuple[Hashable, str, float]]

    def compose(self, second: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``second``. Its states are state pairs."""

        def composed_arc(states: tuple, symbol: str) -> tuple[tuple, str, float]:
            first_state, intermediate, first_weight = self.arc(states[0], symbol)
            second_state, output, second_weight = second.arc(states[1], intermediate)
            return (first_state, second_state), output, first_weight + second_weight

        return Transducer((self.start, second.start), composed_arc)

    def table(self, alphabet: Sequence[str]) -> ArcTable:
        """Build the transition table for all reachable states, so each input symbol costs a single lookup."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        while len(table) < len(states):
            arcs = {}
            for symbol in alphabet:
                next_state, output, weight = self.arc(states[len(table)], symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[symbol] = state_ids[next_state], output, weight
            table.append(arcs)
        return table
