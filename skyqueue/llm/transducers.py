"""Weighted finite-state transducers that rewrite one tag per step, over the (max, ×) semiring."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

# A transition on an input tag: (output tag, next state, weight).
Transition = tuple[str, Hashable, float]


@dataclass(frozen=True)
class Transducer:
    """A transducer with start state 0. ``arcs[state][tag]`` lists the transitions; a final weight of 0 rejects."""

    arcs: list[dict[str, list[Transition]]]
    final_weights: list[float]

    @classmethod
    def build(
        cls,
        tags: Sequence[str],
        start: Hashable,
        transitions: Callable[[Hashable, str], Iterable[Transition]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build the transition table for all states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []

        def intern_state(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        for state in states:
            arcs.append(
                {
                    tag: [
                        (out, intern_state(dst), weight)
                        for out, dst, weight in transitions(state, tag)
                    ]
                    for tag in tags
                }
            )
        return cls(arcs, [final_weight(state) for state in states])

    def then(self, other: Transducer) -> Transducer:
        """Compose this transducer with ``other``, which consumes its output."""

        def transitions(state: tuple[int, int], tag: str) -> Iterable[Transition]:
            for intermediate_tag, left_state, left_weight in self.arcs[state[0]][tag]:
                for out, right_state, right_weight in other.arcs[state[1]][
                    intermediate_tag
                ]:
                    yield out, (left_state, right_state), left_weight * right_weight

        def final_weight(state: tuple[int, int]) -> float:
            return self.final_weights[state[0]] * other.final_weights[state[1]]

        return Transducer.build(list(self.arcs[0]), (0, 0), transitions, final_weight)

    def best_weight(
        self, tokens: Iterable[tuple[str, float]], scored_tag: str
    ) -> float:
        """Return the Viterbi score of (tag, weight) tokens; token weights apply only where ``scored_tag`` is output."""
        path_weights = {0: 1.0}
        for tag, token_weight in tokens:
            next_weights: dict[Hashable, float] = {}
            for state, path_weight in path_weights.items():
                for out, dst, weight in self.arcs[state][tag]:
                    total = (
                        path_weight
                        * weight
                        * (token_weight if out == scored_tag else 1)
                    )
                    if total > next_weights.get(dst, 0):
                        next_weights[dst] = total
            path_weights = next_weights
        return max(
            (
                path_weight * self.final_weights[state]
                for state, path_weight in path_weights.items()
            ),
            default=0.0,
        )
