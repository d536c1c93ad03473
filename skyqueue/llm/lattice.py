"""Marginalize over all subword segmentations of a word, given a vocabulary of pieces (Kudo, ACL 2018).

A word's lattice has a state at each byte boundary, and an arc wherever a piece matches the bytes
between two states. Every single byte is a piece, so every word has at least one path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skyqueue.llm.arrays import to_byte_buffers, concat_ranges

# Sentinel bytes that never occur in UTF-8. The separator is not part of any piece, so no arc crosses a word boundary.
END_OF_TEXT, _SEPARATOR = b"\xff", b"\xfe"
_STATES_PER_BLOCK = 2**16
_ARCS_WORTH_AN_ARRAY = 16


def prior_probabilities(scores: Mapping[str, float]) -> dict[bytes, float]:
    """Convert vocabulary scores to a distribution over the pieces, all single bytes and the end-of-text token.

    Unigram model scores are already log probabilities. Merge-based (BPE) scores are integers that only rank the
    pieces, so they are converted using Zipf's law. Entries without a score get the lowest piece probability.
    """
    log_weights = np.array(list(scores.values()), np.float64)
    if (log_weights == np.round(log_weights)).all():
        log_weights = -np.log(np.argsort(np.argsort(-log_weights, kind="stable")) + 10)
    weights = np.exp(log_weights - log_weights.max())
    piece_weights = {
        bytes([byte]): weights.min()
        for byte in range(256)
        if bytes([byte]) != _SEPARATOR
    }
    piece_weights |= {piece.encode(): weight for piece, weight in zip(scores, weights)}
    total = sum(piece_weights.values())
    return {piece: float(weight / total) for piece, weight in piece_weights.items()}


class _Arcs(NamedTuple):
    """Lattice arcs sorted by start position within their word. Arcs between consecutive ``bounds`` are independent.

    Late positions in very long words have only a few arcs per step, so a plain loop is faster than vectorizing.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    bounds: list[int]

    @property
    def are_wide(self) -> bool:
        return len(self.sources) >= _ARCS_WORTH_AN_ARRAY * len(self.bounds)

    def push_forward(self, log_alpha: np.ndarray, log_weights: np.ndarray) -> None:
        if self.are_wide:
            for step in starmap(slice, pairwise(self.bounds)):
                targets = self.targets[step]
                log_alpha[targets] = np.logaddexp(
                    log_alpha[targets],
                    log_alpha[self.sources[step]] + log_weights[step],
                )
            return
        values = log_alpha.data
        for source, target, log_weight in zip(
            self.sources.tolist(), self.targets.tolist(), log_weights.tolist()
        ):
            current = values[target]
            incoming = values[source] + log_weight
            values[target] = max(current, incoming) + math.log1p(
                math.exp(-abs(current - incoming))
            )

    def pull_back(self, state_counts: np.ndarray, arc_probs: np.ndarray) -> None:
        if self.are_wide:
            for step in reversed([*starmap(slice, pairwise(self.bounds))]):
                np.add.at(
                    state_counts,
                    self.sources[step],
                    state_counts[self.targets[step]] * arc_probs[step],
                )
            return
        values = state_counts.data
        for source, target, prob in zip(
            *(array[::-1].tolist() for array in (self.sources, self.targets, arc_probs))
        ):
            values[source] += values[target] * prob


class LatticeTrie:
    """A trie of subword pieces that runs the forward-backward algorithm on batches of words.

    Words are passed without their leading space. The empty string is the end-of-text token.
    """

    def __init__(self, pieces: list[bytes]) -> None:
        children, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.array(list(children), np.int64))
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def _pieces_from(self, data: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return a matrix where ``[i, n]`` is the ID of the ``n + 1``-byte piece starting at ``states[i]``, or -1."""
        columns = []
        active_rows = np.arange(len(states))
        nodes = np.zeros(len(states), np.int64)
        while len(active_rows):
            nodes = (
                self._edges.get_indexer(
                    nodes * 256 + data[states[active_rows] + len(columns)]
                )
                + 1
            )
            active_rows = active_rows[nodes > 0]
            nodes = nodes[nodes > 0]
            columns.append(np.full(len(states), -1, np.int32))
            columns[-1][active_rows] = self._piece_at[nodes]
        return np.stack(columns, axis=1)

    def _arcs(
        self, data: np.ndarray, offsets: np.ndarray, direction: int
    ) -> Iterator[_Arcs]:
        """Yield all arcs in blocks ordered by position within the word, last block first if ``direction`` is -1."""
        depths = concat_ranges(0, np.diff(offsets))
        states_by_depth = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        for start in range(0, len(data), _STATES_PER_BLOCK)[::direction]:
            states = states_by_depth[start : start + _STATES_PER_BLOCK]
            piece_ids = self._pieces_from(data, states)
            rows, extra_bytes = np.nonzero(piece_ids >= 0)
            sources = states[rows]
            bounds = np.flatnonzero(
                np.diff(depths[sources], prepend=-1, append=-1)
            ).tolist()
            yield _Arcs(
                sources, sources + extra_bytes + 1, piece_ids[rows, extra_bytes], bounds
            )

    def _forward(
        self, data: np.ndarray, offsets: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Return, for each state, the log of the total weight of all paths from the start of its word."""
        log_alpha = np.full(len(data), -np.inf)
        log_alpha[offsets[:-1]] = 0
        for arcs in self._arcs(data, offsets, 1):
            arcs.push_forward(log_alpha, log_weights[arcs.pieces])
        return log_alpha

    def log_marginals(self, words: pa.Array, log_weights: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over its segmentations."""
        data, offsets = _words_to_bytes(words)
        return self._forward(data, offsets, log_weights)[offsets[1:] - 1]

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting each word by its entry in ``counts``."""
        data, offsets = _words_to_bytes(words)
        log_alpha = self._forward(data, offsets, log_weights)
        state_counts = np.zeros(len(data))
        piece_counts = np.zeros_like(log_weights)
        state_counts[offsets[1:] - 1] = counts
        for arcs in self._arcs(data, offsets, -1):
            arc_probs = np.exp(
                log_alpha[arcs.sources]
                + log_weights[arcs.pieces]
                - log_alpha[arcs.targets]
            )
            arcs.pull_back(state_counts, arc_probs)
            np.add.at(piece_counts, arcs.pieces, state_counts[arcs.targets] * arc_probs)
        return piece_counts


def _words_to_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = words.cast(pa.binary())
    prefixes = pc.if_else(pc.equal(words, b""), END_OF_TEXT, b" ")
    return to_byte_buffers(
        pc.binary_join_element_wise(prefixes, words, _SEPARATOR, b"")
    )
