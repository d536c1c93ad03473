"""SimHash fingerprints of sliding word windows (Charikar, STOC 2002), and exact search within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

from skyqueue.llm.arrays import GOLDEN_GAMMA, bounded_slices, mix64, concat_ranges
from skyqueue.llm.words import Words

# Even sizes give an odd number of features, so bit votes never tie. All sizes fit in one-byte counters.
WINDOW_SIZES = (2, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192)

_SHORT_WORD_LENGTH = 3
_FILTER_BITS = 22
_CANDIDATES_PER_STEP = 2**20


class WindowFingerprints:
    """Compute any window's fingerprint in constant time from per-bit prefix sums of the words' feature hashes.

    Short words are frequent and would make all fingerprints similar, so each is hashed together with the next
    word. As a result, a window's last word contributes only through the feature of the preceding word.
    """

    def __init__(self, words: Words) -> None:
        features = mix64(
            words.hashes[:-1] * GOLDEN_GAMMA
            + words.hashes[1:] * (words.lengths[:-1] <= _SHORT_WORD_LENGTH)
        )
        # Each uint64 packs eight one-byte counters. Carries between them cancel when two prefix sums are subtracted.
        self._totals = np.zeros((len(features) + 1, 8), np.uint64)
        np.cumsum(
            np.unpackbits(features.view(np.uint8)).view(np.uint64).reshape(-1, 8),
            axis=0,
            out=self._totals[1:],
        )

    def __call__(self, size: int) -> np.ndarray:
        """Return the 64-bit fingerprint of every full sliding window of ``size`` words."""
        votes = (self._totals[size - 1 :] - self._totals[: 1 - size]).view(np.uint8)
        return np.packbits(votes >= size // 2).view(np.uint64)


class _BlockTable:
    """Fingerprint index keyed by one block of bits and by all its variants with up to ``radius`` bits flipped."""

    def __init__(
        self, fingerprints: np.ndarray, low: int, high: int, radius: int
    ) -> None:
        self._low = low
        self._mask = 2 ** (high - low) - 1
        self._radius = radius
        bits = [1 << position for position in range(high - low)]
        flip_masks = [
            sum(subset)
            for n_flipped in range(radius + 1)
            for subset in combinations(bits, n_flipped)
        ]
        variants = (
            self._block(fingerprints)[:, None] ^ np.array(flip_masks, np.uint64)
        ).ravel()
        order = np.argsort(variants)
        self._keys = variants[order]
        self._entries = (order // len(flip_masks)).astype(np.int32)
        occupied = np.zeros(2**_FILTER_BITS, bool)
        occupied[variants % 2**_FILTER_BITS] = True
        self._occupied = np.packbits(occupied, bitorder="little")

    def _block(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints >> self._low & self._mask

    def reaches(self, diff_bits: np.ndarray) -> np.ndarray:
        """Return whether fingerprint pairs with these XOR differences are candidate matches in this table."""
        return np.bitwise_count(self._block(diff_bits)) <= self._radius

    def candidates(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = self._block(queries)
        slots = (keys & (2**_FILTER_BITS - 1)).view(np.int64)
        query_ids = np.flatnonzero(
            self._occupied[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
        )
        starts = np.searchsorted(self._keys, keys[query_ids])
        counts = np.searchsorted(self._keys, keys[query_ids], "right") - starts
        for chunk in bounded_slices(counts, _CANDIDATES_PER_STEP):
            yield np.repeat(query_ids[chunk], counts[chunk]), self._entries[
                concat_ranges(starts[chunk], counts[chunk])
            ]


class HammingIndex:
    """Multi-index hashing (Norouzi et al., CVPR 2012).

    Two fingerprints that differ in at most ``radius`` bits differ in at most ``radius // n_blocks`` bits in at
    least one block, so probing every block's table finds all such pairs.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, n_blocks: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]
        self._tables = [
            _BlockTable(fingerprints, low, high, radius // n_blocks)
            for low, high in pairwise(bounds)
        ]

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and fingerprint indices of each distinct pair within the radius, in bounded batches."""
        for table_index, table in enumerate(self._tables):
            for query_ids, entry_ids in table.candidates(queries):
                diff_bits = queries[query_ids] ^ self._fingerprints[entry_ids]
                matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
                for previous_table in self._tables[:table_index]:
                    matches = matches[~previous_table.reaches(diff_bits[matches])]
                yield query_ids[matches], entry_ids[matches]
