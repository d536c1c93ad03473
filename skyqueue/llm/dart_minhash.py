"""Weighted word shingles, DartMinHash signatures (Christiani, 2020) and exact pairwise similarities.

The similarity of two texts is the weighted Jaccard index of their shingles: the sum of the per-shingle minimum
weights divided by the sum of the per-shingle maximum weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd

from skyqueue.llm.arrays import (
    GOLDEN_GAMMA,
    SpanHasher,
    mix64,
    lengths_to_group_ids,
    concat_ranges,
)
from skyqueue.llm.words import Words, is_visible

_SHINGLE_BITS = 48
_FIRST_STRIP, _WIDEST_STRIP = 0.25, 128.0
_COLUMNS_PER_PRODUCT = 2048


def _sublinear_weight(counts: np.ndarray) -> np.ndarray:
    """Apply sublinear term frequency scaling so that repeated shingles do not dominate a text."""
    return np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0)


class ShingleBags:
    """The distinct shingles of up to 65,536 texts, as parallel arrays sorted by text index (``owners``).

    Texts are lowercased and split on whitespace. A text shorter than the shingle size yields a single shingle.
    """

    def __init__(self, texts: Sequence[str], shingle_words: int) -> None:
        words = Words(texts, is_visible)
        n_shingles = np.maximum(np.diff(words.offsets) - shingle_words + 1, 1)
        starts = concat_ranges(words.offsets[:-1], n_shingles)
        text_ids = lengths_to_group_ids(n_shingles)
        hashes = SpanHasher(words.hashes)(
            starts, np.minimum(starts + shingle_words, words.offsets[1:][text_ids])
        )
        packed_keys = text_ids.astype(np.uint64) << _SHINGLE_BITS | hashes >> (
            64 - _SHINGLE_BITS
        )
        packed_keys, self.counts = np.unique(packed_keys, return_counts=True)
        self.owners = (packed_keys >> _SHINGLE_BITS).astype(np.intp)
        self.shingles = packed_keys & (2**_SHINGLE_BITS - 1)
        self.weights = _sublinear_weight(self.counts)
        self.totals = np.bincount(self.owners, self.weights, len(texts))

    def __len__(self) -> int:
        return len(self.totals)


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).astype(np.int64) * 2.0**-53


def _hash_to_poisson(hashes: np.ndarray, mean: float) -> np.ndarray:
    ratios = mean / np.arange(1, mean + 10 * mean**0.5 + 10)
    return np.searchsorted(
        np.cumsum(np.exp(-mean) * np.cumprod(np.r_[1, ratios])),
        _hash_to_uniform(hashes),
    )


def compute_signatures(bags: ShingleBags, n_hashes: int) -> np.ndarray:
    """Compute ``n_hashes`` hashes per text; two texts collide in each slot with probability equal to their similarity.

    Each shingle's (weight, rank) plane is divided into unit-weight regions and rank strips. Hashing a region and
    a strip yields a Poisson number of darts (random points), identical across texts, each with a weight, a rank
    and a signature slot. A dart is accepted if its weight is below the shingle's weight in that text, and each
    slot keeps its lowest-ranked dart. Strips double in width and a text is done once all its slots are filled,
    so it costs about ``n_hashes * ln(n_hashes)`` darts plus a few hashes per shingle, rather than ``n_hashes``.
    """
    n_regions = np.ceil(bags.weights).astype(np.intp)
    shingle_ids = lengths_to_group_ids(n_regions)
    lower_bounds = concat_ranges(0, n_regions)
    region_hashes = mix64(
        bags.shingles[shingle_ids] | lower_bounds.astype(np.uint64) << _SHINGLE_BITS
    )
    text_ids = bags.owners[shingle_ids]
    weight_limits = bags.weights[shingle_ids] - lower_bounds
    min_ranks = np.full((len(bags), n_hashes), np.inf)
    strip_start = 0.0
    for strip in count(1):
        strip_width = min(max(strip_start, _FIRST_STRIP), _WIDEST_STRIP)
        cell_hashes = mix64(region_hashes + strip * GOLDEN_GAMMA % 2**64)
        n_darts = _hash_to_poisson(cell_hashes, strip_width)
        region_ids = lengths_to_group_ids(n_darts)
        darts = mix64(
            cell_hashes[region_ids]
            + concat_ranges(1, n_darts).astype(np.uint64) * GOLDEN_GAMMA
        )
        dart_hashes = mix64(darts)
        ranks = np.where(
            _hash_to_uniform(dart_hashes) < weight_limits[region_ids],
            strip_start + strip_width * _hash_to_uniform(darts),
            np.inf,
        )
        slots = ((dart_hashes & 0xFFFFFF) * n_hashes >> 24).astype(np.intp)
        np.minimum.at(
            min_ranks.reshape(-1), text_ids[region_ids] * n_hashes + slots, ranks
        )

        is_active = np.isinf(min_ranks).any(axis=1)[text_ids]
        region_hashes = region_hashes[is_active]
        text_ids = text_ids[is_active]
        weight_limits = weight_limits[is_active]
        strip_start = strip_start + strip_width
        if len(region_hashes) == 0:
            return mix64(min_ranks.view(np.uint64))


def pairwise_similarities(bags: ShingleBags) -> np.ndarray:
    """Return the matrix of exact weighted Jaccard similarities between all pairs of texts.

    The n-th occurrence of a shingle becomes a column with its marginal weight, which turns the sum of minima into
    a matrix product. Columns that occur in only one text are skipped.
    """
    shingle_ids = lengths_to_group_ids(bags.counts)
    occurrences = concat_ranges(1, bags.counts)
    columns, _ = pd.factorize(
        mix64(bags.shingles[shingle_ids]) + occurrences.astype(np.uint64)
    )
    is_shared = np.bincount(columns) > 1
    shared = np.flatnonzero(is_shared[columns])
    shared = shared[np.argsort(columns[shared])]
    rows = bags.owners[shingle_ids[shared]]
    columns = (np.cumsum(is_shared) - 1)[columns[shared]]
    sqrt_weights = np.sqrt(
        _sublinear_weight(occurrences[shared])
        - _sublinear_weight(occurrences[shared] - 1)
    )

    intersections = np.zeros((len(bags), len(bags)))
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        block = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT]))
        matrix = np.zeros((len(bags), min(_COLUMNS_PER_PRODUCT, n_columns - start)))
        matrix[rows[block], columns[block] - start] = sqrt_weights[block]
        intersections += matrix @ matrix.T
    np.fill_diagonal(intersections, bags.totals)
    return intersections / (bags.totals[:, None] + bags.totals - intersections)
