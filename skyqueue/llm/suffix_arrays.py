"""Incremental suffix array index using the logarithmic method (Bentley and Saxe, 1980), with anchors for sharding.

Only fixed-length matches are needed, so suffixes are sorted by a fixed number of leading bytes, called their
*window*, and each distinct window is indexed once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from skyqueue.llm.arrays import GOLDEN_GAMMA, merge_spans, mix64, concat_ranges

ANCHOR_BYTES = 24
_WINDOWS_PER_BLOCK = 2**15


def _sliding_window_view(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view with one item of a fixed-width dtype at every byte offset of the text."""
    return np.ndarray(
        (max(len(text) - np.dtype(dtype).itemsize + 1, 0),), dtype, text, strides=(1,)
    )


@dataclass(frozen=True, eq=False)
class SuffixArray:
    """Positions of distinct ``depth``-byte windows in ``text``, sorted lexicographically by window."""

    text: np.ndarray
    suffixes: np.ndarray
    depth: int

    @classmethod
    def build(cls, text: np.ndarray, starts: np.ndarray, depth: int) -> SuffixArray:
        """Sort the suffixes at ``starts`` and deduplicate them by window, keeping the leftmost occurrence."""
        # Presort by integer prefix: it is fast and leaves the input to the full-window sort nearly ordered.
        starts = starts[
            np.argsort(_sliding_window_view(text, ">u8")[starts].astype(np.uint64))
        ]
        windows = _sliding_window_view(text, f"S{depth}")
        starts = starts[np.argsort(windows[starts], kind="stable")]
        sorted_windows = windows[starts]
        group_starts = np.flatnonzero(
            np.r_[True, sorted_windows[1:] != sorted_windows[:-1]]
        )
        return cls(text, np.minimum.reduceat(starts, group_starts), depth)

    @property
    def size_class(self) -> int:
        return len(self.suffixes).bit_length()

    def windows(self) -> np.ndarray:
        return _sliding_window_view(self.text, f"S{self.depth}")[self.suffixes]

    def without(self, level: SuffixArray) -> SuffixArray:
        """Return the suffixes whose window is not in ``level``, using the arrays' shared sort order."""
        windows = self.windows()
        level_windows = level.windows()
        unmatched = windows != level_windows.take(
            np.searchsorted(level_windows, windows), mode="clip"
        )
        return SuffixArray(self.text, self.suffixes[unmatched], self.depth)

    def merge(self, other: SuffixArray) -> SuffixArray:
        """Merge two suffix arrays that have no window in common."""
        insert_positions = np.searchsorted(self.windows(), other.windows())
        suffixes = np.insert(
            self.suffixes, insert_positions, other.suffixes + len(self.text)
        )
        return SuffixArray(
            np.concatenate([self.text, other.text]), suffixes, self.depth
        )

    def trimmed(self) -> SuffixArray:
        """Return a compacted copy that drops the text not covered by any window."""
        starts, ends = merge_spans(self.suffixes, self.suffixes + self.depth)
        covered_positions = concat_ranges(starts, ends - starts)
        new_positions = np.empty(len(self.text), np.int32)
        new_positions[covered_positions] = np.arange(len(covered_positions))
        return SuffixArray(
            self.text[covered_positions], new_positions[self.suffixes], self.depth
        )


class TieredSuffixIndex:
    """Suffix arrays of all windows seen so far, in levels of decreasing size class.

    There are O(log n) levels to scan, and each window takes part in O(log n) merges.
    """

    def __init__(self, depth: int, levels: Iterable[SuffixArray] = ()) -> None:
        self.depth = depth
        self.levels = list(levels)

    def add(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Index the windows at ``starts`` and return the positions of those that duplicate an earlier window."""
        unseen = SuffixArray.build(text, starts, self.depth)
        for level in self.levels:
            unseen = unseen.without(level)
        is_new = np.zeros(len(text), bool)
        is_new[unseen.suffixes] = True
        if len(unseen.suffixes):
            new_level = unseen.trimmed()
            while self.levels and self.levels[-1].size_class <= new_level.size_class:
                new_level = self.levels.pop().merge(new_level)
            self.levels.append(new_level)
        return starts[~is_new[starts]]


def hash_bytes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a signed 64-bit hash of the ``length`` bytes at each start position. ``length`` must be at least 8."""
    words = _sliding_window_view(text, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = mix64(hashes + words[starts + offset])
    return hashes.view(np.int64)


def _minimizers(text: np.ndarray, depth: int) -> np.ndarray:
    """For each window of a short text, return the leftmost minimum-hash position where an anchor fits inside it."""
    n_candidates = depth - ANCHOR_BYTES + 1
    n_windows = len(text) - depth + 1
    keys = (_sliding_window_view(text, "<u8") * GOLDEN_GAMMA) >> 32 << 32
    keys |= np.arange(len(keys), dtype=np.uint64)
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        keys = np.minimum(keys[:-step], keys[step:])
        n_covered = n_covered + step
    return (keys[:n_windows] & 0xFFFFFFFF).astype(np.int64)


@dataclass(frozen=True, eq=False)
class Runs:
    """Runs of consecutive windows that share an anchor, stored as start, window count and anchor position."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray

    def __getitem__(self, selection: np.ndarray) -> Runs:
        return Runs(
            self.starts[selection], self.n_windows[selection], self.anchors[selection]
        )

    @classmethod
    def of(cls, windows: np.ndarray, anchors: np.ndarray) -> Runs:
        """Group ascending window positions into consecutive runs with the same anchor."""
        run_offsets = np.flatnonzero(
            (np.diff(anchors, prepend=-1) != 0) | (np.diff(windows, prepend=-2) != 1)
        )
        return cls(
            windows[run_offsets],
            np.diff(run_offsets, append=len(windows)),
            anchors[run_offsets],
        )

    def refined(self, width: int) -> Runs:
        """Split into runs of at most ``width`` windows, each anchored at the ``depth - width + 1`` bytes they share.

        Split points are at fixed offsets from the original anchor, so equal windows still get equal anchors.
        """
        windows = concat_ranges(self.starts, self.n_windows)
        anchors = np.repeat(self.anchors, self.n_windows)
        return Runs.of(windows, windows + (anchors - windows) % width)


def iter_anchored_runs(
    text: np.ndarray, is_window_start: np.ndarray, depth: int
) -> Iterable[Runs]:
    """Yield runs of the windows marked by ``is_window_start``, in order, one block at a time.

    A window's anchor depends only on its content (winnowing; Schleimer et al., SIGMOD 2003), so equal
    windows have equal anchors regardless of position, and adjacent windows usually share one.
    """
    for offset in range(0, len(text) - depth + 1, _WINDOWS_PER_BLOCK):
        anchors = _minimizers(
            text[offset : offset + _WINDOWS_PER_BLOCK + depth - 1], depth
        )
        windows = np.flatnonzero(is_window_start[offset : offset + len(anchors)])
        yield Runs.of(windows + offset, anchors[windows] + offset)
