"""Vectorised tokenisation of text batches into lower-cased, hashed words."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from skyqueue.llm.arrays import SpanHasher, lengths_to_offsets


def is_visible(character: str) -> bool:
    """Return whether a character is not whitespace, so that words split only on whitespace."""
    return not character.isspace()


def is_alphanumeric(character: str) -> bool:
    """Return whether a character is a Unicode letter, mark or number, so that words also split on punctuation."""
    return unicodedata.category(character)[0] in "LMN"


def casefold_code_points(text: str, is_word_char: Callable[[str], bool]) -> np.ndarray:
    """Map each code point to a case-insensitive integer code, or to 0 for non-word characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    present = np.flatnonzero(counts)
    casefold_table = np.zeros(len(counts), np.uint64)
    casefold_table[present] = [
        ord(character.lower()[0]) + 1 if is_word_char(character) else 0
        for character in map(chr, present.tolist())
    ]
    return casefold_table[code_points]


class Words:
    """A batch of texts tokenised into words.

    ``joined`` concatenates the texts, each followed by a newline. ``starts`` and ``ends`` are the word positions in
    it, and ``text_starts`` the text positions. Text ``i`` contains the words ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(
        self, texts: Sequence[str], is_word_char: Callable[[str], bool]
    ) -> None:
        self.joined = "\n".join([*texts, ""])
        casefolded = casefold_code_points(self.joined, is_word_char)
        boundaries = np.flatnonzero(np.diff(casefolded != 0, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.hash_characters = SpanHasher(casefolded)
        self.hashes = self.hash_characters(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: int) -> str:
        return self.joined[self.starts[index] : self.ends[index]]

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1
