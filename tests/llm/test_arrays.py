"""The helpers that tasks use on their batches."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyqueue.llm.arrays import (
    from_byte_buffers,
    bounded_slices,
    to_byte_buffers,
    merge_spans,
    concat_ranges,
)
from skyqueue.llm.words import Words, is_alphanumeric, is_visible


@settings(deadline=None)
@given(st.lists(st.text("abAB é\nÉ\0 星", max_size=12), max_size=6))
def test_words_are_those_of_split_and_share_a_hash_exactly_if_they_differ_only_in_case(
    texts,
):
    words = Words(texts, is_visible)
    spelt = [words[index] for index in range(len(words))]
    assert [
        spelt[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ] == [*map(str.split, texts)]
    lowered = [word.lower() for word in spelt]
    hashes = words.hashes.tolist()
    assert len(set(zip(lowered, hashes))) == len(set(lowered)) == len(set(hashes))
    assert hashes == [Words([word], is_visible).hashes[0] for word in spelt]


def test_punctuation_separates_alphanumeric_words_but_marks_do_not():
    words = Words(["It's é-mail, 42!"], is_alphanumeric)
    assert [words[index] for index in range(len(words))] == [
        "It",
        "s",
        "é",
        "mail",
        "42",
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8))
def test_merged_spans_cover_the_same_places_and_never_touch(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    assert concat_ranges(merged_starts, merged_ends - merged_starts).tolist() == sorted(
        set(concat_ranges(starts, lengths).tolist())
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_slices_stay_within_their_budget_unless_one_item_exceeds_it():
    assert list(bounded_slices(np.array([2, 3, 9, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_the_bytes_of_a_sliced_array_are_its_own():
    assert from_byte_buffers(
        *to_byte_buffers(pa.array(["skip", "é", "", "xyz"])[1:])
    ).to_pylist() == ["é".encode(), b"", b"xyz"]
