"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import hashlib
import random
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from skyqueue.llm import piece_coding
from skyqueue.llm.piece_coding import (
    Decoder,
    Encoder,
    decode_documents,
    encode_documents,
)
from skyqueue.llm.queries import piece_round_trip
from skyqueue.llm.vocabulary import load_vocabulary
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_parquet_rows,
    with_conflicting_columns,
)

VOCABULARY = load_vocabulary()
LIBRARY = VOCABULARY.processor()
ENCODER = Encoder(VOCABULARY)
DECODER = Decoder(VOCABULARY)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\n\rthein.;)=-é星🧿", max_size=60), max_size=4))
def test_encoder_matches_sentencepiece(texts):
    ids, offsets = ENCODER.encode(texts)
    assert [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])] == [
        *map(LIBRARY.encode, texts)
    ]
    assert DECODER.decode(ids, offsets) == [text.replace("▁", " ") for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 300) | st.sampled_from([0, 1, 2, 3 + 0xC3, 3 + 0xA9, 28705]),
        max_size=12,
    )
)
@example([3 + 0xC3, 2, 3 + 0xA9])
def test_decoder_matches_sentencepiece_for_arbitrary_ids(ids):
    assert DECODER.decode(np.array(ids, np.int32), np.array([0, len(ids)])) == [
        LIBRARY.decode(ids)
    ]


def test_edge_case_rows_round_trip(spark):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 300_000)),
        "".join(generate_words(rng, 20_000)),
        " " * 5000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "a")]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), VOCABULARY, add_start=True
    )
    expected = [
        (doc_id, [1, *LIBRARY.encode(text or ""), 2], (text or "").replace("▁", " "))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(decode_documents(encoded_df, VOCABULARY)) == [
        expected[-2],
        *sorted([*expected[:-2], expected[-1]]),
    ]


def test_null_and_out_of_vocabulary_ids_decode_as_unknown(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None, -5, 10**6])], "doc_id int, ids array<int>"
    )
    assert collect_sorted_rows(decode_documents(encoded_df, VOCABULARY), "text") == [
        ("",),
        (LIBRARY.decode([0, 0, 0]),),
    ]


def test_sentencepiece_mismatch_fails_job(spark):
    incomplete_pieces = {
        piece: entry for piece, entry in VOCABULARY.pieces.items() if piece != " the"
    }
    with pytest.raises(Exception, match="encodes document 7 differently"):
        encode_documents(
            documents(spark, [(7, "the")]),
            replace(VOCABULARY, pieces=incomplete_pieces),
        ).collect()


def encode_in_single_task(batches, vocabulary=VOCABULARY):
    batches = [
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        for texts in batches
    ]
    encode = piece_coding._make_encode_fn(
        vocabulary, add_start=False, add_end=False, check_every=1
    )
    return [ids for batch in encode(batches) for ids in batch["ids"].to_pylist()]


def test_sentencepiece_mismatch_in_middle_of_later_batch_raises():
    incomplete_pieces = {
        piece: entry for piece, entry in VOCABULARY.pieces.items() if piece != " the"
    }
    with pytest.raises(ValueError, match="encodes document 2 differently"):
        encode_in_single_task(
            [["a"], ["a", "b", "in the sky", "c"]],
            replace(VOCABULARY, pieces=incomplete_pieces),
        )


def test_repeated_words_are_validated_only_once():
    texts = [
        f"{'a faint star beside a bright one ' * 20}{number}" for number in range(100)
    ]
    processor_cls = type(LIBRARY)
    with mock.patch.object(
        processor_cls,
        "encode_as_numpy",
        autospec=True,
        side_effect=processor_cls.encode_as_numpy,
    ) as encode_spy:
        assert encode_in_single_task([texts[:50], texts[50:]]) == LIBRARY.encode(texts)
    assert (
        0
        < sum(len(call.args[1]) for call in encode_spy.call_args_list)
        < 3 * len(texts[0])
    )


def test_encodes_segments_exceeding_cache_limit(monkeypatch):
    monkeypatch.setattr(piece_coding, "_REMEMBERED_BYTES", 100)
    texts = [
        "a faint star",
        " ".join(generate_words(random.Random(3), 300)),
        "a bright star",
        "",
        "a bright star",
    ]
    encoder = Encoder(VOCABULARY)
    assert [encoder.encode([text])[0].tolist() for text in texts] == LIBRARY.encode(
        texts
    )
    assert (
        encoder.is_confirmed
        and 0 < encoder._known_segments.nbytes + encoder._known_ids.nbytes <= 100
    )


def test_round_trip_query_matches_sentencepiece(spark, small_tables):
    expected = []
    for doc_id, text in sorted(
        read_parquet_rows(small_tables, "documents", "doc_id", "text")
    ):
        ids = LIBRARY.encode(text, add_eos=True)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), LIBRARY.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(piece_round_trip(spark, small_tables)) == expected
