"""Encode and decode text with a SentencePiece BPE vocabulary.

Encoding starts from single characters. A priority queue holds every adjacent pair that forms a vocabulary piece,
highest score first with ties going to the leftmost. The top pair is merged and the new adjacent pairs are queued
until the queue is empty. A merge cannot span two characters that are never adjacent in any piece, so texts are
pre-split at those boundaries and each task encodes a distinct segment once, subject to a bounded cache. Only Unicode
normalisation is delegated to sentencepiece, which is also used to validate every encoded segment and decoded text.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyqueue.errors import ConfigurationError
from skyqueue.llm.arrays import (
    from_byte_buffers,
    bounded_slices,
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    split_batches,
)
from skyqueue.llm.columns import clean_text
from skyqueue.llm.vocabulary import WORD_START, Vocabulary

_BATCH_BYTES = 2**20
_BATCH_IDS = 2**19
_MERGE_BATCH_BYTES = 2**15
_REMEMBERED_BYTES = 2**23
_CHECK_BATCH_SEGMENTS = 64
_SEPARATOR = "\n"
_MAX_SHORT_SEGMENT_LENGTH = 48
_NO_MERGE = 2**30
_INVALID_BYTE = re.compile("[\udc80-\udcff]")
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"

_BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Encoder:
    """Encode texts as token ids, using vectorised merges for short, in-vocabulary segments and a heap for the rest.

    ``is_confirmed`` stays true as long as every merged segment has matched the sentencepiece output.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self.library = vocabulary.processor()
        pieces = vocabulary.pieces
        self._costs = {piece: -score for piece, (_, score) in pieces.items()}
        char_ids = {
            ord(piece): token_id
            for piece, (token_id, _) in pieces.items()
            if len(piece) == 1
        }
        self._character_ids = np.full(max(char_ids, default=0) + 2, -1)
        self._character_ids[list(char_ids)] = list(char_ids.values())

        merges = {
            pieces[piece[:split]][0] << 32 | pieces[piece[split:]][0]: entry
            for piece, entry in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        merged_ids, scores = np.array(list(merges.values())).reshape(-1, 2).T
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged_ids = merged_ids.astype(np.int64)
        self._ranks = np.append(np.unique(-scores, return_inverse=True)[1], _NO_MERGE)

        # Splitting between two bytes is safe if the second starts a character and no piece contains the pair.
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in vocabulary.pieces for pair in pairwise(piece.encode())
        }:
            self._is_cut[first, second] = False

        self._known_segments = self._known_ids = pa.array([], pa.binary())
        self.is_confirmed = True

    def merge(self, segment: str) -> list[int]:
        """Return the token ids of a normalised string, using byte fallback for out-of-vocabulary characters."""
        get_cost, size = self._costs.get, len(segment)
        # An active symbol starting at i ends at ends[i], and the previous symbol starts at prev_starts[i].
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (cost, left, left + 1, left + 2)
            for left in range(size - 1)
            if (cost := get_cost(segment[left : left + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, left, middle, end = heapq.heappop(heap)
            if ends[left] != middle or ends[middle] != end:
                continue
            ends[left], ends[middle], prev_starts[end] = end, 0, left
            if (
                left > 0
                and (cost := get_cost(segment[prev_starts[left] : end])) is not None
            ):
                heapq.heappush(heap, (cost, prev_starts[left], left, end))
            if end < size and (cost := get_cost(segment[left : ends[end]])) is not None:
                heapq.heappush(heap, (cost, left, end, ends[end]))

        ids, start = [], 0
        while start < size:
            symbol, start = segment[start : ends[start]], ends[start]
            if piece := self._vocabulary.pieces.get(symbol):
                ids.append(piece[0])
            else:
                ids.extend(self._vocabulary.byte_ids[byte] for byte in symbol.encode())
        return ids

    def _merge_side_by_side(
        self, char_ids: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """Run vectorised BPE on segments of character ids. Each iteration merges the best pair in every segment."""
        bounds = lengths_to_offsets(lengths + 1)
        symbols = np.full(bounds[-1], -1)
        symbols[concat_ranges(bounds[:-1], lengths)] = char_ids
        indices = np.arange(len(symbols))
        next_idx = np.roll(indices, -1)
        prev_idx = np.roll(indices, 1)
        pairs = indices.copy()
        priorities = indices.copy()

        def update_candidates(lefts: np.ndarray) -> None:
            pairs[lefts] = pair_idx = self._pairs.get_indexer(
                symbols[lefts] << 32 | symbols[next_idx[lefts]]
            )
            priorities[lefts] = self._ranks[pair_idx] << 32 | lefts

        update_candidates(indices)
        pending = np.c_[bounds[:-1], bounds[1:] - 1]
        while len(pending):
            best_pairs = np.minimum.reduceat(priorities, pending.ravel())[::2]
            can_merge = best_pairs >> 32 != _NO_MERGE
            pending, lefts = pending[can_merge], best_pairs[can_merge] & 0xFFFFFFFF
            rights = next_idx[lefts]
            symbols[lefts], symbols[rights], priorities[rights] = (
                self._merged_ids[pairs[lefts]],
                -1,
                _NO_MERGE << 32,
            )
            next_idx[lefts], prev_idx[next_idx[rights]] = next_idx[rights], lefts
            update_candidates(np.concatenate([prev_idx[lefts], lefts]))
        active = np.flatnonzero(symbols >= 0)
        return from_byte_buffers(
            symbols[active].astype(np.int32), np.searchsorted(active, bounds) * 4
        )

    def _merge_all(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment, packed as 32-bit integers."""
        lengths = pc.utf8_length(segments.cast(pa.string())).to_numpy()
        code_points = np.frombuffer(
            str(to_byte_buffers(segments)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        char_ids = self._character_ids.take(code_points, mode="clip")
        segment_idx = lengths_to_group_ids(lengths)
        use_fast_path = lengths <= _MAX_SHORT_SEGMENT_LENGTH
        use_fast_path[segment_idx[char_ids < 0]] = False
        fast_ids = self._merge_side_by_side(
            char_ids[use_fast_path[segment_idx]], lengths[use_fast_path]
        )
        slow_ids = [
            array("i", self.merge(seg.decode())).tobytes()
            for seg in segments.filter(~use_fast_path).to_pylist()
        ]
        indices = (
            np.where(
                use_fast_path,
                np.cumsum(use_fast_path),
                len(fast_ids) + np.cumsum(~use_fast_path),
            )
            - 1
        )
        return pa.concat_arrays([fast_ids, pa.array(slow_ids, pa.binary())]).take(
            indices
        )

    def _library_confirms(self, segments: pa.Array, merged: pa.Array) -> bool:
        """Return whether sentencepiece produces the same ids. Segments are batched, each prefixed with a separator."""
        separator_ids = array("i", self.merge(_SEPARATOR))
        n_prefix_ids = len(self.library.encode(_SEPARATOR)) - len(separator_ids)
        data, offsets = to_byte_buffers(
            pc.binary_join_element_wise(b"", segments, _SEPARATOR.encode())
        )
        batches = from_byte_buffers(
            data, np.r_[offsets[:-1:_CHECK_BATCH_SEGMENTS], len(data)]
        ).cast(pa.string())
        expected = [
            self.library.encode_as_numpy(batch)[n_prefix_ids:]
            for batch in batches.to_pylist()
        ]
        packed, _ = to_byte_buffers(
            pc.binary_join_element_wise(b"", merged, separator_ids.tobytes())
        )
        return np.array_equal(packed.view(np.int32), np.concatenate(expected))

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct segments, encoding and validating any cache misses."""
        segment_idx = (
            pc.index_in(self._known_segments, value_set=segments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(segments), -1)
        cache_idx[segment_idx[segment_idx >= 0]] = np.flatnonzero(segment_idx >= 0)
        uncached = segments.filter(cache_idx < 0)
        ids = self._known_ids
        if len(uncached):
            blocks = bounded_slices(
                pc.binary_length(uncached).to_numpy(), _MERGE_BATCH_BYTES
            )
            merged = pa.concat_arrays(
                [self._merge_all(uncached[block]) for block in blocks]
            )
            self.is_confirmed = self.is_confirmed and self._library_confirms(
                uncached, merged
            )
            cache_idx[cache_idx < 0] = len(ids) + np.arange(len(uncached))
            ids = pa.concat_arrays([ids, merged])
            if (
                self._known_segments.nbytes + uncached.nbytes + ids.nbytes
                <= _REMEMBERED_BYTES
            ):
                self._known_segments, self._known_ids = (
                    pa.concat_arrays([self._known_segments, uncached]),
                    ids,
                )
        return ids.take(cache_idx)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        normalised = [
            self.library.normalize(text).replace(WORD_START, " ") for text in texts
        ]
        data, text_offsets = to_byte_buffers(pa.array(normalised, pa.string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_byte_buffers(data, boundaries).dictionary_encode()
        packed, segment_offsets = to_byte_buffers(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return (
            packed.view(np.int32),
            segment_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )


class Decoder:
    """Decode token ids to text. Control tokens are dropped, and each invalid UTF-8 byte becomes U+FFFD."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.library = processor = vocabulary.processor()
        token_bytes = [b""] * processor.vocab_size()
        self._starts_word = np.zeros(processor.vocab_size(), bool)
        for piece, (token_id, _) in vocabulary.pieces.items():
            token_bytes[token_id], self._starts_word[token_id] = (
                piece.encode(),
                piece.startswith(" "),
            )
        for byte, token_id in enumerate(vocabulary.byte_ids):
            token_bytes[token_id] = bytes([byte])
        token_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._spellings = pa.array(token_bytes, pa.binary())
        self._adds_first_space = processor.normalize("a").startswith(WORD_START)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        data, id_offsets = to_byte_buffers(self._spellings.take(ids))
        # A control token ends a run of byte pieces, so a UTF-8 continuation byte right after it is invalid.
        after_control = id_offsets[:-1][
            (np.diff(id_offsets) == 0) & (id_offsets[:-1] < len(data))
        ]
        data = data.copy()
        data[after_control[data[after_control] >> 6 == 2]] = 0xFF
        text_offsets = id_offsets[offsets]
        first_nonempty = np.searchsorted(id_offsets, text_offsets, "right") - 1
        texts = []
        for (start, end), first_idx in zip(
            pairwise(text_offsets.tolist()), first_nonempty.tolist()
        ):
            if (
                self._adds_first_space
                and start < end
                and self._starts_word[ids[first_idx]]
            ):
                start += 1
            try:
                texts.append(str(data[start:end], "utf-8"))
            except UnicodeDecodeError:
                texts.append(
                    _INVALID_BYTE.sub(
                        "�", str(data[start:end], "utf-8", "surrogateescape")
                    )
                )
        return texts


def _make_encode_fn(
    vocabulary: Vocabulary, add_start: bool, add_end: bool, check_every: int
) -> _BatchTransform:
    if not vocabulary.byte_ids:
        raise ConfigurationError("Encoding needs a vocabulary with byte fallback")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, _BATCH_BYTES):
            encoder = encoder or Encoder(vocabulary)
            texts = batch["text"].to_pylist()
            ids, offsets = encoder.encode(texts)
            for row in (
                [0] if encoder.is_confirmed else range(0, len(texts), check_every)
            ):
                expected = encoder.library.encode_as_numpy(texts[row])
                if not np.array_equal(ids[offsets[row] : offsets[row + 1]], expected):
                    raise ValueError(
                        f"sentencepiece encodes document {batch['doc_id'][row]} differently"
                    )
            if add_start:
                ids = np.insert(ids, offsets[:-1], encoder.library.bos_id())
                offsets = offsets + np.arange(len(offsets))
            if add_end:
                ids = np.insert(ids, offsets[1:], encoder.library.eos_id())
                offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": list_array(ids, offsets)}
            )

    return encode


def _make_decode_fn(vocabulary: Vocabulary, check_every: int) -> _BatchTransform:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = None
        for batch in batches:
            decoder = decoder or Decoder(vocabulary)
            processor = decoder.library
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in bounded_slices(lengths + 1, _BATCH_IDS):
                sub_batch = batch[row_slice]
                offsets = lengths_to_offsets(lengths[row_slice])
                ids = sub_batch["ids"].flatten().fill_null(-1).to_numpy()
                ids = np.where(
                    (ids >= 0) & (ids < processor.vocab_size()), ids, processor.unk_id()
                )
                texts = decoder.decode(ids, offsets)
                for row in range(0, len(texts), check_every):
                    if texts[row] != processor.decode(
                        ids[offsets[row] : offsets[row + 1]]
                    ):
                        raise ValueError(
                            f"sentencepiece decodes document {sub_batch['doc_id'][row]} differently"
                        )
                yield sub_batch.append_column("text", pa.array(texts, pa.string()))

    return decode


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), clean_text().alias("text"))


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    add_start: bool = False,
    add_end: bool = True,
    check_every: int = 1,
) -> DataFrame:
    """Encode each (``doc_id``, ``text``) row as (``doc_id``, ``ids``), without a shuffle.

    Null text is treated as empty and yields only the requested BOS and EOS ids. Control token strings are encoded
    as ordinary text. Rows are independent, so null or duplicate document ids pass through. Other columns are ignored.
    Every distinct segment and the first text of each batch are validated against sentencepiece. After a segment
    mismatch, every ``check_every``-th text is validated in full, and a mismatch there fails the job.
    This is how non-BPE models and models with user-defined symbols are rejected.
    """
    return _select_texts(docs).mapInArrow(
        _make_encode_fn(vocabulary, add_start, add_end, check_every), _ENCODED_SCHEMA
    )


def decode_documents(
    encoded: DataFrame, vocabulary: Vocabulary, check_every: int = 1
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each row.

    The first and every ``check_every``-th row of each batch are validated against sentencepiece; a mismatch fails
    the job. A null array is treated as empty. Null or out-of-range token ids decode as the unknown token.
    """
    ids_df = encoded.select(col("doc_id").cast("bigint"), col("ids").cast("array<int>"))
    return ids_df.mapInArrow(_make_decode_fn(vocabulary, check_every), _DECODED_SCHEMA)


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    add_start: bool = False,
    add_end: bool = True,
    check_every: int = 1,
) -> DataFrame:
    """Run the equivalent of :func:`encode_documents` followed by :func:`decode_documents` in one Python worker.

    Chaining the two functions needs two Python workers per task, both of which then stay in executor memory.
    """
    encode = _make_encode_fn(vocabulary, add_start, add_end, check_every)
    decode = _make_decode_fn(vocabulary, check_every)
    return _select_texts(docs).mapInArrow(
        lambda batches: decode(encode(batches)), _DECODED_SCHEMA
    )
