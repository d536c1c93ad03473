"""The Spark steps of suffix-array deduplication.

A *window* is the ``min_bytes`` bytes starting at a position. Identical windows have the same anchor, so the anchor
serves as the shard key and shards can be processed independently.

1. Partition documents into chunks once; every later step reuses that shuffle. A *duplicate group*, a row
   duplicated often enough to exceed the chunk size, is reduced to one representative row.
2. Count each chunk's anchors to determine which need indexing and which are skewed.
3. Shuffle windows to their shard as *pieces* of text. A skewed anchor would overload one shard, so its pieces are
   split further and routed by a hash of nearly all their bytes. Identical pieces within a chunk are sent once.
4. Process each shard's pieces in batches, in corpus order. Build a suffix array for each batch, scan it against
   the levels of the shard's tiered index, and add it to the index. Matching compares bytes, never hashes.
5. Shuffle the matched spans back to their chunks and remove them from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    length,
    lit,
    pmod,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skyqueue.errors import ConfigurationError
from skyqueue.llm.arrays import (
    from_byte_buffers,
    bounded_slices,
    to_byte_buffers,
    list_array,
    merge_spans,
    concat_ranges,
    struct_array,
)
from skyqueue.llm.columns import row_key, clean_text
from skyqueue.llm.suffix_arrays import (
    ANCHOR_BYTES,
    TieredSuffixIndex,
    Runs,
    iter_anchored_runs,
    hash_bytes,
)
from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import materialize, materialize_with_size

# Each row is a run of consecutive windows in a document.
MATCH_SCHEMA = "doc_id bigint, row_key bigint, start int, n_windows int"
_WINDOWS_PER_FINE_PIECE = 4
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings. ``min_bytes`` is the minimum match length; the rest size tasks and do not affect the result.

    ``chunk_bytes`` and ``shard_bytes`` are the target text size per chunk and shard, ``batch_windows`` is the batch
    size within a shard, and ``crowded_anchor`` is the count above which an anchor's windows are spread across shards.
    """

    min_bytes: int = 100
    chunk_bytes: int = 2**22
    shard_bytes: int = 2**19
    batch_windows: int = 2**14
    crowded_anchor: int = 2048


class DuplicateGroups(NamedTuple):
    """The ``row_key`` of each oversized duplicate group, and all rows in those groups."""

    keys: DataFrame
    rows: DataFrame

    def share_out(self, results: DataFrame) -> DataFrame:
        """Expand each representative's result to one result for every ``row`` in its duplicate group."""
        results = materialize(results)
        ungrouped, representatives = (
            results.join(self.keys, "row_key", how)
            for how in ("left_anti", "left_semi")
        )
        return ungrouped.unionByName(
            join_skewed(
                self.rows.select("row_key", "row"),
                representatives.drop("row"),
                "row_key",
            )
        )


class Chunks(NamedTuple):
    """Documents partitioned by ``chunk``, with the partition expression, total text size and any duplicate groups."""

    rows: DataFrame
    chunk_of_row: Column
    n_bytes: int
    piles: DuplicateGroups | None


def partition_into_chunks(
    docs: DataFrame, payload: Column, matching: MatchConfig
) -> Chunks:
    """Partition documents into chunks by ``row_key``. ``payload`` is passed through to each document's result."""
    if matching.min_bytes < ANCHOR_BYTES:
        raise ConfigurationError(f"A repeat must be at least {ANCHOR_BYTES} bytes long")
    df = docs.select(
        col("doc_id").cast("bigint"),
        row_key().alias("row_key"),
        clean_text().cast("binary").alias("text"),
        payload.alias("row"),
    )
    sizes = df.groupBy("row_key").agg(
        count("*").alias("n_rows"), F.sum(length("text")).alias("n_bytes")
    )
    group_size = col("n_bytes") + col("n_rows") * _ROW_OVERHEAD_BYTES
    is_oversized = (col("n_rows") > 1) & (group_size > matching.chunk_bytes)
    n_bytes, total_size, n_oversized = sizes.agg(
        F.sum("n_bytes"), F.sum(group_size), count_if(is_oversized)
    ).first()
    duplicates = None
    if n_oversized:
        keys = materialize_with_size(sizes.where(is_oversized).select("row_key")).lookup
        duplicates = DuplicateGroups(
            keys, join_skewed(df, keys, "row_key", "left_semi")
        )
        df = join_skewed(df, keys, "row_key", "left_anti").unionByName(
            duplicates.rows.dropDuplicates(["row_key"])
        )
    chunk_id = pmod("row_key", lit((total_size or 0) // matching.chunk_bytes + 1))
    return Chunks(
        df.withColumn("chunk", chunk_id).repartition("chunk"),
        chunk_id,
        n_bytes or 0,
        duplicates,
    )


class _Chunk:
    """A chunk's rows in corpus order, and the concatenated bytes of its distinct documents."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])
        self.document_of_row, keys = pd.factorize(self.rows["row_key"].to_numpy())
        self.keys = pd.Index(keys)
        first_idx = np.unique(self.document_of_row, return_index=True)[1]
        (self.documents,) = (
            self.rows.drop_columns("row").take(first_idx).combine_chunks().to_batches()
        )
        self.text, self.offsets = to_byte_buffers(self.documents["text"])

    def is_window(self, window_size: int) -> np.ndarray:
        """Return a mask of the start positions where a full window fits within one document."""
        lengths = np.diff(self.offsets)
        n_windows = np.maximum(lengths - window_size + 1, 0)
        return np.repeat(
            np.tile([True, False], len(lengths)),
            np.c_[n_windows, lengths - n_windows].ravel(),
        )


def _build_match_batch(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
) -> pa.RecordBatch:
    keys = {name: batch[name].take(row_idx) for name in ("doc_id", "row_key")}
    return pa.record_batch(
        {
            **keys,
            "start": starts.astype(np.int32),
            "n_windows": n_windows.astype(np.int32),
        }
    )


def count_anchors(chunks: Chunks, matching: MatchConfig) -> DataFrame:
    """Return the ``count`` of each ``anchor`` per ``chunk``. Pre-aggregating keeps even skewed anchors to few rows."""

    def count_chunk_anchors(rows: pa.Table) -> pa.Table:
        chunk = _Chunk(rows)
        blocks = iter_anchored_runs(
            chunk.text, chunk.is_window(matching.min_bytes), matching.min_bytes
        )
        hashes = [hash_bytes(chunk.text, runs.anchors, ANCHOR_BYTES) for runs in blocks]
        anchors, counts = np.unique(
            np.concatenate([np.empty(0, np.int64), *hashes]), return_counts=True
        )
        return pa.table(
            {
                "chunk": pa.repeat(rows["chunk"][0], len(anchors)),
                "count": counts,
                "anchor": anchors,
            }
        )

    return chunks.rows.groupBy("chunk").applyInArrow(
        count_chunk_anchors, "chunk bigint, count bigint, anchor bigint"
    )


def iter_routed_runs(
    text: np.ndarray, is_window: np.ndarray, anchors: pa.Table, window_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield the start, window count and routing hash of each run whose ``anchor`` is in ``anchors``."""

    def to_tuples(runs: Runs, routing_keys: np.ndarray) -> Iterator[tuple[int, ...]]:
        return zip(runs.starts.tolist(), runs.n_windows.tolist(), routing_keys.tolist())

    anchor_lookup = pd.Index(anchors["anchor"].to_numpy())
    is_skewed = np.append(anchors["crowded"].to_numpy(), False)
    for runs in iter_anchored_runs(text, is_window, window_size):
        hashes = hash_bytes(text, runs.anchors, ANCHOR_BYTES)
        anchor_idx = anchor_lookup.get_indexer(hashes)
        is_unskewed = (anchor_idx >= 0) & ~is_skewed[anchor_idx]
        yield from to_tuples(runs[is_unskewed], hashes[is_unskewed])
        sub_runs = runs[is_skewed[anchor_idx]].refined(_WINDOWS_PER_FINE_PIECE)
        yield from to_tuples(
            sub_runs,
            hash_bytes(
                text, sub_runs.anchors, window_size - _WINDOWS_PER_FINE_PIECE + 1
            ),
        )


def extract_pieces(
    chunks: Chunks, anchors_df: DataFrame, n_shards: int, matching: MatchConfig
) -> DataFrame:
    """Extract the runs for ``anchors_df`` (``chunk``, ``anchor``, ``crowded``), with their ``shard`` and ``bytes``.

    Runs that duplicate an earlier piece in their chunk are known matches, so get null bytes and an arbitrary shard.
    """

    def extract_chunk_pieces(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        chunk = _Chunk(rows)
        window_size = matching.min_bytes
        text = chunk.text.tobytes()
        first_runs = {}
        is_duplicate = np.zeros(len(chunk.text), bool)
        for run in iter_routed_runs(
            chunk.text, chunk.is_window(window_size), anchors, window_size
        ):
            start, n_windows, _ = run
            if (
                first_runs.setdefault(
                    text[start : start + n_windows + window_size - 1], run
                )
                is not run
            ):
                is_duplicate[start : start + n_windows] = True
        dup_starts, dup_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        dup_runs = np.c_[
            dup_starts, dup_ends - dup_starts, dup_starts + rows["chunk"][0].as_py()
        ]
        starts, n_windows, routing_keys = np.r_[
            np.array(list(first_runs.values()), np.int64).reshape(-1, 3), dup_runs
        ].T
        doc_idx = np.searchsorted(chunk.offsets, starts, "right") - 1
        return (
            pa.table(
                _build_match_batch(
                    chunk.documents, doc_idx, starts - chunk.offsets[doc_idx], n_windows
                )
            )
            .append_column("shard", pa.array(routing_keys % n_shards))
            .append_column(
                "bytes", pa.array([*first_runs, *[None] * len(dup_runs)], pa.binary())
            )
        )

    cogrouped = chunks.rows.groupBy("chunk").cogroup(anchors_df.groupBy("chunk"))
    return cogrouped.applyInArrow(
        extract_chunk_pieces, f"{MATCH_SCHEMA}, shard bigint, bytes binary"
    )


def iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group record batches by shard. The input must be sorted by ``shard``."""

    def split_by_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bounds = np.flatnonzero(
            np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
        )
        return (batch[start:stop] for start, stop in pairwise(bounds.tolist()))

    return groupby(
        (part for batch in batches for part in split_by_shard(batch)),
        lambda part: part["shard"][0].as_py(),
    )


def corpus_order() -> list[Column]:
    return [asc_nulls_last("doc_id"), col("row_key"), col("start")]


def match_pieces(
    index: TieredSuffixIndex, pieces: pa.RecordBatch, batch_windows: int
) -> Iterator[pa.RecordBatch]:
    """Add a shard's next pieces to its index, and yield the runs of windows that occurred earlier in the corpus."""
    yield pieces.select(["doc_id", "row_key", "start", "n_windows"]).filter(
        pieces["bytes"].is_null()
    )
    candidates = pieces.filter(pieces["bytes"].is_valid())
    for row_slice in bounded_slices(candidates["n_windows"].to_numpy(), batch_windows):
        batch = candidates[row_slice]
        text, offsets = to_byte_buffers(batch["bytes"])
        matched = index.add(
            text, concat_ranges(offsets[:-1], batch["n_windows"].to_numpy())
        )
        starts, ends = merge_spans(matched, matched + 1)
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        yield _build_match_batch(
            batch,
            row_idx,
            batch["start"].to_numpy()[row_idx] + starts - offsets[row_idx],
            ends - starts,
        )


def _to_character_boundaries(
    text: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    for _ in range(3):
        positions = positions + step * (
            (positions < len(text)) & (text.take(positions, mode="clip") >> 6 == 2)
        )
    return positions


def remove_matched_spans(
    chunks: Chunks, matches: DataFrame, matching: MatchConfig, whole_characters: bool
) -> DataFrame:
    """Remove matches and return each document's ``row`` payload, ``n_bytes``, ``removed`` spans and ``kept`` bytes."""
    # Timestamps arrive in the session's time zone, but must be returned in UTC.
    row_type = to_arrow_type(chunks.rows.schema["row"].dataType)

    def remove_chunk_spans(rows: pa.Table, runs: pa.Table) -> pa.Table:
        chunk = _Chunk(rows)
        doc_idx = chunk.keys.get_indexer(runs["row_key"].to_numpy())
        starts = chunk.offsets[doc_idx] + runs["start"].to_numpy()
        ends = starts + runs["n_windows"].to_numpy() + matching.min_bytes - 1
        if whole_characters:
            starts = _to_character_boundaries(chunk.text, starts, -1)
            ends = _to_character_boundaries(chunk.text, ends, 1)

        # Pad each document by one position so that spans in adjacent documents cannot merge.
        padded = chunk.offsets + np.arange(len(chunk.offsets))
        starts, ends = merge_spans(starts + doc_idx, ends + doc_idx)
        doc_idx = np.searchsorted(padded, starts, "right") - 1
        span_offsets = np.searchsorted(starts, padded)
        removed = list_array(
            struct_array(start=starts - padded[doc_idx], end=ends - padded[doc_idx]),
            span_offsets,
        )

        span_lengths = np.diff(
            np.c_[starts - doc_idx, ends - doc_idx].ravel(),
            prepend=0,
            append=len(chunk.text),
        )
        keep_mask = np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
        kept = from_byte_buffers(
            chunk.text[keep_mask],
            chunk.offsets - np.r_[0, np.cumsum(ends - starts)][span_offsets],
        )
        doc_results = pa.table(
            {"n_bytes": np.diff(chunk.offsets), "removed": removed, "kept": kept}
        )
        row_results = doc_results.take(chunk.document_of_row).append_column(
            "row_key", chunk.rows["row_key"]
        )
        return row_results.add_column(0, "row", chunk.rows["row"].cast(row_type))

    chunk_matches = matches.select(
        "row_key", "start", "n_windows", chunks.chunk_of_row.alias("chunk")
    )
    result_ddl = "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary, row_key bigint"
    cogrouped = chunks.rows.groupBy("chunk").cogroup(chunk_matches.groupBy("chunk"))
    results = cogrouped.applyInArrow(
        remove_chunk_spans,
        StructType([chunks.rows.schema["row"], *StructType.fromDDL(result_ddl)]),
    )
    return (results if chunks.piles is None else chunks.piles.share_out(results)).drop(
        "row_key"
    )
