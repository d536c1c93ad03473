"""Detect benchmark contamination in documents using sliding-window SimHash and exact verification.

Texts are compared as lowercased words without punctuation. Each item's anchor shingles are chosen so that its
other shingles cannot reach the threshold, so every match contains an exact anchor (prefix filtering, Chaudhuri
et al., ICDE 2006). Each anchor is indexed by the fingerprint of a window that fits inside it, and documents are
fingerprinted at every word. On an anchor hit, all candidate spans around it are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from skyqueue.frames import union_by_name
from skyqueue.llm.arrays import (
    SpanHasher,
    merge_spans,
    lengths_to_offsets,
    split_batches,
)
from skyqueue.llm.columns import row_key, clean_text
from skyqueue.llm.simhash import WINDOW_SIZES, HammingIndex, WindowFingerprints
from skyqueue.llm.words import Words, is_alphanumeric
from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import materialize, materialize_with_size

_MATCH_SCHEMA = pa.schema(
    {
        "row": "int64",
        "item_id": "int64",
        "similarity": "double",
        "start": "int64",
        "end": "int64",
    }
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for matching documents against benchmark items.

    Similarity is the highest weighted fraction of the item's distinct shingles contained in any candidate span of
    the document. A span is the item's length, padded by ``1 - threshold`` of it on each side to allow for insertions.
    Shingles are weighted by character count, which downweights phrases of short, common words.

    ``radius`` is a Hamming distance between 64-bit fingerprints, and ``n_blocks`` trades index size against speed.
    The benchmark is indexed in shards of about ``part_bytes`` of text, each requiring one scan of the documents.
    These three settings do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 5
    n_blocks: int = 3
    part_bytes: int = 2**20


def _hash_shingles(
    hasher: SpanHasher, start: int, stop: int, shingle_words: int
) -> np.ndarray:
    starts = np.arange(start, stop - shingle_words + 1)
    return hasher(starts, starts + shingle_words)


def _fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    """Fingerprint the largest window that fits in a shingle at each word position, or use word hashes if none fits."""
    valid_sizes = [size for size in WINDOW_SIZES if size <= shingle_words]
    return WindowFingerprints(words)(valid_sizes[-1]) if valid_sizes else words.hashes


def _choose_anchors(
    weights: np.ndarray, frequencies: np.ndarray, threshold: float
) -> np.ndarray:
    """Select an item's shingles by lowest frequency, then highest weight, until the rest cannot reach the threshold."""
    order = np.lexsort((-weights, frequencies))
    remaining_weight = weights.sum() - lengths_to_offsets(weights[order])[:-1]
    return order[remaining_weight / weights.sum() >= threshold]


class BenchmarkIndex:
    """Weighted shingles of a set of benchmark items, with a Hamming index over each anchor's leading window."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: Sequence[str],
        screening: DecontaminationConfig,
    ) -> None:
        self._item_ids = list(item_ids)
        self._screening = screening
        words = Words(texts, is_alphanumeric)
        shingle_words = screening.shingle_words
        word_counts = np.diff(words.offsets)
        char_offsets = lengths_to_offsets(words.lengths)
        self._stretch_words = word_counts + 2 * (
            (word_counts * (1 - screening.threshold)).astype(np.int64) + 1
        )

        hashes = _hash_shingles(SpanHasher(words.hashes), 0, len(words), shingle_words)
        _, shingle_ids, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_anchor = np.zeros(len(hashes), bool)
        self._weighted_shingles = {}
        for item in np.flatnonzero(word_counts >= shingle_words).tolist():
            start, stop = words.offsets[item : item + 2]
            shingles, first_indices = np.unique(
                hashes[start : stop - shingle_words + 1], return_index=True
            )
            positions = start + first_indices
            weights = char_offsets[positions + shingle_words] - char_offsets[positions]
            self._weighted_shingles[item] = shingles, weights
            is_anchor[
                positions[
                    _choose_anchors(
                        weights,
                        frequencies[shingle_ids[positions]],
                        screening.threshold,
                    )
                ]
            ] = True

        anchors = np.flatnonzero(is_anchor)
        self._anchors = hashes[anchors]
        self._anchor_items = words.owners(anchors)
        self._windows = HammingIndex(
            _fingerprints(words, shingle_words)[anchors],
            screening.radius,
            screening.n_blocks,
        )

    def _regions(self, words: Words, hasher: SpanHasher) -> Iterator[list[int]]:
        """Yield ``[row, item, start, stop]`` word ranges that cover all candidate spans around each anchor hit.

        A repetitive text can match an anchor of a repetitive item at every word, so overlapping ranges are merged.
        """
        shingle_words = self._screening.shingle_words
        stride = len(words) + 1
        for positions, anchor_ids in self._windows.search(
            _fingerprints(words, shingle_words)
        ):
            rows = words.owners(positions)
            in_bounds = np.flatnonzero(
                positions + shingle_words <= words.offsets[rows + 1]
            )
            hits = in_bounds[
                hasher(positions[in_bounds], positions[in_bounds] + shingle_words)
                == self._anchors[anchor_ids[in_bounds]]
            ]
            positions = positions[hits]
            rows = rows[hits]
            items = self._anchor_items[anchor_ids[hits]]
            starts = np.maximum(
                positions + shingle_words - self._stretch_words[items],
                words.offsets[rows],
            )
            stops = np.minimum(
                positions + self._stretch_words[items], words.offsets[rows + 1]
            )
            # Offset each (text, item) pair into a disjoint range so that spans merge only within a pair.
            pair_offsets = (rows * len(self._item_ids) + items) * stride
            starts, stops = merge_spans(pair_offsets + starts, pair_offsets + stops)
            rows, items = np.divmod(starts // stride, len(self._item_ids))
            yield from np.c_[rows, items, starts % stride, stops % stride].tolist()

    def _verify(
        self, item: int, region_shingles: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return an item's similarity to a region's best span (leftmost on ties) and the matching shingle positions."""
        shingles, weights = self._weighted_shingles[item]
        shingle_ids = np.minimum(
            np.searchsorted(shingles, region_shingles), len(shingles) - 1
        )
        positions = np.flatnonzero(shingles[shingle_ids] == region_shingles)
        positions = positions[np.argsort(shingle_ids[positions], kind="stable")]
        shingle_ids = shingle_ids[positions]
        # To avoid double counting, a shingle counts only in spans that contain it and start after its prior occurrence.
        min_starts = np.maximum(
            positions + self._screening.shingle_words - self._stretch_words[item], 0
        )
        duplicates = np.flatnonzero(shingle_ids[1:] == shingle_ids[:-1]) + 1
        min_starts[duplicates] = np.maximum(
            min_starts[duplicates], positions[duplicates - 1] + 1
        )
        increments, decrements = (
            np.bincount(bounds, weights[shingle_ids], len(region_shingles) + 1)
            for bounds in (min_starts, positions + 1)
        )
        span_weights = np.cumsum(increments - decrements)
        best_start = span_weights.argmax()
        return (
            span_weights[best_start] / weights.sum(),
            positions[(min_starts <= best_start) & (best_start <= positions)],
        )

    def matches(self, texts: Sequence[str]) -> list[dict]:
        """Return the best match for each (text, item) pair that reaches the threshold, taking the leftmost on ties."""
        words = Words(texts, is_alphanumeric)
        best_matches = {}
        shingle_words = self._screening.shingle_words
        hasher = SpanHasher(words.hashes)
        for row, item, region_start, region_stop in self._regions(words, hasher):
            similarity, positions = self._verify(
                item, _hash_shingles(hasher, region_start, region_stop, shingle_words)
            )
            if similarity >= self._screening.threshold:
                text_start = words.text_starts[row]
                last_word = region_start + positions.max() + shingle_words - 1
                candidate = (
                    -similarity,
                    words.starts[region_start + positions.min()] - text_start,
                    words.ends[last_word] - text_start,
                )
                best_matches[row, item] = min(
                    candidate, best_matches.get((row, item), candidate)
                )
        return [
            {
                "row": row,
                "item_id": self._item_ids[item],
                "similarity": -neg_similarity,
                "start": start,
                "end": end,
            }
            for (row, item), (neg_similarity, start, end) in best_matches.items()
        ]


def _scan(
    texts: DataFrame, items: DataFrame, screening: DecontaminationConfig
) -> DataFrame:
    index = BenchmarkIndex(*items.toArrow().to_pydict().values(), screening)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, *match_columns = pa.RecordBatch.from_pylist(
                index.matches(batch["text"].to_pylist()), _MATCH_SCHEMA
            ).columns
            keys = batch.drop_columns("text").take(rows)
            yield pa.record_batch(
                [*keys.columns, *match_columns],
                [*keys.column_names, *_MATCH_SCHEMA.names[1:]],
            )

    schema = "doc_id bigint, row_key bigint, item_id bigint, similarity double, start bigint, end bigint"
    return materialize(texts.mapInArrow(match_batches, schema))


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, screening: DecontaminationConfig
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("bigint"), clean_text().alias("text"))
    n_shards = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // screening.part_bytes + 1
    shard = pmod(xxhash64("item_id", "text"), lit(n_shards))
    texts = docs.select(
        col("doc_id").cast("bigint"),
        row_key().alias("row_key"),
        clean_text().alias("text"),
    )
    return union_by_name(
        [
            _scan(texts, items.filter(shard == shard_id).distinct(), screening)
            for shard_id in range(n_shards)
        ]
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    screening: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``similarity``, ``start`` and ``end`` for each document row and matching item.

    ``benchmark`` must have ``item_id`` and ``text``. The best match is given as a half-open code point range. Every
    span that reaches the threshold is detected, regardless of where words were substituted, deleted or inserted.
    Null texts are treated as empty. Items shorter than one shingle are insufficient evidence and never match.
    Items are deduplicated, null ids are preserved, and other columns are ignored. Document text is never shuffled.
    """
    return _match_benchmark(docs, benchmark, screening).drop("row_key")


def _with_match_summary(
    docs: DataFrame,
    columns: str,
    benchmark: DataFrame,
    screening: DecontaminationConfig,
) -> DataFrame:
    """Return each document's ``columns`` as the struct ``row``, with its item count and best match (null if none)."""
    match_summary = (
        _match_benchmark(docs, benchmark, screening)
        .groupBy("row_key")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    keyed_docs = docs.select(struct(columns).alias("row"), row_key().alias("row_key"))
    return join_skewed(
        keyed_docs, materialize_with_size(match_summary).lookup, "row_key", "left"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    screening: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``item_id`` and ``similarity`` per document row.

    Clean documents get a null item and similarity 0. Ties go to the lowest item id. See :func:`find_contamination`.
    """
    return _with_match_summary(docs, "doc_id", benchmark, screening).selectExpr(
        "row.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(similarity, 0) AS similarity",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    screening: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns. An empty benchmark drops nothing."""
    return (
        _with_match_summary(docs, "*", benchmark, screening)
        .filter("n_items IS NULL")
        .select("row.*")
    )
