"""Exact substring deduplication: remove long byte strings that occurred earlier in a corpus (Lee et al., ACL 2022)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, size, struct, when

from skyqueue.llm.repeat_steps import (
    MATCH_SCHEMA,
    Chunks,
    MatchConfig,
    iter_shards,
    corpus_order,
    count_anchors,
    remove_matched_spans,
    extract_pieces,
    partition_into_chunks,
    match_pieces,
)
from skyqueue.llm.suffix_arrays import TieredSuffixIndex

# Finds the runs of windows in the given documents that occurred earlier in the corpus.
SearchFn = Callable[[Chunks, MatchConfig], DataFrame]


def among_themselves(chunks: Chunks, matching: MatchConfig) -> DataFrame:
    """Find duplicate windows within a complete corpus. Windows with a unique anchor cannot match, so are not indexed.

    Each task streams its pieces and keeps one shard's index in memory at a time.
    """
    totals = count_anchors(chunks, matching).withColumn(
        "total", F.sum("count").over(Window.partitionBy("anchor"))
    )
    is_skewed = (col("total") > matching.crowded_anchor).alias("crowded")
    repeated_anchors = totals.filter("total > 1").select("chunk", "anchor", is_skewed)

    def match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in iter_shards(batches):
            index = TieredSuffixIndex(matching.min_bytes)
            for batch in shard_batches:
                yield from match_pieces(index, batch, matching.batch_windows)

    pieces = extract_pieces(
        chunks, repeated_anchors, chunks.n_bytes // matching.shard_bytes + 1, matching
    )
    return (
        pieces.repartition("shard")
        .sortWithinPartitions("shard", *corpus_order())
        .mapInArrow(match_shards, MATCH_SCHEMA)
    )


def find_repeats(
    docs: DataFrame,
    matching: MatchConfig = MatchConfig(),
    search: SearchFn = among_themselves,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each (``doc_id``, ``text``) row.

    A byte of the UTF-8 text is removed if it lies in a window that occurred earlier, either in a document with a
    lower id or at a lower offset in the same document. Windows may overlap, never cross documents, and are matched
    against the original input. Spans are maximal, sorted and half-open. Null text is treated as empty. Null ids sort
    last, and different texts with the same id are ordered by hash. Duplicate rows count as one document and get the
    same result.

    For incremental loads, pass a search function from :meth:`skyqueue.llm.repeat_index.RepeatIndex.search`.
    """
    chunks = partition_into_chunks(docs, struct("doc_id"), matching)
    results = remove_matched_spans(
        chunks, search(chunks, matching), matching, whole_characters=False
    )
    return results.select("row.doc_id", "n_bytes", "removed", "kept")


def remove_repeats(
    docs: DataFrame,
    matching: MatchConfig = MatchConfig(),
    search: SearchFn = among_themselves,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping all columns.

    Spans are widened to character boundaries so the text stays valid UTF-8. Rows that lose all their text are dropped.
    If there is an ``n_chars`` column, it is recomputed for modified rows. All other rows are unchanged.
    """
    chunks = partition_into_chunks(
        docs, struct("*").withField("text", when(col("text").isNotNull(), "")), matching
    )
    results = remove_matched_spans(
        chunks, search(chunks, matching), matching, whole_characters=True
    )
    text = when(col("row.text").isNotNull(), col("kept").cast("string"))
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = char_length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(size("removed") > 0, n_chars).otherwise(col("row.n_chars"))
        )
    return (
        results.filter("n_bytes = 0 OR length(kept) > 0")
        .select(row.alias("row"))
        .select("row.*")
    )
