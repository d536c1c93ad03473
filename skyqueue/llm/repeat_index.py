"""Persist sharded suffix arrays between jobs to deduplicate each new delivery incrementally against earlier ones.

Each delivery scans the stored levels and writes only the levels it created or merged. Levels store their own
text, so earlier documents are never re-read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from skyqueue.errors import ConfigurationError
from skyqueue.frames import union_by_name
from skyqueue.llm.repeat_steps import (
    Chunks,
    MatchConfig,
    iter_shards,
    corpus_order,
    count_anchors,
    extract_pieces,
    match_pieces,
    iter_routed_runs,
)
from skyqueue.llm.repeats import SearchFn
from skyqueue.llm.suffix_arrays import TieredSuffixIndex, SuffixArray
from skyqueue.runtime import materialize, materialize_with_size
from skyqueue.schemas import to_ddl
from skyqueue.sources import files
from skyqueue.sources.tables import Table

# A delivery's matches, levels and anchor counts share a single write so that they are committed atomically.
_MATCH_FIELDS = {"row_key": "bigint", "start": "int", "n_windows": "int"}
_LEVEL_FIELDS = {
    "shard": "bigint",
    "level": "int",
    "bytes": "binary",
    "suffixes": "binary",
}
_STORED_FIELDS = {
    "delivery": "int",
    **_MATCH_FIELDS,
    **_LEVEL_FIELDS,
    "anchor": "bigint",
    "count": "bigint",
}


def _deserialize_suffix_arrays(
    levels: pa.Table | pa.RecordBatch, window_size: int
) -> list[SuffixArray]:
    return [
        SuffixArray(
            np.frombuffer(text, np.uint8), np.frombuffer(suffixes, "<i4"), window_size
        )
        for text, suffixes in zip(
            levels["bytes"].to_pylist(), levels["suffixes"].to_pylist()
        )
    ]


def _get_active_levels(index_df: DataFrame) -> DataFrame:
    """Return levels not superseded by a later delivery writing the same or a lower level number in their shard."""
    levels = index_df.where("level IS NOT NULL")
    join_keys = ["shard", "delivery", "level"]
    later = (
        Window.partitionBy("shard")
        .orderBy("delivery")
        .rangeBetween(1, Window.unboundedFollowing)
    )
    active = levels.select(
        *join_keys, F.min("level").over(later).alias("rewritten")
    ).where("(rewritten <= level) IS NOT TRUE")
    return levels.join(
        materialize_with_size(active).lookup, join_keys, "left_semi"
    ).select(*_LEVEL_FIELDS)


def _reshard_skewed_anchors(
    levels: DataFrame, anchors: DataFrame, n_shards: int, window_size: int
) -> DataFrame:
    """Return the stored windows of newly skewed anchors as pieces assigned to their new shards."""

    def reshard(shard_levels: pa.Table, shard_anchors: pa.Table) -> pa.Table:
        pieces = []
        for level in _deserialize_suffix_arrays(shard_levels, window_size):
            is_indexed = np.bincount(level.suffixes, minlength=len(level.text)) > 0
            for start, n_windows, routing_key in iter_routed_runs(
                level.text, is_indexed, shard_anchors, window_size
            ):
                text = level.text[start : start + n_windows + window_size - 1].tobytes()
                pieces.append(
                    {
                        "shard": routing_key % n_shards,
                        "start": 0,
                        "n_windows": n_windows,
                        "bytes": text,
                    }
                )
        columns = {
            "shard": "int64",
            "start": "int32",
            "n_windows": "int32",
            "bytes": "binary",
        }
        return pa.Table.from_pylist(pieces, pa.schema(columns))

    anchor_shards = materialize_with_size(
        anchors.withColumn("shard", pmod("anchor", lit(n_shards)))
    )
    affected_levels = levels.join(anchor_shards.keys("shard"), "shard", "left_semi")
    cogrouped = affected_levels.groupBy("shard").cogroup(
        anchor_shards.rows.groupBy("shard")
    )
    return cogrouped.applyInArrow(
        reshard, "shard bigint, start int, n_windows int, bytes binary"
    )


def _update_shard_indexes(
    levels: DataFrame, resharded: DataFrame, pieces: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Restore each shard's index and add the pieces to it. Return their matches and the levels that changed."""
    spark_schema = DataType.fromDDL(to_ddl(_MATCH_FIELDS | _LEVEL_FIELDS))
    arrow_schema = to_arrow_schema(spark_schema)

    def update_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in iter_shards(batches):
            index = TieredSuffixIndex(matching.min_bytes)
            restored = []
            for batch in shard_batches:
                arrays = _deserialize_suffix_arrays(
                    batch.filter(batch["level"].is_valid()), matching.min_bytes
                )
                index.levels += arrays
                restored += arrays
                for matches in match_pieces(
                    index,
                    batch.filter(batch["level"].is_null()),
                    matching.batch_windows,
                ):
                    null_columns = [
                        pa.nulls(len(matches), arrow_schema.field(name).type)
                        for name in _LEVEL_FIELDS
                    ]
                    yield pa.record_batch(
                        [*matches.select(list(_MATCH_FIELDS)).columns, *null_columns],
                        arrow_schema,
                    )
            for level_idx, level in enumerate(index.levels):
                if level not in restored:
                    row = (
                        shard,
                        level_idx,
                        level.text.tobytes(),
                        level.suffixes.astype("<i4").tobytes(),
                    )
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(_LEVEL_FIELDS, row))], arrow_schema
                    )

    inputs = union_by_name(
        [
            df.withColumn("age", lit(order))
            for order, df in enumerate((levels, resharded, pieces))
        ]
    )
    sorted_df = inputs.repartition("shard").sortWithinPartitions(
        "shard", "age", "level", *corpus_order()
    )
    return sorted_df.mapInArrow(update_shards, spark_schema)


def _build_index_delta(
    index_df: DataFrame, chunks: Chunks, n_shards: int, matching: MatchConfig
) -> DataFrame:
    """Build the rows to append for a delivery. All windows are indexed, since a later delivery may repeat any."""
    counts = union_by_name(
        [count_anchors(chunks, matching), index_df.select("anchor", "count").dropna()]
    )
    by_anchor = Window.partitionBy("anchor")
    previous_total = F.sum(when(isnull("chunk"), col("count"))).over(by_anchor)
    total = F.sum("count").over(by_anchor)
    skew_threshold = matching.crowded_anchor
    flagged = counts.withColumns(
        {
            "crowded": total > skew_threshold,
            "was_ordinary": previous_total <= skew_threshold,
        }
    )
    anchors = materialize(flagged.where("chunk IS NOT NULL"))

    levels = _get_active_levels(index_df)
    newly_skewed = (
        anchors.where("crowded AND was_ordinary").select("anchor", "crowded").distinct()
    )
    resharded = _reshard_skewed_anchors(
        levels, newly_skewed, n_shards, matching.min_bytes
    )
    updates = _update_shard_indexes(
        levels, resharded, extract_pieces(chunks, anchors, n_shards, matching), matching
    )
    return union_by_name(
        [updates, anchors.groupBy("anchor").agg(F.sum("count").alias("count"))]
    )


@dataclass(frozen=True)
class RepeatIndex:
    """A persistent index in ``folder``, sharded for ``capacity_bytes`` of text. Concurrent writers are not supported.

    Storage is about eight bytes per byte of distinct text, before compression.
    """

    folder: str
    capacity_bytes: int

    def search(self, delivery_id: str) -> SearchFn:
        """Return a search function that also matches earlier deliveries and indexes the documents as ``delivery_id``.

        Idempotent: rerunning a delivery with the same documents leaves the index unchanged and gives the same result.
        """
        return partial(self._add, delivery_id)

    def _add(
        self, delivery_id: str, chunks: Chunks, matching: MatchConfig
    ) -> DataFrame:
        spark = chunks.rows.sparkSession
        n_shards = self.capacity_bytes // matching.shard_bytes + 1
        layout = f"{matching.min_bytes}-bytes-{n_shards}-shards-crowded-above-{matching.crowded_anchor}"
        if unexpected := [
            entry.name
            for entry in files.list_folder(spark, self.folder)
            if entry.name != layout
        ]:
            raise ConfigurationError(
                f"{self.folder} holds {unexpected[0]}, not an index of {layout}"
            )
        table = Table(spark, f"{self.folder}/{layout}", _STORED_FIELDS)
        if not table.find(delivery_id):
            delta_df = _build_index_delta(table.read(), chunks, n_shards, matching)
            table.append(
                delta_df.withColumn("delivery", lit(len(table.parts()))), delivery_id
            )
        return table.read([table.find(delivery_id)]).where("row_key IS NOT NULL")
