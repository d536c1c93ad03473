"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures and exact verification.

Identical texts are deduplicated into one *node*. Nodes whose signatures match in a band share a *bucket*. Each
bucket's leader is the member with the most bucket collisions, and buckets with the same leader form a *candidate
group* (the ``crowd`` column). Exact similarities are computed within bounded-size *tiles*, each of which emits a
spanning forest rather than all matching pairs:

1. Each group is partitioned into blocks, and each block's texts are compared with each other and the leader. This
   fully resolves single-block groups, and links most of a large cluster of near-duplicates in linear time.
2. In multi-block groups, texts not yet connected to the leader are compared with the other blocks. Texts that
   provably have too much unique content to match, such as those sharing only boilerplate, are pruned first.

Bucket sizes are not capped. Only step 2 is quadratic, in the number of texts that narrowly miss a very large cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
)

from skyqueue.llm.arrays import matrix_to_list_array, split_batches
from skyqueue.llm.columns import clean_text
from skyqueue.llm.dart_minhash import (
    ShingleBags,
    compute_signatures,
    pairwise_similarities,
)
from skyqueue.operators.components import connected_components
from skyqueue.operators.skew import first_per_key, join_skewed
from skyqueue.runtime import SizedFrame, materialize, materialize_with_size

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_rows) ** bands``. By default this
    false negative rate is 1 in 20,000 at the threshold and below 1 in 2 million for ``s >= 0.85``. ``block_texts``
    and ``block_bytes`` control the block size, and therefore memory per task. They do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    block_texts: int = 512
    block_bytes: int = 2**20


def _text_digest() -> list[Column]:
    """Return a 128-bit hash of the text as two 64-bit columns."""
    return [
        xxhash64(lit(seed), clean_text()).alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]


def _build_nodes(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return one row per distinct text, with a node ID, its LSH buckets, lowest document ID and row count."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            bags = ShingleBags(batch["text"].to_pylist(), config.shingle_words)
            bands = compute_signatures(bags, config.bands * config.band_rows).reshape(
                len(bags), config.bands, -1
            )
            yield batch.drop_columns("text").append_column(
                "buckets", matrix_to_list_array(bands.sum(axis=2).view(np.int64))
            )

    texts = docs.select(
        col("doc_id").cast("bigint"),
        *_text_digest(),
        octet_length(clean_text()).alias("n_bytes"),
        clean_text().alias("text"),
    )
    docs_with_buckets = texts.mapInArrow(
        assign_buckets, f"{texts.drop('text').schema.toDDL()}, buckets array<bigint>"
    )
    distinct_texts = docs_with_buckets.groupBy(
        *_DIGEST_COLUMNS, "n_bytes", "buckets"
    ).agg(F.min("doc_id").alias("first_id"), count("*").alias("n_rows"))
    return materialize(distinct_texts.withColumn("node", monotonically_increasing_id()))


def _n_blocks(condition: Column, config: NearDedupConfig) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the texts matching ``condition``."""
    n_texts = count_if(condition)
    n_bytes = F.sum(when(condition, col("n_bytes")))
    return least(
        n_texts,
        ceil(greatest(n_texts / config.block_texts, n_bytes / config.block_bytes)),
    )


def _build_candidate_groups(nodes: DataFrame, config: NearDedupConfig) -> SizedFrame:
    """Return one row per node and group, with the leader as group ID. A node is in at most one group per band."""
    postings = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = postings.groupBy("bucket").count().filter("count > 1")
    collision_counts = (
        join_skewed(postings, bucket_sizes, "bucket")
        .groupBy("node")
        .agg(F.sum("count").alias("n_mates"), collect_list("bucket").alias("buckets"))
    )
    candidates = materialize(
        collision_counts.join(nodes.select("node", *_DIGEST_COLUMNS, "n_bytes"), "node")
    )
    postings = candidates.withColumn("bucket", explode("buckets"))
    leaders = postings.groupBy("bucket").agg(
        max_by("node", struct("n_mates", *_DIGEST_COLUMNS)).alias("crowd")
    )
    members = (
        join_skewed(postings, leaders, "bucket")
        .select("crowd", "node", *_DIGEST_COLUMNS, "n_bytes")
        .distinct()
    )
    block_counts = members.groupBy("crowd").agg(
        _n_blocks(lit(True), config).alias("n_blocks")
    )
    return materialize_with_size(join_skewed(members, block_counts, "crowd"))


def _with_texts(members: SizedFrame, docs: DataFrame) -> DataFrame:
    texts = members.narrow_down(
        docs.select(*_text_digest(), clean_text().alias("text")), _DIGEST_COLUMNS[0]
    )
    return texts.dropDuplicates(_DIGEST_COLUMNS).join(members.lookup, _DIGEST_COLUMNS)


def _build_leader_tiles(
    members: SizedFrame, docs: DataFrame, *columns: str
) -> DataFrame:
    """Hash-partition each candidate group's texts into blocks, replicating the leader to every block."""
    tile_ids = expr(
        "if(node = crowd, sequence(0, n_blocks - 1), array(pmod(digest_low, n_blocks)))"
    )
    return _with_texts(members, docs).select(
        "crowd", explode(tile_ids).alias("tile"), "node", "text", *columns
    )


def _link_tiles(tiles: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return (``node``, ``other``) edges spanning each tile's near-duplicate components, at most one per text."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        bags = ShingleBags(tile["text"].to_pylist(), config.shingle_words)
        adjacency = pairwise_similarities(bags) >= config.threshold - _TOLERANCE
        roots = np.arange(len(adjacency))
        while not np.array_equal(
            min_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
        ):
            roots = min_roots[min_roots]
        nodes = tile["node"].to_numpy()
        is_non_root = nodes != nodes[roots]
        return pa.table(
            {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )

    return tiles.groupBy("crowd", "tile").applyInArrow(
        build_spanning_forest, "node bigint, other bigint"
    )


def _compute_unique_weight_shares(
    members: SizedFrame, docs: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Compute ``own_share``, the fraction of each member's weight that comes from unique shingles.

    A shingle is unique if it occurs in neither the leader nor another component of the candidate group.
    """

    def extract_non_leader_shingles(tile: pa.Table) -> pa.Table:
        bags = ShingleBags(tile["text"].to_pylist(), config.shingle_words)
        is_leader = tile["node"].to_numpy() == tile["crowd"].to_numpy()
        not_in_leader = ~np.isin(bags.shingles, bags.shingles[is_leader[bags.owners]])
        row_indices = bags.owners[not_in_leader]
        rows = tile.select(["crowd", "node", "component"]).take(row_indices)
        rows = rows.append_column(
            "shingle", pa.array(bags.shingles[not_in_leader].view(np.int64))
        )
        return rows.append_column(
            "share", pa.array(bags.weights[not_in_leader] / bags.totals[row_indices])
        )

    tiles = _build_leader_tiles(members, docs, "component").groupBy("crowd", "tile")
    shingles = tiles.applyInArrow(
        extract_non_leader_shingles,
        "crowd bigint, node bigint, component bigint, shingle bigint, share double",
    )
    shingle_stats = shingles.groupBy("crowd", "shingle").agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    unique_shingles = join_skewed(
        shingles, shingle_stats.filter("several"), ["crowd", "shingle"], "left_anti"
    )
    return unique_shingles.groupBy("crowd", "node").agg(
        F.sum("share").alias("own_share")
    )


def _build_remaining_tiles(
    members: DataFrame, labels: DataFrame, docs: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Build tiles that pair each text not connected to its leader with every remaining possible match in its group.

    Unique shingles count toward a pair's union but never its intersection. At threshold ``t``, neither text in a
    matching pair can therefore have a unique weight share above ``1 - t``, and one has at most ``(1 - t) / (1 + t)``.
    The output ``node`` column holds each text's component ID.
    """
    labeled_members = join_skewed(members, labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labeled_members = join_skewed(
        labeled_members, labels.toDF("crowd", "leading"), "crowd", "left"
    )
    labeled_members = materialize_with_size(
        labeled_members.withColumn(
            "apart", expr("component <> coalesce(leading, crowd)")
        )
    )

    unique_share = coalesce("own_share", lit(0.0)) - 2 * _TOLERANCE
    max_distance = 1 - config.threshold
    candidates = materialize(
        labeled_members.rows.join(
            _compute_unique_weight_shares(labeled_members, docs, config),
            ["crowd", "node"],
            "left",
        )
        .filter((col("node") != col("crowd")) & (unique_share <= max_distance))
        .withColumn(
            "partner",
            ~col("apart") | (unique_share <= max_distance / (1 + config.threshold)),
        )
    )
    grid_sizes = candidates.groupBy("crowd").agg(
        _n_blocks(col("apart"), config).alias("height"),
        _n_blocks(col("partner"), config).alias("width"),
    )
    grid_members = materialize_with_size(
        join_skewed(candidates, grid_sizes.filter("height > 0 AND width > 0"), "crowd")
    )
    row_tiles_sql = (
        "transform(sequence(0, width - 1), x -> pmod(digest_low, height) * width + x)"
    )
    column_tiles_sql = (
        "transform(sequence(0, height - 1), y -> y * width + pmod(digest_low, width))"
    )
    tile_ids = expr(
        f"array_union(if(apart, {row_tiles_sql}, array()), if(partner, {column_tiles_sql}, array()))"
    )
    return _with_texts(grid_members, docs).select(
        "crowd", explode(tile_ids).alias("tile"), col("component").alias("node"), "text"
    )


def _assign_components(
    nodes: DataFrame, docs: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Label each node with its connected ``component`` in the near-duplicate graph."""
    members = _build_candidate_groups(nodes, config)

    def find_components(tiles: DataFrame) -> DataFrame:
        return members.subset(connected_components(_link_tiles(tiles, config))).lookup

    labels = find_components(_build_leader_tiles(members, docs))
    nodes = nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    multi_block_members = members.rows.filter("n_blocks > 1")
    if multi_block_members.isEmpty():
        return nodes
    component_mapping = find_components(
        _build_remaining_tiles(multi_block_members, labels, docs, config)
    )
    merged_nodes = join_skewed(
        nodes, component_mapping.toDF("component", "merged"), "component", "left"
    )
    return merged_nodes.withColumn("component", coalesce("merged", "component"))


def _assign_clusters(
    docs: DataFrame, columns: str, config: NearDedupConfig
) -> DataFrame:
    """Return each document's ``columns`` as the struct ``row``, with its cluster ID and size (null for singletons)."""
    nodes = _assign_components(_build_nodes(docs, config), docs, config).select(
        "component", *_DIGEST_COLUMNS, "first_id", "n_rows"
    )
    canonical_node = F.min(struct(isnull("first_id"), "first_id", *_DIGEST_COLUMNS))
    clusters = nodes.groupBy("component").agg(
        canonical_node.alias("first"), F.sum("n_rows").alias("class_size")
    )
    clustered_nodes = join_skewed(
        nodes, clusters.filter("class_size > 1"), "component"
    ).selectExpr(
        *_DIGEST_COLUMNS,
        "first.first_id AS class_id",
        "class_size",
        "first.digest_high = digest_high AND first.digest_low = digest_low AS is_first_text",
    )
    hashed_docs = docs.select(struct(columns).alias("row"), *_text_digest())
    clustered_docs = join_skewed(
        hashed_docs,
        materialize_with_size(clustered_nodes).lookup,
        _DIGEST_COLUMNS,
        "left",
    )
    is_canonical = col("is_first_text") & col("row.doc_id").eqNullSafe(col("class_id"))
    return clustered_docs.withColumn(
        "is_duplicate", col("class_size").isNotNull() & ~is_canonical
    )


def cluster_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each (``doc_id``, ``text``) row.

    A cluster is a connected component of near-duplicate pairs. Its ``class_id`` is its lowest ``doc_id``, and all
    its other documents are flagged as duplicates. Null, empty and blank texts form one cluster. Clustering uses
    only the text, so rows with the same ID can be in different clusters. Null IDs sort last, identical rows get
    the same result, and other columns are ignored.
    """
    return _assign_clusters(docs, "doc_id", config).selectExpr(
        "row.doc_id",
        "coalesce(class_id, row.doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep each cluster's lowest-ID row, with all its columns. Exactly one row is kept even if IDs tie."""
    canonical_docs = _assign_clusters(docs, "*", config).filter("NOT is_duplicate")
    deduplicated_docs = first_per_key(
        canonical_docs.filter("class_size IS NOT NULL"),
        _DIGEST_COLUMNS,
        [col("row").cast("string")],
    )
    return (
        canonical_docs.filter("class_size IS NULL")
        .unionByName(deduplicated_docs)
        .select("row.*")
    )
