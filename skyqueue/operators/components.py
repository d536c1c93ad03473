"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest random priority that it is known to be connected
to, then rewrites the edges between the remaining nodes. This removes a constant fraction of the nodes regardless
of graph topology, so long chains take a logarithmic number of iterations over a shrinking table. Each task
contracts its own edges first, which avoids most of those iterations. Once the remaining edges fit in one
chunk, they are contracted in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import (
    materialize,
    materialize_with_metrics,
    materialize_with_size,
)

# Maximum number of edges a task contracts at once, which limits its memory use to a few hundred megabytes.
EDGES_PER_CHUNK = 2_000_000


def _contract_local_components(
    edges: DataFrame, seed: int, chunk_size: int
) -> DataFrame:
    """Map each node to the lowest-priority node reachable from it within each chunk of edges."""

    # Nested functions are serialized by value, so executors do not need this package installed.
    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        node, other, node_priority, other_priority = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        ids, first_indices, endpoints = np.unique(
            np.concatenate([node, other]), return_index=True, return_inverse=True
        )
        priority_order = np.argsort(
            np.concatenate([node_priority, other_priority])[first_indices],
            kind="stable",
        )
        ids = ids[priority_order]
        left, right = np.split(np.argsort(priority_order)[endpoints], 2)
        root = np.arange(len(ids))
        while (is_unmerged := left != right).any():
            left = left[is_unmerged]
            right = right[is_unmerged]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        return pa.record_batch({"node": ids, "root": ids[root]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += batch.num_rows
            if n_edges >= chunk_size:
                yield contract_chunk(chunk)
                chunk, n_edges = [], 0
        if n_edges:
            yield contract_chunk(chunk)

    ranked = edges.selectExpr(
        "node", "other", f"xxhash64({seed}, node)", f"xxhash64({seed}, other)"
    )
    return ranked.mapInArrow(contract_partition, "node bigint, root bigint")


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return edges.select(
        least(src_col, dst_col).alias("node"), greatest(src_col, dst_col).alias("other")
    )


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label the components of an undirected graph, given as non-null bigint columns ``node`` and ``other``.

    Returns ``node`` and ``component``. The label is the id of an arbitrary node in the component.
    Use a self-loop to include a node that may have no neighbours.
    """
    mappings = []
    edges = _normalize_edges(edges, "node", "other")
    for seed in count():
        # Co-locate edges by lower endpoint, except for skewed keys, so small components stay in one partition.
        local_roots = materialize(
            _contract_local_components(
                edges.hint("rebalance", "node"), seed, chunk_size
            )
        )
        lowest_root = expr(f"min_by(root, xxhash64({seed}, root)) AS component")
        mappings.append(
            materialize_with_size(local_roots.groupBy("node").agg(lowest_root))
        )
        for endpoint in ("node", "root"):
            local_roots = join_skewed(
                local_roots,
                mappings[-1].lookup.toDF(endpoint, f"{endpoint}_component"),
                endpoint,
            )
        cross_edges = _normalize_edges(
            local_roots.filter("node_component <> root_component"),
            "node_component",
            "root_component",
        )
        edges, n_edges = materialize_with_metrics(cross_edges.distinct(), F.count("*"))
        if n_edges <= chunk_size:
            break
    if n_edges:
        mappings.append(
            materialize_with_size(
                _contract_local_components(edges.coalesce(1), seed, chunk_size).toDF(
                    "node", "component"
                )
            )
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.lookup.selectExpr(
            "node AS component", "component AS final"
        )
        relabelled = join_skewed(mapping.rows, final_labels, "component", "left")
        labels = materialize_with_size(
            relabelled.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels.rows
