"""Tests for row numbering, medians, connected components and sigma clipping, using brute-force references."""

import statistics

import numpy as np
import pytest

from skyqueue.operators.components import connected_components
from skyqueue.operators.duplicates import cluster_positions
from skyqueue.operators.history import exact_median
from skyqueue.operators.numbering import number_rows, rank_within
from skyqueue.operators.position_bias import compute_sigma_clipped_bias
from skyqueue.queries import matching, matching_sql
from tests.builders import (
    ARCSEC,
    INVALID_POSITIONS,
    pairwise_separation_arcsec,
    make_edge_case_clusters,
    make_df,
    make_positions_df,
    collect_sorted_rows,
)
from tests.support import run_duckdb_sql


def collect_groups(node_labels: list[tuple]) -> set[frozenset]:
    nodes_by_label = {}
    for node, label in node_labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return set(map(frozenset, nodes_by_label.values()))


def brute_force_groups(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = frozenset(
                {a, b, *component_by_node.get(a, ()), *component_by_node.get(b, ())}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def brute_force_bias(offsets: list[dict]) -> list[tuple]:
    estimates = []
    for program in sorted({row["program"] for row in offsets}):
        pairs = inliers = [
            complex(row["east"], row["north"])
            for row in offsets
            if row["program"] == program
        ]
        while True:
            mean = sum(inliers) / len(inliers)
            scatter = statistics.fmean(abs(pair - mean) ** 2 for pair in inliers) ** 0.5
            if len(
                next_inliers := [
                    pair for pair in inliers if abs(pair - mean) <= 2.5 * scatter
                ]
            ) == len(inliers):
                break
            inliers = next_inliers
        if len(pairs) >= 5:
            estimates.append(
                pytest.approx(
                    (program, len(pairs), len(inliers), mean.real, mean.imag, scatter),
                    abs=1e-8,
                )
            )
    return estimates


def test_row_numbers_are_consecutive_in_key_order_beyond_double_precision(
    spark, as_on_a_cluster
):
    keys = np.random.default_rng(4).permutation(5000).tolist()
    numbered = number_rows(
        make_df(spark, {"key": "bigint"}, [{"key": 3 * key} for key in keys]),
        ["key"],
        "n",
        2**60,
    )
    assert numbered.n_rows == 5000
    assert collect_sorted_rows(numbered.rows) == [
        (3 * key, 2**60 + key) for key in range(5000)
    ]


def test_number_rows_handles_empty_input(spark):
    numbered = number_rows(spark.range(0), ["id"], "n")
    assert (numbered.n_rows, numbered.rows.columns, numbered.rows.count()) == (
        0,
        ["id", "n"],
        0,
    )


def test_ranks_and_medians_handle_skewed_groups(spark, as_on_a_cluster):
    values = {
        "hot": np.random.default_rng(5).integers(0, 50, 3000).tolist(),
        "odd": [9, 1, 4],
        "even": [1, 2],
        "": [7],
    }
    df = make_df(
        spark,
        {"g": "string", "v": "double"},
        [{"g": g, "v": v} for g in values for v in values[g]],
    )
    assert collect_sorted_rows(
        rank_within(df, ["g"], ["v"], "rank", "size"), "g", "rank", "v", "size"
    ) == [
        (g, rank, v, len(values[g]))
        for g in sorted(values)
        for rank, v in enumerate(sorted(values[g]), 1)
    ]
    assert collect_sorted_rows(exact_median(df, "g", "v", "m")) == [
        (g, statistics.median(values[g])) for g in sorted(values)
    ]


def test_connected_components_handles_chains_hubs_and_isolated_nodes_across_partitions(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(6)
    edges = [(node, node + 1) for node in range(300)] + [
        (2**62, 2**62 - leaf) for leaf in range(300)
    ]
    edges += [(-1, -1), *map(tuple, rng.integers(1000, 1400, (250, 2)).tolist())]
    edges_df = spark.createDataFrame(edges, "node bigint, other bigint").repartition(8)
    assert collect_groups(
        collect_sorted_rows(connected_components(edges_df))
    ) == brute_force_groups(edges)


@pytest.mark.parametrize("witnesses_per_cell", [1, 8])
def test_clustering_matches_brute_force_regardless_of_representatives_per_cell(
    spark, witnesses_per_cell
):
    rng = np.random.default_rng(7)
    positions = make_edge_case_clusters(rng, 120, 7) + [
        (80.0, 5 + 0.99 * step * ARCSEC) for step in range(40)
    ]
    positions += [(150.0, 1.0)] * 30 + [
        (150.0, 1.0 + rng.uniform(0.995, 1.3) * ARCSEC) for _ in range(300)
    ]
    clusters_df = cluster_positions(
        make_positions_df(spark, "id", positions + INVALID_POSITIONS),
        1.0,
        witnesses_per_cell,
    )
    neighbours = np.argwhere(
        pairwise_separation_arcsec(positions, positions) <= 1
    ).tolist()
    assert collect_groups(
        collect_sorted_rows(clusters_df, "id", "label")
    ) == brute_force_groups(neighbours)


@pytest.mark.parametrize(
    "max_pairs_per_task", [1000, 6], ids=["within_tasks", "across_tasks"]
)
def test_sigma_clipping_matches_brute_force(spark, max_pairs_per_task):
    rng = np.random.default_rng(8)
    samples = {
        "outliers": np.vstack(
            [rng.normal((0.3, -0.1), 0.1, (200, 2)), rng.uniform(-2, 2, (30, 2))]
        ),
        "identical": np.full((7, 2), 0.1),
        "just_enough": rng.normal(0, 0.2, (5, 2)),
        "too_few": rng.normal(0, 0.2, (4, 2)),
    }
    rows = [
        {"program": name, "east": east, "north": north}
        for name in samples
        for east, north in samples[name]
    ]
    offsets_df = make_df(
        spark, {"program": "string", "east": "double", "north": "double"}, rows
    )
    assert collect_sorted_rows(
        compute_sigma_clipped_bias(offsets_df, max_pairs_per_task=max_pairs_per_task)
    ) == brute_force_bias(rows)


def test_program_position_bias_matches_brute_force(spark, rough_tables):
    offsets = run_duckdb_sql(rough_tables, matching_sql.CATALOG_OFFSETS).to_pylist()
    assert collect_sorted_rows(
        matching.program_position_bias(spark, rough_tables)
    ) == brute_force_bias(offsets)
