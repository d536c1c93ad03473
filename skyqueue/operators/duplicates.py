"""Detect targets that report the same event under different ids, using single-linkage clustering of positions.

Comparing all nearby pairs would be quadratic in dense regions. Instead, positions are bucketed into cells small
enough that all points in a cell belong to one cluster, and edges are built between cells. A few representatives
per cell find almost all edges. Cells with more points are then checked exhaustively, but only against neighbouring
cells that are still in a different cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, xxhash64

from skyqueue.functions.sphere import chord_length, separation_arcsec, valid_position
from skyqueue.operators.components import connected_components
from skyqueue.operators.cone import cone_join, with_cell
from skyqueue.operators.skew import join_skewed, top_per_key
from skyqueue.runtime import materialize, materialize_with_metrics

REPRESENTATIVES_PER_CELL = 8

_TOLERANCE_ARCSEC = 1e-6


def _merge_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge ``label`` values that are connected by ``edges``."""
    label_mapping = connected_components(edges.toDF("node", "other").distinct()).toDF(
        "label", "merged"
    )
    joined = join_skewed(df, label_mapping, "label", "left")
    return joined.withColumn("label", coalesce("merged", "label")).drop("merged")


def _find_missed_edges(
    labelled: DataFrame,
    representatives: DataFrame,
    dense_cells: DataFrame,
    radius_arcsec: float,
) -> DataFrame:
    """Return label pairs that are connected only through non-representative positions of a dense cell."""
    positions = materialize(labelled.select("cell", "label", "ra", "decl").distinct())
    anchors = representatives.filter("place = 1").selectExpr(
        "cell", "ra AS anchor_ra", "decl AS anchor_decl"
    )
    anchor_distance = separation_arcsec("ra", "decl", "anchor_ra", "anchor_decl")
    bounding_circles = (
        join_skewed(positions, anchors, "cell")
        .groupBy("cell", "label", "anchor_ra", "anchor_decl")
        .agg((F.max(anchor_distance) + _TOLERANCE_ARCSEC).alias("extent"))
        .toDF("cell", "label", "ra", "decl", "extent")
    )
    candidate_pairs = materialize(
        cone_join(
            bounding_circles.join(dense_cells, "cell", "left_semi"),
            bounding_circles.toDF(
                "other_cell", "other_label", "ra", "decl", "other_extent"
            ),
            3 * radius_arcsec,
        ).filter(
            f"label <> other_label AND distance <= {radius_arcsec!r}D + extent + other_extent"
        )
    )
    pair_columns = ["cell", "other_cell", "label", "other_label"]

    def get_candidate_positions(prefix: str, opposite_prefix: str) -> DataFrame:
        """Return the positions in one cell of each pair that are within the radius of the other's bounding circle."""
        anchor_renames = {
            f"{opposite_prefix}ra": "anchor_ra",
            f"{opposite_prefix}decl": "anchor_decl",
        }
        pairs = candidate_pairs.drop(f"{prefix}ra", f"{prefix}decl").withColumnsRenamed(
            anchor_renames
        )
        cell_positions = join_skewed(
            positions.selectExpr(f"cell AS {prefix}cell", "ra", "decl"),
            pairs,
            f"{prefix}cell",
        )
        in_range = cell_positions.filter(
            anchor_distance <= col(f"{opposite_prefix}extent") + radius_arcsec
        )
        return in_range.selectExpr(
            *pair_columns, f"ra AS {prefix}ra", f"decl AS {prefix}decl"
        )

    left = get_candidate_positions("", "other_").alias("near")
    right = get_candidate_positions("other_", "").alias("far")
    same_pair = expr("near.cell = far.cell AND near.other_cell = far.other_cell")
    within_radius = (
        separation_arcsec("ra", "decl", "other_ra", "other_decl") <= radius_arcsec
    )
    return left.join(right, same_pair & within_radius, "left_semi").select(
        "label", "other_label"
    )


def cluster_positions(
    points: DataFrame,
    radius_arcsec: float,
    representatives_per_cell: int = REPRESENTATIVES_PER_CELL,
) -> DataFrame:
    """Add a cluster ``label`` that valid positions share if and only if a chain of pairs within the radius links them."""
    cell_size = chord_length(radius_arcsec - _TOLERANCE_ARCSEC) / math.sqrt(3)
    bucketed = with_cell(points.filter(valid_position()), cell_size, "cell").withColumn(
        "label", col("cell")
    )
    positions = bucketed.select("cell", "ra", "decl").distinct()
    representatives, max_rank = materialize_with_metrics(
        top_per_key(
            positions,
            ["cell"],
            [xxhash64("ra", "decl"), "ra", "decl"],
            representatives_per_cell,
        ),
        F.max("place"),
    )
    neighbours = cone_join(
        representatives,
        representatives.selectExpr("cell AS other_cell", "ra", "decl"),
        radius_arcsec,
    )
    labelled = _merge_labels(
        bucketed, neighbours.filter("cell < other_cell").select("cell", "other_cell")
    )
    if max_rank == representatives_per_cell:
        labelled = materialize(labelled)
        dense_cells = representatives.filter(
            f"place = {representatives_per_cell}"
        ).select("cell")
        labelled = _merge_labels(
            labelled,
            _find_missed_edges(labelled, representatives, dense_cells, radius_arcsec),
        )
    return labelled.drop("cell")


def find_duplicate_groups(targets: DataFrame, radius_arcsec: float) -> DataFrame:
    """Return each target with its cluster's lowest target id, size and number of distinct programs."""
    labelled = cluster_positions(
        targets.select("target_id", "program", "ra", "decl"), radius_arcsec
    )
    groups = labelled.groupBy("label").agg(
        expr("min(target_id) AS group_id"),
        expr("count(*) AS group_size"),
        expr("count(DISTINCT program) AS n_programs"),
    )
    return join_skewed(labelled, groups, "label").select(
        "target_id", "group_id", "group_size", "n_programs"
    )
