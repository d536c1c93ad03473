"""Estimate each program's systematic position error relative to the catalogue by iterative sigma clipping."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit

from skyqueue.frames import union_by_name
from skyqueue.functions.sphere import valid_position
from skyqueue.operators.cone import with_nearest
from skyqueue.operators.match_quality import get_catalog_positions
from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import materialize, materialize_with_metrics

PAIR_RADIUS_ARCSEC = 2.0
CLIP_FACTOR = 2.5
MIN_PAIRS = 5

# Programs with up to this many pairs (16 MB of offsets) are clipped in a single task.
MAX_PAIRS_PER_TASK = 1_000_000
MAX_BROADCAST_PROGRAMS = 100_000

_RESULT_SCHEMA = "program string, n_pairs bigint, n_kept bigint, bias_east double, bias_north double, scatter double"


def compute_catalog_offsets(
    targets: DataFrame, catalog: DataFrame, radius_arcsec: float = PAIR_RADIUS_ARCSEC
) -> DataFrame:
    """Return each target's program and its ``east`` and ``north`` offsets from the nearest object, in arcsec."""
    valid_targets = targets.filter(
        col("program").isNotNull() & valid_position()
    ).select("program", "ra", "decl")
    pairs = with_nearest(
        valid_targets, get_catalog_positions(catalog), "catalogid", radius_arcsec
    ).filter("catalogid IS NOT NULL")
    return pairs.withColumn("across", expr("ra - other_ra")).selectExpr(
        "program",
        "(across - 360 * floor((across + 180) / 360)) * cos(radians(other_decl)) * 3600 AS east",
        "(decl - other_decl) * 3600 AS north",
    )


def _sigma_clip_in_memory(offsets: DataFrame, clip_factor: float) -> DataFrame:
    def sigma_clip(group: pa.Table) -> pa.Table:
        inliers = np.column_stack([group["east"].to_numpy(), group["north"].to_numpy()])
        while True:
            mean = inliers.mean(axis=0)
            distance = np.hypot(*(inliers - mean).T)
            scatter = np.sqrt(np.mean(distance**2))
            inlier_mask = distance <= clip_factor * scatter
            if inlier_mask.all():
                break
            inliers = inliers[inlier_mask]
        estimate = {
            "n_kept": [len(inliers)],
            "bias_east": [mean[0]],
            "bias_north": [mean[1]],
            "scatter": [scatter],
        }
        return pa.table(
            {"program": group["program"][:1], "n_pairs": [group.num_rows], **estimate}
        )

    return offsets.groupBy("program").applyInArrow(sigma_clip, _RESULT_SCHEMA)


def _sigma_clip_distributed(
    offsets: DataFrame, pair_counts: DataFrame, n_programs: int, clip_factor: float
) -> DataFrame:
    """Sigma-clip with one aggregation per iteration, tracking each program's clip circles to avoid rewriting offsets."""
    unconverged = pair_counts.withColumn(
        "circles",
        expr("cast(array() AS array<struct<x: double, y: double, r: double>>)"),
    )
    unconverged = unconverged.withColumn("n_before", lit(None).cast("bigint"))
    converged = []
    while n_programs:
        state = (
            broadcast(unconverged)
            if n_programs <= MAX_BROADCAST_PROGRAMS
            else unconverged
        )
        estimates = (
            join_skewed(offsets, state, "program")
            .filter(
                "forall(circles, circle -> hypot(east - circle.x, north - circle.y) <= circle.r)"
            )
            .groupBy("program")
            .agg(
                expr("count(*) AS n_kept"),
                expr("avg(east) AS bias_east"),
                expr("avg(north) AS bias_north"),
                expr("sqrt(var_pop(east) + var_pop(north)) AS scatter"),
            )
            .join(state, "program")
            .withColumn("done", expr("n_kept <=> n_before OR scatter = 0"))
        )
        estimates, n_programs = materialize_with_metrics(
            estimates, expr("count_if(NOT done)")
        )
        converged.append(estimates.filter("done"))
        unconverged = estimates.filter("NOT done").selectExpr(
            "program",
            "n_pairs",
            f"array_append(circles, struct(bias_east AS x, bias_north AS y, {clip_factor!r}D * scatter AS r)) AS circles",
            "n_kept AS n_before",
        )
    return union_by_name(converged).select(
        "program", "n_pairs", "n_kept", "bias_east", "bias_north", "scatter"
    )


def compute_sigma_clipped_bias(
    offsets: DataFrame,
    clip_factor: float = CLIP_FACTOR,
    max_pairs_per_task: int = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """Compute each program's mean offset, clipping until all residuals are within ``clip_factor`` times the scatter.

    Pairs are counted per program first. Programs that fit in one task are clipped in memory in a single pass;
    larger ones stay distributed and use iterative aggregation. Both paths produce the same result.
    """
    offsets = materialize(offsets)
    is_large = col("n_pairs") > max_pairs_per_task
    pair_counts, n_large = materialize_with_metrics(
        offsets.groupBy("program")
        .agg(count("*").alias("n_pairs"))
        .filter(f"n_pairs >= {MIN_PAIRS}"),
        count_if(is_large),
    )
    result = _sigma_clip_in_memory(
        join_skewed(offsets, pair_counts.filter(~is_large), "program", "left_semi"),
        clip_factor,
    )
    if n_large:
        result = result.unionByName(
            _sigma_clip_distributed(
                offsets, pair_counts.filter(is_large), n_large, clip_factor
            )
        )
    return result
