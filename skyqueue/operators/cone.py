"""Spatial joins by angular distance, implemented as equi-joins on grid cells.

Positions are converted to unit vectors and bucketed into a grid of cubic cells. Each row on one side of the join
belongs to exactly one cell; rows on the other side probe the few cells that their search radius overlaps. Each
pair is therefore compared once, and ``ra`` 0 and the poles need no special handling.

For a cell with few probes, the cost is linear in its object count, so adaptive query execution can detect and split
the skew. A cell with many probes is salted into tiles with a bounded number of pairs, spread across all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, min_by, pmod, xxhash64

from skyqueue.frames import union_by_name
from skyqueue.functions.sphere import (
    ARCSEC_PER_DEGREE,
    chord_length,
    separation_arcsec,
    unit_vector,
    valid_position,
)
from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import SizedFrame, materialize, materialize_with_size

POSITION_COLUMNS = ("ra", "decl")

# Broadcast up to this many points, each replicated to at most eight cells, to avoid shuffling the other side.
MAX_BROADCAST_POINTS = 200_000

POINTS_PER_TILE = 500

# Three cell coordinates of 21 bits each are packed into one long.
_AXIS_BITS = 21
MIN_CELL_SIZE = 2.0 ** (1 - _AXIS_BITS) * 1.01

# Prevents rounding errors from dropping a pair at exactly the search radius before the exact distance check.
_ROUNDING_MARGIN = 1e-12


def _pack_cell_id(i: str, j: str, k: str) -> Column:
    # The coalesce makes the join key non-nullable, so Spark does not recompute it for a null filter.
    return expr(f"coalesce(({i} * {2**_AXIS_BITS} + {j}) * {2**_AXIS_BITS} + {k}, 0)")


def with_cell(
    points: DataFrame,
    cell_size: float,
    output_col: str,
    ra: str = "ra",
    decl: str = "decl",
) -> DataFrame:
    """Add the grid cell id of each position. ``cell_size`` is the edge length in units of the sphere's radius."""
    if cell_size < MIN_CELL_SIZE:
        raise ValueError(f"Cells of side {cell_size} are too small to be numbered")
    axes = unit_vector(ra, decl)
    cell_id = _pack_cell_id(*(f"floor({axis} / {cell_size!r}D)" for axis in axes))
    return points.withColumns(axes).withColumn(output_col, cell_id).drop(*axes)


def _with_probed_cells(
    points: DataFrame, cell_size: float, radius: float, output_col: str
) -> DataFrame:
    axes = unit_vector()
    probes = points.withColumns(axes)
    for axis in axes:
        cell_range = f"sequence(floor(({axis} - {radius!r}D) / {cell_size!r}D), floor(({axis} + {radius!r}D) / {cell_size!r}D))"
        probes = probes.withColumn(axis, expr(f"explode({cell_range})"))
    return probes.withColumn(output_col, _pack_cell_id(*axes)).drop(*axes)


def _join_skewed_cells(
    probes: DataFrame, objects: DataFrame, crowded: SizedFrame
) -> DataFrame:
    """Join skewed cells using a 2D salt: each probe hashes to a row of its cell's tile grid, each object to a column."""
    objects = materialize(objects.join(crowded.keys("_cell"), "_cell", "left_semi"))
    widths = objects.groupBy("_cell").agg(
        ceil(count("*") / POINTS_PER_TILE).alias("_width")
    )
    grids = materialize_with_size(widths.join(crowded.lookup, "_cell"))
    tile_keys = ["_cell", "_row", "_column"]
    n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        n_salts_col: str,
        replica_col: str,
        n_replicas_col: str,
    ) -> DataFrame:
        salted = join_skewed(df, grids.lookup, "_cell").select(
            *df.columns,
            pmod(xxhash64(*df.columns), n_salts_col).alias(salt_col),
            expr(f"explode(sequence(0, {n_replicas_col} - 1)) AS {replica_col}"),
        )
        # Tiles are small but expensive to join, so set the partition count explicitly to prevent AQE coalescing.
        return salted.repartition(n_partitions, *tile_keys)

    salted_probes = salt_and_replicate(probes, "_row", "_height", "_column", "_width")
    salted_objects = salt_and_replicate(objects, "_column", "_width", "_row", "_height")
    return salted_probes.join(salted_objects.hint("merge"), tile_keys).drop(
        "_row", "_column"
    )


def _join_cells(
    probes: DataFrame, objects: DataFrame, strategy: str | None
) -> DataFrame:
    """Join on cell id, splitting skewed cells so that each object is compared with at most one tile of probes per task."""
    heights = (
        probes.groupBy("_cell")
        .agg(ceil(count("*") / POINTS_PER_TILE).alias("_height"))
        .filter("_height > 1")
    )
    skewed_results = []
    if not heights.isEmpty():
        skewed_cells = materialize_with_size(heights)
        skewed_results.append(_join_skewed_cells(probes, objects, skewed_cells))
        probes = probes.join(skewed_cells.keys("_cell"), "_cell", "left_anti")
    return union_by_name(
        [
            (probes.hint(strategy) if strategy else probes).join(objects, "_cell"),
            *skewed_results,
        ]
    )


def cone_join(
    left: DataFrame,
    right: DataFrame,
    radius_arcsec: float,
    cell_radii: float = 6.0,
    strategy: str | None = None,
) -> DataFrame:
    """Return all pairs of left and right rows at most ``radius_arcsec`` apart, with their ``distance`` in arcsec.

    Both sides must have ``ra`` and ``decl`` and no other column in common; the right position is returned as
    ``other_ra`` and ``other_decl``. Rows without a valid position are dropped. Cells are ``cell_radii``
    search radii wide: larger cells replicate fewer left rows, smaller ones compare fewer distant pairs.
    ``strategy`` is a join hint for the left side, which is scanned once up front to detect skewed cells.
    """
    chord_radius = chord_length(radius_arcsec) + _ROUNDING_MARGIN
    cell_size = max(cell_radii * chord_radius, MIN_CELL_SIZE)
    probes = _with_probed_cells(
        left.filter(valid_position()), cell_size, chord_radius, "_cell"
    )
    objects = with_cell(right.filter(valid_position()), cell_size, "_cell")
    return (
        _join_cells(
            probes,
            objects.withColumnsRenamed({"ra": "other_ra", "decl": "other_decl"}),
            strategy,
        )
        .drop("_cell")
        .filter(
            f"abs(decl - other_decl) <= {radius_arcsec / ARCSEC_PER_DEGREE + _ROUNDING_MARGIN!r}D"
        )
        .withColumn(
            "distance", separation_arcsec("ra", "decl", "other_ra", "other_decl")
        )
        .filter(f"distance <= {radius_arcsec!r}D")
    )


def distinct_positions(objects: DataFrame, key: str) -> DataFrame:
    """Deduplicate objects by position, returning the lowest ``key`` and the row count, ``n_copies``.

    Joining to the deduplicated positions avoids fan-out when many objects share a position.
    """
    valid_objects = objects.filter(valid_position())
    return valid_objects.groupBy(*POSITION_COLUMNS).agg(
        F.min(key).alias(key), count("*").alias("n_copies")
    )


def distance_sort_key(key: str, radius_arcsec: float) -> Column:
    """Build a numeric sort key that orders pairs within a radius by ``distance``, then by an integer ``key``.

    Taking the minimum of a number uses hash aggregation, whereas a struct would require sorting all pairs. The
    distance is quantized to one part in 2^60 of the radius, far finer than the precision of the positions.
    """
    scale = 2.0 ** (61 - math.frexp(radius_arcsec)[1])
    return expr(f"cast(floor(distance * {scale!r}D) AS decimal(19)) * {2**64} + {key}")


def select_nearest_pairs(pairs: DataFrame, key: str, radius_arcsec: float) -> DataFrame:
    """Keep the nearest :func:`distinct_positions` match per left position, breaking ties by the lowest ``key``."""
    ranked = pairs.withColumn("_closeness", distance_sort_key(key, radius_arcsec))
    return ranked.groupBy(*POSITION_COLUMNS).agg(
        F.min("distance").alias("distance"),
        *(
            min_by(name, "_closeness").alias(name)
            for name in (key, "other_ra", "other_decl")
        ),
        F.sum("n_copies").cast("int").alias("n_candidates"),
    )


def _join_distinct_positions(
    points: SizedFrame, objects: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Cone join the distinct positions of ``points`` to ``objects``.

    The join strategy is chosen from the measured row count. The planner's estimate ignores rows replicated to
    neighbouring cells, so it would broadcast millions of them.
    """
    strategy = "broadcast" if points.n_rows <= MAX_BROADCAST_POINTS else "merge"
    return cone_join(
        points.rows.select(*POSITION_COLUMNS).distinct(),
        objects,
        radius_arcsec,
        strategy=strategy,
    )


def with_nearest(
    points: DataFrame, positions: DataFrame, key: str, radius_arcsec: float
) -> DataFrame:
    """Left join each point to the nearest of the :func:`distinct_positions` within the radius.

    Adds the object's ``key``, position and ``distance`` (all null if there is no match), and ``n_candidates``,
    the number of objects within the radius.
    """
    sized_points = materialize_with_size(points)
    nearest = select_nearest_pairs(
        _join_distinct_positions(sized_points, positions, radius_arcsec),
        key,
        radius_arcsec,
    )
    return join_skewed(sized_points.rows, nearest, POSITION_COLUMNS, "left").fillna(
        {"n_candidates": 0}
    )


def join_within_radius(
    points: SizedFrame, objects: DataFrame, key: str, radius_arcsec: float
) -> DataFrame:
    """Join each point to every object within the radius and flag the nearest one.

    Adds ``distance``, ``n_candidates``, ``nearest_distance`` and ``is_nearest``. Ties are broken by the lowest ``key``.
    """
    pairs = materialize(_join_distinct_positions(points, objects, radius_arcsec))
    match_stats = pairs.groupBy(*POSITION_COLUMNS).agg(
        F.min("distance").alias("nearest_distance"),
        min_by(key, distance_sort_key(key, radius_arcsec)).alias("_nearest"),
        expr("int(count(*)) AS n_candidates"),
    )
    return (
        join_skewed(
            join_skewed(points.rows, match_stats, POSITION_COLUMNS),
            pairs,
            POSITION_COLUMNS,
        )
        .withColumn("is_nearest", col(key) == col("_nearest"))
        .drop("_nearest")
    )
