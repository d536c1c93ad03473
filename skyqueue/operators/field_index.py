"""Spatial index that maps each sky tile to the few field centres that could be nearest to a point inside it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

TILE_DEGREES = 2
_COLUMNS = 360 // TILE_DEGREES
_ROWS = 180 // TILE_DEGREES
_TILES_PER_BLOCK_SIDE = 6
_ROUNDING_MARGIN = 1e-14


def position_to_tile() -> Column:
    """Return the id of the tile containing a valid position."""
    return expr(
        f"least(floor((decl + 90) / {TILE_DEGREES}), {_ROWS - 1}) * {_COLUMNS} + floor(ra / {TILE_DEGREES})"
    )


def _to_unit_vectors(ra: np.ndarray, decl: np.ndarray) -> np.ndarray:
    ra, decl = np.radians(ra), np.radians(decl)
    return np.column_stack(
        [np.cos(decl) * np.cos(ra), np.cos(decl) * np.sin(ra), np.sin(decl)]
    )


def _candidate_mask(
    midpoints: np.ndarray, width: float, centres: np.ndarray
) -> np.ndarray:
    """Return a mask of the centres that could be nearest to a point in the square of ``width`` around each midpoint.

    Every point in a square is within half a diagonal of its midpoint. A centre is pruned if all such points
    lie beyond the bisecting plane between it and the centre closest to the midpoint.
    """
    cosines = midpoints @ centres.T
    chord_lengths = np.sqrt(
        2 - 2 * centres[cosines.argmax(axis=1)] @ centres.T + _ROUNDING_MARGIN
    )
    return cosines.max(axis=1, keepdims=True) - cosines <= chord_lengths * np.radians(
        width
    ) / np.sqrt(2)


def build_candidate_index(centres: pa.Table, max_rows: int) -> pa.Table | None:
    """Return one row per tile and candidate centre (``field_pk``, ``ra``, ``decl``), or None if over ``max_rows``."""
    unique_centres = centres.group_by(["ra", "decl"]).aggregate([("field_pk", "min")])
    vectors = _to_unit_vectors(
        unique_centres["ra"].to_numpy(), unique_centres["decl"].to_numpy()
    )
    side = _TILES_PER_BLOCK_SIDE
    blocks = (
        np.arange(_ROWS * _COLUMNS)
        .reshape(_ROWS // side, side, -1, side)
        .swapaxes(1, 2)
        .reshape(-1, side * side)
    )
    tile_ids, candidate_indices, n_rows = [], [], 0
    for block in blocks:
        ra = (block % _COLUMNS + 0.5) * TILE_DEGREES
        decl = (block // _COLUMNS + 0.5) * TILE_DEGREES - 90
        block_candidates = np.flatnonzero(
            _candidate_mask(
                _to_unit_vectors(ra.mean(), decl.mean()), side * TILE_DEGREES, vectors
            )
        )
        tile_indices, centre_indices = np.nonzero(
            _candidate_mask(
                _to_unit_vectors(ra, decl), TILE_DEGREES, vectors[block_candidates]
            )
        )
        tile_ids.append(block[tile_indices])
        candidate_indices.append(block_candidates[centre_indices])
        if (n_rows := n_rows + len(tile_indices)) > max_rows:
            return None
    row_indices = np.concatenate(candidate_indices)
    return pa.table(
        {
            "tile": np.concatenate(tile_ids),
            "field_pk": unique_centres["field_pk_min"].take(row_indices),
            **{name: unique_centres[name].take(row_indices) for name in ("ra", "decl")},
            **dict(zip("xyz", vectors[row_indices].T)),
        }
    )
