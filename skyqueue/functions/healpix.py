"""HEALPix pixels in RING order (Górski et al. 2005, ApJ 622, 759).

The sphere has ``4 * nside - 1`` rings of constant latitude, numbered from 1 in the north. In the two polar caps,
ring size grows by four pixels per ring; in the equatorial belt, every ring has ``4 * nside`` pixels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyqueue.functions.sphere import valid_position_sql
from skyqueue.functions.values import optimizer_barrier

# The resolution of bright-neighbour masks: pixels about 0.8 arcsec wide.
MASK_NSIDE = 2**18


def pixel_count(nside: int) -> int:
    """Return the number of pixels in a full-sky map."""
    return 12 * nside * nside


def with_pixel(df: DataFrame, nside: int, output_col: str = "pixel") -> DataFrame:
    """Add the HEALPix pixel index of ``ra`` and ``decl``, or null if the position is invalid.

    Pixel boundaries form ascending and descending edge lines. The position's index along each set of lines
    determines its ring and its index within the ring. Each step is a separate column, so it is computed once.
    """
    n = f"{nside}L"
    in_belt = "abs(_z) <= 2D / 3"
    steps = [
        {
            "_z": f"if({valid_position_sql()}, sin(radians(decl)), NULL)",
            "_turn": "ra / 90",
        },
        {
            "_from_pole": f"{n} * cos(radians(decl)) / sqrt((1 + abs(_z)) / 3)",
            "_fraction": "_turn - floor(_turn)",
        },
        {
            "_rising": f"floor(if({in_belt}, {n} * (_turn + 0.5D) - {n} * _z * 0.75D, _fraction * _from_pole))",
            "_falling": f"floor(if({in_belt}, {n} * (_turn + 0.5D) + {n} * _z * 0.75D, (1 - _fraction) * _from_pole))",
        },
        {"_ring": f"if({in_belt}, {n} + _rising - _falling, _rising + _falling + 1)"},
    ]
    belt_offset = (
        f"shiftright(_rising + _falling + (_ring & 1) + 7 * {n} + 1, 1) % (4 * {n})"
    )
    belt_pixel = f"2 * {n} * ({n} - 1) + 4 * {n} * _ring + {belt_offset}"
    cap_start = (
        f"if(_z > 0, 2 * _ring * (_ring - 1), 12 * {n} * {n} - 2 * _ring * (_ring + 1))"
    )
    cap_pixel = f"{cap_start} + floor(_turn * _ring) % (4 * _ring)"
    for step in steps:
        df = df.withColumns({column: F.expr(expr) for column, expr in step.items()})
    indexed_df = df.withColumn(
        output_col,
        optimizer_barrier(F.expr(f"if({in_belt}, {belt_pixel}, {cap_pixel})")),
    )
    return indexed_df.drop(*(column for step in steps for column in step))


def ring_number(nside: int, decl: str) -> Column:
    """Convert declination to a fractional ring number, from 0 at the north pole to ``4 * nside`` at the south pole."""
    rings_from_pole = (
        f"{nside} * sqrt(6) * sin(radians(90 - least(abs({decl}), 90)) / 2)"
    )
    return F.expr(
        f"""CASE WHEN abs({decl}) <= degrees(asin(2D / 3)) THEN {nside} * (2 - 1.5D * sin(radians({decl})))
                 WHEN {decl} > 0 THEN {rings_from_pole}
                 ELSE {4 * nside} - {rings_from_pole} END"""
    )


def ring_layout(nside: int, ring: str) -> dict[str, Column]:
    """Return columns for a ring's declination, pixel count, first pixel index and phase.

    The centre of the ring's k-th pixel lies at ``ra = (k + ring_phase) * 360 / ring_size``.
    """
    n = f"{nside}L"
    rings_from_pole = f"least({ring}, 4 * {n} - {ring})"
    in_cap = f"{rings_from_pole} < {n}"
    cap_decl = f"sign(2 * {n} - {ring}) * (90 - degrees(2 * asin({rings_from_pole} / ({n} * sqrt(6)))))"
    belt_decl = f"degrees(asin((2 * {n} - {ring}) / (1.5D * {n})))"
    return {
        "ring_decl": F.expr(f"if({in_cap}, {cap_decl}, {belt_decl})"),
        "ring_size": F.expr(f"4 * least({rings_from_pole}, {n})"),
        "ring_start": F.expr(f"""CASE WHEN {ring} < {n} THEN 2 * {ring} * ({ring} - 1)
                     WHEN {in_cap} THEN 12 * {n} * {n} - 2 * {rings_from_pole} * ({rings_from_pole} + 1)
                     ELSE 2 * {n} * ({n} - 1) + 4 * {n} * ({ring} - {n}) END"""),
        "ring_phase": F.expr(f"if({in_cap} OR ({ring} - {n}) % 2 = 0, 0.5D, 0D)"),
    }
