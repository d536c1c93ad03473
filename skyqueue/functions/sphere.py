"""Geometry on the celestial sphere. Arguments are names of columns in degrees unless stated otherwise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

ARCSEC_PER_DEGREE = 3600.0


def valid_position_sql(ra: str = "ra", decl: str = "decl") -> str:
    return f"{ra} IS NOT NULL AND {decl} IS NOT NULL AND {ra} >= 0 AND {ra} < 360 AND {decl} > -90 AND {decl} < 90"


def valid_position(ra: str = "ra", decl: str = "decl") -> Column:
    """Check that ``ra`` is in [0, 360) and ``decl`` is in (-90, 90). Null and NaN evaluate to false."""
    return expr(valid_position_sql(ra, decl))


def haversine_sql(ra1: str, decl1: str, ra2: str, decl2: str) -> str:
    """Return SQL for the haversine of the angle between two positions, which increases monotonically with the angle.

    Differences are computed in degrees and wrapped first, so symmetric positions give exactly equal results.
    """
    delta_ra = f"least(abs({ra1} - {ra2}), 360 - abs({ra1} - {ra2}))"
    return (
        f"(pow(sin(radians({decl1} - {decl2}) / 2), 2)"
        f" + cos(radians({decl1})) * cos(radians({decl2})) * pow(sin(radians({delta_ra}) / 2), 2))"
    )


def separation(ra1: str, decl1: str, ra2: str, decl2: str) -> Column:
    """Return the great-circle separation of two valid positions in degrees. Numerically stable near zero."""
    return expr(
        f"degrees(2 * asin(sqrt(least({haversine_sql(ra1, decl1, ra2, decl2)}, 1))))"
    )


def separation_arcsec(ra1: str, decl1: str, ra2: str, decl2: str) -> Column:
    """Return the great-circle separation of two valid positions in arcseconds."""
    return separation(ra1, decl1, ra2, decl2) * ARCSEC_PER_DEGREE


def unit_vector(ra: str = "ra", decl: str = "decl") -> dict[str, Column]:
    """Convert a position to a Cartesian unit vector with columns ``_x``, ``_y`` and ``_z``."""
    return {
        "_x": expr(f"cos(radians({decl})) * cos(radians({ra}))"),
        "_y": expr(f"cos(radians({decl})) * sin(radians({ra}))"),
        "_z": expr(f"sin(radians({decl}))"),
    }


def chord_length(arcsec: float) -> float:
    """Convert an angular separation in arcseconds to a chord length on the unit sphere."""
    return 2 * math.sin(math.radians(min(arcsec / ARCSEC_PER_DEGREE, 180)) / 2)


def offset_position(ra: str, decl: str, east: str, north: str) -> tuple[Column, Column]:
    """Apply east and north offsets, in arcseconds, to a position in its tangent plane.

    A zero offset returns the position bit for bit. An offset may cross ``ra`` 0 or a pole.
    """
    east_rad = f"radians({east} / 3600)"
    north_rad = f"radians({north} / 3600)"
    x = f"cos(radians({decl})) - {north_rad} * sin(radians({decl}))"
    z = f"sin(radians({decl})) + {north_rad} * cos(radians({decl}))"
    is_zero_offset = f"{east} = 0 AND {north} = 0"
    return (
        expr(
            f"if({is_zero_offset}, {ra}, pmod({ra} + degrees(atan2({east_rad}, {x})), 360))"
        ),
        expr(
            f"if({is_zero_offset}, {decl}, degrees(atan2({z}, hypot({east_rad}, {x}))))"
        ),
    )
