"""Independent reference implementation of HEALPix pixel centres, using the equations of Górski et al. (2005)."""

from __future__ import annotations

import math
from collections.abc import Iterable


def _pixel_centre(nside: int, pixel: int) -> tuple[float, float]:
    n_cap_pixels = 2 * nside * (nside - 1)
    n_pixels = 12 * nside**2
    if pixel >= n_pixels - n_cap_pixels:
        ra, decl = _pixel_centre(nside, n_pixels - 1 - pixel)
        return 360 - ra, -decl
    if pixel < n_cap_pixels:
        ring = (1 + math.isqrt(1 + 2 * pixel)) // 2
        one_minus_z = ring**2 / (3 * nside**2)
        index_in_ring = pixel - 2 * ring * (ring - 1)
        return (index_in_ring + 0.5) * 90 / ring, math.degrees(
            math.atan2(1 - one_minus_z, math.sqrt(one_minus_z * (2 - one_minus_z)))
        )
    equatorial_ring, index_in_ring = divmod(pixel - n_cap_pixels, 4 * nside)
    return (index_in_ring + (1 - equatorial_ring % 2) / 2) * 90 / nside, math.degrees(
        math.asin(2 * (nside - equatorial_ring) / (3 * nside))
    )


def pixel_centres(nside: int, pixels: Iterable[int]) -> list[tuple[float, float]]:
    return [_pixel_centre(nside, int(pixel)) for pixel in pixels]
