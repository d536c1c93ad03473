"""DuckDB expressions for sky geometry, using vector formulas to stay independent of the Spark implementation."""


def valid_position_sql(ra: str = "ra", decl: str = "decl") -> str:
    return f"coalesce({ra} >= 0 AND {ra} < 360 AND {decl} > -90 AND {decl} < 90, false)"


def _unit_vector_sql(ra: str, decl: str) -> tuple[str, str, str]:
    return (
        f"cos(radians({decl})) * cos(radians({ra}))",
        f"cos(radians({decl})) * sin(radians({ra}))",
        f"sin(radians({decl}))",
    )


def with_unit_vector_sql(relation: str) -> str:
    x, y, z = _unit_vector_sql("ra", "decl")
    return f"(SELECT *, {x} AS x, {y} AS y, {z} AS z FROM {relation})"


def angular_separation_sql(ra1: str, decl1: str, ra2: str, decl2: str) -> str:
    chord_squared = " + ".join(
        f"pow({a} - {b}, 2)"
        for a, b in zip(_unit_vector_sql(ra1, decl1), _unit_vector_sql(ra2, decl2))
    )
    return f"degrees(2 * asin(least(sqrt({chord_squared}) / 2, 1)))"


def pairs_within_radius_sql(left: str, right: str, radius_arcsec: float) -> str:
    """Return SQL for all left/right row pairs within a radius, using a range join on declination."""
    return f"""(
        SELECT l.*, r.* EXCLUDE (ra, decl), r.ra AS other_ra, r.decl AS other_decl,
               3600 * {angular_separation_sql("l.ra", "l.decl", "r.ra", "r.decl")} AS distance
        FROM (FROM {left} WHERE {valid_position_sql()}) l
        JOIN (FROM {right} WHERE {valid_position_sql()}) r ON r.decl BETWEEN l.decl - {radius_arcsec} / 3599 AND l.decl + {radius_arcsec} / 3599
        WHERE distance <= {radius_arcsec})"""


def apply_offsets_sql(relation: str, east: str, north: str) -> str:
    """Return SQL that applies tangent-plane offsets, in arcseconds, to ``ra`` and ``decl``."""
    x, y, z = _unit_vector_sql("ra", "decl")
    return f"""(
        SELECT * EXCLUDE (e, n, x, y, z) REPLACE (
                   if(e = 0 AND n = 0, ra, (degrees(atan2(y, x)) + 360) % 360) AS ra,
                   if(e = 0 AND n = 0, decl, degrees(atan2(z, sqrt(x * x + y * y)))) AS decl)
        FROM (SELECT *, radians(({east})::DOUBLE / 3600) AS e, radians(({north})::DOUBLE / 3600) AS n,
                     {x} - e * sin(radians(ra)) - n * sin(radians(decl)) * cos(radians(ra)) AS x,
                     {y} + e * cos(radians(ra)) - n * sin(radians(decl)) * sin(radians(ra)) AS y,
                     {z} + n * cos(radians(decl)) AS z
              FROM {relation}))"""


HAS_PROPER_MOTION = "coalesce(isfinite(pmra) AND isfinite(pmdec), false)"
EPOCH_OR_DEFAULT = "if(isfinite(epoch), epoch::DOUBLE, 2016)"


def propagate_positions_sql(
    relation: str,
    year: float,
    moves: str = HAS_PROPER_MOTION,
    epoch: str = EPOCH_OR_DEFAULT,
) -> str:
    east, north = (
        f"if({moves}, {rate}::DOUBLE * ({year}::DOUBLE - {epoch}) / 1000, 0)"
        for rate in ("pmra", "pmdec")
    )
    return apply_offsets_sql(relation, east, north)


def with_pixel_sql(relation: str, nside: int, output_col: str = "pixel") -> str:
    """Return SQL that adds each valid position's HEALPix RING index, derived from its base pixel and local x/y."""
    n = f"{nside}::BIGINT"
    intermediate_cols = (
        "z, t, belt, w, up, down, face, ix, iy, ring, quarter, shifted, place"
    )
    return f"""(
        SELECT * EXCLUDE ({intermediate_cols}),
               CASE WHEN ring < {n} THEN 2 * quarter * (quarter - 1)
                    WHEN ring > 3 * {n} THEN 12 * {n} * {n} - 2 * quarter * (quarter + 1)
                    ELSE 2 * {n} * ({n} - 1) + (ring - {n}) * 4 * {n} END
               + (place - 1 + 4 * quarter) % (4 * quarter) AS {output_col}
        FROM (SELECT *,
                  if(ring < {n}, ring, if(ring > 3 * {n}, 4 * {n} - ring, {n})) AS quarter,
                  if(ring BETWEEN {n} AND 3 * {n}, (ring - {n}) % 2, 0) AS shifted,
                  ([1, 3, 5, 7, 0, 2, 4, 6, 1, 3, 5, 7][face + 1] * quarter + ix - iy + 1 + shifted) // 2 AS place
        FROM (SELECT *,
                  CASE WHEN NOT belt THEN floor(t)::BIGINT + if(z > 0, 0, 8)
                       WHEN up // {n} = down // {n} THEN (up // {n}) % 4 + 4
                       WHEN up < down THEN up // {n} ELSE down // {n} + 8 END AS face,
                  CASE WHEN belt THEN down % {n} WHEN z > 0 THEN {n} - down - 1 ELSE up END AS ix,
                  CASE WHEN belt THEN {n} - up % {n} - 1 WHEN z > 0 THEN {n} - up - 1 ELSE down END AS iy,
                  (face // 4 + 2) * {n} - ix - iy - 1 AS ring
        FROM (SELECT *,
                  if({valid_position_sql()}, sin(radians(if({valid_position_sql()}, decl, 0))), NULL) AS z,
                  if({valid_position_sql()}, ra / 90, NULL) AS t,
                  abs(z) <= 2 / 3 AS belt,
                  {n} * sqrt(6) * sin(radians(90 - abs(if({valid_position_sql()}, decl, 0))) / 2) AS w,
                  floor(if(belt, {n} * (0.5 + t) - {n} * z * 0.75, (t - floor(t)) * w))::BIGINT AS up,
                  floor(if(belt, {n} * (0.5 + t) + {n} * z * 0.75, (1 - t + floor(t)) * w))::BIGINT AS down
              FROM {relation}))))"""
