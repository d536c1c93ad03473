"""DuckDB reference SQL for the brightness queries, run against views named after the tables."""

from skyqueue.queries.intake_sql import ACCEPTED_BATCH
from skyqueue.queries.snapshot import FLAG_MODES
from skyqueue.queries.sphere_sql import (
    apply_offsets_sql,
    propagate_positions_sql,
    valid_position_sql,
    with_pixel_sql,
)

STORED_REQUESTS = "(FROM stored_targets JOIN stored_metadata USING (target_id))"


def _magnitude_limit_sql(bound: str) -> str:
    limits = f"if(fiber_type = 'BOSS', boss_bright_limit_targets_{bound}, apogee_bright_limit_targets_{bound})"
    return f"nullif(nullif({limits}[band], -999), 'nan'::DOUBLE)"


def _magnitude_checks_sql(requests: str) -> str:
    return f"""(
        WITH bands AS (
            SELECT target_id, design_mode, fiber_type, ra, decl, pmra, pmdec, epoch, can_offset,
                   [g_mag, r_mag, i_mag, z_mag, gaia_bp_mag, gaia_g_mag, gaia_rp_mag, NULL, h_mag][band] AS given,
                   if(isnan(given) OR given IN (-999, -9999, 999, 0, 99.9::FLOAT), NULL, given)::DOUBLE AS mag,
                   {_magnitude_limit_sql("min")} AS lowest, {_magnitude_limit_sql("max")} AS highest
            FROM {requests}
            JOIN design_modes ON (design_mode LIKE 'bright%' AND sky_brightness_mode IN ('bright', 'either'))
                              OR (design_mode LIKE 'dark%' AND sky_brightness_mode IN ('dark', 'either')),
                 range(1, 10) b(band)
            WHERE fiber_type IN ('BOSS', 'APOGEE')
        ), compared AS (
            SELECT target_id, design_mode, fiber_type, ra, decl, pmra, pmdec, epoch, can_offset,
                   bool_and(coalesce(mag > lowest, true) AND coalesce(mag < highest, true)) AS within_limits,
                   max(lowest - mag) AS excess
            FROM bands GROUP BY ALL)
        SELECT *, coalesce(can_offset AND excess BETWEEN 0 AND 4, false) AS waived,
               CASE WHEN excess IS NULL THEN 2 WHEN excess < 0 THEN 1 WHEN can_offset IS NOT TRUE THEN 4
                    WHEN excess > 4 THEN 8 ELSE 0 END AS offset_flag,
               if(waived, least(1.5 * excess, 1 + 0.5 * excess), 0) AS offset_arcsec
        FROM compared)"""


def _brightness_checks_sql(requests: str) -> str:
    valid_positions = (
        f"(FROM {_magnitude_checks_sql(requests)} WHERE {valid_position_sql()})"
    )
    return f"""(
        WITH offset_positions AS MATERIALIZED {apply_offsets_sql(valid_positions, "offset_arcsec", "0")},
        pointings AS MATERIALIZED {propagate_positions_sql("offset_positions", 2025.16)},
        pixels AS MATERIALIZED {with_pixel_sql("pointings", 2**18)}
        SELECT *, within_limits OR waived AS magnitude_valid, NOT (mask_in_force AND masked) AS neighbour_valid
        FROM (SELECT *,
                  (SELECT count(DISTINCT m.fiber_type) = 2 FROM bright_masks m
                   WHERE m.design_mode = p.design_mode AND m.fiber_type IN ('BOSS', 'APOGEE')) AS mask_in_force,
                  EXISTS (FROM bright_masks m
                          WHERE m.design_mode = p.design_mode AND m.fiber_type = p.fiber_type
                            AND m.pixel = p.pixel) AS masked
              FROM pixels p))"""


def screened(batch: str) -> str:
    return f"""(
        WITH requests AS MATERIALIZED (FROM {batch}), counts AS (
            SELECT target_id, count(design_mode)::INT AS n_modes,
                   (count(*) FILTER (NOT magnitude_valid))::INT AS n_magnitude_failures,
                   (count(*) FILTER (NOT neighbour_valid))::INT AS n_neighbour_failures
            FROM (SELECT target_id FROM requests) LEFT JOIN {_brightness_checks_sql("requests")} USING (target_id) GROUP BY ALL)
        SELECT *, sky_brightness_mode <> 'either'
               AND greatest(n_magnitude_failures, n_neighbour_failures) > 0 AS discarded
        FROM requests JOIN counts USING (target_id))"""


MAGNITUDE_CHECKS = f"""
    SELECT target_id, design_mode, within_limits, excess, waived, within_limits OR waived AS valid
    FROM {_magnitude_checks_sql(STORED_REQUESTS)}"""

FIBER_OFFSETS = f"SELECT target_id, design_mode, offset_flag, offset_arcsec FROM {_magnitude_checks_sql(STORED_REQUESTS)}"

NEIGHBOUR_CHECKS = f"""
    SELECT target_id, design_mode, pixel, mask_in_force, neighbour_valid AS valid
    FROM {_brightness_checks_sql(STORED_REQUESTS)}"""

_FLAGS = ", ".join(
    f"count(*) FILTER (design_mode = '{mode}' AND {check_column}) > 0 AS {prefix}_{mode}_valid"
    for prefix, check_column in (
        ("bn", "neighbour_valid"),
        ("mag_lim", "magnitude_valid"),
    )
    for mode in FLAG_MODES
)

BRIGHTNESS_FLAGS = f"""
    SELECT target_id, {_FLAGS}
    FROM (SELECT target_id FROM {STORED_REQUESTS}
          WHERE {valid_position_sql()} AND fiber_type IN ('BOSS', 'APOGEE') AND sky_brightness_mode IN ('bright', 'dark', 'either'))
    LEFT JOIN {_brightness_checks_sql(STORED_REQUESTS)} USING (target_id)
    GROUP BY target_id"""

SCREENED_SUBMISSIONS = f"""
    SELECT target_id, sky_brightness_mode, n_modes, n_magnitude_failures, n_neighbour_failures, discarded
    FROM {screened(ACCEPTED_BATCH)}"""
