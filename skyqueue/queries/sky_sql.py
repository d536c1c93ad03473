"""DuckDB reference SQL for the position, field and pixel queries. View names match the table names."""

from skyqueue.queries.brightness_sql import STORED_REQUESTS
from skyqueue.queries.sphere_sql import (
    HAS_PROPER_MOTION,
    angular_separation_sql,
    apply_offsets_sql,
    propagate_positions_sql,
    valid_position_sql,
    with_pixel_sql,
    with_unit_vector_sql,
)

_FIELD_RADIUS = "(CASE observatory WHEN 'APO' THEN 1.5 WHEN 'LCO' THEN 1.1 END)::DOUBLE"


def _fields(plan: str) -> str:
    return f"""(SELECT *, racen AS ra, deccen AS decl FROM sky_fields
                WHERE plan_name = '{plan}' AND scheduling AND {valid_position_sql("racen", "deccen")})"""


def nearest_field_sql(plan: str = "theta-1") -> str:
    """Return SQL that finds each target's nearest field by brute-force search over all fields in the plan."""
    return f"""(
        WITH t AS MATERIALIZED {with_unit_vector_sql(f"(SELECT target_id, ra, decl FROM stored_targets WHERE {valid_position_sql()})")},
        f AS MATERIALIZED {with_unit_vector_sql(_fields(plan))},
        centres AS MATERIALIZED (SELECT x, y, z, min(pk) AS pk FROM f GROUP BY ALL),
        nearest AS (
            SELECT target_id,
                   arg_min(pk, (t.x - c.x) * (t.x - c.x) + (t.y - c.y) * (t.y - c.y) + (t.z - c.z) * (t.z - c.z)) AS pk
            FROM t, centres c GROUP BY target_id)
        SELECT target_id, pk AS field_pk, field_id, racen AS field_ra, deccen AS field_dec, observatory,
               {angular_separation_sql("t.ra", "t.decl", "racen", "deccen")} AS field_separation
        FROM nearest JOIN t USING (target_id) JOIN f USING (pk))"""


NEAREST_FIELDS = f"SELECT * EXCLUDE (field_pk) FROM {nearest_field_sql()}"

TARGETS_OUTSIDE_FIELDS = f"""
    SELECT target_id, field_id, observatory, field_separation, {_FIELD_RADIUS} AS field_radius
    FROM {nearest_field_sql()} WHERE field_separation > field_radius"""

FIELD_DEMAND = f"""
    WITH fields AS (SELECT *, {_FIELD_RADIUS} AS radius FROM {_fields("theta-1")} WHERE radius IS NOT NULL),
    live AS (FROM {STORED_REQUESTS} WHERE {valid_position_sql()} AND active AND coalesce(observe_until_mjd >= 60736, true)),
    covered AS (
        SELECT pk, target_id, fiber_type, priority, count(*) OVER (PARTITION BY target_id) AS n_fields
        FROM fields JOIN live t ON t.decl BETWEEN deccen - 1.6 AND deccen + 1.6
        WHERE {angular_separation_sql("t.ra", "t.decl", "racen", "deccen")} <= radius)
    SELECT pk, field_id, observatory, count(target_id) AS n_targets, count(*) FILTER (fiber_type = 'BOSS') AS n_boss,
           count(*) FILTER (fiber_type = 'APOGEE') AS n_apogee, count(*) FILTER (n_fields = 1) AS n_only_here,
           max(priority) AS max_priority
    FROM fields LEFT JOIN covered USING (pk) GROUP BY ALL"""

PLAN_CHANGES = f"""
    SELECT o.observatory AS old_observatory, n.observatory AS new_observatory, count(*) AS n_targets,
           count(*) FILTER (n.field_separation < o.field_separation) AS n_closer,
           avg(o.field_separation) AS mean_old_separation, avg(n.field_separation) AS mean_new_separation
    FROM {nearest_field_sql("eta-6")} o JOIN {nearest_field_sql()} n USING (target_id) GROUP BY ALL"""

_WITH_SENDER_OFFSETS = apply_offsets_sql(
    f"(FROM {STORED_REQUESTS} WHERE {valid_position_sql()})",
    "if(isfinite(delta_ra), delta_ra, 0)",
    "if(isfinite(delta_dec), delta_dec, 0)",
)

FIBER_POSITIONS = f"""
    SELECT target_id, ra AS fiber_ra, decl AS fiber_decl
    FROM {propagate_positions_sql(_WITH_SENDER_OFFSETS, 2025.16, moves=f"{HAS_PROPER_MOTION} AND inertial IS NOT TRUE")}"""

PROPAGATED_CATALOG = f"""
    SELECT catalogid, ra AS ra_now, decl AS decl_now, {HAS_PROPER_MOTION} AS has_motion
    FROM {propagate_positions_sql(f"(FROM sky_catalog WHERE version_id = 31 AND {valid_position_sql()})", 2025.16, epoch="2016")}"""

CATALOG_PIXELS = f"""
    SELECT catalogid, version_id, pixel, sky_region::INT AS sky_region
    FROM {with_pixel_sql(with_pixel_sql("sky_catalog", 2**18), 2, "sky_region")}"""

COVERAGE_MAP = f"""
    WITH objects AS MATERIALIZED {with_pixel_sql("sky_catalog", 16)},
    targets AS MATERIALIZED {with_pixel_sql("stored_targets", 16)},
    exposed AS MATERIALIZED (SELECT pixel, catalogid FROM fiber_assignments JOIN objects USING (catalogid))
    SELECT p::INT AS pixel,
           (SELECT count(*) FROM objects o WHERE o.pixel = p AND version_id = 31) AS n_objects,
           (SELECT count(*) FROM targets t WHERE t.pixel = p) AS n_targets,
           (SELECT count(*) FROM exposed e WHERE e.pixel = p) AS n_exposures,
           (SELECT count(DISTINCT catalogid) FROM exposed e WHERE e.pixel = p) AS n_observed
    FROM range(3072) pixels(p)"""
