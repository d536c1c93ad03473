"""DuckDB reference SQL for the matching queries, run against views named after the tables."""

from skyqueue.queries.sphere_sql import (
    HAS_PROPER_MOTION,
    angular_separation_sql,
    pairs_within_radius_sql,
    propagate_positions_sql,
    valid_position_sql,
)

CURRENT_OBJECTS = "(SELECT catalogid, ra, decl FROM sky_catalog WHERE version_id = 31)"
_TARGETS = "(SELECT target_id, ra, decl FROM stored_targets)"
_IDS_PER_RUN = 2**53

BEST_TARGET_LINKS = """(
    SELECT DISTINCT source_id AS target_id, catalogid FROM catalog_links
    WHERE origin = 'target' AND best AND version_id = 31 AND catalogid IS NOT NULL)"""


def nearest_objects_sql(points: str, key: str, radius_arcsec: float = 1) -> str:
    return f"""(SELECT *, (count(*) OVER (PARTITION BY {key}))::INT AS n_candidates
                FROM {pairs_within_radius_sql(points, CURRENT_OBJECTS, radius_arcsec)}
                QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY distance, catalogid) = 1)"""


def _survey_key_lookup_sql(survey: str, key: str) -> str:
    return f"""(SELECT min(l.catalogid) FROM catalog_links l
                JOIN survey_sources s ON s.survey = l.origin AND s.source_id = l.source_id
                JOIN sky_catalog c ON c.catalogid = l.catalogid
                WHERE l.origin = '{survey}' AND l.best AND l.version_id = 31 AND l.source_id = t.{key})"""


_RESOLVED = f"""(
    SELECT t.*, t.catalogid AS by_catalogid, i.catalogid31 AS by_identity,
           {_survey_key_lookup_sql("gaia", "gaia_dr3_source_id")} AS by_gaia,
           {_survey_key_lookup_sql("twomass", "twomass_pts_key")} AS by_twomass
    FROM stored_targets t LEFT JOIN identities i USING (identity_id))"""

RESOLVED_IDENTIFIERS = f"""
    SELECT target_id, by_catalogid, by_identity, by_gaia, by_twomass,
           coalesce(by_catalogid, by_identity, by_gaia, by_twomass) AS chosen_catalogid,
           list_unique([by_catalogid, by_identity, by_gaia, by_twomass]) > 1 AS conflicting,
           CASE WHEN {valid_position_sql("t.ra", "t.decl")} AND {valid_position_sql("c.ra", "c.decl")}
                THEN 3600 * {angular_separation_sql("t.ra", "t.decl", "c.ra", "c.decl")} END AS distance
    FROM {_RESOLVED} t LEFT JOIN sky_catalog c ON c.catalogid = coalesce(by_catalogid, by_identity, by_gaia, by_twomass)
    WHERE coalesce(t.catalogid, identity_id, gaia_dr3_source_id, twomass_pts_key) IS NOT NULL"""

NEW_LINKS = f"""
    WITH pending AS MATERIALIZED (
        SELECT target_id, ra, decl, coalesce(by_catalogid, by_identity) AS known, coalesce(by_gaia, by_twomass) AS keyed
        FROM {_RESOLVED} ANTI JOIN {BEST_TARGET_LINKS} USING (target_id)
    ), unresolved AS (SELECT target_id, ra, decl FROM pending WHERE known IS NULL AND keyed IS NULL AND {valid_position_sql()}),
    nearby AS MATERIALIZED {pairs_within_radius_sql("unresolved", CURRENT_OBJECTS, 1)},
    found AS (
        SELECT target_id, known AS catalogid, NULL AS distance, true AS best, NULL AS phase FROM pending
               WHERE known IS NOT NULL
        UNION ALL SELECT target_id, keyed, NULL, true, 1 FROM pending WHERE known IS NULL AND keyed IS NOT NULL
        UNION ALL SELECT target_id, catalogid, distance,
                         row_number() OVER (PARTITION BY target_id ORDER BY distance, catalogid) = 1, 2 FROM nearby
        UNION ALL SELECT target_id,
                         row_number() OVER (ORDER BY target_id) + (
                             SELECT coalesce(max(catalogid), {10 * _IDS_PER_RUN - 1}) FROM sky_catalog
                             WHERE catalogid // {_IDS_PER_RUN} = 10),
                         NULL, true, 3
                  FROM unresolved ANTI JOIN nearby USING (target_id))
    SELECT target_id, catalogid, 31::SMALLINT AS version_id, distance::FLOAT AS distance, best, '1.2.0' AS plan_id,
           phase::SMALLINT AS added_by_phase
    FROM found"""


def new_catalog_rows_sql(links: str, targets: str = "stored_targets") -> str:
    return f"""
        SELECT target_id, l.catalogid, NULL::VARCHAR AS iauname, ra, decl, pmra, pmdec, parallax,
               'target' AS lead_table, 31 AS version_id
        FROM {links} l JOIN {targets} USING (target_id) WHERE added_by_phase = 3"""


NEW_CATALOG_ROWS = new_catalog_rows_sql(f"({NEW_LINKS})")

PENDING_TARGETS = f"""
    SELECT target_id, added_date, count(origin) AS n_links,
           CASE WHEN count(origin) = 0 THEN 'never_linked'
                WHEN bool_or(best AND version_id = 31) THEN 'null_catalogid'
                WHEN bool_or(version_id = 31) THEN 'not_best' ELSE 'other_version' END AS reason
    FROM (FROM stored_targets ANTI JOIN {BEST_TARGET_LINKS} USING (target_id))
    LEFT JOIN catalog_links ON origin = 'target' AND source_id = target_id
    GROUP BY target_id, added_date"""

CONE_MATCHES = f"""
    SELECT target_id, catalogid, distance,
           row_number() OVER (PARTITION BY target_id ORDER BY distance, catalogid) = 1 AS best,
           (count(*) OVER (PARTITION BY target_id))::INT AS n_candidates
    FROM {pairs_within_radius_sql(_TARGETS, CURRENT_OBJECTS, 1)}"""

MATCHES_WITH_MOTION = f"""
    WITH moving AS (SELECT target_id, ra, decl, pmra, pmdec, epoch FROM stored_targets WHERE {valid_position_sql()} AND {HAS_PROPER_MOTION})
    SELECT target_id, s.catalogid AS static_catalogid, m.catalogid AS moved_catalogid, m.distance AS moved_distance,
           s.catalogid IS DISTINCT FROM m.catalogid AS changed
    FROM moving
    LEFT JOIN {nearest_objects_sql("moving", "target_id")} s USING (target_id)
    LEFT JOIN {nearest_objects_sql(propagate_positions_sql("moving", 2016), "target_id")} m USING (target_id)"""

ID_RANGES = f"""
    WITH runs AS (
        SELECT run_id::HUGEINT AS run_id, count(catalogid) AS n_objects, min(catalogid) AS min_catalogid,
               max(catalogid) AS max_catalogid
        FROM (SELECT catalogid // {_IDS_PER_RUN} AS run_id, catalogid FROM sky_catalog WHERE catalogid >= 0
              UNION ALL SELECT 10, NULL)
        GROUP BY ALL
    ), ends AS (
        SELECT *, coalesce(max_catalogid::HUGEINT + 1, run_id * {_IDS_PER_RUN}) AS following,
               (run_id + 1) * {_IDS_PER_RUN} AS beyond
        FROM runs)
    SELECT run_id::INT AS run_id, n_objects, min_catalogid, max_catalogid,
           nullif(following, beyond)::BIGINT AS next_catalogid, (beyond - following)::BIGINT AS n_free
    FROM ends"""

SHARED_OBJECTS = f"""
    SELECT l.catalogid, count(*) AS n_targets, min(target_id) AS first_target_id, count(DISTINCT program) AS n_programs,
           count(*) FILTER (active) AS n_active, (sum(n_exposures) FILTER (active))::BIGINT AS sum_exposures,
           max(n_exposures) FILTER (active) AS max_exposures
    FROM {BEST_TARGET_LINKS} l JOIN stored_targets USING (target_id) LEFT JOIN stored_metadata USING (target_id)
    GROUP BY l.catalogid HAVING count(*) >= 2"""

_DISPLACED = f"""(
    SELECT target_id, ra, decl + if(decl > 0, -0.005, 0.005)::DOUBLE AS decl
    FROM (FROM stored_targets WHERE {valid_position_sql()}))"""

RADIUS_SWEEP = f"""
    WITH real_pairs AS MATERIALIZED {pairs_within_radius_sql(_TARGETS, CURRENT_OBJECTS, 5)},
    chance_pairs AS MATERIALIZED {pairs_within_radius_sql(_DISPLACED, CURRENT_OBJECTS, 5)}
    SELECT radius_mas,
           (SELECT count(*) FROM stored_targets WHERE {valid_position_sql()}) AS n_targets,
           (SELECT count(*) FROM real_pairs WHERE distance <= radius_mas / 1000) AS n_pairs,
           (SELECT count(DISTINCT target_id) FROM real_pairs WHERE distance <= radius_mas / 1000) AS n_matched,
           (SELECT count(*) FROM (SELECT target_id FROM real_pairs WHERE distance <= radius_mas / 1000
                                  GROUP BY target_id HAVING count(*) > 1)) AS n_ambiguous,
           (SELECT count(DISTINCT target_id) FROM chance_pairs WHERE distance <= radius_mas / 1000) AS n_chance
    FROM (VALUES (250), (500), (1000), (2000), (5000)) radii(radius_mas)"""

MUTUAL_SURVEY_MATCHES = f"""
    WITH twomass AS (SELECT source_id AS twomass_id, ra, decl FROM survey_sources
      WHERE survey = 'twomass' AND {valid_position_sql()}),
    gaia AS (SELECT source_id AS gaia_id, ra, decl FROM survey_sources WHERE survey = 'gaia'),
    nearest AS (
        SELECT *, count(*) OVER (PARTITION BY twomass_id) AS n,
               row_number() OVER (PARTITION BY gaia_id ORDER BY distance, twomass_id) = 1 AS chosen_back
        FROM {pairs_within_radius_sql("twomass", "gaia", 1)}
        QUALIFY row_number() OVER (PARTITION BY twomass_id ORDER BY distance, gaia_id) = 1)
    SELECT twomass_id, gaia_id, distance, coalesce(n, 0)::INT AS n_candidates, coalesce(chosen_back, false) AS mutual
    FROM twomass LEFT JOIN nearest USING (twomass_id)"""

POSITIONAL_ACCURACY = f"""
    WITH sources AS (SELECT survey, source_id, ra, decl FROM survey_sources WHERE {valid_position_sql()}),
    truths AS (
        SELECT origin AS survey, source_id, list(catalogid) AS truth FROM catalog_links
        WHERE best AND version_id = 31 AND catalogid IS NOT NULL GROUP BY ALL)
    SELECT survey, count(*) AS n_sources,
           count(*) FILTER (list_contains(truth, catalogid)) AS n_correct,
           count(*) FILTER (NOT list_contains(truth, catalogid)) AS n_wrong,
           count(*) FILTER (truth IS NOT NULL AND catalogid IS NULL) AS n_missed,
           count(*) FILTER (truth IS NULL AND catalogid IS NOT NULL) AS n_extra,
           count(*) FILTER (truth IS NULL AND catalogid IS NULL) AS n_neither,
           n_correct / nullif(count(truth), 0) AS recall
    FROM sources
    LEFT JOIN {nearest_objects_sql("sources", "survey, source_id")} USING (survey, source_id)
    LEFT JOIN truths USING (survey, source_id)
    GROUP BY survey"""

DUPLICATE_GROUPS = f"""
    WITH RECURSIVE neighbours AS MATERIALIZED
        {pairs_within_radius_sql(_TARGETS, "(SELECT target_id AS other_id, ra, decl FROM stored_targets)", 1)},
    reach(target_id, other_id) AS (
        SELECT target_id, other_id FROM neighbours
        UNION SELECT r.target_id, n.other_id FROM reach r JOIN neighbours n ON n.target_id = r.other_id)
    SELECT r.target_id, min(other_id) AS group_id, count(*) AS group_size, count(DISTINCT program) AS n_programs
    FROM reach r JOIN stored_targets t ON t.target_id = r.other_id
    GROUP BY r.target_id"""

CATALOG_OFFSETS = f"""
    SELECT program, ((ra - other_ra + 540) % 360 - 180) * cos(radians(other_decl)) * 3600 AS east,
           (decl - other_decl) * 3600 AS north
    FROM {nearest_objects_sql("(SELECT target_id, program, ra, decl FROM stored_targets)", "target_id", 2)}
    WHERE program IS NOT NULL"""
