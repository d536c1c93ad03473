"""DuckDB reference SQL for the sky survey queries. View names match the table names."""

from skyqueue.queries.matching_sql import CURRENT_OBJECTS
from skyqueue.queries.sphere_sql import pairs_within_radius_sql
from skyqueue.schemas import SUBMISSION_SCHEMA

HARMONIZED_SOURCES = """
    WITH renamed AS (
        SELECT survey, source_id, ra, decl, source_id AS gaia_dr3_source_id, pmra::FLOAT AS pmra, pmdec::FLOAT AS pmdec,
               parallax::FLOAT AS parallax, phot_g_mean_mag AS gaia_g_mag, phot_bp_mean_mag AS gaia_bp_mag,
               phot_rp_mean_mag AS gaia_rp_mag
        FROM survey_sources WHERE survey = 'gaia'
        UNION ALL BY NAME
        SELECT survey, source_id, ra, decl, source_id AS twomass_pts_key, h_m AS h_mag
        FROM survey_sources WHERE survey = 'twomass'
        UNION ALL BY NAME
        SELECT survey, source_id, ra, decl, psfmag_u AS u_mag, psfmag_g AS g_mag, psfmag_r AS r_mag, psfmag_i AS i_mag,
               psfmag_z AS z_mag
        FROM survey_sources WHERE survey = 'optical'
    ), linked AS (
        SELECT *, (SELECT min(catalogid) FROM catalog_links l
                   WHERE l.origin = s.survey AND l.source_id = s.source_id AND best AND version_id = 31) AS catalogid
        FROM renamed s)
    SELECT survey, source_id, gaia_dr3_source_id, twomass_pts_key, catalogid,
           (SELECT min(identity_id) FROM identities WHERE catalogid31 = catalogid) AS identity_id,
           ra, decl, pmra, pmdec, parallax, u_mag, g_mag, r_mag, i_mag, z_mag, gaia_bp_mag, gaia_rp_mag, gaia_g_mag,
           h_mag
    FROM linked"""

_COMPLETED_COLUMN_EXPRS = {
    "target_id": "row_number() OVER (ORDER BY source_id) - 1",
    "fiber_type": "'APOGEE'",
    "twomass_pts_key": "source_id",
    "sky_brightness_mode": "'bright'",
    "ra": "ra",
    "decl": "decl",
    "h_mag": "h_m",
    "can_offset": "false",
    "n_exposures": "1",
    "priority": "5",
    "active": "true",
    "observe_from_mjd": "60735",
    "observe_until_mjd": "60746",
    "observed": "false",
    "added_on": "'2025-03-01'",
}

COMPLETED_SUBMISSION = f"""
    SELECT {", ".join(f"({_COMPLETED_COLUMN_EXPRS.get(name, 'NULL')})::{data_type} AS {name}" for name, data_type in SUBMISSION_SCHEMA.items())}
    FROM survey_sources WHERE survey = 'twomass' AND ra IS NOT NULL AND decl IS NOT NULL"""

_HAS_VALID_MAGNITUDES = " AND ".join(
    f"phot_{band}_mean_mag > 0 AND phot_{band}_mean_mag < 30"
    for band in ("g", "bp", "rp")
)

STARS_WITH_KNOWN_H = f"""
    WITH links AS (FROM catalog_links WHERE best AND version_id = 31)
    SELECT source_id, source_id % 5 = 0 AS is_test,
           (SELECT arg_min(t.h_m, t.source_id)
            FROM links a JOIN links b USING (catalogid)
            JOIN survey_sources t ON t.survey = b.origin AND t.source_id = b.source_id
            WHERE a.origin = 'gaia' AND a.source_id = s.source_id AND b.origin = 'twomass' AND t.h_m > 0 AND t.h_m < 30
           ) AS h_known
    FROM survey_sources s WHERE survey = 'gaia' AND {_HAS_VALID_MAGNITUDES}"""

_DETECTIONS = "(SELECT survey, source_id, ra, decl FROM survey_sources WHERE survey IN ('twomass', 'optical'))"

LABELLED_CANDIDATES = f"""
    SELECT survey, source_id, catalogid, distance,
           EXISTS (FROM catalog_links l WHERE best AND version_id = 31 AND l.origin = p.survey
                                          AND l.source_id = p.source_id AND l.catalogid = p.catalogid) AS is_match,
           row_number() OVER (PARTITION BY survey, source_id ORDER BY distance, catalogid) = 1 AS is_nearest,
           source_id % 5 = 0 AS is_test
    FROM {pairs_within_radius_sql(_DETECTIONS, CURRENT_OBJECTS, 3)} p"""
