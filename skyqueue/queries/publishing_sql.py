"""DuckDB reference SQL for the carton and identity queries. View names match the table names."""

from skyqueue.queries.matching_sql import BEST_TARGET_LINKS


def representative_targets_sql(condition: str = "true") -> str:
    return f"""(
        SELECT c.catalogid, c.ra, c.decl, c.pmra, c.pmdec, c.parallax, t.fiber_type, m.*
        FROM {BEST_TARGET_LINKS} l
        JOIN sky_catalog c USING (catalogid) JOIN stored_targets t USING (target_id) JOIN stored_metadata m
          USING (target_id)
        WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY c.catalogid ORDER BY priority DESC NULLS LAST, m.target_id) = 1)"""


PUBLISHED_CARTON = f"""
    SELECT catalogid, target_id, row_number() OVER (ORDER BY catalogid) AS target_pk, target_pk AS member_pk,
           'opportunity' AS carton, '1.1.0' AS plan_name, ra, decl, pmra, pmdec, parallax,
           CASE fiber_type WHEN 'BOSS' THEN 0 WHEN 'APOGEE' THEN 1 END AS instrument_pk, priority::INT AS priority,
           lambda_eff, delta_ra, delta_dec, inertial, can_offset, optical_prov,
           g_mag, r_mag, i_mag, z_mag, h_mag, gaia_bp_mag, gaia_rp_mag, gaia_g_mag
    FROM {representative_targets_sql()}"""

EXTENDED_CARTON = f"""
    WITH runs AS (
        FROM (SELECT *, 1 AS run_no FROM {representative_targets_sql("added_date < TIMESTAMPTZ '2024-11-01 00:00:00+00'")}
              UNION ALL SELECT *, 2 FROM {representative_targets_sql()})
        QUALIFY run_no = min(run_no) OVER (PARTITION BY catalogid))
    SELECT catalogid, target_id, priority::INT AS priority, run_no,
           row_number() OVER (ORDER BY run_no, catalogid) AS target_pk, target_pk AS member_pk
    FROM runs"""

CROSS_VERSION_PAIRS = f"""
    SELECT n.catalogid AS catalogid31, o.version_id AS old_version_id, o.catalogid AS old_catalogid,
           count(DISTINCT (origin, source_id)) AS n_sources
    FROM catalog_links n JOIN catalog_links o USING (origin, source_id)
    WHERE origin <> 'target' AND n.best AND o.best AND n.version_id = 31 AND o.version_id IN (21, 25)
      AND o.catalogid IS NOT NULL AND n.catalogid IN (SELECT catalogid FROM {BEST_TARGET_LINKS})
    GROUP BY ALL"""

NEW_IDENTITIES = f"""
    WITH pairs AS MATERIALIZED ({CROSS_VERSION_PAIRS})
    SELECT row_number() OVER (ORDER BY catalogid, p25.old_catalogid, p21.old_catalogid)
               + (SELECT greatest(max(identity_id), 299999999) FROM identities) AS identity_id,
           p21.old_catalogid AS catalogid21, p25.old_catalogid AS catalogid25, catalogid AS catalogid31, ra, decl,
           DATE '2025-03-01' AS last_updated
    FROM sky_catalog c
    LEFT JOIN pairs p21 ON p21.catalogid31 = catalogid AND p21.old_version_id = 21
    LEFT JOIN pairs p25 ON p25.catalogid31 = catalogid AND p25.old_version_id = 25
    WHERE catalogid IN (SELECT catalogid FROM {BEST_TARGET_LINKS})
      AND NOT EXISTS (FROM identities i WHERE i.catalogid31 = c.catalogid)"""

IDENTITY_CATALOG_IDS = """(
    FROM (SELECT *, unnest([21, 25, 31])::SMALLINT AS version_id,
                 unnest([catalogid21, catalogid25, catalogid31]) AS catalogid FROM identities)
    WHERE catalogid IS NOT NULL)"""

FLAT_IDENTITIES = f"""
    SELECT identity_id, h.version_id, catalogid, h.ra AS ra_identity, h.decl AS decl_identity,
           c.ra AS ra_catalogid, c.decl AS decl_catalogid,
           (count(DISTINCT identity_id) OVER (PARTITION BY catalogid))::INT AS n_associated,
           (dense_rank() OVER (PARTITION BY catalogid ORDER BY identity_id))::INT AS id_rank,
           ((3 * identity_id::HUGEINT + list_position([21, 25, 31], h.version_id) - 1 + {5 * 2**63}) % {2**64}
            - {2**63})::BIGINT AS pk
    FROM {IDENTITY_CATALOG_IDS} h LEFT JOIN sky_catalog c USING (catalogid)"""

IDENTITY_DELTA = f"""
    SELECT i.*, count(f.pk)::INT AS n_flat, (count(*) FILTER (n_associated > 1))::INT AS n_shared
    FROM identities i LEFT JOIN ({FLAT_IDENTITIES}) f USING (identity_id)
    WHERE last_updated = DATE '2025-02-28'
    GROUP BY ALL"""

IDENTITY_BACKUPS = f"""
    SELECT 'sandbox_identity_stacked_20250301' AS backup_name, count(*) AS n_rows, count(*) AS n_identities,
           max(identity_id) AS max_identity_id, max(greatest(catalogid21, catalogid25, catalogid31)) AS max_catalogid,
           0::BIGINT AS n_differing
    FROM identities
    UNION ALL
    SELECT 'sandbox_identity_flat_20250301', count(*), count(DISTINCT identity_id), max(identity_id), max(catalogid), 0
    FROM {IDENTITY_CATALOG_IDS}"""

ID_FAMILIES = f"""
    WITH RECURSIVE holdings AS MATERIALIZED (
        SELECT 'link ' || origin AS kind, source_id AS holder, catalogid FROM catalog_links
        WHERE origin <> 'target' AND best AND catalogid IS NOT NULL AND source_id IS NOT NULL
        UNION SELECT 'identity', identity_id, catalogid FROM {IDENTITY_CATALOG_IDS}
    ), ties AS MATERIALIZED (
        SELECT DISTINCT a.catalogid, b.catalogid AS relative FROM holdings a JOIN holdings b USING (kind, holder)
    ), reach(catalogid, relative) AS (
        FROM ties UNION SELECT r.catalogid, t.relative FROM reach r JOIN ties t ON t.catalogid = r.relative)
    SELECT catalogid, min(relative) AS family_id, count(*) AS family_size FROM reach GROUP BY catalogid"""
