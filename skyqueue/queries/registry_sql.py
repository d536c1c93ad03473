"""DuckDB reference SQL for the registry queries. View names match the table names."""

from skyqueue.queries.brightness_sql import screened
from skyqueue.queries.intake_sql import ACCEPTED_BATCH, IS_VALID, SUBMISSION_COLUMNS
from skyqueue.queries.sphere_sql import angular_separation_sql, valid_position_sql
from skyqueue.schemas import IMMUTABLE_COLUMNS, METADATA_COLUMNS

_NOW = "TIMESTAMPTZ '2025-03-01 20:00:00+00'"


def _with_provenance_sql(batch: str) -> str:
    return f"""(SELECT * REPLACE ('opportunity' AS optical_prov), {_NOW} AS added_date, {_NOW} AS last_modified_date
                FROM {batch})"""


def targets_after_insert_sql(batch: str, existing: str = "stored_targets") -> str:
    return f"""(FROM {existing} UNION ALL BY NAME
                SELECT target_id, {", ".join(IMMUTABLE_COLUMNS)}, added_date
                FROM {_with_provenance_sql(batch)} ANTI JOIN {existing} USING (target_id))"""


def metadata_after_upsert_sql(batch: str, existing: str = "stored_metadata") -> str:
    return f"""(FROM {existing} ANTI JOIN {batch} USING (target_id) UNION ALL BY NAME
                SELECT target_id, {", ".join(METADATA_COLUMNS)}, last_modified_date FROM {_with_provenance_sql(batch)})"""


LOAD_ACTION = """CASE WHEN target_id NOT IN (SELECT target_id FROM stored_targets) THEN 'inserted'
                      WHEN target_id IN (SELECT target_id FROM batch) THEN 'updated' ELSE 'untouched' END"""

LOADED_REGISTRY = f"""
    WITH batch AS MATERIALIZED {ACCEPTED_BATCH}
    SELECT {SUBMISSION_COLUMNS}, added_date, last_modified_date, {LOAD_ACTION} AS action
    FROM {targets_after_insert_sql("batch")} LEFT JOIN {metadata_after_upsert_sql("batch")} USING (target_id)"""

INSERTED_TARGETS = f"""
    SELECT {SUBMISSION_COLUMNS}, added_date, last_modified_date
    FROM {_with_provenance_sql(ACCEPTED_BATCH)} ANTI JOIN stored_targets USING (target_id)"""

IGNORED_CHANGES = f"WITH batch AS MATERIALIZED {ACCEPTED_BATCH}" + " UNION ALL ".join(
    f"""
    SELECT target_id, '{name}' AS column_name,
           CASE WHEN s.{name} IS NULL THEN 'set' WHEN b.{name} IS NULL THEN 'cleared' ELSE 'changed' END AS change_kind
    FROM batch b JOIN stored_targets s USING (target_id) WHERE b.{name} IS DISTINCT FROM s.{name}"""
    for name in IMMUTABLE_COLUMNS
)

METADATA_CHANGES = (
    f"WITH batch AS MATERIALIZED {_with_provenance_sql(ACCEPTED_BATCH)}"
    + " UNION ALL ".join(
        f"""
    SELECT '{name}' AS column_name,
           count(*) FILTER (b.{name} IS NOT DISTINCT FROM s.{name}) AS n_same,
           count(*) FILTER (s.{name} IS NULL AND b.{name} IS NOT NULL) AS n_set,
           count(*) FILTER (s.{name} IS NOT NULL AND b.{name} IS NULL) AS n_cleared,
           count(*) FILTER (s.{name} <> b.{name}) AS n_changed
    FROM batch b JOIN stored_metadata s USING (target_id)"""
        for name in METADATA_COLUMNS
    )
)

INTEGRITY_VIOLATIONS = """
    WITH links AS (SELECT *, source_id AS target_id FROM catalog_links
      WHERE origin = 'target' AND source_id IS NOT NULL)
    SELECT target_id, 'metadata_without_target' AS problem
    FROM stored_metadata ANTI JOIN stored_targets USING (target_id)
    UNION SELECT target_id, 'target_without_metadata' FROM stored_targets ANTI JOIN stored_metadata USING (target_id)
    UNION SELECT target_id, 'link_without_target' FROM links ANTI JOIN stored_targets USING (target_id)
    UNION SELECT target_id, 'link_without_catalogid' FROM links WHERE catalogid IS NULL
    UNION SELECT target_id, 'link_to_unknown_object' FROM links ANTI JOIN sky_catalog USING (catalogid)
          WHERE catalogid IS NOT NULL
    UNION SELECT target_id, 'repeated_link' FROM links GROUP BY target_id, catalogid, version_id HAVING count(*) > 1
    UNION SELECT target_id, 'several_best_links' FROM links WHERE best AND version_id = 31
          GROUP BY target_id HAVING count(DISTINCT catalogid) > 1"""

REPAIRED_LINKS = f"""
    WITH merged AS (
        SELECT t.target_id, l.catalogid, l.version_id, bool_or(best IS TRUE) AS was_best, count(*) AS n_merged,
               min(if({valid_position_sql("t.ra", "t.decl")} AND {valid_position_sql("c.ra", "c.decl")},
                      {angular_separation_sql("t.ra", "t.decl", "c.ra", "c.decl")}, NULL)) AS angle
        FROM catalog_links l
        JOIN stored_targets t ON t.target_id = l.source_id JOIN sky_catalog c ON c.catalogid = l.catalogid
        WHERE origin = 'target' GROUP BY ALL),
    ranked AS (
        SELECT *, (was_best AND version_id = 31) IS TRUE AS competes,
               row_number() OVER (PARTITION BY target_id, competes ORDER BY angle NULLS LAST, catalogid) AS place
        FROM merged)
    SELECT target_id, catalogid, version_id, was_best AND NOT (competes AND place > 1) AS best, n_merged,
           competes AND place > 1 AS demoted
    FROM ranked"""

LOAD_SUMMARY_BY_FILE = f"""
    WITH outcomes AS (
        SELECT file_name, CASE WHEN NOT {IS_VALID} THEN 'invalid'
                               WHEN discarded IS NULL THEN 'superseded'
                               WHEN discarded THEN 'discarded'
                               WHEN target_id IN (SELECT target_id FROM stored_targets) THEN 'updated'
                               ELSE 'inserted' END AS outcome
        FROM submissions LEFT JOIN (SELECT row_id, discarded FROM {screened(ACCEPTED_BATCH)}) USING (row_id))
    SELECT file_name, count(*) AS n_rows,
           count(*) FILTER (outcome = 'invalid') AS n_invalid,
           count(*) FILTER (outcome = 'superseded') AS n_superseded,
           count(*) FILTER (outcome = 'discarded') AS n_discarded,
           count(*) FILTER (outcome = 'updated') AS n_updated,
           count(*) FILTER (outcome = 'inserted') AS n_inserted
    FROM outcomes GROUP BY file_name"""

REPLAYED_REGISTRY = f"""
    WITH received AS (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS day FROM submissions WHERE {IS_VALID}),
    winners AS (
        SELECT loads.day AS load_day, r.*
        FROM (SELECT DISTINCT target_id, day FROM received) loads
        JOIN received r ON r.target_id = loads.target_id AND r.day <= loads.day
        QUALIFY row_number() OVER (PARTITION BY r.target_id, loads.day
          ORDER BY added_on DESC NULLS LAST, row_id DESC) = 1
    ), spans AS (
        SELECT target_id, min(load_day) AS first_day, max(load_day) AS last_day, count(DISTINCT row_id) - 1 AS n_updates
        FROM winners GROUP BY target_id)
    SELECT s.target_id, first_day, f.program, f.fiber_type, f.ra, f.decl, l.row_id AS metadata_row_id,
           coalesce(l.priority, 5)::SMALLINT AS priority, l.n_exposures, l.active, l.observe_until_mjd, l.added_on,
           n_updates
    FROM spans s
    JOIN winners f ON f.target_id = s.target_id AND f.load_day = first_day
    JOIN winners l ON l.target_id = s.target_id AND l.load_day = last_day"""

LIVE_REQUESTS = """
    SELECT target_id, program, catalogid, if(isfinite(ra), ra, NULL) AS ra, if(isfinite(decl), decl, NULL) AS decl,
           added_date, priority, observe_until_mjd, added_on
    FROM stored_targets JOIN stored_metadata USING (target_id)
    WHERE active AND coalesce(observe_until_mjd >= 60736, true)"""
