"""DuckDB reference SQL for the nightly and log queries, run against views named after the tables."""

from skyqueue.queries.brightness_sql import BRIGHTNESS_FLAGS, STORED_REQUESTS
from skyqueue.queries.matching_sql import BEST_TARGET_LINKS
from skyqueue.queries.publishing_sql import IDENTITY_CATALOG_IDS
from skyqueue.queries.sky_sql import nearest_field_sql
from skyqueue.queries.sphere_sql import valid_position_sql
from skyqueue.schemas import NIGHTLY_TARGET

_LINKED_OBJECTS = """(SELECT DISTINCT source_id AS target_id, catalogid
              FROM catalog_links SEMI JOIN sky_catalog USING (catalogid) WHERE origin = 'target')"""
_PAIRS = f"(FROM (SELECT * EXCLUDE (catalogid) FROM {STORED_REQUESTS}) JOIN {_LINKED_OBJECTS} USING (target_id))"
_PAIRS_WITH_FIELDS = f"(FROM {_PAIRS} JOIN {nearest_field_sql()} USING (target_id))"


def _eligible_pairs_sql(
    night: int = 60736, target_filter: str = "true", log_filter: str = "true"
) -> str:
    return f"""(
        FROM (SELECT *, (SELECT count(*) FROM fiber_assignments a
                         WHERE a.catalogid = p.catalogid AND a.observatory = p.observatory
                           AND isfinite(a.epoch) AND a.epoch > p.observe_from_mjd AND {log_filter}) AS n_done
              FROM {_PAIRS_WITH_FIELDS} p WHERE active AND coalesce(observe_until_mjd >= {night}, true) AND {target_filter})
        WHERE n_exposures > n_done)"""


ELIGIBLE_TARGETS = f"""
    SELECT target_id, catalogid, field_id, observatory, field_separation, n_exposures::INT AS n_exposures, n_done
    FROM {_eligible_pairs_sql()}"""

NIGHTLY_EXPORTS = f"""
    FROM (SELECT {", ".join(f"{name}::{dtype} AS {name}" for name, dtype in NIGHTLY_TARGET.items())} FROM {_eligible_pairs_sql()})
    JOIN ({BRIGHTNESS_FLAGS}) USING (target_id)
    WHERE observatory IN ('APO', 'LCO')"""

STRICT_NIGHTLY_EXPORTS = f"""
    FROM ({NIGHTLY_EXPORTS})
    SEMI JOIN (SELECT source_id AS target_id, catalogid FROM catalog_links WHERE origin = 'target' AND best)
      USING (target_id, catalogid)
    ANTI JOIN (FROM stored_metadata WHERE observed OR priority = 0 OR observe_from_mjd > 60736) USING (target_id)"""

TARGET_STATUSES = f"""
    WITH eligible AS MATERIALIZED (SELECT DISTINCT target_id FROM {_eligible_pairs_sql()})
    SELECT t.target_id,
           CASE WHEN m.target_id IS NULL THEN 'no_metadata'
                WHEN active IS NOT TRUE THEN 'inactive'
                WHEN observe_until_mjd < 60736 THEN 'expired'
                WHEN NOT {valid_position_sql()} THEN 'bad_position'
                WHEN NOT EXISTS (FROM {_LINKED_OBJECTS} l WHERE l.target_id = t.target_id) THEN 'unlinked'
                WHEN n_exposures IS NULL THEN 'no_request'
                WHEN e.target_id IS NULL THEN 'complete'
                WHEN observed THEN 'marked_observed'
                WHEN priority = 0 THEN 'zero_priority'
                WHEN observe_from_mjd > 60736 THEN 'not_started' ELSE 'ready' END AS status,
           e.target_id IS NOT NULL AS listed
    FROM stored_targets t
    LEFT JOIN stored_metadata m ON m.target_id = t.target_id LEFT JOIN eligible e ON e.target_id = t.target_id"""

MOST_URGENT_PER_FIELD = f"""
    WITH candidates AS (
        SELECT DISTINCT field_pk, fiber_type, field_id, observatory, target_id, observe_until_mjd,
                        coalesce(priority, 5)::SMALLINT AS priority
        FROM {_eligible_pairs_sql()}
        WHERE fiber_type IN ('BOSS', 'APOGEE') AND observed IS NOT TRUE AND coalesce(observe_from_mjd <= 60736, true))
    SELECT field_pk, fiber_type,
           (row_number() OVER (PARTITION BY field_pk, fiber_type
                               ORDER BY priority DESC, observe_until_mjd NULLS LAST, target_id))::INT AS place,
           field_id, observatory, target_id, priority, count(*) OVER (PARTITION BY field_pk, fiber_type) AS n_candidates
    FROM candidates WHERE priority > 0 QUALIFY place <= 3"""

_LAST_WEEK = "TIMESTAMPTZ '2025-02-22 20:00:00+00'"

LIST_CHANGES = f"""
    SELECT target_id, catalogid, observatory,
           CASE WHEN o.n_done IS NULL THEN 'added' WHEN o.observe_until_mjd < 60736 THEN 'expired'
                ELSE 'completed' END AS change_kind
    FROM {_eligible_pairs_sql(60729, f"coalesce(added_date <= {_LAST_WEEK}, true)", f"logged_at <= {_LAST_WEEK}")} o
    FULL JOIN {_eligible_pairs_sql()} n USING (target_id, catalogid, observatory)
    WHERE o.n_done IS NULL OR n.n_done IS NULL"""

OBSERVATION_HISTORY = f"""
    SELECT target_id, catalogid, observatory,
           coalesce(list(a.epoch ORDER BY a.epoch) FILTER (a.epoch IS NOT NULL), []) AS epochs,
           count(a.epoch) AS n_epochs, max(a.epoch) AS last_epoch,
           count(*) FILTER (a.epoch > observe_from_mjd) AS n_done
    FROM (SELECT *, unnest(['APO', 'LCO']) AS observatory FROM {_PAIRS})
    LEFT JOIN (FROM fiber_assignments WHERE isfinite(epoch)) a USING (catalogid, observatory)
    GROUP BY ALL"""

LOG_WITH_NIGHTS = """(
    SELECT *, (CASE observatory WHEN 'APO' THEN 0.3 ELSE 0.4 END)::DOUBLE AS rollover,
           floor(epoch + rollover)::INT AS night
    FROM fiber_assignments WHERE observatory IN ('APO', 'LCO') AND isfinite(epoch) AND epoch BETWEEN 0 AND 100000)"""

HISTORY_BY_NIGHT = f"""
    SELECT target_id, catalogid, observatory, night, count(*) AS n_epochs, min(a.epoch) AS first_epoch,
           max(a.epoch) AS last_epoch, count(*) FILTER (a.epoch > observe_from_mjd) AS n_done
    FROM {_PAIRS} JOIN {LOG_WITH_NIGHTS} a USING (catalogid) GROUP BY ALL"""

LOGGING_DELAYS = f"""
    SELECT observatory, night, count(*) AS n_rows, count(DISTINCT configuration_id) AS n_configurations,
           count(*) FILTER (logged_night > night) AS n_late, max(logged_night - night) AS max_delay_nights
    FROM (SELECT *, floor(40587 + epoch_us(logged_at) / 86400e6 + rollover)::INT AS logged_night FROM {LOG_WITH_NIGHTS})
    GROUP BY ALL"""

NIGHTLY_BACKLOG = f"""
    WITH nights AS (SELECT unnest(['APO', 'LCO']) AS observatory, n::INT AS night FROM range(60371, 60737) r(n)),
    pairs AS MATERIALIZED (FROM {_PAIRS_WITH_FIELDS} WHERE active),
    open_pairs AS (
        SELECT observatory, night,
               n_exposures - (SELECT count(*) FROM fiber_assignments a
                              WHERE a.catalogid = p.catalogid AND a.observatory = p.observatory
                                AND a.epoch > p.observe_from_mjd AND a.epoch < night) AS wanted
        FROM pairs p JOIN nights USING (observatory)
        WHERE observe_from_mjd <= night AND coalesce(observe_until_mjd >= night, true))
    SELECT observatory, night, count(wanted) AS n_waiting, coalesce(sum(wanted), 0)::BIGINT AS exposures_left
    FROM nights LEFT JOIN (FROM open_pairs WHERE wanted > 0) USING (observatory, night) GROUP BY ALL"""

PROGRAM_COMPLETION = f"""
    WITH targets AS (
        SELECT r.target_id, coalesce(program, '') AS program, n_exposures, observe_until_mjd,
               count(a.pk) AS n_done, min(a.epoch - observe_from_mjd) AS wait
        FROM {STORED_REQUESTS} r
        LEFT JOIN {BEST_TARGET_LINKS} l USING (target_id)
        LEFT JOIN (FROM fiber_assignments WHERE isfinite(epoch)) a
          ON a.catalogid = l.catalogid AND a.epoch > observe_from_mjd
        WHERE observe_from_mjd IS NOT NULL AND n_exposures > 0 GROUP BY ALL)
    SELECT program, count(*) AS n_targets, count(*) FILTER (n_done > 0) AS n_started,
           count(*) FILTER (n_done >= n_exposures) AS n_complete,
           count(*) FILTER (n_done < n_exposures AND observe_until_mjd < 60736) AS n_expired,
           median(wait) AS median_wait_days
    FROM targets GROUP BY program"""

IDENTITY_EXPOSURES = f"""
    SELECT identity_id, count(*) AS n_rows, count(*) FILTER (catalogid IS DISTINCT FROM catalogid31) AS n_under_old_ids,
           count(DISTINCT observatory)::INT AS n_observatories,
           min(epoch) FILTER (isfinite(epoch)) AS first_epoch, max(epoch) FILTER (isfinite(epoch)) AS last_epoch
    FROM (SELECT DISTINCT identity_id, catalogid31, catalogid FROM {IDENTITY_CATALOG_IDS}) JOIN fiber_assignments USING (catalogid)
    GROUP BY identity_id"""

EXACT_OBJECTS_PER_MONTH = """
    SELECT coalesce(observatory, 'all') AS observatory, coalesce(month, 'all') AS log_month, count(*) AS n_rows,
           count(DISTINCT catalogid) AS n_objects
    FROM (SELECT *, strftime(make_timestamp(epoch_us(logged_at)), '%Y-%m') AS month FROM fiber_assignments
          WHERE catalogid IS NOT NULL AND observatory IN ('APO', 'LCO')) log
    GROUP BY CUBE (log.observatory, log.month)"""

EXACT_ROWS_PER_OBJECT = """
    SELECT observatory, catalogid, count(*) AS n_rows,
           (sum(count(*)) OVER (PARTITION BY observatory))::BIGINT AS n_total
    FROM fiber_assignments WHERE catalogid IS NOT NULL GROUP BY observatory, catalogid"""
