"""DuckDB reference SQL for the intake queries, run against views named after the tables."""

from skyqueue.queries.sphere_sql import valid_position_sql
from skyqueue.schemas import MAGNITUDE_COLUMNS, SUBMISSION_SCHEMA

SUBMISSION_COLUMNS = ", ".join(SUBMISSION_SCHEMA)
_NO_MAGNITUDE = " AND ".join(f"{name} IS NULL" for name in MAGNITUDE_COLUMNS)

IS_VALID = f"""coalesce(
    target_id IS NOT NULL AND n_exposures IS NOT NULL AND active IS NOT NULL AND can_offset IS NOT NULL
    AND NOT ({_NO_MAGNITUDE}) AND {valid_position_sql()}
    AND fiber_type IN ('APOGEE', 'BOSS') AND sky_brightness_mode IN ('bright', 'dark', 'either'), false)"""


def accepted_batch_sql(relation: str, tie_break: str = "row_id DESC") -> str:
    return f"""(
        SELECT * REPLACE (
            coalesce(inertial, false) AS inertial, coalesce(observed, false) AS observed,
            coalesce(optical_prov, '') AS optical_prov, coalesce(priority, 5)::SMALLINT AS priority,
            coalesce(delta_ra, 0) AS delta_ra, coalesce(delta_dec, 0) AS delta_dec,
            coalesce(observe_from_mjd, 60736) AS observe_from_mjd)
        FROM (FROM {relation} WHERE {IS_VALID}
              QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY added_on DESC NULLS LAST, {tie_break}) = 1))"""


def failed_rules_sql(unique_key: str) -> str:
    """Build SQL listing the rules each submission violates, checking for duplicates on ``unique_key``."""
    return f"""(
        SELECT row_id, file_name, list_distinct([
            if(count(*) OVER (PARTITION BY {unique_key}) > 1, 2, NULL),
            if(target_id IS NULL, 3, NULL),
            if(sky_brightness_mode IS NULL, 4, NULL),
            if(ra IS NULL OR decl IS NULL, 5, NULL),
            if({valid_position_sql("coalesce(ra, 0)", "coalesce(decl, 0)")}, NULL, 6),
            if(n_exposures IS NULL, 7, NULL),
            if(active IS NULL, 8, NULL),
            if({_NO_MAGNITUDE}, 9, NULL),
            if(fiber_type IN ('APOGEE', 'BOSS'), NULL, 10),
            if(can_offset IS NULL, 11, NULL),
            if(sky_brightness_mode NOT IN ('bright', 'dark', 'either'), 12, NULL)]) AS rules
        FROM submissions)"""


ACCEPTED_BATCH = accepted_batch_sql("submissions")

ACCEPTED_SUBMISSIONS = f"SELECT {SUBMISSION_COLUMNS} FROM {ACCEPTED_BATCH}"

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'

INBOX_RECORDS = f"""(
    SELECT file_name, fields, first_value(fields) OVER lines AS header, row_number() OVER lines = 1 AS is_header
    FROM (SELECT *, if(regexp_full_match(line, '{_CSV_FIELD}(,{_CSV_FIELD})*'),
                       [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
                        FOR f IN regexp_extract_all(line || ',', '({_CSV_FIELD}),', 1)], NULL) AS fields
          FROM inbox_lines WHERE line <> '')
    WINDOW lines AS (PARTITION BY file_name ORDER BY line_no))"""

_TYPE_PATTERNS = {
    **dict.fromkeys(("smallint", "int", "bigint"), r"[-+]?\d+"),
    **dict.fromkeys(("float", "double"), r"(?i)nan|[-+]?(\d+\.?\d*|\.\d+)(e[-+]?\d+)?"),
    "boolean": "(?i)true|false",
    "date": r"\d\d\d\d-\d\d-\d\d",
}


def inbox_field_sql(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


_HAS_TYPE_MISMATCH = " OR ".join(
    f"(NOT regexp_full_match({inbox_field_sql(name)}, '{_TYPE_PATTERNS[dtype]}')"
    f" OR ({inbox_field_sql(name)} IS NOT NULL AND try_cast({inbox_field_sql(name)} AS {dtype}) IS NULL))"
    for name, dtype in SUBMISSION_SCHEMA.items()
    if dtype != "string"
)
_HAS_EACH_COLUMN_ONCE = " AND ".join(
    f"len([h FOR h IN header IF h = '{name}']) = 1" for name in SUBMISSION_SCHEMA
)

INBOX_FILE_STATUSES = f"""
    SELECT file_name,
           CASE WHEN NOT ends_with(file_name, '.csv') THEN 'bad_suffix'
                WHEN bool_or(is_header AND {_HAS_EACH_COLUMN_ONCE}) IS NOT TRUE THEN 'bad_header'
                WHEN bool_or(len(fields) IS DISTINCT FROM len(header)) THEN 'bad_record'
                WHEN bool_or(NOT is_header AND ({_HAS_TYPE_MISMATCH})) THEN 'bad_value'
                ELSE 'ok' END AS status,
           count(*) FILTER (NOT is_header) AS n_records
    FROM (SELECT DISTINCT file_name FROM inbox_lines) LEFT JOIN {INBOX_RECORDS} USING (file_name)
    GROUP BY file_name"""

REMOVAL_REASONS = """
    SELECT row_id, target_id, fiber_type, reason IS NULL AS kept, reason
    FROM (SELECT *, CASE WHEN ra IS NULL OR decl IS NULL THEN 'null_position'
                         WHEN sky_brightness_mode IS NULL THEN 'null_mode'
                         WHEN upper(fiber_type) IN ('BOSS', 'APOGEE') THEN NULL
                         ELSE 'bad_fiber_type' END AS reason
          FROM submissions)"""

LATEST_SUBMISSIONS = f"""
    SELECT row_id, {SUBMISSION_COLUMNS}, count(*) OVER (PARTITION BY target_id) AS n_versions
    FROM submissions
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY added_on DESC NULLS LAST, row_id DESC) = 1"""

RULE_VIOLATIONS = f"""
    SELECT rule_no::INT AS rule_no, count(row_id) AS n_rows, count(DISTINCT file_name) AS n_files,
           min(row_id) AS first_row_id
    FROM range(2, 13) r(rule_no)
    LEFT JOIN (SELECT *, unnest(rules) AS rule_no FROM {failed_rules_sql("target_id")}) USING (rule_no)
    GROUP BY ALL"""

RULE_WARNINGS = """
    SELECT row_id, unnest(list_distinct([
               if(list_count([u_mag, g_mag, r_mag, i_mag, z_mag]) NOT IN (0, 5), 'partial_ugriz', NULL),
               if((pmra IS NOT NULL OR pmdec IS NOT NULL) AND epoch IS NULL, 'motion_without_epoch', NULL),
               if(priority < 0 OR priority > 10, 'priority_out_of_range', NULL),
               if(observed IS NULL, 'null_observed', NULL),
               if(added_on IS NULL, 'null_added_on', NULL)])) AS warning,
           target_id, file_name
    FROM submissions"""

VERSION_HISTORY = """
    WITH daily AS (
        SELECT *, [priority, n_exposures, active::INT, observe_from_mjd, observe_until_mjd] AS terms
        FROM submissions WHERE target_id IS NOT NULL AND added_on IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY target_id, added_on)
    ), changes AS (
        FROM daily QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY target_id ORDER BY added_on)
    )
    SELECT target_id, (row_number() OVER dates)::INT AS version_no, added_on AS valid_from,
           lead(added_on) OVER dates AS valid_to, priority, n_exposures, active, observe_from_mjd, observe_until_mjd
    FROM changes WINDOW dates AS (PARTITION BY target_id ORDER BY added_on)"""
