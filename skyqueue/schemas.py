"""Table schemas, as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

SUBMISSION_SCHEMA: Schema = {
    "target_id": "bigint",
    "program": "string",
    "fiber_type": "string",
    "catalogid": "bigint",
    "identity_id": "bigint",
    "gaia_dr3_source_id": "bigint",
    "twomass_pts_key": "bigint",
    "sky_brightness_mode": "string",
    "ra": "double",
    "decl": "double",
    "pmra": "float",
    "pmdec": "float",
    "epoch": "float",
    "parallax": "float",
    "lambda_eff": "float",
    "u_mag": "float",
    "g_mag": "float",
    "r_mag": "float",
    "i_mag": "float",
    "z_mag": "float",
    "optical_prov": "string",
    "gaia_bp_mag": "float",
    "gaia_rp_mag": "float",
    "gaia_g_mag": "float",
    "h_mag": "float",
    "delta_ra": "float",
    "delta_dec": "float",
    "can_offset": "boolean",
    "inertial": "boolean",
    "n_exposures": "smallint",
    "priority": "smallint",
    "active": "boolean",
    "observe_from_mjd": "int",
    "observe_until_mjd": "int",
    "observed": "boolean",
    "added_on": "date",
}

MAGNITUDE_COLUMNS = tuple(name for name in SUBMISSION_SCHEMA if name.endswith("_mag"))

# The columns that define a target are immutable once stored; a resubmission can update its observing metadata.
IMMUTABLE_COLUMNS = (
    "program",
    "fiber_type",
    "catalogid",
    "identity_id",
    "gaia_dr3_source_id",
    "twomass_pts_key",
    "ra",
    "decl",
    "pmra",
    "pmdec",
    "epoch",
    "parallax",
)
METADATA_COLUMNS = tuple(
    name for name in SUBMISSION_SCHEMA if name not in ("target_id", *IMMUTABLE_COLUMNS)
)


def _select_submission_fields(*names: str) -> dict[str, str]:
    return {name: SUBMISSION_SCHEMA[name] for name in names}


ARCHIVED_SUBMISSION_SCHEMA: Schema = {
    "row_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
    **SUBMISSION_SCHEMA,
}
TARGET_SCHEMA: Schema = {
    **_select_submission_fields("target_id", *IMMUTABLE_COLUMNS),
    "added_date": "timestamp",
}
METADATA_SCHEMA: Schema = {
    **_select_submission_fields("target_id", *METADATA_COLUMNS),
    "last_modified_date": "timestamp",
}
QUARANTINE_SCHEMA: Schema = {
    "row_id": "bigint",
    "file_name": "string",
    **SUBMISSION_SCHEMA,
    "failed_rule": "int",
    "reason": "string",
}

CATALOG_SCHEMA: Schema = {
    "catalogid": "bigint",
    "iauname": "string",
    **_select_submission_fields("ra", "decl", "pmra", "pmdec", "parallax"),
    "lead_table": "string",
    "version_id": "int",
}

LINK_SCHEMA: Schema = {
    "catalogid": "bigint",
    "origin": "string",
    "source_id": "bigint",
    "version_id": "smallint",
    "distance": "float",
    "best": "boolean",
    "plan_id": "string",
    "added_by_phase": "smallint",
}

MATCH: Schema = {
    "target_id": "bigint",
    **{
        name: dtype
        for name, dtype in LINK_SCHEMA.items()
        if name not in ("origin", "source_id")
    },
}

SURVEY_BANDS = (
    "phot_g_mean_mag",
    "phot_bp_mean_mag",
    "phot_rp_mean_mag",
    "j_m",
    "h_m",
    "k_m",
    "psfmag_u",
    "psfmag_g",
    "psfmag_r",
    "psfmag_i",
    "psfmag_z",
)

SURVEY_SOURCE: Schema = {
    "source_id": "bigint",
    "survey": "string",
    **dict.fromkeys(("ra", "decl", "pmra", "pmdec", "parallax"), "double"),
    **dict.fromkeys(SURVEY_BANDS, "float"),
}

IDENTITY: Schema = {
    "identity_id": "bigint",
    "catalogid21": "bigint",
    "catalogid25": "bigint",
    "catalogid31": "bigint",
    "ra": "double",
    "decl": "double",
    "last_updated": "date",
}

FLAT_IDENTITY: Schema = {
    "identity_id": "bigint",
    "version_id": "smallint",
    "catalogid": "bigint",
    "ra_identity": "double",
    "decl_identity": "double",
    "ra_catalogid": "double",
    "decl_catalogid": "double",
    "n_associated": "int",
    "id_rank": "int",
    "pk": "bigint",
}

FIBER_ASSIGNMENT: Schema = {
    "pk": "bigint",
    "observatory": "string",
    "configuration_id": "bigint",
    "epoch": "double",
    "logged_at": "timestamp",
    "positioner_id": "smallint",
    "catalogid": "bigint",
    "xfocal": "float",
    "yfocal": "float",
    "collided": "boolean",
    "replaced": "boolean",
}

FIELD: Schema = {
    "pk": "bigint",
    "field_id": "bigint",
    "racen": "double",
    "deccen": "double",
    "position_angle": "float",
    "observatory": "string",
    "plan_name": "string",
    "scheduling": "boolean",
}

DESIGN_MODE: Schema = {
    "design_mode": "string",
    "boss_bright_limit_targets_min": "array<double>",
    "boss_bright_limit_targets_max": "array<double>",
    "apogee_bright_limit_targets_min": "array<double>",
    "apogee_bright_limit_targets_max": "array<double>",
    "boss_sky_neighbors_targets": "array<double>",
    "apogee_sky_neighbors_targets": "array<double>",
}

FIBER_OPTICS: Schema = {
    **dict.fromkeys(("observatory", "fiber_type", "lunation"), "string"),
    **dict.fromkeys(("fiber_diameter", "seeing_fwhm", "beta", "margin_mag"), "double"),
}

MASK: Schema = {"pixel": "bigint", "design_mode": "string", "fiber_type": "string"}

CARTON: Schema = {
    "carton_pk": "int",
    "carton": "string",
    "plan_name": "string",
    "run_on": "date",
}

CARTON_TARGET: Schema = {
    "target_pk": "bigint",
    **_select_submission_fields(
        "catalogid", "ra", "decl", "pmra", "pmdec", "epoch", "parallax"
    ),
}

CARTON_MEMBER: Schema = {
    "member_pk": "bigint",
    "carton_pk": "int",
    "target_pk": "bigint",
    "target_id": "bigint",
    "run_no": "int",
    "instrument_pk": "int",
    "priority": "int",
    **_select_submission_fields(
        "lambda_eff", "delta_ra", "delta_dec", "inertial", "can_offset"
    ),
}

CARTON_MAGNITUDE: Schema = {
    "member_pk": "bigint",
    **_select_submission_fields(
        "optical_prov", "g_mag", "r_mag", "i_mag", "z_mag", "h_mag"
    ),
    **_select_submission_fields("gaia_bp_mag", "gaia_rp_mag", "gaia_g_mag"),
}

# A nightly export has these columns, followed by its brightness flags.
NIGHTLY_TARGET: Schema = {
    **_select_submission_fields(
        "target_id", "fiber_type", "catalogid", "identity_id", "program"
    ),
    **_select_submission_fields("ra", "decl", "pmra", "pmdec", "epoch"),
    **_select_submission_fields(
        "g_mag",
        "r_mag",
        "i_mag",
        "z_mag",
        "h_mag",
        "gaia_g_mag",
        "gaia_bp_mag",
        "gaia_rp_mag",
    ),
    **_select_submission_fields(
        "optical_prov",
        "delta_ra",
        "delta_dec",
        "can_offset",
        "inertial",
        "sky_brightness_mode",
    ),
    "n_exposures": "int",
    **_select_submission_fields("observe_from_mjd", "observe_until_mjd"),
    "field_id": "bigint",
    "field_ra": "double",
    "field_dec": "double",
    "observatory": "string",
    "field_separation": "double",
}

# An export by design mode has these columns instead of the flags.
DESIGN_MODE_RESULT: Schema = {
    "night": "int",
    "n_done": "bigint",
    "design_mode": "string",
    "offset_arcsec": "double",
    "mag_lim_valid": "boolean",
    "bn_valid": "boolean",
}

SUBMISSION_MATCH: Schema = {
    **dict.fromkeys(("row_id", "target_id", "matched_catalogid"), "bigint"),
    "distance": "double",
    "n_candidates": "int",
}

SUBMISSION_QUALITY: Schema = {
    "received_day": "date",
    "program": "string",
    **dict.fromkeys(("n_rows", "n_invalid", "n_undated", "n_stale"), "bigint"),
}

NIGHTLY_EXPOSURES: Schema = {
    "observatory": "string",
    "night": "int",
    **dict.fromkeys(("n_rows", "n_idle", "n_collided", "n_replaced"), "bigint"),
    **dict.fromkeys(("first_epoch", "last_epoch"), "double"),
}

REQUEST_PROGRESS: Schema = {
    **_select_submission_fields("target_id", "catalogid"),
    "observatory": "string",
    "n_done": "bigint",
    "last_epoch": "double",
    "completed_epoch": "double",
    "complete": "boolean",
    "n_exposures": "smallint",
    "earliest": "array<double>",
}

TABLES: Mapping[str, Schema] = {
    "submissions": ARCHIVED_SUBMISSION_SCHEMA,
    "inbox_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "stored_targets": TARGET_SCHEMA,
    "stored_metadata": METADATA_SCHEMA,
    "sky_catalog": CATALOG_SCHEMA,
    "survey_sources": SURVEY_SOURCE,
    "catalog_links": LINK_SCHEMA,
    "identities": IDENTITY,
    "flat_identities": FLAT_IDENTITY,
    "fiber_assignments": FIBER_ASSIGNMENT,
    "bright_masks": MASK,
    "sky_fields": FIELD,
    "design_modes": DESIGN_MODE,
    "fiber_optics": FIBER_OPTICS,
    "quarantine": QUARANTINE_SCHEMA,
    "removed_metadata": {**METADATA_SCHEMA, "reason": "string"},
    "removed_links": {**LINK_SCHEMA, "reason": "string", "n_copies": "bigint"},
    "matches": MATCH,
    "cartons": CARTON,
    "carton_targets": CARTON_TARGET,
    "carton_members": CARTON_MEMBER,
    "carton_magnitudes": CARTON_MAGNITUDE,
    "leading_versions": {
        "target_id": "bigint",
        "added_on": "date",
        "row_id": "bigint",
        "file_name": "string",
    },
    "submission_matches": SUBMISSION_MATCH,
    "submission_quality": SUBMISSION_QUALITY,
    "nightly_exposures": NIGHTLY_EXPOSURES,
    "request_progress": REQUEST_PROGRESS,
}

# Key columns of the tables that support upserts.
UPSERT_KEYS = {
    "stored_metadata": ("target_id",),
    "submission_quality": ("received_day", "program"),
    "nightly_exposures": ("observatory", "night"),
    "request_progress": ("target_id", "catalogid", "observatory"),
}

# Required input tables. Treating a missing one as empty would silently disable a check or a match.
INPUT_TABLES = (
    "submissions",
    "inbox_lines",
    "sky_catalog",
    "survey_sources",
    "fiber_assignments",
    "bright_masks",
    "sky_fields",
    "design_modes",
    "fiber_optics",
)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
