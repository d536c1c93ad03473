"""Deduplicate submissions to the latest version of each request."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    lower,
    row_number,
    trim,
    unix_date,
    upper,
)

from skyqueue.errors import ValidationError
from skyqueue.frames import align_to_schema
from skyqueue.functions.nights import utc_date
from skyqueue.operators.numbering import number_rows
from skyqueue.operators.rules import filter_valid_rows
from skyqueue.operators.skew import first_per_key
from skyqueue.schemas import IMMUTABLE_COLUMNS, METADATA_COLUMNS, SUBMISSION_SCHEMA
from skyqueue.settings import UNIX_EPOCH_MJD, Clock

DEFAULT_PRIORITY = 5

# Default values for nulls in these columns. A null observe_from_mjd defaults to tonight.
DEFAULTS = {
    "optical_prov": "",
    "delta_ra": 0.0,
    "delta_dec": 0.0,
    "inertial": False,
    "n_exposures": 1,
    "priority": DEFAULT_PRIORITY,
    "active": True,
    "observed": False,
}

OBSERVING_PARAMETERS = (
    "priority",
    "n_exposures",
    "active",
    "observe_from_mjd",
    "observe_until_mjd",
)


def get_recency_columns(submissions: DataFrame) -> list[str]:
    """Return the columns that sort a request's versions from oldest to latest, with nulls first.

    Ties on ``added_on`` are broken by the highest ``row_id``. Rows read directly from files have no ``row_id``,
    so the file name and then the column values break ties, making the result independent of read order.
    """
    input_columns = submissions.columns
    tiebreakers = (
        ["row_id"]
        if "row_id" in input_columns
        else [
            name for name in ("file_name", *SUBMISSION_SCHEMA) if name in input_columns
        ]
    )
    return list(dict.fromkeys(["added_on", *tiebreakers]))


def get_latest_versions(submissions: DataFrame) -> DataFrame:
    """Return the latest row per ``target_id``. Rows with a null id are treated as one target."""
    return first_per_key(
        submissions,
        ["target_id"],
        [desc(name) for name in get_recency_columns(submissions)],
    )


def get_latest_with_version_count(submissions: DataFrame) -> DataFrame:
    """Like :func:`get_latest_versions`, but add each target's row count as ``n_versions`` in a single aggregation."""
    recency_sql = ", ".join(get_recency_columns(submissions))
    return (
        submissions.selectExpr(
            "target_id", f"struct({recency_sql}) AS recency", "struct(*) AS version"
        )
        .groupBy("target_id")
        .agg(expr("max_by(version, recency) AS latest"), expr("count(*) AS n_versions"))
        .select("latest.*", "n_versions")
    )


def fill_defaults(submissions: DataFrame, tonight: int | Column) -> DataFrame:
    """Replace nulls with default values. NaN values are preserved."""
    defaults = {**DEFAULTS, "observe_from_mjd": tonight}
    return submissions.withColumns(
        {
            name: coalesce(name, lit(value).cast(SUBMISSION_SCHEMA[name]))
            for name, value in defaults.items()
        }
    )


def normalize_labels(submissions: DataFrame) -> DataFrame:
    """Trim spaces and normalize case in ``fiber_type`` and ``sky_brightness_mode``."""
    return submissions.withColumns(
        {
            "fiber_type": upper(trim("fiber_type")),
            "sky_brightness_mode": lower(trim("sky_brightness_mode")),
        }
    )


def build_accepted_batch(submissions: DataFrame, tonight: int) -> DataFrame:
    """Build the batch to load: each target's latest valid row, with defaults filled."""
    return fill_defaults(get_latest_versions(filter_valid_rows(submissions)), tonight)


def sort_submissions(submissions: DataFrame) -> DataFrame:
    """Sort rows in the order used for writing submission files."""
    return submissions.orderBy("added_on", "target_id")


def complete_submission(
    targets: DataFrame, clock: Clock, overrides: Mapping[str, Any] | None = None
) -> DataFrame:
    """Build a submission from a list of positions by adding missing columns with default values.

    Existing columns are preserved, including nulls. If ``target_id`` is missing, ids are assigned from 0,
    ordered by the input columns.
    """
    input_columns = targets.columns
    if not {"ra", "decl"} <= set(input_columns):
        raise ValidationError("A list of targets needs the columns ra and decl")
    defaults = {
        "fiber_type": "APOGEE",
        "sky_brightness_mode": "bright",
        "can_offset": False,
        "n_exposures": 1,
        "priority": DEFAULT_PRIORITY,
        "active": True,
        "observe_from_mjd": clock.tonight - 1,
        "observe_until_mjd": clock.tonight + 10,
        "observed": False,
        "added_on": clock.today,
        **(overrides or {}),
    }
    if "target_id" not in input_columns:
        targets = number_rows(targets, input_columns, "target_id", start=0).rows
    missing_columns = {
        name: lit(value)
        for name, value in defaults.items()
        if name not in input_columns
    }
    return align_to_schema(targets.withColumns(missing_columns), SUBMISSION_SCHEMA)


def build_version_history(submissions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each request's observing parameters.

    Rows are first deduplicated by target and date, so each window partition has at most one row per day,
    regardless of how often the target was resubmitted.
    """
    parameters_sql = ", ".join(OBSERVING_PARAMETERS)
    daily_latest = (
        submissions.filter("target_id IS NOT NULL AND added_on IS NOT NULL")
        .groupBy("target_id", "added_on")
        .agg(expr(f"max_by(struct({parameters_sql}), row_id) AS terms"))
    )
    date_window = Window.partitionBy("target_id").orderBy("added_on")
    changes = daily_latest.withColumn(
        "previous", lag("terms").over(date_window)
    ).filter("NOT (terms <=> previous)")
    return changes.select(
        "target_id",
        row_number().over(date_window).alias("version_no"),
        col("added_on").alias("valid_from"),
        lead("added_on").over(date_window).alias("valid_to"),
        "terms.*",
    )


def replay_daily_loads(archive: DataFrame) -> DataFrame:
    """Compute each request's final state as if a load ran at the end of every UTC day, without looping over days.

    Immutable columns come from the latest version on the target's ``first_day``. Metadata comes from the latest
    version overall, ``metadata_row_id``, which arrived on ``last_day``. ``n_updates`` counts the days after
    ``first_day`` on which the latest version changed.
    """
    daily_latest = (
        filter_valid_rows(archive)
        .groupBy("target_id", utc_date("received_at").alias("day"))
        .agg(
            expr("max(struct(added_on, row_id)) AS recency"),
            expr(
                f"max_by(struct({', '.join(IMMUTABLE_COLUMNS)}), struct(added_on, row_id)) AS fixed"
            ),
            expr(
                f"max_by(struct({', '.join(METADATA_COLUMNS)}), struct(added_on, row_id)) AS metadata"
            ),
        )
    )
    running_window = (
        Window.partitionBy("target_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    applied_versions = daily_latest.withColumn(
        "best_so_far", F.max("recency").over(running_window)
    ).filter("recency = best_so_far")
    final_state = applied_versions.groupBy("target_id").agg(
        expr("min_by(fixed, day) AS fixed"),
        expr("max_by(metadata, day) AS metadata"),
        expr("min(day) AS first_day"),
        expr("max(day) AS last_day"),
        expr("max_by(recency.row_id, day) AS metadata_row_id"),
        expr("count(*) - 1 AS n_updates"),
    )
    next_night_mjd = unix_date("last_day") + UNIX_EPOCH_MJD + 1
    return fill_defaults(
        final_state.select("*", "fixed.*", "metadata.*").drop("fixed", "metadata"),
        next_night_mjd,
    )
