"""Determine which requests still need observing, based on the observatories' exposure log.

The log is the largest table and is skewed: one monitored object can account for many log rows and many requests.
Requests start on integer MJDs, so the log is pre-aggregated to one count per object, site and day, and requests
are reduced to distinct start days. This bounds the rows per object on both sides of the join by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
)

from skyqueue.functions.sphere import valid_position
from skyqueue.functions.values import case_when, is_finite
from skyqueue.operators.skew import join_skewed, top_per_key
from skyqueue.operators.submissions import DEFAULT_PRIORITY
from skyqueue.runtime import materialize, materialize_with_size
from skyqueue.settings import INSTRUMENTS

OBJECT_SITE_KEY = ("catalogid", "observatory")
JULIAN_DATE_OF_MJD_ZERO = 2_400_000.5

LISTED_STATUSES = ("marked_observed", "zero_priority", "not_started", "ready")
URGENCY_COLUMNS = (
    "field_pk",
    "field_id",
    "fiber_type",
    "priority",
    "observed",
    "observe_until_mjd",
)


def is_live(night: int | str) -> Column:
    """True if the request is active and has not expired by ``night``, an MJD or a column name."""
    return expr(
        f"active AND (observe_until_mjd IS NULL OR observe_until_mjd >= {night})"
    )


def _hold_conditions(night: int | str) -> list[tuple[str, str]]:
    return [
        ("marked_observed", "observed"),
        ("zero_priority", "priority = 0"),
        ("not_started", f"observe_from_mjd > {night}"),
    ]


def is_on_hold(night: int | str) -> Column:
    """True if the request is marked as observed, has zero priority or starts after ``night``."""
    return case_when(_hold_conditions(night)).isNotNull()


def get_valid_exposures(
    exposure_log: DataFrame, epoch_offset: float = 0.0
) -> DataFrame:
    """Return log rows with a non-null ``catalogid`` and a finite epoch, adding a ``day`` column.

    ``epoch > mjd`` is equivalent to ``day > mjd`` for any integer MJD. If the log uses Julian dates,
    pass ``JULIAN_DATE_OF_MJD_ZERO`` as ``epoch_offset``.
    """
    exposures = exposure_log.filter(col("catalogid").isNotNull() & is_finite("epoch"))
    if epoch_offset:
        exposures = exposures.withColumn("epoch", col("epoch") - epoch_offset)
    return exposures.withColumn("day", ceil("epoch"))


def _with_exposure_counts(
    pairs: DataFrame,
    exposures: DataFrame,
    count_exprs: dict[str, Column],
    extra_columns: Sequence[str],
) -> DataFrame:
    """Return each pair's parameters and ``extra_columns``, with named exposure counts after ``observe_from_mjd``."""
    join_keys = [*OBJECT_SITE_KEY, "observe_from_mjd"]
    requests = materialize_with_size(
        pairs.select(
            *dict.fromkeys(["target_id", *join_keys, "n_exposures", *extra_columns])
        )
    )
    daily_counts = (
        requests.narrow_down(exposures, "catalogid")
        .groupBy(*OBJECT_SITE_KEY, "day")
        .agg(*(count_expr.alias(name) for name, count_expr in count_exprs.items()))
    )
    total_counts = (
        join_skewed(
            daily_counts, requests.lookup.select(*join_keys).distinct(), OBJECT_SITE_KEY
        )
        .filter("day > observe_from_mjd")
        .groupBy(*join_keys)
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    return join_skewed(requests.rows, total_counts, join_keys, "left").fillna(
        0, list(count_exprs)
    )


def join_linked_objects(requests: DataFrame, linked_objects: DataFrame) -> DataFrame:
    """Return one row per request and linked object, replacing the submitted ``catalogid`` with the object's."""
    return join_skewed(linked_objects, requests.drop("catalogid"), "target_id")


def filter_incomplete_pairs(
    pairs: DataFrame, exposures: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the request-object pairs whose ``n_exposures`` exceeds ``n_done`` at their assigned observatory.

    Only the ids, the observatory, the request parameters and ``extra_columns`` are retained from ``pairs``.
    """
    return _with_exposure_counts(
        pairs, exposures, {"n_done": count("*")}, extra_columns
    ).filter("n_exposures > n_done")


def diff_nightly_lists(
    pairs: DataFrame, exposures: DataFrame, tonight: int, since: datetime
) -> DataFrame:
    """Return the pairs added to or removed from the list after ``since``; ``pairs`` must be those live at that time.

    Both lists are computed in a single pass over the log.
    """
    cutoff = lit(since)
    count_exprs = {
        "n_done": count("*"),
        "n_done_then": count_if(col("logged_at") <= cutoff),
    }
    existed_at_cutoff = coalesce(col("added_date") <= cutoff, lit(True))
    compared = _with_exposure_counts(
        pairs, exposures, count_exprs, ["active", "observe_until_mjd", "added_date"]
    ).withColumns(
        {
            "listed_now": is_live(tonight) & expr("n_exposures > n_done"),
            "listed_then": existed_at_cutoff & expr("n_exposures > n_done_then"),
        }
    )
    change_kind = case_when(
        [("added", "listed_now"), ("expired", f"observe_until_mjd < {tonight}")],
        "completed",
    )
    return compared.filter("listed_now <> listed_then").select(
        "target_id", *OBJECT_SITE_KEY, change_kind.alias("change_kind")
    )


def compute_target_statuses(
    targets: DataFrame,
    metadata: DataFrame,
    linked_objects: DataFrame,
    eligible_pairs: DataFrame,
    tonight: int,
) -> DataFrame:
    """Assign each stored target a status explaining why it is or is not on tonight's list."""
    eligibility = (
        linked_objects.selectExpr("target_id", "false AS wanted")
        .unionByName(eligible_pairs.selectExpr("target_id", "true AS wanted"))
        .groupBy("target_id")
        .agg(bool_or("wanted").alias("wanted"))
    )
    status = case_when(
        [
            ("no_metadata", "has_metadata IS NULL"),
            ("inactive", "active IS NOT TRUE"),
            ("expired", f"observe_until_mjd < {tonight}"),
            ("bad_position", ~valid_position()),
            ("unlinked", "wanted IS NULL"),
            ("no_request", "n_exposures IS NULL"),
            ("complete", "NOT wanted"),
            *_hold_conditions(tonight),
        ],
        otherwise="ready",
    )
    return (
        targets.join(
            metadata.withColumn("has_metadata", lit(True)), "target_id", "left"
        )
        .join(eligibility, "target_id", "left")
        .select("target_id", status.alias("status"))
        .withColumn("listed", expr(f"status IN {LISTED_STATUSES}"))
    )


def get_most_urgent_per_field(
    eligible_pairs: DataFrame, tonight: int, limit: int = 3
) -> DataFrame:
    """Return the top ``limit`` targets per field and instrument, by highest priority and then earliest expiry.

    ``eligible_pairs`` must include ``URGENCY_COLUMNS``.
    """
    group_keys = ["field_pk", "fiber_type"]
    candidates = materialize(
        eligible_pairs.fillna({"priority": DEFAULT_PRIORITY})
        .filter(
            expr(f"fiber_type IN {INSTRUMENTS} AND priority > 0") & ~is_on_hold(tonight)
        )
        .select(
            *group_keys,
            "field_id",
            "observatory",
            "target_id",
            "priority",
            "observe_until_mjd",
        )
        .distinct()
    )
    urgency_order = [desc("priority"), asc_nulls_last("observe_until_mjd"), "target_id"]
    candidate_counts = candidates.groupBy(*group_keys).agg(
        count("*").alias("n_candidates")
    )
    return (
        top_per_key(candidates, group_keys, urgency_order, limit)
        .join(candidate_counts, group_keys)
        .select(
            *group_keys,
            "place",
            "field_id",
            "observatory",
            "target_id",
            "priority",
            "n_candidates",
        )
    )
