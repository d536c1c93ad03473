"""Nightly target lists and observation reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from skyqueue.frames import union_by_name
from skyqueue.operators import history, observing, sketches
from skyqueue.operators.light_loss import build_curves_from_optics
from skyqueue.operators.links import get_linked_objects, get_matched_pairs
from skyqueue.plans import nightly
from skyqueue.plans.layout import write_log_by_night
from skyqueue.queries.snapshot import (
    AS_OF,
    FLAG_MODES,
    read_tables,
    read_stored_requests,
    create_working_copy,
)
from skyqueue.runtime import materialize, new_scratch_path
from skyqueue.settings import OBSERVATORIES, Clock, Observatory
from skyqueue.sources.tables import TableStore, read_table

# At this time of day, LCO has rolled over to the next observing night but APO has not.
BETWEEN_ROLLOVERS = Clock(AS_OF.now.replace(hour=15))


def _get_eligible_pairs(
    store: TableStore, clock: Clock, keep: Sequence[str] = ()
) -> DataFrame:
    return nightly.get_eligible_pairs(
        store, nightly.get_requests_with_fields(store, clock.tonight), keep=keep
    )


def _export_and_read_back(
    store: TableStore,
    clock: Clock,
    observatories: Sequence[str] | None,
    options: nightly.NightlyOptions,
) -> DataFrame:
    exports = nightly.export_nightly(
        store, f"{store.folder}/exports", clock, observatories, options
    )
    return union_by_name([export.output.read() for export in exports])


def export_nightly_targets(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = AS_OF,
    observatories: Sequence[str] | None = None,
) -> DataFrame:
    """Export each observatory's incomplete targets with their field and brightness flags, and read them back."""
    return _export_and_read_back(
        create_working_copy(spark, data_dir),
        clock,
        observatories,
        nightly.NightlyOptions(flag_modes=FLAG_MODES),
    )


def strict_nightly_targets(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = AS_OF,
    observatories: Sequence[str] | None = None,
) -> DataFrame:
    """Export targets under the documented rules: best links only, and no observed, zero-priority or future requests."""
    options = nightly.NightlyOptions(best_only=True, strict=True, flag_modes=FLAG_MODES)
    return _export_and_read_back(
        create_working_copy(spark, data_dir), clock, observatories, options
    )


def export_by_site_night(
    spark: SparkSession, data_dir: str, clock: Clock = BETWEEN_ROLLOVERS
) -> DataFrame:
    """Export targets per design mode for each observatory's current night, with offsets derived from its optics."""
    store = create_working_copy(spark, data_dir)
    options = nightly.NightlyOptions(
        by_mode=True, curves=build_curves_from_optics(store.read("fiber_optics"))
    )
    return (
        _export_and_read_back(store, clock, None, options)
        .filter("design_mode IS NOT NULL")
        .select(
            *(
                "target_id",
                "catalogid",
                "design_mode",
                "observatory",
                "night",
                "field_id",
                "n_done",
            ),
            *("offset_arcsec", "mag_lim_valid", "bn_valid"),
        )
    )


def eligible_targets(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Return tonight's eligible targets with their field, observatory and completed exposure count."""
    return _get_eligible_pairs(
        create_working_copy(spark, data_dir),
        clock,
        keep=["field_id", "field_separation"],
    ).selectExpr(
        "target_id",
        "catalogid",
        "field_id",
        "observatory",
        "field_separation",
        "int(n_exposures)",
        "n_done",
    )


def explain_target_status(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Report why each stored target is included in or excluded from tonight's list."""
    store = create_working_copy(spark, data_dir)
    targets = store.read("stored_targets")
    metadata = store.read("stored_metadata")
    linked_objects = materialize(
        get_linked_objects(store.read("catalog_links"), store.read("sky_catalog"))
    )
    pairs = observing.join_linked_objects(
        nightly.get_requests_with_fields(store, clock.tonight), linked_objects
    )
    eligible = observing.filter_incomplete_pairs(
        pairs, observing.get_valid_exposures(store.read("fiber_assignments"))
    )
    return observing.compute_target_statuses(
        targets, metadata, linked_objects, eligible, clock.tonight
    )


def top_targets_per_field(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, count: int = 3
) -> DataFrame:
    """Return the top ``count`` eligible targets per field and fibre type, ranked by urgency."""
    eligible = _get_eligible_pairs(
        create_working_copy(spark, data_dir), clock, keep=observing.URGENCY_COLUMNS
    )
    return observing.get_most_urgent_per_field(eligible, clock.tonight, count)


def nightly_list_changes(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, days: int = 7
) -> DataFrame:
    """Return the targets added to or removed from the list compared with ``days`` days ago, with the reason."""
    store = create_working_copy(spark, data_dir)
    previous_clock = Clock(clock.now - timedelta(days=days))
    pairs = nightly.get_request_object_pairs(
        store, nightly.get_requests_with_fields(store, previous_clock.tonight)
    )
    exposures = observing.get_valid_exposures(store.read("fiber_assignments"))
    return observing.diff_nightly_lists(
        pairs, exposures, clock.tonight, previous_clock.now
    )


def target_observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each target's epochs per linked object and observatory, with the number that count towards its request."""
    store = create_working_copy(spark, data_dir)
    pairs = nightly.get_request_object_pairs(
        store, read_stored_requests(spark, data_dir)
    )
    return history.observation_history(
        pairs, observing.get_valid_exposures(store.read("fiber_assignments"))
    )


def target_history_by_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposures by target, linked object, observatory and night, so row size stays fixed as the log grows."""
    store = create_working_copy(spark, data_dir)
    pairs = nightly.get_request_object_pairs(
        store, read_stored_requests(spark, data_dir)
    )
    return history.history_by_night(
        pairs, observing.get_valid_exposures(store.read("fiber_assignments"))
    )


def assign_observing_nights(
    spark: SparkSession, data_dir: str, sites: Sequence[Observatory] = OBSERVATORIES
) -> DataFrame:
    """Write the fibre assignment log by observing night and report each night's logging delays."""
    log = write_log_by_night(
        read_table(spark, data_dir, "fiber_assignments"),
        new_scratch_path(spark, "log"),
        sites,
    )
    return history.logging_delays(log.filter("first_night IS NOT NULL"), sites)


def backlog_by_night(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, days: int = 365
) -> DataFrame:
    """Count pending requests per observatory and night, from ``days`` days ago through tonight."""
    store = create_working_copy(spark, data_dir)
    first_night = clock.tonight - days
    pairs = nightly.get_request_object_pairs(
        store, nightly.get_requests_with_fields(store, first_night)
    )
    exposures = observing.get_valid_exposures(store.read("fiber_assignments"))
    return history.nightly_backlog(pairs, exposures, first_night, clock.tonight)


def program_completion(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Count started, completed and expired targets per program, with the median time to first exposure."""
    links, log = read_tables(spark, data_dir, "catalog_links", "fiber_assignments")
    requests = read_stored_requests(spark, data_dir)
    return history.completion_by_program(
        requests,
        get_matched_pairs(links),
        observing.get_valid_exposures(log),
        clock.tonight,
    )


def exposures_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each identity's exposures across catalogue versions, and how many were logged under old ids."""
    return history.summarize_identity_exposures(
        *read_tables(spark, data_dir, "identities", "fiber_assignments")
    )


def approx_objects_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct objects observed at each observatory, per month and overall."""
    return sketches.estimate_objects_per_month(
        read_table(spark, data_dir, "fiber_assignments")
    )


def approx_most_observed(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: objects that account for a large share of an observatory's fibre assignments."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "fiber_assignments"), share
    )
