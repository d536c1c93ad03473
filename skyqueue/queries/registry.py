"""Queries for loading the registry, previewing a load and validating the result."""

from __future__ import annotations

from contextlib import nullcontext
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from skyqueue.functions.values import case_when
from skyqueue.operators import registry
from skyqueue.operators.brightness import screen_requests
from skyqueue.operators.light_loss import build_curves_from_optics
from skyqueue.operators.submissions import build_accepted_batch
from skyqueue.plans.load import (
    LoadOptions,
    load_submissions,
    rebuild_registry,
    read_registry,
)
from skyqueue.plans.repair import repair
from skyqueue.queries.snapshot import AS_OF, read_tables, create_working_copy
from skyqueue.runtime import materialize, run_concurrently
from skyqueue.schemas import SUBMISSION_SCHEMA
from skyqueue.settings import FIELD_PLAN, Clock

_STORED_COLUMNS = (*SUBMISSION_SCHEMA, "added_date", "last_modified_date")


def load_targets(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, strict: bool = False
) -> DataFrame:
    """Insert new targets, upsert the batch's metadata and return the registry with each target's load action."""
    store = create_working_copy(spark, data_dir)
    report = load_submissions(
        store,
        store.read("submissions"),
        clock,
        LoadOptions(strict=strict, screening="off"),
    )
    return registry.with_load_action(read_registry(store), report.loaded).selectExpr(
        *_STORED_COLUMNS, "action"
    )


def load_screened_by_site(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = AS_OF,
    field_plan: str = FIELD_PLAN,
    optics: DataFrame | None = None,
    screening: Literal["discard", "error"] = "discard",
) -> DataFrame:
    """Load submissions that pass screening at their observatory and return each screened target's load action.

    Offsets are derived from ``optics``, which defaults to the ``fiber_optics`` table.
    """
    store = create_working_copy(spark, data_dir)
    curves = build_curves_from_optics(
        store.read("fiber_optics") if optics is None else optics
    )
    options = LoadOptions(screening=screening, curves=curves, field_plan=field_plan)
    screened_df = load_submissions(
        store, store.read("submissions"), clock, options
    ).screened.drop("priority")
    registry_df = read_registry(store, orphans=True).select(
        "target_id", "is_new", "priority", "last_modified_date"
    )
    action = case_when(
        [("discarded", "discarded"), ("inserted", "is_new")], otherwise="updated"
    )
    return screened_df.join(registry_df, "target_id", "left").select(
        *(
            "target_id",
            "observatory",
            "n_offset_modes",
            "n_magnitude_failures",
            "n_neighbour_failures",
        ),
        *(action.alias("action"), "priority", "last_modified_date"),
    )


def insert_new_targets(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Insert only targets that are not already stored and return the inserted rows."""
    store = create_working_copy(spark, data_dir)
    load_submissions(
        store,
        store.read("submissions"),
        clock,
        LoadOptions(screening="off", update_existing=False),
    )
    inserted = store.table("stored_targets").read_written()
    return registry.join_target_metadata(
        inserted, store.read("stored_metadata")
    ).selectExpr(*_STORED_COLUMNS)


def report_ignored_changes(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Report submitted changes that a load ignores because they affect a stored target's immutable columns."""
    submissions, targets = read_tables(spark, data_dir, "submissions", "stored_targets")
    return registry.find_ignored_changes(
        build_accepted_batch(submissions, clock.tonight), targets
    )


def preview_metadata_changes(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Count the stored values in each metadata column that a load would keep, set, clear or change."""
    submissions, metadata = read_tables(
        spark, data_dir, "submissions", "stored_metadata"
    )
    return registry.count_metadata_changes(
        build_accepted_batch(submissions, clock.tonight), metadata
    )


def check_registry_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling or duplicate links, orphaned metadata and targets without metadata.

    Raises an error if either registry table violates its primary key constraint.
    """
    targets, metadata, links, catalog = read_tables(
        spark,
        data_dir,
        "stored_targets",
        "stored_metadata",
        "catalog_links",
        "sky_catalog",
    )
    run_concurrently(
        spark,
        lambda: registry.require_primary_key(targets, "target_id", "stored_targets"),
        lambda: registry.require_primary_key(metadata, "target_id", "stored_metadata"),
    )
    return registry.find_integrity_violations(targets, metadata, links, catalog)


def repair_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove orphaned metadata and dangling links, merge duplicate links and return the repaired target links."""
    repaired_links = repair(create_working_copy(spark, data_dir)).links
    return repaired_links.selectExpr(
        "source_id AS target_id",
        "catalogid",
        "version_id",
        "best",
        "n_merged",
        "demoted",
    )


def summarize_load(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Count the invalid, superseded, discarded, updated and inserted rows per file."""
    submissions, targets, design_modes, masks = read_tables(
        spark, data_dir, "submissions", "stored_targets", "design_modes", "bright_masks"
    )
    batch = materialize(build_accepted_batch(submissions, clock.tonight))
    return registry.summarize_load_by_file(
        submissions, screen_requests(batch, design_modes, masks, clock.year), targets
    )


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the registry by replaying the archive as daily loads, keeping the first position and latest metadata."""
    store = create_working_copy(spark, data_dir)
    return rebuild_registry(store, store.read("submissions")).select(
        *(
            "target_id",
            "first_day",
            "program",
            "fiber_type",
            "ra",
            "decl",
            "metadata_row_id",
        ),
        *(
            "priority",
            "n_exposures",
            "active",
            "observe_until_mjd",
            "added_on",
            "n_updates",
        ),
    )
