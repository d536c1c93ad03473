"""Load submissions into the registry: validate, deduplicate, screen, insert and upsert."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, lit

from skyqueue.errors import ValidationError
from skyqueue.frames import align_to_schema, upsert
from skyqueue.functions.nights import MICROSECONDS_PER_DAY
from skyqueue.operators import registry
from skyqueue.operators.brightness import screen_requests
from skyqueue.operators.conform import conform
from skyqueue.operators.fields import with_nearest_field
from skyqueue.operators.light_loss import STANDARD_CURVES, OffsetCurves
from skyqueue.operators.rules import filter_invalid_rows, removal_reason
from skyqueue.operators.submissions import (
    build_accepted_batch,
    normalize_labels,
    replay_daily_loads,
)
from skyqueue.runtime import (
    SizedFrame,
    materialize,
    materialize_with_metrics,
    materialize_with_size,
    run_concurrently,
)
from skyqueue.schemas import QUARANTINE_SCHEMA
from skyqueue.settings import FIELD_PLAN, Clock
from skyqueue.sources.tables import TableStore

logger = logging.getLogger(__name__)

ScreeningMode = Literal["off", "discard", "error"]


@dataclass(frozen=True)
class LoadOptions:
    """Options for validating and loading submissions.

    ``strict`` rejects the whole batch on an invalid row instead of quarantining the row; with ``prefilter``,
    rows missing a position, mode or instrument are still only quarantined. ``screening`` controls how
    over-bright targets are handled. If ``update_existing`` is false, stored targets keep their metadata.
    ``normalize`` fixes case and extra whitespace in labels. If the offset ``curves`` vary by setup,
    each target is screened at the observatory of its nearest field in ``field_plan``.
    """

    strict: bool = False
    prefilter: bool = False
    screening: ScreeningMode = "discard"
    update_existing: bool = True
    normalize: bool = False
    curves: OffsetCurves = STANDARD_CURVES
    field_plan: str | None = FIELD_PLAN


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load, and its accepted batch with the brightness check results."""

    n_invalid: int
    n_discarded: int
    n_new: int
    screened: DataFrame = field(repr=False, compare=False)

    @property
    def loaded(self) -> DataFrame:
        return self.screened.filter("NOT discarded")


def split_valid_and_invalid(
    submissions: DataFrame, clock: Clock, options: LoadOptions = LoadOptions()
) -> tuple[DataFrame, DataFrame]:
    """Split submissions into the accepted batch and the invalid rows to quarantine."""
    if options.normalize:
        submissions = normalize_labels(submissions)
    invalid = filter_invalid_rows(submissions)
    fatal_rows = (
        invalid.filter(removal_reason().isNull()) if options.prefilter else invalid
    )
    if options.strict and (
        violation_counts := fatal_rows.groupBy("failed_rule", "reason")
        .count()
        .collect()
    ):
        rule, reason, count = min(violation_counts)
        raise ValidationError(f"{count} submissions break rule {rule} ({reason})")
    return build_accepted_batch(submissions, clock.tonight), align_to_schema(
        invalid, QUARANTINE_SCHEMA
    )


def screen_batch(
    store: TableStore,
    batch: DataFrame,
    clock: Clock,
    options: LoadOptions = LoadOptions(),
) -> tuple[DataFrame, int]:
    """Return the batch with its materialized brightness check results, and the number of targets to discard."""
    if options.screening == "off":
        return (
            batch.withColumn("discarded", lit(False)).withColumn(
                "n_magnitude_failures", lit(0)
            ),
            0,
        )
    if options.curves.by_setup or not options.curves.default:
        batch = with_nearest_field(batch, store.read("sky_fields"), options.field_plan)
    screened = screen_requests(
        batch,
        store.read("design_modes"),
        store.read("bright_masks"),
        clock.year,
        options.curves,
    )
    screened, n_discarded = materialize_with_metrics(screened, count_if("discarded"))
    if n_discarded and options.screening == "error":
        raise ValidationError(
            f"{n_discarded} targets are too bright or too close to a bright neighbour"
        )
    return screened, n_discarded


def build_discarded_rows(screened: DataFrame) -> DataFrame:
    """Build quarantine rows for the targets discarded by screening."""
    reason = expr("if(n_magnitude_failures > 0, 'magnitude_limit', 'bright_neighbour')")
    return align_to_schema(
        screened.filter("discarded").withColumn("reason", reason), QUARANTINE_SCHEMA
    )


def write_batch(
    store: TableStore, batch: SizedFrame, clock: Clock, update_existing: bool
) -> int:
    """Insert the new targets of an accepted batch, upsert its metadata and return the number inserted.

    Metadata is written first. If the job fails between the two writes, the next run still treats the targets
    as new and completes the load.
    """
    targets = store.table("stored_targets")
    metadata = store.table("stored_metadata")
    existing_targets = batch.prune(targets.read(), "target_id")
    timestamped = registry.with_provenance(
        batch.rows, added=lit(clock.now), modified=lit(clock.now)
    )
    new_targets = registry.filter_new_targets(timestamped, existing_targets)
    updates = batch.subset(
        registry.select_metadata_columns(
            timestamped if update_existing else new_targets
        )
    )

    def upsert_metadata() -> None:
        metadata.replace(
            upsert(metadata.read(), updates.rows, updates.keys("target_id"))
        )

    run_concurrently(
        store.spark,
        upsert_metadata,
        lambda: _warn_of_ignored_changes(batch.rows, existing_targets),
    )
    return targets.append(registry.select_target_columns(new_targets))


def _warn_of_ignored_changes(batch: DataFrame, stored: DataFrame) -> None:
    if counts := sorted(
        registry.find_ignored_changes(batch, stored)
        .groupBy("column_name")
        .count()
        .collect()
    ):
        summary = ", ".join(f"{column} ({count})" for column, count in counts)
        logger.warning(
            "Ignoring changes to columns that are fixed once a target is stored: %s",
            summary,
        )


def _warn_of_orphaned_metadata(targets: DataFrame, metadata: DataFrame) -> None:
    _, n_orphans = run_concurrently(
        metadata.sparkSession,
        lambda: registry.require_primary_key(metadata, "target_id", "stored_metadata"),
        registry.filter_new_targets(metadata, targets).count,
    )
    if n_orphans:
        logger.warning("%d metadata rows have no target", n_orphans)


def load_submissions(
    store: TableStore,
    submissions: DataFrame,
    clock: Clock,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Load a DataFrame of submissions idempotently. Nothing is written if the batch is rejected.

    Each run reprocesses its full input, so its rejected rows overwrite the quarantine table.
    """
    batch, invalid = split_valid_and_invalid(conform(submissions), clock, options)
    accepted = materialize_with_size(batch)
    screened, n_discarded = screen_batch(store, accepted.rows, clock, options)
    rows_to_load = screened.filter("NOT discarded")
    n_rejected, n_new = run_concurrently(
        store.spark,
        lambda: store.table("quarantine").replace(
            invalid.unionByName(build_discarded_rows(screened))
        ),
        lambda: write_batch(
            store, accepted.subset(rows_to_load), clock, options.update_existing
        ),
    )
    _warn_of_orphaned_metadata(
        store.read("stored_targets"), store.read("stored_metadata")
    )
    report = LoadReport(
        n_invalid=n_rejected - n_discarded,
        n_discarded=n_discarded,
        n_new=n_new,
        screened=screened,
    )
    logger.info("Loaded submissions: %s", report)
    return report


def read_registry(store: TableStore, orphans: bool = False) -> DataFrame:
    """Return every target with its metadata, if any. ``is_new`` flags targets not in the store's base tables.

    If ``orphans`` is true, also include metadata rows that have no target.
    """
    targets = store.table("stored_targets").read_marking_new("is_new")
    return targets.join(
        store.read("stored_metadata"), "target_id", "full" if orphans else "left"
    )


def rebuild_registry(store: TableStore, archive: DataFrame) -> DataFrame:
    """Overwrite the registry by replaying the archive as daily loads, and return the resulting requests."""

    def end_of_day(date_col: str) -> Column:
        return expr(
            f"timestamp_micros((unix_date({date_col}) + 1) * {MICROSECONDS_PER_DAY} - 1)"
        )

    replayed = replay_daily_loads(archive)
    replayed = materialize(
        registry.with_provenance(
            replayed, added=end_of_day("first_day"), modified=end_of_day("last_day")
        )
    )
    run_concurrently(
        store.spark,
        lambda: store.table("stored_targets").replace(
            registry.select_target_columns(replayed)
        ),
        lambda: store.table("stored_metadata").replace(
            registry.select_metadata_columns(replayed)
        ),
    )
    return replayed
