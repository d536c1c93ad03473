"""The end-to-end intake pipeline for request files, and the daily job that runs it.

Each stage reads the previous stage's output tables and adds only the missing rows. A failure stops the
downstream stages, and rerunning with the same clock produces the same tables as an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan

from skyqueue.functions.sphere import valid_position
from skyqueue.operators.identities import lowest_identity_per_object
from skyqueue.operators.links import (
    TARGET_ORIGIN,
    filter_best_links,
    get_min_catalogid_per_source,
    filter_target_links,
)
from skyqueue.operators.skew import join_skewed
from skyqueue.plans.identities import (
    IdentityTables,
    add_identities,
    missing_identities,
    sync_replicas,
)
from skyqueue.plans.load import LoadOptions, LoadReport, load_submissions, read_registry
from skyqueue.plans.match import crossmatch
from skyqueue.plans.nightly import Export, NightlyOptions, export_nightly
from skyqueue.plans.publish import publish
from skyqueue.runtime import materialize_with_size, run_concurrently
from skyqueue.settings import Carton, Clock, MatchPlan
from skyqueue.sources.inbox import read_submissions
from skyqueue.sources.tables import TableStore


@dataclass(frozen=True)
class IntakeOptions:
    """Options for the intake pipeline. Disabling ``match`` also disables publishing."""

    skip_bad_files: bool = True
    load: LoadOptions = LoadOptions()
    match: bool = True
    publish: bool = True
    match_plan: MatchPlan = MatchPlan()
    carton: Carton = Carton()


@dataclass(frozen=True)
class IntakeReport:
    """Results of each intake stage. ``load`` is None if there were no files."""

    skipped_files: DataFrame | None = None
    load: LoadReport | None = None
    n_links: int = 0
    n_published: int = 0
    n_identities: int = 0


@dataclass(frozen=True)
class DailyReport:
    intake: IntakeReport
    exports: Sequence[Export]
    delta_folder: str


def match_and_publish(
    store: TableStore,
    clock: Clock,
    options: IntakeOptions = IntakeOptions(),
    arrived: DataFrame | None = None,
) -> IntakeReport:
    """Cross-match the stored targets, then publish them and assign identities to their objects.

    To run incrementally after a completed run, pass the targets added since then as ``arrived``. Each stage
    then filters its table scans to those targets' ids or linked objects.
    """
    if not options.match:
        return IntakeReport()
    candidates = objects = None
    if arrived is not None:
        # Earlier runs can only have left targets with invalid positions unmatched. Check for NaN explicitly,
        # because the file statistics used for data skipping exclude it.
        invalid_targets = store.read("stored_targets").filter(
            isnan("ra") | isnan("decl") | ~valid_position()
        )
        candidates = materialize_with_size(
            arrived.select("target_id").union(invalid_targets.select("target_id"))
        )
    report = IntakeReport(
        n_links=crossmatch(store, options.match_plan, candidates=candidates).n_links
    )
    if not options.publish:
        return report
    if candidates is not None:
        links = candidates.narrow_down(
            filter_best_links(filter_target_links(store.read("catalog_links"))),
            "target_id",
        )
        objects = materialize_with_size(links.select("catalogid").distinct())
    # Compute the identities concurrently with publishing, but write them only after publishing succeeds.
    n_published, identities = run_concurrently(
        store.spark,
        lambda: publish(store, clock, options.carton, objects=objects),
        lambda: missing_identities(store, clock, objects),
    )
    return replace(
        report, n_published=n_published, n_identities=add_identities(store, identities)
    )


def process_files(
    store: TableStore,
    paths: Sequence[str],
    clock: Clock,
    options: IntakeOptions = IntakeOptions(),
) -> IntakeReport:
    """Run the intake pipeline on request files or folders. With no files, matching and publishing still run."""
    inbox = read_submissions(store.spark, paths, options.skip_bad_files)
    load_report = (
        load_submissions(store, inbox.rows, clock, options.load)
        if inbox.n_files
        else None
    )
    return replace(
        match_and_publish(store, clock, options),
        skipped_files=inbox.skipped,
        load=load_report,
    )


def run_day(
    store: TableStore,
    inbox: str,
    output_folder: str,
    clock: Clock,
    replicas: Sequence[IdentityTables] = (),
    intake: IntakeOptions = IntakeOptions(),
    nightly: NightlyOptions = NightlyOptions(),
) -> DailyReport:
    """Process the inbox, export each observatory's target list, then export and replicate the day's identities."""
    intake_report = process_files(store, [inbox], clock, intake)
    exports = export_nightly(store, f"{output_folder}/targets", clock, options=nightly)
    (delta_folder,) = sync_replicas(
        store, [clock.today], f"{output_folder}/identity_deltas", replicas
    )
    return DailyReport(intake_report, exports, delta_folder)


def build_registry_overview(store: TableStore) -> DataFrame:
    """Return each stored target with its metadata, linked object, identity and ``published`` flag."""
    objects = get_min_catalogid_per_source(
        store.read("catalog_links").filter(col("origin") == TARGET_ORIGIN)
    )
    with_identities = join_skewed(
        objects,
        lowest_identity_per_object(store.read("identities")),
        "catalogid",
        "left",
    )
    links = with_identities.selectExpr(
        "source_id AS target_id",
        "catalogid AS linked_catalogid",
        "identity_id AS linked_identity_id",
    )
    published_targets = (
        store.read("carton_members")
        .selectExpr("target_id", "true AS published")
        .distinct()
    )
    return (
        read_registry(store)
        .join(links, "target_id", "left")
        .join(published_targets, "target_id", "left")
        .fillna({"published": False})
    )
