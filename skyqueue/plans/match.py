"""The cross-match job: link the unmatched targets and add catalogue rows for the new objects."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from skyqueue.operators.crossmatch import (
    build_link_rows,
    match_targets,
    build_new_catalog_rows,
    find_unmatched_targets,
)
from skyqueue.operators.links import filter_target_links
from skyqueue.runtime import SizedFrame, materialize_with_metrics, run_concurrently
from skyqueue.settings import MatchPlan
from skyqueue.sources.tables import TableStore

logger = logging.getLogger(__name__)


class MatchResult(NamedTuple):
    links: DataFrame
    n_links: int


def crossmatch(
    store: TableStore,
    plan: MatchPlan = MatchPlan(),
    dry_run: bool = False,
    candidates: SizedFrame | None = None,
) -> MatchResult:
    """Link every unmatched target and return the new links. A dry run writes nothing to the store.

    If given, ``candidates`` must include every target that may be unmatched; only these are joined to the links.

    Matching updates two tables, and neither write order is safe on its own: if the new objects were written
    without their links, a restart would match the targets to them by position. The full result is therefore
    staged in the ``matches`` table as a write-ahead log, which each run replays first to complete the previous run.
    """
    if not dry_run:
        _apply_recorded_matches(store)
    targets = store.read("stored_targets")
    links = store.read("catalog_links")
    target_links = filter_target_links(links)
    if candidates is not None:
        targets = candidates.narrow_down(targets, "target_id")
        target_links = candidates.prune(target_links, "target_id")
    reference_tables = map(store.read, ("identities", "survey_sources", "sky_catalog"))
    matches = match_targets(
        find_unmatched_targets(targets, target_links), links, *reference_tables, plan
    )
    if dry_run:
        return MatchResult(*materialize_with_metrics(matches, count("*")))
    n_links = store.table("matches").replace(matches)
    _apply_recorded_matches(store)
    logger.info("Added %d links", n_links)
    return MatchResult(store.read("matches"), n_links)


def _apply_recorded_matches(store: TableStore) -> None:
    staging_table = store.table("matches")
    for part in staging_table.parts():
        matches = staging_table.read([part])
        label = f"match{part.number}"
        new_objects = build_new_catalog_rows(matches, store.read("stored_targets"))
        run_concurrently(
            store.spark,
            partial(store.table("sky_catalog").append, new_objects, label),
            partial(
                store.table("catalog_links").append, build_link_rows(matches), label
            ),
        )
