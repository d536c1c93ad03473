"""Repair the registry: fix integrity violations in the metadata and link tables, and quarantine the removed rows."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from skyqueue.errors import IntegrityError
from skyqueue.frames import union_by_name
from skyqueue.operators.links import TARGET_ORIGIN
from skyqueue.operators.registry import find_integrity_violations
from skyqueue.operators.repair import diagnose_links, get_repaired_links, removed_links
from skyqueue.runtime import materialize, materialize_with_metrics, run_concurrently
from skyqueue.sources.tables import TableStore, Table

logger = logging.getLogger(__name__)

_UNREPAIRABLE_VIOLATION = "target_without_metadata"


class RepairReport(NamedTuple):
    """The repaired target links, and the ids of targets that have no metadata and must be resubmitted."""

    links: DataFrame
    without_metadata: DataFrame


def _quarantine_and_rewrite(
    table: Table, valid_rows: DataFrame, quarantine: Table, removed_rows: DataFrame
) -> int:
    """Quarantine the removed rows, then overwrite the table with the valid rows.

    The append is labelled with the table's latest part number, so a restart between the writes adds no duplicates.
    """
    n_removed = quarantine.append(
        removed_rows, f"after{max((part.number for part in table.parts()), default=0)}"
    )
    table.replace(valid_rows)
    return n_removed


def repair(store: TableStore) -> RepairReport:
    """Remove orphaned metadata and dangling links, merge duplicate links and resolve conflicting best links.

    Removed rows go to the ``removed_metadata`` and ``removed_links`` tables. Survey links, targets and the
    catalogue are left unchanged. The result is validated, and the repair is idempotent.
    """
    targets = store.read("stored_targets")
    catalog = store.read("sky_catalog")
    metadata = store.table("stored_metadata")
    links = store.table("catalog_links")
    valid_metadata, orphans = (
        metadata.read().join(targets, "target_id", how)
        for how in ("left_semi", "left_anti")
    )
    orphans = orphans.withColumn("reason", lit("metadata_without_target"))
    diagnosed = materialize(diagnose_links(links.read(), targets, catalog))
    repaired_links = get_repaired_links(diagnosed)
    all_links = union_by_name(
        [links.read().filter(~col("origin").eqNullSafe(TARGET_ORIGIN)), repaired_links]
    )
    removed_counts = run_concurrently(
        store.spark,
        lambda: _quarantine_and_rewrite(
            metadata, valid_metadata, store.table("removed_metadata"), orphans
        ),
        lambda: _quarantine_and_rewrite(
            links, all_links, store.table("removed_links"), removed_links(diagnosed)
        ),
    )

    violations, n_violations, unexpected_violation = materialize_with_metrics(
        find_integrity_violations(targets, metadata.read(), links.read(), catalog),
        count("*"),
        F.min(nullif("problem", lit(_UNREPAIRABLE_VIOLATION))),
    )
    if unexpected_violation:
        raise IntegrityError(
            f"The repaired registry still has the problem {unexpected_violation}"
        )
    logger.info("Removed %d metadata rows and %d distinct link rows", *removed_counts)
    if n_violations:
        logger.warning("%d targets still have no metadata", n_violations)
    return RepairReport(repaired_links, violations.select("target_id"))
