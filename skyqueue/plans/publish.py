"""Publish the matched targets as a carton, stored in four append-only tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from skyqueue.frames import create_literal_df
from skyqueue.operators.carton import select_carton
from skyqueue.operators.numbering import get_max_value, number_rows
from skyqueue.operators.skew import join_incremental
from skyqueue.runtime import SizedFrame, run_concurrently
from skyqueue.schemas import CARTON, CARTON_MAGNITUDE
from skyqueue.settings import Carton, Clock
from skyqueue.sources.tables import TableStore

logger = logging.getLogger(__name__)


def _get_or_create_carton_key(store: TableStore, carton: Carton, clock: Clock) -> int:
    """Return the carton's primary key, inserting its row if it does not exist."""
    table = store.table("cartons")
    cartons = table.read()
    if existing := cartons.filter(
        (col("carton") == carton.name) & (col("plan_name") == carton.plan_name)
    ).first():
        return existing.carton_pk
    carton_pk = get_max_value(cartons, "carton_pk", default=0) + 1
    table.append(
        create_literal_df(
            store.spark,
            [(carton_pk, carton.name, carton.plan_name, clock.today)],
            CARTON,
        )
    )
    return carton_pk


def publish(
    store: TableStore,
    clock: Clock,
    carton: Carton = Carton(),
    targets: DataFrame | None = None,
    objects: SizedFrame | None = None,
) -> int:
    """Append the matched objects that are not yet in the carton, and return the number appended.

    ``targets`` restricts the candidates to a subset of the stored targets. If given, ``objects`` must include every
    object that may be missing. Published rows and keys are immutable. Only missing rows are appended, parent tables
    first, so the job can be restarted at any point.
    """
    carton_targets, members, magnitudes = (
        store.table(f"carton_{name}") for name in ("targets", "members", "magnitudes")
    )
    carton_pk = _get_or_create_carton_key(store, carton, clock)
    target_keys, all_members = (
        carton_targets.read().select("target_pk", "catalogid"),
        members.read(),
    )
    carton_members = all_members.filter(col("carton_pk") == carton_pk)
    max_target_pk, max_member_pk, max_run_no, max_magnitude_member_pk = (
        run_concurrently(
            store.spark,
            lambda: get_max_value(target_keys, "target_pk", default=0),
            lambda: get_max_value(all_members, "member_pk", default=0),
            lambda: get_max_value(carton_members, "run_no", default=0),
            lambda: get_max_value(magnitudes.read(), "member_pk", default=0),
        )
    )

    metadata, links = store.read("stored_metadata"), store.read("catalog_links")
    if objects is not None:
        links, target_keys = (
            objects.narrow_down(table, "catalogid") for table in (links, target_keys)
        )
    selection = select_carton(
        store.read("stored_targets") if targets is None else targets,
        metadata,
        links,
        store.read("sky_catalog"),
        published=join_incremental(
            target_keys, carton_members.select("target_pk"), "target_pk", "left_semi"
        ),
    )
    new_members = number_rows(
        selection.join(target_keys, "catalogid", "left"), ["catalogid"], "number"
    )
    if new_members.n_rows:
        with_keys = new_members.rows.withColumns(
            {
                "is_new_target": expr("target_pk IS NULL"),
                "target_pk": expr(f"coalesce(target_pk, {max_target_pk} + number)"),
                "member_pk": expr(f"{max_member_pk} + number"),
                "carton_pk": lit(carton_pk),
                "run_no": lit(max_run_no + 1),
            }
        )
        carton_targets.append(with_keys.filter("is_new_target"))
        members.append(with_keys)

    without_magnitudes = (
        members.read()
        .select("member_pk", "target_id")
        .filter(col("member_pk") > max_magnitude_member_pk)
    )
    photometry = metadata.select(
        "target_id", *(name for name in CARTON_MAGNITUDE if name != "member_pk")
    )
    magnitudes.append(
        join_incremental(without_magnitudes, photometry, "target_id", "left")
    )
    logger.info("Published %d targets in carton %s", new_members.n_rows, carton.name)
    return new_members.n_rows


def read_published_rows(store: TableStore) -> DataFrame:
    """Return one row per membership, joined to its carton, target and magnitudes."""
    return (
        store.read("carton_members")
        .join(store.read("carton_magnitudes"), "member_pk")
        .join(store.read("carton_targets"), "target_pk")
        .join(store.read("cartons"), "carton_pk")
    )
