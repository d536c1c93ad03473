"""Queries for publishing cartons and maintaining persistent identities."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyqueue.frames import union_by_name
from skyqueue.operators import identities as identity_rules
from skyqueue.operators.links import get_matched_objects
from skyqueue.plans.identities import assign_identities, export_delta, extend_flat_table
from skyqueue.plans.publish import publish, read_published_rows
from skyqueue.plans.transfer import back_up, identity_backup_report
from skyqueue.queries.snapshot import AS_OF, read_tables, create_working_copy
from skyqueue.schemas import CARTON_MAGNITUDE
from skyqueue.settings import Carton, Clock
from skyqueue.sources.tables import read_table

FIRST_PUBLICATION = Clock(datetime(2024, 11, 1, tzinfo=timezone.utc))
YESTERDAY = AS_OF.today - timedelta(days=1)


def publish_carton(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, carton: Carton = Carton()
) -> DataFrame:
    """Publish the matched targets as a carton and return the join of its four tables."""
    store = create_working_copy(spark, data_dir)
    publish(store, clock, carton)
    return read_published_rows(store).selectExpr(
        *("catalogid", "target_id", "target_pk", "member_pk", "carton", "plan_name"),
        *("ra", "decl", "pmra", "pmdec", "parallax"),
        *(
            "instrument_pk",
            "priority",
            "lambda_eff",
            "delta_ra",
            "delta_dec",
            "inertial",
            "can_offset",
        ),
        *(name for name in CARTON_MAGNITUDE if name != "member_pk"),
    )


def extend_carton(
    spark: SparkSession,
    data_dir: str,
    initial_clock: Clock = FIRST_PUBLICATION,
    clock: Clock = AS_OF,
) -> DataFrame:
    """Publish targets added before ``initial_clock``, then append the rest, leaving existing rows unchanged."""
    store = create_working_copy(spark, data_dir)
    publish(
        store,
        initial_clock,
        targets=store.read("stored_targets").filter(
            col("added_date") < initial_clock.now
        ),
    )
    publish(store, clock)
    return read_published_rows(store).select(
        "catalogid", "target_id", "priority", "run_no", "target_pk", "member_pk"
    )


def cross_version_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map objects matched to targets to their IDs in earlier catalogue versions."""
    links = read_table(spark, data_dir, "catalog_links")
    return identity_rules.find_prior_version_ids(get_matched_objects(links), links)


def update_identities(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Assign a persistent identity to each matched object without one and return the new identities."""
    store = create_working_copy(spark, data_dir)
    assign_identities(store, clock)
    return store.table("identities").read_written()


def flatten_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table that maps each catalogue ID to its persistent identities."""
    store = create_working_copy(spark, data_dir)
    extend_flat_table(store)
    return store.read("flat_identities")


def export_identity_delta(
    spark: SparkSession,
    data_dir: str,
    day: date = YESTERDAY,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export one day's identities and flat rows to CSV and return the identities with flat row counts."""
    store = create_working_copy(spark, data_dir)
    delta = export_delta(
        store, day, output_dir or f"{store.folder}/identity_deltas/{day}", overwrite
    )
    return identity_rules.with_flat_counts(delta.stacked.read(), delta.flat.read())


def backup_identity_tables(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Back up both identity tables to CSV and verify that the backups can be restored."""
    store = create_working_copy(spark, data_dir)
    extend_flat_table(store)
    restored = back_up(store, f"{store.folder}/backups", suffix=f"{clock.today:%Y%m%d}")
    return union_by_name(
        [
            identity_backup_report(name, row_counts)
            for name, row_counts in restored.items()
        ]
    )


def catalog_id_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue IDs linked across versions into connected components to reveal blends and splits."""
    return identity_rules.group_connected_ids(
        *read_tables(spark, data_dir, "catalog_links", "identities")
    )
