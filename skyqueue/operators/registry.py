"""The target registry: an insert-only target table and a metadata table maintained by upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from skyqueue.errors import IntegrityError
from skyqueue.frames import select_schema
from skyqueue.functions.values import classify_change, case_when
from skyqueue.operators.links import IS_BEST_CURRENT, filter_target_links
from skyqueue.operators.rules import first_failed_rule
from skyqueue.operators.skew import join_skewed
from skyqueue.schemas import (
    IMMUTABLE_COLUMNS,
    METADATA_SCHEMA,
    METADATA_COLUMNS,
    TARGET_SCHEMA,
)
from skyqueue.settings import OPTICAL_PROVENANCE

CHANGE_KINDS = ("same", "set", "cleared", "changed")


def join_target_metadata(targets: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner-join stored targets to their metadata."""
    return targets.join(metadata, "target_id")


def with_provenance(batch: DataFrame, added: Column, modified: Column) -> DataFrame:
    """Tag a batch's magnitudes as submitted values and add the audit timestamps for both tables."""
    return batch.withColumns(
        {
            "optical_prov": lit(OPTICAL_PROVENANCE),
            "added_date": added,
            "last_modified_date": modified,
        }
    )


def select_target_columns(batch: DataFrame) -> DataFrame:
    """Select the immutable target columns from a batch returned by :func:`with_provenance`."""
    return select_schema(batch, TARGET_SCHEMA)


def select_metadata_columns(batch: DataFrame) -> DataFrame:
    """Select the mutable metadata columns from a batch returned by :func:`with_provenance`."""
    return select_schema(batch, METADATA_SCHEMA)


def filter_new_targets(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the batch rows whose ``target_id`` is not stored yet."""
    return batch.join(stored.select("target_id"), "target_id", "left_anti")


def with_load_action(targets: DataFrame, loaded: DataFrame) -> DataFrame:
    """Add the load ``action``: 'inserted', 'updated' or 'untouched'. ``targets`` must have an ``is_new`` column."""
    action = case_when(
        [("inserted", "is_new"), ("updated", "_loaded")], otherwise="untouched"
    )
    flagged = targets.join(
        loaded.selectExpr("target_id", "true AS _loaded"), "target_id", "left"
    )
    return flagged.withColumn("action", action).drop("_loaded")


def _join_batch_to_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    return batch.alias("new").join(stored.alias("old"), "target_id")


def find_ignored_changes(batch: DataFrame, targets: DataFrame) -> DataFrame:
    """Find resubmitted changes to immutable target columns, which a load ignores."""
    compared = _join_batch_to_stored(batch, targets).select(
        "target_id",
        *(
            classify_change(f"old.{name}", f"new.{name}").alias(name)
            for name in IMMUTABLE_COLUMNS
        ),
    )
    changes = compared.unpivot(
        "target_id", list(IMMUTABLE_COLUMNS), "column_name", "change_kind"
    )
    return changes.filter("change_kind <> 'same'")


def count_metadata_changes(batch: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count, per metadata column, the stored values that upserting the batch would keep, set, clear or change."""
    incoming = batch.withColumn("optical_prov", lit(OPTICAL_PROVENANCE))
    compared = _join_batch_to_stored(incoming, metadata).select(
        *(
            classify_change(f"old.{name}", f"new.{name}").alias(name)
            for name in METADATA_COLUMNS
        )
    )
    column_names = batch.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array{METADATA_COLUMNS}) AS column_name"
    )
    return (
        compared.unpivot([], list(METADATA_COLUMNS), "column_name", "kind")
        .unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*(expr(f"count_if(kind = '{kind}') AS n_{kind}") for kind in CHANGE_KINDS))
    )


def summarize_load_by_file(
    submissions: DataFrame, screened_batch: DataFrame, targets: DataFrame
) -> DataFrame:
    """Count each file's rows by load outcome. ``screened_batch`` is the accepted batch after brightness screening."""
    input_counts = submissions.groupBy("file_name").agg(
        F.count("*").alias("n_rows"), F.count(first_failed_rule()).alias("n_invalid")
    )
    outcome_counts = (
        screened_batch.join(
            targets.selectExpr("target_id", "true AS stored"), "target_id", "left"
        )
        .groupBy("file_name")
        .agg(
            expr("count_if(discarded) AS n_discarded"),
            expr("count_if(NOT discarded AND stored) AS n_updated"),
            expr("count_if(NOT discarded AND stored IS NULL) AS n_inserted"),
        )
    )
    summary = input_counts.join(outcome_counts, "file_name", "left").fillna(0)
    superseded_sql = (
        "n_rows - n_invalid - n_discarded - n_updated - n_inserted AS n_superseded"
    )
    return summary.selectExpr(
        "file_name",
        "n_rows",
        "n_invalid",
        superseded_sql,
        "n_discarded",
        "n_updated",
        "n_inserted",
    )


def require_primary_key(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``IntegrityError`` if the key column contains nulls or duplicates."""
    if (
        violations := df.groupBy(key)
        .count()
        .filter(f"{key} IS NULL OR count > 1")
        .take(1)
    ):
        value, count = violations[0]
        raise IntegrityError(
            f"{table_name} has {count} rows with {key} {'null' if value is None else value}"
        )


def find_integrity_violations(
    targets: DataFrame, metadata: DataFrame, links: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per ``target_id`` and type of key or referential integrity violation."""
    distinct_links = (
        filter_target_links(links)
        .filter("target_id IS NOT NULL")
        .groupBy("target_id", "catalogid", "version_id")
        .agg(
            expr("count(*) AS n_copies"), expr(f"bool_or({IS_BEST_CURRENT}) AS is_best")
        )
    )
    combined = (
        join_skewed(
            distinct_links,
            catalog.selectExpr("catalogid", "true AS listed"),
            "catalogid",
            "left",
        )
        .unionByName(
            targets.selectExpr("target_id", "true AS is_target"),
            allowMissingColumns=True,
        )
        .unionByName(
            metadata.selectExpr("target_id", "true AS is_metadata"),
            allowMissingColumns=True,
        )
    )
    checks = {
        "metadata_without_target": "count(is_metadata) > 0 AND count(is_target) = 0",
        "target_without_metadata": "count(is_target) > 0 AND count(is_metadata) = 0",
        "link_without_target": "count(n_copies) > 0 AND count(is_target) = 0",
        "link_without_catalogid": "count(n_copies) > count(catalogid)",
        "link_to_unknown_object": "count(catalogid) > count(listed)",
        "repeated_link": "max(n_copies) > 1",
        "several_best_links": "count_if(is_best AND catalogid IS NOT NULL) > 1",
    }
    results = combined.groupBy("target_id").agg(
        *(expr(condition).alias(name) for name, condition in checks.items())
    )
    return (
        results.unpivot("target_id", list(checks), "problem", "found")
        .filter("found")
        .drop("found")
    )
