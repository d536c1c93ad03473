"""Repair orphaned, duplicate or conflicting target links left by interrupted or repeated runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, struct, when

from skyqueue.functions.sphere import separation, valid_position
from skyqueue.functions.values import case_when
from skyqueue.operators.links import IS_BEST_CURRENT, TARGET_ORIGIN
from skyqueue.operators.skew import first_per_key, join_skewed
from skyqueue.schemas import LINK_SCHEMA

_LINK_KEY = ["source_id", "catalogid", "version_id"]


def diagnose_links(
    links: DataFrame, targets: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return distinct target link rows with ``n_copies``, and a ``fault`` if the target or object is missing.

    ``separation`` is the angle between the target and the object, or null unless both have a valid position.
    """
    distinct_links = (
        links.filter(col("origin") == TARGET_ORIGIN)
        .groupBy(*LINK_SCHEMA)
        .agg(count("*").alias("n_copies"))
    )
    sources = targets.selectExpr(
        "target_id AS source_id", "true AS is_stored", "ra", "decl"
    )
    objects = catalog.selectExpr(
        "catalogid", "true AS is_listed", "ra AS other_ra", "decl AS other_decl"
    )
    joined = join_skewed(
        join_skewed(distinct_links, sources, "source_id", "left"),
        objects,
        "catalogid",
        "left",
    )
    fault = case_when(
        [
            ("link_without_target", "is_stored IS NULL"),
            ("link_without_catalogid", "catalogid IS NULL"),
            ("link_to_unknown_object", "is_listed IS NULL"),
        ]
    )
    has_valid_positions = valid_position() & valid_position("other_ra", "other_decl")
    angle = when(
        has_valid_positions, separation("ra", "decl", "other_ra", "other_decl")
    )
    return joined.select(
        *LINK_SCHEMA, "n_copies", fault.alias("fault"), angle.alias("separation")
    )


def _deduplicate_links(diagnosed_links: DataFrame) -> DataFrame:
    """Keep one row per valid link, preferring rows flagged ``best``. ``n_merged`` counts the original rows."""
    value_columns = [name for name in LINK_SCHEMA if name not in (*_LINK_KEY, "best")]
    merged = (
        diagnosed_links.filter("fault IS NULL")
        .groupBy(*_LINK_KEY, "separation")
        .agg(
            F.max(struct("best", *value_columns)).alias("kept"),
            F.sum("n_copies").alias("n_merged"),
        )
    )
    return merged.select(*_LINK_KEY, "kept.*", "separation", "n_merged")


def get_repaired_links(diagnosed_links: DataFrame) -> DataFrame:
    """Deduplicate valid links and demote all but each target's nearest best current link (lowest id breaks ties)."""
    links = _deduplicate_links(diagnosed_links)
    nearest = first_per_key(
        links.filter(IS_BEST_CURRENT),
        ["source_id"],
        [asc_nulls_last("separation"), "catalogid"],
    )
    return (
        join_skewed(
            links,
            nearest.selectExpr("source_id", "catalogid AS nearest"),
            "source_id",
            "left",
        )
        .withColumn(
            "demoted", expr(f"({IS_BEST_CURRENT} AND catalogid <> nearest) IS TRUE")
        )
        .withColumn("best", expr("best IS TRUE AND NOT demoted"))
        .select(*LINK_SCHEMA, "n_merged", "demoted")
    )


def removed_links(diagnosed_links: DataFrame) -> DataFrame:
    """Return the rows dropped by :func:`get_repaired_links`, with a ``reason`` and the number of copies removed."""
    original = diagnosed_links.selectExpr(
        *LINK_SCHEMA, "coalesce(fault, 'repeated_link') AS reason", "n_copies"
    )
    retained = _deduplicate_links(diagnosed_links).selectExpr(
        *LINK_SCHEMA, "'repeated_link' AS reason", "-1 AS n_copies"
    )
    removed_counts = (
        original.unionByName(retained)
        .groupBy(*LINK_SCHEMA, "reason")
        .agg(F.sum("n_copies").alias("n_copies"))
    )
    return removed_counts.filter("n_copies > 0")
