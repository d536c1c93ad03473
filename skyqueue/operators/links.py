"""Views of the link table, which maps survey sources and stored targets to catalogue objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyqueue.operators.skew import join_incremental
from skyqueue.settings import CURRENT_VERSION

TARGET_ORIGIN = "target"
IS_BEST_CURRENT = f"(best AND version_id = {CURRENT_VERSION})"


def filter_current_objects(catalog: DataFrame) -> DataFrame:
    """Return the objects in the current catalogue version."""
    return catalog.filter(f"version_id = {CURRENT_VERSION}")


def filter_target_links(links: DataFrame) -> DataFrame:
    """Return all links from stored targets, with ``source_id`` renamed to ``target_id``."""
    return (
        links.filter(f"origin = '{TARGET_ORIGIN}'")
        .withColumnRenamed("source_id", "target_id")
        .drop("origin")
    )


def filter_best_links(links: DataFrame) -> DataFrame:
    """Return the links that count as matches: best links in the current version with a non-null ``catalogid``."""
    return links.filter(f"{IS_BEST_CURRENT} AND catalogid IS NOT NULL")


def get_matched_pairs(links: DataFrame) -> DataFrame:
    """Return the distinct ``(target_id, catalogid)`` pairs from the best target links."""
    return (
        filter_best_links(filter_target_links(links))
        .filter("target_id IS NOT NULL")
        .select("target_id", "catalogid")
        .distinct()
    )


def get_matched_objects(links: DataFrame) -> DataFrame:
    """Return the distinct ``catalogid`` values from the best target links."""
    return filter_best_links(filter_target_links(links)).select("catalogid").distinct()


def filter_survey_links(links: DataFrame) -> DataFrame:
    """Return the best links from survey sources to objects, across all catalogue versions."""
    survey_links = links.filter(
        f"origin <> '{TARGET_ORIGIN}' AND best AND source_id IS NOT NULL AND catalogid IS NOT NULL"
    )
    return survey_links.select("origin", "source_id", "version_id", "catalogid")


def get_source_matches(links: DataFrame) -> DataFrame:
    """Return the distinct ``(survey, source_id, catalogid)`` rows from the best current links."""
    return (
        filter_best_links(links)
        .selectExpr("origin AS survey", "source_id", "catalogid")
        .distinct()
    )


def get_min_catalogid_per_source(links: DataFrame) -> DataFrame:
    """Return the minimum ``catalogid`` among the best current links for each ``survey`` and ``source_id``."""
    by_source = filter_best_links(links).groupBy(
        col("origin").alias("survey"), "source_id"
    )
    return by_source.agg(F.min("catalogid").alias("catalogid"))


def get_linked_objects(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct target-object pairs from all links, best or not, whose object exists in ``catalog``."""
    pairs = filter_target_links(links).filter(
        "target_id IS NOT NULL AND catalogid IS NOT NULL"
    )
    distinct_pairs = pairs.select("target_id", "catalogid").distinct()
    return join_incremental(
        distinct_pairs, catalog.select("catalogid"), "catalogid", "left_semi"
    )
