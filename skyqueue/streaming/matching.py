"""Streaming cross-match of submitted positions against known catalogue objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyqueue.functions.sphere import valid_position
from skyqueue.operators.cone import with_nearest
from skyqueue.operators.match_quality import get_catalog_positions
from skyqueue.runtime import materialize
from skyqueue.schemas import ARCHIVED_SUBMISSION_SCHEMA
from skyqueue.settings import MatchPlan
from skyqueue.sources.tables import TableStore
from skyqueue.streaming.arrivals import FileStreamSource, start_streaming_job


def match_submissions(
    submissions: DataFrame, positions: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Match each submission that has a valid position to the nearest catalogue position within the radius."""
    valid_df = submissions.filter(valid_position()).select(
        "row_id", "target_id", "ra", "decl"
    )
    matched_df = with_nearest(valid_df, positions, "catalogid", radius_arcsec)
    return matched_df.withColumnRenamed("catalogid", "matched_catalogid")


def start_matching(
    store: TableStore, source: FileStreamSource, config: MatchPlan = MatchPlan()
) -> StreamingQuery:
    """Start a query that appends each micro-batch's matches to ``submission_matches`` exactly once.

    The distinct catalogue positions are materialized at startup, so micro-batches avoid scanning the full catalogue.
    """
    positions = materialize(get_catalog_positions(store.read("sky_catalog")))
    table = store.table("submission_matches")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        table.append(
            match_submissions(batch_df, positions, config.radius_arcsec), batch_label
        )

    return start_streaming_job(
        "matching",
        source.read(store.spark, ARCHIVED_SUBMISSION_SCHEMA),
        store,
        source,
        process_batch,
    )
