"""Track each request's progress by streaming the observing log.

A request is complete at its n-th earliest exposure, which late-arriving rows can still change. The
``request_progress`` table therefore stores each request's n earliest epochs alongside its counts. That is enough
to merge any late row, and bounds the state by the requested exposure count however often the object is observed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from skyqueue.frames import union_by_name
from skyqueue.operators.links import get_matched_pairs
from skyqueue.operators.numbering import get_max_value
from skyqueue.operators.observing import OBJECT_SITE_KEY, get_valid_exposures
from skyqueue.operators.skew import join_skewed, join_incremental, top_per_key
from skyqueue.runtime import SizedFrame, materialize_with_size, session_settings
from skyqueue.schemas import FIBER_ASSIGNMENT
from skyqueue.sources.tables import TableStore
from skyqueue.streaming.arrivals import FileStreamSource, start_streaming_job

_REQUEST_SITE_KEYS = ("target_id", *OBJECT_SITE_KEY)


def get_open_requests(metadata_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return active requests with a start date and a positive exposure count, one row per best-matched object."""
    active_df = metadata_df.filter(
        "active AND n_exposures > 0 AND observe_from_mjd IS NOT NULL"
    )
    return join_skewed(
        get_matched_pairs(links_df),
        active_df.select("target_id", "n_exposures", "observe_from_mjd"),
        "target_id",
    )


def _compute_progress_delta(
    log_df: DataFrame, requests: SizedFrame, max_exposures: int
) -> DataFrame:
    """Compute each request's incremental progress from a batch of the observing log.

    Requests with the same object and start day share one aggregation, and epochs are only collected from
    days that can contain their earliest exposures.
    """
    daily_keys = [*OBJECT_SITE_KEY, "day"]
    start_keys = ["catalogid", "observe_from_mjd"]
    exposures_df = get_valid_exposures(
        requests.narrow_down(log_df, "catalogid")
    ).select(*daily_keys, "epoch")
    counts_df = exposures_df.groupBy(*daily_keys).agg(
        expr("count(*) AS n_done"), expr("max(epoch) AS last_epoch")
    )
    # Union the daily aggregates with one row for each of the day's earliest epochs.
    combined_df = union_by_name(
        [counts_df, top_per_key(exposures_df, daily_keys, ["epoch"], max_exposures)]
    )
    start_dates_df = requests.lookup.groupBy(*start_keys).agg(
        F.max("n_exposures").alias("n_needed")
    )
    epoch_rank = row_number().over(
        Window.partitionBy(*start_keys, "observatory").orderBy(asc_nulls_last("epoch"))
    )
    per_start_df = (
        join_skewed(combined_df, start_dates_df, "catalogid")
        .filter("day > observe_from_mjd AND coalesce(place, 0) <= n_needed")
        .withColumn("place", epoch_rank)
        .groupBy(*start_keys, "observatory")
        .agg(
            expr("sum(n_done) AS n_done"),
            expr("max(last_epoch) AS last_epoch"),
            expr(
                "sort_array(collect_list(if(place <= n_needed, epoch, NULL))) AS earliest"
            ),
        )
    )
    per_request_df = join_incremental(per_start_df, requests.rows, start_keys)
    return per_request_df.withColumn(
        "earliest", expr("slice(earliest, 1, n_exposures)")
    )


def compute_progress_updates(
    progress_df: DataFrame, log_df: DataFrame, requests: SizedFrame, max_exposures: int
) -> DataFrame:
    """Return the progress rows to upsert for a new batch of the log. Batches may arrive out of order.

    The progress table is filtered to the targets affected by the batch before merging.
    """
    # Spark only pushes a window group limit below the shuffle if the limit is under this threshold.
    with session_settings(
        log_df.sparkSession,
        {"spark.sql.optimizer.windowGroupLimitThreshold": max_exposures + 1},
    ):
        delta = materialize_with_size(
            _compute_progress_delta(log_df, requests, max_exposures)
        )
    merged_df = (
        union_by_name(
            [
                delta.rows.withColumn("changed", lit(True)),
                delta.narrow_down(progress_df, "target_id"),
            ]
        )
        .groupBy(*_REQUEST_SITE_KEYS)
        .agg(
            expr("max(n_exposures) AS n_exposures"),
            expr("sum(n_done) AS n_done"),
            expr("max(last_epoch) AS last_epoch"),
            expr(
                "slice(sort_array(flatten(collect_list(earliest))), 1, max(n_exposures)) AS earliest"
            ),
            expr("bool_or(changed) AS changed"),
        )
        .filter("changed")
    )
    return merged_df.selectExpr(
        "*",
        "get(earliest, n_exposures - 1) AS completed_epoch",
        "n_done >= n_exposures AS complete",
    )


def start_completion(store: TableStore, source: FileStreamSource) -> StreamingQuery:
    """Start the stream that updates ``request_progress``. Only requests in the store at startup are tracked."""
    requests = materialize_with_size(
        get_open_requests(store.read("stored_metadata"), store.read("catalog_links"))
    )
    max_exposures = get_max_value(requests.rows, "n_exposures", default=1)
    table = store.table("request_progress")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(
            compute_progress_updates(table.read(), batch_df, requests, max_exposures),
            label,
        )

    return start_streaming_job(
        "completion",
        source.read(store.spark, FIBER_ASSIGNMENT),
        store,
        source,
        process_batch,
    )
