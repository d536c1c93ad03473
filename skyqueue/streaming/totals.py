"""Running totals of the submission stream and of the observing log.

Both streaming aggregations keep one state row per day and program or observatory, regardless of input volume.
They therefore need no watermark, and late-arriving rows are always counted towards the day they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, datediff, expr
from pyspark.sql.streaming import StreamingQuery

from skyqueue.functions.nights import exposure_night, utc_date
from skyqueue.operators.rules import first_failed_rule
from skyqueue.schemas import ARCHIVED_SUBMISSION_SCHEMA, FIBER_ASSIGNMENT
from skyqueue.sources.tables import TableStore
from skyqueue.streaming.arrivals import FileStreamSource, start_streaming_job

STALE_AFTER_DAYS = 30

# Partial aggregation runs before the shuffle, so a few state partitions are enough for any input size.
STATE_PARTITIONS = 4


def submission_quality(submissions: DataFrame) -> DataFrame:
    """Count total, invalid, undated and stale rows by day received and program."""
    return (
        submissions.withColumns(
            {
                "received_day": utc_date("received_at"),
                "program": expr("coalesce(program, '')"),
            }
        )
        .withColumn("age", datediff("received_day", "added_on"))
        .groupBy("received_day", "program")
        .agg(
            expr("count(*) AS n_rows"),
            count(first_failed_rule()).alias("n_invalid"),
            expr("count_if(added_on IS NULL) AS n_undated"),
            expr(f"count_if(age > {STALE_AFTER_DAYS}) AS n_stale"),
        )
    )


def nightly_exposures(exposures: DataFrame) -> DataFrame:
    """Count exposures, idle fibres, collisions and replacements by observatory and night, with the epoch range."""
    return (
        exposures.withColumn("night", exposure_night())
        .filter("night IS NOT NULL")
        .groupBy("observatory", "night")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(catalogid IS NULL) AS n_idle"),
            expr("count_if(collided) AS n_collided"),
            expr("count_if(replaced) AS n_replaced"),
            expr("min(epoch) AS first_epoch"),
            expr("max(epoch) AS last_epoch"),
        )
    )


def _start_totals_upsert(
    store: TableStore,
    source: FileStreamSource,
    table_name: str,
    totals_df: DataFrame,
    n_partitions: int,
) -> StreamingQuery:
    """Upsert the totals updated by each micro-batch. They are cumulative values, so replays are idempotent."""
    table = store.table(table_name)
    spark_conf = {"spark.sql.shuffle.partitions": n_partitions}
    return start_streaming_job(
        table_name,
        totals_df,
        store,
        source,
        lambda batch_df, _: table.upsert(batch_df),
        "update",
        spark_conf,
    )


def start_submission_quality(
    store: TableStore, source: FileStreamSource, n_partitions: int = STATE_PARTITIONS
) -> StreamingQuery:
    """Start a query that upserts running totals into ``submission_quality``."""
    totals_df = submission_quality(source.read(store.spark, ARCHIVED_SUBMISSION_SCHEMA))
    return _start_totals_upsert(
        store, source, "submission_quality", totals_df, n_partitions
    )


def start_nightly_exposures(
    store: TableStore, source: FileStreamSource, n_partitions: int = STATE_PARTITIONS
) -> StreamingQuery:
    """Start a query that upserts running totals into ``nightly_exposures``."""
    totals_df = nightly_exposures(source.read(store.spark, FIBER_ASSIGNMENT))
    return _start_totals_upsert(
        store, source, "nightly_exposures", totals_df, n_partitions
    )
