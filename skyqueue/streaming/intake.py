"""Streaming ingestion of submissions into the registry.

State is kept in the ``leading_versions`` table, which records each request version that was the latest when it
arrived. Late files are compared against it, so no watermark is needed and no row is dropped just for being late.
A small batch only scans the stored tables for its own IDs, then appends its rows and rewrites the metadata table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from skyqueue.frames import align_to_schema
from skyqueue.plans.daily import IntakeOptions, match_and_publish
from skyqueue.plans.load import (
    LoadOptions,
    split_valid_and_invalid,
    build_discarded_rows,
    screen_batch,
    write_batch,
)
from skyqueue.runtime import materialize, materialize_with_size, run_concurrently
from skyqueue.schemas import ARCHIVED_SUBMISSION_SCHEMA
from skyqueue.settings import Clock
from skyqueue.sources import files
from skyqueue.sources.inbox import read_submissions
from skyqueue.sources.inbox_files import HIDDEN_PREFIXES, request_files
from skyqueue.sources.tables import TableStore
from skyqueue.streaming.arrivals import FileStreamSource, start_streaming_job

LOAD_ONLY = IntakeOptions(load=LoadOptions(screening="off"), match=False)


def drop_superseded_rows(batch_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Drop rows older than their target's latest known version. Ties are kept, so a replay returns the same rows."""
    sort_key = f"struct({', '.join(name for name in versions_df.columns[1:] if name in batch_df.columns)})"
    latest_df = versions_df.groupBy("target_id").agg(expr(f"max({sort_key}) AS _known"))
    return (
        batch_df.join(latest_df, "target_id", "left")
        .filter(f"_known IS NULL OR {sort_key} >= _known")
        .drop("_known")
    )


def ingest_batch(
    store: TableStore,
    submissions_df: DataFrame,
    label: str,
    clock: Clock,
    options: IntakeOptions,
) -> None:
    """Run the intake pipeline on one batch of submissions. This is idempotent.

    The first batch also matches and publishes the store's existing rows; later batches only process their own.
    """
    versions_table = store.table("leading_versions")
    valid_df, invalid_df = split_valid_and_invalid(submissions_df, clock, options.load)
    valid_batch = materialize_with_size(valid_df)
    latest_df = materialize(
        drop_superseded_rows(
            valid_batch.rows, valid_batch.prune(versions_table.read(), "target_id")
        )
    )
    screened_df, _ = screen_batch(store, latest_df, clock, options.load)
    accepted_batch = valid_batch.subset(screened_df.filter("NOT discarded"))
    run_concurrently(
        store.spark,
        lambda: versions_table.append(
            align_to_schema(latest_df, versions_table.schema), label
        ),
        lambda: store.table("quarantine").append(
            invalid_df.unionByName(build_discarded_rows(screened_df)), label
        ),
        lambda: write_batch(store, accepted_batch, clock, options.load.update_existing),
    )
    is_first_batch = versions_table.parts()[0].label == label
    match_and_publish(
        store, clock, options, arrived=None if is_first_batch else accepted_batch.rows
    )


def start_intake(
    store: TableStore,
    source: FileStreamSource,
    clock: Clock | None = None,
    options: IntakeOptions = IntakeOptions(),
) -> StreamingQuery:
    """Start the intake stream for Parquet files of submissions with row IDs. Pass ``LOAD_ONLY`` to only load them.

    Without a fixed ``clock``, each batch uses its processing time.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        ingest_batch(store, batch_df, label, clock or Clock.at_present(), options)

    return start_streaming_job(
        "intake",
        source.read(store.spark, ARCHIVED_SUBMISSION_SCHEMA),
        store,
        source,
        process_batch,
    )


def _ingest_hidden_files(
    store: TableStore, folder: str, ingest_files: Callable[[Sequence[str], str], None]
) -> None:
    """Ingest the hidden request files that Spark's file source skips, each once and as its own batch."""
    spark = store.spark
    for path in request_files(spark, [folder]):
        name = path.rsplit("/", 1)[-1]
        if name.startswith(HIDDEN_PREFIXES) and not files.is_folder(spark, path):
            label = f"hidden{hashlib.sha1(name.encode()).hexdigest()}"
            if not files.exists(
                spark,
                marker_path := f"{store.folder}/stream_progress/hidden_files/{label}",
            ):
                ingest_files([path], label)
                files.create_marker(spark, marker_path)


def watch_inbox(
    store: TableStore,
    source: FileStreamSource,
    clock: Clock | None = None,
    options: IntakeOptions = IntakeOptions(),
) -> StreamingQuery:
    """Like :func:`start_intake`, but for raw request files: CSV or Parquet, in any layout.

    The stream contains only the paths of new files, and each batch reads them the same way as the daily run.
    Spark's file source skips names that start with ``_`` or ``.``, so those files do not trigger a batch. They are
    ingested after the next batch or when the job next starts.
    """

    def ingest_files(paths: Sequence[str], label: str) -> None:
        inbox = read_submissions(store.spark, paths, options.skip_bad_files)
        ingest_batch(store, inbox.rows, label, clock or Clock.at_present(), options)

    def process_batch(paths_df: DataFrame, label: str) -> None:
        ingest_files([row.path for row in paths_df.collect()], label)
        _ingest_hidden_files(store, source.folder, ingest_files)

    _ingest_hidden_files(store, source.folder, ingest_files)
    return start_streaming_job(
        "inbox",
        source.list_files(store.spark, "*.{csv,parquet}"),
        store,
        source,
        process_batch,
    )
