"""Read a landing folder as a file stream and run a job on each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from skyqueue.runtime import session_settings
from skyqueue.schemas import Schema, to_ddl
from skyqueue.sources.tables import TableStore


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads each file in a landing folder once.

    Without a trigger ``interval`` such as "1 minute", the job processes the available files and then stops.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Stream rows from incoming Parquet files, which must all have the given schema."""
        return self._reader(spark).schema(to_ddl(schema)).parquet(self.folder)

    def list_files(self, spark: SparkSession, pattern: str) -> DataFrame:
        """Stream the ``path`` of each incoming file whose name matches a glob pattern, without reading its content."""
        reader = (
            self._reader(spark).format("binaryFile").option("pathGlobFilter", pattern)
        )
        binary_file_schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return reader.schema(binary_file_schema).load(self.folder).select("path")

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark ignores files a week older than the newest one, but late files must still be processed.
        reader = spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )


def start_streaming_job(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    source: FileStreamSource,
    process_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
    settings: Mapping[str, Any] | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, label)`` for every micro-batch, resuming after the last completed one.

    A batch replayed after a restart has the same rows and label. The streaming checkpoint is kept
    in the store so that batch labels stay consistent with the tables.
    """
    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.folder}/stream_progress/{name}")
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}{batch_id}")
        )
    )
    with session_settings(store.spark, settings or {}):
        return writer.start()
