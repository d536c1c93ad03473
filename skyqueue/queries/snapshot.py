"""Shared defaults, table readers and working copy setup for the built-in queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skyqueue.operators.registry import join_target_metadata
from skyqueue.runtime import new_scratch_path
from skyqueue.settings import Clock
from skyqueue.sources.tables import TableStore, read_table

AS_OF = Clock(datetime(2025, 3, 1, 20, tzinfo=timezone.utc))
FLAG_MODES = (
    "bright_main",
    "bright_test",
    "dark_wide",
    "dark_deep",
    "dark_test",
    "twilight_cal",
)
SEED = 42


def create_working_copy(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a scratch table store initialized from the tables in ``data_dir``."""
    return TableStore(spark, new_scratch_path(spark, "store"), base_dir=data_dir)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_stored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored targets joined with their metadata."""
    return join_target_metadata(
        *read_tables(spark, data_dir, "stored_targets", "stored_metadata")
    )
