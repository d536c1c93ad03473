"""Spark session helpers: configuration, shared scratch space and checkpointing."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    xxhash64,
)

from skyqueue.errors import ConfigurationError

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs reuse many wide plans: cache the generated classes and keep methods small enough to JIT-compile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The jobs add no JARs, so disable per-session class loaders, which would each recompile the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Turn off debugging features that add overhead to every planning step.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Writes only become visible after a commit marker or rename, so tasks can commit their files directly.
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_KEYS = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("skyqueue").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in one JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir
        and posixpath.normpath(urlsplit(configured_dir).path or "/") in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyqueue-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Like :func:`materialize`, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    names = [f"measure{i}" for i in range(len(metrics))]
    checkpointed_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for metric, name in zip(metrics, names))
        )
    )
    return checkpointed_df, *(observation.get[name] for name in names)


def join_with_adaptive_skew(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with a forced shuffle on both sides so that AQE can split skewed partitions.

    Any extra join column derived from the keys forces the shuffle. This one is almost always false, so it
    compresses to almost nothing, whereas the hash itself would add eight bytes per row.
    """
    left, right = (
        side.withColumn("_spread", xxhash64(*join_keys) == 0) for side in (left, right)
    )
    return left.join(right, [*join_keys, "_spread"], how).drop("_spread")


class SizedFrame(NamedTuple):
    """A checkpointed DataFrame with measured upper bounds on its size, used to decide whether to broadcast."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame as the lookup side of a join, with a broadcast hint if it is small enough."""
        return (
            broadcast(self.rows) if self.n_bytes <= MAX_BROADCAST_BYTES else self.rows
        )

    @property
    def has_few_keys(self) -> bool:
        return self.n_rows <= MAX_BROADCAST_KEYS

    def keys(self, key: str) -> DataFrame:
        """Select an integer key column for a semi or anti join, with a broadcast hint if it is small enough."""
        return (
            broadcast(self.rows.select(key))
            if self.has_few_keys
            else self.rows.select(key)
        )

    def narrow_down(self, table: DataFrame, key: str) -> DataFrame:
        """Filter a large table to this DataFrame's integer keys, avoiding a shuffle if they can be broadcast."""
        filtered_df = self._scan_for_keys(table, key)
        return (
            join_with_adaptive_skew(table, self.keys(key), [key], "left_semi")
            if filtered_df is None
            else filtered_df
        )

    def prune(self, table: DataFrame, key: str) -> DataFrame:
        """Pre-filter a join input like :meth:`narrow_down`, or return it unchanged if that requires a shuffle."""
        filtered_df = self._scan_for_keys(table, key)
        return table if filtered_df is None else filtered_df

    def _scan_for_keys(self, table: DataFrame, key: str) -> DataFrame | None:
        """Return an exact broadcast semi join on the key, or None if there are too many keys to broadcast.

        IDs are mostly sequential, so a large key set often packs into a few bitmaps of 64 consecutive IDs each.
        """
        if self.has_few_keys:
            return table.join(self.keys(key), key, "left_semi")
        block = expr(f"shiftright(bigint(`{key}`), 6)")
        bit = expr(f"shiftleft(1L, int(`{key}` & 63))")
        if self.rows.agg(approx_count_distinct(block)).first()[0] > MAX_BROADCAST_KEYS:
            return None
        bitmaps_df = self.rows.groupBy(block.alias("_block")).agg(
            bit_or(bit).alias("_bitmap")
        )
        join_condition = (block == col("_block")) & (
            bit.bitwiseAND(col("_bitmap")) != 0
        )
        return table.join(broadcast(bitmaps_df), join_condition, "left_semi")

    def subset(self, rows: DataFrame) -> SizedFrame:
        """Wrap a subset of this DataFrame, reusing the existing size bounds."""
        return self._replace(rows=rows)


def materialize_with_size(df: DataFrame) -> SizedFrame:
    """Like :func:`materialize`, but also measure row count and size. Columns must be strings or fixed-width.

    A checkpoint gives the planner no size statistics, so a join would first shuffle the other, possibly
    huge, side. Measuring the size avoids that shuffle when the result is small enough to broadcast.
    """
    dtypes = df.dtypes
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0) + 8"
        for name, dtype in dtypes
        if dtype == "string"
    ]
    sizes = [f"{8 * len(dtypes)}L", *string_sizes]
    return SizedFrame(
        *materialize_with_metrics(
            df, count("*"), expr(f"coalesce(sum({' + '.join(sizes)}), 0)")
        )
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
