"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from skyqueue.runtime import build_session, session_settings
from tests.builders import make_store
from tests.rough_tables import write_corrupted_copy


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a time zone far from UTC to expose time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, spark_conf):
        yield


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a helper that runs a predefined query on tables built from the given rows."""
    return lambda query, **tables: query(
        spark, make_store(spark, tmp_path, **tables).base_dir
    )


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_tables(medium_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the medium tables with injected nulls, extreme values and duplicates."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_corrupted_copy(Path(medium_tables), output_dir)
    return str(output_dir)
