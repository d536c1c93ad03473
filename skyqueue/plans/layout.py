"""Partition and sort the large tables to enable partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyqueue.functions.healpix import MASK_NSIDE, with_pixel
from skyqueue.functions.nights import exposure_night
from skyqueue.settings import OBSERVATORIES, Observatory
from skyqueue.sources import files

REGION_NSIDE = 2
NIGHTS_PER_FOLDER = 30


def _write_partitioned(
    df: DataFrame, path: str, partition_col: str, sort_col: str
) -> DataFrame:
    """Write a new dataset partitioned by ``partition_col``, with files sorted by ``sort_col``, and read it back.

    Rebalancing writes one file per small partition and splits skewed partitions across multiple tasks.
    """
    df.hint("rebalance", partition_col).sortWithinPartitions(
        partition_col, sort_col
    ).write.partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def write_catalog_by_region(
    catalog: DataFrame, path: str, region_nside: int = REGION_NSIDE
) -> DataFrame:
    """Write the catalogue with its mask ``pixel``, partitioned by ``sky_region``.

    Both columns are null for rows without a valid position.
    """
    indexed = with_pixel(with_pixel(catalog, MASK_NSIDE), region_nside, "sky_region")
    return _write_partitioned(
        indexed.withColumn("sky_region", expr("int(sky_region)")),
        path,
        "sky_region",
        "pixel",
    )


def write_log_by_night(
    log: DataFrame,
    path: str,
    sites: Sequence[Observatory] = OBSERVATORIES,
    nights_per_partition: int = NIGHTS_PER_FOLDER,
) -> DataFrame:
    """Write the log sorted by a derived ``night`` column and partitioned into ranges keyed by ``first_night``.

    Rows with a null ``night`` go to the null partition.
    """
    with_night = log.withColumn("night", exposure_night(sites))
    with_partition_key = with_night.withColumn(
        "first_night", expr(f"night - night % {nights_per_partition}")
    )
    return _write_partitioned(with_partition_key, path, "first_night", "night")
