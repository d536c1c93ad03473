"""Read and write bright-neighbour masks, stored as one Parquet dataset per design mode and instrument."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyqueue.errors import ConfigurationError, OutputExistsError
from skyqueue.frames import create_empty_df, union_by_name
from skyqueue.schemas import MASK
from skyqueue.settings import INSTRUMENTS
from skyqueue.sources import files

_SUFFIX = "_bn_healpix.parquet"
_MASK_NAME_PATTERN = re.compile(
    f"(?P<mode>.*)_(?P<instrument>{'|'.join(INSTRUMENTS).lower()}){re.escape(_SUFFIX)}"
)


def write_masks(masks_df: DataFrame, folder: str) -> None:
    """Write all masks into a new folder in one pass, each as ``MODE_INSTRUMENT_bn_healpix.parquet``.

    The folder only appears once it is complete, since a mask that is missing lets every target pass.
    """
    spark = masks_df.sparkSession
    staging_dir = f"{folder.rstrip('/')}.unfinished-{uuid.uuid4().hex[:12]}"
    if files.exists(spark, folder):
        raise OutputExistsError(f"{folder} already exists")
    output_df = masks_df.filter(f"fiber_type IN {INSTRUMENTS}").selectExpr(
        "pixel AS data",
        f"concat(design_mode, '_', lower(fiber_type), '{_SUFFIX}') AS mask",
    )
    output_df.write.partitionBy("mask").parquet(staging_dir)
    for entry in files.list_folder(spark, staging_dir):
        if entry.name.startswith("mask="):
            files.rename(
                spark, entry.path, f"{staging_dir}/{entry.name.removeprefix('mask=')}"
            )
    files.rename(spark, staging_dir, folder)


def read_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Read all masks in a folder. A missing folder is an error; a missing mask is not.

    Design mode and instrument are added as literals parsed from each name, so filtering on them prunes other scans.
    """
    if not files.exists(spark, folder):
        raise ConfigurationError(f"The mask folder {folder} does not exist")
    mask_dfs = [
        spark.read.schema("data bigint")
        .parquet(files.escape_glob(entry.path))
        .select("data", lit(unquote(match["mode"])), lit(match["instrument"].upper()))
        .toDF(*MASK)
        for entry in files.list_folder(spark, folder)
        if (match := _MASK_NAME_PATTERN.fullmatch(entry.name))
    ]
    return union_by_name(mask_dfs) if mask_dfs else create_empty_df(spark, MASK)
