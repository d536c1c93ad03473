"""Carton selection: pick one representative target to publish for each matched catalogue object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, lit

from skyqueue.functions.values import map_values
from skyqueue.operators.links import get_matched_pairs
from skyqueue.operators.skew import first_per_key, join_incremental
from skyqueue.settings import CATALOG_EPOCH

INSTRUMENT_KEYS = {"BOSS": 0, "APOGEE": 1}

_PUBLISHED_COLUMNS = (
    "priority",
    "lambda_eff",
    "delta_ra",
    "delta_dec",
    "inertial",
    "can_offset",
)


def select_carton(
    targets: DataFrame,
    metadata: DataFrame,
    links: DataFrame,
    catalog: DataFrame,
    published: DataFrame,
) -> DataFrame:
    """Return the highest-priority target for each matched object whose ``catalogid`` is not in ``published``.

    Ties are broken by the lowest ``target_id``. Astrometry comes from the catalogue. Published objects are
    filtered out first, so the remaining work scales with the number of new objects.
    """
    candidates = get_matched_pairs(links).join(
        published.select("catalogid"), "catalogid", "left_anti"
    )
    instruments = targets.select(
        "target_id", map_values("fiber_type", INSTRUMENT_KEYS).alias("instrument_pk")
    )
    for attributes in (instruments, metadata.select("target_id", *_PUBLISHED_COLUMNS)):
        candidates = join_incremental(candidates, attributes, "target_id")
    representatives = first_per_key(
        candidates, ["catalogid"], [desc_nulls_last("priority"), "target_id"]
    )
    objects = catalog.select("catalogid", "ra", "decl", "pmra", "pmdec", "parallax")
    return join_incremental(representatives, objects, "catalogid").withColumn(
        "epoch", lit(CATALOG_EPOCH)
    )
