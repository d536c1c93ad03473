"""Convert survey detections to submissions and sample them deterministically."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from skyqueue.functions.values import map_values
from skyqueue.operators.identities import lowest_identity_per_object
from skyqueue.operators.links import get_min_catalogid_per_source
from skyqueue.operators.numbering import number_rows
from skyqueue.operators.skew import join_skewed
from skyqueue.schemas import SUBMISSION_SCHEMA

# Maps each submission column that a survey provides to (survey, source column name).
SURVEY_COLUMNS = {
    "gaia_dr3_source_id": ("gaia", "source_id"),
    "twomass_pts_key": ("twomass", "source_id"),
    "pmra": ("gaia", "pmra"),
    "pmdec": ("gaia", "pmdec"),
    "parallax": ("gaia", "parallax"),
    **{f"{band}_mag": ("optical", f"psfmag_{band}") for band in "ugriz"},
    **{
        f"gaia_{band}_mag": ("gaia", f"phot_{band}_mean_mag")
        for band in ("bp", "rp", "g")
    },
    "h_mag": ("twomass", "h_m"),
}
SURVEYS = ("gaia", "twomass", "optical")


class Stratum(NamedTuple):
    """A hold-out stratum: its survey, sample size per thousand sources and the columns to set to null."""

    name: str
    survey: str
    quota: int
    hidden: tuple[str, ...] = ()


_CATALOG_IDS = ("catalogid", "identity_id")
HOLD_OUT_STRATA = (
    Stratum("gaia_known", "gaia", 32),
    Stratum("twomass_known", "twomass", 4),
    Stratum("optical_known", "optical", 4, _CATALOG_IDS),
    Stratum(
        "gaia_unknown",
        "gaia",
        18,
        (*_CATALOG_IDS, "gaia_dr3_source_id", "gaia_bp_mag", "gaia_rp_mag"),
    ),
    Stratum("optical_unknown", "optical", 12, _CATALOG_IDS),
)


def to_submission_columns(sources: DataFrame) -> DataFrame:
    """Filter to the supported surveys and map their columns to submission column names and types."""
    column_exprs = [
        f"cast(if(survey = '{survey}', {column}, NULL) AS {SUBMISSION_SCHEMA[name]}) AS {name}"
        for name, (survey, column) in SURVEY_COLUMNS.items()
    ]
    return sources.filter(f"survey IN {SURVEYS}").selectExpr(
        "survey", "source_id", "ra", "decl", *column_exprs
    )


def with_known_ids(
    sources: DataFrame, links: DataFrame, identities: DataFrame
) -> DataFrame:
    """Add the minimum ``catalogid`` among each source's best links, and that object's minimum ``identity_id``."""
    linked = sources.join(
        get_min_catalogid_per_source(links), ["survey", "source_id"], "left"
    )
    return join_skewed(
        linked, lowest_identity_per_object(identities), "catalogid", "left"
    )


def sample_exact_per_group(
    df: DataFrame, group: str, key: str, size: Column, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, numbered by ``draw_no`` in pseudorandom order.

    ``key`` identifies a row within its group. ``size`` may reference the group column and ``n_group``, the
    group's row count. Rows are ordered by a seeded hash, so the sample is independent of partitioning.
    The hash's leading bits split each group into uniform buckets. The bucket counts determine which buckets
    are needed and their row offsets, which avoids shuffling the rest of the table.
    """
    bucket_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 6
    )
    hashed = df.withColumn("_ticket", xxhash64(lit(seed), group, key)).withColumn(
        "_bucket", shiftright("_ticket", 64 - bucket_bits)
    )
    group_window = Window.partitionBy(group)
    buckets = (
        hashed.groupBy(group, "_bucket")
        .count()
        .withColumn("n_group", F.sum("count").over(group_window))
        .withColumn(
            "_before",
            F.sum("count").over(group_window.orderBy("_bucket")) - col("count"),
        )
        .filter(col("_before") < size)
        .drop("count")
    )
    bucket_window = Window.partitionBy(group, "_bucket").orderBy("_ticket", key)
    return (
        hashed.join(buckets, [group, "_bucket"])
        .withColumn("draw_no", col("_before") + row_number().over(bucket_window))
        .filter(col("draw_no") <= size)
        .drop("_ticket", "_bucket", "_before")
    )


def build_hold_out_sample(
    sources: DataFrame,
    links: DataFrame,
    identities: DataFrame,
    seed: int,
    strata: Sequence[Stratum] = HOLD_OUT_STRATA,
    keep_id_rate: float = 0.2,
) -> DataFrame:
    """Build requests from a stratified sample of real sources, to test the matcher against known links.

    Each stratum is sampled independently. Catalogue ids are retained with probability ``keep_id_rate``, and
    ``target_id`` numbers all sampled rows in pseudorandom order.
    """
    standardized = to_submission_columns(sources)
    n_sources = standardized.count()
    stratum_names = array(
        *(when(col("survey") == stratum.survey, stratum.name) for stratum in strata)
    )
    candidates = standardized.withColumn("stratum", explode(stratum_names)).filter(
        "stratum IS NOT NULL"
    )
    sizes = map_values(
        "stratum",
        {stratum.name: n_sources * stratum.quota // 1000 for stratum in strata},
    )
    sampled = with_known_ids(
        sample_exact_per_group(candidates, "stratum", "source_id", sizes, seed),
        links,
        identities,
    )

    def seeded_hash(salt: str) -> Column:
        return xxhash64(lit(seed), lit(salt), "stratum", "source_id")

    keep_ids = pmod(seeded_hash("keep"), lit(2**32)) < keep_id_rate * 2**32
    sampled = sampled.withColumns(
        {name: when(keep_ids, col(name)) for name in _CATALOG_IDS}
    )
    for stratum in strata:
        sampled = sampled.withColumns(
            {
                name: when(col("stratum") != stratum.name, col(name))
                for name in stratum.hidden
            }
        )
    hashed = sampled.withColumn("_ticket", seeded_hash("order"))
    return number_rows(
        hashed, ["_ticket", "stratum", "source_id"], "target_id"
    ).rows.drop("_ticket", "n_group")
