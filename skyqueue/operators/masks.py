"""Build and measure bright-neighbour masks: the sky pixels within the exclusion radius of a bright star."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from skyqueue.functions.healpix import MASK_NSIDE, pixel_count, ring_layout, ring_number
from skyqueue.functions.sphere import valid_position
from skyqueue.functions.values import case_when, map_values
from skyqueue.operators.brightness import MAX_BROADCAST_MODES
from skyqueue.operators.skew import broadcast_if_small
from skyqueue.settings import INSTRUMENTS

# For each instrument, the survey that supplies the stars to mask and the magnitude column that sets their radius.
MASK_BAND_BY_INSTRUMENT = {
    "BOSS": ("gaia", "phot_g_mean_mag"),
    "APOGEE": ("twomass", "h_m"),
}


def compute_disc_pixels(discs: DataFrame, keys: Sequence[str], nside: int) -> DataFrame:
    """Return the distinct ``keys`` and ``pixel`` for all pixel centres within ``radius`` degrees of a position.

    A disc intersects a small range of HEALPix rings in one arc each, so only pixels inside it are generated.
    """
    rings = sequence(
        greatest(floor(ring_number(nside, "(decl + radius)")), lit(1)),
        least(ceil(ring_number(nside, "(decl - radius)")), lit(4 * nside - 1)),
    )
    # Solve the haversine formula for the RA difference at which a ring crosses the disc boundary.
    ra_haversine_sql = (
        "(pow(sin(radians(least(radius, 180)) / 2), 2) - pow(sin(radians(ring_decl - decl) / 2), 2))"
        " / (cos(radians(decl)) * cos(radians(ring_decl)))"
    )
    return (
        discs.withColumn("ring", explode(rings))
        .withColumns(ring_layout(nside, "ring"))
        .withColumn("room", expr(ra_haversine_sql))
        .withColumn(
            "half_arc",
            expr("if(room < 0, NULL, degrees(2 * asin(sqrt(least(room, 1)))))"),
        )
        .withColumns(
            {
                "first": expr("ceil((ra - half_arc) * ring_size / 360 - ring_phase)"),
                "last": expr("floor((ra + half_arc) * ring_size / 360 - ring_phase)"),
            }
        )
        .withColumn(
            "place", expr("explode(if(first <= last, sequence(first, last), NULL))")
        )
        .selectExpr(*keys, "ring_start + pmod(place, ring_size) AS pixel")
        .distinct()
    )


def get_exclusion_rules(design_modes: DataFrame) -> DataFrame:
    """Return the valid exclusion radius rules, ``r0 * (lim - magnitude) ** beta``, per mode and instrument."""
    stack_args = ", ".join(
        f"'{name}', {name.lower()}_sky_neighbors_targets" for name in INSTRUMENTS
    )
    return (
        design_modes.selectExpr(
            "design_mode",
            f"stack({len(INSTRUMENTS)}, {stack_args}) AS (fiber_type, rule)",
        )
        .filter(
            "size(rule) = 3 AND forall(rule, term -> term > 0 AND term < double('inf'))"
        )
        .selectExpr(
            "design_mode",
            "fiber_type",
            "get(rule, 0) AS r0",
            "get(rule, 1) AS beta",
            "get(rule, 2) AS lim",
        )
    )


def compute_mask_pixels(
    sources: DataFrame, design_modes: DataFrame, nside: int = MASK_NSIDE
) -> DataFrame:
    """Compute the mask pixels for every mode and instrument, using only the brightest star at each position."""
    instrument = map_values(
        "survey",
        {survey: name for name, (survey, _) in MASK_BAND_BY_INSTRUMENT.items()},
    )
    magnitude = case_when(
        (col(band), f"survey = '{survey}'")
        for survey, band in MASK_BAND_BY_INSTRUMENT.values()
    )
    stars = (
        sources.filter(valid_position())
        .select(
            "ra",
            "decl",
            instrument.alias("fiber_type"),
            magnitude.cast("double").alias("magnitude"),
        )
        .filter("magnitude > 0")
    )
    rules = broadcast_if_small(
        get_exclusion_rules(design_modes), MAX_BROADCAST_MODES * len(INSTRUMENTS)
    )
    discs = (
        stars.join(rules, "fiber_type")
        .filter("magnitude < lim")
        .groupBy("design_mode", "fiber_type", "ra", "decl")
        .agg(expr("max(r0 * pow(lim - magnitude, beta)) / 3600 AS radius"))
    )
    return compute_disc_pixels(discs, ["design_mode", "fiber_type"], nside)


def compute_mask_sizes(
    masks: DataFrame, design_modes: DataFrame, nside: int = MASK_NSIDE
) -> DataFrame:
    """Compute the mask size per mode and instrument, and flag modes that have masks for both instruments."""
    mask_keys = ["design_mode", "fiber_type"]
    sizes = masks.groupBy(*mask_keys).agg(
        expr("count(*) AS n_rows"), expr("count(DISTINCT pixel) AS n_pixels")
    )
    expected = design_modes.selectExpr(
        "design_mode", f"explode(array{INSTRUMENTS}) AS fiber_type"
    )
    return (
        expected.join(sizes, mask_keys, "left")
        .fillna(0)
        .withColumn("sky_fraction", col("n_pixels") / pixel_count(nside))
        .withColumn(
            "in_force", F.min("n_rows").over(Window.partitionBy("design_mode")) > 0
        )
    )


def compare_masks(current_masks: DataFrame, new_masks: DataFrame) -> DataFrame:
    """Count the distinct pixels that ``new_masks`` would keep, add and remove in each mask."""
    mask_keys = ["design_mode", "fiber_type"]
    combined = current_masks.withColumn("fresh", lit(False)).unionByName(
        new_masks.withColumn("fresh", lit(True))
    )
    return (
        combined.filter("pixel IS NOT NULL")
        .groupBy(*mask_keys, "pixel")
        .agg(expr("bool_or(NOT fresh) AS before"), expr("bool_or(fresh) AS after"))
        .groupBy(*mask_keys)
        .agg(
            expr("count_if(before AND after) AS n_kept"),
            expr("count_if(NOT before) AS n_added"),
            expr("count_if(NOT after) AS n_released"),
        )
    )
