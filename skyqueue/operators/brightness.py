"""Brightness checks that protect the detectors: target magnitude limits and proximity to bright neighbours.

Both checks operate on one row per request and applicable design mode. A request is any row with the
submission columns: either a new submission or a stored target with its metadata.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    explode,
    expr,
    lit,
    struct,
)

from skyqueue.frames import union_by_name
from skyqueue.functions.healpix import MASK_NSIDE, with_pixel
from skyqueue.functions.magnitudes import LIMIT_BANDS, clean_limits, magnitude_array
from skyqueue.functions.sphere import valid_position
from skyqueue.functions.values import case_when
from skyqueue.operators.light_loss import (
    OFFSET_APPLIED,
    STANDARD_CURVES,
    OffsetCurves,
    with_offsets,
)
from skyqueue.operators.motion import apply_offsets, propagate_positions
from skyqueue.operators.skew import broadcast_if_small, inline_if_small, join_skewed
from skyqueue.runtime import materialize_with_size
from skyqueue.settings import BRIGHTNESS_CLASSES, BRIGHTNESS_MODES, INSTRUMENTS

logger = logging.getLogger(__name__)

# Design modes are maintained by hand, so the table is normally small. Above this size it uses a regular join.
MAX_BROADCAST_MODES = 1000
_MAX_MODES_IN_WARNING = 20

# With "left", a request with no applicable mode keeps one row with a null mode.
JoinType = Literal["inner", "left"]


def _limits_by_instrument(design_modes: DataFrame) -> DataFrame:
    """Unpivot to one row per mode and instrument, with the limit arrays ``minima`` and ``maxima``."""
    stack_args = ", ".join(
        f"'{name}', {name.lower()}_bright_limit_targets_min, {name.lower()}_bright_limit_targets_max"
        for name in INSTRUMENTS
    )
    unpivoted = design_modes.selectExpr(
        "design_mode",
        f"stack({len(INSTRUMENTS)}, {stack_args}) AS (fiber_type, minima, maxima)",
    )
    return unpivoted.withColumns(
        {name: clean_limits(name) for name in ("minima", "maxima")}
    )


def mode_limits(design_modes: DataFrame) -> DataFrame:
    """Return one row per mode, instrument and band that has a magnitude limit."""
    return (
        _limits_by_instrument(design_modes)
        .selectExpr("*", f"posexplode(array{tuple(LIMIT_BANDS)}) AS (place, band)")
        .selectExpr(
            "design_mode",
            "fiber_type",
            "band",
            "get(minima, place) AS mag_min",
            "get(maxima, place) AS mag_max",
        )
        .filter("mag_min IS NOT NULL OR mag_max IS NOT NULL")
    )


def get_mode_labels(design_modes: DataFrame) -> list[str]:
    """Return the sorted names of all design modes, for use in column names."""
    return sorted(
        row.design_mode for row in design_modes.select("design_mode").collect()
    )


def filter_checkable_requests(requests: DataFrame) -> DataFrame:
    """Keep the requests with a known instrument and brightness mode."""
    return requests.filter(
        f"fiber_type IN {INSTRUMENTS} AND sky_brightness_mode IN {BRIGHTNESS_MODES}"
    )


def join_applicable_modes(
    requests: DataFrame, design_modes: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Join each request to the limits of every mode in its brightness class; 'either' matches both classes."""
    mode_class = case_when(
        (name, f"startswith(design_mode, '{name}')") for name in BRIGHTNESS_CLASSES
    )
    limits = _limits_by_instrument(design_modes).withColumn(
        "brightness_class", mode_class
    )
    classes = expr(
        f"if(sky_brightness_mode = 'either', array{BRIGHTNESS_CLASSES}, array(sky_brightness_mode))"
    )
    return (
        filter_checkable_requests(requests)
        .withColumn("brightness_class", explode(classes))
        .join(
            broadcast_if_small(limits, MAX_BROADCAST_MODES * len(INSTRUMENTS)),
            ["brightness_class", "fiber_type"],
            how,
        )
    )


def check_magnitudes(
    requests: DataFrame,
    design_modes: DataFrame,
    curves: OffsetCurves = STANDARD_CURVES,
    how: JoinType = "inner",
) -> DataFrame:
    """Check each request against the magnitude limits of each applicable mode, computing an offset where one helps.

    Adds ``excess`` (magnitudes by which the target is too bright), ``within_limits``, ``offset_flag``,
    ``offset_arcsec``, ``waived`` (true if an offset removes the excess) and the result ``magnitude_valid``.
    Missing magnitudes are skipped. Site-specific curves require an ``observatory`` column.
    """
    max_diff_sql = "array_max(zip_with({}, {}, (low, high) -> low - high))"
    compared = join_applicable_modes(
        requests.withColumn("magnitudes", magnitude_array()), design_modes, how
    ).withColumns(
        {
            "excess": expr(max_diff_sql.format("minima", "magnitudes")),
            "shortfall": expr(max_diff_sql.format("magnitudes", "maxima")),
        }
    )
    return (
        with_offsets(compared, curves)
        .withColumn(
            "within_limits", expr("(excess >= 0 OR shortfall >= 0) IS NOT TRUE")
        )
        .withColumn("waived", col("offset_flag") == OFFSET_APPLIED)
        .withColumn("magnitude_valid", expr("within_limits OR waived"))
        .drop("magnitudes", "minima", "maxima", "shortfall")
    )


def get_mask_availability(design_modes: DataFrame, masks: DataFrame) -> DataFrame:
    """Return each ``design_mode`` with ``mask_in_force``, which is true if it has a mask for both instruments."""
    available_masks = (
        masks.filter(f"fiber_type IN {INSTRUMENTS}")
        .select("design_mode", "fiber_type")
        .distinct()
    )
    defined_modes = design_modes.selectExpr("design_mode", "true AS listed")
    modes = (
        union_by_name([available_masks, defined_modes])
        .groupBy("design_mode")
        .agg(
            expr(f"count(fiber_type) = {len(INSTRUMENTS)} AS mask_in_force"),
            expr("bool_or(listed) AS listed"),
        )
    )
    return modes.filter("listed").drop("listed")


def check_brightness(
    requests: DataFrame,
    design_modes: DataFrame,
    masks: DataFrame,
    year: float,
    curves: OffsetCurves = STANDARD_CURVES,
    how: JoinType = "inner",
) -> DataFrame:
    """Run :func:`check_magnitudes`, then check each row's pointing at epoch ``year`` against its mode's mask.

    Returns ``target_id``, ``design_mode``, ``waived``, ``offset_arcsec``, ``pixel``, ``mask_in_force`` and the
    results ``magnitude_valid`` and ``neighbour_valid``, for the requests with a valid position. Masks grow with
    sky coverage, so for a small batch they are only scanned for the batch's pixels rather than shuffled.
    """
    modes = inline_if_small(
        get_mask_availability(design_modes, masks), MAX_BROADCAST_MODES
    )
    if unmasked := sorted(
        row.design_mode
        for row in modes.filter("NOT mask_in_force").take(_MAX_MODES_IN_WARNING)
    ):
        logger.warning(
            "Design modes without a mask pass the neighbour check unchecked: %s",
            ", ".join(unmasked),
        )

    checked = check_magnitudes(
        requests.filter(valid_position()), design_modes, curves, how
    )
    propagated = propagate_positions(
        apply_offsets(checked, col("offset_arcsec"), lit(0.0)), year
    )
    mask_keys = ["design_mode", "fiber_type"]
    pointings = materialize_with_size(
        with_pixel(propagated, MASK_NSIDE).select(
            "target_id",
            "pixel",
            *mask_keys,
            "waived",
            "offset_arcsec",
            "magnitude_valid",
        )
    )
    # Joining on pixel alone colocates a request's rows, so they compress well and are aggregated before a shuffle.
    matched_masks = pointings.narrow_down(
        masks.select("pixel", *mask_keys).dropna(), "pixel"
    )
    masked_pixels = matched_masks.groupBy("pixel").agg(
        collect_set(struct(*mask_keys)).alias("spoilt_in")
    )
    is_masked = array_contains("spoilt_in", struct(*mask_keys)).eqNullSafe(True)
    # Force a sort-merge join: masks compress so well that file size estimates would broadcast millions of pixels.
    return (
        join_skewed(pointings.rows, masked_pixels.hint("merge"), "pixel", "left")
        .join(modes, "design_mode", "left")
        .withColumn("neighbour_valid", ~is_masked | ~col("mask_in_force"))
        .drop("fiber_type", "spoilt_in")
    )


def flag_columns(labels: Sequence[str]) -> dict[str, tuple[str, str]]:
    """Map each flag column name, in output order, to its check result column and design mode."""
    return {
        f"{prefix}_{label}_valid": (result_column, label)
        for prefix, result_column in (
            ("bn", "neighbour_valid"),
            ("mag_lim", "magnitude_valid"),
        )
        for label in labels
    }


def usable_mode_count(labels: Sequence[str]) -> Column:
    """Count the modes for which a row's neighbour and magnitude flags are both true."""
    return expr(
        " + ".join(
            [
                "0",
                *(
                    f"int(`bn_{label}_valid` AND `mag_lim_{label}_valid`)"
                    for label in labels
                ),
            ]
        )
    )


def pivot_mode_flags(check_results: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Pivot :func:`check_brightness` output to one row per ``target_id``, with neighbour and magnitude flags per mode.

    Both flags are false for a mode that does not apply to the request.
    """
    flags = [
        bool_or(col(result_column) & col("design_mode").eqNullSafe(label)).alias(name)
        for name, (result_column, label) in flag_columns(labels).items()
    ]
    return (
        check_results.groupBy("target_id").agg(*flags)
        if flags
        else check_results.select("target_id").distinct()
    )


def screen_requests(
    batch: DataFrame,
    design_modes: DataFrame,
    masks: DataFrame,
    year: float,
    curves: OffsetCurves = STANDARD_CURVES,
) -> DataFrame:
    """Count each request's offsets and failed checks, and set its ``discarded`` flag.

    A request with a specific brightness class must pass every mode in that class. An 'either' request is always kept.
    """
    counts = (
        check_brightness(batch, design_modes, masks, year, curves)
        .groupBy("target_id")
        .agg(
            expr("int(count(*)) AS n_modes"),
            expr("int(count_if(waived)) AS n_offset_modes"),
            expr("int(count_if(NOT magnitude_valid)) AS n_magnitude_failures"),
            expr("int(count_if(NOT neighbour_valid)) AS n_neighbour_failures"),
        )
    )
    screened = batch.join(counts, "target_id", "left").fillna(0, counts.columns[1:])
    discard_condition = "sky_brightness_mode <> 'either' AND n_magnitude_failures + n_neighbour_failures > 0"
    return screened.withColumn("discarded", expr(discard_condition))
