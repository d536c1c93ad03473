"""Queries for magnitude limits, fibre offsets and bright neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyqueue.operators import brightness
from skyqueue.operators.fields import with_nearest_field
from skyqueue.operators.light_loss import (
    STANDARD_CURVES,
    OffsetCurves,
    build_curves_from_optics,
)
from skyqueue.operators.masks import compare_masks, compute_mask_pixels
from skyqueue.operators.submissions import build_accepted_batch
from skyqueue.plans.load import (
    LoadOptions,
    ScreeningMode,
    build_discarded_rows,
    screen_batch,
)
from skyqueue.queries.snapshot import (
    AS_OF,
    FLAG_MODES,
    read_tables,
    read_stored_requests,
    create_working_copy,
)
from skyqueue.runtime import materialize, run_concurrently, new_scratch_path
from skyqueue.schemas import SUBMISSION_SCHEMA
from skyqueue.settings import FIELD_PLAN, Clock
from skyqueue.sources.mask_files import read_masks, write_masks
from skyqueue.sources.tables import read_table


def _run_magnitude_checks(
    spark: SparkSession, data_dir: str, curves: OffsetCurves
) -> DataFrame:
    requests = read_stored_requests(spark, data_dir)
    if curves.by_setup:
        requests = with_nearest_field(
            requests, read_table(spark, data_dir, "sky_fields"), FIELD_PLAN
        )
    return brightness.check_magnitudes(
        requests, read_table(spark, data_dir, "design_modes"), curves
    )


def _run_brightness_checks(
    spark: SparkSession, data_dir: str, clock: Clock, how: brightness.JoinType = "inner"
) -> DataFrame:
    design_modes, masks = read_tables(spark, data_dir, "design_modes", "bright_masks")
    return brightness.check_brightness(
        read_stored_requests(spark, data_dir), design_modes, masks, clock.year, how=how
    )


def magnitude_limit_check(
    spark: SparkSession, data_dir: str, curves: OffsetCurves = STANDARD_CURVES
) -> DataFrame:
    """Check every stored target against the magnitude limits of each applicable design mode."""
    return _run_magnitude_checks(spark, data_dir, curves).selectExpr(
        "target_id",
        "design_mode",
        "within_limits",
        "excess",
        "waived",
        "magnitude_valid AS valid",
    )


def bright_target_offsets(
    spark: SparkSession, data_dir: str, curves: OffsetCurves = STANDARD_CURVES
) -> DataFrame:
    """Compute each over-bright target's eastward pointing offset per design mode from the given light-loss curves."""
    return _run_magnitude_checks(spark, data_dir, curves).select(
        "target_id", "design_mode", "offset_flag", "offset_arcsec"
    )


def solve_light_loss_offsets(
    spark: SparkSession, data_dir: str, max_offset: float | None = None
) -> DataFrame:
    """Compute offsets per target and design mode from the optics for its site, instrument and sky brightness."""
    fields, design_modes, optics = read_tables(
        spark, data_dir, "sky_fields", "design_modes", "fiber_optics"
    )
    requests = with_nearest_field(
        read_stored_requests(spark, data_dir), fields, FIELD_PLAN
    )
    return brightness.check_magnitudes(
        requests, design_modes, build_curves_from_optics(optics, max_offset)
    ).select(
        *("target_id", "design_mode", "observatory", "fiber_type", "brightness_class"),
        *("excess", "offset_flag", "offset_arcsec"),
    )


def bright_neighbour_check(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Check whether each target's pointing tonight falls on a bright-neighbour mask pixel, per design mode."""
    return _run_brightness_checks(spark, data_dir, clock).selectExpr(
        "target_id", "design_mode", "pixel", "mask_in_force", "neighbour_valid AS valid"
    )


def bright_limit_flags(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Return neighbour and magnitude flags per design mode for every stored target, without filtering any out."""
    return brightness.pivot_mode_flags(
        _run_brightness_checks(spark, data_dir, clock, "left"), FLAG_MODES
    )


def screen_bright_submissions(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = AS_OF,
    screening: ScreeningMode = "discard",
) -> DataFrame:
    """Screen the accepted batch: write the targets that pass and quarantine the over-bright ones."""
    store = create_working_copy(spark, data_dir)
    batch = materialize(build_accepted_batch(store.read("submissions"), clock.tonight))
    screened, _ = screen_batch(store, batch, clock, LoadOptions(screening=screening))
    run_concurrently(
        spark,
        lambda: store.table("screened_submissions", SUBMISSION_SCHEMA).replace(
            screened.filter("NOT discarded")
        ),
        lambda: store.table("quarantine").replace(build_discarded_rows(screened)),
    )
    return screened.select(
        "target_id",
        "sky_brightness_mode",
        "n_modes",
        "n_magnitude_failures",
        "n_neighbour_failures",
        "discarded",
    )


def build_bright_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build new masks from the surveys, write one per design mode and instrument, and read them back."""
    folder = new_scratch_path(spark, "masks")
    write_masks(
        compute_mask_pixels(
            *read_tables(spark, data_dir, "survey_sources", "design_modes")
        ),
        folder,
    )
    return read_masks(spark, folder).select("design_mode", "fiber_type", "pixel")


def preview_mask_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored masks with masks recomputed from the current survey sources and design modes."""
    stored_masks, sources, design_modes = read_tables(
        spark, data_dir, "bright_masks", "survey_sources", "design_modes"
    )
    return compare_masks(stored_masks, compute_mask_pixels(sources, design_modes))
