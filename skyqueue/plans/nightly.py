"""Build and export each observatory's nightly list of targets that still need observing."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from skyqueue.errors import ConfigurationError
from skyqueue.frames import select_schema
from skyqueue.functions.values import map_values
from skyqueue.operators.brightness import (
    check_brightness,
    pivot_mode_flags,
    get_mode_labels,
)
from skyqueue.operators.fields import with_nearest_field
from skyqueue.operators.light_loss import STANDARD_CURVES, OffsetCurves
from skyqueue.operators.links import get_linked_objects
from skyqueue.operators.observing import (
    get_valid_exposures,
    is_on_hold,
    is_live,
    join_linked_objects,
    filter_incomplete_pairs,
)
from skyqueue.operators.registry import join_target_metadata
from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import materialize, run_concurrently
from skyqueue.schemas import DESIGN_MODE_RESULT, NIGHTLY_TARGET
from skyqueue.settings import (
    FIELD_PLAN,
    OBSERVATORIES,
    Clock,
    Observatory,
    find_observatory,
)
from skyqueue.sources import files
from skyqueue.sources.outputs import Output
from skyqueue.sources.tables import TableStore

logger = logging.getLogger(__name__)

_CURRENT_FOLDER = "current"


@dataclass(frozen=True)
class NightlyOptions:
    """Options for building a nightly target list.

    ``best_only`` ignores links that are not marked as best, regardless of version. ``strict`` excludes requests
    that are marked as observed, have priority 0 or start later. ``epoch_offset`` is subtracted from the log's
    epochs to convert them to MJDs. ``flag_modes`` lists the design modes that get flag columns (default: all).
    ``by_mode`` outputs one row per applicable mode instead, with its offset and brightness check results.
    """

    field_plan: str | None = FIELD_PLAN
    best_only: bool = False
    strict: bool = False
    epoch_offset: float = 0.0
    flag_modes: Sequence[str] | None = None
    by_mode: bool = False
    curves: OffsetCurves = STANDARD_CURVES


class Export(NamedTuple):
    observatory: str
    output: Output
    n_rows: int


def get_requests_with_fields(
    store: TableStore, night: int, options: NightlyOptions = NightlyOptions()
) -> DataFrame:
    """Return the requests active on ``night``, each with its nearest field and that field's observatory."""
    requests = join_target_metadata(
        store.read("stored_targets"),
        store.read("stored_metadata").filter(is_live(night)),
    )
    return with_nearest_field(requests, store.read("sky_fields"), options.field_plan)


def get_tonight_requests(
    store: TableStore,
    clock: Clock,
    sites: Sequence[Observatory] = OBSERVATORIES,
    options: NightlyOptions = NightlyOptions(),
) -> DataFrame:
    """Return the requests assigned to ``sites`` that are active on their site's current ``night``."""
    night_by_site = {site.name: clock.night_at(site) for site in sites}
    requests = get_requests_with_fields(
        store, min(night_by_site.values(), default=clock.tonight), options
    )
    active = requests.withColumn(
        "night", map_values("observatory", night_by_site)
    ).filter(isnotnull("night") & is_live("night"))
    return active.filter(~is_on_hold("night")) if options.strict else active


def get_request_object_pairs(
    store: TableStore, requests: DataFrame, options: NightlyOptions = NightlyOptions()
) -> DataFrame:
    """Return one row per request and linked catalogue object."""
    links = store.read("catalog_links")
    objects = get_linked_objects(
        links.filter("best") if options.best_only else links, store.read("sky_catalog")
    )
    return join_linked_objects(requests, objects)


def get_eligible_pairs(
    store: TableStore,
    requests: DataFrame,
    options: NightlyOptions = NightlyOptions(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the (request, linked object) pairs that still need exposures, with ``n_done``.

    ``requests`` must already be assigned to fields.
    """
    exposures = get_valid_exposures(
        store.read("fiber_assignments"), options.epoch_offset
    )
    return filter_incomplete_pairs(
        get_request_object_pairs(store, requests, options), exposures, keep
    )


def _with_brightness_flags(
    store: TableStore, eligible: DataFrame, clock: Clock, options: NightlyOptions
) -> DataFrame:
    """Add brightness check results to the eligible pairs and select the observatory export columns."""
    design_modes = store.read("design_modes")
    masks = store.read("bright_masks")
    requests = eligible.drop("catalogid", "n_done")
    # The pivot already aggregates flags per target, so only the per-mode output needs deduplicated requests.
    if options.by_mode:
        requests = requests.distinct()
    results = check_brightness(
        requests, design_modes, masks, clock.year, options.curves, "left"
    )
    if options.by_mode:
        renamed = results.withColumnsRenamed(
            {"magnitude_valid": "mag_lim_valid", "neighbour_valid": "bn_valid"}
        )
        return select_schema(
            join_skewed(eligible, renamed, "target_id"),
            NIGHTLY_TARGET | DESIGN_MODE_RESULT,
        )
    flags = pivot_mode_flags(
        results,
        (
            get_mode_labels(design_modes)
            if options.flag_modes is None
            else options.flag_modes
        ),
    )
    return select_schema(
        join_skewed(eligible, flags, "target_id"), NIGHTLY_TARGET | dict(flags.dtypes)
    )


def export_nightly(
    store: TableStore,
    folder: str,
    clock: Clock,
    observatories: Sequence[str] | None = None,
    options: NightlyOptions = NightlyOptions(),
) -> list[Export]:
    """Write a dated Parquet export for each of ``observatories`` (default: all) and mark it as current.

    Each list covers its own site's current night, and all lists are computed together. Brightness checks run only
    on eligible targets. Empty lists are also written, and a rerun overwrites that day's export.
    """
    sites = (
        OBSERVATORIES
        if observatories is None
        else list(dict.fromkeys(map(find_observatory, observatories)))
    )
    requests = get_tonight_requests(store, clock, sites, options)
    eligible, n_stored = run_concurrently(
        store.spark,
        lambda: materialize(
            get_eligible_pairs(
                store, requests, options, keep=[*NIGHTLY_TARGET, "night"]
            )
        ),
        store.read("stored_targets").count,
    )
    export_rows = materialize(_with_brightness_flags(store, eligible, clock, options))
    exports = run_concurrently(
        store.spark,
        *(partial(_export_site, export_rows, site, folder, clock) for site in sites),
    )
    for export in exports:
        logger.info(
            "Exported %d eligible rows for %s, of %d targets",
            export.n_rows,
            export.observatory,
            n_stored,
        )
    return exports


def _export_site(
    listed: DataFrame, site: Observatory, folder: str, clock: Clock
) -> Export:
    spark = listed.sparkSession
    prefix = site.name.lower()
    name = f"targets_{prefix}_{clock.today}"
    output = Output(spark, f"{folder}/{prefix}/{name}", dict(listed.dtypes))
    n_rows = output.replace(
        listed.filter(col("observatory") == site.name).orderBy("target_id", "catalogid")
    )
    if not files.exists(spark, marker := f"{folder}/{prefix}/{_CURRENT_FOLDER}/{name}"):
        files.create_marker(spark, marker)
    return Export(site.name, output, n_rows)


def get_current_export_path(spark: SparkSession, folder: str, observatory: str) -> str:
    """Return the path of the observatory's latest export that has a marker in its ``current`` folder."""
    site_folder = f"{folder}/{find_observatory(observatory).name.lower()}"
    markers = files.list_folder(spark, f"{site_folder}/{_CURRENT_FOLDER}")
    if not markers or not files.exists(
        spark, path := f"{site_folder}/{markers[-1].name}"
    ):
        raise ConfigurationError(f"{site_folder} holds no complete current export")
    return path
