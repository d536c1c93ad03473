"""Queries on sky positions, fields and HEALPix pixels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyqueue.operators import fields as field_rules
from skyqueue.operators.history import build_coverage_map
from skyqueue.operators.motion import propagate_catalog_to_year, compute_fiber_positions
from skyqueue.operators.observing import is_live
from skyqueue.plans.layout import write_catalog_by_region
from skyqueue.queries.snapshot import AS_OF, read_tables, read_stored_requests
from skyqueue.runtime import new_scratch_path
from skyqueue.settings import FIELD_PLAN, Clock
from skyqueue.sources.tables import read_table

PREVIOUS_FIELD_PLAN = "eta-6"


def nearest_field(
    spark: SparkSession, data_dir: str, plan_name: str | None = FIELD_PLAN
) -> DataFrame:
    """Return the nearest planned field and its observatory for each stored target."""
    nearest_df = field_rules.with_nearest_field(
        *read_tables(spark, data_dir, "stored_targets", "sky_fields"), plan_name
    )
    return nearest_df.select(
        "target_id",
        "field_id",
        "field_ra",
        "field_dec",
        "observatory",
        "field_separation",
    )


def check_field_separation(
    spark: SparkSession,
    data_dir: str,
    plan_name: str | None = FIELD_PLAN,
    strict: bool = False,
) -> DataFrame:
    """Return targets outside their nearest field's field of view. In strict mode, raise an error if any exist."""
    return field_rules.check_field_of_view(
        nearest_field(spark, data_dir, plan_name), strict=strict
    )


def field_target_demand(
    spark: SparkSession,
    data_dir: str,
    plan_name: str | None = FIELD_PLAN,
    clock: Clock = AS_OF,
) -> DataFrame:
    """Count the active, unexpired targets within each planned field's field of view."""
    planned_fields = field_rules.get_plan_fields(
        read_table(spark, data_dir, "sky_fields"), plan_name
    )
    live_requests = read_stored_requests(spark, data_dir).filter(is_live(clock.tonight))
    return field_rules.compute_field_demand(
        live_requests, planned_fields
    ).withColumnRenamed("field_pk", "pk")


def plan_change_impact(
    spark: SparkSession,
    data_dir: str,
    old_plan: str = PREVIOUS_FIELD_PLAN,
    new_plan: str = FIELD_PLAN,
) -> DataFrame:
    """Summarize how switching field plans reassigns targets between observatories."""
    return field_rules.compare_plans(
        *read_tables(spark, data_dir, "stored_targets", "sky_fields"),
        old_plan,
        new_plan,
    )


def fiber_positions_tonight(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Compute tonight's fibre position for each target from its proper motion and submitted fixed offset."""
    return compute_fiber_positions(read_stored_requests(spark, data_dir), clock.year)


def propagate_catalog(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Propagate the current catalogue from its epoch to the ``clock`` date using proper motion."""
    return propagate_catalog_to_year(
        read_table(spark, data_dir, "sky_catalog"), clock.year
    )


def index_catalog_by_pixel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each object's HEALPix pixel at mask resolution and write the catalogue partitioned by sky region."""
    indexed = write_catalog_by_region(
        read_table(spark, data_dir, "sky_catalog"), new_scratch_path(spark, "catalog")
    )
    return indexed.select("catalogid", "version_id", "pixel", "sky_region")


def sky_coverage_map(spark: SparkSession, data_dir: str, nside: int = 16) -> DataFrame:
    """Count catalogue objects, targets and exposures per HEALPix pixel."""
    return build_coverage_map(
        *read_tables(
            spark, data_dir, "sky_catalog", "stored_targets", "fiber_assignments"
        ),
        nside,
    )
