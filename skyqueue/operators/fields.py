"""Assign targets to the fields (telescope pointings) of an observing plan."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from skyqueue.errors import ConfigurationError, ValidationError
from skyqueue.frames import union_by_name
from skyqueue.functions.sphere import (
    ARCSEC_PER_DEGREE,
    haversine_sql,
    separation,
    unit_vector,
    valid_position,
)
from skyqueue.functions.values import map_values
from skyqueue.operators.cone import cone_join, distinct_positions, with_nearest
from skyqueue.operators.field_index import build_candidate_index, position_to_tile
from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import materialize, materialize_with_metrics, session_settings
from skyqueue.settings import OBSERVATORIES, Observatory

# Broadcast row limits for a plan's fields and its spatial index: about 5 MB and 64 MB respectively.
MAX_BROADCAST_FIELDS = 50_000
MAX_BROADCAST_CANDIDATES = 1_000_000

_SQUARE_DEGREES_OF_SKY = 4 * math.pi * math.degrees(1) ** 2


def get_plan_fields(fields: DataFrame, plan_name: str | None) -> DataFrame:
    """Return the schedulable fields of an observing plan that have a valid centre."""
    if not plan_name:
        raise ConfigurationError("No field plan was given")
    return fields.filter(
        (col("plan_name") == plan_name)
        & col("scheduling")
        & valid_position("racen", "deccen")
    ).selectExpr(
        "pk AS field_pk",
        "field_id",
        "racen AS field_ra",
        "deccen AS field_dec",
        "observatory",
    )


def with_nearest_field(
    targets: DataFrame,
    fields: DataFrame,
    plan_name: str | None,
    max_broadcast_fields: int = MAX_BROADCAST_FIELDS,
) -> DataFrame:
    """Assign each target with a valid position to the nearest field of a plan, regardless of distance.

    Adds the columns of :func:`get_plan_fields` and ``field_separation`` in degrees. Ties are broken by the lowest
    ``field_pk``. If the plan is small enough to broadcast, the targets are not shuffled.
    """
    plan_fields = get_plan_fields(fields, plan_name)
    centres = plan_fields.selectExpr("field_pk", "field_ra AS ra", "field_dec AS decl")
    local_centres = centres.limit(max_broadcast_fields + 1).toArrow()
    if local_centres.num_rows == 0:
        raise ConfigurationError(f"The field plan {plan_name!r} has no fields")
    valid_targets = targets.filter(valid_position())
    index = (
        build_candidate_index(local_centres, MAX_BROADCAST_CANDIDATES)
        if local_centres.num_rows <= max_broadcast_fields
        else None
    )
    if index is not None:
        matched = _nearest_by_index(valid_targets, index).join(
            broadcast(plan_fields), "field_pk", "left"
        )
    else:
        matched = join_skewed(
            _nearest_by_expanding_radius(valid_targets, centres),
            plan_fields,
            "field_pk",
        )
    return matched.withColumn(
        "field_separation", separation("ra", "decl", "field_ra", "field_dec")
    )


def _nearest_by_index(targets: DataFrame, index: pa.Table) -> DataFrame:
    """Select the nearest candidate field in each target's tile, using two broadcast joins to avoid a shuffle."""
    # Avoid a LocalRelation: rows embedded in the query plan would be traversed on every optimizer pass.
    with session_settings(
        targets.sparkSession, {"spark.sql.execution.arrow.localRelationThreshold": 0}
    ):
        index_df = targets.sparkSession.createDataFrame(index)
    candidates, alternatives = (
        index_df.toDF(*(f"{prefix}_{name}" for name in index.column_names))
        for prefix in ("own", "rival")
    )
    vector = unit_vector()
    dot_diff = " + ".join(f"{axis} * (rival{axis} - own{axis})" for axis in vector)
    candidate_rank, alternative_rank = (
        f"named_struct('angle', {haversine_sql('ra', 'decl', f'{prefix}_ra', f'{prefix}_decl')}, 'pk', {prefix}_field_pk)"
        for prefix in ("own", "rival")
    )
    # Compare by dot product, falling back to the exact comparison for near ties.
    is_closer = f"rival_field_pk <> own_field_pk AND if(abs({dot_diff}) > 1e-12, {dot_diff} > 0, {alternative_rank} < {candidate_rank})"
    return (
        targets.withColumns({**vector, "own_tile": position_to_tile()})
        .join(broadcast(candidates), "own_tile")
        .join(
            broadcast(alternatives),
            expr(f"own_tile = rival_tile AND {is_closer}"),
            "left_anti",
        )
        .withColumn("field_pk", col("own_field_pk"))
        .drop(*vector, *candidates.columns)
    )


def _nearest_by_expanding_radius(targets: DataFrame, centres: DataFrame) -> DataFrame:
    """Run cone searches, starting at the mean field spacing and doubling the radius until every position is matched."""
    positions, n_fields = materialize_with_metrics(
        distinct_positions(centres, "field_pk"), F.count("*")
    )
    unmatched = materialize(targets.select("ra", "decl").distinct())
    radius = math.sqrt(_SQUARE_DEGREES_OF_SKY / n_fields) * ARCSEC_PER_DEGREE
    matches = []
    while not matches or not unmatched.isEmpty():
        nearest = materialize(
            with_nearest(unmatched, positions, "field_pk", radius).select(
                "ra", "decl", "field_pk"
            )
        )
        matches.append(nearest.filter("field_pk IS NOT NULL"))
        unmatched = nearest.filter("field_pk IS NULL").drop("field_pk")
        radius *= 2
    return join_skewed(targets, union_by_name(matches), ["ra", "decl"])


def _field_radius(sites: Sequence[Observatory]) -> Column:
    return map_values("observatory", {site.name: site.field_radius for site in sites})


def check_field_of_view(
    assigned_targets: DataFrame,
    sites: Sequence[Observatory] = OBSERVATORIES,
    strict: bool = False,
) -> DataFrame:
    """Return targets outside the field of view of their nearest field. In strict mode, raise if there are any."""
    out_of_view = assigned_targets.withColumn(
        "field_radius", _field_radius(sites)
    ).filter("field_separation > field_radius")
    if strict and (
        counts := sorted(out_of_view.groupBy("observatory").count().collect())
    ):
        summary = ", ".join(
            f"{count} at {observatory}" for observatory, count in counts
        )
        raise ValidationError(f"Targets lie outside the field of view: {summary}")
    return out_of_view.select(
        "target_id", "field_id", "observatory", "field_separation", "field_radius"
    )


def compute_field_demand(
    requests: DataFrame,
    plan_fields: DataFrame,
    sites: Sequence[Observatory] = OBSERVATORIES,
) -> DataFrame:
    """Aggregate the requests within each plan field's field of view, whether or not it is their nearest field."""
    fields = plan_fields.withColumn("field_radius", _field_radius(sites)).filter(
        "field_radius IS NOT NULL"
    )
    in_view = cone_join(
        fields.selectExpr(
            "field_pk", "field_radius", "field_ra AS ra", "field_dec AS decl"
        ),
        requests.select("target_id", "fiber_type", "priority", "ra", "decl"),
        max(site.field_radius for site in sites) * ARCSEC_PER_DEGREE,
        cell_radii=2,
    ).filter(separation("ra", "decl", "other_ra", "other_decl") <= col("field_radius"))
    demand = (
        in_view.withColumn(
            "n_fields", F.count("*").over(Window.partitionBy("target_id"))
        )
        .groupBy("field_pk")
        .agg(
            expr("count(*) AS n_targets"),
            expr("count_if(fiber_type = 'BOSS') AS n_boss"),
            expr("count_if(fiber_type = 'APOGEE') AS n_apogee"),
            expr("count_if(n_fields = 1) AS n_only_here"),
            expr("max(priority) AS max_priority"),
        )
    )
    return (
        fields.select("field_pk", "field_id", "observatory")
        .join(demand, "field_pk", "left")
        .fillna(0, ["n_targets", "n_boss", "n_apogee", "n_only_here"])
    )


def compare_plans(
    targets: DataFrame, fields: DataFrame, old_plan: str, new_plan: str
) -> DataFrame:
    """Summarize how targets' observatories and separations from their field centres change between two plans."""
    old_assignments = with_nearest_field(
        targets.select("ra", "decl"), fields, old_plan
    ).selectExpr(
        "ra",
        "decl",
        "observatory AS old_observatory",
        "field_separation AS old_separation",
    )
    return (
        with_nearest_field(old_assignments, fields, new_plan)
        .groupBy("old_observatory", col("observatory").alias("new_observatory"))
        .agg(
            expr("count(*) AS n_targets"),
            expr("count_if(field_separation < old_separation) AS n_closer"),
            expr("avg(old_separation) AS mean_old_separation"),
            expr("avg(field_separation) AS mean_new_separation"),
        )
    )
