"""Quality metrics for positional matching: radius selection, proper motion effects and accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, min_by

from skyqueue.functions.sphere import valid_position
from skyqueue.functions.values import case_when
from skyqueue.operators.cone import (
    distance_sort_key,
    select_nearest_pairs,
    cone_join,
    distinct_positions,
    with_nearest,
)
from skyqueue.operators.crossmatch import PHASE_NAMES
from skyqueue.operators.links import filter_current_objects, get_source_matches
from skyqueue.operators.motion import (
    MAS_PER_ARCSEC,
    has_proper_motion,
    propagate_positions,
)
from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import materialize
from skyqueue.settings import CATALOG_EPOCH

SWEEP_RADII_MAS = (250, 500, 1000, 2000, 5000)

# Large enough to exclude the true counterpart, but small enough to preserve the local object density.
CHANCE_DISPLACEMENT_DEGREES = 0.005


def get_catalog_positions(catalog: DataFrame) -> DataFrame:
    """Return the distinct positions in the current catalogue, for use with :func:`with_nearest`."""
    return distinct_positions(filter_current_objects(catalog), "catalogid")


def measure_proper_motion_effect(
    targets: DataFrame, catalog: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Match each moving target at both its stored and catalogue-epoch positions, in one catalogue scan."""
    moving_targets = targets.filter(valid_position() & has_proper_motion())
    propagated = propagate_positions(
        moving_targets.selectExpr("*", "ra AS stored_ra", "decl AS stored_decl"),
        CATALOG_EPOCH,
    )
    probes = propagated.selectExpr(
        "target_id",
        "stack(2, false, stored_ra, stored_decl, true, ra, decl) AS (moved, ra, decl)",
    )
    return (
        with_nearest(probes, get_catalog_positions(catalog), "catalogid", radius_arcsec)
        .groupBy("target_id")
        .agg(
            F.expr("min(catalogid) FILTER (WHERE NOT moved) AS static_catalogid"),
            F.expr("min(catalogid) FILTER (WHERE moved) AS moved_catalogid"),
            F.expr("min(distance) FILTER (WHERE moved) AS moved_distance"),
        )
        .withColumn("changed", F.expr("NOT (static_catalogid <=> moved_catalogid)"))
    )


def sweep_match_radii(
    targets: DataFrame, catalog: DataFrame, radii_mas: Sequence[int] = SWEEP_RADII_MAS
) -> DataFrame:
    """Count matched, ambiguous and chance matches at each radius, using a single join at the largest radius.

    Chance matches are those found after displacing every target towards the equator.
    """
    displacement_sql = f"{CHANCE_DISPLACEMENT_DEGREES}D"
    target_positions = distinct_positions(targets, "target_id").withColumnRenamed(
        "n_copies", "n_targets"
    )
    probes = target_positions.withColumn(
        "displaced", F.expr("explode(array(false, true))")
    ).withColumn(
        "decl",
        F.expr(
            f"if(displaced, if(decl > 0, decl - {displacement_sql}, decl + {displacement_sql}), decl)"
        ),
    )
    count_exprs = {
        radius: f"sum(if(distance <= {radius / MAS_PER_ARCSEC}D, n_copies, 0))"
        for radius in radii_mas
    }
    probe_counts = (
        cone_join(
            probes, get_catalog_positions(catalog), max(radii_mas) / MAS_PER_ARCSEC
        )
        .groupBy("target_id", "displaced", "n_targets")
        .agg(
            F.expr(
                f"map({', '.join(f'{radius}, {expr}' for radius, expr in count_exprs.items())}) AS within"
            )
        )
        .selectExpr(
            "displaced", "n_targets", "explode(within) AS (radius_mas, n_objects)"
        )
    )
    totals = targets.filter(valid_position()).agg(F.expr("count(*) AS n_used"))
    totals = totals.withColumn("radius_mas", explode(lit(list(radii_mas))))

    def sum_if(value: str, condition: str, alias: str):
        return F.expr(
            f"coalesce(sum({value}) FILTER (WHERE {condition}), 0) AS {alias}"
        )

    return (
        probe_counts.unionByName(totals, allowMissingColumns=True)
        .groupBy("radius_mas")
        .agg(
            F.expr("max(n_used) AS n_targets"),
            sum_if("n_targets * n_objects", "NOT displaced", "n_pairs"),
            sum_if("n_targets", "NOT displaced AND n_objects >= 1", "n_matched"),
            sum_if("n_targets", "NOT displaced AND n_objects >= 2", "n_ambiguous"),
            sum_if("n_targets", "displaced AND n_objects >= 1", "n_chance"),
        )
    )


def match_surveys(
    sources: DataFrame, left_survey: str, right_survey: str, radius_arcsec: float
) -> DataFrame:
    """Match each source in ``left_survey`` to its nearest neighbour in ``right_survey`` and flag mutual matches."""
    left_id = f"{left_survey}_id"
    right_id = f"{right_survey}_id"
    left_sources, right_sources = (
        sources.filter((col("survey") == survey) & valid_position()).select(
            col("source_id").alias(id_col), "ra", "decl"
        )
        for survey, id_col in ((left_survey, left_id), (right_survey, right_id))
    )
    pairs = materialize(
        cone_join(
            distinct_positions(left_sources, left_id).drop("n_copies"),
            distinct_positions(right_sources, right_id),
            radius_arcsec,
        )
    )
    reverse_matches = pairs.groupBy(right_id).agg(
        min_by(left_id, distance_sort_key(left_id, radius_arcsec)).alias("chosen_back")
    )
    position_matches = join_skewed(
        select_nearest_pairs(pairs, right_id, radius_arcsec), reverse_matches, right_id
    )
    return join_skewed(left_sources, position_matches, ["ra", "decl"], "left").select(
        left_id,
        right_id,
        "distance",
        F.expr("coalesce(n_candidates, 0) AS n_candidates"),
        col(left_id).eqNullSafe(col("chosen_back")).alias("mutual"),
    )


def _with_ground_truth(predictions: DataFrame, links: DataFrame) -> DataFrame:
    """Flag whether each source has a ``known`` match and whether its predicted ``catalogid`` is ``correct``."""
    source_keys = ["survey", "source_id"]
    ground_truth = get_source_matches(links)
    return (
        predictions.join(
            ground_truth.select(*source_keys).distinct().withColumn("known", lit(True)),
            source_keys,
            "left",
        )
        .join(
            ground_truth.withColumn("correct", lit(True)),
            [*source_keys, "catalogid"],
            "left",
        )
        .fillna(False, ["known", "correct"])
    )


def compute_positional_accuracy(
    sources: DataFrame, catalog: DataFrame, links: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Evaluate nearest-neighbour matches within the radius against the known links, per survey."""
    valid_sources = sources.filter(valid_position()).select(
        "survey", "source_id", "ra", "decl"
    )
    predictions = with_nearest(
        valid_sources, get_catalog_positions(catalog), "catalogid", radius_arcsec
    )
    return (
        _with_ground_truth(predictions, links)
        .withColumn("guessed", isnotnull("catalogid"))
        .groupBy("survey")
        .agg(
            F.expr("count(*) AS n_sources"),
            F.expr("count_if(correct) AS n_correct"),
            F.expr("count_if(guessed AND known AND NOT correct) AS n_wrong"),
            F.expr("count_if(known AND NOT guessed) AS n_missed"),
            F.expr("count_if(guessed AND NOT known) AS n_extra"),
            F.expr("count_if(NOT guessed AND NOT known) AS n_neither"),
            F.expr("try_divide(count_if(correct), count_if(known)) AS recall"),
        )
    )


def score_matches(sample: DataFrame, matches: DataFrame, links: DataFrame) -> DataFrame:
    """Evaluate a hold-out sample's best matches against the known links, per stratum and matching phase."""
    phase = case_when(
        [
            ("unmatched", "catalogid IS NULL"),
            *((name, f"added_by_phase = {n}") for n, name in PHASE_NAMES.items()),
        ],
        otherwise="known_id",
    )
    sample_targets = sample.select("target_id", "stratum", "survey", "source_id")
    return (
        _with_ground_truth(
            sample_targets.join(matches.filter("best"), "target_id", "left"), links
        )
        .groupBy("stratum", phase.alias("step"))
        .agg(
            F.expr("count(*) AS n_targets"),
            F.expr("count_if(known) AS n_known"),
            F.expr("count_if(correct) AS n_correct"),
        )
    )
