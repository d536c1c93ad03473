"""Cross-match stored targets to the master catalogue by identifier, by position or by adding a catalogue row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from skyqueue.errors import IntegrityError
from skyqueue.frames import align_to_schema, select_schema, union_by_name
from skyqueue.functions.sphere import separation_arcsec, valid_position
from skyqueue.functions.values import case_when
from skyqueue.operators.cone import join_within_radius
from skyqueue.operators.links import (
    IS_BEST_CURRENT,
    TARGET_ORIGIN,
    filter_best_links,
    filter_current_objects,
    get_matched_pairs,
    filter_target_links,
)
from skyqueue.operators.motion import propagate_positions
from skyqueue.operators.numbering import get_max_value, number_rows
from skyqueue.operators.skew import join_skewed, join_incremental
from skyqueue.runtime import materialize, materialize_with_size
from skyqueue.schemas import CATALOG_SCHEMA, LINK_SCHEMA, MATCH
from skyqueue.settings import CATALOG_EPOCH, CURRENT_VERSION, RUN_ID_SHIFT, MatchPlan

# Key column for each survey whose keys can be submitted with a target, most trusted survey first.
SURVEY_KEYS = {"gaia": "gaia_dr3_source_id", "twomass": "twomass_pts_key"}
IDENTIFIERS = ("catalogid", "identity_id", *SURVEY_KEYS.values())

SURVEY_KEY_PHASE = 1
POSITION_PHASE = 2
NEW_OBJECT_PHASE = 3
PHASE_NAMES = {
    SURVEY_KEY_PHASE: "survey_key",
    POSITION_PHASE: "position",
    NEW_OBJECT_PHASE: "new_object",
}


def find_unmatched_targets(targets: DataFrame, links: DataFrame) -> DataFrame:
    """Return targets with no best current link to an object. Expects ``links`` from :func:`filter_target_links`."""
    return targets.join(
        filter_best_links(links).select("target_id").distinct(),
        "target_id",
        "left_anti",
    )


def explain_unmatched(targets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each unmatched target with its link count and the reason it is unmatched."""
    link_summary = (
        filter_target_links(links)
        .groupBy("target_id")
        .agg(
            expr("count(*) AS n_links"),
            expr(f"bool_or(version_id = {CURRENT_VERSION}) AS has_current"),
            expr(f"bool_or({IS_BEST_CURRENT}) AS has_best"),
            expr(f"bool_or({IS_BEST_CURRENT} AND catalogid IS NOT NULL) AS matched"),
        )
    )
    reason = case_when(
        [
            ("never_linked", "n_links IS NULL"),
            ("null_catalogid", "has_best"),
            ("not_best", "has_current"),
        ],
        otherwise="other_version",
    )
    return (
        targets.join(link_summary, "target_id", "left")
        .filter("matched IS NOT TRUE")
        .select(
            "target_id",
            "added_date",
            expr("coalesce(n_links, 0) AS n_links"),
            reason.alias("reason"),
        )
    )


def resolve_identifiers(
    targets: DataFrame,
    identities: DataFrame,
    sources: DataFrame,
    links: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Resolve identifiers to catalogue ids per ``target_id``, as ``by_identity``, ``by_gaia`` and ``by_twomass``.

    Most identifiers are null, so they are unpivoted and the non-null ones are looked up in a single join. Survey
    links are filtered to those identifiers first, so the remaining work scales with the number of input targets.
    """
    join_keys = ["origin", "source_id"]
    id_columns = {"identity": "identity_id", **SURVEY_KEYS}
    submitted_ids = (
        targets.selectExpr(
            "target_id",
            *(f"{column} AS {origin}" for origin, column in id_columns.items()),
        )
        .unpivot("target_id", list(id_columns), *join_keys)
        .dropna()
    )
    survey_links = (
        filter_best_links(links)
        .filter(col("origin").isin(*SURVEY_KEYS))
        .select(*join_keys, "catalogid")
    )
    survey_links = join_skewed(
        survey_links,
        submitted_ids.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    survey_links = join_incremental(
        survey_links,
        sources.selectExpr("source_id", "survey AS origin"),
        ["source_id", "origin"],
    )
    survey_links = join_incremental(
        survey_links, catalog.select("catalogid"), "catalogid"
    )
    id_lookup = survey_links.groupBy(*join_keys).agg(
        F.min("catalogid").alias("catalogid")
    )
    id_lookup = id_lookup.unionByName(
        identities.selectExpr(
            "'identity' AS origin",
            "identity_id AS source_id",
            "catalogid31 AS catalogid",
        )
    )
    return (
        join_skewed(submitted_ids, id_lookup, join_keys)
        .groupBy("target_id")
        .agg(
            *(
                expr(f"min(if(origin = '{origin}', catalogid, NULL)) AS by_{origin}")
                for origin in id_columns
            )
        )
    )


def audit_identifiers(
    targets: DataFrame,
    identities: DataFrame,
    sources: DataFrame,
    links: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Report resolved catalogue ids, conflicts and the distance to the chosen object for targets with identifiers."""
    targets_with_ids = targets.filter(f"coalesce({', '.join(IDENTIFIERS)}) IS NOT NULL")
    resolved_columns = [
        "by_catalogid",
        "by_identity",
        *(f"by_{survey}" for survey in SURVEY_KEYS),
    ]
    resolved = (
        targets_with_ids.join(
            resolve_identifiers(targets_with_ids, identities, sources, links, catalog),
            "target_id",
            "left",
        )
        .withColumnRenamed("catalogid", "by_catalogid")
        .withColumn("chosen_catalogid", coalesce(*resolved_columns))
    )
    objects = catalog.filter(valid_position()).selectExpr(
        "catalogid AS chosen_catalogid", "ra AS other_ra", "decl AS other_decl"
    )
    has_both_positions = valid_position() & col("other_ra").isNotNull()
    return join_skewed(resolved, objects, "chosen_catalogid", "left").select(
        "target_id",
        *resolved_columns,
        "chosen_catalogid",
        (~least(*resolved_columns).eqNullSafe(greatest(*resolved_columns))).alias(
            "conflicting"
        ),
        when(
            has_both_positions,
            separation_arcsec("ra", "decl", "other_ra", "other_decl"),
        ).alias("distance"),
    )


def find_cone_candidates(
    targets: Sized, catalog: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Return all current objects within the radius of each target, flagging the nearest (then lowest id) as ``best``."""
    objects = filter_current_objects(catalog).select("catalogid", "ra", "decl")
    points = targets.subset(targets.rows.select("target_id", "ra", "decl"))
    pairs = join_within_radius(points, objects, "catalogid", radius_arcsec)
    return pairs.selectExpr(
        "target_id", "catalogid", "distance", "is_nearest AS best", "n_candidates"
    )


def next_catalog_id(catalog: DataFrame, plan: MatchPlan) -> int:
    """Return the highest id allocated to the plan's run plus one, or the first id of its range if none is in use."""
    allocated = catalog.filter(col("catalogid").between(plan.first_id, plan.last_id))
    return get_max_value(allocated, "catalogid", default=plan.first_id - 1) + 1


def allocate_catalog_ids(
    targets: DataFrame, catalog: DataFrame, plan: MatchPlan
) -> DataFrame:
    """Assign consecutive unused catalogue ids in ``target_id`` order; raise if the range has too few ids left."""
    start_id = next_catalog_id(catalog, plan)
    allocated = number_rows(
        targets.select("target_id"), ["target_id"], "catalogid", start=start_id
    )
    if start_id + allocated.n_rows - 1 > plan.last_id:
        raise IntegrityError(
            f"Run {plan.run_id} has {plan.last_id - start_id + 1} catalogue ids left but {allocated.n_rows} are needed"
        )
    return allocated.rows


def match_targets(
    targets: DataFrame,
    links: DataFrame,
    identities: DataFrame,
    sources: DataFrame,
    catalog: DataFrame,
    plan: MatchPlan = MatchPlan(),
) -> DataFrame:
    """Compute new links for unmatched targets. Each step processes only the targets that are still unmatched.

    The steps are: match by submitted catalogue id or identity; match by survey key; link every object within the
    plan's radius; and allocate a new catalogue id. The last two require a valid position.
    """
    unmatched = targets.withColumn("has_position", valid_position())
    if plan.use_motion:
        unmatched = propagate_positions(unmatched, CATALOG_EPOCH)
    pending = materialize_with_size(
        unmatched.select("target_id", "has_position", "ra", "decl", *IDENTIFIERS)
    )
    resolved_ids = resolve_identifiers(
        pending.lookup, identities, sources, links, catalog
    )
    joined = pending.rows.join(resolved_ids, "target_id", "left").selectExpr(
        "target_id",
        "has_position",
        "ra",
        "decl",
        f"coalesce(catalogid, by_identity, {', '.join(f'by_{survey}' for survey in SURVEY_KEYS)}) AS catalogid",
        f"if(coalesce(catalogid, by_identity) IS NULL, {SURVEY_KEY_PHASE}, NULL) AS added_by_phase",
    )
    lookup_results = materialize(joined)
    unresolved = lookup_results.filter("catalogid IS NULL AND has_position")
    cone_matches = find_cone_candidates(
        pending.subset(unresolved), catalog, plan.radius_arcsec
    )
    new_objects = unresolved.join(
        cone_matches.filter("best").select("target_id"), "target_id", "left_anti"
    )
    matches = union_by_name(
        [
            lookup_results.filter("catalogid IS NOT NULL"),
            cone_matches.withColumn("added_by_phase", lit(POSITION_PHASE)),
            allocate_catalog_ids(new_objects, catalog, plan).withColumn(
                "added_by_phase", lit(NEW_OBJECT_PHASE)
            ),
        ]
    )
    link_columns = {
        "best": expr("best IS NOT FALSE"),
        "version_id": lit(CURRENT_VERSION),
        "plan_id": lit(plan.name),
    }
    return select_schema(matches.withColumns(link_columns), MATCH)


def build_link_rows(matches: DataFrame) -> DataFrame:
    """Convert matches to the link table schema."""
    return select_schema(
        matches.withColumns(
            {"origin": lit(TARGET_ORIGIN), "source_id": col("target_id")}
        ),
        LINK_SCHEMA,
    )


def build_new_catalog_rows(matches: DataFrame, targets: DataFrame) -> DataFrame:
    """Build a catalogue row for each newly allocated id, using its target's position."""
    new_objects = matches.filter(f"added_by_phase = {NEW_OBJECT_PHASE}").select(
        "target_id", "catalogid", "version_id"
    )
    rows = join_incremental(
        new_objects,
        targets.select("target_id", "ra", "decl", "pmra", "pmdec", "parallax"),
        "target_id",
    )
    return align_to_schema(
        rows.withColumn("lead_table", lit(TARGET_ORIGIN)), CATALOG_SCHEMA
    )


def id_range_usage(catalog: DataFrame, plan: MatchPlan = MatchPlan()) -> DataFrame:
    """Report id range usage and the next available id per run. The plan's run is always included."""
    ids = catalog.filter("catalogid >= 0").selectExpr(
        f"shiftright(catalogid, {RUN_ID_SHIFT}) AS run_id", "catalogid"
    )
    plan_run = catalog.sparkSession.range(
        plan.run_id, plan.run_id + 1, numPartitions=1
    ).toDF("run_id")
    first_id = f"shiftleft(run_id, {RUN_ID_SHIFT})"
    range_size = 1 << RUN_ID_SHIFT
    n_used = f"coalesce(max_catalogid - {first_id} + 1, 0)"
    return (
        ids.unionByName(plan_run, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            expr("count(catalogid) AS n_objects"),
            expr("min(catalogid) AS min_catalogid"),
            expr("max(catalogid) AS max_catalogid"),
        )
        .selectExpr(
            "int(run_id) AS run_id",
            "n_objects",
            "min_catalogid",
            "max_catalogid",
            f"if({n_used} < {range_size}, {first_id} + {n_used}, NULL) AS next_catalogid",
            f"{range_size} - {n_used} AS n_free",
        )
    )


def find_shared_objects(
    links: DataFrame, targets: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return objects matched to at least two stored targets, with target, program and exposure aggregates."""
    requests = targets.select("target_id", "program").join(
        metadata.filter("active").select("target_id", "active", "n_exposures"),
        "target_id",
        "left",
    )
    return (
        join_skewed(get_matched_pairs(links), requests, "target_id")
        .groupBy("catalogid")
        .agg(
            expr("count(*) AS n_targets"),
            expr("min(target_id) AS first_target_id"),
            expr("count(DISTINCT program) AS n_programs"),
            expr("count(active) AS n_active"),
            expr("sum(n_exposures) AS sum_exposures"),
            expr("max(n_exposures) AS max_exposures"),
        )
        .filter("n_targets > 1")
    )
