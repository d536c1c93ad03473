"""Cross-matching of targets and survey sources against the master catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyqueue.operators import crossmatch, match_quality, position_bias
from skyqueue.operators.duplicates import find_duplicate_groups
from skyqueue.operators.links import TARGET_ORIGIN, filter_target_links
from skyqueue.operators.surveys import build_hold_out_sample
from skyqueue.plans import match
from skyqueue.queries.snapshot import SEED, read_tables, create_working_copy
from skyqueue.runtime import materialize_with_size
from skyqueue.schemas import CATALOG_SCHEMA
from skyqueue.settings import MatchPlan
from skyqueue.sources.tables import read_table

MATCH_RADIUS = MatchPlan().radius_arcsec


def crossmatch_targets(
    spark: SparkSession,
    data_dir: str,
    plan: MatchPlan = MatchPlan(),
    dry_run: bool = False,
) -> DataFrame:
    """Link each unmatched target by known id, survey key or position, falling back to a new object."""
    return match.crossmatch(create_working_copy(spark, data_dir), plan, dry_run).links


def mint_catalog_rows(
    spark: SparkSession, data_dir: str, plan: MatchPlan = MatchPlan()
) -> DataFrame:
    """Run a cross-match and return the catalogue rows inserted for targets that match no existing object."""
    store = create_working_copy(spark, data_dir)
    match.crossmatch(store, plan)
    new_links = filter_target_links(store.table("catalog_links").read_written())
    new_object_links = new_links.filter(
        f"added_by_phase = {crossmatch.NEW_OBJECT_PHASE}"
    ).select("target_id", "catalogid")
    return new_object_links.join(
        store.table("sky_catalog").read_written(), "catalogid"
    ).select("target_id", *CATALOG_SCHEMA)


def pending_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched stored targets, with the reason each has no qualifying link."""
    return crossmatch.explain_unmatched(
        *read_tables(spark, data_dir, "stored_targets", "catalog_links")
    )


def resolve_target_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve submitted identifiers to catalogue ids, reporting conflicts and the distance to the chosen object."""
    return crossmatch.audit_identifiers(
        *read_tables(
            spark,
            data_dir,
            "stored_targets",
            "identities",
            "survey_sources",
            "catalog_links",
            "sky_catalog",
        )
    )


def cone_match_targets(
    spark: SparkSession, data_dir: str, radius_arcsec: float = MATCH_RADIUS
) -> DataFrame:
    """Return all current catalogue objects within the radius of each stored target, flagging the best match."""
    targets, catalog = read_tables(spark, data_dir, "stored_targets", "sky_catalog")
    points = materialize_with_size(targets.select("target_id", "ra", "decl"))
    return crossmatch.find_cone_candidates(points, catalog, radius_arcsec)


def cone_match_with_motion(
    spark: SparkSession, data_dir: str, radius_arcsec: float = MATCH_RADIUS
) -> DataFrame:
    """Compare each moving target's match with and without proper motion correction."""
    return match_quality.measure_proper_motion_effect(
        *read_tables(spark, data_dir, "stored_targets", "sky_catalog"), radius_arcsec
    )


def catalog_id_ranges(
    spark: SparkSession, data_dir: str, plan: MatchPlan = MatchPlan()
) -> DataFrame:
    """Report each run's id range usage and next available id."""
    return crossmatch.id_range_usage(read_table(spark, data_dir, "sky_catalog"), plan)


def shared_catalog_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects matched to multiple requests, so that programs can share exposures."""
    return crossmatch.find_shared_objects(
        *read_tables(
            spark, data_dir, "catalog_links", "stored_targets", "stored_metadata"
        )
    )


def match_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched targets, ambiguous matches and chance matches at several radii to help tune the radius."""
    return match_quality.sweep_match_radii(
        *read_tables(spark, data_dir, "stored_targets", "sky_catalog")
    )


def match_surveys_by_position(
    spark: SparkSession, data_dir: str, radius_arcsec: float = MATCH_RADIUS
) -> DataFrame:
    """Match each 2MASS source to its nearest Gaia source and flag mutual nearest neighbours."""
    return match_quality.match_surveys(
        read_table(spark, data_dir, "survey_sources"), "twomass", "gaia", radius_arcsec
    )


def blind_match_accuracy(
    spark: SparkSession, data_dir: str, radius_arcsec: float = MATCH_RADIUS
) -> DataFrame:
    """Measure the accuracy of position-only matching against each survey's known links."""
    sources, catalog, links = read_tables(
        spark, data_dir, "survey_sources", "sky_catalog", "catalog_links"
    )
    return match_quality.compute_positional_accuracy(
        sources, catalog, links, radius_arcsec
    )


def score_matcher_on_hold_out(
    spark: SparkSession, data_dir: str, plan: MatchPlan = MatchPlan(), seed: int = SEED
) -> DataFrame:
    """Run the full matcher on a hold-out sample of real sources and score each phase."""
    sources, links, identities, catalog = read_tables(
        spark, data_dir, "survey_sources", "catalog_links", "identities", "sky_catalog"
    )
    links = links.filter(f"origin <> '{TARGET_ORIGIN}'")
    sample = build_hold_out_sample(sources, links, identities, seed)
    matches = crossmatch.match_targets(
        sample, links, identities, sources, catalog, plan
    )
    return match_quality.score_matches(sample, matches, links)


def group_duplicate_targets(
    spark: SparkSession, data_dir: str, radius_arcsec: float = MATCH_RADIUS
) -> DataFrame:
    """Cluster stored targets by position to find duplicates submitted under different ids."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "stored_targets"), radius_arcsec
    )


def program_position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each program's systematic position offset from the catalogue, sigma-clipping outliers."""
    offsets = position_bias.compute_catalog_offsets(
        *read_tables(spark, data_dir, "stored_targets", "sky_catalog")
    )
    return position_bias.compute_sigma_clipped_bias(offsets)
