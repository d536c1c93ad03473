"""Queries that build submissions, samples, statistics and models from the sky surveys."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyqueue.operators import models, sketches, surveys
from skyqueue.operators.submissions import complete_submission
from skyqueue.queries.snapshot import AS_OF, SEED, read_tables, create_working_copy
from skyqueue.runtime import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    new_scratch_path,
)
from skyqueue.schemas import SUBMISSION_SCHEMA
from skyqueue.settings import Clock
from skyqueue.sources.tables import read_table

logger = logging.getLogger(__name__)

_GROUND_TRUTH_SCHEMA = {
    "stratum": "string",
    "draw_no": "bigint",
    "target_id": "bigint",
    "source_id": "bigint",
}


def harmonize_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map sources from the three surveys to submission column names and add their known catalogue IDs."""
    sources, links, identities = read_tables(
        spark, data_dir, "survey_sources", "catalog_links", "identities"
    )
    leading_cols = (
        "survey",
        "source_id",
        "gaia_dr3_source_id",
        "twomass_pts_key",
        "catalogid",
        "identity_id",
        "ra",
        "decl",
    )
    harmonized = surveys.with_known_ids(
        surveys.to_submission_columns(sources), links, identities
    )
    return harmonized.selectExpr(
        *dict.fromkeys([*leading_cols, *surveys.SURVEY_COLUMNS])
    )


def complete_partial_submissions(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Write a complete submission from 2MASS positions and magnitudes and return the written rows."""
    store = create_working_copy(spark, data_dir)
    twomass_df = store.read("survey_sources").filter(
        "survey = 'twomass' AND ra IS NOT NULL AND decl IS NOT NULL"
    )
    partial_submission = surveys.to_submission_columns(twomass_df).select(
        "twomass_pts_key", "ra", "decl", "h_mag"
    )
    submission = store.table("completed_submission", SUBMISSION_SCHEMA)
    submission.replace(complete_submission(partial_submission, clock))
    return submission.read()


def sample_surveys(
    spark: SparkSession, data_dir: str, downsample_factor: int = 10, seed: int = SEED
) -> DataFrame:
    """Return a reproducible, shuffled sample of exactly ``ceil(row count / downsample_factor)`` rows per survey."""
    sample_size = expr(f"(n_group + {downsample_factor - 1}) DIV {downsample_factor}")
    sample_df = surveys.sample_exact_per_group(
        read_table(spark, data_dir, "survey_sources"),
        "survey",
        "source_id",
        sample_size,
        seed,
    )
    return sample_df.selectExpr(
        "survey", "draw_no", "n_group AS n_survey", "source_id", "ra", "decl"
    )


def blind_match_sample(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, seed: int = SEED
) -> DataFrame:
    """Write a hold-out submission and its ground truth for evaluating the matcher, and return their join."""
    store = create_working_copy(spark, data_dir)
    sample_df = surveys.build_hold_out_sample(
        *read_tables(spark, data_dir, "survey_sources", "catalog_links", "identities"),
        seed,
    )
    submission = store.table("hold_out", SUBMISSION_SCHEMA)
    ground_truth = store.table("answer_key", _GROUND_TRUTH_SCHEMA)
    run_concurrently(
        spark,
        lambda: submission.replace(
            complete_submission(
                sample_df, clock, {"n_exposures": 3, "can_offset": True}
            )
        ),
        lambda: ground_truth.replace(sample_df),
    )
    return (
        ground_truth.read()
        .join(submission.read(), "target_id")
        .selectExpr(
            *_GROUND_TRUTH_SCHEMA,
            *(
                "gaia_dr3_source_id",
                "twomass_pts_key",
                "catalogid",
                "identity_id",
                "ra",
                "decl",
            ),
            *(
                "g_mag",
                "gaia_bp_mag",
                "gaia_rp_mag",
                "gaia_g_mag",
                "h_mag",
                "priority",
                "n_exposures",
            ),
        )
    )


def approx_magnitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate magnitude quantiles for each survey band, for use in setting brightness limits."""
    return sketches.estimate_magnitude_quantiles(
        read_table(spark, data_dir, "survey_sources")
    )


def predict_h_magnitude(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a model that predicts H magnitude from optical magnitudes, and return its predictions.

    Stars without an H magnitude bypass the infrared brightness limit, so an estimate is needed to check them.
    """
    stars = materialize(
        models.get_stars_with_known_h(
            *read_tables(spark, data_dir, "survey_sources", "catalog_links")
        )
    )
    model, model_path = models.fit_h_model(stars), model_path or new_scratch_path(
        spark, "h-model"
    )
    scored = model.transform(stars).select(
        "source_id", "is_test", "h_known", "h_predicted"
    )
    test_error = expr("sqrt(avg(if(is_test, pow(h_predicted - h_known, 2), NULL)))")
    (scored, error), _ = run_concurrently(
        spark,
        lambda: materialize_with_metrics(scored, test_error),
        lambda: model.save(model_path),
    )
    logger.info(
        "Saved the H model to %s; its root-mean-square error on the test stars is %s",
        model_path,
        error,
    )
    return scored


def learn_match_probability(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a model on known links, save it and return the match probability of each positional candidate."""
    sources, catalog, links = read_tables(
        spark, data_dir, "survey_sources", "sky_catalog", "catalog_links"
    )
    pairs = materialize(
        models.with_match_labels(models.build_match_candidates(sources, catalog), links)
    )
    model, model_path = models.fit_match_model(pairs), model_path or new_scratch_path(
        spark, "match-model"
    )
    scored = model.transform(pairs).select(
        "survey",
        "source_id",
        "catalogid",
        "distance",
        "is_match",
        "is_nearest",
        "is_test",
        "probability",
    )
    test_error = expr("avg(if(is_test, pow(probability - double(is_match), 2), NULL))")
    (scored, error), _ = run_concurrently(
        spark,
        lambda: materialize_with_metrics(scored, test_error),
        lambda: model.save(model_path),
    )
    logger.info(
        "Saved the match model to %s; its mean squared error on the test pairs is %s",
        model_path,
        error,
    )
    return scored
