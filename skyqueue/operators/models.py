"""Models trained on survey data to predict missing infrared magnitudes and match probabilities.

Each is a Spark ML pipeline that takes raw columns, so a saved model can score new rows without preprocessing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, hypot, lit, when

from skyqueue.operators.cone import join_within_radius
from skyqueue.operators.links import filter_current_objects, get_source_matches
from skyqueue.operators.motion import has_proper_motion
from skyqueue.operators.skew import join_skewed
from skyqueue.operators.surveys import to_submission_columns
from skyqueue.runtime import materialize_with_size

OPTICAL_MAGNITUDES = ("gaia_g_mag", "gaia_bp_mag", "gaia_rp_mag")
MIN_TRAINING_STARS = 10
CANDIDATE_RADIUS_ARCSEC = 3.0

# Hold out every fifth source, so all pairs for a source fall on the same side of the train/test split.
_IS_TEST = "source_id % 5 = 0"

_MATCH_FEATURES = {
    "nearest": "double(is_nearest)",
    "separation": "distance",
    "behind_nearest": "distance - nearest_distance",
    "nearest_separation": "if(is_nearest, distance, 0)",
    "crowding": "ln(n_candidates)",
    "drift": "distance * log1p(least(motion, 10000) / 10)",
    "faintness": "coalesce(magnitude - 15, 0) / 5",
    "infrared": "double(survey = 'twomass')",
}


def _valid_magnitude_sql(magnitude: str) -> str:
    return f"{magnitude} > 0 AND {magnitude} < 30"


def _build_constant_model(output_col: str, value: float | None) -> PipelineModel:
    literal = "NULL" if value is None else repr(value)
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, double({literal}) AS {output_col} FROM __THIS__"
            )
        ]
    )


def get_stars_with_known_h(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Return Gaia stars with all three magnitudes, labelled with H from the lowest-id 2MASS counterpart, if any."""
    harmonized = to_submission_columns(sources)
    matches = get_source_matches(links)
    infrared = harmonized.filter(_valid_magnitude_sql("h_mag")).select(
        "survey", "source_id", "h_mag"
    )
    h_by_object = (
        join_skewed(
            matches.filter("survey = 'twomass'"), infrared, ["survey", "source_id"]
        )
        .groupBy("catalogid")
        .agg(
            F.expr("min(source_id) AS twomass_id"),
            F.expr("min_by(h_mag, source_id) AS h_mag"),
        )
    )
    labels = (
        join_skewed(matches.filter("survey = 'gaia'"), h_by_object, "catalogid")
        .groupBy("source_id")
        .agg(F.expr("min_by(h_mag, twomass_id) AS h_known"))
    )
    stars = harmonized.filter(
        " AND ".join(map(_valid_magnitude_sql, OPTICAL_MAGNITUDES))
    )
    labelled = stars.join(labels, "source_id", "left")
    return labelled.selectExpr(
        "source_id", f"{_IS_TEST} AS is_test", *OPTICAL_MAGNITUDES, "h_known"
    )


def fit_h_model(stars: DataFrame) -> PipelineModel:
    """Fit a least-squares regression of H on the Gaia magnitudes in one pass. The model adds ``h_predicted``."""
    training = stars.filter("NOT is_test AND h_known IS NOT NULL")
    if training.limit(MIN_TRAINING_STARS).count() < MIN_TRAINING_STARS:
        return _build_constant_model("h_predicted", None)
    assembler = VectorAssembler(
        inputCols=list(OPTICAL_MAGNITUDES), outputCol="features", handleInvalid="keep"
    )
    # The three magnitudes are nearly collinear; a small ridge penalty keeps the normal equations solvable.
    regression = LinearRegression(
        labelCol="h_known", predictionCol="h_predicted", solver="normal", regParam=1e-9
    )
    return Pipeline(stages=[assembler, regression]).fit(training)


def build_match_candidates(
    sources: DataFrame,
    catalog: DataFrame,
    radius_arcsec: float = CANDIDATE_RADIUS_ARCSEC,
) -> DataFrame:
    """Pair each 2MASS or optical source with all current objects within the radius, adding the model's inputs."""
    detections = (
        sources.filter("survey IN ('twomass', 'optical')")
        .selectExpr(
            "survey",
            "source_id",
            "ra",
            "decl",
            "if(survey = 'twomass', h_m, psfmag_r) AS magnitude",
        )
        .withColumn(
            "magnitude",
            F.expr(f"if({_valid_magnitude_sql('magnitude')}, magnitude, NULL)"),
        )
    )
    proper_motion = when(has_proper_motion(), hypot("pmra", "pmdec")).otherwise(0.0)
    objects = filter_current_objects(catalog).select(
        "catalogid", "ra", "decl", proper_motion.alias("motion")
    )
    pairs = join_within_radius(
        materialize_with_size(detections), objects, "catalogid", radius_arcsec
    )
    return pairs.drop("ra", "decl", "other_ra", "other_decl")


def with_match_labels(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``is_match`` label (true if a best link confirms the pair) and the ``is_test`` split flag."""
    confirmed = get_source_matches(links).withColumn("is_match", lit(True))
    labelled = candidates.join(confirmed, ["survey", "source_id", "catalogid"], "left")
    return labelled.withColumns(
        {"is_match": F.expr("is_match IS TRUE"), "is_test": F.expr(_IS_TEST)}
    )


def fit_match_model(labelled: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts match ``probability`` from geometry, motion, brightness and crowding."""
    training = labelled.filter("NOT is_test").withColumn(
        "label", F.expr("double(is_match)")
    )
    match_rate = training.agg(avg("label")).first()[0]
    if match_rate in (None, 0.0, 1.0):
        return _build_constant_model(
            "probability", 0.5 if match_rate is None else match_rate
        )
    features_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in _MATCH_FEATURES.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(_MATCH_FEATURES), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", predictionCol="probability", regParam=0.01, tol=1e-3
        ),
    ]
    return Pipeline(stages=stages).fit(training)
