"""Tests for sampling, sketches and models, checking invariants and error bounds rather than fixed outputs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, desc, lit

from skyqueue.operators import sketches
from skyqueue.operators.surveys import HOLD_OUT_STRATA, sample_exact_per_group
from skyqueue.queries import observing, observing_sql, surveys, surveys_sql
from skyqueue.runtime import session_settings
from tests.builders import (
    NAN,
    make_df,
    make_link,
    make_store,
    request,
    collect_sorted_rows,
    sky_object,
)
from tests.support import assert_tables_equal, run_duckdb_sql


def test_sample_has_exact_size_and_is_uniform_and_randomly_ordered(spark, tmp_path):
    sizes = {"gaia": 5000, "Gaia": 11, "": 1}
    sources = [
        {"survey": survey, "source_id": 2**60 + n, "ra": NAN}
        for survey in sizes
        for n in range(sizes[survey])
    ]
    sample_df = surveys.sample_surveys(
        spark, make_store(spark, tmp_path, survey_sources=sources).base_dir
    )
    rows = collect_sorted_rows(sample_df, "survey", "draw_no", "n_survey", "source_id")
    assert [row[:3] for row in rows] == [
        (survey, draw + 1, sizes[survey])
        for survey in sorted(sizes)
        for draw in range(-(-sizes[survey] // 10))
    ]
    normalized_ids = [
        (source_id - 2**60 + 0.5) / 5000
        for survey, *_, source_id in rows
        if survey == "gaia"
    ]
    assert len(set(normalized_ids)) == 500
    assert abs(np.mean(normalized_ids) - 0.5) < 0.05
    assert abs(np.corrcoef(normalized_ids, range(500))[0, 1]) < 0.15


def test_sample_depends_on_seed_but_not_partitioning(spark):
    input_df = spark.range(3000).withColumn("g", col("id") % 2)

    def collect_sample(df, seed):
        return collect_sorted_rows(
            sample_exact_per_group(df, "g", "id", lit(700), seed), "g", "draw_no", "id"
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        repartitioned_sample = collect_sample(
            input_df.orderBy(desc("id")).repartition(5), 1
        )
    assert (
        repartitioned_sample
        == collect_sample(input_df, 1)
        != collect_sample(input_df, 2)
    )


def test_hold_out_sample_meets_stratum_quotas_and_masks_identifiers(
    spark, rough_tables
):
    sources = {
        (row["survey"], row["source_id"]): row
        for row in run_duckdb_sql(
            rough_tables, surveys_sql.HARMONIZED_SOURCES
        ).to_pylist()
    }
    sample = surveys.blind_match_sample(spark, rough_tables).collect()
    assert sorted(row.target_id for row in sample) == list(range(1, len(sample) + 1))
    id_retained_flags = []
    for stratum in HOLD_OUT_STRATA:
        stratum_rows = [row for row in sample if row.stratum == stratum.name]
        assert sorted(row.draw_no for row in stratum_rows) == list(
            range(1, len(sources) * stratum.quota // 1000 + 1)
        )
        assert len({row.source_id for row in stratum_rows}) == len(stratum_rows)
        for row in stratum_rows:
            expected = (
                sources[stratum.survey, row.source_id]
                | dict.fromkeys(stratum.hidden)
                | {
                    "priority": 5,
                    "n_exposures": 3,
                }
            )
            if expected["catalogid"] is not None:
                id_retained_flags.append(row.catalogid is not None)
            if row.catalogid is None:
                expected |= {"catalogid": None, "identity_id": None}
            assert all(
                repr(value) == repr(expected[name])
                for name, value in row.asDict().items()
                if name in expected
            )
    assert (
        abs(sum(id_retained_flags) - len(id_retained_flags) / 5)
        < 1.5 * len(id_retained_flags) ** 0.5
    )


def test_approx_distinct_counts_are_within_five_percent(spark, rough_tables):
    exact_counts = sorted(
        tuple(row.values())
        for row in run_duckdb_sql(
            rough_tables, observing_sql.EXACT_OBJECTS_PER_MONTH
        ).to_pylist()
    )
    assert collect_sorted_rows(
        observing.approx_objects_observed(spark, rough_tables)
    ) == [
        (*group, pytest.approx(n_objects, rel=0.05, abs=2))
        for *group, n_objects in exact_counts
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 750 = 1 THEN 2 WHEN id % 2400 = 2 THEN 3 WHEN id > 10 THEN id END"
    observations_df = spark.range(600_000, numPartitions=8).selectExpr(
        "'APO' AS observatory", f"{2**60} + {key_expr} AS catalogid"
    )
    exact_counts = Counter(observations_df.dropna().toArrow()["catalogid"].to_pylist())
    assert collect_sorted_rows(sketches.find_heavy_hitters(observations_df)) == [
        (
            "APO",
            2**60 + n,
            pytest.approx(exact_counts[2**60 + n], abs=0.0005 * exact_counts.total()),
            exact_counts.total(),
        )
        for n in (1, 2)
    ]


def test_approx_most_observed_is_within_error_bounds(spark, rough_tables):
    exact_counts = {
        (r["observatory"], r["catalogid"]): r
        for r in run_duckdb_sql(
            rough_tables, observing_sql.EXACT_ROWS_PER_OBJECT
        ).to_pylist()
    }
    approx_counts = {
        (row.observatory, row.catalogid): row
        for row in observing.approx_most_observed(spark, rough_tables).collect()
    }
    assert {
        key
        for key, row in exact_counts.items()
        if row["n_rows"] >= 0.001 * row["n_total"]
    } <= set(approx_counts)
    for key, row in approx_counts.items():
        assert row.n_total == exact_counts[key]["n_total"]
        assert (
            abs(row.approx_rows - exact_counts[key]["n_rows"])
            <= 0.0005 * row.n_total
            <= exact_counts[key]["n_rows"]
        )


def test_quantiles_exclude_invalid_values_and_meet_rank_error_bound(spark):
    values = np.sort(np.random.default_rng(9).normal(16, 2, 30_000).astype(np.float32))
    invalid_values = [None, NAN, float("inf"), -999.0, -9999.0, 999.0, 0.0, 99.9] * 100
    rows = [{"h_m": value} for value in [*values.tolist(), *invalid_values]] + [
        {"j_m": 12.5},
        {"k_m": NAN},
    ]
    quantiles = collect_sorted_rows(
        sketches.estimate_magnitude_quantiles(
            make_df(spark, "survey_sources", rows).repartition(8)
        )
    )
    assert quantiles[5:] == [
        ("j_m", percentile, 1, 12.5) for percentile in sketches.PERCENTILES
    ]
    for band, percentile, n_values, magnitude in quantiles[:5]:
        assert (band, n_values) == ("h_m", len(values)) and magnitude in values
        assert (
            abs(np.searchsorted(values, magnitude) - n_values * percentile / 100)
            <= 0.002 * n_values
        )


def make_star_tables(magnitudes: np.ndarray, h_mags: np.ndarray) -> dict:
    bands = ("phot_g_mean_mag", "phot_bp_mean_mag", "phot_rp_mean_mag")
    sources = [
        {"survey": "gaia", "source_id": n, **dict(zip(bands, row))}
        for n, row in enumerate(magnitudes.tolist())
    ]
    sources += [
        {"survey": "twomass", "source_id": n, "h_m": value}
        for n, value in enumerate(h_mags.tolist())
    ]
    sources += [
        {"survey": "gaia", "source_id": -1, **dict(zip(bands, (15.0, NAN, 99.9)))}
    ]
    return {
        "survey_sources": sources,
        "catalog_links": [
            make_link(n, n, survey)
            for n in range(len(h_mags))
            for survey in ("gaia", "twomass")
        ],
    }


def test_h_model_matches_least_squares_on_training_set_and_scores_submissions(
    spark, tmp_path
):
    rng = np.random.default_rng(10)
    magnitudes = (rng.uniform(10, 18, (200, 1)) + rng.normal(0, 0.4, (200, 3))).astype(
        np.float32
    )
    h_mags = (magnitudes @ [0.5, -1.0, 1.5] - 0.7 + rng.normal(0, 0.05, 200)).astype(
        np.float32
    )
    is_train = np.arange(200) % 5 != 0
    h_mags[~is_train] = 25.0
    store = make_store(spark, tmp_path, **make_star_tables(magnitudes, h_mags))
    predictions_df = surveys.predict_h_magnitude(
        spark, store.base_dir, str(tmp_path / "model")
    )
    design_matrix = np.column_stack([magnitudes, np.ones(200)])
    weights = np.linalg.lstsq(design_matrix[is_train], h_mags[is_train])[0]
    predictions = [
        value
        for _, value in collect_sorted_rows(predictions_df, "source_id", "h_predicted")
    ]
    assert predictions == pytest.approx(design_matrix @ weights, abs=1e-4)

    submission_df = make_df(
        spark,
        "submissions",
        [request(1, gaia_g_mag=15.0, gaia_bp_mag=15.5, gaia_rp_mag=14.5)],
    )
    scored_row = (
        PipelineModel.load(str(tmp_path / "model")).transform(submission_df).first()
    )
    assert scored_row.h_predicted == pytest.approx(
        weights @ [15.0, 15.5, 14.5, 1], abs=1e-4
    )


@pytest.mark.parametrize(
    ("n_stars", "expected"), [(12, None), (13, pytest.approx(14.0))]
)
def test_h_model_requires_ten_training_rows_and_accepts_constant_features(
    spark, tmp_path, n_stars, expected
):
    store = make_store(
        spark,
        tmp_path,
        **make_star_tables(np.full((n_stars, 3), 15.0), np.full(n_stars, 14.0)),
    )
    assert (
        collect_sorted_rows(
            surveys.predict_h_magnitude(spark, store.base_dir), "h_predicted"
        )
        == [(expected,)] * n_stars
    )


def test_h_labels_match_reference_sql_and_predictions_are_finite(spark, rough_tables):
    stars = surveys.predict_h_magnitude(spark, rough_tables).toArrow()
    assert_tables_equal(
        stars.drop_columns("h_predicted"),
        run_duckdb_sql(rough_tables, surveys_sql.STARS_WITH_KNOWN_H),
    )
    assert np.isfinite(stars["h_predicted"].to_numpy()).all()


def test_match_model_is_no_worse_than_nearest_neighbour_baseline_on_test_set(
    spark, rough_tables
):
    pairs = surveys.learn_match_probability(spark, rough_tables).toArrow()
    assert_tables_equal(
        pairs.drop_columns("probability"),
        run_duckdb_sql(rough_tables, surveys_sql.LABELLED_CANDIDATES),
    )
    is_match, is_nearest, is_test, probability = (
        pairs[name].to_numpy()
        for name in ("is_match", "is_nearest", "is_test", "probability")
    )
    baseline = np.where(
        is_nearest,
        is_match[~is_test & is_nearest].mean(),
        is_match[~is_test & ~is_nearest].mean(),
    )
    assert is_test.sum() >= 100 and 0 <= probability.min() <= probability.max() <= 1
    assert np.mean((probability - is_match)[is_test] ** 2) <= np.mean(
        (baseline - is_match)[is_test] ** 2
    )


def test_held_out_labels_do_not_influence_match_probabilities(spark, tmp_path):
    sources = [
        {
            "survey": "optical",
            "source_id": n,
            "ra": 1.0 + n,
            "decl": n / 20_000,
            "psfmag_r": NAN,
        }
        for n in range(15)
    ]
    catalog = [sky_object(n, 1.0 + n, 0.0, pmra=float("inf")) for n in range(15)]

    def predict_probabilities(
        name: str, source_rows: list[dict], linked_ids: tuple[int, ...]
    ) -> list[float]:
        links = [make_link(n, n, "optical") for n in linked_ids]
        store = make_store(
            spark,
            tmp_path / name,
            survey_sources=source_rows,
            sky_catalog=catalog,
            catalog_links=links,
        )
        return [
            p
            for _, p in collect_sorted_rows(
                surveys.learn_match_probability(spark, store.base_dir),
                "source_id",
                "probability",
            )
        ]

    assert predict_probabilities("a", sources, (1, 2, 3, 4)) == pytest.approx(
        predict_probabilities("b", sources, (0, 1, 2, 3, 4, 10))
    )
    assert predict_probabilities("only_held_out", sources[:1], (0,)) == [0.5]
