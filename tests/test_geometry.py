"""Tests for separations, position offsets, HEALPix indexing and spatial joins, using brute-force references."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from skyqueue.errors import ConfigurationError, ValidationError
from skyqueue.functions.healpix import MASK_NSIDE, pixel_count, with_pixel
from skyqueue.operators import cone, fields
from skyqueue.operators.cone import cone_join, distinct_positions, with_nearest
from skyqueue.operators.motion import apply_offsets, propagate_positions
from tests.builders import (
    ARCSEC,
    INVALID_POSITIONS,
    NAN,
    pairwise_separation_arcsec,
    make_edge_case_clusters,
    field,
    make_df,
    make_positions_df,
    request,
    collect_sorted_rows,
    make_uniform_positions,
)
from tests.pixels import pixel_centres
from tests.plans import get_query_plan


@pytest.mark.parametrize(
    ("radius", "points_per_tile"), [(0.05, 500), (1.0, 500), (1.0, 7), (3.0, 500)]
)
def test_cone_join_matches_brute_force_at_poles_and_ra_wraparound(
    spark, as_on_a_cluster, monkeypatch, radius, points_per_tile
):
    monkeypatch.setattr(cone, "POINTS_PER_TILE", points_per_tile)
    rng = np.random.default_rng(1)
    left = make_edge_case_clusters(rng, 40, 4 * radius)
    right = make_edge_case_clusters(rng, 40, 4 * radius)
    pairs_df = cone_join(
        make_positions_df(spark, "a", left + INVALID_POSITIONS),
        make_positions_df(spark, "b", right + INVALID_POSITIONS),
        radius,
    )
    distances = pairwise_separation_arcsec(left, right)
    actual = collect_sorted_rows(pairs_df, "a", "b", "distance")
    assert [[a, b] for a, b, _ in actual] == np.argwhere(distances <= radius).tolist()
    assert [distance for *_, distance in actual] == pytest.approx(
        distances[distances <= radius], abs=1e-8
    )


def test_nearest_match_counts_duplicates_and_breaks_ties_by_lowest_id(spark):
    objects_df = make_positions_df(
        spark,
        "id",
        [
            (10.0, 0.999 * ARCSEC),
            (10.0, -0.5 * ARCSEC),
            (10.0, -0.5 * ARCSEC),
            (10.0, 1.001 * ARCSEC),
        ],
    )
    targets_df = make_positions_df(spark, "target", [(10.0, 0.0), (50.0, 0.0)])
    nearest_df = with_nearest(
        targets_df, distinct_positions(objects_df, "id"), "id", 1.0
    )
    assert collect_sorted_rows(nearest_df, "target", "id", "n_candidates") == [
        (0, 1, 3),
        (1, None, 0),
    ]


def test_duplicate_positions_near_dense_cluster_avoid_pairwise_comparison(spark):
    duplicates_df = spark.range(300_000).selectExpr("id", "10D AS ra", "0D AS decl")
    cluster_df = duplicates_df.withColumn("decl", (col("id") + 1) * 1e-6 * ARCSEC)
    for targets_df, objects_df in (
        (duplicates_df, cluster_df),
        (cluster_df, duplicates_df),
    ):
        nearest_df = with_nearest(
            targets_df.drop("id"), distinct_positions(objects_df, "id"), "id", 1.0
        )
        assert collect_sorted_rows(
            nearest_df.groupBy("id", "n_candidates").count()
        ) == [(0, 300_000, 300_000)]


def test_dense_cluster_join_avoids_partition_skew_and_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    left, right = (
        (rng.uniform(0, 0.9 * ARCSEC, (6000, 2)) + (40, -30)).tolist() for _ in range(2)
    )
    targets_df = make_positions_df(spark, "target", left)
    objects_df = distinct_positions(make_positions_df(spark, "id", right), "id")
    nearest_df = with_nearest(targets_df, objects_df, "id", 1.0).select(
        "target", "id", "n_candidates"
    )
    assert "SortAggregate" not in get_query_plan(nearest_df)
    distance_batches = (
        pairwise_separation_arcsec(left[start : start + 100], right)
        for start in range(0, 6000, 100)
    )
    expected = [
        (row.argmin(), (row <= 1).sum()) for batch in distance_batches for row in batch
    ]
    assert [row[1:] for row in collect_sorted_rows(nearest_df)] == expected
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            cone_join(targets_df, objects_df, 1.0).groupBy(spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("max_broadcast_fields", [1000, 0], ids=["index", "widening"])
@pytest.mark.parametrize("layout", ["whole_sky", "one_patch"])
def test_nearest_field_matches_brute_force(spark, layout, max_broadcast_fields):
    rng = np.random.default_rng(2)
    centres = make_uniform_positions(rng, 300)
    if layout == "one_patch":
        centres = [(ra / 30, decl / 20) for ra, decl in centres[:40]]
    centres += centres[:10]
    targets = (
        make_uniform_positions(rng, 2000)
        + make_edge_case_clusters(rng, 5, 100)
        + [(np.nextafter(360, 0), np.nextafter(90, 0))]
    )
    fields_df = make_df(
        spark, "sky_fields", [field(pk, *centre) for pk, centre in enumerate(centres)]
    )
    assigned_df = fields.with_nearest_field(
        make_positions_df(spark, "id", targets + INVALID_POSITIONS),
        fields_df,
        "theta-1",
        max_broadcast_fields,
    )
    distances = pairwise_separation_arcsec(targets, centres)
    ids, field_pks, separations = zip(
        *collect_sorted_rows(assigned_df, "id", "field_pk", "field_separation")
    )
    assert list(ids) == list(range(len(targets)))
    # Distances to duplicate centres can differ by floating-point error, so expect the first within tolerance.
    assert (
        list(field_pks)
        == (distances <= distances.min(axis=1, keepdims=True) + 1e-7)
        .argmax(axis=1)
        .tolist()
    )
    assert separations == pytest.approx(distances.min(axis=1) / 3600, abs=1e-9)


def test_nearest_field_breaks_ties_by_lowest_key_and_ignores_other_plans(spark):
    rows = [
        field(4, 1.0, 30.0),
        field(3, 359.0, 30.0),
        field(5, 101.0, -7.0),
        field(6, 99.0, -7.0),
    ]
    rows += [
        field(1, 0.0, 30.0, plan_name="other"),
        field(2, 0.0, 30.0, scheduling=None),
        field(0, 360.0, 30.0),
    ]
    targets_df = make_positions_df(spark, "id", [(0.0, 30.0), (100.0, -7.0)])
    assigned_df = fields.with_nearest_field(
        targets_df, make_df(spark, "sky_fields", rows), "theta-1"
    )
    assert collect_sorted_rows(assigned_df, "id", "field_pk") == [(0, 3), (1, 5)]


@pytest.mark.parametrize("plan_name", [None, "", "unknown"])
def test_missing_or_empty_plan_raises(spark, plan_name):
    with pytest.raises(ConfigurationError):
        fields.with_nearest_field(
            make_positions_df(spark, "id", []),
            make_df(spark, "sky_fields", [field(1, 1.0, 1.0)]),
            plan_name,
        )


def test_strict_field_of_view_check_reports_observatory(spark):
    fields_df = make_df(
        spark, "sky_fields", [field(1, 10.0, 0.0, "APO"), field(2, 50.0, 0.0, "LCO")]
    )
    assigned_df = fields.with_nearest_field(
        make_positions_df(spark, "target_id", [(10.0, 1.3), (50.0, 1.3)]),
        fields_df,
        "theta-1",
    )
    assert collect_sorted_rows(
        fields.check_field_of_view(assigned_df), "target_id", "field_radius"
    ) == [(1, 1.1)]
    with pytest.raises(ValidationError, match="1 at LCO"):
        fields.check_field_of_view(assigned_df, strict=True)


@pytest.mark.parametrize("nside", [1, 2, 16, MASK_NSIDE])
def test_pixel_centres_round_trip_to_pixel_indices(spark, nside):
    n_pixels = pixel_count(nside)
    boundary_pixels = np.r_[0 : min(n_pixels, 2000), max(n_pixels - 2000, 0) : n_pixels]
    pixels = np.unique(
        np.r_[boundary_pixels, np.random.default_rng(3).integers(0, n_pixels, 3000)]
    )
    indexed_df = with_pixel(
        make_positions_df(
            spark, "id", pixel_centres(nside, pixels) + INVALID_POSITIONS
        ),
        nside,
    )
    assert [
        pixel for _, pixel in collect_sorted_rows(indexed_df, "id", "pixel")
    ] == pixels.tolist() + [None] * len(INVALID_POSITIONS)


def test_offsets_cross_ra_zero_and_pole_and_zero_offset_preserves_position(spark):
    positions_df = make_positions_df(
        spark, "id", [(360 - ARCSEC, 0.0), (30.0, 90 - ARCSEC), (0.1 + 0.2, 1 / 3)]
    )
    east = expr("if(id = 0, 3, 0)")
    north = expr("if(id = 1, 3, 0)")
    ra_wrap_row, pole_crossing_row, zero_offset_row = collect_sorted_rows(
        apply_offsets(positions_df, east, north)
    )
    assert ra_wrap_row[1:] == pytest.approx((2 * ARCSEC, 0.0), abs=1e-10)
    assert pole_crossing_row[1:] == pytest.approx((210.0, 90 - 2 * ARCSEC), abs=1e-10)
    assert zero_offset_row[1:] == (0.1 + 0.2, 1 / 3)


def test_proper_motion_requires_both_components_and_defaults_to_catalog_epoch(spark):
    astrometry = {"ra": 10.0, "decl": 60.0, "pmra": 1000.0, "pmdec": 0.0}
    variants = [
        {"epoch": 2025.0},
        {"epoch": NAN},
        {"pmdec": None},
        {"pmdec": float("inf")},
        {"inertial": True},
    ]
    submissions_df = make_df(
        spark,
        "submissions",
        [
            request(index, **astrometry | overrides)
            for index, overrides in enumerate(variants)
        ],
    )
    propagated_rows = collect_sorted_rows(
        propagate_positions(submissions_df, 2026.0, honor_inertial=True),
        "target_id",
        "ra",
    )
    assert [(ra - 10) / ARCSEC for _, ra in propagated_rows] == pytest.approx(
        [2, 20, 0, 0, 0], abs=1e-6
    )
