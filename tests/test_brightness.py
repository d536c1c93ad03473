"""Tests for magnitude limits, offsets, masks and screening."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from skyqueue.errors import ConfigurationError
from skyqueue.functions.healpix import MASK_NSIDE, pixel_count, with_pixel
from skyqueue.operators.brightness import check_magnitudes, screen_requests
from skyqueue.operators.light_loss import (
    LightLossCurve,
    MoffatModel,
    OffsetCurves,
    ObservingSetup,
)
from skyqueue.operators.masks import compute_disc_pixels
from skyqueue.operators.motion import apply_offsets
from skyqueue.queries.brightness import (
    bright_neighbour_check,
    build_bright_masks,
    preview_mask_changes,
    solve_light_loss_offsets,
)
from skyqueue.sources.mask_files import read_masks, write_masks
from skyqueue.sources.tables import read_table
from tests.builders import (
    NAN,
    pairwise_separation_arcsec,
    design_mode,
    field,
    make_df,
    make_store,
    make_optics,
    make_positions_df,
    request,
    collect_sorted_rows,
)
from tests.pixels import pixel_centres


def brute_force_loss(model: MoffatModel, offset: float) -> float:
    """Compute light loss in magnitudes by integrating the star's profile over the fibre on a fine polar grid."""
    radius, angle = np.meshgrid(
        (np.arange(600) + 0.5) / 600 * model.fiber_diameter / 2,
        np.radians(np.arange(360)),
    )

    def integrate_flux(shift: float) -> float:
        squared_distance = (radius * np.cos(angle) - shift) ** 2 + (
            radius * np.sin(angle)
        ) ** 2
        return np.sum(
            radius
            * (1 + 4 * (2 ** (1 / model.beta) - 1) * squared_distance / model.fwhm**2)
            ** -model.beta
        )

    return 2.5 * np.log10(integrate_flux(0) / integrate_flux(offset))


def test_magnitude_limits_are_exclusive_and_waived_for_missing_values_or_offsets(spark):
    cases = [
        ({"g_mag": 15.5}, (True, 1, 0.0)),
        ({"g_mag": 15.0}, (False, 4, 0.0)),
        ({"g_mag": 15.0, "can_offset": True}, (True, 0, 0.0)),
        ({"g_mag": 14.5, "can_offset": True}, (True, 0, 0.75)),
        ({"g_mag": 11.0, "can_offset": True}, (True, 0, 3.0)),
        ({"g_mag": 10.5, "can_offset": True}, (False, 8, 0.0)),
        ({"g_mag": 20.0, "can_offset": True}, (False, 1, 0.0)),
        ({"g_mag": 3.0, "fiber_type": "APOGEE"}, (True, 2, 0.0)),
        *(
            ({"g_mag": missing}, (True, 2, 0.0))
            for missing in (None, NAN, -999.0, -9999.0, 999.0, 0.0, -0.0, 99.9)
        ),
    ]
    requests_df = make_df(
        spark,
        "submissions",
        [request(index, **overrides) for index, (overrides, _) in enumerate(cases)],
    )
    modes = [
        design_mode("dark_a", boss_bright_limit_targets_max=[20.0]),
        design_mode("bright_a"),
        design_mode("dusk"),
    ]
    checked_df = check_magnitudes(requests_df, make_df(spark, "design_modes", modes))
    assert collect_sorted_rows(
        checked_df, "target_id", "magnitude_valid", "offset_flag", "offset_arcsec"
    ) == [(index, *expected) for index, (_, expected) in enumerate(cases)]


def test_light_loss_curve_is_configurable_per_setup(spark):
    curves = OffsetCurves(
        by_setup={ObservingSetup("LCO", "BOSS", "dark"): LightLossCurve((0, 2), (1, 5))}
    )
    requests_df = make_df(
        spark,
        "submissions",
        [request(1, g_mag=14.0, can_offset=True, sky_brightness_mode="either")],
    )
    modes_df = make_df(
        spark, "design_modes", [design_mode("dark_a"), design_mode("bright_a")]
    )
    checked_df = check_magnitudes(
        requests_df.withColumn("observatory", lit("LCO")), modes_df, curves
    )
    assert collect_sorted_rows(
        checked_df, "design_mode", "offset_flag", "offset_arcsec"
    ) == [("bright_a", 8, 0.0), ("dark_a", 0, 3.0)]
    with pytest.raises(ValueError):
        LightLossCurve((0, 2, 1), (0, 1, 3))


def test_light_loss_at_solved_offset_equals_excess_plus_margin(spark, tmp_path):
    magnitudes = [15.0, 14.99, 14.3, 12.7, 11.0, 1.0, -60.0, 16.0, NAN]
    requests = [
        request(
            index,
            ra=ra,
            fiber_type=instrument,
            g_mag=mag,
            h_mag=mag,
            can_offset=True,
            sky_brightness_mode="either",
        )
        for index, (ra, instrument, mag) in enumerate(
            (ra, instrument, mag)
            for ra in (10.0, 200.0)
            for instrument in ("BOSS", "APOGEE")
            for mag in magnitudes
        )
    ]
    modes = [
        design_mode(name, apogee_bright_limit_targets_min=[15.0] * 10)
        for name in ("dark_a", "bright_a")
    ]
    fields = [field(1, 10.0, 20.0, "APO"), field(2, 200.0, 20.0, "LCO")]
    setups = list(product(("APO", "LCO"), ("BOSS", "APOGEE"), ("bright", "dark")))
    optics_by_setup = {
        setup: make_optics(*setup, beta=1.5 + n, margin_mag=n % 3 / 2)
        for n, setup in enumerate(setups)
    }
    optics_by_setup[setups[-1]]["seeing_fwhm"] = None
    tables = {
        "stored_targets": requests,
        "stored_metadata": requests,
        "design_modes": modes,
        "sky_fields": fields,
    }
    store = make_store(spark, tmp_path, fiber_optics=optics_by_setup.values(), **tables)
    offset_rows = solve_light_loss_offsets(spark, store.base_dir).collect()
    assert Counter(row.offset_flag for row in offset_rows) == {
        0: 7 * 7,
        8: 7,
        1: 8,
        2: 8,
    }
    for row in offset_rows:
        if row.offset_flag == 0:
            model = MoffatModel(
                *list(
                    optics_by_setup[
                        row.observatory, row.fiber_type, row.brightness_class
                    ].values()
                )[3:]
            )
            assert brute_force_loss(model, row.offset_arcsec) == pytest.approx(
                row.excess + model.margin, abs=1e-3
            )
        else:
            assert row.offset_arcsec == 0

    limited_df = solve_light_loss_offsets(spark, store.base_dir, max_offset=6).filter(
        "offset_flag = 0"
    )
    assert (
        0
        < limited_df.count()
        == sum(row.offset_flag == 0 and row.offset_arcsec <= 6 for row in offset_rows)
        < 7 * 7
    )


def test_neighbour_check_supports_many_design_modes(spark, tmp_path):
    ((pixel,),) = collect_sorted_rows(
        with_pixel(make_positions_df(spark, "id", [(11.0, 20.0)]), MASK_NSIDE), "pixel"
    )
    store = make_store(
        spark,
        tmp_path,
        stored_targets=[request(1)],
        stored_metadata=[request(1)],
        design_modes=[design_mode(f"dark_{number}") for number in range(1001)],
        bright_masks=[
            {"pixel": pixel, "design_mode": "dark_1000", "fiber_type": name}
            for name in ("BOSS", "APOGEE")
        ],
    )
    results = collect_sorted_rows(
        bright_neighbour_check(spark, store.base_dir),
        "valid",
        "mask_in_force",
        "design_mode",
    )
    assert (
        results[0] == (False, True, "dark_1000")
        and [row[:2] for row in results[1:]] == [(True, False)] * 1000
    )


def test_screening_requires_both_fiber_masks_and_keeps_either_mode_requests(
    spark, caplog
):
    ((pixel,),) = collect_sorted_rows(
        with_pixel(make_positions_df(spark, "id", [(50.0, 20.0)]), MASK_NSIDE), "pixel"
    )
    masks = [
        ("dark_a", "BOSS", pixel),
        ("dark_a", "BOSS", pixel),
        ("dark_a", "APOGEE", None),
        ("bright_a", "BOSS", pixel),
    ]
    requests = [
        request(1, ra=50.0),
        request(2, ra=50.0, sky_brightness_mode="either", g_mag=9.0),
        request(3, ra=50.0, sky_brightness_mode="bright"),
        request(4, ra=50.0, fiber_type="APOGEE"),
        request(5, ra=50.0, g_mag=12.0, can_offset=True),
        request(6, ra=50.0, pmra=500.0, pmdec=0.0),
    ]
    screened_df = screen_requests(
        make_df(spark, "submissions", requests),
        make_df(
            spark, "design_modes", [design_mode("dark_a"), design_mode("bright_a")]
        ),
        spark.createDataFrame(
            masks, "design_mode string, fiber_type string, pixel bigint"
        ),
        year=2025.0,
    )
    assert collect_sorted_rows(
        screened_df,
        "target_id",
        "n_magnitude_failures",
        "n_neighbour_failures",
        "discarded",
    ) == [
        (1, 0, 1, True),
        (2, 2, 1, False),
        *((target_id, 0, 0, False) for target_id in (3, 4, 5, 6)),
    ]
    assert "unchecked: bright_a" in caplog.text


def test_disc_pixels_match_brute_force(spark):
    nside = 16
    centres = [
        (0.3, 0.2),
        (359.0, 42.0),
        (120.0, 88.5),
        (300.0, -89.9),
        (45.0, -41.0),
        (200.0, 10.0),
    ]
    discs = [
        (index, *centre, radius)
        for index, (centre, radius) in enumerate(
            (c, r) for c in centres for r in (0.3, 7.0, 100.0)
        )
    ]
    pixels_df = compute_disc_pixels(
        spark.createDataFrame(discs, "id int, ra double, decl double, radius double"),
        ["id"],
        nside,
    )
    distances = (
        pairwise_separation_arcsec(
            [disc[1:3] for disc in discs],
            pixel_centres(nside, range(pixel_count(nside))),
        )
        / 3600
    )
    assert collect_sorted_rows(pixels_df) == list(
        map(tuple, np.argwhere(distances <= [[disc[3]] for disc in discs]).tolist())
    )


def test_built_masks_contain_exactly_the_pixels_around_bright_stars(spark, tmp_path):
    centres = [(0.0001, 10.0), (77.0, 89.9997), (200.0, -41.8103), (200.0, -41.8101)]
    stars = [
        {"survey": "gaia", "ra": ra, "decl": decl, "phot_g_mean_mag": 8.0}
        for ra, decl in centres
    ]
    stars += [
        {"survey": "gaia", "ra": 5.0, "decl": 5.0, "phot_g_mean_mag": mag}
        for mag in (12.0, 0.0, -999.0, NAN, None)
    ]
    stars += [
        {"survey": "gaia", "ra": NAN, "decl": 5.0, "phot_g_mean_mag": 8.0},
        {"survey": "twomass", "ra": 5.0, "decl": 5.0, "h_m": 5.0},
    ]
    modes = [
        design_mode(
            "dark_a",
            boss_sky_neighbors_targets=[1.5, 0.5, 12.0],
            apogee_sky_neighbors_targets=[1.0, NAN, 9.0],
        )
    ]
    store = make_store(spark, tmp_path, survey_sources=stars, design_modes=modes)

    steps = expr("explode(sequence(-25, 25))")
    grid_df = (
        make_positions_df(spark, "id", centres)
        .withColumn("i", steps)
        .withColumn("j", steps)
    )
    candidates_df = (
        with_pixel(apply_offsets(grid_df, col("i") / 5, col("j") / 5), MASK_NSIDE)
        .select("pixel")
        .distinct()
    )
    candidate_pixels = np.array(
        [pixel for (pixel,) in collect_sorted_rows(candidates_df)]
    )
    expected_pixels = candidate_pixels[
        pairwise_separation_arcsec(
            pixel_centres(MASK_NSIDE, candidate_pixels), centres
        ).min(axis=1)
        <= 3.0
    ]
    assert collect_sorted_rows(build_bright_masks(spark, store.base_dir)) == [
        ("dark_a", "BOSS", pixel) for pixel in expected_pixels
    ]


def test_mask_changes_match_pixel_set_differences(spark, rough_tables):
    rebuilt = set(collect_sorted_rows(build_bright_masks(spark, rough_tables)))
    existing = set(
        collect_sorted_rows(
            read_table(spark, rough_tables, "bright_masks").dropna(),
            "design_mode",
            "fiber_type",
            "pixel",
        )
    )
    diff_counts = [
        Counter(row[:2] for row in rows)
        for rows in (rebuilt & existing, rebuilt - existing, existing - rebuilt)
    ]
    assert collect_sorted_rows(preview_mask_changes(spark, rough_tables)) == [
        (*mask_key, *(counts[mask_key] for counts in diff_counts))
        for mask_key in sorted(set().union(*diff_counts))
    ]


def test_mask_file_names_encode_design_mode_and_fiber_type(spark, tmp_path):
    rows = [
        (None, "dark_boss_x", "APOGEE"),
        (1, "dark_boss_x", "BOSS"),
        (2, "a/b: 50% [c]", "BOSS"),
    ]
    masks_df = spark.createDataFrame(
        [*rows, (3, "dark", "boss")],
        "pixel bigint, design_mode string, fiber_type string",
    )
    write_masks(masks_df, str(tmp_path / "masks"))
    assert spark.read.parquet(
        str(tmp_path / "masks" / "dark_boss_x_boss_bn_healpix.parquet")
    ).columns == ["data"]
    assert collect_sorted_rows(read_masks(spark, str(tmp_path / "masks"))) == rows
    assert read_masks(spark, str(tmp_path)).count() == 0
    with pytest.raises(ConfigurationError):
        read_masks(spark, str(tmp_path / "absent"))
