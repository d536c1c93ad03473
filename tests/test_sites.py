"""Tests for site-specific observing nights and optics, and the documented eligibility rules."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from skyqueue.errors import ValidationError
from skyqueue.functions.healpix import MASK_NSIDE, with_pixel
from skyqueue.operators.motion import apply_offsets
from skyqueue.queries.observing import export_by_site_night, strict_nightly_targets
from skyqueue.queries.registry import load_screened_by_site
from tests.builders import (
    CLOCK,
    design_mode,
    make_exposure,
    field,
    make_link,
    make_store,
    make_optics,
    make_positions_df,
    request,
    collect_sorted_rows,
)

FIELDS = [field(1, 10.0, 20.0, "APO"), field(2, 200.0, 20.0, "LCO")]
LAST_WEEK = CLOCK.now - timedelta(days=7)

# Offsets (arcsec) giving a 6.5 magnitude loss with each site's optics, from numerical integration over the fiber.
AT_APO, AT_LCO = 4.269515, 2.610775


def write_registry_tables(spark, path, requests: list[dict], **overrides) -> str:
    catalog_tables = {
        "sky_catalog": [{"catalogid": 7}],
        "catalog_links": [make_link(row["target_id"], 7) for row in requests],
    }
    target_tables = {"stored_targets": requests, "stored_metadata": requests}
    reference_tables = {
        "sky_fields": FIELDS,
        "design_modes": [design_mode("dark_a"), design_mode("bright_a")],
    }
    return make_store(
        spark, path, **catalog_tables | target_tables | reference_tables | overrides
    ).base_dir


def test_request_expiry_uses_site_specific_night(spark, tmp_path):
    expiry_cases = [(10.0, 60734), (10.0, 60735), (200.0, 60735), (200.0, 60736)]
    requests = [
        request(n, ra=ra, observe_from_mjd=1, observe_until_mjd=end_mjd)
        for n, (ra, end_mjd) in enumerate(expiry_cases)
    ]
    base_dir = write_registry_tables(
        spark, tmp_path, requests, fiber_assignments=[make_exposure(7, 60740.0, "LCO")]
    )
    assert collect_sorted_rows(export_by_site_night(spark, base_dir)) == [
        (1, 7, "dark_a", "APO", 60735, 101, 0, 0.0, True, True),
        (3, 7, "dark_a", "LCO", 60736, 102, 1, 0.0, True, True),
    ]


def test_load_and_export_validate_consistently_with_site_specific_optics(
    spark, tmp_path
):
    bright_target = {"g_mag": 9.0, "can_offset": True, "priority": 3}
    requests = [
        request(1, ra=10.0, **bright_target),
        request(2, ra=200.0, **bright_target),
        request(3, ra=200.0, sky_brightness_mode="bright", **bright_target),
        request(4, ra=10.0, sky_brightness_mode="either", **bright_target),
    ]
    offset_positions = apply_offsets(
        make_positions_df(spark, "id", [(10.0, 20.0), (200.0, 20.0)]),
        lit(AT_APO),
        lit(0.0),
    )
    tables = {
        "fiber_optics": [
            make_optics("APO"),
            make_optics("LCO"),
            make_optics("LCO", lunation="bright", seeing_fwhm=None),
        ],
        "bright_masks": [
            {"pixel": pixel, "design_mode": "dark_a", "fiber_type": instrument}
            for (pixel,) in collect_sorted_rows(
                with_pixel(offset_positions, MASK_NSIDE), "pixel"
            )
            for instrument in ("BOSS", "APOGEE")
        ],
    }
    stored_requests = [
        request(n, priority=9, last_modified_date=LAST_WEEK) for n in (1, 4)
    ]
    before_load_dir = write_registry_tables(
        spark,
        tmp_path / "before",
        stored_requests[1:],
        stored_metadata=stored_requests,
        submissions=requests,
        **tables
    )
    assert collect_sorted_rows(load_screened_by_site(spark, before_load_dir)) == [
        (1, "APO", 1, 0, 1, "discarded", 9, LAST_WEEK),
        (2, "LCO", 1, 0, 0, "inserted", 3, CLOCK.now),
        (3, "LCO", 0, 1, 0, "discarded", None, None),
        (4, "APO", 1, 1, 1, "updated", 3, CLOCK.now),
    ]
    with pytest.raises(ValidationError, match="2 targets"):
        load_screened_by_site(spark, before_load_dir, screening="error")

    exported = export_by_site_night(
        spark, write_registry_tables(spark, tmp_path / "after", requests, **tables)
    )
    assert collect_sorted_rows(
        exported,
        "target_id",
        "design_mode",
        "mag_lim_valid",
        "bn_valid",
        "offset_arcsec",
    ) == [
        (1, "dark_a", True, False, pytest.approx(AT_APO, rel=1e-4)),
        (2, "dark_a", True, True, pytest.approx(AT_LCO, rel=1e-4)),
        (3, "bright_a", False, True, 0),
        (4, "bright_a", False, True, 0),
        (4, "dark_a", True, False, pytest.approx(AT_APO, rel=1e-4)),
    ]


def test_strict_nightly_targets_applies_documented_rules_at_boundaries(spark, tmp_path):
    eligible_cases = [
        {},
        {"observed": False},
        {"priority": -1},
        {"priority": 11},
        {"observe_from_mjd": 60736},
    ]
    ineligible_cases = [
        {"observed": True},
        {"priority": 0},
        {"observe_from_mjd": 60737},
    ]
    requests = [
        request(n, **overrides)
        for n, overrides in enumerate(eligible_cases + ineligible_cases)
    ]
    links = [
        *(make_link(row["target_id"], 7) for row in requests),
        make_link(0, 7),
        make_link(0, 7, best=False),
    ]
    links += [
        make_link(0, 8, version_id=21),
        make_link(1, 8, best=None),
        make_link(2, 8, best=False),
        make_link(3, 8, "gaia"),
    ]
    base_dir = write_registry_tables(
        spark,
        tmp_path,
        requests,
        catalog_links=links,
        sky_catalog=[{"catalogid": n} for n in (7, 8)],
    )
    expected = [(0, 7), (0, 8), (1, 7), (2, 7), (3, 7), (4, 7)]
    assert (
        collect_sorted_rows(
            strict_nightly_targets(spark, base_dir), "target_id", "catalogid"
        )
        == expected
    )
