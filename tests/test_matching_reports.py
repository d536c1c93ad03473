"""Tests for link, cross-match and survey reports against hand-computed expected rows."""

from pytest import approx

from skyqueue.queries import matching, publishing, surveys
from tests.builders import (
    ARCSEC,
    NAN,
    make_link,
    request,
    collect_sorted_rows,
    sky_object,
)


def make_survey_source(
    survey: str, source_id: int, ra: float = 10.0, north_arcsec: float = 0.0, **values
) -> dict:
    return {
        "survey": survey,
        "source_id": source_id,
        "ra": ra,
        "decl": north_arcsec * ARCSEC,
        **values,
    }


def test_pending_targets_reports_first_applicable_reason(run):
    links = [
        make_link(1, 7, "gaia"),
        *(make_link(2, None), make_link(2, 7, best=False)),
        *(
            make_link(3, 7, best=None),
            make_link(3, 7, best=None),
            make_link(3, 7, version_id=25),
        ),
        make_link(4, 7, version_id=None),
        *(make_link(5, 404), make_link(5, None)),
    ]
    pending = run(
        matching.pending_targets,
        stored_targets=map(request, range(1, 6)),
        catalog_links=links,
    )
    assert collect_sorted_rows(pending, "target_id", "n_links", "reason") == [
        (1, 0, "never_linked"),
        (2, 2, "null_catalogid"),
        (3, 3, "not_best"),
        (4, 1, "other_version"),
    ]


def test_identifiers_resolve_by_precedence_using_only_known_sources_and_objects(run):
    resolved = run(
        matching.resolve_target_identifiers,
        stored_targets=[
            request(1, catalogid=404, identity_id=5),
            request(2, ra=12.0, identity_id=5, gaia_dr3_source_id=7),
            request(3, ra=NAN, gaia_dr3_source_id=7, twomass_pts_key=7),
            request(4, identity_id=6),
            request(5),
        ],
        identities=[{"identity_id": 5, "catalogid31": 102}],
        survey_sources=[make_survey_source("gaia", 7)],
        catalog_links=[
            *(make_link(7, catalogid, "gaia") for catalogid in (101, 102, 102, 103)),
            make_link(7, 103, "twomass"),
        ],
        sky_catalog=[sky_object(102, 12.0, 20 + 30 * ARCSEC), sky_object(103)],
    )
    assert collect_sorted_rows(resolved) == [
        (1, 404, 102, None, None, 404, True, None),
        (2, None, 102, 102, None, 102, False, approx(30)),
        (3, None, None, 102, None, 102, False, None),
        (4, None, None, None, None, None, False, None),
    ]


def test_proper_motion_changes_adds_or_preserves_cone_match(run):
    northward_motion = {"decl": 0.0, "pmra": 0.0, "pmdec": 500.0}
    targets = [
        request(1, ra=10.0, epoch=2026.0, **northward_motion),
        request(2, ra=10.0, epoch=NAN, **northward_motion),
        request(3, ra=20.0, epoch=2026.0, **northward_motion),
        request(4, ra=30.0, epoch=2026.0, **northward_motion),
        request(5, ra=10.0, decl=0.0, pmra=NAN, pmdec=0.0),
    ]
    objects = [
        sky_object(101, 10.0, 0.0),
        sky_object(102, 10.0, -5.5 * ARCSEC),
        sky_object(103, 20.0, -5 * ARCSEC),
    ]
    assert collect_sorted_rows(
        run(
            matching.cone_match_with_motion, stored_targets=targets, sky_catalog=objects
        )
    ) == [
        (1, 101, 102, approx(0.5), True),
        (2, 101, 101, 0.0, False),
        (3, None, 103, approx(0, abs=1e-6), True),
        (4, None, None, None, False),
    ]


def test_shared_catalog_objects_sums_only_active_requests(run):
    programs = {1: "a", 2: "A", 3: None, 4: "a", 5: None, 6: None}
    links = [
        *(make_link(n, 101) for n in (1, 1, 2, 3, 4)),
        make_link(5, 102),
        make_link(6, 102),
    ]
    shared = run(
        matching.shared_catalog_objects,
        stored_targets=[request(n, program=program) for n, program in programs.items()],
        stored_metadata=[
            request(1, n_exposures=3),
            request(2, n_exposures=4),
            request(3, active=None, n_exposures=9),
        ],
        catalog_links=[
            *links,
            make_link(1, 103),
            make_link(9, 103),
            make_link(2, 103, best=False),
        ],
    )
    assert collect_sorted_rows(shared) == [
        (101, 4, 1, 2, 2, 7, 4),
        (102, 2, 5, 0, 0, None, None),
    ]


def test_radius_sweep_counts_duplicate_positions_and_shifts_towards_equator(run):
    targets = [
        request(1, ra=0.0, decl=0.0),
        request(2, ra=0.0, decl=0.0),
        request(3, decl=40.0),
        request(4, ra=NAN),
    ]
    objects = [
        sky_object(101, 360 - 0.4 * ARCSEC, 0.0),
        *(sky_object(catalogid, 0.0, 1.5 * ARCSEC) for catalogid in (102, 103)),
        sky_object(104, 13.0, 39.995 + 0.7 * ARCSEC),
        sky_object(105, 0.0, 0.0, version_id=25),
    ]
    assert collect_sorted_rows(
        run(matching.match_radius_sweep, stored_targets=targets, sky_catalog=objects)
    ) == [
        (250, 3, 0, 0, 0, 0),
        (500, 3, 2, 2, 0, 0),
        (1000, 3, 2, 2, 0, 1),
        (2000, 3, 6, 2, 2, 1),
        (5000, 3, 6, 2, 2, 1),
    ]


def test_survey_match_breaks_ties_by_lowest_id_in_both_directions(run):
    large_id = 2**62
    gaia = [
        make_survey_source("gaia", large_id + 1, north_arcsec=0.5),
        make_survey_source("gaia", large_id, north_arcsec=-0.5),
    ]
    twomass = [
        make_survey_source("twomass", -2),
        make_survey_source("twomass", -1),
        make_survey_source("twomass", 3, north_arcsec=1.25),
    ]
    sources = [
        *gaia,
        *twomass,
        make_survey_source("twomass", 4, 50.0),
        make_survey_source("twomass", 5, NAN),
        make_survey_source("optical", 6),
    ]
    assert collect_sorted_rows(
        run(matching.match_surveys_by_position, survey_sources=sources)
    ) == [
        (-2, large_id, approx(0.5), 2, True),
        (-1, large_id, approx(0.5), 2, False),
        (3, large_id + 1, approx(0.75), 1, False),
        (4, None, None, 0, False),
    ]


def test_blind_match_accuracy_assigns_each_source_to_one_category(run):
    sources = [
        make_survey_source("gaia", n, ra)
        for n, ra in enumerate([10.0, 10.0, 50.0, 10.0, 50.0, NAN])
    ]
    ground_truth = [
        make_link(*pair, "gaia")
        for pair in ((0, 101), (0, 101), (0, 102), (1, 102), (2, 101), (4, None))
    ]
    accuracy = run(
        matching.blind_match_accuracy,
        survey_sources=[*sources, make_survey_source("optical", 0)],
        sky_catalog=[sky_object(catalogid, 10.0, 0.0) for catalogid in (101, 102)],
        catalog_links=ground_truth,
    )
    assert collect_sorted_rows(accuracy) == [
        ("gaia", 5, 1, 1, 1, 1, 1, approx(1 / 3)),
        ("optical", 1, 0, 0, 0, 1, 0, None),
    ]


def test_each_survey_maps_only_its_own_columns(run):
    values = {"pmra": 1.5, "phot_g_mean_mag": -999.0, "h_m": 7.0, "psfmag_u": 20.0}
    harmonized = run(
        surveys.harmonize_surveys,
        survey_sources=[
            make_survey_source(survey, 7, **values)
            for survey in ("gaia", "twomass", "optical", "Gaia")
        ],
        catalog_links=[
            make_link(7, 102, "gaia"),
            make_link(7, 101, "gaia"),
            make_link(7, 100, "twomass", best=None),
        ],
        identities=[{"identity_id": n, "catalogid31": 101} for n in (6, 5)],
    )
    id_columns = ("gaia_dr3_source_id", "twomass_pts_key", "catalogid", "identity_id")
    assert collect_sorted_rows(
        harmonized, "survey", *id_columns, "pmra", "gaia_g_mag", "h_mag", "u_mag"
    ) == [
        ("gaia", 7, None, 101, 5, 1.5, -999.0, None, None),
        ("optical", None, None, None, None, None, None, None, 20.0),
        ("twomass", None, 7, None, None, None, None, 7.0, None),
    ]


def test_cross_version_pairs_counts_distinct_sources_joined_within_origin(run):
    links = [
        *(make_link(None, 101), make_link(2, 102)),
        *(make_link(7, 101, origin) for origin in ("gaia", "gaia", "twomass")),
        *(
            make_link(7, 21, origin, version_id=21)
            for origin in ("gaia", "gaia", "twomass", "optical")
        ),
        *(
            make_link(7, 25, "gaia", version_id=25),
            make_link(7, 26, "gaia", version_id=25, best=None),
        ),
        *(make_link(8, 103, "gaia"), make_link(8, 22, "gaia", version_id=21)),
    ]
    assert collect_sorted_rows(
        run(publishing.cross_version_pairs, catalog_links=links)
    ) == [(101, 21, 21, 2), (101, 25, 25, 1)]


def test_families_connect_transitively_via_sources_and_identities_ignoring_nulls_and_targets(
    run,
):
    links = [
        *(
            make_link(7, 1, "gaia"),
            make_link(7, 2, "gaia", version_id=21),
            make_link(8, 3, "gaia"),
            make_link(8, 4, "gaia"),
        ),
        *(
            make_link(7, 5, "twomass"),
            make_link(7, 6, "twomass", best=False),
            make_link(None, 1, "gaia"),
            make_link(None, 5, "gaia"),
        ),
        *(make_link(9, 1), make_link(9, 5)),
    ]
    identities = [
        {"identity_id": 1, "catalogid21": 2, "catalogid31": 3},
        {"identity_id": 2, "catalogid25": 9},
    ]
    families = run(
        publishing.catalog_id_families,
        catalog_links=links,
        identities=[*identities, {"identity_id": 3}],
    )
    assert collect_sorted_rows(families) == [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (4, 1, 4),
        (5, 5, 1),
        (9, 9, 1),
    ]
