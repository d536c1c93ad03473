"""Tests for the cross-match job."""

import pytest

from skyqueue.errors import IntegrityError
from skyqueue.operators.crossmatch import id_range_usage
from skyqueue.plans.match import crossmatch
from skyqueue.queries.matching import score_matcher_on_hold_out
from skyqueue.settings import MatchPlan
from tests.builders import (
    ARCSEC,
    NAN,
    make_df,
    make_link,
    make_store,
    request,
    collect_sorted_rows,
    sky_object,
    stopped_while_writing,
)

PLAN = MatchPlan()
FIRST_NEW_ID = PLAN.first_id

EXPECTED_LINKS = [
    (2, 999, True, None),
    (3, 103, True, None),
    (4, 101, True, 1),
    (5, 102, True, 1),
    (6, 104, False, 2),
    (6, 105, True, 2),
    (7, FIRST_NEW_ID, True, 3),
    (8, FIRST_NEW_ID + 1, True, 3),
]


@pytest.fixture
def store(spark, tmp_path):
    return make_store(
        spark,
        tmp_path,
        stored_targets=[
            request(1),
            request(2, catalogid=999, identity_id=50),
            request(3, identity_id=50, gaia_dr3_source_id=70),
            request(4, identity_id=51, gaia_dr3_source_id=70, twomass_pts_key=70),
            request(5, gaia_dr3_source_id=71, twomass_pts_key=70),
            request(6, identity_id=404, ra=0.0, decl=0.0),
            request(7, ra=50.0),
            request(8, ra=50.0),
            request(9, ra=NAN),
        ],
        identities=[
            {"identity_id": 50, "catalogid31": 103},
            {"identity_id": 51, "catalogid25": 5},
        ],
        survey_sources=[
            {"survey": "gaia", "source_id": 70},
            {"survey": "twomass", "source_id": 70},
        ],
        catalog_links=[
            make_link(1, 101),
            make_link(7, None),
            make_link(8, 101, best=False),
            make_link(70, 100, "gaia"),
            make_link(70, 101, "gaia"),
            make_link(70, 102, "twomass"),
            make_link(71, 103, "gaia"),
        ],
        sky_catalog=[
            *map(sky_object, (101, 102, 103)),
            sky_object(104, 0.0, 0.999 * ARCSEC),
            sky_object(105, 360 - 0.5 * ARCSEC, 0.0),
            sky_object(106, 0.0, -1.001 * ARCSEC),
            sky_object(107, 0.0, 0.0, version_id=25),
        ],
    )


def assert_matched_once(store):
    links_df = store.table("catalog_links").read_written()
    assert (
        collect_sorted_rows(
            links_df, "source_id", "catalogid", "best", "added_by_phase"
        )
        == EXPECTED_LINKS
    )
    new_objects_df = store.table("sky_catalog").read_written()
    assert collect_sorted_rows(new_objects_df, "catalogid", "ra", "lead_table") == [
        (FIRST_NEW_ID, 50.0, "target"),
        (FIRST_NEW_ID + 1, 50.0, "target"),
    ]


def test_crossmatch_uses_first_matching_phase_and_is_idempotent(store):
    assert [crossmatch(store).n_links for _ in range(2)] == [len(EXPECTED_LINKS), 0]
    assert_matched_once(store)


def test_dry_run_writes_nothing(store, tmp_path):
    links_df = crossmatch(store, dry_run=True).links
    assert (
        collect_sorted_rows(
            links_df, "target_id", "catalogid", "best", "added_by_phase"
        )
        == EXPECTED_LINKS
    )
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize("table", ["matches", "sky_catalog", "catalog_links"])
def test_retry_after_interrupted_write_produces_same_links_and_ids(store, table):
    with stopped_while_writing(table):
        crossmatch(store)
    crossmatch(store)
    assert_matched_once(store)


@pytest.mark.parametrize(
    ("use_motion", "expected"), [(False, FIRST_NEW_ID), (True, 101)]
)
def test_high_proper_motion_star_matches_only_at_catalog_epoch(
    spark, tmp_path, use_motion, expected
):
    astrometry = {"decl": 9 * ARCSEC, "pmra": 0.0, "pmdec": 1000.0, "epoch": 2025.0}
    targets = [request(1, ra=40.0, **astrometry), request(2, ra=400.0, **astrometry)]
    store = make_store(
        spark,
        tmp_path,
        stored_targets=targets,
        sky_catalog=[sky_object(101, 40.0, 0.0)],
    )
    links_df = crossmatch(store, MatchPlan(use_motion=use_motion), dry_run=True).links
    assert collect_sorted_rows(links_df, "target_id", "catalogid") == [(1, expected)]


def test_exhausted_id_range_fails_before_writing(spark, tmp_path):
    catalog = [sky_object(PLAN.last_id - 1)]
    store = make_store(
        spark, tmp_path, stored_targets=[request(1), request(2)], sky_catalog=catalog
    )
    with pytest.raises(IntegrityError, match="1 catalogue ids left but 2 are needed"):
        crossmatch(store)
    assert not (tmp_path / "store").exists()


def test_id_range_usage_handles_boundary_ids(spark):
    usage_df = id_range_usage(
        make_df(spark, "sky_catalog", map(sky_object, (-5, 0, 2**63 - 1)))
    )
    assert collect_sorted_rows(usage_df, "run_id", "next_catalogid", "n_free") == [
        (0, 1, 2**53 - 1),
        (10, FIRST_NEW_ID, 2**53),
        (1023, None, 0),
    ]


def test_hold_out_score_distinguishes_correct_incorrect_and_missed_matches(
    spark, tmp_path
):
    offsets = {"gaia": 2.0, "twomass": NAN, "optical": 0.3}
    sources = []
    catalog = []
    links = [make_link(1, 0)]
    for n in range(1000):
        survey = list(offsets)[n % 3]
        sources.append(
            {
                "survey": survey,
                "source_id": n,
                "ra": n / 10,
                "decl": offsets[survey] * ARCSEC,
            }
        )
        catalog.append(sky_object(n, n / 10, 0.0))
        links += [] if survey == "twomass" else [make_link(n, n, survey)]
    store = make_store(
        spark,
        tmp_path,
        survey_sources=sources,
        sky_catalog=catalog,
        catalog_links=links,
        identities=[],
    )
    known_id_row, survey_key_row, *other_rows = collect_sorted_rows(
        score_matcher_on_hold_out(spark, store.base_dir)
    )
    assert (known_id_row[:2], survey_key_row[:2]) == (
        ("gaia_known", "known_id"),
        ("gaia_known", "survey_key"),
    )
    assert known_id_row[-1] + survey_key_row[-1] == 32
    assert other_rows == [
        ("gaia_unknown", "new_object", 18, 18, 0),
        ("optical_known", "position", 4, 4, 4),
        ("optical_unknown", "position", 12, 12, 12),
        ("twomass_known", "unmatched", 4, 0, 0),
    ]
