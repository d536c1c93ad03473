"""Tests for field, target list, observing log and design mode reports against hand-computed expected rows."""

from datetime import timedelta

from pytest import approx

from skyqueue.operators.brightness import mode_limits, usable_mode_count
from skyqueue.operators.masks import compute_mask_sizes
from skyqueue.plans.daily import build_registry_overview
from skyqueue.queries import observing, sky
from tests.builders import (
    CLOCK,
    NAN,
    make_exposure,
    field,
    make_df,
    make_link,
    make_store,
    request,
    collect_sorted_rows,
    sky_object,
)

A_WEEK_AGO = CLOCK.now - timedelta(days=7)
JUST_AFTER_CUTOFF = A_WEEK_AGO + timedelta(microseconds=1)


def make_registry_tables(*requests: dict, **overrides) -> dict:
    """Build tables in which request n is linked to object 100 + n and its nearest field is at APO."""
    target_ids = [row["target_id"] for row in requests]
    return {
        "stored_targets": requests,
        "stored_metadata": requests,
        "sky_catalog": [sky_object(100 + n) for n in target_ids],
        "catalog_links": [make_link(n, 100 + n) for n in target_ids * 2],
        "sky_fields": [field(1, 10.0, 20.0)],
        **overrides,
    }


def test_field_demand_counts_unexpired_targets_within_site_radius(run):
    requests = [
        request(1, ra=10.0, decl=-1.4, priority=3, observe_until_mjd=60736),
        request(2, ra=10.0, decl=1.0, fiber_type="APOGEE"),
        request(3, ra=10.0, decl=3.2, priority=9),
        request(4, ra=10.0, decl=0.0, priority=9, observe_until_mjd=60735),
    ]
    fields = [
        field(1, 10.0, 0.0),
        field(2, 10.0, 2.0, "LCO"),
        field(3, 99.0, 0.0),
        field(4, 10.0, 0.0, "apo"),
    ]
    assert collect_sorted_rows(
        run(
            sky.field_target_demand,
            **make_registry_tables(*requests, sky_fields=fields),
        )
    ) == [
        (1, 101, "APO", 2, 1, 1, 1, 3),
        (2, 102, "LCO", 1, 0, 1, 0, None),
        (3, 103, "APO", 0, 0, 0, 0, None),
    ]


def test_plan_change_reassigns_targets_and_does_not_count_ties_as_closer(run):
    targets = [
        request(n, ra=10.0, decl=decl) for n, decl in enumerate([1.0, 6.0, 9.0, NAN])
    ]
    fields = [
        field(1, 10.0, 0.0, plan_name="eta-6"),
        field(2, 10.0, 0.0),
        field(3, 10.0, 10.0, "LCO"),
    ]
    assert collect_sorted_rows(
        run(sky.plan_change_impact, stored_targets=targets, sky_fields=fields)
    ) == [
        ("APO", "APO", 1, 0, approx(1), approx(1)),
        ("APO", "LCO", 2, 2, approx(7.5), approx(2.5)),
    ]


def test_coverage_map_includes_all_pixels_and_counts_exposures_across_versions(run):
    coverage = collect_sorted_rows(
        run(
            sky.sky_coverage_map,
            sky_catalog=[
                sky_object(1, 10.0, 89.0),
                sky_object(2, 20.0, 89.0, version_id=21),
                sky_object(3, NAN),
            ],
            stored_targets=[request(1, ra=350.0, decl=-89.0), request(2, decl=90.0)],
            fiber_assignments=[
                make_exposure(catalogid, None) for catalogid in (1, 2, 2, 3, 404, None)
            ],
        )
    )
    assert coverage == [
        (0, 1, 0, 3, 2),
        *((pixel, 0, 0, 0, 0) for pixel in range(1, 3071)),
        (3071, 0, 1, 0, 0),
    ]


def test_target_gets_first_applicable_status(run):
    overrides_by_status = {
        "no_metadata": {},
        "inactive": {"active": None},
        "expired": {"observe_until_mjd": 60735},
        "bad_position": {"ra": NAN},
        "unlinked": {},
        "no_request": {"n_exposures": None},
        "complete": {"n_exposures": 0},
        "marked_observed": {"observed": True},
        "zero_priority": {"priority": 0},
        "not_started": {"observe_from_mjd": 60737},
        "ready": {"observe_from_mjd": 60736, "observe_until_mjd": 60736},
    }
    requests, cumulative_overrides = [], {}
    for n, overrides in reversed(list(enumerate(overrides_by_status.values()))):
        cumulative_overrides |= overrides
        requests.insert(0, request(n, **cumulative_overrides))
    tables = make_registry_tables(
        *requests,
        stored_metadata=requests[1:],
        sky_catalog=map(sky_object, range(105, 111)),
    )
    statuses = run(observing.explain_target_status, **tables)
    assert collect_sorted_rows(statuses) == [
        (n, status, n >= 7) for n, status in enumerate(overrides_by_status)
    ]


def test_top_targets_are_ordered_by_priority_then_expiry_then_id(run):
    requests = [
        request(1),
        request(2, priority=5),
        request(3, priority=5, observe_until_mjd=60800),
        request(4, priority=6),
        request(5, priority=9, observed=True),
        request(6, priority=-1),
        request(7, priority=1, fiber_type="APOGEE"),
    ]
    tables = make_registry_tables(*requests)
    tables["catalog_links"].append(make_link(4, 101))
    top_targets = run(observing.top_targets_per_field, **tables)
    assert collect_sorted_rows(
        top_targets, "fiber_type", "place", "target_id", "priority", "n_candidates"
    ) == [
        ("APOGEE", 1, 7, 1, 1),
        ("BOSS", 1, 4, 6, 4),
        ("BOSS", 2, 3, 5, 4),
        ("BOSS", 3, 1, 5, 4),
    ]


def test_nightly_list_changes_uses_point_in_time_data_for_previous_week(run):
    single_exposure = {"n_exposures": 1, "observe_from_mjd": 60000}
    requests = [
        request(1, added_date=A_WEEK_AGO),
        request(2, added_date=JUST_AFTER_CUTOFF),
        request(3, observe_until_mjd=60729),
        request(4, observe_until_mjd=60728),
        request(5, **single_exposure),
        request(6, **single_exposure),
    ]
    exposures = [
        make_exposure(105, 60700.0, logged_at=JUST_AFTER_CUTOFF),
        make_exposure(106, 60700.0, logged_at=A_WEEK_AGO),
    ]
    assert collect_sorted_rows(
        run(
            observing.nightly_list_changes,
            **make_registry_tables(*requests, fiber_assignments=exposures),
        )
    ) == [
        (2, 102, "APO", "added"),
        (3, 103, "APO", "expired"),
        (5, 105, "APO", "completed"),
    ]


APO_EXPOSURES = [
    make_exposure(101, epoch)
    for epoch in (60500.75, 60500.0, 60500.25, 60500.25, NAN, None)
]


def test_history_keeps_duplicate_epochs_and_is_empty_for_sites_without_exposures(run):
    tables = make_registry_tables(
        request(1, observe_from_mjd=60500, active=False),
        fiber_assignments=APO_EXPOSURES,
    )
    assert collect_sorted_rows(run(observing.target_observation_history, **tables)) == [
        (1, 101, "APO", [60500.0, 60500.25, 60500.25, 60500.75], 4, 60500.75, 3),
        (1, 101, "LCO", [], 0, None, 0),
    ]


def test_history_by_night_uses_site_specific_rollover_time(run):
    exposures = [
        *APO_EXPOSURES,
        make_exposure(101, 60500.65),
        make_exposure(101, 60500.65, "LCO"),
    ]
    tables = make_registry_tables(
        request(1, observe_from_mjd=60500), fiber_assignments=exposures
    )
    assert collect_sorted_rows(run(observing.target_history_by_night, **tables)) == [
        (1, 101, "APO", 60500, 4, 60500.0, 60500.65, 3),
        (1, 101, "APO", 60501, 1, 60500.75, 60500.75, 1),
        (1, 101, "LCO", 60501, 1, 60500.65, 60500.65, 1),
    ]


def test_backlog_counts_exposures_strictly_between_start_date_and_night(run):
    requests = [
        request(1, observe_from_mjd=60500),
        request(2, observe_from_mjd=60502, observe_until_mjd=60503),
    ]
    exposures = [make_exposure(101, epoch) for epoch in (60500.0, 60500.5, 60502.0)]
    backlog = collect_sorted_rows(
        run(
            observing.backlog_by_night,
            **make_registry_tables(*requests, request(3), fiber_assignments=exposures),
        )
    )
    assert len(backlog) == 2 * 366
    assert [row for row in backlog if row[2:] != (0, 0)] == [
        ("APO", 60500, 1, 2),
        ("APO", 60501, 1, 1),
        ("APO", 60502, 2, 3),
        ("APO", 60503, 1, 2),
    ]


def test_program_completion_counts_exposures_across_sites_and_uses_exact_median(run):
    date_range = {"observe_from_mjd": 60500, "observe_until_mjd": 60735}
    requests = [
        request(1, program=None, **date_range),
        request(2, program="", **date_range),
        request(3, program="a", **date_range | {"observe_until_mjd": 60736}),
        request(4, program="a", n_exposures=0, **date_range),
        request(5, program="b"),
    ]
    exposures = [
        make_exposure(101, 60501.0),
        make_exposure(101, 60509.0, "LCO"),
        make_exposure(102, 60504.0),
        make_exposure(103, 60500.0),
    ]
    completion = run(
        observing.program_completion,
        **make_registry_tables(*requests, fiber_assignments=exposures),
    )
    assert collect_sorted_rows(completion) == [
        ("", 2, 2, 1, 1, 2.5),
        ("a", 1, 0, 0, 0, None),
    ]


def test_exposure_is_counted_once_per_identity_with_matching_catalogid(run):
    identities = [
        {"identity_id": 1, "catalogid21": 7, "catalogid25": 8, "catalogid31": 8},
        {"identity_id": 2, "catalogid21": 7},
        {"identity_id": 3},
    ]
    exposures = [
        make_exposure(7, NAN),
        make_exposure(8, 60501.0, "LCO"),
        make_exposure(8, 60500.0, "lco"),
        make_exposure(None, 1.0),
    ]
    assert collect_sorted_rows(
        run(
            observing.exposures_by_identity,
            identities=identities,
            fiber_assignments=exposures,
        )
    ) == [
        (1, 3, 1, 3, 60500.0, 60501.0),
        (2, 1, 1, 1, None, None),
    ]


def test_mode_limits_ignores_missing_bounds_and_entries_beyond_ten_bands(spark):
    bounded_mode = {
        "design_mode": "a",
        "boss_bright_limit_targets_min": [12.7, -999.0, NAN, None, 3.0],
        "boss_bright_limit_targets_max": [20.0],
        "apogee_bright_limit_targets_max": [-999.0] * 9 + [14.0, 1.0],
    }
    assert collect_sorted_rows(
        mode_limits(
            make_df(spark, "design_modes", [bounded_mode, {"design_mode": "unbounded"}])
        )
    ) == [
        ("a", "APOGEE", "k", None, 14.0),
        ("a", "BOSS", "bp", 3.0, None),
        ("a", "BOSS", "g", 12.7, 20.0),
    ]


def test_mask_applies_only_when_both_instruments_have_rows(spark):
    rows = [
        (5, "a", "BOSS"),
        (5, "a", "BOSS"),
        (None, "a", "APOGEE"),
        (5, "b", "BOSS"),
        (5, "unlisted", "BOSS"),
    ]
    masks = spark.createDataFrame(
        rows, "pixel bigint, design_mode string, fiber_type string"
    )
    assert collect_sorted_rows(
        compute_mask_sizes(
            masks,
            make_df(spark, "design_modes", [{"design_mode": name} for name in "ab"]),
        )
    ) == [
        ("a", "APOGEE", 1, 0, 0.0, True),
        ("a", "BOSS", 2, 1, 1 / (12 * 2**36), True),
        ("b", "APOGEE", 0, 0, 0.0, False),
        ("b", "BOSS", 1, 1, 1 / (12 * 2**36), False),
    ]


def test_mode_is_usable_only_when_both_flags_are_true(spark):
    columns = [f"{check}_{mode}_valid" for mode in "abc" for check in ("bn", "mag_lim")]
    flags = spark.createDataFrame([(True, True, True, False, False, True)], columns)
    assert collect_sorted_rows(
        flags.select(usable_mode_count(["a", "b", "c"]), usable_mode_count([]))
    ) == [(1, 0)]


def test_registry_overview_reports_lowest_catalogid_and_identity_id_per_target(
    spark, tmp_path
):
    store = make_store(
        spark,
        tmp_path,
        stored_targets=[request(1), request(2)],
        stored_metadata=[request(1, priority=3), request(9)],
        catalog_links=[
            make_link(1, 102),
            make_link(1, 101),
            make_link(1, 100, best=False),
            make_link(2, 101, "gaia"),
            make_link(3, 102),
        ],
        identities=[{"identity_id": n, "catalogid31": 101} for n in (6, 5)],
        carton_members=[{"target_id": 1}] * 2,
    )
    store.table("stored_targets").append(make_df(spark, "stored_targets", [request(3)]))
    columns = (
        "target_id",
        "is_new",
        "priority",
        "linked_catalogid",
        "linked_identity_id",
        "published",
    )
    assert collect_sorted_rows(build_registry_overview(store), *columns) == [
        (1, False, 3, 101, 5, True),
        (2, False, None, None, None, False),
        (3, True, None, 102, None, False),
    ]
