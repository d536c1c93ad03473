"""Tests for submission and load reports, using hand-computed expected rows."""

from datetime import date, datetime, timezone

from skyqueue.queries import intake, registry
from tests.builders import NAN, design_mode, request, collect_sorted_rows


def january_date(day: int | None) -> date | None:
    return day and date(2025, 1, day)


def add_row_ids(*requests: dict) -> list[dict]:
    return [row | {"row_id": row_id} for row_id, row in enumerate(requests, 1)]


def test_violations_are_counted_per_rule_and_null_ids_count_as_duplicates(run):
    rows = add_row_ids(
        request(None, file_name="a"),
        request(None, file_name="b", sky_brightness_mode=None),
        request(3, ra=None, decl=90.0),
        request(4, ra=NAN, g_mag=NAN),
        request(5, ra=0.0, g_mag=None, fiber_type=None),
        request(
            6,
            fiber_type="boss",
            sky_brightness_mode="dark ",
            can_offset=None,
            n_exposures=None,
        ),
    )
    assert collect_sorted_rows(run(intake.count_rule_violations, submissions=rows)) == [
        (2, 2, 2, 1),
        (3, 2, 2, 1),
        (4, 1, 1, 2),
        (5, 1, 1, 3),
        (6, 2, 1, 3),
        (7, 1, 1, 6),
        (8, 0, 0, None),
        (9, 1, 1, 5),
        (10, 2, 1, 5),
        (11, 1, 1, 6),
        (12, 1, 1, 6),
    ]


def test_documented_rules_warn_on_violations_and_accept_boundary_values(run):
    valid_defaults = {
        "observed": False,
        **dict.fromkeys(("u_mag", "r_mag", "i_mag"), -999.0),
        "z_mag": NAN,
    }
    cases = [
        ({"priority": 0}, []),
        ({"priority": 10, "pmra": 1.0, "epoch": NAN}, []),
        (dict.fromkeys(("u_mag", "g_mag", "r_mag", "i_mag", "z_mag")), []),
        ({"z_mag": None}, ["partial_ugriz"]),
        ({"pmdec": NAN}, ["motion_without_epoch"]),
        ({"priority": -1}, ["priority_out_of_range"]),
        ({"priority": 11, "ra": None}, ["priority_out_of_range"]),
        ({"observed": None, "added_on": None}, ["null_added_on", "null_observed"]),
    ]
    rows = [
        request(n, **valid_defaults | overrides)
        for n, (overrides, _) in enumerate(cases)
    ]
    assert collect_sorted_rows(
        run(intake.audit_documented_rules, submissions=rows)
    ) == [
        (n, warning, n, "requests.parquet")
        for n, (_, warnings) in enumerate(cases)
        for warning in warnings
    ]


def test_history_merges_unchanged_rows_and_creates_new_version_on_revert(run):
    day_priority_pairs = [(1, None), (2, None), (3, 9), (3, 4), (4, None), (None, 7)]
    rows = add_row_ids(
        *(
            request(1, added_on=january_date(day), priority=priority)
            for day, priority in day_priority_pairs
        ),
        request(None),
    )
    history_df = run(intake.submission_version_history, submissions=rows)
    assert collect_sorted_rows(
        history_df, "target_id", "version_no", "valid_from", "valid_to", "priority"
    ) == [
        (1, 1, january_date(1), january_date(3), None),
        (1, 2, january_date(3), january_date(4), 4),
        (1, 3, january_date(4), None, None),
    ]


def test_latest_submissions_selects_whole_row_by_date_then_row_id_and_groups_null_ids(
    run,
):
    rows = add_row_ids(
        request(1, added_on=january_date(2), priority=1),
        request(1, added_on=january_date(2), active=None),
        request(1, added_on=None, priority=3),
        *[request(None, added_on=None, priority=4)] * 2,
    )
    latest_df = run(intake.latest_submissions, submissions=rows)
    assert collect_sorted_rows(
        latest_df, "target_id", "row_id", "priority", "n_versions"
    ) == [(None, 5, 4, 2), (1, 2, None, 3)]


def test_prefilter_reports_first_rejection_reason_and_ignores_case_but_not_whitespace(
    run,
):
    rows = add_row_ids(
        request(None, ra=NAN, fiber_type="boss", sky_brightness_mode=""),
        request(2, decl=None, sky_brightness_mode=None),
        request(3, sky_brightness_mode=None, fiber_type=None),
        request(4, fiber_type="BOSS "),
        request(5, fiber_type=None),
    )
    assert collect_sorted_rows(
        run(intake.remove_invalid_submissions, submissions=rows)
    ) == [
        (1, None, "boss", True, None),
        (2, 2, "BOSS", False, "null_position"),
        (3, 3, None, False, "null_mode"),
        (4, 4, "BOSS ", False, "bad_fiber_type"),
        (5, 5, None, False, "bad_fiber_type"),
    ]


def test_replay_keeps_first_loaded_position_and_ignores_late_arriving_stale_version(
    run,
):
    def make_submission(
        received_day: int, hour: int, added_day: int, **overrides
    ) -> dict:
        received_at = datetime(2025, 2, received_day, hour, tzinfo=timezone.utc)
        return request(
            1, received_at=received_at, added_on=january_date(added_day), **overrides
        )

    rows = add_row_ids(
        make_submission(1, 23, 9, active=None),
        make_submission(2, 0, 2, ra=1.0),
        make_submission(2, 23, 3, ra=2.0),
        make_submission(3, 5, 4, ra=3.0),
        make_submission(3, 6, 4, ra=4.0),
        make_submission(4, 5, 1, priority=9),
    )
    replayed_df = run(registry.replay_daily_loads, submissions=rows)
    columns = ("first_day", "ra", "metadata_row_id", "priority", "n_updates")
    assert collect_sorted_rows(replayed_df, *columns) == [
        (date(2025, 2, 2), 2.0, 5, 5, 1)
    ]


def test_preview_applies_defaults_and_handles_null_nan_and_signed_zero_equality(run):
    value_pairs = [
        (None, None),
        (NAN, NAN),
        (0.0, -0.0),
        (None, 1.0),
        (1.0, None),
        (2.0, None),
        (1.0, NAN),
    ]
    stored_rows = [
        request(n, h_mag=old, priority=5) for n, (old, _) in enumerate(value_pairs)
    ] + [request(20)]
    submitted_rows = [
        request(n, h_mag=new) for n, (_, new) in enumerate(value_pairs)
    ] + [request(21)]
    preview_df = run(
        registry.preview_metadata_changes,
        submissions=submitted_rows,
        stored_metadata=stored_rows,
    )
    counts = {
        name: column_counts for name, *column_counts in collect_sorted_rows(preview_df)
    }
    assert len(counts) == 23
    assert (counts["h_mag"], counts["priority"], counts["optical_prov"]) == (
        [3, 1, 2, 1],
        [7, 0, 0, 0],
        [0, 7, 0, 0],
    )


def test_load_summary_counts_each_row_under_first_applicable_outcome(run):
    rows = add_row_ids(
        request(1, file_name="a", g_mag=9.0),
        request(2, file_name="a"),
        request(3, file_name="a"),
        request(1, file_name="A"),
        request(2, file_name="A", g_mag=9.0),
        request(3, file_name="b", active=None),
    )
    stored_rows = [request(1), request(2)]
    modes = [design_mode("dark_a")]
    assert collect_sorted_rows(
        run(
            registry.summarize_load,
            submissions=rows,
            stored_targets=stored_rows,
            design_modes=modes,
        )
    ) == [
        ("A", 2, 0, 0, 1, 1, 0),
        ("a", 3, 0, 2, 0, 0, 1),
        ("b", 1, 1, 0, 0, 0, 0),
    ]
