"""Tests for the streaming jobs, covering late-arriving files, mid-batch failures and restarts."""

from datetime import date, datetime, timezone
from functools import partial
from pathlib import Path

import pytest
from pyarrow import csv, parquet

from skyqueue import runtime
from skyqueue.runtime import session_settings
from skyqueue.schemas import SUBMISSION_SCHEMA, TABLES
from skyqueue.settings import FIRST_IDENTITY_ID, MatchPlan
from skyqueue.streaming.arrivals import FileStreamSource
from skyqueue.streaming.completion import start_completion
from skyqueue.streaming.intake import LOAD_ONLY, start_intake, watch_inbox
from skyqueue.streaming.matching import start_matching
from skyqueue.streaming.totals import start_nightly_exposures, start_submission_quality
from tests.builders import (
    CLOCK,
    NAN,
    make_arrow_table,
    design_mode,
    make_exposure,
    make_link,
    make_store,
    request,
    collect_sorted_rows,
    sky_object,
    stopped_while_writing,
)
from tests.plans import recorded_plans, tables_shuffled_whole


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "inbox").mkdir()
    return FileStreamSource(str(tmp_path / "inbox"), files_per_batch=1)


def run_with_restart(
    start_query,
    store,
    source,
    table: str,
    first_batch: list[dict],
    second_batch: list[dict],
    stop_at: str,
) -> None:
    """Process the first batch, interrupt the second while it writes to `stop_at`, then restart the query."""
    parquet.write_table(
        make_arrow_table(TABLES[table], first_batch),
        Path(source.folder, "first.parquet"),
    )
    start_query(store, source).awaitTermination()
    parquet.write_table(
        make_arrow_table(TABLES[table], second_batch),
        Path(source.folder, "second.parquet"),
    )
    with stopped_while_writing(stop_at):
        start_query(store, source).awaitTermination()
    start_query(store, source).awaitTermination()


@pytest.mark.parametrize(
    "stop_at", ["leading_versions", "stored_metadata", "stored_targets"]
)
def test_intake_keeps_latest_version_regardless_of_arrival_order(
    spark, tmp_path, arrivals, stop_at
):
    existing_rows = [request(3, priority=9, added_on=date(2030, 1, 1))]
    store = make_store(
        spark, tmp_path, stored_targets=existing_rows, stored_metadata=existing_rows
    )
    first_batch = [
        request(1, row_id=10, priority=1),
        request(2, row_id=11, priority=1, added_on=None),
    ]
    second_batch = [
        request(1, row_id=12, priority=2, added_on=date(2020, 1, 1)),
        request(2, row_id=13, priority=2, added_on=None, ra=99.0),
        request(3, row_id=14, priority=2),
        request(4, row_id=15),
        request(None, row_id=16),
    ]
    run_with_restart(
        partial(start_intake, clock=CLOCK, options=LOAD_ONLY),
        store,
        arrivals,
        "submissions",
        first_batch,
        second_batch,
        stop_at,
    )
    assert collect_sorted_rows(store.read("stored_targets"), "target_id", "ra") == [
        (1, 11.0),
        (2, 12.0),
        (3, 13.0),
        (4, 14.0),
    ]
    assert collect_sorted_rows(
        store.read("stored_metadata"), "target_id", "priority"
    ) == [(1, 1), (2, 2), (3, 2), (4, 5)]
    assert collect_sorted_rows(store.read("quarantine"), "row_id", "reason") == [
        (16, "null_target_id")
    ]


def test_intake_replay_does_not_reissue_ids_or_load_quarantined_targets(
    spark, tmp_path, arrivals
):
    store = make_store(spark, tmp_path, design_modes=[design_mode("dark_a")])
    first_batch = [request(2), request(3, g_mag=9.0)]
    second_batch = [request(1), request(3, row_id=9, added_on=date(2020, 1, 1))]
    run_with_restart(
        partial(start_intake, clock=CLOCK),
        store,
        arrivals,
        "submissions",
        first_batch,
        second_batch,
        "flat_identities",
    )
    first_catalog_id = MatchPlan().first_id
    assert collect_sorted_rows(
        store.read("catalog_links"), "source_id", "catalogid"
    ) == [(1, first_catalog_id + 1), (2, first_catalog_id)]
    assert collect_sorted_rows(
        store.read("flat_identities"), "identity_id", "catalogid"
    ) == [
        (FIRST_IDENTITY_ID, first_catalog_id),
        (FIRST_IDENTITY_ID + 1, first_catalog_id + 1),
    ]
    assert collect_sorted_rows(store.read("carton_members"), "target_id", "run_no") == [
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_rows(store.read("quarantine"), "target_id", "reason") == [
        (3, "magnitude_limit")
    ]


def test_large_incremental_batch_joins_existing_versions_once(
    spark, tmp_path, arrivals, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", 0)
    store = make_store(spark, tmp_path, stored_targets=(), stored_metadata=())
    second_batch = [
        request(1, priority=1, added_on=date(2024, 1, 1)),
        request(2, priority=2, added_on=date(2025, 2, 1)),
    ]
    for batch_index, rows in enumerate(
        ([request(1, priority=7), request(2, priority=7)], second_batch)
    ):
        parquet.write_table(
            make_arrow_table(TABLES["submissions"], rows),
            Path(arrivals.folder, f"{batch_index}.parquet"),
        )
        with recorded_plans(spark) as plans:
            start_intake(store, arrivals, CLOCK, LOAD_ONLY).awaitTermination()
    assert [plan.count("SortMergeJoin") for plan in plans if "_known" in plan] == [1]
    assert collect_sorted_rows(
        store.read("stored_metadata"), "target_id", "priority"
    ) == [(1, 7), (2, 2)]


def test_incremental_batch_avoids_full_table_shuffles(
    spark, tmp_path, arrivals, as_on_a_cluster
):
    store = make_store(
        spark,
        tmp_path,
        stored_targets=[request(1), request(2, ra=NAN, identity_id=FIRST_IDENTITY_ID)],
        stored_metadata=[request(1), request(2)],
        design_modes=[design_mode("dark_a")],
        **dict.fromkeys(("catalog_links", "identities", "flat_identities"), ()),
        **dict.fromkeys(("carton_targets", "carton_members", "carton_magnitudes"), ()),
    )
    shuffled_tables_per_batch = []
    for target_id in (3, 4):
        batch_table = make_arrow_table(
            TABLES["submissions"], [request(target_id, gaia_dr3_source_id=7)]
        )
        parquet.write_table(batch_table, Path(arrivals.folder, f"{target_id}.parquet"))
        with session_settings(
            spark, {"spark.sql.maxMetadataStringLength": 1000}
        ), recorded_plans(spark) as plans:
            start_intake(store, arrivals, CLOCK).awaitTermination()
        shuffled_tables_per_batch.append(
            set().union(*map(tables_shuffled_whole, plans))
        )
    assert (
        "stored_targets" in shuffled_tables_per_batch[0]
        and shuffled_tables_per_batch[1] == set()
    )
    first_catalog_id = MatchPlan().first_id
    assert collect_sorted_rows(
        store.read("catalog_links"), "source_id", "catalogid"
    ) == [
        *((1, first_catalog_id), (2, first_catalog_id)),
        *((3, first_catalog_id + 1), (4, first_catalog_id + 2)),
    ]
    assert collect_sorted_rows(store.read("carton_members"), "target_id", "run_no") == [
        (1, 1),
        (3, 1),
        (4, 2),
    ]


def test_watch_inbox_loads_mixed_file_formats_and_column_orders(
    spark, tmp_path, arrivals, caplog
):
    store = make_store(spark, tmp_path)
    inbox = Path(arrivals.folder)
    parquet.write_table(
        make_arrow_table(
            SUBMISSION_SCHEMA, [request(1, priority=1), request(2, priority=1)]
        ),
        inbox / "b.parquet",
    )
    watch_inbox(store, arrivals, CLOCK, LOAD_ONLY).awaitTermination()
    second_batch = [
        request(1, priority=2),
        request(2, priority=2, added_on=date(2025, 2, 1)),
        request(3, priority=2),
    ]
    csv.write_csv(
        make_arrow_table(dict(reversed(SUBMISSION_SCHEMA.items())), second_batch),
        inbox / "a 100%.csv",
    )
    (inbox / "unusable.csv").write_text("ra,decl\n1,2\n")
    (inbox / "notes.txt").write_text("not a request file")
    watch_inbox(store, arrivals, CLOCK, LOAD_ONLY).awaitTermination()
    assert collect_sorted_rows(
        store.read("stored_metadata"), "target_id", "priority"
    ) == [(1, 1), (2, 2), (3, 2)]
    assert "unusable.csv: bad_header" in caplog.text and "notes.txt" not in caplog.text


def test_watch_inbox_loads_files_with_special_names_exactly_once(
    spark, tmp_path, arrivals
):
    store = make_store(spark, tmp_path)
    inbox = Path(arrivals.folder)
    parquet.write_table(
        make_arrow_table(SUBMISSION_SCHEMA, [request(1), request(None)]),
        inbox / "_x.parquet",
    )
    with stopped_while_writing("stored_targets"):
        watch_inbox(store, arrivals, CLOCK, LOAD_ONLY).awaitTermination()
    csv.write_csv(make_arrow_table(SUBMISSION_SCHEMA, [request(2)]), inbox / ".x.csv")
    csv.write_csv(
        make_arrow_table(SUBMISSION_SCHEMA, [request(1, priority=9), request(3)]),
        inbox / "t_20:00.csv",
    )
    for _ in range(2):
        watch_inbox(store, arrivals, CLOCK, LOAD_ONLY).awaitTermination()
    assert collect_sorted_rows(store.read("stored_targets"), "target_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        store.read("stored_metadata"), "target_id", "priority"
    ) == [(1, 9), (2, 5), (3, 5)]
    assert collect_sorted_rows(store.read("quarantine"), "reason") == [
        ("null_target_id",)
    ]


def test_each_submitted_position_is_matched_once(spark, tmp_path, arrivals):
    store = make_store(
        spark,
        tmp_path,
        sky_catalog=[sky_object(102, 11.0, 20.0), sky_object(101, 11.0, 20.0)],
    )
    first_batch = [request(1)]
    second_batch = [request(2), request(3, ra=NAN)]
    run_with_restart(
        start_matching,
        store,
        arrivals,
        "submissions",
        first_batch,
        second_batch,
        "submission_matches",
    )
    assert collect_sorted_rows(store.read("submission_matches")) == [
        (1, 1, 101, 0.0, 2),
        (2, 2, None, None, 0),
    ]


def test_submission_quality_counts_each_row_once_by_utc_date(spark, tmp_path, arrivals):
    store = make_store(spark, tmp_path)
    after_midnight_utc = datetime(2025, 2, 1, 0, 30, tzinfo=timezone.utc)
    first_batch = [
        request(1, received_at=after_midnight_utc),
        request(
            2, received_at=after_midnight_utc, program="", added_on=date(2025, 1, 2)
        ),
    ]
    second_batch = [
        request(3, received_at=after_midnight_utc, active=None, added_on=None)
    ]
    run_with_restart(
        start_submission_quality,
        store,
        arrivals,
        "submissions",
        first_batch,
        second_batch,
        "submission_quality",
    )
    assert collect_sorted_rows(store.read("submission_quality")) == [
        (date(2025, 2, 1), "", 3, 1, 1, 1)
    ]


def test_late_exposure_is_aggregated_by_observation_night(spark, tmp_path, arrivals):
    store = make_store(spark, tmp_path)
    first_batch = [
        make_exposure(1, 60400.8),
        make_exposure(None, 60700.1, collided=True),
    ]
    run_with_restart(
        start_nightly_exposures,
        store,
        arrivals,
        "fiber_assignments",
        first_batch,
        [make_exposure(1, 60401.2), make_exposure(1, NAN)],
        "nightly_exposures",
    )
    assert collect_sorted_rows(store.read("nightly_exposures")) == [
        ("APO", 60401, 2, 0, 0, 0, 60400.8, 60401.2),
        ("APO", 60700, 1, 1, 1, 0, 60700.1, 60700.1),
    ]


def test_late_exposure_moves_completed_epoch_earlier(spark, tmp_path, arrivals):
    requests = [
        request(1, observe_from_mjd=60500),
        request(2, observe_from_mjd=60600, n_exposures=4),
    ]
    store = make_store(
        spark,
        tmp_path,
        stored_metadata=requests,
        catalog_links=[make_link(1, 101), make_link(1, 101), make_link(2, 101)],
    )
    first_batch = [
        make_exposure(101, epoch) for epoch in (60700.3, 60700.1, 60700.1, 60500.0, NAN)
    ]
    second_batch = [
        make_exposure(101, 60550.5),
        make_exposure(101, 60510.5),
        make_exposure(101, 60510.5, "LCO"),
    ]
    run_with_restart(
        start_completion,
        store,
        arrivals,
        "fiber_assignments",
        first_batch,
        second_batch,
        "request_progress",
    )
    progress_df = store.read("request_progress")
    assert collect_sorted_rows(
        progress_df,
        "target_id",
        "observatory",
        "n_done",
        "last_epoch",
        "completed_epoch",
    ) == [
        (1, "APO", 5, 60700.3, 60550.5),
        (1, "LCO", 1, 60510.5, None),
        (2, "APO", 3, 60700.3, None),
    ]


def test_completion_applies_window_group_limit_before_shuffle_for_large_n_exposures(
    spark, tmp_path, arrivals
):
    requests = [request(1, observe_from_mjd=60500, n_exposures=2000)]
    store = make_store(
        spark,
        tmp_path,
        stored_metadata=requests,
        catalog_links=[make_link(1, 101)],
        request_progress=(),
    )
    exposure_log = make_arrow_table(
        TABLES["fiber_assignments"], [make_exposure(101, 60600.5)]
    )
    parquet.write_table(exposure_log, Path(arrivals.folder, "log.parquet"))
    with session_settings(
        spark, {"spark.sql.maxMetadataStringLength": 1000}
    ), recorded_plans(spark) as plans:
        start_completion(store, arrivals).awaitTermination()
    assert any(
        "WindowGroupLimit" in plan and "row_number(), 2000, Partial" in plan
        for plan in plans
    )
    assert not any("request_progress" in tables_shuffled_whole(plan) for plan in plans)
