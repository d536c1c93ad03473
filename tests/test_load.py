"""Tests for loading submissions into the registry."""

import pytest

from skyqueue.errors import IntegrityError, ValidationError
from skyqueue.operators.registry import require_primary_key
from skyqueue.operators.submissions import (
    complete_submission,
    sort_submissions,
    get_latest_versions,
)
from skyqueue.plans.load import LoadOptions, load_submissions
from skyqueue.schemas import SUBMISSION_SCHEMA
from tests.builders import (
    CLOCK,
    NAN,
    snapshot_tables,
    design_mode,
    make_df,
    make_store,
    request,
    collect_sorted_rows,
    stopped_while_writing,
)

REGISTRY_TABLES = ("stored_targets", "stored_metadata", "quarantine")


@pytest.fixture
def store(spark, tmp_path):
    stored_rows = [request(1, h_mag=12.0, priority=9), request(2)]
    return make_store(
        spark,
        tmp_path,
        stored_targets=stored_rows,
        stored_metadata=stored_rows,
        design_modes=[design_mode("dark_a")],
    )


def test_load_preserves_positions_overwrites_with_nulls_and_is_idempotent(
    spark, store, caplog
):
    rows = [
        request(1, ra=99.0),
        request(3),
        request(4, fiber_type="boss"),
        request(5, g_mag=9.0),
    ]
    report = load_submissions(store, make_df(spark, "submissions", rows), CLOCK)
    assert (report.n_invalid, report.n_discarded, report.n_new) == (1, 1, 1)
    assert "ra (1)" in caplog.text
    assert collect_sorted_rows(
        store.read("stored_targets"), "target_id", "ra", "added_date"
    ) == [
        (1, 11.0, None),
        (2, 12.0, None),
        (3, 13.0, CLOCK.now),
    ]
    metadata_df = store.read("stored_metadata")
    assert collect_sorted_rows(
        metadata_df,
        "target_id",
        "h_mag",
        "priority",
        "observe_from_mjd",
        "optical_prov",
    ) == [
        (1, None, 5, 60736, "opportunity"),
        (2, None, None, None, None),
        (3, None, 5, 60736, "opportunity"),
    ]
    assert collect_sorted_rows(
        store.read("quarantine"), "target_id", "failed_rule", "reason"
    ) == [
        (4, 10, "bad_fiber_type"),
        (5, None, "magnitude_limit"),
    ]
    snapshot = snapshot_tables(store, *REGISTRY_TABLES)
    assert (
        load_submissions(store, make_df(spark, "submissions", rows), CLOCK).n_new == 0
    )
    assert snapshot_tables(store, *REGISTRY_TABLES) == snapshot


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (LoadOptions(strict=True), "rule 8"),
        (LoadOptions(screening="error"), "1 targets are too bright"),
    ],
)
def test_rejected_batch_writes_nothing(spark, store, tmp_path, options, message):
    rows = [request(3, g_mag=9.0), request(4, active=None), request(5, can_offset=None)]
    with pytest.raises(ValidationError, match=message):
        load_submissions(store, make_df(spark, "submissions", rows), CLOCK, options)
    assert not (tmp_path / "store").exists()


def test_strict_validation_skips_only_rows_removed_by_prefilter(spark, store):
    rows = [request(3), request(4, ra=None)]
    options = LoadOptions(strict=True, prefilter=True, screening="off")
    with pytest.raises(ValidationError, match="rule 10"):
        load_submissions(
            store,
            make_df(spark, "submissions", [*rows, request(5, fiber_type="boss")]),
            CLOCK,
            options,
        )
    report = load_submissions(
        store, make_df(spark, "submissions", rows), CLOCK, options
    )
    assert (report.n_invalid, report.n_new) == (1, 1)


@pytest.mark.parametrize("table", ["stored_metadata", "stored_targets"])
@pytest.mark.parametrize("update_existing", [True, False])
def test_retry_completes_interrupted_load(spark, store, table, update_existing):
    submissions_df = make_df(
        spark,
        "submissions",
        [request(1, priority=1), request(3, priority=3, fiber_type=" boss")],
    )
    options = LoadOptions(
        screening="off", update_existing=update_existing, normalize=True
    )
    with stopped_while_writing(table):
        load_submissions(store, submissions_df, CLOCK, options)
    load_submissions(store, submissions_df, CLOCK, options)
    assert collect_sorted_rows(store.read("stored_targets"), "target_id") == [
        (1,),
        (2,),
        (3,),
    ]
    priorities = collect_sorted_rows(
        store.read("stored_metadata"), "target_id", "priority"
    )
    assert priorities == [(1, 1 if update_existing else 9), (2, None), (3, 3)]


@pytest.mark.parametrize("ids", [[1, 1], [None]])
def test_duplicate_or_null_primary_key_raises(spark, ids):
    with pytest.raises(IntegrityError):
        require_primary_key(
            make_df(spark, "stored_targets", map(request, ids)),
            "target_id",
            "stored_targets",
        )


def test_deduplication_breaks_ties_by_file_name_then_column_values(spark):
    rows = [
        request(1, file_name="b", ra=1.0),
        request(1, file_name="a", ra=2.0),
        request(1, file_name="c", added_on=None),
    ]
    rows += [
        request(2, ra=3.0, pmra=pmra, priority=priority)
        for priority, pmra in enumerate([5.0, NAN, None])
    ]
    latest_df = get_latest_versions(
        make_df(spark, {"file_name": "string", **SUBMISSION_SCHEMA}, rows)
    )
    assert collect_sorted_rows(latest_df, "target_id", "ra", "priority") == [
        (1, 1.0, None),
        (2, 3.0, 1),
    ]


def test_complete_submission_preserves_existing_columns_and_requires_coordinates(spark):
    schema = {"ra": "double", "decl": "double", "priority": "int"}
    partial_df = make_df(
        spark,
        schema,
        [{"ra": 9.0, "decl": 1.0}, {"ra": 2.0, "decl": 1.0, "priority": 8}],
    )
    completed_df = sort_submissions(complete_submission(partial_df, CLOCK))
    assert completed_df.dtypes == list(SUBMISSION_SCHEMA.items())
    assert completed_df.select(
        "target_id", "priority", "observe_until_mjd"
    ).collect() == [(0, 8, 60746), (1, None, 60746)]
    with pytest.raises(ValidationError):
        complete_submission(partial_df.drop("decl"), CLOCK)
