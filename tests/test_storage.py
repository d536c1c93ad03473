"""Tests for tables, CSV dumps, partitioned layouts and the database connector."""

from datetime import date

import pytest

from skyqueue.errors import ConfigurationError
from skyqueue.plans.layout import write_catalog_by_region, write_log_by_night
from skyqueue.runtime import session_settings
from skyqueue.sources.tables import TableStore, Table
from tests.builders import (
    NAN,
    make_exposure,
    make_df,
    make_store,
    request,
    collect_sorted_rows,
    sky_object,
    stopped_while_writing,
)

# Synthetic values that exercise edge cases in CSV writers and readers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    " a, b ",
    "one\ntwo",
    "one\r\ntwo",
    "\r",
    "\\",
    '\\"',
    "#",
    "NULL",
    "é星🌠",
    "\t",
]


def test_append_and_replace_do_not_affect_base_data_or_existing_readers(
    spark, tmp_path
):
    table = make_store(spark, tmp_path, stored_targets=[request(1)]).table(
        "stored_targets"
    )
    assert table.append(make_df(spark, "stored_targets", [request(2)])) == 1
    snapshot = table.read()
    assert table.replace(snapshot.filter("target_id = 2")) == 1
    assert table.append_missing(snapshot, ["target_id"]) == 1
    assert (
        collect_sorted_rows(snapshot, "target_id")
        == collect_sorted_rows(table.read(), "target_id")
        == [(1,), (2,)]
    )
    assert collect_sorted_rows(spark.read.parquet(table.base), "target_id") == [(1,)]


def test_upsert_replaces_whole_rows_and_leaves_single_parquet_dataset(spark, tmp_path):
    stored_rows = [request(1, priority=1), request(2, priority=1)]
    table = make_store(spark, tmp_path, stored_metadata=stored_rows).table(
        "stored_metadata"
    )
    for label, updates, expected_modes, expected_priorities in [
        ("a", {2: 2, 3: 2}, ["replace"], [1, 2, 2]),
        ("b", {3: None}, ["replace"], [1, 2, None]),
        ("c", {1: 4}, ["replace"], [4, 2, None]),
        ("a", {2: 2, 3: 2}, ["replace"], [4, 2, None]),
    ]:
        table.upsert(
            make_df(
                spark,
                "stored_metadata",
                [request(n, priority=p) for n, p in updates.items()],
            ),
            label,
        )
        assert [part.mode for part in table.parts()] == expected_modes
        assert collect_sorted_rows(table.read(), "target_id", "priority") == list(
            enumerate(expected_priorities, 1)
        )
        assert collect_sorted_rows(
            spark.read.parquet(*table.paths()), "target_id", "priority"
        ) == list(enumerate(expected_priorities, 1))


def test_upsert_uses_null_safe_key_matching(spark, tmp_path):
    schema = {"day": "int", "program": "string", "total": "int"}
    table = Table(spark, str(tmp_path / "totals"), schema, key=("day", "program"))
    table.replace(
        make_df(spark, schema, [{"day": 1, "total": 1}, {"day": 2, "total": 2}])
    )
    table.upsert(make_df(spark, schema, [{"day": 1, "total": 5}]))
    assert collect_sorted_rows(table.read()) == [(1, None, 5), (2, None, 2)]


def test_read_rejects_table_with_unmerged_upserts(spark, tmp_path):
    (tmp_path / "000001-upsert").mkdir()
    (tmp_path / "000001-upsert" / "_COMPLETE").touch()
    with pytest.raises(ConfigurationError, match="000001-upsert"):
        Table(spark, str(tmp_path), {"id": "bigint"}).read()


def test_incomplete_write_is_ignored_and_append_is_idempotent_per_label(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "numbers"), {"id": "bigint"})
    with stopped_while_writing("numbers"):
        table.append(spark.range(3), "batch0")
    assert table.read().count() == 0
    assert [table.append(spark.range(3), "batch0") for _ in range(2)] == [3, 0]
    assert table.read().count() == 3


def test_missing_base_dir_or_input_table_raises(spark, tmp_path):
    with pytest.raises(ConfigurationError):
        TableStore(spark, str(tmp_path), str(tmp_path / "absent"))
    with pytest.raises(ConfigurationError, match="design_modes"):
        TableStore(spark, str(tmp_path), str(tmp_path)).read("design_modes")


def test_sky_region_partition_can_be_read_independently(spark, tmp_path):
    catalog = make_df(
        spark,
        "sky_catalog",
        [sky_object(1, 10.0, 89.0), sky_object(2, 350.0, -89.0), sky_object(3, NAN)],
    )
    written = write_catalog_by_region(catalog, str(tmp_path / "c"))
    assert collect_sorted_rows(written, "catalogid", "sky_region") == [
        (1, 0),
        (2, 47),
        (3, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "c" / "sky_region=47")), "catalogid"
    ) == [(2,)]


def test_log_rows_without_night_are_written_to_null_partition(spark, tmp_path):
    rows = [
        make_exposure(1, 60500.65),
        make_exposure(2, 60500.65, "LCO"),
        make_exposure(3, NAN),
        make_exposure(4, 60500.0, "apo"),
    ]
    written = write_log_by_night(
        make_df(spark, "fiber_assignments", rows), str(tmp_path / "log")
    )
    assert collect_sorted_rows(written, "catalogid", "night") == [
        (1, 60500),
        (2, 60501),
        (3, None),
        (4, None),
    ]
