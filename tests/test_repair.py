"""Tests for detecting and repairing registry integrity violations. The violations are synthetic."""

import pytest

from skyqueue.plans.repair import repair
from skyqueue.queries.registry import check_registry_integrity, repair_registry
from tests.builders import (
    ARCSEC,
    NAN,
    snapshot_tables,
    make_link,
    make_store,
    request,
    collect_sorted_rows,
    sky_object,
    stopped_while_writing,
)

CHANGED_TABLES = (
    "stored_metadata",
    "catalog_links",
    "removed_metadata",
    "removed_links",
)


@pytest.fixture
def store(spark, tmp_path):
    return make_store(
        spark,
        tmp_path,
        stored_targets=[request(1), request(2, ra=NAN), request(3)],
        stored_metadata=[request(1), request(2), request(9)],
        sky_catalog=[
            sky_object(100, None),
            sky_object(101, 11.0, 20 + 2 * ARCSEC),
            sky_object(102, 11.0, 20 + ARCSEC),
        ],
        catalog_links=[
            *(
                make_link(1, 100),
                make_link(1, 101),
                make_link(1, 102, plan_id="p"),
                *[make_link(1, 102, best=False)] * 2,
            ),
            *(make_link(2, 102), make_link(2, 101), make_link(2, 100, version_id=25)),
            *(
                make_link(3, 101, version_id=None, best=None),
                make_link(3, 101, version_id=None, best=None),
            ),
            *(
                make_link(3, None),
                make_link(3, 404, best=False),
                make_link(9, 101),
                make_link(None, 101),
            ),
            *(make_link(9, 404, "gaia"), make_link(9, 404, "gaia")),
        ],
    )


def test_integrity_check_reports_each_violation_once_per_target(spark, store):
    assert collect_sorted_rows(check_registry_integrity(spark, store.base_dir)) == [
        (1, "repeated_link"),
        (1, "several_best_links"),
        (2, "several_best_links"),
        (3, "link_to_unknown_object"),
        (3, "link_without_catalogid"),
        (3, "repeated_link"),
        (3, "target_without_metadata"),
        (9, "link_without_target"),
        (9, "metadata_without_target"),
    ]


def test_repair_deduplicates_links_and_selects_best_by_distance_then_catalogid(
    spark, store
):
    assert collect_sorted_rows(repair_registry(spark, store.base_dir)) == [
        (1, 100, 31, False, 1, True),
        (1, 101, 31, False, 1, True),
        (1, 102, 31, True, 3, False),
        (2, 100, 25, True, 1, False),
        (2, 101, 31, True, 1, False),
        (2, 102, 31, False, 1, True),
        (3, 101, None, False, 2, False),
    ]


def test_repair_is_idempotent_and_archives_removed_rows_once_after_interruption(store):
    with stopped_while_writing("catalog_links"):
        repair(store)
    assert collect_sorted_rows(repair(store).without_metadata) == [(3,)]
    assert collect_sorted_rows(
        store.read("removed_metadata"), "target_id", "reason"
    ) == [(9, "metadata_without_target")]
    assert collect_sorted_rows(
        store.read("removed_links"),
        "source_id",
        "catalogid",
        "best",
        "reason",
        "n_copies",
    ) == [
        (None, 101, True, "link_without_target", 1),
        (1, 102, False, "repeated_link", 2),
        (3, None, True, "link_without_catalogid", 1),
        (3, 101, None, "repeated_link", 1),
        (3, 404, False, "link_to_unknown_object", 1),
        (9, 101, True, "link_without_target", 1),
    ]
    unchanged_links = store.read("catalog_links").filter(
        "origin = 'gaia' OR plan_id = 'p'"
    )
    assert collect_sorted_rows(unchanged_links, "source_id", "catalogid") == [
        (1, 102),
        (9, 404),
        (9, 404),
    ]
    repaired_snapshot = snapshot_tables(store, *CHANGED_TABLES)
    repair(store)
    assert snapshot_tables(store, *CHANGED_TABLES) == repaired_snapshot
