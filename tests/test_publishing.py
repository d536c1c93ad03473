"""Tests for publishing cartons, identities and their deltas."""

from datetime import date

import pytest
from skyqueue.plans.publish import publish, read_published_rows
from skyqueue.queries.publishing import export_identity_delta
from skyqueue.settings import FIRST_IDENTITY_ID, Carton
from tests.builders import (
    CLOCK,
    make_link,
    make_store,
    request,
    collect_sorted_rows,
    sky_object,
    stopped_while_writing,
)

CARTON_TABLES = ("cartons", "carton_targets", "carton_members", "carton_magnitudes")
EARLIER_DATE = date(2025, 2, 1)
FIRST_ID = FIRST_IDENTITY_ID


@pytest.fixture
def store(spark, tmp_path):
    requests = [
        request(1),
        request(2, priority=3, g_mag=17.0),
        request(3, priority=3),
        request(4),
    ]
    older_links = [
        make_link(7, 21, "gaia", version_id=21),
        make_link(7, 25, "gaia", version_id=25),
        make_link(7, 26, "gaia", version_id=25),
    ]
    return make_store(
        spark,
        tmp_path,
        stored_targets=requests,
        stored_metadata=requests,
        sky_catalog=map(sky_object, (101, 102)),
        catalog_links=[
            make_link(1, 101),
            make_link(2, 101),
            make_link(3, 101),
            make_link(4, 102),
            make_link(4, 404),
            make_link(7, 101, "gaia"),
            *older_links,
        ],
        identities=[
            {"identity_id": 5, "catalogid21": 21, "last_updated": EARLIER_DATE}
        ],
    )


@pytest.mark.parametrize("table", CARTON_TABLES)
def test_rerun_completes_interrupted_publish(store, table):
    with stopped_while_writing(table):
        publish(store, CLOCK)
    publish(store, CLOCK)
    assert collect_sorted_rows(
        read_published_rows(store), "catalogid", "target_id", "g_mag"
    ) == [(101, 2, 17.0), (102, 4, 18.0)]
    assert [store.read(name).count() for name in CARTON_TABLES] == [1, 2, 2, 2]


def test_publish_is_idempotent_and_reuses_targets_across_cartons(store):
    assert [
        publish(store, CLOCK, carton)
        for carton in (Carton(), Carton(), Carton("other"))
    ] == [2, 0, 2]
    assert [store.read(name).count() for name in CARTON_TABLES] == [2, 2, 4, 4]
    assert read_published_rows(store).select("member_pk").distinct().count() == 4
