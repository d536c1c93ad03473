"""Tests for building and exporting the nightly target list."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyarrow import parquet

from skyqueue.errors import ConfigurationError
from skyqueue.operators.observing import JULIAN_DATE_OF_MJD_ZERO
from skyqueue.plans.nightly import (
    NightlyOptions,
    get_current_export_path,
    get_eligible_pairs,
    export_nightly,
    get_tonight_requests,
)
from skyqueue.settings import Clock
from tests.builders import (
    CLOCK,
    NAN,
    design_mode,
    make_exposure,
    field,
    make_link,
    make_store,
    request,
    collect_sorted_rows,
    sky_object,
    stopped_while_writing,
)


@pytest.fixture
def store(spark, tmp_path):
    requests = [
        request(6, observed=True),
        request(5),
        request(4, observe_from_mjd=60699),
        request(3, observe_from_mjd=60700),
        request(2, observe_until_mjd=60735),
        request(1, observe_until_mjd=60736),
    ]
    return make_store(
        spark,
        tmp_path,
        stored_targets=requests,
        stored_metadata=requests,
        sky_catalog=map(sky_object, (101, 102)),
        catalog_links=[
            *(make_link(n, 101) for n in (1, 2, 5, 6)),
            make_link(3, 102),
            make_link(3, 102),
            make_link(4, 102),
            make_link(5, 102, best=False),
        ],
        fiber_assignments=[
            *(make_exposure(102, epoch) for epoch in (60700.0, 60700.1, NAN, None)),
            make_exposure(102, 60710.0, "LCO"),
        ],
        sky_fields=[field(1, 10.0, 20.0, "APO"), field(2, 200.0, -60.0, "LCO")],
        design_modes=[design_mode("dark_a"), design_mode("bright_a")],
    )


def test_clock_derives_utc_dates_and_rejects_naive_datetime():
    assert (CLOCK.tonight, CLOCK.year) == (60736, 2025.16)
    assert (
        Clock(datetime(2025, 3, 2, 5, tzinfo=timezone(timedelta(hours=9)))).today
        == CLOCK.today
    )
    with pytest.raises(ConfigurationError):
        Clock(datetime(2025, 3, 1))


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            NightlyOptions(),
            [(1, 101, 0), (3, 102, 1), (5, 101, 0), (5, 102, 0), (6, 101, 0)],
        ),
        (
            NightlyOptions(best_only=True, strict=True),
            [(1, 101, 0), (3, 102, 1), (5, 101, 0)],
        ),
        (
            NightlyOptions(
                best_only=True, strict=True, epoch_offset=JULIAN_DATE_OF_MJD_ZERO
            ),
            [(1, 101, 0), (3, 102, 0), (4, 102, 0), (5, 101, 0)],
        ),
    ],
)
def test_eligibility_boundary_conditions(store, options, expected):
    eligible = get_eligible_pairs(
        store, get_tonight_requests(store, CLOCK, options=options), options
    )
    assert collect_sorted_rows(eligible, "target_id", "catalogid", "n_done") == expected


def test_exports_are_sorted_and_keep_full_schema_when_empty(spark, store, tmp_path):
    apo, lco = export_nightly(store, str(tmp_path / "out"), CLOCK)
    assert (apo.n_rows, lco.n_rows) == (5, 0)
    apo_table, lco_table = (
        parquet.read_table(get_current_export_path(spark, str(tmp_path / "out"), site))
        for site in ("APO", "lco")
    )
    assert apo_table["target_id"].to_pylist() == [1, 3, 5, 5, 6]
    assert lco_table.schema.names == apo_table.schema.names
    assert apo_table.slice(0, 1).select(apo_table.schema.names[-4:]).to_pylist() == [
        {
            "bn_bright_a_valid": False,
            "bn_dark_a_valid": True,
            "mag_lim_bright_a_valid": False,
            "mag_lim_dark_a_valid": True,
        }
    ]


def test_rerun_replaces_export_only_after_write_completes(spark, store, tmp_path):
    output_dir = str(tmp_path / "out")
    strict_options = NightlyOptions(strict=True)
    with stopped_while_writing("targets_apo_2025-03-01"):
        export_nightly(store, output_dir, CLOCK, ["apo"])
    with pytest.raises(ConfigurationError):
        get_current_export_path(spark, output_dir, "APO")
    export_nightly(store, output_dir, CLOCK, ["apo"])
    with stopped_while_writing("targets_apo_2025-03-01"):
        export_nightly(store, output_dir, CLOCK, ["Apo"], strict_options)
    assert (
        parquet.read_table(get_current_export_path(spark, output_dir, "APO")).num_rows
        == 5
    )
    (export,) = export_nightly(store, output_dir, CLOCK, ["Apo"], strict_options)
    expected_path = f"{output_dir}/apo/targets_apo_2025-03-01"
    assert (
        get_current_export_path(spark, output_dir, "APO")
        == export.output.path
        == expected_path
    )
    assert (
        spark.read.parquet(expected_path).count()
        == parquet.read_table(expected_path).num_rows
        == 4
    )
    assert not Path(output_dir, "lco").exists()


def test_export_rejects_unknown_observatory(store, tmp_path):
    with pytest.raises(ConfigurationError, match="Unknown observatory"):
        export_nightly(store, str(tmp_path / "out"), CLOCK, ["KPNO"])
