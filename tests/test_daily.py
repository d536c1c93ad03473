"""End-to-end tests for the daily pipeline, run through the CLI."""

from datetime import date
from pathlib import Path

import pytest
from pyarrow import parquet

from skyqueue.cli import main
from skyqueue.plans.nightly import get_current_export_path
from skyqueue.schemas import DESIGN_MODE, SUBMISSION_SCHEMA
from skyqueue.sources.tables import TableStore
from tests.builders import (
    make_arrow_table,
    snapshot_tables,
    design_mode,
    field,
    make_df,
    make_store,
    request,
    collect_sorted_rows,
    sky_object,
    stopped_while_writing,
)

IDENTITY_TABLES = ("identities", "flat_identities")
WRITTEN_TABLES = (
    *(
        "stored_targets",
        "stored_metadata",
        "quarantine",
        "sky_catalog",
        "catalog_links",
        *IDENTITY_TABLES,
    ),
    *("cartons", "carton_targets", "carton_members", "carton_magnitudes"),
)


class Installation:
    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.store = make_store(
            spark,
            folder,
            stored_targets=[request(1)],
            stored_metadata=[request(1)],
            sky_catalog=[sky_object(101, 12.0, 20.0)],
            sky_fields=[field(1, 10.0, 20.0, "APO"), field(2, 200.0, 20.0, "LCO")],
            design_modes=[design_mode("dark_a")],
        )
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        requests = [
            request(2),
            request(3, ra=200.0),
            request(4, g_mag=9.0),
            request(5, active=None),
        ]
        parquet.write_table(
            make_arrow_table(SUBMISSION_SCHEMA, requests),
            self.inbox / "requests.parquet",
        )
        (self.inbox / "unusable.csv").write_text("ra,decl\n1,2\n")

    def run(self, command: str, *args) -> int:
        common_args = [
            "--store",
            self.store.folder,
            "--base-tables",
            self.store.base_dir,
            "--now",
            "2025-03-01T20:00",
        ]
        return main([command, *common_args, *map(str, args)], self.spark)

    def run_day(self) -> int:
        return self.run(
            "daily",
            self.inbox,
            "--output",
            self.folder / "out",
            "--replica",
            self.folder / "replica",
        )

    def outcome(self) -> dict:
        export_paths = (
            get_current_export_path(self.spark, f"{self.folder}/out/targets", site)
            for site in ("APO", "LCO")
        )
        return {
            "store": snapshot_tables(self.store, *WRITTEN_TABLES),
            "replica": snapshot_tables(
                TableStore(self.spark, f"{self.folder}/replica"), *IDENTITY_TABLES
            ),
            "exports": [parquet.read_table(path).to_pylist() for path in export_paths],
        }


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    installation = Installation(spark, tmp_path_factory.mktemp("unbroken"))
    assert installation.run_day() == 0
    return installation.outcome()


def test_daily_run_exports_new_targets_and_replicates_identities(unbroken):
    assert [[row["target_id"] for row in export] for export in unbroken["exports"]] == [
        [1, 2],
        [3],
    ]
    assert unbroken["replica"] == {
        name: unbroken["store"][name] for name in IDENTITY_TABLES
    }
    assert [
        unbroken["store"][name].total()
        for name in ("identities", "carton_members", "quarantine")
    ] == [3, 3, 2]


def test_retry_after_repeated_interruptions_matches_uninterrupted_run(
    spark, tmp_path, unbroken
):
    installation = Installation(spark, tmp_path)
    for table in ("stored_targets", "catalog_links", "carton_members"):
        with stopped_while_writing(table):
            installation.run_day()
        assert not (tmp_path / "out").exists()
    with stopped_while_writing("replica/flat_identities"):
        installation.run_day()
    assert installation.run_day() == 0
    assert installation.outcome() == unbroken


def test_failed_publish_leaves_identity_tables_unchanged(spark, tmp_path):
    installation = Installation(spark, tmp_path)
    with stopped_while_writing("carton_magnitudes"):
        installation.run("process")
    assert [installation.store.table(name).parts() for name in IDENTITY_TABLES] == [
        [],
        [],
    ]


def test_process_matches_without_input_files_and_respects_no_publish(spark, tmp_path):
    installation = Installation(spark, tmp_path)
    assert installation.run("process", "--no-publish") == 0
    assert collect_sorted_rows(
        installation.store.read("catalog_links"), "source_id"
    ) == [(1,)]
    assert installation.store.table("carton_members").parts() == []


def test_failures_return_nonzero_exit_code(spark, tmp_path, caplog):
    installation = Installation(spark, tmp_path)
    assert main(["validate", str(installation.inbox / "requests.parquet")], spark) == 1
    assert "rule 8 (null_active)" in caplog.text
    assert installation.run("process", installation.inbox, "--no-skip-bad-files") == 1
    assert (
        installation.run(
            "export-targets",
            "--output",
            tmp_path / "out",
            "--masks",
            tmp_path / "absent",
        )
        == 1
    )
    assert not (tmp_path / "store").exists()
    assert [
        installation.run("export-identities", "--output", tmp_path / "delta")
        for _ in range(2)
    ] == [0, 1]


def test_backups_are_named_by_schema_table_and_date(spark, tmp_path):
    assert (
        Installation(spark, tmp_path).run("backup", "--output", tmp_path / "backups")
        == 0
    )
    assert sorted(path.name for path in (tmp_path / "backups").iterdir()) == [
        "sandbox_identity_flat_20250301",
        "sandbox_identity_stacked_20250301",
    ]


def test_watch_screens_targets_with_masks_built_from_imported_design_modes(
    spark, tmp_path
):
    installation = Installation(spark, tmp_path)
    masks_dir = tmp_path / "masks"
    (tmp_path / "modes.csv").write_text(
        ",".join(DESIGN_MODE) + '\ndark_b,,,,,"{1,0.5,12}","{1,0.5,12}"\n'
    )
    star = {"ra": 12.0, "decl": 20.0, "phot_g_mean_mag": 8.0, "h_m": 8.0}
    stars = [{"survey": survey, **star} for survey in ("gaia", "twomass")]
    installation.store.table("survey_sources").append(
        make_df(spark, "survey_sources", stars)
    )
    assert (
        installation.run(
            "import-table",
            "design_modes",
            tmp_path / "modes.csv",
            "--key",
            "design_mode",
        )
        == 0
    )
    assert installation.run("build-masks", "--output", masks_dir) == 0
    assert (
        installation.run(
            "watch", installation.inbox, "--masks", masks_dir, "--no-match"
        )
        == 0
    )
    quarantined = collect_sorted_rows(
        installation.store.read("quarantine"), "target_id", "reason"
    )
    assert quarantined == [(2, "bright_neighbour"), (5, "null_active")]
