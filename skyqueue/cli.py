"""Command-line interface with one subcommand per job, for ``python -m skyqueue`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

from skyqueue.errors import SkyQueueError
from skyqueue.operators.light_loss import (
    STANDARD_CURVES,
    OffsetCurves,
    build_curves_from_optics,
)
from skyqueue.operators.masks import compute_mask_pixels
from skyqueue.plans import daily, identities, nightly, transfer, validate
from skyqueue.plans.load import LoadOptions
from skyqueue.plans.repair import repair
from skyqueue.runtime import build_session
from skyqueue.schemas import TABLES
from skyqueue.settings import FIELD_PLAN, Clock
from skyqueue.sources.mask_files import write_masks
from skyqueue.sources.tables import TableStore
from skyqueue.streaming.arrivals import FileStreamSource
from skyqueue.streaming.intake import watch_inbox

logger = logging.getLogger("skyqueue")


def _parse_clock(text: str) -> Clock:
    timestamp = datetime.fromisoformat(text)
    return Clock(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def _build_store(spark: SparkSession, args: argparse.Namespace) -> TableStore:
    return TableStore(spark, args.store, args.base_tables, args.masks)


def _load_offset_curves(store: TableStore, args: argparse.Namespace) -> OffsetCurves:
    curves = (
        build_curves_from_optics(store.read("fiber_optics"))
        if args.site_optics
        else STANDARD_CURVES
    )
    return replace(curves, max_offset=args.max_offset)


def _build_intake_options(
    store: TableStore, args: argparse.Namespace
) -> daily.IntakeOptions:
    load = LoadOptions(
        strict=args.strict,
        prefilter=args.prefilter,
        screening=args.screening,
        normalize=args.normalize,
        curves=_load_offset_curves(store, args),
        field_plan=args.field_plan,
    )
    return daily.IntakeOptions(
        skip_bad_files=args.skip_bad_files,
        load=load,
        match=args.match,
        publish=args.publish,
    )


def _build_nightly_options(
    store: TableStore, args: argparse.Namespace
) -> nightly.NightlyOptions:
    return nightly.NightlyOptions(
        field_plan=args.field_plan,
        best_only=args.best_only,
        strict=args.honor_holds,
        by_mode=args.by_mode,
        curves=_load_offset_curves(store, args),
    )


def _open_replicas(
    spark: SparkSession, args: argparse.Namespace
) -> list[identities.IdentityTables]:
    return [identities.IdentityTables.at(spark, location) for location in args.replica]


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check request files against the rules."""
    validate.require_valid_files(spark, args.paths, args.cast)


def _process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load request files, cross-match, publish and assign identities."""
    store = _build_store(spark, args)
    daily.process_files(store, args.paths, args.now, _build_intake_options(store, args))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process each file of an inbox once, as it arrives."""
    store = _build_store(spark, args)
    source = FileStreamSource(args.inbox, interval=args.interval)
    watch_inbox(
        store,
        source,
        None if args.interval else args.now,
        _build_intake_options(store, args),
    ).awaitTermination()


def _export_targets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export tonight's list per observatory."""
    store = _build_store(spark, args)
    nightly.export_nightly(
        store,
        args.output,
        args.now,
        args.observatory,
        _build_nightly_options(store, args),
    )


def _export_identities(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one day's new identities as CSV."""
    identities.export_delta(
        _build_store(spark, args),
        args.day or args.now.today,
        args.output,
        args.overwrite,
    )


def _sync_replicas(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring replicas up to date from the identity deltas of the past days."""
    days = [
        args.since + timedelta(days=offset)
        for offset in range((args.now.today - args.since).days + 1)
    ]
    identities.sync_replicas(
        _build_store(spark, args), days, args.output, _open_replicas(spark, args)
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mend orphaned metadata and broken links, keeping what is removed."""
    repair(_build_store(spark, args))


def _backup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Back up the identity tables as CSV and verify the backups."""
    transfer.require_faithful(
        transfer.back_up(
            _build_store(spark, args), args.output, suffix=f"{args.now.today:%Y%m%d}"
        )
    )


def _import_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a table of the store by plain or gzipped CSV dumps."""
    table = _build_store(spark, args).table(args.table)
    logger.info(
        "Imported %d rows",
        transfer.import_dumps(table, args.paths, args.key, args.multi_line),
    )


def _build_masks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a new folder of bright-neighbour masks from the surveys."""
    store = _build_store(spark, args)
    write_masks(
        compute_mask_pixels(store.read("survey_sources"), store.read("design_modes")),
        args.output,
    )


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the inbox, export the lists and update the replicas."""
    store = _build_store(spark, args)
    options = _build_intake_options(store, args), _build_nightly_options(store, args)
    daily.run_day(
        store, args.inbox, args.output, args.now, _open_replicas(spark, args), *options
    )


def build_parser() -> argparse.ArgumentParser:
    tables, output, sites, intake, export, replicas = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    tables.add_argument(
        "--store", required=True, help="folder that the tables are written under"
    )
    tables.add_argument(
        "--base-tables", help="read-only folder of NAME.parquet tables to start from"
    )
    tables.add_argument(
        "--masks",
        help="folder of bright-neighbour mask files, instead of the table bright_masks",
    )
    tables.add_argument(
        "--now",
        type=_parse_clock,
        default=Clock.at_present(),
        help="ISO instant to run at; UTC by default",
    )
    output.add_argument("--output", required=True, help="folder to write to")
    default_on = {"action": argparse.BooleanOptionalAction, "default": True}
    intake.add_argument(
        "--skip-bad-files",
        **default_on,
        help="leave out files that cannot be read instead of failing",
    )
    intake.add_argument("--match", **default_on, help="cross-match after loading")
    intake.add_argument(
        "--publish", **default_on, help="publish and assign identities after matching"
    )
    intake.add_argument(
        "--strict",
        action="store_true",
        help="fail on an invalid row instead of quarantining it",
    )
    intake.add_argument(
        "--prefilter",
        action="store_true",
        help="with --strict, still only quarantine hopeless rows",
    )
    intake.add_argument(
        "--normalize", action="store_true", help="forgive case and spaces in labels"
    )
    intake.add_argument(
        "--screening",
        choices=("discard", "error", "off"),
        default="discard",
        help="for bright targets",
    )
    sites.add_argument(
        "--field-plan",
        default=FIELD_PLAN,
        help="plan whose fields the targets are placed in",
    )
    sites.add_argument(
        "--site-optics",
        action="store_true",
        help="solve fibre offsets from the table fiber_optics",
    )
    sites.add_argument(
        "--max-offset",
        type=float,
        help="largest fibre offset in arcsec; no limit by default",
    )
    replicas.add_argument(
        "--replica",
        action="append",
        default=[],
        help="store folder or JDBC URL; may be repeated",
    )
    export.add_argument(
        "--by-mode",
        action="store_true",
        help="list a row per design mode, with its offset",
    )
    export.add_argument(
        "--best-only",
        action="store_true",
        help="list a target only under its best link",
    )
    export.add_argument(
        "--honor-holds",
        action="store_true",
        help="omit observed, ignored and future requests",
    )

    parser = argparse.ArgumentParser(prog="skyqueue")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    validate_parser = add_command("validate", _validate)
    validate_parser.add_argument("paths", nargs="+", help="request files or folders")
    validate_parser.add_argument(
        "--cast", action="store_true", help="cast columns to the submission types first"
    )
    add_command("process", _process, tables, sites, intake).add_argument(
        "paths", nargs="*", help="files or folders"
    )
    watch_parser = add_command("watch", _watch, tables, sites, intake)
    watch_parser.add_argument("inbox", help="folder of request files")
    watch_parser.add_argument(
        "--interval",
        help="keep watching this often, e.g. '1 minute', by the present time",
    )
    targets_parser = add_command(
        "export-targets", _export_targets, tables, output, sites, export
    )
    targets_parser.add_argument(
        "--observatory", action="append", help="may be repeated; all by default"
    )
    identities_parser = add_command(
        "export-identities", _export_identities, tables, output
    )
    identities_parser.add_argument(
        "--day", type=date.fromisoformat, help="today by default"
    )
    identities_parser.add_argument(
        "--overwrite", action="store_true", help="supersede an existing export"
    )
    sync_parser = add_command("sync-replicas", _sync_replicas, tables, output, replicas)
    sync_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        required=True,
        help="first day that a replica may lack",
    )
    add_command("repair", _repair, tables)
    add_command("backup", _backup, tables, output)
    import_parser = add_command("import-table", _import_table, tables)
    import_parser.add_argument(
        "table", choices=sorted(TABLES), metavar="table", help="name of the table"
    )
    import_parser.add_argument("paths", nargs="+", help="CSV files or folders")
    import_parser.add_argument("--key", help="column that must be filled and unique")
    import_parser.add_argument(
        "--multi-line",
        action=argparse.BooleanOptionalAction,
        help="text may hold line breaks, so files cannot split",
    )
    add_command("build-masks", _build_masks, tables, output)
    daily_parser = add_command(
        "daily", _daily, tables, output, sites, intake, export, replicas
    )
    daily_parser.add_argument("inbox", help="folder of request files")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except SkyQueueError as error:
        logger.error("%s", error)
        return 1
    return 0
