"""Validation and deduplication of submitted requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skyqueue.operators import csv_lines, rules, submissions
from skyqueue.plans.load import LoadOptions, split_valid_and_invalid
from skyqueue.plans.validate import prefilter
from skyqueue.queries.snapshot import AS_OF, create_working_copy
from skyqueue.runtime import materialize_with_size
from skyqueue.schemas import ARCHIVED_SUBMISSION_SCHEMA, SUBMISSION_SCHEMA
from skyqueue.settings import Clock
from skyqueue.sources.tables import read_table

logger = logging.getLogger(__name__)


def check_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted text file against the submission schema and return its status.

    Also writes a report that identifies the offending column or record in each rejected file.
    """
    store = create_working_copy(spark, data_dir)
    lines = store.read("inbox_lines").selectExpr(
        "file_name AS file", "line", "line_no AS position"
    )
    headers = materialize_with_size(csv_lines.file_headers(lines))
    statuses = csv_lines.file_statuses(
        headers.rows, csv_lines.parse_records(lines, headers.lookup)
    )
    report = store.table("inbox_report", dict(statuses.dtypes))
    logger.info(
        "Wrote the findings on %d files to %s", report.replace(statuses), report.folder
    )
    return report.read().selectExpr("file AS file_name", "status", "n_records")


def remove_invalid_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine submissions that lack a position, brightness mode or valid fibre type, recording the reason."""
    store = create_working_copy(spark, data_dir)
    valid_table = store.table("kept_submissions", ARCHIVED_SUBMISSION_SCHEMA)
    quarantine_table = store.table("quarantine")
    prefilter(store.read("submissions"), valid_table, quarantine_table)
    all_rows = valid_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    return all_rows.selectExpr(
        "row_id", "target_id", "fiber_type", "reason IS NULL AS kept", "reason"
    )


def latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest submission for each target, valid or not, with its version count."""
    archive = read_table(spark, data_dir, "submissions")
    return submissions.get_latest_with_version_count(
        archive.drop("file_name", "received_at")
    )


def accept_submissions(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, strict: bool = False
) -> DataFrame:
    """Return the validated batch and quarantine invalid rows. In strict mode, any invalid row fails the batch."""
    store = create_working_copy(spark, data_dir)
    batch, invalid = split_valid_and_invalid(
        store.read("submissions"), clock, LoadOptions(strict=strict)
    )
    store.table("quarantine").replace(invalid)
    return batch.selectExpr(*SUBMISSION_SCHEMA)


def count_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and files that violate each enforced rule, treating all submissions as one batch."""
    return rules.rule_violations(read_table(spark, data_dir, "submissions"))


def audit_documented_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for rows that violate a documented but unenforced rule."""
    return rules.find_rule_warnings(read_table(spark, data_dir, "submissions"))


def submission_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each request's observing parameters, which the registry upsert overwrites."""
    return submissions.build_version_history(read_table(spark, data_dir, "submissions"))
