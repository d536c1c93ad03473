"""Validation rules and violation reports for submitted rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from skyqueue.functions.values import case_when, map_values
from skyqueue.operators.skew import join_skewed
from skyqueue.schemas import MAGNITUDE_COLUMNS
from skyqueue.settings import BRIGHTNESS_MODES, INSTRUMENTS


class ValidationRule(NamedTuple):
    """A numbered rule. ``broken_if`` is a SQL predicate matching invalid rows, or ``None`` for file-level rules."""

    number: int
    reason: str
    broken_if: str | None = None


SCHEMA_RULE = ValidationRule(1, "wrong_schema")
UNIQUE_ID_RULE = ValidationRule(2, "repeated_target_id")
ROW_RULES = (
    ValidationRule(3, "null_target_id", "target_id IS NULL"),
    ValidationRule(4, "null_mode", "sky_brightness_mode IS NULL"),
    ValidationRule(5, "null_position", "ra IS NULL OR decl IS NULL"),
    # Spark orders NaN above every number, so the upper bounds catch it.
    ValidationRule(
        6, "position_out_of_range", "ra < 0 OR ra >= 360 OR decl <= -90 OR decl >= 90"
    ),
    ValidationRule(7, "null_n_exposures", "n_exposures IS NULL"),
    ValidationRule(8, "null_active", "active IS NULL"),
    ValidationRule(
        9, "no_magnitude", f"coalesce({', '.join(MAGNITUDE_COLUMNS)}) IS NULL"
    ),
    ValidationRule(
        10, "bad_fiber_type", f"fiber_type IS NULL OR fiber_type NOT IN {INSTRUMENTS}"
    ),
    ValidationRule(11, "null_can_offset", "can_offset IS NULL"),
    ValidationRule(12, "bad_mode", f"sky_brightness_mode NOT IN {BRIGHTNESS_MODES}"),
)
REASON_BY_RULE = {
    rule.number: rule.reason for rule in (SCHEMA_RULE, UNIQUE_ID_RULE, *ROW_RULES)
}

# These rules produce warnings for submitters but never reject a row.
WARNING_RULES = {
    "partial_ugriz": " + ".join(f"int({band}_mag IS NULL)" for band in "ugriz")
    + " BETWEEN 1 AND 4",
    "motion_without_epoch": "coalesce(pmra, pmdec) IS NOT NULL AND epoch IS NULL",
    "priority_out_of_range": "priority NOT BETWEEN 0 AND 10",
    "null_observed": "observed IS NULL",
    "null_added_on": "added_on IS NULL",
}


def first_failed_rule() -> Column:
    """Return the number of the first row-level rule that a submission fails, or null if it is valid."""
    return case_when((rule.number, rule.broken_if) for rule in ROW_RULES)


def filter_valid_rows(submissions: DataFrame) -> DataFrame:
    return submissions.filter(first_failed_rule().isNull())


def filter_invalid_rows(submissions: DataFrame) -> DataFrame:
    """Return the rows that fail a row-level rule, with the first failure in ``failed_rule`` and ``reason``."""
    invalid_rows = submissions.withColumn("failed_rule", first_failed_rule()).filter(
        "failed_rule IS NOT NULL"
    )
    return invalid_rows.withColumn("reason", map_values("failed_rule", REASON_BY_RULE))


def removal_reason() -> Column:
    """Return the rejection reason for the lenient pre-filter, which only requires a position, mode and instrument."""
    return case_when(
        [
            ("null_position", "ra IS NULL OR decl IS NULL"),
            ("null_mode", "sky_brightness_mode IS NULL"),
            (
                "bad_fiber_type",
                f"fiber_type IS NULL OR upper(fiber_type) NOT IN {INSTRUMENTS}",
            ),
        ]
    )


def validate_per_file(
    submissions: DataFrame, file_column: str = "file_name"
) -> DataFrame:
    """Validate each file independently, reporting its first failed rule and the number of rows that fail it.

    A row that fails the file's first failed rule cannot fail an earlier one, so only each row's first
    failure needs to be tracked.
    """
    per_id = (
        submissions.select(file_column, "target_id", first_failed_rule().alias("rule"))
        .groupBy(file_column, "target_id")
        .agg(expr("count(*) AS n"), expr("min(rule) AS rule"))
    )
    per_rule = per_id.groupBy(
        file_column, expr(f"if(n > 1, {UNIQUE_ID_RULE.number}, rule) AS rule")
    ).agg(expr("sum(n) AS n"))
    return per_rule.groupBy(file_column).agg(
        expr("sum(n) AS n_rows"),
        expr("min(rule) AS failed_rule"),
        expr("coalesce(min_by(n, rule), 0) AS n_failing"),
        expr("min(rule) IS NULL AS valid"),
    )


def rule_violations(submissions: DataFrame) -> DataFrame:
    """Count the rows and files that violate each rule across the whole input, excluding the schema rule."""
    id_keys = ["has_id", "id"]
    per_id_and_file = (
        submissions.selectExpr(
            "target_id IS NOT NULL AS has_id",
            "coalesce(target_id, 0) AS id",
            "file_name",
            "row_id",
        )
        .groupBy(*id_keys, "file_name")
        .agg(expr("count(*) AS n"), expr("min(row_id) AS row_id"))
    )
    duplicate_ids = (
        per_id_and_file.groupBy(*id_keys)
        .agg(expr("sum(n) AS n"))
        .filter("n > 1")
        .drop("n")
    )
    uniqueness_violations = join_skewed(
        per_id_and_file, duplicate_ids, id_keys, "left_semi"
    ).selectExpr(f"{UNIQUE_ID_RULE.number} AS rule_no", "file_name", "n", "row_id")
    checks_sql = ", ".join(
        f"if({rule.broken_if}, {rule.number}, NULL)" for rule in ROW_RULES
    )
    row_violations = submissions.selectExpr(
        f"explode(array({checks_sql})) AS rule_no", "file_name", "1L AS n", "row_id"
    )
    rule_numbers = submissions.sparkSession.range(
        UNIQUE_ID_RULE.number, ROW_RULES[-1].number + 1, numPartitions=1
    )
    return (
        uniqueness_violations.unionByName(row_violations.filter("rule_no IS NOT NULL"))
        .unionByName(
            rule_numbers.selectExpr("int(id) AS rule_no", "0L AS n"),
            allowMissingColumns=True,
        )
        .groupBy("rule_no")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("count(DISTINCT file_name) AS n_files"),
            expr("min(row_id) AS first_row_id"),
        )
    )


def find_rule_warnings(submissions: DataFrame) -> DataFrame:
    """Return one row per submission and violated warning rule. These rules are documented but not enforced."""
    checks_sql = ", ".join(
        f"if({condition}, '{warning}', NULL)"
        for warning, condition in WARNING_RULES.items()
    )
    warnings = submissions.selectExpr(
        "row_id", f"explode(array({checks_sql})) AS warning", "target_id", "file_name"
    )
    return warnings.filter("warning IS NOT NULL")
