"""Column helpers for null handling, CASE WHEN expressions and lookups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, expr, lit, when


def is_finite(col_name: str) -> Column:
    """Check that a number is not null, NaN or infinite. The result is never null."""
    return expr(f"coalesce(abs({col_name}) < double('inf'), false)")


def case_when(
    cases: Iterable[tuple[Any, Column | str]], otherwise: Any = None
) -> Column:
    """Return the value of the first matching ``(value, condition)`` pair. Conditions are Columns or SQL strings."""
    case_expr = None
    for value, condition in cases:
        predicate = expr(condition) if isinstance(condition, str) else condition
        case_expr = (
            when(predicate, value)
            if case_expr is None
            else case_expr.when(predicate, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def map_values(col_name: str, mapping: Mapping[Any, Any]) -> Column:
    """Look up a column's values in a small, fixed mapping. Unmapped values become null."""
    return case_when((value, col(col_name) == key) for key, value in mapping.items())


def optimizer_barrier(column: Column) -> Column:
    """Wrap a column in a single-row generator so the optimizer cannot inline its expression.

    For a join key or filter column, Spark otherwise inlines the whole chain of upstream expressions,
    which adds seconds of query planning once that chain is a few steps long.
    """
    return explode(array(column))


def classify_change(old: str, new: str) -> Column:
    """Classify a change as 'same', 'set', 'cleared' or 'changed'. The comparison is null-safe and NaN equals NaN."""
    return expr(f"""CASE WHEN {old} <=> {new} THEN 'same'
                 WHEN {old} IS NULL THEN 'set'
                 WHEN {new} IS NULL THEN 'cleared'
                 ELSE 'changed' END""")
