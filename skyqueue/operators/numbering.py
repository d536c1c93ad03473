"""Distributed row numbering and ranking that avoids moving a whole table or group to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_INDEX_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    n_rows: int


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 1
) -> NumberedRows:
    """Number all rows consecutively from ``start`` in ascending order of the given columns.

    The rows are range-partitioned, sorted and checkpointed, so each row's partition and index are stable.
    A row's number is its index within the partition plus the row counts of the preceding partitions.
    Only those counts, one per partition, are collected to the driver.
    """
    indexed = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slot", monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(_slot, {_ROW_INDEX_BITS}))"
    row_counts = dict(indexed.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    row_number = expr(
        f"{start}L + (array({offsets_sql})[{partition_id_sql}] + (_slot & {2**_ROW_INDEX_BITS - 1}L))"
    )
    return NumberedRows(
        indexed.withColumn(output_column, row_number).drop("_slot"),
        sum(row_counts.values()),
    )


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rank_column: str,
    size_column: str,
) -> DataFrame:
    """Add each row's 1-based rank within its group and the group's size. Group keys must not be null.

    A window function would sort each group in a single task. Range-partitioning on both the group keys
    and the sort columns spreads a skewed group across as many tasks as it needs.
    """
    numbered = number_rows(df, [*keys, *order_by], "_number").rows
    group_stats = numbered.groupBy(*keys).agg(
        F.min("_number").alias("_first"), count("*").alias(size_column)
    )
    ranked = join_skewed(numbered, group_stats, keys).withColumn(
        rank_column, expr("_number - _first + 1")
    )
    return ranked.drop("_number", "_first")


def get_max_value(df: DataFrame, column: str, default: int | None) -> int | None:
    """Return a key column's maximum, used to resume numbering, or ``default`` if it has no non-null values."""
    max_value = df.agg(F.max(column)).first()[0]
    return default if max_value is None else max_value
