"""Joins and top-N selection for skewed keys and inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, lit, row_number

from skyqueue.runtime import join_with_adaptive_skew, materialize_with_size


def join_skewed(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that tolerates skew on any key of ``left``, including null.

    Adaptive query execution splits a skewed partition only if both inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Joining to a table just grouped by the same key,
    or grouping by it afterwards, silently disables this and sends all rows for a key to one task. An extra
    join column derived from the key forces dedicated shuffles, so skewed partitions can always be split.
    """
    return join_with_adaptive_skew(
        left, right, [keys] if isinstance(keys, str) else keys, how
    )


def join_incremental(
    batch: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a typically small batch, such as a daily increment, to a large table using :func:`join_skewed`.

    The batch size is measured first. If its first join key, which must be an integer, can be broadcast, the table is
    only scanned for matching values. Otherwise the table is shuffled once, for the join itself.
    """
    sized_batch = materialize_with_size(batch)
    pruned_table = sized_batch.prune(table, keys if isinstance(keys, str) else keys[0])
    return join_skewed(sized_batch.rows, pruned_table, keys, how)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked from 1.

    Spark also applies the ``row_number`` limit before the shuffle, so a hot key shuffles at most ``limit``
    rows from each input partition.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_column} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; otherwise leave it unchanged for a shuffle join."""
    return (
        broadcast(df) if len(df.select(lit(1)).take(max_rows + 1)) <= max_rows else df
    )


def inline_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Like :func:`broadcast_if_small`, but inline small results in the query plan to avoid expensive recomputation."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    return (
        broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
        if len(arrow_table) <= max_rows
        else df
    )
