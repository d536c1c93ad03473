"""Helpers for inspecting every query plan a job runs, including plans for checkpoints and writes."""

from __future__ import annotations

import io
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

_STDOUT_LOCK = threading.Lock()
_SHUFFLE_PATTERN = re.compile("Exchange (hash|range)partitioning")
_SELECTION_PATTERN = re.compile(
    r"BroadcastHashJoin .*(LeftSemi|Inner)|Filter .*(_id|_pk)#\d+L > "
)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plans of DataFrames checkpointed or written within the context."""
    df_cls, plans = type(spark.range(0)), []

    def with_plan_capture(method):
        def wrapper(df: DataFrame, *args):
            plans.append(get_query_plan(df))
            return method(df, *args)

        return wrapper

    with mock.patch.multiple(
        df_cls,
        checkpoint=with_plan_capture(df_cls.checkpoint),
        write=property(with_plan_capture(df_cls.write.fget)),
    ):
        yield plans


def tables_shuffled_whole(plan: str) -> set[str]:
    """Return the base tables that are shuffled before a broadcast join or key-range predicate filters them."""
    shuffled_tables, ancestors = set(), {}
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        ancestors = {
            depth: parent
            for depth, parent in ancestors.items()
            if depth < len(line) - len(node)
        }
        if scan_match := re.match(r"FileScan .*/base/(\w+)\.parquet", node):
            operators = [
                parent
                for parent in ancestors.values()
                if _SHUFFLE_PATTERN.match(parent) or _SELECTION_PATTERN.match(parent)
            ]
            if operators and _SHUFFLE_PATTERN.match(operators[-1]):
                shuffled_tables.add(scan_match[1])
        ancestors[len(line) - len(node)] = node
    return shuffled_tables
