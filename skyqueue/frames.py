"""DataFrame helpers for schema alignment, unions, upserts and creating small literal DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyqueue.schemas import Schema


def select_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. A missing column raises an error."""
    return df.selectExpr(
        *(f"cast(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def align_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Like :func:`select_schema`, but fill missing columns with nulls."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"cast({quoted_columns.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert(
    target_df: DataFrame, updates_df: DataFrame, update_keys_df: DataFrame
) -> DataFrame:
    """Upsert rows by key. Matched rows are fully overwritten, even by nulls; unmatched target rows are kept."""
    return updates_df.unionByName(
        target_df.join(update_keys_df, update_keys_df.columns, "left_anti")
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return align_to_schema(spark.range(0).select(), schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: Schema
) -> DataFrame:
    """Create a DataFrame with its rows embedded in the query plan, so reading it starts no Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    return select_schema(
        spark.createDataFrame(pa.table(dict(zip(schema, map(list, zip(*rows)))))),
        schema,
    )
