"""Helpers for small test corpora. All of their text is synthetic."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "12 345 !?",
    "nul\0byte",
    "ÀÉÎ İß ǅ é",
    "完全不同的语言。第二句！",
    "🌠🧿 emoji and separators",
    "<s></s><unk><0x41> ▁ two  spaces ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "score",
    "node",
    "chunk",
    "digest_high",
    "class_id",
    "n_items",
    "kept",
    "a.b",
)


def generate_words(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka lo mi nu pe ra si to vu ze bo da",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [generate_words(rng, 1), [], [*generate_words(rng, 1), words[index]]]
        )
    return words


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *parquet.read_table(
                f"{data_dir}/{table_name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "pages", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))
