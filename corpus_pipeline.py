"""Corpus pipeline: language filtering, near-deduplication, substring deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and all but the
last preserve the input columns. See the individual operators for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyqueue.llm.decontamination import drop_contaminated
from skyqueue.llm.language_id import drop_rejected, fit_language_classifier
from skyqueue.llm.near_duplicates import drop_near_duplicates
from skyqueue.llm.piece_coding import encode_and_decode
from skyqueue.llm.queries import read_corpus_table
from skyqueue.llm.repeats import remove_repeats
from skyqueue.llm.vocabulary import load_vocabulary
from skyqueue.runtime import new_scratch_path
from skyqueue.sources.files import escape_glob


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` column and drop the documents it rejects."""
    return drop_rejected(docs, fit_language_classifier(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate substrings of at least 100 bytes, and drop documents left empty."""
    return remove_repeats(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids`` (including EOS), token count and SHA-256 of the decoded text."""
    return encode_and_decode(docs, load_vocabulary()).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(text, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_per_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back as the next stage's
    input, so losing an executor requires recomputing at most the current stage.
    """
    docs = read_corpus_table(spark, sf_dir)
    checkpoint_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(
            escape_glob(f"{checkpoint_dir}/{name}")
        )
    return docs
