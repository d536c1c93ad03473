"""Queries that run the corpus operators with default settings. Each takes ``(spark, data_dir)``.

Queries that train a model hold out one fold of the documents for evaluation, chosen by the CRC-32 of ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyqueue.llm.columns import in_fold
from skyqueue.llm.decontamination import flag_contaminated
from skyqueue.llm.language_id import fit_language_classifier, predict_language
from skyqueue.llm.likelihood import fit_language_model, score_documents
from skyqueue.llm.near_duplicates import cluster_near_duplicates
from skyqueue.llm.piece_coding import encode_and_decode
from skyqueue.llm.repeats import find_repeats
from skyqueue.llm.toxicity import learn_lexicon, score_toxicity
from skyqueue.llm.vocabulary import load_vocabulary
from skyqueue.sources.files import escape_glob

_BYTES_PER_TASK = 2**21
_SMALL_FILE_BYTES = 2**27


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table. A single small documents file often has one row group, so repartition it for parallelism."""
    df = spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
    if name == "documents" and len(df.inputFiles()) == 1:
        (n_bytes,) = df.select("_metadata.file_size").first() or (0,)
        if _BYTES_PER_TASK < n_bytes <= _SMALL_FILE_BYTES:
            return df.repartition(n_bytes // _BYTES_PER_TASK + 1, "doc_id")
    return df


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using a lexicon learned from the labels of an 80% training split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    lexicon = learn_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        score_toxicity("text", lexicon).alias("found"),
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        "int(found.score >= 0.5) AS predicted",
        "size(found.clauses) AS n_clauses",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        read_corpus_table(spark, data_dir), load_vocabulary(model_path)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate spans of 100 bytes or more, and a digest of the remaining bytes."""
    return find_repeats(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def lattice_likelihoods(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a subword model and a word baseline trained on a 90% split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(10, 0)
    piece_scores = {
        piece: score for piece, (_, score) in load_vocabulary(model_path).pieces.items()
    }
    model = fit_language_model(docs.filter(~held_out), piece_scores)
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report each document's best match."""
    return flag_contaminated(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on a 75% split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(4, 2)
    prediction = predict_language(fit_language_classifier(docs.filter(~held_out)))
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions_df.select("doc_id", "held_out", "prediction.*")
