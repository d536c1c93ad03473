"""Score documents by marginal likelihood under a subword unigram model, with a word unigram model as a baseline.

Tokenization lowercases A to Z, splits on ASCII whitespace and appends an end-of-text token. The subword pieces
come from an existing, fixed vocabulary. Their probabilities are initialized from its scores and fitted to the
training texts by expectation maximization (EM). Pieces never cross word boundaries, so a text's marginal
probability over all segmentations is the product of its words' marginals, with one lattice per distinct word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from skyqueue.llm.arrays import (
    list_array,
    lengths_to_offsets,
    split_batches,
    text_slices,
)
from skyqueue.llm.columns import clean_text
from skyqueue.llm.lattice import LatticeTrie, prior_probabilities
from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import materialize, materialize_with_metrics

SMOOTHING = 0.1
_PRIOR_PSEUDOCOUNT = 10_000
_BATCH_BYTES = 2**22
_MAX_FREQUENT_WORD_LENGTH = 32


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model: training token counts (``word``, ``count``), their totals and the piece log probabilities."""

    word_counts: DataFrame
    n_tokens: int
    n_words: int
    lattices: LatticeTrie
    log_weights: np.ndarray


def _tokens(texts: pa.Array) -> pa.Array:
    """Tokenize each text into a list of words, ending with an empty string as the end-of-text token."""
    padded_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded_texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        yield pa.record_batch(
            pc.value_counts(_tokens(batch["text"]).flatten()).flatten(),
            ["word", "count"],
        )


def _compute_expected_counts(
    word_counts: DataFrame, trie: LatticeTrie, log_weights: np.ndarray
) -> np.ndarray:
    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros_like(log_weights)
        for batch in split_batches(batches):
            piece_counts += trie.expected_uses(
                batch["text"], batch["count"].to_numpy(), log_weights
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = word_counts.toDF("text", "count").mapInArrow(
        compute_partition_counts, "piece bigint, uses double"
    )
    total_counts = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        total_counts["piece"].to_numpy(),
        total_counts["uses"].to_numpy(),
        len(log_weights),
    )


def fit_language_model(
    docs: DataFrame, piece_scores: Mapping[str, float], em_steps: int = 2
) -> LanguageModel:
    """Count the tokens in the ``text`` column and fit the piece probabilities to them with EM.

    Null text is treated as empty and contributes only an end-of-text token. Duplicate rows are each counted. If
    the input is empty or ``em_steps`` is 0, the pieces keep the prior probabilities derived from their scores.
    """
    partial_counts = docs.select(clean_text().alias("text")).mapInArrow(
        _count_words, "word string, count bigint"
    )
    word_counts, n_tokens, n_words = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        F.sum("count"),
        count("*"),
    )
    priors_by_piece = prior_probabilities(piece_scores)
    trie = LatticeTrie(list(priors_by_piece))
    prior = np.array(list(priors_by_piece.values()))
    log_weights = np.log(prior)
    for _ in range(em_steps):
        piece_counts = (
            _compute_expected_counts(word_counts, trie, log_weights)
            + _PRIOR_PSEUDOCOUNT * prior
        )
        log_weights = np.log(piece_counts / piece_counts.sum())
    return LanguageModel(word_counts, n_tokens or 0, n_words, trie, log_weights)


def _collect_frequent_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Collect the most frequent short words, using the lowest count-bucket cutoff that keeps at most ``max_words``."""
    short_words = word_counts.filter(octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    count_bucket = floor(8 * log2("count"))
    n_words, cutoff = 0, -1
    for bucket, size in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (n_words := n_words + size) > max_words:
            cutoff = bucket
            break
    return short_words.filter(count_bucket > cutoff).toArrow()


def _compute_partial_scores(
    docs: DataFrame, model: LanguageModel, frequent_counts: pa.Table
) -> DataFrame:
    """Return each document's full lattice score, baseline contribution from frequent words, and ``rare`` words."""
    trie = model.lattices
    log_weights = model.log_weights
    frequent_words = frequent_counts["word"].combine_chunks()

    def compute_log10_marginals(words: pa.Array) -> np.ndarray:
        chunks = [
            trie.log_marginals(words[rows], log_weights)
            for rows in text_slices(words, _BATCH_BYTES)
        ]
        return np.concatenate([[], *chunks]) / math.log(10)

    frequent_scores = np.append(compute_log10_marginals(frequent_words), 0)
    frequent_gains = np.append(
        np.log10(1 + frequent_counts["count"].to_numpy() / SMOOTHING), 0
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            tokens = _tokens(batch["text"])
            offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
            encoded = tokens.flatten().dictionary_encode()
            codes = encoded.indices.to_numpy()
            frequent_idx = (
                pc.index_in(encoded.dictionary, frequent_words).fill_null(-1).to_numpy()
            )
            scores = frequent_scores[frequent_idx]
            is_rare = frequent_idx < 0
            scores[is_rare] = compute_log10_marginals(
                encoded.dictionary.filter(is_rare)
            )
            rare_positions = np.flatnonzero(is_rare[codes])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "score": np.add.reduceat(scores[codes], offsets[:-1]),
                    "gain": np.add.reduceat(
                        frequent_gains[frequent_idx][codes], offsets[:-1]
                    ),
                    "rare": list_array(
                        encoded.dictionary.take(codes[rare_positions]),
                        np.searchsorted(rare_positions, offsets),
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), clean_text().alias("text"))
    return texts.mapInArrow(
        score_batches,
        "doc_id bigint, n_tokens bigint, score double, gain double, rare array<string>",
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, max_frequent_words: int = 2**19
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each (``doc_id``, ``text``) row.

    ``score`` is the log10 marginal probability of the whole text. ``base_score`` is the sum of
    ``log10((c + 0.1) / (N + 0.1 * (V + 1)))`` over its tokens, where ``N`` is the number of training tokens, ``V``
    the number of distinct ones and ``c`` the token's training count. ``n_known`` counts tokens with ``c > 0``.
    Null text is treated as empty. Rows are scored independently even if their IDs are null or duplicated, and
    other columns are ignored.

    Counts for up to ``max_frequent_words`` short words are shipped in the task closure, so these hot keys are never
    shuffled. All other words are joined to the word count table. The limit does not affect the result.
    """
    partial_scores = _compute_partial_scores(
        docs, model, _collect_frequent_words(model.word_counts, max_frequent_words)
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_counts = join_skewed(
        partial_scores.select("row", explode("rare").alias("word")),
        model.word_counts,
        "word",
    )
    rare_totals = rare_counts.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(1 + col("count") / SMOOTHING)).alias("rare_gain"),
    )
    oov_log_prob = math.log10(
        SMOOTHING / (model.n_tokens + SMOOTHING * (model.n_words + 1))
    )
    return (
        partial_scores.withColumn("rare", F.size("rare"))
        .join(rare_totals, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            expr("n_tokens - rare + coalesce(rare_known, 0) AS n_known"),
            (
                col("n_tokens") * oov_log_prob + expr("gain + coalesce(rare_gain, 0)")
            ).alias("base_score"),
            "score",
        )
    )
