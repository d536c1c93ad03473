"""Language identification using averaged subword embeddings and a linear softmax (Joulin et al., EACL 2017).

A text is represented by the mean embedding of its hashed character n-grams. The model is trained with stochastic
gradient descent on a bounded sample. An extra noise class is trained on random n-grams to absorb probability
from scripts and gibberish that resemble no known language. Probabilities are then calibrated on a holdout set
using length-dependent temperature scaling, and a text is rejected when the probability of its top language is
below the confidence threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from skyqueue.llm.arrays import (
    GOLDEN_GAMMA,
    matrix_to_list_array,
    lengths_to_offsets,
    lengths_to_group_ids,
    split_batches,
    struct_array,
)
from skyqueue.llm.columns import is_sampled, map_texts, clean_text
from skyqueue.llm.words import casefold_code_points
from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import materialize_with_size

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_EMBEDDING_DIM = 16
_SNIPPETS_PER_EXAMPLE = 16
_NGRAMS_PER_SNIPPET = 32
_NGRAMS_PER_EXAMPLE = _SNIPPETS_PER_EXAMPLE * _NGRAMS_PER_SNIPPET
_EXAMPLES_PER_STEP = 32
_POSITIONS_PER_BLOCK = 2**13

# Training cycles through these example lengths (in n-grams) so that the model also handles short texts.
_SAMPLE_LENGTHS = (16, 32, 64, 128, 256, 512)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` texts are used, each as 16 snippets at random offsets."""

    max_examples: int = 20_000
    steps: int = 3_000
    learning_rate: float = 0.5
    seed: int = 0


class _Subwords:
    """Hashed character n-grams of the words in a batch of texts, with word boundaries treated as characters.

    ``buckets[n - 1, p]`` is the hash bucket of the n-gram starting at position ``p``, or 0 if it would span two words.
    Text ``i`` covers positions ``offsets[i]`` to ``offsets[i + 1]``, an empty range if it has no letters.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        code_points = casefold_code_points("\n".join(["", *texts, ""]), str.isalpha)
        positions = np.flatnonzero(code_points[:-1] | code_points[1:])
        self.offsets = np.searchsorted(
            positions, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        size = len(positions)
        symbols = np.concatenate(
            [code_points[positions], np.zeros(_MAX_NGRAM_LENGTH, np.uint64)]
        )
        self.buckets = np.empty((_MAX_NGRAM_LENGTH, size), np.int32)
        hashes = np.ones(size, np.uint64)
        within_word = np.ones(size, bool)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes + symbols[offset : offset + size]) * GOLDEN_GAMMA
            if offset >= 2:
                within_word &= symbols[offset - 1 : offset - 1 + size] != 0
            self.buckets[offset] = ((hashes >> (64 - _BUCKET_BITS)) + 1) * (
                within_word if offset else symbols[:size] != 0
            )

    def counts(self) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(np.count_nonzero(self.buckets, axis=0))[self.offsets]
        )

    def of_text(self, index: int) -> np.ndarray:
        """Return the n-gram buckets of one text, ordered by position."""
        text_buckets = self.buckets[:, self.offsets[index] : self.offsets[index + 1]].T
        return text_buckets[text_buckets != 0]

    def sum_embeddings(self, embeddings: np.ndarray) -> np.ndarray:
        text_ids = lengths_to_group_ids(np.diff(self.offsets))
        sums = np.zeros((len(self.offsets) - 1, embeddings.shape[1]))
        for start in range(0, len(text_ids), _POSITIONS_PER_BLOCK):
            block = slice(start, start + _POSITIONS_PER_BLOCK)
            vectors = sum(
                embeddings.take(buckets, axis=0) for buckets in self.buckets[:, block]
            )
            text_starts = np.flatnonzero(np.diff(text_ids[block], prepend=-1))
            sums[text_ids[block][text_starts]] += np.add.reduceat(
                vectors.astype(np.float64), text_starts
            )
        return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Calibration:
    """Scales logits by the inverse temperature ``scale * (n_ngrams / 512) ** exponent`` to discount short texts."""

    scale: float = 1.0
    exponent: float = 0.0

    def probabilities(self, logits: np.ndarray, n_ngrams: np.ndarray) -> np.ndarray:
        length_factor = np.minimum(n_ngrams / _NGRAMS_PER_EXAMPLE, 1) ** self.exponent
        return _softmax(logits * (self.scale * length_factor)[:, None])


@dataclass(frozen=True, eq=False)
class LanguageClassifier:
    """A fitted model of about 8 MB. ``output`` has one column per language and a final one for the noise class."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    calibration: Calibration

    def predict(self, texts: Sequence[str], min_confidence: float) -> pa.Array:
        subwords = _Subwords(texts)
        counts = subwords.counts()
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = counts == 0
        if self.languages:
            has_ngrams = counts > 0
            mean_embeddings = (
                subwords.sum_embeddings(self.embeddings)[has_ngrams]
                / counts[has_ngrams, None]
            )
            probabilities = self.calibration.probabilities(
                mean_embeddings @ self.output, counts[has_ngrams]
            )[:, :-1]
            labels[has_ngrams] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_ngrams] = probabilities.max(axis=1)
            rejected |= scores < min_confidence
        return struct_array(
            lang_pred=pa.array(labels, pa.string()), score=scores, rejected=rejected
        )


def _sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        subwords = _Subwords(batch["text"].to_pylist())
        counts = subwords.counts()
        ngrams = np.zeros((len(batch), _NGRAMS_PER_EXAMPLE), np.int32)
        seeds = batch["draw"].to_numpy().view(np.uint64)
        for index in np.flatnonzero(counts):
            starts = np.random.default_rng(seeds[index]).integers(
                counts[index], size=(_SNIPPETS_PER_EXAMPLE, 1)
            )
            ngrams[index] = (
                subwords.of_text(index)
                .take(starts + np.arange(_NGRAMS_PER_SNIPPET), mode="wrap")
                .ravel()
            )
        columns = {
            "draw": batch["draw"],
            "lang": batch["lang"],
            "n_ngrams": counts,
            "ngrams": matrix_to_list_array(ngrams),
        }
        yield pa.record_batch(columns).filter(pa.array(counts > 0))


def _sample_examples(docs: DataFrame, max_examples: int) -> pa.Table:
    """Sample distinct labelled texts that contain letters, balanced by language where possible, in random order."""
    labelled = docs.select(
        col("lang").cast("string"), clean_text().alias("text")
    ).dropna(subset="lang")
    language_counts = materialize_with_size(labelled.groupBy("lang").count())
    sample = (
        join_skewed(labelled, language_counts.lookup, "lang")
        .withColumn("draw", xxhash64("text", "lang"))
        .filter(
            is_sampled(
                "draw", max_examples / max(language_counts.n_rows, 1), col("count")
            )
        )
    )
    examples = sample.mapInArrow(
        _sample_ngrams, "draw bigint, lang string, n_ngrams bigint, ngrams array<int>"
    )
    return examples.distinct().orderBy("draw").limit(max_examples).toArrow()


def _train_sgd(
    ngrams: np.ndarray, labels: np.ndarray, noise_label: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and output weights with SGD. ``noise_label`` is the index of the extra noise class."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**_BUCKET_BITS + 1, _EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, noise_label + 1)
    ).astype(np.float32)
    for step in range(config.steps if len(labels) else 0):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        length = _SAMPLE_LENGTHS[step % len(_SAMPLE_LENGTHS)]
        batch_indices = rng.integers(len(labels), size=_EXAMPLES_PER_STEP)
        start = rng.integers(_NGRAMS_PER_EXAMPLE - length + 1)
        inputs = ngrams[batch_indices, start : start + length]
        targets = labels[batch_indices]
        inputs[:2], targets[:2] = (
            rng.integers(1, len(embeddings), (2, length)),
            noise_label,
        )

        mean_embeddings = embeddings[inputs].mean(axis=1)
        logit_grads = _softmax(mean_embeddings @ output_weights)
        logit_grads[np.arange(len(targets)), targets] -= 1
        updates = np.repeat(
            logit_grads @ output_weights.T * (learning_rate / length**0.5),
            length,
            axis=0,
        )
        flat_indices = inputs.reshape(-1, 1) * _EMBEDDING_DIM + np.arange(
            _EMBEDDING_DIM
        )
        np.subtract.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        output_weights -= learning_rate / len(targets) * mean_embeddings.T @ logit_grads

    # Each n-gram absent from the training data is rarely sampled as noise, so assign them all their mean embedding.
    is_unseen = np.ones(len(embeddings), bool)
    is_unseen[ngrams] = is_unseen[0] = False
    if is_unseen.any():
        embeddings[is_unseen] = embeddings[is_unseen].mean(axis=0)
    return embeddings, output_weights


def _calibrate(
    logits: np.ndarray, n_ngrams: np.ndarray, labels: np.ndarray
) -> Calibration:
    """Grid-search the temperature that minimises cross-entropy, smoothing labels as if one were wrong (Platt)."""
    smoothing = 1 / (len(labels) + 2)

    def compute_loss(calibration: Calibration) -> float:
        neg_log_probs = -np.log(calibration.probabilities(logits, n_ngrams) + 1e-300)
        return (1 - smoothing) * neg_log_probs[
            np.arange(len(labels)), labels
        ].mean() + smoothing * neg_log_probs.mean()

    grid = product(np.geomspace(1 / 8, 8, 19).tolist(), (0.0, 0.25, 0.5, 0.75, 1.0))
    return min(
        (Calibration(scale, exponent) for scale, exponent in grid), key=compute_loss
    )


def fit_language_classifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageClassifier:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Rows with a null ``lang`` or no letters are ignored, and examples are deduplicated. Every tenth example of each
    language is held out for calibration. If there are no examples, the model has no languages.
    """
    examples = _sample_examples(docs, config.max_examples)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    ngrams = (
        examples["ngrams"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NGRAMS_PER_EXAMPLE)
    )
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[np.flatnonzero(labels == label)[9::10]] = True

    embeddings, output_weights = _train_sgd(
        ngrams[~is_holdout], labels[~is_holdout], len(languages), config
    )
    calibration = Calibration()
    if is_holdout.any():
        calibration = _calibrate(
            np.concatenate(
                [
                    embeddings[ngrams[is_holdout, :length]].mean(axis=1)
                    @ output_weights
                    for length in _SAMPLE_LENGTHS
                ]
            ),
            np.concatenate(
                [
                    np.minimum(examples["n_ngrams"].to_numpy()[is_holdout], length)
                    for length in _SAMPLE_LENGTHS
                ]
            ),
            np.tile(labels[is_holdout], len(_SAMPLE_LENGTHS)),
        )
    return LanguageClassifier(tuple(languages), embeddings, output_weights, calibration)


def predict_language(
    model: LanguageClassifier, text: Column | str = "text", min_confidence: float = 0.5
) -> Column:
    """Return a struct of ``lang_pred``, its calibrated probability ``score`` and a ``rejected`` flag.

    Each prediction depends only on the row's full text. Texts scoring below ``min_confidence`` are rejected but
    keep their top language. Texts that are null or have no letters are rejected as ``und`` with score 0. A model
    with no languages predicts ``und`` for every text and rejects only those without letters.
    """
    result_type = "struct<lang_pred: string, score: double, rejected: boolean>"
    return map_texts(
        lambda texts: model.predict(texts, min_confidence), result_type, text
    )


def drop_rejected(
    docs: DataFrame, model: LanguageClassifier, min_confidence: float = 0.5
) -> DataFrame:
    """Drop rows that the model rejects, preserving all columns. Rows are scored independently, without a shuffle."""
    return docs.filter(~predict_language(model, "text", min_confidence)["rejected"])
