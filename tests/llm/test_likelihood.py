"""Tests for lattice likelihoods against brute-force segmentation, and for the word baseline against reference SQL."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyqueue.llm import lattice
from skyqueue.llm.lattice import END_OF_TEXT, LatticeTrie, prior_probabilities
from skyqueue.llm.likelihood import fit_language_model, score_documents
from skyqueue.llm.queries import lattice_likelihoods
from skyqueue.llm.queries_sql import WORD_BASELINE_SQL
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal

SCORES = {
    " a": -1.5,
    "ab": -2.25,
    "b": -2.0,
    "a": -1.75,
    " ": -3.0,
    "bab": -4.5,
    " ka": -3.5,
    "é": -5.0,
    "lo": -4.0,
}
PRIOR = prior_probabilities(SCORES)


def enumerate_segmentations(remaining: bytes) -> list[list[bytes]]:
    prefixes = [piece for piece in PRIOR if remaining.startswith(piece)]
    return (
        [
            [piece, *tail]
            for piece in prefixes
            for tail in enumerate_segmentations(remaining[len(piece) :])
        ]
        if remaining
        else [[]]
    )


def tokenize(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]


def test_prior_is_normalized_and_preserves_score_order():
    assert sum(PRIOR.values()) == pytest.approx(1) and PRIOR[b" a"] / PRIOR[
        b"b"
    ] == pytest.approx(math.exp(0.5))
    rank_prior = prior_probabilities({"x": -1e9, "y": -2.0, "z": -3.0})
    assert (
        rank_prior[b"y"]
        > rank_prior[b"z"]
        > rank_prior[b"x"]
        == rank_prior[END_OF_TEXT]
        > 0
    )


@pytest.mark.parametrize("arcs_worth_an_array", [0, 1000], ids=["arrays", "loop"])
@pytest.mark.parametrize("states_per_block", [2**16, 3])
def test_forward_backward_matches_brute_force_segmentation(
    monkeypatch, states_per_block, arcs_worth_an_array
):
    monkeypatch.setattr(lattice, "_ARCS_WORTH_AN_ARRAY", arcs_worth_an_array)
    monkeypatch.setattr(lattice, "_STATES_PER_BLOCK", states_per_block)
    word_counts = {"ababab": 3, "": 2, "bé星": 1, "kalobab": 5, "a": 1}
    log_marginals = []
    expected_counts = Counter()
    for word, count in word_counts.items():
        paths = enumerate_segmentations(f" {word}".encode() if word else END_OF_TEXT)
        path_probs = [math.prod(PRIOR[piece] for piece in path) for path in paths]
        log_marginals.append(math.log(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            expected_counts.update(
                {
                    piece: path.count(piece) * count * prob / sum(path_probs)
                    for piece in path
                }
            )
    trie = LatticeTrie(list(PRIOR))
    words = pa.array(list(word_counts))
    log_weights = np.log(list(PRIOR.values()))
    np.testing.assert_allclose(trie.log_marginals(words, log_weights), log_marginals)
    actual = trie.expected_uses(
        words, np.array(list(word_counts.values())), log_weights
    )
    np.testing.assert_allclose(actual, [expected_counts[piece] for piece in PRIOR])


@pytest.mark.parametrize("max_frequent_words", [0, 10, 10**6])
def test_edge_case_scores_are_independent_of_broadcast_vocabulary_size(
    spark, as_on_a_cluster, max_frequent_words
):
    rng = random.Random(9)
    training_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " ".join(generate_words(rng, 3000))),
        (4, "a"),
        (4, "A\x0bb"),
    ]
    rows = [*training_rows, (50, "new words ka"), (51, "ab" * 10_000)]
    model = fit_language_model(documents(spark, training_rows), SCORES, em_steps=1)
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))

    expected = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        baseline = sum(
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        score = model.lattices.log_marginals(
            pa.array(tokens), model.log_weights
        ).sum() / math.log(10)
        expected.append(
            (
                -1 if doc_id is None else doc_id,
                len(tokens),
                sum(t in counts for t in tokens),
                baseline,
                score,
            )
        )
    scored_df = score_documents(
        with_conflicting_columns(documents(spark, rows)), model, max_frequent_words
    )
    np.testing.assert_allclose(
        collect_sorted_rows(scored_df.fillna(-1, "doc_id")), sorted(expected)
    )
    assert np.isfinite(expected).all()


def test_each_em_step_increases_held_out_likelihood(spark):
    rng = random.Random(10)
    training_df, held_out_df = (
        documents(spark, [(1, " ".join(generate_words(rng, size)))])
        for size in (30_000, 500)
    )
    scores = [
        score_documents(held_out_df, fit_language_model(training_df, SCORES, n))
        .first()
        .score
        for n in range(3)
    ]
    assert scores[0] < scores[1] < scores[2] < 0


def test_word_baseline_of_stored_documents_matches_reference_sql(spark, small_tables):
    scored = lattice_likelihoods(spark, small_tables).toArrow()
    assert_tables_equal(
        scored.drop_columns("score"), run_corpus_sql(small_tables, WORD_BASELINE_SQL)
    )
    assert (scored["score"].to_numpy() < 0).all()
