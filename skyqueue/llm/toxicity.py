"""Scoring texts for toxicity by the clauses that the abuse grammar matches, and learning its insults from labels.

A *term* of the lexicon is a lower-case word, or a stem of three to eight letters followed by ``*``, which
stands for all words that start with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, xxhash64

from skyqueue.llm.abuse_grammar import (
    HIT,
    INSULT,
    NEGATION,
    PAUSE,
    QUOTE,
    SEED_WORDS,
    THREAT,
    WORD,
    GrammarWeights,
    build_abuse_grammar,
)
from skyqueue.llm.arrays import lengths_to_offsets, lengths_to_group_ids, split_batches
from skyqueue.llm.columns import is_sampled, map_texts, clean_text
from skyqueue.llm.words import Words, is_alphanumeric
from skyqueue.runtime import materialize_with_size

# Each term's tag and weight.
Lexicon = Mapping[str, tuple[str, float]]
SEED_LEXICON: Lexicon = {
    word: (tag, weight) for tag, weight, words in SEED_WORDS for word in words.split()
}

_STEM_LENGTHS = range(3, 9)
_PRIOR_DOCUMENTS = 3
_TOP_K_PER_TEXT = 2
_CLAUSES_PER_SCORE = 3
_CLAUSE_END = re.compile(r"[.!?;\n。！？]")
_PUNCTUATION_TAGS = {**dict.fromkeys('"“”„«»', QUOTE), **dict.fromkeys(",:()–—", PAUSE)}
_CLAUSE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LexiconTrainingConfig:
    """Bounds of the fit: at most ``max_examples`` labelled texts teach at most ``max_terms`` new insults."""

    max_examples: int = 50_000
    max_terms: int = 50_000
    min_weight: float = 0.5


class _Terms:
    """``hashes[codes[i]]`` are the terms that word ``i`` fits: itself, then its stems, with 0 for those it lacks."""

    def __init__(self, words: Words) -> None:
        self.codes, distinct = pd.factorize(words.hashes)
        sample = np.zeros(len(distinct), np.intp)
        sample[self.codes] = np.arange(len(words))
        starts = words.starts[sample]
        lengths = words.lengths[sample]
        self.hashes = np.zeros((len(distinct), 1 + len(_STEM_LENGTHS)), np.int64)
        self.hashes[:, 0] = distinct.view(np.int64)
        for column, length in enumerate(_STEM_LENGTHS, 1):
            fits = lengths >= length
            self.hashes[fits, column] = ~words.hash_characters(
                starts[fits], starts[fits] + length
            ).view(np.int64)

    def best(
        self, known: pd.Index, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Per word, the place of its weightiest term among the known ones, or -1, and that term's column."""
        places = known.get_indexer(self.hashes.ravel()).reshape(self.hashes.shape)
        columns = np.append(weights, -1)[places].argmax(axis=1)
        return places[np.arange(len(places)), columns][self.codes], columns[self.codes]


def _hash_terms(terms: Sequence[str]) -> np.ndarray:
    words = Words(terms, is_alphanumeric)
    if (np.diff(words.offsets) != 1).any():
        raise ValueError("Every term of a lexicon must be one word")
    return np.where(
        [term.endswith("*") for term in terms], ~words.hashes, words.hashes
    ).view(np.int64)


class ClauseScorer:
    """Tags the clauses that hold an insult or a threat, and runs the grammar over each."""

    def __init__(
        self, lexicon: Lexicon, weights: GrammarWeights = GrammarWeights()
    ) -> None:
        self._grammar = build_abuse_grammar(weights)
        self._known = pd.Index(_hash_terms(list(lexicon)))
        self._tokens = [*lexicon.values(), (WORD, 0.0)]
        self._weights = np.array([weight for _, weight in lexicon.values()])
        self._is_trigger = np.array(
            [tag in (INSULT, THREAT) for tag, _ in self._tokens]
        )

    def _tagged(
        self, words: Words, terms: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[str, float]]:
        first, stop = np.searchsorted(words.starts, [start, end])
        for index in range(first, stop):
            gap, start = words.joined[start : words.starts[index]], words.ends[index]
            yield from (
                (_PUNCTUATION_TAGS[mark], 1.0)
                for mark in gap
                if mark in _PUNCTUATION_TAGS
            )
            is_contracted_not = gap in ("'", "’") and words[index].lower() == "t"
            yield (NEGATION, 1.0) if is_contracted_not else self._tokens[terms[index]]

    def _clauses(self, words: Words, terms: np.ndarray, row: int) -> Iterator[dict]:
        origin, stop = words.text_starts[row : row + 2].tolist()
        own = slice(*words.offsets[row : row + 2])
        bounds = [
            origin,
            *(mark.end() for mark in _CLAUSE_END.finditer(words.joined, origin, stop)),
        ]
        triggers = words.starts[own][self._is_trigger[terms[own]]]
        scanned, quoting = origin, False
        for clause in np.unique(np.searchsorted(bounds, triggers, "right")).tolist():
            start = bounds[clause - 1]
            end = bounds[clause] - 1
            # A quotation runs on over clauses, up to the end of its line.
            _, line_break, skipped = words.joined[scanned:start].rpartition("\n")
            n_quotes = sum(
                skipped.count(mark)
                for mark, tag in _PUNCTUATION_TAGS.items()
                if tag == QUOTE
            )
            scanned = start
            quoting = (quoting and not line_break) != bool(n_quotes % 2)
            score = self._grammar.best_weight(
                [*[(QUOTE, 1.0)] * quoting, *self._tagged(words, terms, start, end)],
                HIT,
            )
            yield {"start": start - origin, "end": end - origin, "score": score}

    def __call__(self, texts: Sequence[str]) -> pa.Array:
        words = Words(texts, is_alphanumeric)
        terms, _ = _Terms(words).best(self._known, self._weights)
        results = [{"score": 0.0, "clauses": []}] * len(texts)
        for row in np.unique(
            words.owners(np.flatnonzero(self._is_trigger[terms]))
        ).tolist():
            clauses = list(self._clauses(words, terms, row))
            worst = np.sort([clause["score"] for clause in clauses])[
                -_CLAUSES_PER_SCORE:
            ]
            results[row] = {"score": 1 - np.prod(1 - worst), "clauses": clauses}
        return pa.array(
            results,
            pa.struct({"score": pa.float64(), "clauses": pa.list_(_CLAUSE_TYPE)}),
        )


def score_toxicity(
    text: Column | str = "text",
    lexicon: Lexicon = SEED_LEXICON,
    weights: GrammarWeights = GrammarWeights(),
) -> Column:
    """A struct of ``score``, from 0 to 1, and the matched ``clauses`` with their spans in code points and scores.

    A clause scores its best path through the grammar. The text's score is the chance that one of its three worst
    clauses is abusive, so a long text is not condemned by many faint matches. A text that is null, empty or
    without a match scores 0. Nothing but the text is read, and no row is shuffled.
    """
    result = "struct<score: double, clauses: array<struct<start: bigint, end: bigint, score: double>>>"
    return map_texts(ClauseScorer(lexicon, weights), result, text)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each term occurs, and in how many toxic ones."""
    for batch in split_batches(batches, 2**20):
        words = Words(batch["text"].to_pylist(), is_alphanumeric)
        terms = _Terms(words)
        numbers, hashes = pd.factorize(terms.hashes.ravel())
        codes, rows = np.divmod(
            pd.unique(
                terms.codes * len(batch) + lengths_to_group_ids(np.diff(words.offsets))
            ),
            len(batch),
        )
        pairs = numbers.reshape(terms.hashes.shape)[codes] * len(batch) + rows[:, None]
        numbers, rows = np.divmod(
            pd.unique(pairs[terms.hashes[codes] != 0]), len(batch)
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        n_texts, n_toxic = (
            np.bincount(some, minlength=len(hashes))
            for some in (numbers, numbers[is_toxic])
        )
        yield pa.record_batch({"term": hashes, "n_texts": n_texts, "n_toxic": n_toxic})


def _format_term(word: str, column: int) -> str:
    """The term of a word that stands in a column of :class:`_Terms`."""
    lowered = "".join(letter.lower()[0] for letter in word)
    return f"{lowered[: _STEM_LENGTHS[column - 1]]}*" if column else lowered


def _rescore_candidates(
    examples: DataFrame, candidates: pa.Table, min_weight: float
) -> dict[str, float]:
    """Weigh the candidates, given strongest first, again without the evidence that stronger ones explain.

    Each word now counts only for its strongest term, so a stem gains nothing from an insult that merely starts
    with it. A term must also fit one of the two strongest words of some toxic text. Words that only keep
    company with insults, such as those of a much-copied toxic text, never do.
    """
    known = pd.Index(candidates["term"].to_numpy())
    weights = candidates["weight"].to_numpy()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words(batch["text"].to_pylist(), is_alphanumeric)
            places, columns = _Terms(words).best(known, weights)
            found = np.flatnonzero(places >= 0)
            ranks = words.owners(found) * len(known) + places[found]
            _, firsts, n_words = np.unique(ranks, return_index=True, return_counts=True)
            rows = words.owners(found[firsts])
            n_earlier = lengths_to_offsets(n_words)[:-1]
            terms = pa.array(
                [_format_term(words[index], columns[index]) for index in found[firsts]],
                pa.string(),
            )
            n_stronger = n_earlier - n_earlier[np.searchsorted(rows, rows)]
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": batch["toxic"].take(rows),
                    "n_stronger": n_stronger,
                }
            )

    tallies = (
        examples.mapInArrow(tally, "term string, toxic boolean, n_stronger bigint")
        .groupBy("term")
        .agg(
            expr(f"count_if(toxic) / (count(*) + {_PRIOR_DOCUMENTS}) AS weight"),
            expr(f"bool_or(toxic AND n_stronger < {_TOP_K_PER_TEXT}) AS is_needed"),
        )
    )
    return dict(
        tallies.where(col("is_needed") & (col("weight") >= min_weight))
        .drop("is_needed")
        .collect()
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Lexicon = SEED_LEXICON,
    learning: LexiconTrainingConfig = LexiconTrainingConfig(),
) -> Lexicon:
    """Adapt a lexicon's insults to ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    An insult weighs the share of toxic texts among those that hold it, counting three imagined texts that have
    its seed weight, or are clean if it is new. A label with a null in it or without a document is ignored, and a
    document with any toxic label is toxic. With no labels the seeds are returned unchanged.
    """
    verdicts = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) = 1 AS toxic"))
    )
    drawn = verdicts.where(
        is_sampled(xxhash64("doc_id"), learning.max_examples, labels.count())
    )
    sample = materialize_with_size(
        drawn.orderBy(xxhash64("doc_id")).limit(learning.max_examples)
    )
    examples = docs.select("doc_id", clean_text().alias("text")).join(
        sample.lookup, "doc_id"
    )

    seed_of = dict(zip(_hash_terms(list(seeds)).tolist(), seeds))
    counts = examples.mapInArrow(
        _count_terms, "term bigint, n_texts bigint, n_toxic bigint"
    )
    evidence = (
        counts.groupBy("term")
        .agg(
            (F.sum("n_texts") + _PRIOR_DOCUMENTS).alias("n_texts"),
            F.sum("n_toxic").alias("n_toxic"),
        )
        .withColumns(
            {
                "weight": col("n_toxic") / col("n_texts"),
                "is_seed": col("term").isin(list(seed_of)),
            }
        )
        .where(col("is_seed") | (col("weight") >= learning.min_weight))
        .orderBy(desc("is_seed"), desc("weight"), "term")
        .limit(len(seeds) + learning.max_terms)
        .toArrow()
        .sort_by(
            [("weight", "descending"), ("is_seed", "descending"), ("term", "ascending")]
        )
    )
    candidates = evidence.filter(evidence["weight"].to_numpy() >= learning.min_weight)
    learned = _rescore_candidates(examples, candidates, learning.min_weight)
    lexicon = {term: (INSULT, learned[term]) for term in sorted(learned)} | dict(seeds)
    for row in evidence.filter(evidence["is_seed"]).to_pylist():
        tag, prior = seeds[term := seed_of[row["term"]]]
        if tag == INSULT:
            lexicon[term] = (
                INSULT,
                (row["n_toxic"] + _PRIOR_DOCUMENTS * prior) / row["n_texts"],
            )
    return lexicon
