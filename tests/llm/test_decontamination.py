"""Tests for SimHash search against brute force, and for decontamination using injected benchmark items."""

import random
import re

import numpy as np
import pytest

from skyqueue.llm.decontamination import (
    BenchmarkIndex,
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
)
from skyqueue.llm.queries import benchmark_contamination
from skyqueue.llm.simhash import WINDOW_SIZES, HammingIndex, WindowFingerprints
from skyqueue.llm.words import Words, is_alphanumeric
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    read_parquet_rows,
    with_conflicting_columns,
)


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def weighted_containment(item_shingles: set[tuple], doc_shingles: set[tuple]) -> float:
    return sum(len("".join(shingle)) for shingle in item_shingles & doc_shingles) / sum(
        len("".join(shingle)) for shingle in item_shingles
    )


@pytest.mark.parametrize(
    ("radius", "n_blocks"), [(5, 3), (3, 4), (8, 3), (3, 2), (0, 1)]
)
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius, n_blocks):
    rng = np.random.default_rng(11)
    fingerprints = rng.integers(0, 2**64, 400, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(11), replace=False))
        for _ in range(2000)
    ]
    queries = rng.choice(fingerprints, 2000) ^ np.array(flip_masks, np.uint64)
    actual = [
        pair
        for batch in HammingIndex(fingerprints, radius, n_blocks).search(queries)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == list(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


@pytest.mark.parametrize("size", WINDOW_SIZES)
def test_sliding_fingerprint_matches_standalone_window_fingerprint(size):
    words = ["same"] * 700 + generate_words(random.Random(12), 600)
    sliding = WindowFingerprints(Words([" ".join(words)], is_alphanumeric))(size)
    assert len(sliding) == len(words) - size + 1
    for start in range(0, len(sliding), 97):
        standalone = WindowFingerprints(
            Words([" ".join(words[start : start + size])], is_alphanumeric)
        )(size)
        assert standalone.tolist() == [sliding[start]]


def test_detects_items_with_one_word_edit_with_high_recall_and_exact_similarity():
    rng = random.Random(13)
    items = [generate_words(rng, rng.randint(30, 120)) for _ in range(400)]
    texts = [
        " ".join(
            generate_words(rng, 30)
            + apply_random_edits(rng, item, 1)
            + generate_words(rng, 30)
        )
        for item in items
    ]
    items = [" ".join(item) for item in items]
    exact_similarities = {
        row: weighted_containment(shingles(item), shingles(text))
        for row, (item, text) in enumerate(zip(items, texts))
    }
    matches = BenchmarkIndex(range(400), items, DecontaminationConfig()).matches(texts)
    assert all(
        (match["item_id"], match["similarity"])
        == (match["row"], exact_similarities[match["row"]])
        for match in matches
    )
    assert len(matches) >= 0.97 * sum(
        similarity >= 0.8 for similarity in exact_similarities.values()
    )


@pytest.mark.parametrize(
    ("n_dropped", "n_added"), [(1, 1), (2, 2), (3, 3), (6, 6), (0, 3), (0, 6), (3, 0)]
)
def test_detects_all_items_with_phrase_edit_that_meet_threshold(n_dropped, n_added):
    # The items and their edited copies are synthetic.
    rng = random.Random(16)
    items, texts = [generate_words(rng, rng.randint(20, 120)) for _ in range(200)], []
    for item in items:
        edit_start = rng.randrange(len(item) - n_dropped + 1)
        edited_item = (
            item[:edit_start]
            + generate_words(rng, n_added)
            + item[edit_start + n_dropped :]
        )
        texts.append(
            " ".join(generate_words(rng, 30) + edited_item + generate_words(rng, 30))
        )
    items = [" ".join(item) for item in items]
    scored_pairs = [
        (row, row, weighted_containment(shingles(item), shingles(text)))
        for row, (item, text) in enumerate(zip(items, texts))
    ]
    matches = BenchmarkIndex(range(200), items, DecontaminationConfig()).matches(texts)
    actual = sorted(
        (match["row"], match["item_id"], match["similarity"]) for match in matches
    )
    assert actual and actual == [pair for pair in scored_pairs if pair[2] >= 0.8]


@pytest.mark.parametrize(
    ("size", "threshold"), [(1, 0.8), (2, 0.9), (3, 0.5), (5, 0.8), (5, 1.0), (8, 0.3)]
)
def test_overlapping_and_repetitive_items_match_brute_force_window_scan(
    size, threshold
):
    def to_shingles(words: list[str]) -> set[tuple]:
        return {
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        }

    # Use a synthetic four-word vocabulary so that shingles repeat within and across items.
    rng = random.Random(17)
    items = [generate_words(rng, rng.randint(size, 40), "ka") for _ in range(12)]
    texts = [
        generate_words(rng, rng.randrange(40), "ka")
        + apply_random_edits(rng, item * 2, rng.randrange(3))
        for item in items
    ] + [[]]
    expected = {}
    for row, text in enumerate(texts):
        for item_id, item in enumerate(items):
            window_size = len(item) + 2 * (int(len(item) * (1 - threshold)) + 1)
            max_similarity = max(
                weighted_containment(
                    to_shingles(item), to_shingles(text[start : start + window_size])
                )
                for start in range(len(text) + 1)
            )
            if max_similarity >= threshold:
                expected[row, item_id] = max_similarity
    index = BenchmarkIndex(
        range(12),
        [" ".join(item) for item in items],
        DecontaminationConfig(size, threshold),
    )
    matches = index.matches([" ".join(text) for text in texts])
    assert (
        expected
        and {(match["row"], match["item_id"]): match["similarity"] for match in matches}
        == expected
    )


def test_repetitive_text_does_not_trigger_verification_at_every_word(monkeypatch):
    original_verify = BenchmarkIndex._verify
    verify_calls = []
    monkeypatch.setattr(
        BenchmarkIndex,
        "_verify",
        lambda *args: verify_calls.append(1) or original_verify(*args),
    )
    zeros = "0 " * 50_000
    item = "the sum of " + "0 " * 60
    matches = BenchmarkIndex([7], [item], DecontaminationConfig()).matches(
        [zeros, zeros + item + zeros + item, item]
    )
    # A window spans the item's 63 words plus 13 on each side, so the leftmost one containing all four shingles
    # starts 82 words before "the".
    assert sorted(tuple(match.values()) for match in matches) == [
        (1, 7, 1.0, len(zeros) - 2 * 82, len(zeros + "the sum of 0 0 0 0")),
        (2, 7, 1.0, 0, len("the sum of 0 0 0 0 0")),
    ]
    assert len(verify_calls) < 1000


@pytest.mark.parametrize("part_bytes", [2**20, 1500], ids=["one_part", "several_parts"])
def test_locates_contamination_ignoring_case_and_punctuation(spark, part_bytes):
    rng = random.Random(14)
    short, medium, long, filler = (
        generate_words(rng, size) for size in (5, 40, 400, 200_000)
    )
    items = [
        (1, " ".join(short)),
        (2, " ".join(medium)),
        (2, " ".join(medium)),
        (None, " ".join(long)),
    ]
    benchmark = documents(spark, [*items, (4, None), (5, ""), (6, "a")]).toDF(
        "item_id", "text"
    )
    uppercased = "!! ".join(medium).upper()
    truncated = " ".join(medium[:36])
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join(short)),
        (21, f"星🌠 {uppercased} and again {uppercased}"),
        (22, truncated),
        (23, " ".join(medium[:20])),
        (24, " ".join(medium[20:])),
        (None, " ".join(filler + long)),
    ]
    start = len(" ".join(filler)) + 1
    assert collect_sorted_rows(
        find_contamination(
            documents(spark, rows, 1),
            benchmark,
            DecontaminationConfig(part_bytes=part_bytes),
        )
    ) == [
        (None, None, 1.0, start, start + len(" ".join(long))),
        (20, 1, 1.0, 0, len(" ".join(short))),
        (21, 2, 1.0, 3, 3 + len(uppercased)),
        (
            22,
            2,
            weighted_containment(shingles(" ".join(medium)), shingles(truncated)),
            0,
            len(truncated),
        ),
    ]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    item = " ".join(generate_words(random.Random(15), 20))
    docs = with_conflicting_columns(
        documents(
            spark, [(1, item), (1, item), (1, "clean"), (None, item), (None, None)]
        )
    )
    benchmark = documents(spark, [(1, item)]).toDF("item_id", "text")
    assert collect_sorted_rows(drop_contaminated(docs, benchmark)) == [
        (None, None, *CONFLICTING_COLUMN_NAMES),
        (1, "clean", *CONFLICTING_COLUMN_NAMES),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5


def test_contamination_of_stored_documents_matches_brute_force(spark, medium_tables):
    items = [
        shingles(text)
        for (text,) in read_parquet_rows(medium_tables, "benchmark", "text")
    ]
    expected = []
    for doc_id, text in sorted(
        read_parquet_rows(medium_tables, "documents", "doc_id", "text")
    ):
        doc_shingles = shingles(text)
        n_items = sum(weighted_containment(item, doc_shingles) >= 0.8 for item in items)
        expected.append((doc_id, n_items > 0, n_items))
    assert any(contaminated for _, contaminated, _ in expected)
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, medium_tables),
            "doc_id",
            "contaminated",
            "n_items",
        )
        == expected
    )
