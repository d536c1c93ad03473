"""Tests for DartMinHash signatures and near-duplicate clustering against a pure-Python pairwise reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from skyqueue.llm import near_duplicates
from skyqueue.llm.dart_minhash import (
    ShingleBags,
    compute_signatures,
    pairwise_similarities,
)
from skyqueue.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from skyqueue.llm.queries import near_duplicates as stored_classes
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


def weights(text: str | None) -> Counter:
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def jaccard_similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def brute_force_classes(rows: list[tuple]) -> list[tuple]:
    bags, clusters = {doc_id: weights(text) for doc_id, text in rows}, {
        doc_id: {doc_id} for doc_id, _ in rows
    }
    for left, right in combinations(bags, 2):
        if (
            clusters[left] is not clusters[right]
            and jaccard_similarity(bags[left], bags[right]) >= 0.8 - 1e-9
        ):
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return sorted(
        (doc_id, min(members), len(members), doc_id != min(members))
        for doc_id, members in clusters.items()
    )


def test_similarities_are_exact_and_signatures_estimate_jaccard():
    rng = random.Random(1)
    base = generate_words(rng, 300)
    variants = [
        base,
        apply_random_edits(rng, base, 4),
        apply_random_edits(rng, base, 30),
        base + base[:40] * 9,
        base * 50,
    ]
    texts = [" ".join(words) for words in (*variants, base[:6], base[:3], [])]
    expected = np.array(
        [
            [jaccard_similarity(weights(left), weights(right)) for right in texts]
            for left in texts
        ]
    )
    bags = ShingleBags(texts, 5)
    np.testing.assert_allclose(pairwise_similarities(bags), expected, atol=1e-12)
    signatures = compute_signatures(bags, 4000)
    np.testing.assert_allclose(
        (signatures[:, None] == signatures).mean(axis=2), expected, atol=0.03
    )
    assert (compute_signatures(ShingleBags(texts[3:4], 5), 4000) == signatures[3]).all()


@pytest.mark.parametrize("block_texts", [512, 6], ids=["one_block", "many_blocks"])
def test_clusters_match_brute_force(spark, as_on_a_cluster, block_texts):
    rng = random.Random(2)
    base = generate_words(rng, 150)
    passage = generate_words(rng, 100)
    chain = [generate_words(rng, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    variants = [apply_random_edits(rng, base, rng.randint(0, 7)) for _ in range(80)]
    threshold_cases = [words := generate_words(rng, 44), words[:36], words[:29]]
    texts = [
        *chain,
        *variants,
        *(apply_random_edits(rng, words, 2) for words in variants[:30]),
        *(passage + generate_words(rng, rng.randint(8, 40)) for _ in range(60)),
        *threshold_cases,
        *[generate_words(rng, 30)] * 40,
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), map(" ".join, texts)))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), NearDedupConfig(block_texts=block_texts)
    )
    assert collect_sorted_rows(clusters_df) == brute_force_classes(rows)


def test_texts_sharing_only_a_template_skip_cross_block_comparison(spark, monkeypatch):
    rng = random.Random(3)
    link_tiles = near_duplicates._link_tiles
    tile_row_counts = []

    def link_tiles_spy(tiles_df, config):
        tile_row_counts.append(tiles_df.count())
        return link_tiles(tiles_df, config)

    monkeypatch.setattr(near_duplicates, "_link_tiles", link_tiles_spy)
    template = generate_words(rng, 104)
    rows = [
        (doc_id, " ".join([*template, str(doc_id), *generate_words(rng, 17)]))
        for doc_id in range(600)
    ]
    assert (
        cluster_near_duplicates(documents(spark, rows), NearDedupConfig(block_texts=50))
        .filter("is_duplicate")
        .isEmpty()
    )
    assert tile_row_counts[0] >= 600 and tile_row_counts[1] == 0


def test_near_duplicates_query_matches_brute_force(spark, small_tables):
    expected = brute_force_classes(
        read_parquet_rows(small_tables, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(stored_classes(spark, small_tables)) == expected


def test_keeps_exactly_one_row_per_cluster_for_edge_case_rows(spark):
    rng = random.Random(4)
    first, second, third = (
        " ".join(generate_words(rng, size)) for size in (200_000, 60, 60)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, first),
        (21, first + " more"),
        (22, second),
        (22, second),
        (22, third),
    ]
    rows += [(None, second.upper()), (None, "no id"), (None, "no id")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    expected = [
        (None, "no id"),
        (0, None),
        *list(enumerate(EDGE_CASE_TEXTS))[4:],
        (20, first),
        (22, second),
        (22, third),
    ]
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        expected
    )
