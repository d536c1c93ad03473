"""Tests for Merkle fingerprint equality and tree diffs."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from skyqueue.llm.merkle import (
    build_tree,
    changed_documents,
    diff_trees,
    fingerprint_documents,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

TEXT_STRATEGY = st.text("ab.! \n。星", max_size=25)


def count_chars_outside_spans(text: str, spans: list[tuple]) -> Counter:
    return Counter(text) - Counter("".join(text[start:end] for start, end in spans))


@settings(deadline=None, max_examples=500)
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_diff_detects_equality_and_char_counts_match_outside_edits(
    prefix, old_suffix, new_suffix
):
    old_text = prefix + old_suffix
    new_text = prefix + new_suffix
    assert sum(build_tree(old_text)["sentences"]["sizes"]) == len(old_text)
    diff = diff_trees(build_tree(old_text), build_tree(new_text))
    assert diff["equal"] == (old_text == new_text) and 0 <= diff["likeness"] <= 1
    assert count_chars_outside_spans(
        old_text, diff["removed"]
    ) == count_chars_outside_spans(new_text, diff["added"])


def test_insertion_changes_only_its_subtree():
    rng = random.Random(23)
    paragraphs = [
        ". ".join(" ".join(generate_words(rng, 6)) for _ in range(3)) + ".\n"
        for _ in range(200)
    ]
    head = "".join(paragraphs[:90])
    tail = "".join(paragraphs[90:])
    old_tree = build_tree(head + tail)
    new_tree = build_tree(f"{head}A new sentence. {tail}")
    diff = diff_trees(old_tree, new_tree)
    assert (diff["removed"], diff["added"]) == ([], [(len(head), len(head) + 16)])
    digests = old_tree["sections"]["digests"]
    changed_offsets = [
        offset
        for offset in range(0, len(digests), 16)
        if digests[offset : offset + 16] not in new_tree["sections"]["digests"]
    ]
    assert len(old_tree["sections"]["sizes"]) > 10 and len(changed_offsets) in (1, 2)


def test_root_hashes_of_edge_case_rows_match_locally_built_trees(spark):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, "One line. Two.\n" * 200_000]),
        (99, "twice"),
        (99, "twice"),
    ]
    trees_df = fingerprint_documents(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_rows(trees_df, "doc_id", "tree.root") == [
        (doc_id, build_tree(text or "")["root"]) for doc_id, text in rows
    ]


def test_detects_changes_between_crawls_from_persisted_trees(spark, tmp_path):
    before = [
        (1, "Same."),
        (2, "Kept. Old.\nEnd"),
        (3, "Gone."),
        (3, "Gone."),
        (None, "?"),
    ]
    after = [(1, "Same."), (2, "Kept. Newer.\nEnd"), (4, None)]
    fingerprint_documents(documents(spark, before)).write.parquet(
        str(tmp_path / "trees")
    )
    old_trees_df = spark.read.parquet(str(tmp_path / "trees"))
    assert collect_sorted_rows(
        changed_documents(old_trees_df, fingerprint_documents(documents(spark, after)))
    ) == [
        (2, "edited", 0.6, [{"start": 6, "end": 11}], [{"start": 6, "end": 13}]),
        (3, "removed", 0.0, [{"start": 0, "end": 5}], []),
        (4, "added", 1.0, [], []),
    ]
