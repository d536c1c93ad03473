"""Merkle trees for document change detection: equal roots mean equal texts, and differing subtrees locate edits.

The root hashes a text's sections, each section hashes its paragraphs, and each paragraph (one line) hashes its
sentences. A section ends at a blank line or at a boundary chosen by the paragraph's digest (content-defined
chunking), so an edit leaves the digests of all other subtrees unchanged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from hashlib import blake2b
from itertools import accumulate, chain, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from skyqueue.llm.columns import map_texts
from skyqueue.operators.skew import first_per_key

_DIGEST_BYTES = 16
_PARAGRAPHS_PER_SECTION = 8
_TREES_PER_STEP = 256

# A sentence ends after its terminal punctuation and trailing spaces, or at the end of the line. Long sentences are split
# into chunks, each ending with the word containing its 48th character, so edits can be located even without punctuation.
_SENTENCE = re.compile(
    r"[^.!?。！？\n]{1,48}[^.!?。！？\n ]{0,32}[.!?。！？]* *\n?|[.!?。！？]+ *\n?|\n"
)
_PARAGRAPH = re.compile(r"[^\n]*\n|[^\n]+")

# Each level stores its nodes' concatenated digests and their sizes (number of children, or code points for a sentence).
_LEVELS = ("sections", "paragraphs", "sentences")
_LEVEL_TYPE = pa.struct({"digests": pa.binary(), "sizes": pa.list_(pa.int32())})
_TREE_TYPE = pa.struct({"root": pa.string(), **dict.fromkeys(_LEVELS, _LEVEL_TYPE)})
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_COMPARISON_TYPE = pa.struct(
    {
        "equal": pa.bool_(),
        "likeness": pa.float64(),
        "removed": _SPANS_TYPE,
        "added": _SPANS_TYPE,
    }
)

Spans = list[tuple[int, int]]


def _hash_children(node_type: bytes, child_digests: Sequence[bytes]) -> bytes:
    return blake2b(
        b"".join(child_digests), digest_size=_DIGEST_BYTES, person=node_type
    ).digest()


def build_tree(text: str) -> dict:
    sentences = ([], [])
    paragraphs = ([], [])
    sections = ([], [])
    lines, section_size = _PARAGRAPH.findall(text), 0
    for line_number, line in enumerate(lines, 1):
        leaves = _SENTENCE.findall(line)
        digests = [
            blake2b(leaf.encode(), digest_size=_DIGEST_BYTES).digest()
            for leaf in leaves
        ]
        sentences[0].extend(digests)
        sentences[1].extend(map(len, leaves))
        paragraphs[0].append(digest := _hash_children(b"paragraph", digests))
        paragraphs[1].append(len(leaves))
        section_size += 1
        if (
            line.isspace()
            or digest[0] % _PARAGRAPHS_PER_SECTION == 0
            or line_number == len(lines)
        ):
            sections[0].append(
                _hash_children(b"section", paragraphs[0][-section_size:])
            )
            sections[1].append(section_size)
            section_size = 0
    levels = zip(_LEVELS, (sections, paragraphs, sentences))
    tree = {
        name: {"digests": b"".join(digests), "sizes": sizes}
        for name, (digests, sizes) in levels
    }
    return {"root": _hash_children(b"root", sections[0]).hex(), **tree}


def _get_digests(level: dict, spans: Spans) -> list[bytes]:
    """Return the digests of a level's nodes in the given index ranges."""
    digest_bytes = b"".join(
        level["digests"][start * _DIGEST_BYTES : stop * _DIGEST_BYTES]
        for start, stop in spans
    )
    return np.frombuffer(digest_bytes, f"V{_DIGEST_BYTES}").tolist()


def _unmatched_children(
    level: dict, spans: Spans, digests: list[bytes], other_digests: list[bytes]
) -> Spans:
    """Match equal digests one-to-one and return the child ranges of the unmatched nodes."""
    offsets = list(accumulate(level["sizes"], initial=0))
    if set(digests).isdisjoint(other_digests):
        return [(offsets[start], offsets[stop]) for start, stop in spans]
    remaining_counts = Counter(other_digests)
    child_spans = []
    for node, digest in zip(chain.from_iterable(starmap(range, spans)), digests):
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        else:
            start = (
                child_spans.pop()[0]
                if child_spans and child_spans[-1][1] == offsets[node]
                else offsets[node]
            )
            child_spans.append((start, offsets[node + 1]))
    return child_spans


def diff_trees(old: dict, new: dict) -> dict:
    """Diff two trees top-down, descending only into subtrees that have no match in the other tree."""
    if old["root"] == new["root"]:
        return {"equal": True, "likeness": 1.0, "removed": [], "added": []}
    removed, added = (
        [(0, size)] if (size := len(tree["sections"]["sizes"])) else []
        for tree in (old, new)
    )
    for name in _LEVELS:
        old_digests = _get_digests(old[name], removed)
        new_digests = _get_digests(new[name], added)
        removed = _unmatched_children(old[name], removed, old_digests, new_digests)
        added = _unmatched_children(new[name], added, new_digests, old_digests)
    n_changed_chars = sum(end - start for start, end in removed + added)
    similarity = 1 - n_changed_chars / (
        sum(old["sentences"]["sizes"]) + sum(new["sentences"]["sizes"])
    )
    return {"equal": False, "likeness": similarity, "removed": removed, "added": added}


def _unpack_trees(trees: pa.Array) -> list[dict]:
    """Convert Arrow structs to :func:`build_tree` dicts, one field at a time. Nulls become the empty-text tree."""
    trees = trees.fill_null(pa.scalar(build_tree(""), trees.type))
    unpacked = [{"root": root} for root in trees.field("root").to_pylist()]
    for name in _LEVELS:
        digests, sizes = (
            field.to_numpy(zero_copy_only=False)
            for field in trees.field(name).flatten()
        )
        for tree, tree_digests, tree_sizes in zip(unpacked, digests, sizes):
            tree[name] = {"digests": tree_digests, "sizes": tree_sizes.tolist()}
    return unpacked


def merkle_tree(text: Column | str = "text") -> Column:
    """Build a text's Merkle tree as a struct whose ``root`` is a 32-digit hex fingerprint. Null is treated as empty."""
    return map_texts(
        lambda texts: pa.array([*map(build_tree, texts)], _TREE_TYPE),
        from_arrow_type(_TREE_TYPE),
        text,
    )


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Return a struct of ``equal``, ``likeness``, and the spans ``removed`` from the old text and ``added`` to the new.

    Spans are half-open code point ranges covering whole sentences. ``likeness`` is the fraction of both texts covered
    by matching subtrees: 1 for texts that are identical or only reordered, and 0 if they have no sentence in common.
    A null tree is treated as the empty-text tree. The original texts are not required.
    """

    @arrow_udf(from_arrow_type(_COMPARISON_TYPE))
    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        results = []
        for start in range(0, len(old_trees), _TREES_PER_STEP):
            rows = slice(start, start + _TREES_PER_STEP)
            results.append(
                pa.array(
                    [
                        *map(
                            diff_trees,
                            _unpack_trees(old_trees[rows]),
                            _unpack_trees(new_trees[rows]),
                        )
                    ],
                    _COMPARISON_TYPE,
                )
            )
        return pa.concat_arrays(results)

    return compare(old, new)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``tree`` for each (``doc_id``, ``text``) row, regardless of its ID, without a shuffle."""
    return docs.select("doc_id", merkle_tree().alias("tree"))


def changed_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Detect document changes between two snapshots produced by :func:`fingerprint_documents`.

    Returns one row per ID whose root differs: ``doc_id``, ``change`` (``added``, ``removed`` or ``edited``), and
    ``likeness``, ``removed`` and ``added`` as in :func:`compare_trees`. Rows with a null ID cannot be matched and are
    dropped. Each snapshot is deduplicated by ID, keeping the row with the lowest root hash.
    """
    old_trees, new_trees = (
        first_per_key(
            trees.select("doc_id", "tree").dropna(subset="doc_id"),
            ["doc_id"],
            ["tree.root"],
        ).toDF(*columns)
        for trees, columns in ((old, ("doc_id", "old")), (new, ("doc_id", "new")))
    )
    changed_docs = old_trees.join(new_trees, "doc_id", "full").where(
        "NOT old.root <=> new.root"
    )
    change_type = expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'edited' END AS change"
    )
    diffs = changed_docs.select(
        "doc_id", change_type, compare_trees("old", "new").alias("diff")
    )
    return diffs.select(
        "doc_id", "change", "diff.likeness", "diff.removed", "diff.added"
    )
