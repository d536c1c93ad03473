"""Tests for suffix-array deduplication against a brute-force reference that stores every window in a set."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import lit, monotonically_increasing_id, struct

from skyqueue.errors import ConfigurationError
from skyqueue.llm.queries import repeated_passages
from skyqueue.llm.repeat_index import RepeatIndex
from skyqueue.llm.repeat_steps import MatchConfig, partition_into_chunks
from skyqueue.llm.repeats import find_repeats, remove_repeats
from skyqueue.llm.suffix_arrays import TieredSuffixIndex
from skyqueue.runtime import materialize
from tests.builders import collect_sorted_rows, stopped_while_writing
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    read_parquet_rows,
    with_conflicting_columns,
)


def brute_force_repeats(rows: list[tuple], window_size: int = 100) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                repeat_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        runs = [
            [*offsets]
            for is_repeat, offsets in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeat
        ]
        retained_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        results.append(
            (
                doc_id,
                len(data),
                [{"start": run[0], "end": run[-1] + 1} for run in runs],
                retained_bytes,
            )
        )
    return results


def make_overlapping_corpus() -> list[tuple]:
    rng = random.Random(5)
    passage = generate_words(rng, 120, "ka lö mi nü 星 ra si")
    line = " ".join(generate_words(rng, 9))
    unique = "".join(rng.choices("abcdefgh", k=400))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(
                generate_words(rng, 20)
                + apply_random_edits(rng, passage, rng.randrange(5))
                + generate_words(rng, 9)
            )
            for _ in range(40)
        ),
        *(
            f"{' '.join(generate_words(rng, 12, 'a b'))}\n{line}\n{' '.join(generate_words(rng, 12, 'a b'))}"
            for _ in range(80)
        ),
        *[" ".join(generate_words(rng, 40))] * 30,
        *(
            unique,
            unique[:99],
            unique[100:200],
            unique[250:300],
            unique[300:350],
            unique[299:],
        ),
        *(
            "x" * 100,
            "x" * 70_000,
            "ab" * 300,
            "\0" * 101 + "z",
            "".join(rng.choices("ab", [60, 1], k=3000)),
        ),
    ]
    return list(zip(rng.sample(range(-1000, 2**62), len(texts)), texts))


def test_tiered_index_stays_sorted_and_compacted_and_reports_all_repeats():
    rng = np.random.default_rng(6)
    index = TieredSuffixIndex(12)
    seen = set()
    for _ in range(60):
        text = rng.integers(0, 2, 200, np.uint8) * 255
        windows = [text[start : start + 12].tobytes() for start in range(189)]
        expected = [
            start
            for start, window in enumerate(windows)
            if window in seen or window in windows[:start]
        ]
        assert index.add(text, np.arange(189)).tolist() == expected
        seen.update(windows)
        size_classes = [level.size_class for level in index.levels]
        assert size_classes == sorted(set(size_classes), reverse=True)
    windows_by_level = [
        [level.text[start : start + 12].tobytes() for start in level.suffixes]
        for level in index.levels
    ]
    assert all(windows == sorted(windows) for windows in windows_by_level)
    assert sorted(
        window for windows in windows_by_level for window in windows
    ) == sorted(seen)


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(
            chunk_bytes=9000, shard_bytes=20_000, batch_windows=100, crowded_anchor=6
        ),
        MatchConfig(
            min_bytes=31, chunk_bytes=30_000, shard_bytes=9000, crowded_anchor=20
        ),
    ],
    ids=["defaults", "tiny_tasks", "short_windows"],
)
def test_repeats_match_brute_force(spark, as_on_a_cluster, matching):
    rows = make_overlapping_corpus()
    assert collect_sorted_rows(
        find_repeats(documents(spark, rows), matching)
    ) == brute_force_repeats(rows, matching.min_bytes)


def test_incremental_batches_match_brute_force_after_interrupted_write_and_rerun(
    spark, tmp_path
):
    rows = sorted(make_overlapping_corpus())
    default_config = MatchConfig(
        shard_bytes=30_000, batch_windows=500, crowded_anchor=25
    )
    index = RepeatIndex(str(tmp_path / "index"), capacity_bytes=150_000)
    batch_size = len(rows) // 4 + 1

    def process_batch(
        batch_id: int, config: MatchConfig = default_config
    ) -> list[tuple]:
        docs_df = documents(
            spark, rows[batch_id * batch_size : (batch_id + 1) * batch_size]
        )
        return collect_sorted_rows(
            find_repeats(docs_df, config, index.search(f"week{batch_id}"))
        )

    actual = process_batch(0)
    with stopped_while_writing("index"):
        process_batch(1)
    actual += process_batch(1) + process_batch(2) + process_batch(3)
    assert (
        actual == brute_force_repeats(rows)
        and process_batch(1) == actual[batch_size : 2 * batch_size]
    )
    with pytest.raises(ConfigurationError):
        process_batch(4, MatchConfig(min_bytes=50))


def test_repeated_passages_query_matches_brute_force_and_shuffles_documents_once(
    spark, small_tables, capsys
):
    result_df = repeated_passages(spark, small_tables)
    assert sorted(map(tuple, result_df.collect())) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(
            read_parquet_rows(small_tables, "documents", "doc_id", "text")
        )
    ]
    result_df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("FileScan") == 1


def test_remove_repeats_preserves_valid_utf8_extra_columns_and_edge_case_rows(spark):
    passage = " ".join(generate_words(random.Random(7), 40))
    rows = [
        (1, f"ä{passage}é"),
        (1, f"ä{passage}é"),
        (2, f"xĤ{passage}èy"),
        (3, passage),
        (None, f"{passage}!"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (4, None), (5, "")])
    ).withColumn("n_chars", lit(-1))
    deduplicated_df = remove_repeats(docs_df)
    assert (
        deduplicated_df.dtypes == docs_df.dtypes
        and deduplicated_df.first()[2:-1] == CONFLICTING_COLUMN_NAMES
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_chars") == [
        (None, "!", 1),
        *[(1, f"ä{passage}é", -1)] * 2,
        (2, "xy", 2),
        (4, None, -1),
        (5, "", -1),
    ]


def test_preserves_nested_and_temporal_columns(spark):
    docs_df = documents(spark, [(1, "short")]).selectExpr(
        "*",
        "timestamp_micros(7) AS seen",
        "map('a', array(1.5)) AS tags",
        "struct(DATE '2025-01-02' AS day) AS meta",
    )
    assert collect_sorted_rows(remove_repeats(docs_df)) == collect_sorted_rows(docs_df)


def test_rejects_windows_shorter_than_anchor(spark):
    with pytest.raises(ConfigurationError):
        find_repeats(documents(spark, []), MatchConfig(min_bytes=10))


def test_duplicate_rows_and_empty_texts_do_not_skew_chunks(spark, as_on_a_cluster):
    first, second = (
        " ".join(generate_words(random.Random(seed), 40)) for seed in (31, 32)
    )
    empty_rows = [(doc_id, "") for doc_id in range(10, 1010)]
    docs_df = documents(
        spark,
        [
            (1, first),
            *[(2, f"{second}#{first}")] * 500,
            (3, second),
            *[(None, None)] * 500,
            *empty_rows,
        ],
    )
    config = MatchConfig(chunk_bytes=4096)
    chunks = partition_into_chunks(docs_df, struct("doc_id"), config)
    assert chunks.rows.groupBy("chunk").count().filter("count > 64").isEmpty()
    actual = remove_repeats(
        materialize(docs_df.withColumn("copy", monotonically_increasing_id())), config
    ).collect()
    expected = [
        (1, first),
        *[(2, f"{second}#")] * 500,
        *[(None, None)] * 500,
        *empty_rows,
    ]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert len({row.copy for row in actual}) == len(expected)
