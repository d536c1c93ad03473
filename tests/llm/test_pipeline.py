"""End-to-end test of the corpus pipeline, plus empty-table tests for every built-in query."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyarrow import parquet

import corpus_pipeline
from skyqueue.llm import queries
from skyqueue.llm.vocabulary import load_vocabulary
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    apply_random_edits,
    generate_words,
)


@pytest.fixture(scope="module")
def empty_tables(small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark"):
        parquet.write_table(
            parquet.read_table(f"{small_tables}/{name}.parquet")[:0],
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(26)
    clean_texts = {
        doc_id: " ".join(generate_words(rng, 150)) for doc_id in range(10, 50)
    }
    benchmark_text = " ".join(generate_words(rng, 30))
    unique_text = " ".join(generate_words(rng, 200))
    rows = [
        *clean_texts.items(),
        *[(1, None), (2, ""), (3, "12 345"), (4, "完全不同的语言和文字")],
        *[
            (10, clean_texts[10]),
            (50, clean_texts[11]),
            (51, " ".join(apply_random_edits(rng, clean_texts[12].split(), 1))),
        ],
        (52, f"{unique_text}#{clean_texts[13][100:400]}#"),
        (53, f"{' '.join(generate_words(rng, 100))} {benchmark_text}"),
        (None, clean_texts[14][::-1]),
    ]
    table = pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": None if doc_id == 4 else "xx",
                **dict.fromkeys(CONFLICTING_COLUMN_NAMES, 0),
            }
            for doc_id, text in rows
        ]
    )
    parquet.write_table(table, tmp_path / "documents.parquet")
    parquet.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    tokenizer = load_vocabulary().processor()
    expected_docs = [
        (None, clean_texts[14][::-1]),
        *clean_texts.items(),
        (52, f"{unique_text}##"),
    ]
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == [
        (
            doc_id,
            ids := tokenizer.encode(text, add_eos=True),
            len(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in expected_docs
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.piece_round_trip,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.lattice_likelihoods,
        queries.benchmark_contamination,
        queries.document_languages,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
