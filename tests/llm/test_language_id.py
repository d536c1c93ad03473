"""Tests for language identification accuracy and calibration on held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyqueue.llm.language_id import (
    TrainingConfig,
    _sample_examples,
    drop_rejected,
    fit_language_classifier,
    predict_language,
)
from skyqueue.llm.queries import document_languages
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_parquet_rows,
    with_conflicting_columns,
)

# Synthetic languages. The first two share most of their syllables.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si",
    "bb": "ka lo mi nu pe ra zé",
    "cc": "жа ко ли му",
}


def make_labelled_texts(
    rng: random.Random,
    counts_by_lang: dict[str, int],
    word_count_range: tuple[int, int],
) -> list[tuple[str, str]]:
    languages = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        (
            " ".join(
                generate_words(rng, rng.randint(*word_count_range), SYLLABLES[lang])
            ),
            lang,
        )
        for lang in languages
    ]


@pytest.fixture(scope="module")
def training(spark):
    rows = make_labelled_texts(
        random.Random(16), {"aa": 1500, "bb": 1500, "cc": 100}, (1, 40)
    )
    return spark.createDataFrame(
        [*rows, (None, "aa"), ("123", "dd"), ("no label", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_classifier(training)


def test_predictions_are_accurate_and_calibrated_on_long_and_short_texts(model):
    assert model.languages == ("aa", "bb", "cc")
    for word_count_range, min_accuracy in (((20, 40), 0.99), ((1, 2), 0.7)):
        texts, languages = zip(
            *make_labelled_texts(
                random.Random(17), dict.fromkeys(SYLLABLES, 500), word_count_range
            )
        )
        predictions = model.predict(texts, 0.5)
        accuracy = np.mean(np.array(predictions.field("lang_pred")) == languages)
        assert accuracy >= min_accuracy and np.mean(
            predictions.field("score")
        ) == pytest.approx(accuracy, abs=0.08)


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    long_text = " ".join(generate_words(random.Random(18), 300_000, SYLLABLES["bb"]))
    rows = [(1, None), (2, ""), (3, "12 345 !?"), (4, "完全不同的语言和文字")]
    rows += [(None, "Жако ЛИМУ"), (6, long_text), (6, long_text)]
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_rows(drop_rejected(docs, model)) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in rows[4:]
    ]


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    predictions_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", predict_language(model)
    )
    for text, (_, result) in zip(
        EDGE_CASE_TEXTS, collect_sorted_rows(predictions_df), strict=True
    ):
        assert (result["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= result["score"] <= 1


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    rng = random.Random(19)
    text = " ".join(
        generate_words(rng, 3000, SYLLABLES["cc"])
        + generate_words(rng, 30_000, SYLLABLES["aa"])
    )
    single_prediction = model.predict([text], 0.5)[0].as_py()
    batched_prediction = model.predict(["жа", "", text, "zé"], 0.5)[2].as_py()
    assert single_prediction[
        "lang_pred"
    ] == "aa" and single_prediction == pytest.approx(batched_prediction)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(training):
    sample = _sample_examples(training, 200)
    assert sample.num_rows <= 200 and all(
        30 <= sample["lang"].to_pylist().count(lang) <= 70 for lang in SYLLABLES
    )
    assert sample.equals(_sample_examples(training.repartition(5), 200))


def test_model_trained_without_labels_rejects_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "words"), (2, "?")]).withColumn("lang", lit(None))
    assert collect_sorted_rows(
        drop_rejected(docs, fit_language_classifier(docs, TrainingConfig(steps=10))),
        "doc_id",
    ) == [(1,)]


def test_held_out_accuracy_on_stored_documents(spark, medium_tables):
    true_labels = dict(read_parquet_rows(medium_tables, "documents", "doc_id", "lang"))
    held_out = document_languages(spark, medium_tables).filter("held_out").collect()
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id] and not row.rejected
                for row in held_out
            ]
        )
        >= 0.97
    )
