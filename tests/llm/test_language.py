import math

import numpy as np
import pytest

from strikebook.llm import queries
from strikebook.llm.language import (
    identify_languages,
    compute_kernel_matrix,
    extract_ngram_presence,
    train_language_model,
)
from tests.frames import make_df, records, stored, collect_sorted_rows
from tests.llm.corpus import LANGUAGES, TextGenerator, documents

DOCS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    generators = {language: TextGenerator(language) for language in LANGUAGES}
    rows = [
        (None, generator.prose(length), language)
        for language, generator in generators.items()
        for length in range(2, 120)
    ]
    invalid_rows = [(1, None, "aa"), (2, "123", "zz"), (3, "kalomi", None)]
    return train_language_model(
        make_df(spark, DOCS_SCHEMA, rows + rows[:1] * 300 + invalid_rows),
        per_language=80,
        landmarks=64,
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["abracadabra", "cadaver"]
    padded = [f" {text} " for text in texts]
    left_ngrams, right_ngrams = (
        {text[i : i + n] for n in range(1, 6) for i in range(len(text) - n + 1)}
        for text in padded
    )
    bitsets = np.array(
        [np.packbits(extract_ngram_presence(text.upper().encode())) for text in texts]
    ).view(np.uint64)
    similarity = len(left_ngrams & right_ngrams) / math.sqrt(
        len(left_ngrams) * len(right_ngrams)
    )
    assert compute_kernel_matrix(bitsets, bitsets) == pytest.approx(
        np.array([[1, similarity], [similarity, 1]])
    )


def test_identifies_short_unseen_texts(spark, model):
    rows = [
        (seed, TextGenerator(language, seed).prose(6), language)
        for language in LANGUAGES
        for seed in range(1, 26)
    ]
    predictions = collect_sorted_rows(
        identify_languages(make_df(spark, DOCS_SCHEMA, rows), model).select(
            "lang", "lang_pred", "score"
        )
    )
    assert sum(lang == predicted for lang, predicted, _ in predictions) >= 97
    assert all(0.25 <= score <= 1 for _, _, score in predictions)


def test_long_text_is_not_truncated(spark, model):
    text = "ka " * 100_000 + TextGenerator("bb", 1).prose(200)
    assert (
        identify_languages(documents(spark, [text]), model).first()["lang_pred"] == "bb"
    )


def test_texts_without_letters_are_undetermined_and_conflicting_columns_are_replaced(
    spark, model
):
    rows = [(text, "old") for text in (None, "", "", " 12 ?! ", "\U0001f600   ½")]
    predictions = identify_languages(
        make_df(spark, "text string, score string", rows), model
    )
    assert collect_sorted_rows(predictions.drop("text")) == [("und", 0.0)] * len(rows)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = make_df(spark, DOCS_SCHEMA, [])
    empty_model = train_language_model(empty_df)
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["word"]), empty_model)
    ) == [(0, "word", "und", 0.0)]
    assert identify_languages(empty_df, empty_model).collect() == []


def test_identifies_held_out_sample_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in stored(sample_dir, "documents")
    }
    rows = records(queries.document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert (
        len(rows) == len(true_labels)
        and len(is_correct) > 100
        and np.mean(is_correct) >= 0.98
    )
