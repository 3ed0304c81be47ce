import zlib

import numpy as np
import pytest

from strikebook.llm import queries
from strikebook.llm.hashing import SpanHasher
from strikebook.llm.quality import (
    TrainingConfig,
    features,
    score_quality,
    train_quality_model,
)
from tests.frames import make_df, records, stored, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents

LABELS_SCHEMA = "doc_id bigint, quality int"
SHARDED_TRAINING = TrainingConfig(max_examples=300, shard_examples=100)


def make_labelled_docs(language, count):
    """Generate (text, label) pairs: prose labelled 1, with every third text corrupted in one of three ways and labelled 0."""
    generator = TextGenerator(language)
    corruptions = [
        lambda words: "!! ".join(words).upper(),
        " | ".join,
        lambda words: " ".join(words[:1] * len(words)),
    ]
    lengths = (generator.random.randint(20, 200) for _ in range(count))
    return [
        (
            (generator.prose(length), 1)
            if i % 3
            else (corruptions[i // 3 % 3](generator.words(length)), 0)
        )
        for i, length in enumerate(lengths)
    ]


@pytest.fixture(scope="module")
def examples(spark):
    texts, labels = zip(*make_labelled_docs("aa", 400))
    return documents(spark, texts), make_df(spark, LABELS_SCHEMA, enumerate(labels))


@pytest.fixture(scope="module")
def weights(examples):
    return train_quality_model(*examples, SHARDED_TRAINING)


def test_model_generalizes_to_another_language(spark, weights):
    texts, labels = zip(*make_labelled_docs("bb", 150))
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(documents(spark, texts), weights).drop("text")
        )
    ]
    assert np.mean((np.array(scores) >= 0.5) == labels) >= 0.97
    assert 0 < np.count_nonzero(weights) < 5000


def test_training_ignores_row_order_duplicates_and_invalid_labels(
    spark, examples, weights
):
    docs, labels = examples
    noisy_labels = labels.union(labels).union(
        make_df(spark, LABELS_SCHEMA, [(None, 1), (3, None), (4, 7)])
    )
    assert (
        train_quality_model(
            docs.union(docs).repartition(7),
            noisy_labels.repartition(3),
            SHARDED_TRAINING,
        )
        == weights
    ).all()


def test_byte_limit_splits_long_examples_into_more_shards(examples):
    total_bytes = sum(
        len(text.encode()) for _, text in collect_sorted_rows(examples[0])
    )
    byte_sharded_weights = train_quality_model(
        *examples, TrainingConfig(shard_bytes=total_bytes // 4 + 1, epochs=1)
    )
    assert (
        byte_sharded_weights
        == train_quality_model(*examples, TrainingConfig(shard_examples=100, epochs=1))
    ).all()


def test_features_are_independent_of_batching():
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, "same", "same, and more.\n"]
    ]
    offsets, columns, values = features(texts, SpanHasher())
    for text, start, end in zip(texts, offsets, offsets[1:]):
        unbatched = features([text], SpanHasher())
        assert np.array_equal(unbatched.columns, columns[start:end]) and np.array_equal(
            unbatched.values, values[start:end]
        )


def test_scores_edge_case_texts_and_does_not_truncate_long_text(spark, weights):
    texts = [*EDGE_CASE_TEXTS, TextGenerator().prose(5_000) + " BUY!!" * 200_000]
    docs = make_df(
        spark,
        "doc_id bigint, text string, score string",
        [(*row, "old") for row in enumerate(texts)],
    )
    scores = [
        score
        for _, score in collect_sorted_rows(score_quality(docs, weights).drop("text"))
    ]
    assert (
        scores[0] == scores[1]
        and all(0 <= score <= 1 for score in scores)
        and scores[-1] < 0.3
    )


def test_model_trained_on_empty_input_scores_one_half(spark):
    untrained_weights = train_quality_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted_rows(
        score_quality(documents(spark, ["any"]), untrained_weights)
    ) == [(0, "any", 0.5)]
    assert score_quality(documents(spark, []), untrained_weights).collect() == []


def test_classifies_held_out_sample_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in stored(sample_dir, "labels")
    }
    rows = records(queries.quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) >= 0.9
