"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

The features are n-grams of word and punctuation tokens, plus n-grams of their word shapes: case, length, and whether
a token repeats one of the previous two. Shapes generalise to words and languages absent from the training data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, length, lit, pmod, xxhash64

from strikebook.llm.batches import (
    with_batch_columns,
    iter_chunk_slices,
    sum_over_batches,
    encode_utf8,
)
from strikebook.llm.hashing import (
    GOLDEN_RATIO_MULTIPLIER,
    SpanHasher,
    mix_bits,
    top_bits,
)
from strikebook.workspace import spill

_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 2
_BIAS_INDEX = _NUM_FEATURES

_BLANK, _NEWLINE, _MARK, _DIGIT, _UPPER, _LOWER = range(6)
_BYTE_CLASSES = np.full(256, _MARK, np.uint8)
_BYTE_CLASSES[: ord(" ") + 1] = _BLANK
_BYTE_CLASSES[ord("\n")] = _NEWLINE
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = _LOWER
_MAX_SHAPE_LENGTH = 7


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, sharding and optimiser settings for the quality model.

    Training uses at most `max_examples` labelled documents, sampled by a hash of their id and `seed`. They are
    partitioned into shards of about `shard_examples`, or fewer if their texts would exceed `shard_bytes`. In each of
    the `epochs`, every shard starts from the shared state and makes `passes` over its examples, and the resulting
    states are averaged. `alpha`, `beta`, `l1` and `l2` are the FTRL hyperparameters.
    """

    max_examples: int = 50_000
    shard_examples: int = 2_000
    shard_bytes: int = 2**24
    epochs: int = 2
    passes: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 0


class SparseFeatures(NamedTuple):
    """Feature vectors in CSR format: text i occupies `bounds[i]:bounds[i + 1]` of `columns` and `values`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Train a binary `quality` classifier on the `text` of the labelled documents and return its weights.

    Labels other than 0 and 1, including null, are ignored. Duplicate documents and labels yield a single example, and
    conflicting labels are averaged. With no examples, all weights are 0 and every text scores 0.5.
    """
    sample = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .withColumn("draw", xxhash64(lit(config.seed), "doc_id"))
        .orderBy("draw")
        .limit(config.max_examples)
    )
    labelled = docs.select("doc_id", encode_utf8("text").alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = spill(labelled.groupBy("draw", "label").agg(F.max("text").alias("text")))
    num_examples, total_bytes = examples.agg(count("*"), F.sum(length("text"))).first()
    num_shards = math.ceil(
        max(
            num_examples / config.shard_examples,
            (total_bytes or 0) / config.shard_bytes,
        )
    )
    state = np.zeros((2, _NUM_FEATURES + 1))

    def sum_states(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            np.frombuffer(serialized.as_py(), np.float32).astype(float)
            for serialized in batch["state"]
        ).reshape(2, -1)

    for _ in range(config.epochs if num_shards else 0):
        sharded = examples.withColumn(
            "shard", pmod("draw", lit(num_shards)).cast("int")
        ).repartitionById(num_shards, "shard")
        shard_states = sharded.groupBy("shard").applyInArrow(
            _make_shard_trainer(config, state), "state binary"
        )
        # Repartition first: training and summing in one task would keep a second Python worker alive on every core.
        state = (
            sum_over_batches(
                shard_states.repartition(math.isqrt(num_shards)),
                sum_states,
                state.shape,
            )
            / num_shards
        )
    return _weights(config, *state).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace the `score` column: the probability that the full `text` has quality 1.

    A null or blank text is scored by the bias term alone. Rows are scored independently, without a shuffle.
    """
    return with_batch_columns(
        docs,
        partial(_predict_scores, weights, SpanHasher()),
        "score double",
        encode_utf8("text"),
    )


def features(texts: Sequence[bytes], hasher: SpanHasher) -> SparseFeatures:
    """Extract hashed n-gram features, using the square root of relative frequency to normalise for text length."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    byte_classes = _BYTE_CLASSES.take(data)
    token_classes = np.minimum(byte_classes, _DIGIT)
    boundaries = np.flatnonzero(token_classes[1:] != token_classes[:-1]) + 1
    is_token = token_classes[boundaries[:-1]] != _BLANK
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    token_counts = np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )
    text_indices = np.repeat(np.arange(len(texts)), token_counts)

    word_hashes = hasher.spans(data, starts, ends)
    is_repeat = np.zeros(len(word_hashes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (word_hashes[lag:] == word_hashes[:-lag]) & (
            text_indices[lag:] == text_indices[:-lag]
        )
    shapes = (
        1
        + is_repeat
        + 2 * byte_classes[starts]
        + 16 * byte_classes[ends - 1]
        + 128 * np.minimum(ends - starts, _MAX_SHAPE_LENGTH)
    )

    keys = []
    for tokens in (
        word_hashes,
        mix_bits(shapes.astype(np.uint64) * GOLDEN_RATIO_MULTIPLIER),
    ):
        ngrams = np.zeros(len(tokens) + 1, np.uint64)
        for offset in range(_MAX_NGRAM_LENGTH):
            ngrams = mix_bits(ngrams[:-1] + tokens[offset:])
            in_same_text = text_indices[offset:] == text_indices[: len(ngrams)]
            keys.append(
                (
                    text_indices[offset:] << _FEATURE_BITS
                    | top_bits(ngrams, _FEATURE_BITS)
                )[in_same_text]
            )
    keys, ngram_counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> _FEATURE_BITS
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseFeatures(
        bounds, keys & (_NUM_FEATURES - 1), np.sqrt(ngram_counts / token_counts[rows])
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _predict_scores(
    weights: np.ndarray, hasher: SpanHasher, texts: Sequence[bytes]
) -> list[np.ndarray]:
    bounds, columns, values = features(texts, hasher)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return [
        _sigmoid(
            np.bincount(rows, weights[columns] * values, len(texts))
            + float(weights[_BIAS_INDEX])
        )
    ]


def _weights(
    config: TrainingConfig, linear_terms: np.ndarray, squared_gradients: np.ndarray
) -> np.ndarray:
    """Compute the regularised FTRL weights from the accumulated linear terms (z) and squared gradients (n)."""
    soft_thresholded = np.sign(linear_terms) * np.maximum(
        np.abs(linear_terms) - config.l1, 0
    )
    return -soft_thresholded / (
        (config.beta + np.sqrt(squared_gradients)) / config.alpha + config.l2
    )


def _make_shard_trainer(config: TrainingConfig, initial_state: np.ndarray):
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        hasher = SpanHasher()
        vectors = []
        texts = shard["text"].combine_chunks()
        for rows in iter_chunk_slices(texts):
            bounds, columns, values = features(texts[rows].to_pylist(), hasher)
            for span in map(slice, bounds[:-1], bounds[1:]):
                vectors.append(
                    (
                        np.append(columns[span], _BIAS_INDEX),
                        np.append(values[span], 1).astype(np.float32),
                    )
                )

        state = initial_state.copy()
        linear_terms, squared_gradients = state
        for (columns, values), label in (
            list(zip(vectors, shard["label"].to_pylist())) * config.passes
        ):
            old_sum_sq = squared_gradients[columns]
            weights = _weights(config, linear_terms[columns], old_sum_sq)
            gradient = (_sigmoid(weights @ values) - label) * values
            squared_gradients[columns] = new_sum_sq = old_sum_sq + gradient**2
            linear_terms[columns] += (
                gradient
                - weights * (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / config.alpha
            )
        return pa.table({"state": [state.astype(np.float32).tobytes()]})

    return train_shard
