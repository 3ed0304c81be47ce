"""Language identification using a string kernel and one-versus-rest kernel ridge regression.

The blended-spectrum presence kernel of two texts is the number of character n-grams (lengths 1 to 5) they share,
divided by the geometric mean of their distinct n-gram counts. The Nyström method restricts the regression to
kernel values against a few landmark texts. Since the kernel is an inner product of presence vectors, the landmarks
and their coefficients reduce to one weight matrix, and a batch of texts is scored with one matrix multiplication.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, create_map, lit, xxhash64

from strikebook.llm.batches import with_batch_columns, sum_over_batches, encode_utf8
from strikebook.operators.ranking import get_top_n_per_group
from strikebook.workspace import spill

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 5
_FEATURE_BITS = 16
_CHARACTERS_PER_BATCH = 2**16
_MAX_LANGUAGES = 256
_VECTORS_PER_BATCH = 64
# A much longer segment would contain nearly every hashed n-gram, regardless of language.
_SEGMENT_BYTES = 2**14
# A prime close to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


class LanguageModel(NamedTuple):
    """Sorted `languages` and a `weights` matrix with one row per hashed n-gram and one column per language."""

    languages: list[str]
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    per_language: int = 2_000,
    landmarks: int = 512,
    ridge: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, sampling at most `per_language` distinct texts per language.

    The sample and the `landmarks`, split evenly across languages, are selected by a hash of the text and `seed`. Rows
    with a null language or no letters are ignored; if no rows remain, the model has no languages.
    """
    sample_df, languages = _sample_training_texts(docs, per_language, seed)
    weights = np.zeros((2**_FEATURE_BITS, len(languages)), np.float32)
    if not languages:
        return LanguageModel(languages, weights)
    landmarks_df = sample_df.filter(
        col("place") <= max(1, landmarks // len(languages))
    ).select("lang", "place", "bits")
    landmark_bits = _to_bit_matrix([row.bits for row in sorted(landmarks_df.collect())])

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        similarities = compute_kernel_matrix(
            _to_bit_matrix(batch["bits"].to_pylist()), landmark_bits
        )
        targets = np.array(batch["lang"].to_pylist(), object)[:, None] == np.array(
            languages, object
        )
        return similarities.T @ np.hstack([similarities, targets])

    gram, moments = np.hsplit(
        sum_over_batches(
            sample_df,
            build_normal_equations,
            (len(landmark_bits), len(landmark_bits) + len(languages)),
        ),
        [len(landmark_bits)],
    )
    coefficients = np.linalg.lstsq(
        gram + ridge * compute_kernel_matrix(landmark_bits, landmark_bits),
        moments,
        rcond=1e-10,
    )[0]
    coefficients /= _compute_norms(landmark_bits)[:, None]
    for start in range(0, len(landmark_bits), _VECTORS_PER_BATCH):
        batch_slice = slice(start, start + _VECTORS_PER_BATCH)
        weights += np.unpackbits(
            landmark_bits[batch_slice].view(np.uint8), axis=1
        ).T @ coefficients[batch_slice].astype(np.float32)
    return LanguageModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full `text` as `lang_pred`, and its share of the total score as `score`.

    Long texts are scored by summing over segments. Ties go to the language that sorts first. A text that is null or
    has no letters gets "und" and 0, as does every text if the model has no languages. Existing columns with these
    names are overwritten. Rows are scored independently, so duplicates are preserved.
    """
    return with_batch_columns(
        docs,
        partial(_predict_languages, model),
        "lang_pred string, score double",
        encode_utf8("text"),
    )


def extract_ngram_presence(text: bytes) -> np.ndarray:
    """Return the hashed n-gram presence vector of the lower-cased text. ASCII non-letters are treated as spaces."""
    letters = text.translate(_ASCII_LETTERS_ONLY).decode(errors="replace").lower()
    code_points = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32)
    presence = np.zeros(2**_FEATURE_BITS, bool)
    for start in range(0, len(code_points), _CHARACTERS_PER_BATCH):
        chunk = code_points[
            start : start + _CHARACTERS_PER_BATCH + _MAX_NGRAM_LENGTH - 1
        ]
        ngram_hashes = np.zeros(len(chunk) + 1, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            ngram_hashes = (ngram_hashes[:-1] ^ chunk[offset:]) * _HASH_MULTIPLIER
            presence[
                (ngram_hashes >> np.uint32(32 - _FEATURE_BITS)).astype(np.intp)
            ] = True
    return presence


def compute_kernel_matrix(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute the kernel matrix between two sets of presence vectors, each packed into 64-bit words."""
    shared_counts = np.array(
        [np.bitwise_count(columns & row).sum(axis=1, dtype=np.uint32) for row in rows]
    )
    return shared_counts.reshape(len(rows), len(columns)) / np.outer(
        _compute_norms(rows), _compute_norms(columns)
    )


def _compute_norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.bitwise_count(rows).sum(axis=1))


def _to_bit_matrix(packed: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint64).reshape(
        -1, 2**_FEATURE_BITS // 64
    )


def _sample_training_texts(
    docs: DataFrame, per_language: int, seed: int
) -> tuple[DataFrame, list[str]]:
    """Return the sample (`lang`, rank as `place`, packed presence `bits`) and its sorted languages."""
    valid_df = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.select(
        "lang", "text", xxhash64(lit(seed), "text").alias("draw")
    )
    keys_df = spill(hashed_df.select("lang", "draw").distinct())
    counts = dict(keys_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect())
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"there are more than {_MAX_LANGUAGES} languages")
    if not counts:
        return keys_df, []
    # Downsample each language to about twice its sample size first, so that no task has to rank a whole language.
    fractions = create_map(
        *(
            lit(value)
            for lang in counts
            for value in (lang, 2 * per_language / counts[lang])
        )
    )
    downsampled_df = keys_df.filter(
        col("draw") / 2.0**64 + 0.5 <= fractions[col("lang")]
    )
    sample_keys_df = broadcast(
        get_top_n_per_group(downsampled_df, ["lang"], ["draw"], per_language)
    )

    def extract_packed_features(texts: Sequence[bytes]) -> list[list[bytes]]:
        return [[np.packbits(extract_ngram_presence(text)).tobytes() for text in texts]]

    texts = (
        hashed_df.join(sample_keys_df, ["lang", "draw"])
        .select("lang", "place", "text")
        .distinct()
    )
    return spill(
        with_batch_columns(
            texts, extract_packed_features, "bits binary", encode_utf8("text")
        ).drop("text")
    ), sorted(counts)


def _predict_languages(
    model: LanguageModel, texts: Sequence[bytes]
) -> tuple[Sequence[str], np.ndarray]:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    valid_rows = [
        row
        for row, text in enumerate(texts)
        if any(map(str.isalpha, text.decode(errors="replace")))
    ]
    if valid_rows and model.languages:
        margins = _compute_decision_scores(
            model.weights, [texts[row] for row in valid_rows]
        )
        clipped_margins = np.maximum(margins, np.finfo(np.float32).tiny)
        predictions[valid_rows] = np.array(model.languages, object)[
            margins.argmax(axis=1)
        ]
        scores[valid_rows] = clipped_margins.max(axis=1) / clipped_margins.sum(axis=1)
    return predictions, scores


def _compute_decision_scores(weights: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
    """Compute the regression output for each text and language, up to a per-text scale factor."""
    segments = [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(0, len(text), _SEGMENT_BYTES)
    ]
    # Segments overlap by the maximum byte length of an n-gram.
    window_bytes = _SEGMENT_BYTES + 4 * _MAX_NGRAM_LENGTH
    margins = np.zeros((len(texts), weights.shape[1]))
    for batch_start in range(0, len(segments), _VECTORS_PER_BATCH):
        batch = segments[batch_start : batch_start + _VECTORS_PER_BATCH]
        vectors = np.array(
            [
                extract_ngram_presence(texts[row][start : start + window_bytes])
                for row, start in batch
            ],
            np.float32,
        )
        np.add.at(margins, [row for row, _ in batch], vectors @ weights)
    return margins
