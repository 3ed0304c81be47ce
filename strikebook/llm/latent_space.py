"""TF-IDF passage vectors over a fixed vocabulary, projected to a latent space by a distributed randomised SVD.

Each text is split into strides of 16 words, and each pair of adjacent strides forms a passage. Words are deduplicated
within a stride, so that a run of one repeated word carries no more weight than normal prose.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strikebook.llm.batches import iter_chunk_slices, concat_ranges, sum_over_batches
from strikebook.llm.hashing import SpanHasher, mix_bits, top_bits

STRIDE_WORDS = 16
PASSAGE_WORDS = 2 * STRIDE_WORDS

_OVERSAMPLING = 8
_STRIDES_PER_BATCH = 512
_SKETCH_BYTES = 2**21
_ASCII_WORD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_HAN_RANGES = [range(0x3400, 0xA000), range(0xF900, 0xFB00), range(0x20000, 0x40000)]
# Thai, Lao, Tibetan and Burmese; Khmer; kana; half-width kana.
_OTHER_UNSPACED_RANGES = [
    range(0x0E00, 0x10A0),
    range(0x1780, 0x1800),
    range(0x3040, 0x3100),
    range(0xFF66, 0xFFA0),
]
_FULL_WIDTH_RANGE = range(0xFF00, 0xFF66)
_LETTER, _SINGLE, _COMBINING, _PUNCTUATION = range(4)


def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to class: letter, single-character word, combining mark or punctuation."""
    char_classes = np.full(0x110000, _LETTER, np.uint8)
    for script in _HAN_RANGES + _OTHER_UNSPACED_RANGES:
        char_classes[script.start : script.stop] = _SINGLE
    for code_point in chain(*_OTHER_UNSPACED_RANGES, _FULL_WIDTH_RANGE):
        category = unicodedata.category(chr(code_point))[0]
        if category in "MPS":
            char_classes[code_point] = _COMBINING if category == "M" else _PUNCTUATION
    return char_classes


_CHARACTER_CLASSES = _build_character_classes()


def _find_wide_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and class of each 3- or 4-byte character in UTF-8 `data`, which must end in a space."""
    starts = np.flatnonzero(data >= 0xE0)
    lead, second, third, fourth = (
        data[starts + offset].astype(np.int32) for offset in range(4)
    )
    code_points = (lead & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    is_four_byte = lead >= 0xF0
    return (
        starts,
        starts + 3 + is_four_byte,
        _CHARACTER_CLASSES[
            np.where(is_four_byte, code_points << 6 | fourth & 0x3F, code_points)
        ],
    )


def hash_words(
    texts: Sequence[bytes], hasher: SpanHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lower-cased words of all `texts`, and the offsets that delimit each text's hashes.

    In scripts written without spaces, each character and its combining marks count as one word.
    """
    lowered = [text.decode(errors="replace").lower().encode() for text in texts]
    data = np.frombuffer(
        b" ".join([b"", *lowered, b""]).translate(_ASCII_WORD_TABLE), np.uint8
    )
    in_word = data != ord(" ")
    # In UTF-8, Latin-1 punctuation and spaces start with C2; general and CJK ones start with E2 80 and E3 80.
    lead_offsets = np.flatnonzero((data == 0xC2) | (data | 1 == 0xE3))
    separator_starts = lead_offsets[
        (data[lead_offsets] == 0xC2) | (data[lead_offsets + 1] == 0x80)
    ]
    in_word[
        concat_ranges(separator_starts, np.where(data[separator_starts] == 0xC2, 2, 3))
    ] = False
    wide_starts, wide_ends, char_classes = _find_wide_characters(data)
    in_word[
        concat_ranges(
            wide_starts[char_classes == _PUNCTUATION],
            (wide_ends - wide_starts)[char_classes == _PUNCTUATION],
        )
    ] = False
    is_boundary = np.zeros(len(data), bool)
    is_boundary[wide_ends[char_classes != _LETTER]] = is_boundary[
        wide_starts[char_classes == _SINGLE]
    ] = True
    is_boundary[wide_starts[char_classes == _COMBINING]] = False
    split_points = np.flatnonzero(is_boundary[1:] & in_word[1:] & in_word[:-1])
    boundaries = np.concatenate(
        [np.flatnonzero(in_word[1:] != in_word[:-1]), split_points, split_points]
    )
    starts, ends = (np.sort(boundaries, kind="stable") + 1).reshape(-1, 2).T
    text_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in lowered)])
    )
    return mix_bits(hasher.spans(data, starts, ends)), text_offsets


class Vocabulary:
    """Maps the words of the given texts to term IDs from 1. Out-of-vocabulary words map to 0, which has no weight."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        unique_hashes = np.unique(hash_words(texts, SpanHasher())[0])
        self.size = len(unique_hashes) + 1
        self.dtype = np.min_scalar_type(self.size)
        self._hashes = np.append(unique_hashes, np.uint64(2**64 - 1))
        self._bits = self.size.bit_length() + 4
        self._first = np.searchsorted(
            top_bits(unique_hashes, self._bits), np.arange(2**self._bits)
        )
        self._hasher = SpanHasher()

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode each text as an array of term IDs in word order."""
        hashes, text_offsets = hash_words(texts, self._hasher)
        positions = self._first[top_bits(hashes, self._bits)]
        pending = np.flatnonzero(self._hashes[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < hashes[pending]]
        terms = ((positions + 1) * (self._hashes[positions] == hashes)).astype(
            self.dtype
        )
        return [terms[start:end] for start, end in pairwise(text_offsets)]


class Passages:
    """Sparse passage-term count matrix. `owners` and `words` hold each passage's text index and word offset."""

    def __init__(self, texts: Sequence[np.ndarray]) -> None:
        lengths = np.array([len(text) for text in texts])
        stride_counts = np.maximum(2, -(-lengths // STRIDE_WORDS))
        stride_offsets = np.cumsum(stride_counts) - stride_counts
        terms = np.zeros((stride_counts.sum(), STRIDE_WORDS), texts[0].dtype)
        for start, text in zip(stride_offsets * STRIDE_WORDS, texts):
            terms.ravel()[start : start + len(text)] = text
        terms.sort(axis=1)
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        self._terms = terms
        self._strides = concat_ranges(stride_offsets, stride_counts - 1)
        self.owners = np.repeat(np.arange(len(texts)), stride_counts - 1)
        self.words = (self._strides - stride_offsets[self.owners]) * STRIDE_WORDS

    def frequencies(self, vocab_size: int) -> np.ndarray:
        """Count the strides that contain each term. Index 0 holds the total number of strides instead."""
        counts = np.bincount(self._terms.ravel(), minlength=vocab_size)
        counts[0] = len(self._terms)
        return counts

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute `A @ matrix`, where A is the count matrix and `matrix` has one row per term."""
        sums = np.zeros((len(self._terms), matrix.shape[1]), matrix.dtype)
        for start in range(0, len(sums), _STRIDES_PER_BATCH):
            batch_slice = slice(start, start + _STRIDES_PER_BATCH)
            for terms in self._terms[batch_slice].T:
                sums[batch_slice] += matrix.take(terms, axis=0)
        return (sums[:-1] + sums[1:])[self._strides]

    def gram_times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute `A.T @ A @ matrix`, where A is the count matrix."""
        products = self.times(matrix)
        stride_sums = np.zeros((len(self._terms), matrix.shape[1]), matrix.dtype)
        stride_sums[self._strides] = products
        stride_sums[self._strides + 1] += products
        stride_indices = (
            np.argsort(self._terms, axis=None, kind="stable") // STRIDE_WORDS
        )
        ends = np.cumsum(np.bincount(self._terms.ravel())).tolist()
        result = np.zeros_like(matrix)
        for term, (start, end) in enumerate(pairwise(ends), 1):
            if end > start:
                result[term] = stride_sums.take(stride_indices[start:end], axis=0).sum(
                    axis=0
                )
        return result


class TermSubset:
    """A subset of a vocabulary's `terms`, reindexed from 1. All other terms map to 0."""

    def __init__(self, vocabulary: Vocabulary, terms: np.ndarray) -> None:
        self.terms = np.union1d(terms, [0])
        self._stored_type = vocabulary.dtype
        self._numbers = np.zeros(vocabulary.size, np.min_scalar_type(len(self.terms)))
        self._numbers[self.terms] = np.arange(len(self.terms))

    def renumbered(self, terms: np.ndarray) -> np.ndarray:
        return self._numbers.take(terms)

    def read(
        self, batch: pa.RecordBatch, chunk_bytes: int
    ) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """Yield row slices of `batch` with the reindexed arrays decoded from their binary `terms` column."""
        for rows in iter_chunk_slices(batch["terms"], chunk_bytes):
            buffers = batch["terms"][rows].to_pylist()
            yield rows, [
                self.renumbered(np.frombuffer(terms, self._stored_type))
                for terms in buffers
            ]


def compute_idf(corpus: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, float]:
    """Return each term's smoothed IDF over all strides in the `terms` column of `corpus`, and the stride count."""
    vocab_size = vocabulary.size
    all_terms = TermSubset(vocabulary, np.arange(vocabulary.size))

    def count_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            Passages(texts).frequencies(vocab_size)
            for _, texts in all_terms.read(batch, _SKETCH_BYTES)
        )

    counts = sum_over_batches(corpus.select("terms"), count_frequencies, (vocab_size,))
    idf = np.log1p((counts[0] + 1) / (counts + 1))
    idf[0] = 0
    return idf, counts[0]


def fit_projection(
    corpus: DataFrame,
    subset: TermSubset,
    idf: np.ndarray,
    extra_passages: Passages,
    extra_weight: float,
    rank: int,
    seed: int,
) -> np.ndarray:
    """Fit a matrix that projects term counts onto the top `rank` right singular vectors of the TF-IDF passages.

    The rows of the decomposed matrix A are all passages of `corpus`, plus `extra_passages` counted `extra_weight`
    times each. Its columns are the terms of `subset`; `idf` and `extra_passages` must use the subset's term IDs.
    Every task sketches A'A on its own passages with a shared random test matrix, and the sum of the sketches gives the
    decomposition in a single pass (Tropp, Yurtsever, Udell and Cevher, 2017). Each component is divided by its
    singular value (whitening); otherwise a shared language would outweigh a shared topic.
    """
    sketch_width = min(rank + _OVERSAMPLING, len(idf))
    test_matrix = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(idf), sketch_width))
    )[0]
    weighted_matrix = (idf[:, None] * test_matrix).astype(np.float32)

    def sketch_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            Passages(texts).gram_times(weighted_matrix)
            for _, texts in subset.read(batch, _SKETCH_BYTES)
        )

    sketch = sum_over_batches(
        corpus.select("terms"), sketch_batch, test_matrix.shape
    ) + extra_weight * extra_passages.gram_times(weighted_matrix)
    sketch *= idf[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    is_significant = eigenvalues > 1e-7 * eigenvalues.max()
    components, singular_values, _ = np.linalg.svd(
        sketch
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    )
    # Components beyond those the extra passages can span are noise for them, so clip to avoid amplifying it.
    singular_values = np.maximum(
        singular_values, singular_values[: extra_passages.owners[-1] + 1].min()
    )
    return (idf[:, None] * components / singular_values)[:, :rank].astype(np.float32)
