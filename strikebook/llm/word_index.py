"""Inverted index for finding candidate item matches in texts. It may give false positives, but no false negatives."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from strikebook.llm.batches import concat_ranges
from strikebook.llm.hashing import SpanHasher, top_bits

_HITS_PER_BATCH = 2**17
_ROUNDING_TOLERANCE = 1e-6


class CandidateCriteria(NamedTuple):
    """Necessary conditions for a text to contain an item.

    The text must have either an n-gram from `quotable`, or a window of `width` words in which the terms in `shares`
    occur at least `count` times with a total weight of at least `share`. It must not exceed `longest` words.
    """

    quotable: list[int]
    shares: dict[int, float]
    width: int
    count: int
    share: float
    longest: float = math.inf


class WordIndex:
    """Index of per-item candidate criteria. Keys below `size` are term ids; the rest are `ngram_size`-word n-grams."""

    def __init__(
        self, criteria: Sequence[CandidateCriteria], size: int, ngram_size: int
    ) -> None:
        self._size = size
        self._run = ngram_size
        self._hasher = SpanHasher()
        term_sequences, term_weights, *thresholds = zip(*criteria)
        self._width, self._count, self._share, self._longest = map(np.array, thresholds)
        ngram_hashes = [
            np.unique(self._hasher.windows(np.array(terms, np.uint64), ngram_size))
            for terms in term_sequences
        ]
        self._runs = np.unique(
            np.append(np.concatenate(ngram_hashes), np.uint64(2**64 - 1))
        )
        self._bits = len(self._runs).bit_length() + 4
        self._may_be_run = np.zeros(2**self._bits, bool)
        self._may_be_run[top_bits(self._runs, self._bits)] = True
        ngram_keys = (
            (size + np.searchsorted(self._runs, hashes)).tolist()
            for hashes in ngram_hashes
        )
        key_weights = [
            weights | dict.fromkeys(keys, 0.0)
            for weights, keys in zip(term_weights, ngram_keys)
        ]
        self._items = np.repeat(
            np.arange(len(criteria)), [len(weights) for weights in key_weights]
        )
        self._keys = np.array(
            [key for weights in key_weights for key in weights], np.int64
        )
        self._shares = np.array(
            [weight for weights in key_weights for weight in weights.values()]
        )
        self._is_key = np.isin(np.arange(size), self._keys)

    def places(
        self, texts: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, first position, last position) for each group of nearby candidate starts."""
        text_offsets = np.cumsum([0, *map(len, texts)])
        for entries, positions in self._hits(np.concatenate(texts)):
            items, positions = self._beginnings(entries, positions)
            text_ids = np.searchsorted(text_offsets, positions, "right") - 1
            within_limit = np.diff(text_offsets)[text_ids] <= self._longest[items]
            items, text_ids, positions = (
                items[within_limit],
                text_ids[within_limit],
                (positions - text_offsets[text_ids])[within_limit],
            )
            is_first = np.ones(len(positions), bool)
            is_first[1:] = (
                (np.diff(items) != 0)
                | (np.diff(text_ids) != 0)
                | (np.diff(positions) > self._width[items[1:]])
            )
            candidates = (
                text_ids[is_first],
                items[is_first],
                positions[is_first],
                positions[np.roll(is_first, -1)],
            )
            yield from zip(*(values.tolist() for values in candidates))

    def _hits(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index entries paired with each word position of their key, in batches that never split an item."""
        hashes = self._hasher.windows(terms, self._run)
        ngram_positions = np.flatnonzero(self._may_be_run[top_bits(hashes, self._bits)])
        ngram_ids = np.searchsorted(self._runs, hashes[ngram_positions])
        is_indexed = self._runs[ngram_ids] == hashes[ngram_positions]
        term_positions = np.flatnonzero(self._is_key[terms])
        keys = np.concatenate(
            [terms[term_positions], self._size + ngram_ids[is_indexed]]
        )
        positions = np.concatenate([term_positions, ngram_positions[is_indexed]])[
            np.argsort(keys)
        ]
        counts = np.bincount(keys, minlength=self._size + len(self._runs))
        key_offsets = np.cumsum(counts) - counts
        entries = np.flatnonzero(counts[self._keys])
        items = self._items[entries]
        batch_ids = (
            np.cumsum(np.bincount(items, counts[self._keys[entries]]))
            // _HITS_PER_BATCH
        )
        for batch in np.split(entries, np.flatnonzero(np.diff(batch_ids[items])) + 1):
            batch_keys = self._keys[batch]
            yield np.repeat(batch, counts[batch_keys]), positions[
                concat_ranges(key_offsets[batch_keys], counts[batch_keys])
            ]

    def _beginnings(
        self, entries: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (item, position) of each hit that is an n-gram or starts a window with enough hits."""
        sort_keys = self._items[entries] << 32 | positions
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        entries = entries[order]
        items = self._items[entries]
        window_ends = np.searchsorted(sort_keys, sort_keys + self._width[items])
        weight_cumsum = np.append(0, np.cumsum(self._shares[entries]))
        meets_count = window_ends - np.arange(len(window_ends)) >= self._count[items]
        meets_weight = (
            weight_cumsum[window_ends] - weight_cumsum[:-1]
            >= self._share[items] - _ROUNDING_TOLERANCE
        )
        is_start = meets_count & meets_weight | (self._keys[entries] >= self._size)
        return items[is_start], positions[order[is_start]]
