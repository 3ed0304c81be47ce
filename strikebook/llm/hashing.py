"""Vectorised hashing of many spans of one byte string."""

import numpy as np

# An odd multiplier with well mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_MULTIPLIER), -1, 2**64))
_SPANS_PER_BATCH = 2**15


class SpanHasher:
    """Polynomial rolling hash modulo 2**64. Hashes are position-independent; the high bits are the best mixed."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(0, np.uint64)

    def spans(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash `data[start:end]` for each pair of `starts` and `ends`. Both must be in ascending order."""
        hashes = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), _SPANS_PER_BATCH):
            batch = slice(batch_start, batch_start + _SPANS_PER_BATCH)
            offset = starts[batch_start]
            sums = self._prefix_sums(data[offset : ends[batch][-1]])
            local_starts = starts[batch] - offset
            hashes[batch] = (
                sums[ends[batch] - offset] - sums[local_starts]
            ) * self._inverses[local_starts]
        return hashes

    def windows(self, data: np.ndarray, length: int) -> np.ndarray:
        """Hash every sliding window of `length` bytes."""
        sums = self._prefix_sums(data)
        differences = sums[length:] - sums[:-length]
        return differences * self._inverses[: len(differences)]

    def _prefix_sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self._powers):
            count = len(data) + _SPANS_PER_BATCH
            self._powers = np.cumprod(np.full(count, GOLDEN_RATIO_MULTIPLIER))
            self._inverses = (
                np.cumprod(np.full(count, _MULTIPLIER_INVERSE))
                * GOLDEN_RATIO_MULTIPLIER
            )
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=sums[1:])
        return sums


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values so that the high bits depend on all input bits."""
    return (values ^ (values >> np.uint64(29))) * GOLDEN_RATIO_MULTIPLIER


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of 2**num_bits entries."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)
