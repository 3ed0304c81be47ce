"""Split texts into overlapping pieces so that a suffix array can be built in independent partitions.

Each window of the minimum repeat length is anchored on its minimizer, the substring with the lowest hash (Roberts et
al., 2004). Identical windows have identical anchors, so suffixes starting with the same window are grouped together.
A piece is a run of consecutive windows sharing an anchor, and is much smaller than those windows stored separately.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from strikebook.llm.hashing import SpanHasher, mix_bits, top_bits

# Location of a piece in its document. `lead` is the byte offset of the anchor within the piece.
LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("length", "<i2"), ("lead", "<i2")]
)
MAX_WINDOW_BYTES = 2**14

_SEGMENT_BYTES = 2**15
_POSITION_BITS = np.uint64(32)


class Pieces(NamedTuple):
    """A batch of pieces: their locations (`places`) and their `contents` as an Arrow array with zero buffer offset."""

    places: np.ndarray
    contents: pa.LargeBinaryArray

    @property
    def data(self) -> np.ndarray:
        """The concatenated bytes of all pieces."""
        return np.frombuffer(self.contents.buffers()[2], np.uint8)

    @property
    def nbytes(self) -> int:
        return self.places.nbytes + self.contents.total_values_length

    def take(self, indices: np.ndarray) -> "Pieces":
        return Pieces(self.places[indices], self.contents.take(indices))


def choose_anchor_length(window: int) -> int:
    """Return an anchor length long enough to be selective but short enough to leave many candidates per window."""
    return max(1, window // 4)


class PieceSplitter:
    """Splits texts into pieces using windows of `window` bytes.

    A substring whose hash is in `common_hashes` is used as an anchor only if the window has no alternative. This
    reduces skew by distributing variants of a heavily duplicated passage by their distinguishing substrings. All
    repeats are found regardless of `common_hashes`.
    """

    def __init__(self, window: int, common_hashes: Sequence[int] = ()) -> None:
        self.window = window
        self.anchor = choose_anchor_length(window)
        self._hasher = SpanHasher()
        self._table_bits = len(common_hashes).bit_length() + 5
        self._is_common = np.zeros(2**self._table_bits, bool)
        self._is_common[
            top_bits(
                np.asarray(common_hashes, np.int64).view(np.uint64), self._table_bits
            )
        ] = True

    def substring_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return the hash of every anchor-length substring."""
        return self._hasher.windows(data, self.anchor)

    def cut(
        self, doc_ids: np.ndarray, texts: Sequence[bytes]
    ) -> Iterator[tuple[Pieces, np.ndarray]]:
        """Split `texts` into pieces and yield them in batches, along with their anchor hashes."""
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        doc_offsets = np.cumsum([0, *map(len, texts)])
        for segment_start in range(0, len(data), _SEGMENT_BYTES):
            # Each segment handles the anchors located in it, so it must read every window that could select one.
            offset = max(0, segment_start - (self.window - self.anchor))
            chunk = data[offset : segment_start + _SEGMENT_BYTES + self.window - 1]
            if len(chunk) < self.window:
                return
            hashes = self.substring_hashes(chunk)
            anchors = self._anchors(hashes)
            for end in doc_offsets[
                slice(*np.searchsorted(doc_offsets, [offset, offset + len(chunk)]))
            ].tolist():
                anchors[max(0, end - offset - self.window + 1) : end - offset] = -1
            run_bounds = np.concatenate(
                [[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]]
            )
            run_anchors = anchors[run_bounds[:-1]]
            in_segment = (run_anchors >= segment_start - offset) & (
                run_anchors < segment_start - offset + _SEGMENT_BYTES
            )
            run_anchors, starts, ends = (
                run_anchors[in_segment],
                offset + run_bounds[:-1][in_segment],
                offset + run_bounds[1:][in_segment] + self.window - 1,
            )

            doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
            locations = np.empty(len(starts), LOCATION_DTYPE)
            locations["doc_id"], locations["start"] = (
                doc_ids[doc_indices],
                starts - doc_offsets[doc_indices],
            )
            locations["length"], locations["lead"] = (
                ends - starts,
                offset + run_anchors - starts,
            )
            if contents := [
                joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]:
                yield Pieces(
                    locations, pa.array(contents, pa.large_binary())
                ), mix_bits(hashes[run_anchors])

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each window's lowest-ranked substring, taking the leftmost on ties."""
        ranks = hashes >> (_POSITION_BITS + np.uint64(1)) << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        ranks[self._is_common[top_bits(hashes, self._table_bits)]] |= np.uint64(2**63)
        span = 1
        num_candidates = self.window - self.anchor + 1
        while step := min(span, num_candidates - span):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            span = span + step
        return ranks.astype(np.int32)
