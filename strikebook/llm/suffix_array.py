"""Find maximal repeats with a stack-based scan of an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Pieces are stored as matrix rows, aligned on their anchors. Suffixes that share a window then start in the same
column, so the suffix array splits into one section per column, each induced from the section to its right.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from strikebook.llm.batches import concat_ranges
from strikebook.llm.hashing import GOLDEN_RATIO_MULTIPLIER
from strikebook.llm.suffix_pieces import Pieces, choose_anchor_length


class Repeats(NamedTuple):
    """A batch of repeats with their `lengths` and occurrence `counts`.

    Occurrences are stored contiguously per repeat, each as a piece index and an offset into that piece.
    """

    lengths: np.ndarray
    counts: np.ndarray
    pieces: np.ndarray
    offsets: np.ndarray


def find_maximal_repeats(pieces: Pieces, window: int) -> Iterator[Repeats]:
    """Yield all repeats of at least `window` bytes in `pieces` that cannot be extended without losing an occurrence."""
    piece_indices, rows, starts, ends = _align_by_anchor(pieces, window)
    for column, suffixes, lcp in _iter_sorted_suffixes(rows, starts, ends, window):
        # A repeat is left-maximal if two adjacent suffixes differ in the preceding byte, or either starts its piece.
        prev_bytes = rows[suffixes, column - 1]
        at_start = starts[suffixes] == column
        is_left_diverse = (
            (prev_bytes[1:] != prev_bytes[:-1]) | at_start[1:] | at_start[:-1]
        ) & (lcp > 0)
        # Skip subtrees without a left-diverse pair, since they contain no maximal repeats.
        subtree_ids = np.concatenate([[0], np.cumsum(lcp == 0)])
        candidates = np.flatnonzero(
            np.isin(subtree_ids, subtree_ids[1:][is_left_diverse], kind="table")
        )
        if not len(candidates):
            continue
        lengths, left_bounds, right_bounds = np.array(
            find_lcp_intervals(np.append(lcp, 0)[candidates].tolist())
        ).T
        left_bounds = candidates[left_bounds]
        right_bounds = candidates[right_bounds]
        diverse_cumsum = np.concatenate([[0], np.cumsum(is_left_diverse)])
        is_maximal = diverse_cumsum[right_bounds] > diverse_cumsum[left_bounds]
        counts = (right_bounds - left_bounds + 1)[is_maximal]
        occurrence_rows = suffixes[concat_ranges(left_bounds[is_maximal], counts)]
        yield Repeats(
            lengths[is_maximal],
            counts,
            piece_indices[occurrence_rows],
            column - starts[occurrence_rows],
        )


def find_lcp_intervals(lcp: list[int]) -> list[tuple[int, int, int]]:
    """Return (length, first suffix, last suffix) for each internal node of the LCP interval tree, in post-order.

    `lcp` holds the longest common prefix length of each suffix and the next one, with 0 for the last suffix.
    """
    intervals, stack = [], [(0, 0)]
    for right, length in enumerate(lcp):
        left = right
        while length < stack[-1][0]:
            depth, left = stack.pop()
            intervals.append((depth, left, right))
        if length > stack[-1][0]:
            stack.append((length, left))
    return intervals


def _align_by_anchor(pieces: Pieces, window: int) -> tuple[np.ndarray, ...]:
    """Return the indices, aligned rows, and start and end columns of the pieces that share an anchor with another."""
    anchor_length = choose_anchor_length(window)
    left_pad = window - anchor_length
    padded = np.pad(pieces.data, (left_pad, window))
    lengths = pieces.places["length"].astype(np.int64)
    anchor_offsets = pieces.places["lead"].astype(np.int64)
    anchor_starts = np.cumsum(lengths) - lengths + anchor_offsets
    hashes = sliding_window_view(padded, anchor_length)[
        anchor_starts + left_pad
    ] @ np.cumprod(np.full(anchor_length, GOLDEN_RATIO_MULTIPLIER))
    _, anchor_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    indices = np.flatnonzero(counts[anchor_ids] > 1)
    starts = left_pad - anchor_offsets[indices]
    ends = starts + lengths[indices]
    rows = sliding_window_view(padded, left_pad + window)[anchor_starts[indices]] * (
        np.arange(left_pad + window) < ends[:, None]
    )
    return indices, rows, starts, ends


def _iter_sorted_suffixes(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each column, the indices of rows with a full window at that column sorted by suffix, and the LCP lengths
    of adjacent suffixes. Lengths below `window` are reported as 0."""
    anchor_column = rows.shape[1] - window
    order = np.lexsort(
        (ends, rows[:, anchor_column:].copy().view(f"S{window}").ravel())
    )
    for column in range(anchor_column, -1, -1):
        order = order[starts[order] <= column]
        order = order[np.argsort(rows[order, column], kind="stable")]
        suffixes = order[ends[order] >= column + window]
        if len(suffixes) > 1:
            suffix_bytes = rows[suffixes, column:]
            differs = suffix_bytes[1:] != suffix_bytes[:-1]
            first_diff = differs.argmax(axis=1)
            max_lcp = np.minimum(ends[suffixes[1:]], ends[suffixes[:-1]]) - column
            lcp = np.where(
                differs[np.arange(len(differs)), first_diff],
                np.minimum(first_diff, max_lcp),
                max_lcp,
            )
            yield column, suffixes, lcp * (lcp >= window)
