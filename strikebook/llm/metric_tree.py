"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over integer vectors.

The inner product is not a metric, so each vector is augmented with one coordinate that gives all vectors the same
norm, and each query is padded with a zero. Maximising the inner product is then equivalent to minimising the
Euclidean distance (Bachrach et al., 2014). Distances are used only for pruning, with a tolerance for rounding error;
the returned scores are computed in integer arithmetic.
"""

import heapq
from collections import deque
from typing import NamedTuple

import numpy as np

NO_CHILD = -1
_NO_SCORE = -(2**63) + 1
_ROUNDING_TOLERANCE = 1e-6


class TreeEntries(NamedTuple):
    """The entries of all pages, sorted by `page`; page 0 is the root.

    Each entry stores the `row` index of a vector and its distance to the page's routing vector. A routing entry also
    points to a `child` page, whose entire subtree lies within the covering `radius`.
    """

    page: np.ndarray
    row: np.ndarray
    parent_distance: np.ndarray
    radius: np.ndarray
    child: np.ndarray


class TopKResults:
    """The running top `k` `scores` for each query, in descending order, and the corresponding vector `ids`."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> None:
        self.queries, self.query_ids = queries, query_ids
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)

    def offer(
        self, query_indices: np.ndarray, vectors: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge `vectors` into the top k of the given queries, excluding self-matches. Ties go to the smaller id."""
        scores = np.where(
            self.query_ids[query_indices, None] == ids,
            _NO_SCORE,
            self.queries[query_indices] @ vectors.T,
        )
        candidate_ids = np.hstack(
            [self.ids[query_indices], np.broadcast_to(ids, scores.shape)]
        )
        scores = np.hstack([self.scores[query_indices], scores])
        rows, columns = np.nonzero(scores >= self.scores[query_indices, -1:])
        scores = scores[rows, columns]
        candidate_ids = candidate_ids[rows, columns]
        positions = np.searchsorted(rows, np.arange(len(query_indices)))[
            :, None
        ] + np.arange(self.scores.shape[1])
        best = np.lexsort((candidate_ids, -scores, rows))[positions]
        self.scores[query_indices], self.ids[query_indices] = (
            scores[best],
            candidate_ids[best],
        )

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, vector id and score of every result."""
        is_hit = self.scores != _NO_SCORE
        return (
            self.query_ids[np.nonzero(is_hit)[0]],
            self.ids[is_hit],
            self.scores[is_hit],
        )


def bulk_load(vectors: np.ndarray, page_size: int) -> TreeEntries:
    """Build a tree top-down, splitting oversized pages by assigning vectors to the nearest sampled routing vector."""
    squared_norms = _compute_squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    rng = np.random.default_rng(0)
    queue = deque([(np.arange(len(points)), np.zeros(len(points)))])
    pages: list[tuple] = []
    while queue:
        rows, parent_distances = queue.popleft()
        radii = np.zeros(len(rows))
        children = np.full(len(rows), NO_CHILD)
        if len(rows) > page_size:
            pivots = rng.choice(
                len(rows), min(page_size, -(-2 * len(rows) // page_size)), replace=False
            )
            nearest = (points[rows] @ points[rows[pivots]].T).argmax(axis=1)
            if np.bincount(nearest).max() > 0.9 * len(rows):
                # Duplicate vectors all share the same nearest pivot, so distribute them round-robin instead.
                largest_cluster = np.flatnonzero(
                    nearest == np.bincount(nearest).argmax()
                )
                nearest[largest_cluster] = np.arange(len(largest_cluster)) % len(pivots)
            nearest[pivots] = np.arange(len(pivots))
            children = len(pages) + len(queue) + 1 + np.arange(len(pivots))
            radii = np.zeros(len(pivots))
            for cluster, pivot_row in enumerate(rows[pivots]):
                members = rows[nearest == cluster]
                distances = np.sqrt(
                    _compute_squared_norms(points[members] - points[pivot_row])
                )
                radii[cluster] = distances.max()
                queue.append((members, distances))
            rows = rows[pivots]
            parent_distances = parent_distances[pivots]
        pages.append(
            (np.full(len(rows), len(pages)), rows, parent_distances, radii, children)
        )
    return TreeEntries(*map(np.concatenate, zip(*pages)))


def search_best_first(
    tree: TreeEntries, vectors: np.ndarray, ids: np.ndarray, top_k: TopKResults
) -> int:
    """Update `top_k` with all candidate vectors in the tree and return the number of distances computed.

    Queries traverse the tree as a batch. Pages are visited in order of their distance lower bound, each only for the
    queries whose search radius still reaches it. Stored parent distances prune entries and queries before any new
    distance is computed. Results already in `top_k` from other trees tighten the initial search radii.
    """
    float_vectors = vectors.astype(float)
    float_queries = top_k.queries.astype(float)
    norm_terms = (
        _compute_squared_norms(float_queries)
        + _compute_squared_norms(float_vectors).max()
    )
    search_radii = _compute_search_radii(norm_terms, top_k.scores[:, -1])
    page_starts = np.searchsorted(tree.page, np.arange(tree.page[-1] + 2))

    num_distances = 0
    frontier = [(0.0, 0, np.inf, np.arange(len(norm_terms)), np.zeros(len(norm_terms)))]
    while frontier:
        _, page, covering_radius, active, parent_distances = heapq.heappop(frontier)
        in_range = parent_distances - covering_radius <= search_radii[active]
        active = active[in_range]
        parent_distances = parent_distances[in_range]
        entries = np.arange(*page_starts[page : page + 2])
        # By the triangle inequality, two balls intersect only if their distance ranges to the routing vector overlap.
        query_balls = (parent_distances, search_radii[active])
        entry_balls = (tree.parent_distance[entries], tree.radius[entries])
        active = active[_overlaps_any(*query_balls, *entry_balls)]
        entries = entries[_overlaps_any(*entry_balls, *query_balls)]
        if not len(active):
            continue
        rows = tree.row[entries]
        products = float_vectors[rows] @ float_queries.take(active, axis=0).T
        num_distances += products.size

        if tree.child[entries[0]] != NO_CHILD:
            for entry, entry_distances in zip(
                entries, _compute_distances(norm_terms[active], products)
            ):
                if (
                    intersects := entry_distances - tree.radius[entry]
                    <= search_radii[active]
                ).any():
                    visit = (
                        tree.child[entry],
                        tree.radius[entry],
                        active[intersects],
                        entry_distances[intersects],
                    )
                    heapq.heappush(
                        frontier,
                        (
                            entry_distances[intersects].min() - tree.radius[entry],
                            *visit,
                        ),
                    )
        elif (
            is_candidate := products
            >= (norm_terms[active] - search_radii[active] ** 2) / 2
        ).any():
            active = active[is_candidate.any(axis=0)]
            rows = rows[is_candidate.any(axis=1)]
            top_k.offer(active, vectors[rows], ids[rows])
            search_radii[active] = _compute_search_radii(
                norm_terms[active], top_k.scores[active, -1]
            )
    return num_distances


def _overlaps_any(
    centres: np.ndarray, radii: np.ndarray, others: np.ndarray, other_radii: np.ndarray
) -> np.ndarray:
    """Return a mask of the intervals centred on `centres` that overlap any interval centred on `others`."""
    order = np.argsort(others - other_radii)
    max_ends = np.maximum.accumulate((others + other_radii)[order])
    num_started = np.searchsorted(
        (others - other_radii)[order], centres + radii, side="right"
    )
    return np.append(np.nan, max_ends)[num_started] >= centres - radii


def _compute_distances(norm_terms: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Convert inner products to distances. `norm_terms` is each query's squared norm plus the largest squared vector norm."""
    return np.sqrt(np.maximum(norm_terms - 2.0 * products, 0))


def _compute_search_radii(norm_terms: np.ndarray, kth_scores: np.ndarray) -> np.ndarray:
    """Return, for each query, the radius within which a vector scores at least as high as its k-th best result."""
    return np.where(
        kth_scores == _NO_SCORE,
        np.inf,
        _compute_distances(norm_terms, kth_scores)
        + _ROUNDING_TOLERANCE * np.sqrt(norm_terms),
    )


def _compute_squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)
