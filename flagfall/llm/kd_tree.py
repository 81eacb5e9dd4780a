"""A k-d tree over integer vectors for batched maximum inner product search."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LOWEST = np.iinfo(np.int64).min + 1
HIGHEST = np.iinfo(np.int64).max

_FLOAT64_EXACT_INT_LIMIT = 2**53


@dataclass(frozen=True)
class Node:
    """A node with a tight bounding box (upper and lower corners). Leaves hold vectors; other nodes, two children."""

    corners: np.ndarray
    least_id: int
    children: tuple["Node", ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> Node:
    """Recursively split at the median of the widest dimension until each leaf has at most ``leaf_size`` vectors."""
    upper = vectors.max(axis=0)
    lower = vectors.min(axis=0)
    corners = np.r_[upper, lower][None]
    if len(ids) <= leaf_size:
        return Node(corners, ids.min(), ids=ids, vectors=vectors)
    halves = np.array_split(np.lexsort((ids, vectors[:, np.argmax(upper - lower)])), 2)
    return Node(
        corners,
        ids.min(),
        tuple(build_tree(ids[half], vectors[half], leaf_size) for half in halves),
    )


class BlockSearch:
    """Tracks the top ``k`` matches for each query. A match must beat the query's (score, id) cutoff.

    Vectors are integers stored as float64. ``max_abs`` bounds the absolute value of their components.
    """

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        cutoffs: np.ndarray,
        cutoff_ids: np.ndarray,
        k: int,
        max_abs: float,
    ):
        self._ids = ids
        self._queries = queries
        self._k = k
        self._by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        self._fits_doubles = (
            int(max_abs) ** 2 * queries.shape[1] < _FLOAT64_EXACT_INT_LIMIT
        )
        self._floors = cutoffs[:, None]
        self._floor_ids = cutoff_ids[:, None]
        self._scores, self._matches = np.repeat(self._floors, k, axis=1), np.repeat(
            self._floor_ids, k, axis=1
        )
        self.scored = 0

    def search(self, root: Node) -> None:
        """Run a best-first search, pruning at each node the queries whose kth match it cannot beat."""
        tiebreaker = count()
        all_query_idx = np.arange(len(self._ids))
        heap = [
            (
                0,
                next(tiebreaker),
                root,
                all_query_idx,
                self._bounds(root, all_query_idx),
            )
        ]
        while heap:
            _, _, node, query_idx, bounds = heapq.heappop(heap)
            query_idx = query_idx[
                self._beats_kth(query_idx, bounds, node.least_id)[:, 0]
            ]
            if not len(query_idx):
                continue
            if not node.children:
                self._scan(node, query_idx)
            for child in node.children:
                bounds = self._bounds(child, query_idx)
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, query_idx, bounds)
                )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, matched id and score of every match."""
        query_idx, ranks = np.nonzero(
            (self._scores != self._floors) | (self._matches != self._floor_ids)
        )
        return (
            self._ids[query_idx],
            self._matches[query_idx, ranks],
            self._scores[query_idx, ranks],
        )

    def _bounds(self, node: Node, query_idx: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in the node: the score of its best bounding box corner."""
        return self._products(self._by_sign[query_idx], node.corners)

    def _beats_kth(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        kth_score = self._scores[query_idx, -1:]
        kth_id = self._matches[query_idx, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def _scan(self, leaf: Node, query_idx: np.ndarray) -> None:
        scores = self._products(self._queries[query_idx], leaf.vectors)
        self.scored += scores.size
        is_candidate = self._beats_kth(query_idx, scores, leaf.ids) & (
            leaf.ids != self._ids[query_idx, None]
        )
        has_candidate = is_candidate.any(axis=1)
        query_idx = query_idx[has_candidate]
        is_candidate = is_candidate[has_candidate]
        scores = np.hstack(
            [
                self._scores[query_idx],
                np.where(is_candidate, scores[has_candidate], LOWEST),
            ]
        )
        matches = np.hstack(
            [self._matches[query_idx], np.where(is_candidate, leaf.ids, HIGHEST)]
        )
        top_k = np.lexsort((matches, -scores))[:, : self._k]
        self._scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self._matches[query_idx] = np.take_along_axis(matches, top_k, axis=1)

    def _products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self._fits_doubles:
            return (left @ right.T).astype(np.int64)
        to_python_ints = np.frompyfunc(int, 1, 1)
        return np.clip(
            to_python_ints(left) @ to_python_ints(right).T, LOWEST, HIGHEST
        ).astype(np.int64)
