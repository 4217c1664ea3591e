"""A vantage-point tree (Yianilos, 1993) for batched k-NN search over one shard of vectors.

The tree is stored implicitly in the vector order. Each node is a contiguous range: the vantage
point comes first, followed by the inner (nearer) subtree and then the outer (farther) subtree.
"""

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128
NO_ID = np.iinfo(np.int64).max
# Relative floating-point tolerance, so that pruning never excludes an exact tie.
_TOLERANCE = 1e-9


class VantageTree(NamedTuple):
    """Vectors in tree order. A vantage point's radius separates its inner and outer subtrees."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> VantageTree:
    """Build a tree from vectors with unique ids. Splits are by rank, so duplicates cannot unbalance it."""
    order, radii = np.argsort(ids), np.zeros(len(ids))
    stack = [(0, len(ids))]
    while stack:
        start, end = stack.pop()
        if end - start <= LEAF_SIZE:
            continue
        # Pick the vector farthest from the parent vantage point, since boundary points prune best.
        order[[start, end - 1]] = order[[end - 1, start]]
        descendants = order[start + 1 : end]
        middle = _split_index(start, end)
        distances = _euclidean_distances(vectors[descendants], vectors[order[start]])
        distance_order = np.argsort(distances, kind="stable")
        descendants[:] = descendants[distance_order]
        radii[start] = distances[distance_order[middle - start - 1]]
        stack += [(start + 1, middle), (middle, end)]
    return VantageTree(ids[order], vectors[order], radii)


class KnnSearch:
    """Find the ``k`` nearest neighbours of each query, excluding the vector with the query's own id.

    ``ids`` and ``distances`` have one row per query, sorted by distance and then by id; unfilled
    slots have infinite distance. By the triangle inequality, a query's distance to a vantage
    point's radius is a lower bound for every vector on the other side of it. That subtree is
    pruned if ``factor`` times the bound exceeds the current k-th distance.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._factor = factor
        self.ids = np.full((len(queries), k), NO_ID)
        self.distances = np.full((len(queries), k), np.inf)
        self.comparisons = 0
        # Search each query's own leaf first to get an initial pruning distance.
        self._homes = np.zeros(len(queries), np.int64)
        self._descend(0, len(tree.ids), np.arange(len(queries)))
        self._visit(0, len(tree.ids), np.arange(len(queries)))

    def _descend(self, start: int, end: int, query_indices: np.ndarray) -> None:
        if end - start <= LEAF_SIZE or not len(query_indices):
            self._homes[query_indices] = start
            self._compare(start, end, query_indices)
            return
        is_inside = self._beyond_radius(start, query_indices) < 0
        self._descend(start + 1, _split_index(start, end), query_indices[is_inside])
        self._descend(_split_index(start, end), end, query_indices[~is_inside])

    def _visit(self, start: int, end: int, query_indices: np.ndarray) -> None:
        if end - start <= LEAF_SIZE or not len(query_indices):
            self._compare(
                start, end, query_indices[self._homes[query_indices] != start]
            )
            return
        self._compare(start, start + 1, query_indices)
        signed_distances = self._beyond_radius(start, query_indices)
        middle = _split_index(start, end)
        tolerance = _TOLERANCE * (self._tree.radii[start] + np.abs(signed_distances))
        for child_start, child_end, bound in (
            (start + 1, middle, signed_distances),
            (middle, end, -signed_distances),
        ):
            self._visit(
                child_start,
                child_end,
                query_indices[
                    self._factor * (bound - tolerance)
                    <= self.distances[query_indices, -1]
                ],
            )

    def _beyond_radius(self, node: int, query_indices: np.ndarray) -> np.ndarray:
        return (
            _euclidean_distances(self._queries[query_indices], self._tree.vectors[node])
            - self._tree.radii[node]
        )

    def _compare(self, start: int, end: int, query_indices: np.ndarray) -> None:
        """Prefilter a range of vectors with one matrix product, then update the top k by exact distance."""
        if not len(query_indices):
            return
        queries = self._queries[query_indices]
        vectors = self._tree.vectors[start:end]
        ids = self._tree.ids[start:end]
        self.comparisons += len(queries) * len(vectors)
        squared_norms = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
        is_candidate = (1 - _TOLERANCE) * squared_norms - 2 * (
            queries @ vectors.T
        ) <= self.distances[query_indices, -1:] ** 2
        is_candidate &= ids != self._query_ids[query_indices, None]
        has_candidates = is_candidate.any(axis=1)
        rows, columns = np.nonzero(is_candidate)
        candidate_distances = np.full(is_candidate.shape, np.inf)
        candidate_distances[rows, columns] = _euclidean_distances(
            queries[rows], vectors[columns]
        )

        query_indices = query_indices[has_candidates]
        distances = np.hstack(
            [self.distances[query_indices], candidate_distances[has_candidates]]
        )
        ids = np.hstack(
            [self.ids[query_indices], np.tile(ids, (len(query_indices), 1))]
        )
        top_k = np.lexsort((ids, distances))[:, : self.ids.shape[1]]
        self.distances[query_indices] = np.take_along_axis(distances, top_k, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_k, axis=1)


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(((left - right) ** 2).sum(axis=-1))
