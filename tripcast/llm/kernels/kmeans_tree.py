"""A hierarchical k-means tree and its best-bin-first traversal (Muja and Lowe, 2014)."""

import heapq
from collections import deque
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple, Self

import numpy as np

from tripcast.llm.kernels.arrays import run_bounds

_LLOYD_STEPS = 12
_MAX_BLOCK_VALUES = 1 << 21


class KMeansTree(NamedTuple):
    """A k-means tree stored in breadth-first order, so each node's children are contiguous."""

    centres: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_size: float, seed: int
    ) -> Self:
        """Split nodes by k-means until they have at most ``leaf_size`` points, or all are equal."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(points.shape[1])]
        first_child = []
        n_children = []
        queue = deque([points])
        while queue:
            node_points, clusters = queue.popleft(), []
            if len(node_points) > leaf_size:
                n_clusters = min(branching, ceil(len(node_points) / leaf_size))
                clusters = _k_means(node_points, n_clusters, rng)
            clusters = clusters if len(clusters) > 1 else []
            first_child.append(len(centres))
            n_children.append(len(clusters))
            centres += [cluster.mean(axis=0) for cluster in clusters]
            queue += clusters
        return cls(np.array(centres), np.array(first_child), np.array(n_children))

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self._children(node):
                nearest = squared_distances(
                    points[rows], self.centres[children]
                ).argmin(axis=1)
                stack += [
                    (children[i], rows[nearest == i]) for i in set(nearest.tolist())
                ]
        return leaves

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Descend to the nearest child and queue its siblings, then resume at the nearest queued node.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self._children(node):
                offsets = self.centres[children.start : children.stop] - query
                (_, node), *siblings = sorted(
                    zip((offsets**2).sum(axis=1).tolist(), children)
                )
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node

    def _children(self, node: int) -> range:
        return range(
            self.first_child[node], self.first_child[node] + self.n_children[node]
        )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, subject to rounding error."""
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def nearest_in_block(
    queries: np.ndarray,
    query_ids: np.ndarray,
    points: np.ndarray,
    point_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query index, point index and exact distance for each query's ``k`` nearest points.

    Points with the query's own id are excluded. The matrix product is only used to select
    candidates, with a tolerance that covers its rounding error.
    """
    ids_differ = query_ids[:, None] != point_ids
    approx_sq_dists = np.where(ids_differ, squared_distances(queries, points), np.inf)
    kth = min(k, len(points)) - 1
    tolerance = 1e-12 * ((queries**2).sum(axis=1) + (points**2).sum(axis=1).max())
    cutoff = np.partition(approx_sq_dists, kth, axis=1)[:, kth] + tolerance
    query_idx, point_idx = np.nonzero(ids_differ & ~(approx_sq_dists > cutoff[:, None]))

    n_chunks = 1 + len(query_idx) * points.shape[1] // _MAX_BLOCK_VALUES
    chunks = zip(
        np.array_split(query_idx, n_chunks), np.array_split(point_idx, n_chunks)
    )
    distance = np.hstack(
        [np.sqrt(((queries[q] - points[p]) ** 2).sum(axis=1)) for q, p in chunks]
    )

    order = np.lexsort((point_ids[point_idx], distance, query_idx))
    bounds = run_bounds(query_idx)
    top_k = order[np.arange(len(order)) - bounds[:-1].repeat(np.diff(bounds)) < k]
    return query_idx[top_k], point_idx[top_k], distance[top_k]


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Return at most ``k`` clusters, using Lloyd's algorithm with k-means++ initialisation."""
    centres = [points[rng.integers(len(points))]]
    min_sq_dists = np.inf
    while len(centres) < k:
        min_sq_dists = np.minimum(
            min_sq_dists, ((points - centres[-1]) ** 2).sum(axis=1)
        )
        if not 0 < min_sq_dists.sum() < np.inf:
            break
        centres.append(
            points[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())]
        )
    for _ in range(_LLOYD_STEPS):
        labels = squared_distances(points, np.array(centres)).argmin(axis=1)
        clusters = [
            points[labels == label] for label in np.flatnonzero(np.bincount(labels))
        ]
        centres = [cluster.mean(axis=0) for cluster in clusters]
    return clusters
