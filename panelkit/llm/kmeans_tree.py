"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances to the centroids, omitting each vector's squared norm as it does not affect ranking."""
    return np.einsum("ij,ij->i", centroids, centroids) - 2 * vectors @ centroids.T


def _kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means and return up to ``k`` centroids and each vector's cluster label. Empty clusters are dropped."""
    centroids = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        non_empty, labels = np.unique_inverse(
            _squared_distances(vectors, centroids).argmin(axis=1)
        )
        membership = labels == np.arange(len(non_empty))[:, None]
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    non_empty, labels = np.unique_inverse(
        _squared_distances(vectors, centroids).argmin(axis=1)
    )
    return centroids[non_empty], labels


@dataclass(frozen=True, eq=False)
class KMeansTree:
    """A hierarchical k-means tree rooted at node 0.

    Node ``i`` has children ``children[i]`` with centroids ``centres[i]``; a negative child ``c`` encodes leaf ``~c``.
    Leaves are numbered depth-first, so leaves with close IDs are close in space. Centroids are relative to ``origin``,
    the sample mean, to avoid losing floating-point precision on tight clusters far from zero.
    """

    origin: np.ndarray
    centres: list[np.ndarray]
    children: list[list[int]]
    leaf_centres: np.ndarray

    @property
    def leaves(self) -> int:
        """The number of leaves. Every leaf has at least one sample vector assigned to it."""
        return len(self.leaf_centres)

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: int, seed: int
    ) -> KMeansTree:
        """Recursively split the sample ``branching`` ways until leaves have at most ``leaf_rows`` rows or cannot split."""
        rng = np.random.default_rng(seed)
        centroids = []
        children = []
        leaf_centroids = []

        def build_subtree(vectors: np.ndarray) -> int:
            child_centroids, labels = _kmeans(
                vectors, min(branching, -(-len(vectors) // leaf_rows)), rng
            )
            node = len(centroids)
            centroids.append(child_centroids)
            children.append([])
            for cluster in (
                vectors[labels == child] for child in range(len(child_centroids))
            ):
                if leaf_rows < len(cluster) < len(vectors):
                    children[node].append(build_subtree(cluster))
                else:
                    children[node].append(~len(leaf_centroids))
                    leaf_centroids.append(cluster.mean(axis=0))
            return node

        unique_vectors = np.unique(sample, axis=0)
        origin = unique_vectors.mean(axis=0)
        build_subtree(unique_vectors - origin)
        return cls(origin, centroids, children, np.array(leaf_centroids))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily following the nearest centroid at each level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            nearest = _squared_distances(
                vectors[rows] - self.origin, self.centres[node]
            ).argmin(axis=1)
            child_ids = np.array(self.children[node])[nearest]
            leaf_ids[rows] = ~child_ids
            stack += [
                (child, rows[child_ids == child])
                for child in np.unique(child_ids[child_ids >= 0])
            ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves in best-bin-first order, backtracking to the nearest unexplored branch after each."""
        query, queue = query - self.origin, [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            while node >= 0:
                distances = _squared_distances(query, self.centres[node]).tolist()
                (_, node), *unexplored = sorted(zip(distances, self.children[node]))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield ~node

    def leaf_distances(self, query: np.ndarray, leaf_ids: np.ndarray) -> np.ndarray:
        """Return Euclidean distances from ``query`` to the given leaves' centroids, which are comparable across trees."""
        return np.linalg.norm(
            self.leaf_centres[leaf_ids] - (query - self.origin), axis=1
        )
