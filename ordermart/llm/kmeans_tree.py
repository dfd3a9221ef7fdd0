"""A hierarchical k-means tree over unit vectors, with best-bin-first search.

See Muja and Lowe, "Fast Approximate Nearest Neighbors with Automatic Algorithm Configuration".
"""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A tree rooted at node 0. `spreads` holds each node's mean centroid-to-member angle."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    def leaf_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(unit_vectors), np.int32)
        stack = [(0, np.arange(len(unit_vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self.children[node]:
                nearest = (unit_vectors[rows] @ self.centres[children].T).argmax(1)
                stack += [(children[i], rows[nearest == i]) for i in np.unique(nearest)]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves for a unit vector, expanding nodes by lowest angle minus spread."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if children := self.children[node]:
                distances = (
                    _cosines_to_angles(self.centres[children] @ query)
                    - self.spreads[children]
                )
                for branch in zip(distances.tolist(), children):
                    heapq.heappush(heap, branch)
            else:
                yield node


def fit_tree(unit_vectors: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
    """Split nodes with k-means until each has at most `leaf_size` vectors or cannot be split."""
    rng = np.random.default_rng(0)
    centroids = [np.zeros(unit_vectors.shape[1])]
    spreads = [0.0]
    children = []
    queue = deque([unit_vectors])
    while queue:
        members = queue.popleft()
        first_child = len(centroids)
        k = min(branching, math.ceil(len(members) / leaf_size))
        clusters = _fit_spherical_kmeans(members, k, rng) if k > 1 else []
        for centroid, cluster in clusters if len(clusters) > 1 else ():
            centroids.append(centroid)
            spreads.append(_cosines_to_angles(cluster @ centroid).mean())
            queue.append(cluster)
        children.append(range(first_child, len(centroids)))
    return KMeansTree(np.array(centroids), np.array(spreads), children)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to keep its squares in float range, preserving cosines."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = rescale_rows(matrix)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _fit_spherical_kmeans(
    unit_vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[tuple]:
    """Run spherical k-means and return (centroid, members) for each non-empty cluster."""
    centroids = unit_vectors[rng.choice(len(unit_vectors), k, replace=False)]
    for _ in range(KMEANS_ITERATIONS):
        labels = (unit_vectors @ centroids.T).argmax(1)
        centroids = normalize_rows(
            (np.unique(labels)[:, None] == labels).astype(float) @ unit_vectors
        )
    labels = (unit_vectors @ centroids.T).argmax(1)
    return [(centroids[i], unit_vectors[labels == i]) for i in np.unique(labels)]
