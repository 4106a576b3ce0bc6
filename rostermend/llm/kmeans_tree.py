"""Hierarchical k-means tree over unit vectors with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 10


class _InternalNode(NamedTuple):
    """An internal tree node. Each child is either another internal node or a leaf id."""

    centres: np.ndarray
    children: list


class KMeansTree:
    """Recursively splits a sample into up to ``branching`` clusters, down to ``leaf_size`` vectors.

    Leaf ids are assigned depth-first, so leaves with nearby ids are close in vector space.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int, seed: int):
        if branching < 2 or leaf_size < 1:
            raise ValueError("branching must be at least 2 and leaf_size at least 1")
        self.n_leaves = 0
        rng = np.random.default_rng(seed)
        self._root = _InternalNode(np.zeros((1, sample.shape[1])), [])
        stack = [(self._root, unit(sample))]
        while stack:
            parent, vectors = stack.pop()
            n_clusters = min(branching, -(-len(vectors) // leaf_size))
            centroids, labels = _spherical_kmeans(vectors, n_clusters, rng)
            if len(centroids) > 1:
                parent.children.append(node := _InternalNode(centroids, []))
                stack += [
                    (node, vectors[labels == i])
                    for i in reversed(range(len(centroids)))
                ]
            else:
                parent.children.append(self.n_leaves)
                self.n_leaves += 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id by descending to the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
            elif len(indices):
                labels = (vectors[indices] @ node.centres.T).argmax(axis=1)
                stack += [
                    (child, indices[labels == i])
                    for i, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, vector: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf ids, expanding the node with the nearest centroid at any depth."""
        heap, counter = [(0.0, 0, self._root)], 1
        while heap:
            _, _, node = heapq.heappop(heap)
            if isinstance(node, int):
                yield node
                continue
            scores = (node.centres @ vector).tolist()
            for score, child in zip(scores, node.children, strict=True):
                heapq.heappush(heap, (-score, counter, child))
                counter += 1


def unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _spherical_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of the non-empty clusters and each vector's cluster label.

    Identical vectors are always assigned to the same cluster.
    """
    if n_clusters < 2:
        return vectors[:1], np.zeros(len(vectors), int)
    _, unique_indices = np.unique(
        vectors @ rng.normal(size=vectors.shape[1]), return_index=True
    )
    centroids = vectors[rng.permutation(unique_indices)[:n_clusters]]
    for _ in range(_LLOYD_ITERATIONS):
        labels = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit((np.unique(labels)[:, None] == labels) @ vectors)
    non_empty, labels = np.unique(
        (vectors @ centroids.T).argmax(axis=1), return_inverse=True
    )
    return centroids[non_empty], labels
