"""The in-memory part of the vector index: balanced centroids and their neighbour graph.

All vectors are L2-normalized, and distances are cosine distances (1 minus cosine similarity).
"""

from dataclasses import dataclass

import numpy as np

_SPLIT_PASSES = 6
_NUM_NEIGHBOURS = 24
_ENTRY_POINTS = 16
_BEAM_WIDTH = 16
# Query distances are relative to the fourth-nearest list, as the nearest may be close by chance.
_YARDSTICK = 4
_DISTANCES_PER_BATCH = 1 << 22
# Clamp distances above floating-point error to keep their ratios numerically stable.
_MIN_DISTANCE = 1e-5


@dataclass(frozen=True)
class CentroidGraph:
    """A graph with one row of ``centroids`` per posting list and adjacency lists in ``links``."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int) -> "CentroidGraph":
        """Fit ``num_clusters`` equal-sized clusters to ``sample``, deduplicating the centroids."""
        means = np.array(_compute_balanced_centroids(sample, num_clusters))
        centroids = means / np.maximum(
            np.linalg.norm(means, axis=1, keepdims=True), 1e-12
        )
        centroids = centroids[
            np.sort(np.unique(centroids.round(4), axis=0, return_index=True)[1])
        ]
        neighbours, _ = _find_nearest_centroids(
            centroids, centroids, _NUM_NEIGHBOURS + 1
        )
        # Skip links at exponential strides keep the graph connected even across distant clusters.
        strides = 4 ** np.arange((len(centroids).bit_length() + 1) // 2)
        skip_links = (np.arange(len(centroids))[:, None] + strides) % len(centroids)
        return cls(centroids, np.hstack([neighbours, skip_links]).astype(np.int32))

    def assign(
        self, vectors: np.ndarray, max_replicas: int, max_ratio: float
    ) -> tuple[list, list]:
        """Assign each vector to its nearest posting list, replicating boundary vectors.

        A vector is assigned to at most ``max_replicas`` lists in total, each within ``max_ratio``
        times the nearest distance. A list is skipped if it is closer to an already selected list
        than to the vector, since a query would probe both anyway. Returns the list ids, nearest
        first, and their distance ratios.
        """
        list_ids, distances = _find_nearest_centroids(
            vectors, self.centroids, max_replicas
        )
        selected = distances <= max_ratio * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            candidate = self.centroids[list_ids[:, rank]]
            for prev_rank in range(rank):
                centroid_distances = 1 - np.vecdot(
                    candidate, self.centroids[list_ids[:, prev_rank]]
                )
                selected[:, rank] &= ~selected[:, prev_rank] | (
                    centroid_distances > distances[:, rank]
                )
        return tuple(
            [row[mask] for row, mask in zip(values, selected)]
            for values in (list_ids, distances / distances[:, :1])
        )

    def ratios(self, query: np.ndarray) -> np.ndarray:
        """Return each list's distance to ``query``, relative to the ``_YARDSTICK``-th nearest."""
        distances = _cosine_distances(self.centroids, query)
        return distances / np.sort(distances)[:_YARDSTICK][-1]

    def search(
        self, query: np.ndarray, max_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lists visited by a beam search, nearest first, and their distance ratios.

        The search expands every list that is in the beam or within ``max_ratio`` times the
        reference distance: that of the ``_YARDSTICK``-th nearest list to ``query`` so far.
        """
        visited = np.arange(
            0, len(self.centroids), max(len(self.centroids) // _ENTRY_POINTS, 1)
        )
        distances = _cosine_distances(self.centroids[visited], query)
        expanded = np.zeros(len(visited), bool)
        while True:
            beam = np.sort(distances)[:_BEAM_WIDTH]
            reference_distance = beam[:_YARDSTICK][-1]
            frontier = ~expanded & (
                distances <= max(max_ratio * reference_distance, beam[-1])
            )
            if not frontier.any():
                order = np.argsort(distances, kind="stable")
                return visited[order], distances[order] / reference_distance
            new_ids = np.setdiff1d(self.links[visited[frontier]], visited)
            visited = np.concatenate([visited, new_ids])
            distances = np.concatenate(
                [distances, _cosine_distances(self.centroids[new_ids], query)]
            )
            expanded = np.concatenate(
                [expanded | frontier, np.zeros(len(new_ids), bool)]
            )


def _cosine_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(1 - left @ right.T, _MIN_DISTANCE)


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and distances of each vector's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    batch_size = max(_DISTANCES_PER_BATCH // len(centroids), 1)
    list_ids, distances = [], []
    for start in range(0, len(vectors), batch_size):
        batch_distances = _cosine_distances(
            vectors[start : start + batch_size], centroids
        )
        rows = np.arange(len(batch_distances))[:, None]
        nearest = np.argpartition(batch_distances, k - 1, axis=1)[:, :k]
        nearest = nearest[rows, np.argsort(batch_distances[rows, nearest], axis=1)]
        list_ids.append(nearest.astype(np.int32))
        distances.append(batch_distances[rows, nearest])
    return np.concatenate(list_ids), np.concatenate(distances)


def _compute_balanced_centroids(vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """Compute ``k`` centroids by bisecting k-means, sizing each split to keep clusters balanced."""
    if k == 1:
        return [vectors.mean(axis=0)]
    split_index = len(vectors) * (k // 2) // k
    direction = vectors[np.argmin(vectors @ vectors[0])] - vectors[0]
    for _ in range(_SPLIT_PASSES):
        order = np.argpartition(vectors @ direction, split_index)
        left = vectors[order[:split_index]]
        right = vectors[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _compute_balanced_centroids(left, k // 2) + _compute_balanced_centroids(
        right, k - k // 2
    )
