"""IVF product quantization: assign each vector to an inverted list and encode its residual as one byte per subspace.

A list's centroid is the sum of one centroid per level, and each level is fitted on the residuals of the previous
levels. This lets a bounded training sample support any number of lists.
"""

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
CODEWORDS = 256
CENTROIDS_PER_LEVEL = 256

_ROWS_PER_CENTROID = 8
_CODEBOOK_ROWS = 2048
_ITERATIONS = 8
_ROWS_PER_BATCH = 1024


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(vectors, len(vectors) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit at most `n_clusters` distinct centroids with a few Lloyd iterations. A poor fit only affects performance."""
    centroids = np.random.default_rng(0).permutation(np.unique(vectors, axis=0))[
        :n_clusters
    ]
    for _ in range(_ITERATIONS):
        _, cluster_ids, sizes = np.unique(
            find_nearest_centroids(vectors, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = np.stack(
            [np.bincount(cluster_ids, column) / sizes for column in vectors.T], axis=1
        )
    return np.unique(centroids, axis=0)


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ quantizer with coarse centroids for each level and a residual codebook for each subspace."""

    levels: list[np.ndarray]
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, one_level: bool = False
    ) -> "Quantizer":
        """Fit a quantizer with about `n_lists` inverted lists, capped at a single level's capacity if `one_level`."""
        max_centroids, levels, residuals = (
            min(CENTROIDS_PER_LEVEL, max(2, len(sample) // _ROWS_PER_CENTROID)),
            [],
            sample,
        )
        while not levels or n_lists > 1 and not one_level:
            levels.append(centroids := k_means(residuals, min(n_lists, max_centroids)))
            residuals, n_lists = residuals - centroids[
                find_nearest_centroids(residuals, centroids)
            ], math.ceil(n_lists / max_centroids)
        codebooks = [
            k_means(subspace, CODEWORDS)
            for subspace in _split_into_subspaces(residuals[:_CODEBOOK_ROWS])
        ]
        shape = (max(map(len, codebooks)), SUBSPACE_WIDTH)
        return cls(
            levels,
            np.stack([np.resize(codebook, shape) for codebook in codebooks]).astype(
                np.float32
            ),
        )

    @classmethod
    def unfitted(cls, dim: int) -> "Quantizer":
        """Return a trivial quantizer with one list and one codeword, which prunes no candidates."""
        return cls([np.zeros((1, dim))], _split_into_subspaces(np.zeros((1, dim))))

    @property
    def lists(self) -> int:
        return math.prod(map(len, self.levels))

    def centroids(self, list_ids: np.ndarray | int) -> np.ndarray:
        indices = np.unravel_index(
            list_ids, [len(centroids) for centroids in self.levels]
        )
        return sum(centroids[index] for centroids, index in zip(self.levels, indices))

    def nearest_lists(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's `k` nearest lists, closest first, using beam search over the levels."""
        list_ids = np.zeros((len(vectors), 1), np.int64)
        residuals = vectors[:, None].astype(np.float32)
        rows = np.arange(len(vectors))[:, None]
        for centroids in (level.astype(np.float32) for level in self.levels):
            distances = squared_distances(
                residuals.reshape(-1, vectors.shape[1]), centroids
            ).reshape(len(vectors), -1)
            top_k = np.argpartition(distances, min(k, distances.shape[1]) - 1)[:, :k]
            beam_ids, centroid_ids = np.divmod(
                top_k[rows, np.argsort(distances[rows, top_k])], len(centroids)
            )
            list_ids = list_ids[rows, beam_ids] * len(centroids) + centroid_ids
            residuals = residuals[rows, beam_ids] - centroids[centroid_ids]
        return list_ids

    def lists_within(
        self, vectors: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest list and a mask of the lists to probe. Requires a single level.

        A list is probed if the hyperplane bisecting its centroid and the nearest one is within `radius` of the vector.
        """
        (centroids,) = self.levels
        distances = squared_distances(vectors, centroids)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(squared_distances(centroids[list_ids], centroids), 0)
        )
        return (
            list_ids,
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * radius * centroid_distances + 1e-9,
        )

    def recall(
        self, vectors: np.ndarray, neighbors: np.ndarray, n_probes: int
    ) -> float:
        """Return the fraction of pairs in which either vector probes the other's nearest list."""
        vector_lists, neighbor_lists = (
            self.nearest_lists(side, n_probes) for side in (vectors, neighbors)
        )
        return float(
            (
                (vector_lists == neighbor_lists[:, :1])
                | (neighbor_lists == vector_lists[:, :1])
            )
            .any(axis=1)
            .mean()
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes relative to its list's centroid, and its Euclidean reconstruction error."""
        residuals = _split_into_subspaces(vectors - self.centroids(list_ids))
        codes = np.stack(
            [
                find_nearest_centroids(subspace, codebook)
                for subspace, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def coded_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from one list's encoded vectors to queries, using a lookup table per subspace."""
        residuals = _split_into_subspaces(queries - self.centroids(list_id))
        squared_norms = np.take_along_axis(
            (self.codebooks**2).sum(axis=2), codes.T, axis=1
        ).sum(axis=0)
        distances = squared_norms[:, None] + (residuals**2).sum(axis=(0, 2))
        for code, codebook, subspace in zip(codes.T, self.codebooks, -2 * residuals):
            distances += (codebook @ subspace.T)[code]
        return distances


def _split_into_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into an array of shape (subspaces, vectors, `SUBSPACE_WIDTH`), zero-padding the last subspace."""
    padded = np.zeros(
        (len(vectors), math.ceil(vectors.shape[1] / SUBSPACE_WIDTH) * SUBSPACE_WIDTH),
        np.float32,
    )
    padded[:, : vectors.shape[1]] = vectors
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)
    )
