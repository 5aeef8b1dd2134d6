"""Inverted file index with product-quantized residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
CODEWORDS = 256

_KMEANS_ROUNDS = 8


@dataclass(frozen=True)
class ProductQuantizer:
    """Assigns each vector to its nearest centroid's list and encodes the residual as bytes.

    ``codebooks`` has the shape subspaces x codewords x ``SUBSPACE_WIDTH``.
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> "ProductQuantizer":
        """Train on a shuffled sample whose dimension is a multiple of ``SUBSPACE_WIDTH``."""
        if not len(sample):
            sample = np.zeros((1, sample.shape[1]))
        centroids = np.unique(_fit_kmeans(sample, n_lists), axis=0)
        subspaces = _split_subspaces(
            sample - centroids[_find_nearest_centers(sample, centroids)]
        )
        return cls(
            centroids,
            np.array([_fit_kmeans(subspace, CODEWORDS) for subspace in subspaces]),
        )

    def assign(
        self, vectors: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's list id and a mask of the lists whose cell is within ``radius``."""
        sq_distances = _squared_distances(vectors, self.centroids)
        list_ids = sq_distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids)
        )
        return (
            list_ids,
            sq_distances - sq_distances.min(axis=1, keepdims=True)
            <= 2 * radius * centroid_distances,
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's code and reconstruction error."""
        subspaces = _split_subspaces(vectors - self.centroids[list_ids])
        codes = np.array(
            [
                _find_nearest_centers(subspace, codebook)
                for subspace, codebook in zip(subspaces, self.codebooks)
            ]
        )
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return codes.T.astype(np.uint8), np.sqrt(
            np.square(subspaces - decoded).sum(axis=(0, 2))
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute one list's asymmetric distance matrix (codes x queries) using lookup tables."""
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        subspaces = _split_subspaces(queries - self.centroids[list_id])
        for subspace, codebook, subspace_codes in zip(
            subspaces, self.codebooks, codes.T
        ):
            sq_distances += _squared_distances(codebook, subspace)[subspace_codes]
        return np.sqrt(sq_distances, out=sq_distances)


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    subvectors = vectors.reshape(
        len(vectors), vectors.shape[1] // SUBSPACE_WIDTH, SUBSPACE_WIDTH
    )
    return np.ascontiguousarray(subvectors.swapaxes(0, 1), np.float32)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = left @ (-2 * right.T)
    sq_distances += np.square(left).sum(axis=1)[:, None]
    sq_distances += np.square(right).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def _find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, len(points) * len(centers) // 2**20 + 1)
    half_sq_norms = np.square(centers).sum(axis=1) / 2
    return np.concatenate(
        [(block @ centers.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    centers = points[:k].copy()
    for _ in range(_KMEANS_ROUNDS):
        assignments = _find_nearest_centers(points, centers)
        sizes = np.bincount(assignments, minlength=len(centers))
        sums = np.array(
            [np.bincount(assignments, column, len(centers)) for column in points.T]
        ).T
        centers[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centers
