"""The n-simplex projection (Connor, Vadicamo and Rabitti, 2017) for integer vectors.

The distances between n pivots define a base simplex, and a vector's distances to them define its *apex*: n - 1
coordinates within the base plus an altitude. The distance between two apexes is a lower bound on the distance
between their vectors. Reflecting one apex across the base gives an upper bound.
"""

import numpy as np

# Minimum pivot altitude as a fraction of the farthest vector's distance. Lower pivots make the coordinates unstable.
_DEGENERACY_TOLERANCE = 0.01


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = vectors - point
    return np.einsum("ij,ij->i", differences, differences)


class Simplex:
    """A base simplex of at most ``size`` pivots from ``candidates``, each the farthest from the base built so far."""

    def __init__(self, candidates: np.ndarray, size: int):
        self.pivots = candidates[_select_pivots(candidates, size)]
        self._edges = squared_distances(self.pivots[1:], self.pivots[0])
        gram = self._edge_products(self.pivots[1:])[1]
        self._to_base = np.linalg.inv(np.linalg.cholesky(gram))

        # Bound an apex's rounding error relative to its norm. The altitude is a square root, which amplifies errors.
        orthogonality_error = np.linalg.norm(
            self._to_base @ gram @ self._to_base.T - np.eye(len(gram))
        )
        conditioning = 1 + np.linalg.norm(self._to_base) * np.sqrt(
            self._edges.max(initial=0)
        )
        squared_norm_error = (
            orthogonality_error
            + (len(self.pivots) * conditioning) ** 2 * np.finfo(np.float64).eps
        )
        self._tolerance = 2 * np.sqrt(squared_norm_error) + np.finfo(np.float32).eps

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Project each vector to a row of float32 apex coordinates, using only its distances to the pivots."""
        origin_sq_distances, products = self._edge_products(vectors)
        base_coords = products @ self._to_base.T
        altitudes = np.sqrt(
            np.maximum(
                origin_sq_distances - np.einsum("ij,ij->i", base_coords, base_coords), 0
            )
        )
        return np.column_stack([base_coords, altitudes]).astype(np.float32)

    def bounds(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the squared distance between the vectors of each pair of apexes."""
        left = left.astype(np.float64)
        right = right.astype(np.float64)
        squared_norm_sums = np.add.outer(
            np.square(left).sum(axis=1), np.square(right).sum(axis=1)
        )
        midpoint = squared_norm_sums - 2 * left[:, :-1] @ right[:, :-1].T
        margin = (
            2 * np.outer(left[:, -1], right[:, -1])
            + 6 * self._tolerance * squared_norm_sums
        )
        return midpoint - margin, midpoint + margin

    def _edge_products(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances to the first pivot and, by the law of cosines, dot products with its edges."""
        distances = np.column_stack(
            [squared_distances(vectors, pivot) for pivot in self.pivots]
        )
        return distances[:, 0], (distances[:, :1] - distances[:, 1:] + self._edges) / 2


def _select_pivots(candidates: np.ndarray, size: int) -> list[int]:
    pivot_indices = [0]
    residuals = (candidates - candidates[0]).astype(np.float64)
    min_altitude = _DEGENERACY_TOLERANCE * np.linalg.norm(residuals, axis=1).max()
    while (
        len(pivot_indices) < size
        and (altitudes := np.linalg.norm(residuals, axis=1)).max() > min_altitude
    ):
        pivot_indices.append(int(altitudes.argmax()))
        direction = residuals[pivot_indices[-1]] / altitudes.max()
        residuals -= np.outer(residuals @ direction, direction)
    return pivot_indices
