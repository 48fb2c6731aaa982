"""Binary codes whose Hamming distances approximate the angles between vectors (Gong and Lazebnik, 2011)."""

from statistics import NormalDist
from typing import NamedTuple

import numpy as np

_FIT_ITERATIONS = 20


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, applying max-abs scaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / max_abs
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / norms, (norms * max_abs).ravel()


class Coder(NamedTuple):
    """Encodes a vector as sign bits after normalizing it, subtracting the mean ``centre`` and applying ``rotation``."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def random(cls, dimension: int, num_bits: int, seed: int) -> "Coder":
        return cls(
            np.zeros(dimension),
            _nearest_rotation(
                np.random.default_rng(seed).normal(size=(dimension, num_bits))
            ),
        )

    @classmethod
    def fit(cls, sample: np.ndarray, num_bits: int, seed: int) -> "Coder":
        """Fit by iterative quantisation (ITQ), alternately updating the codes and the rotation to minimise error."""
        unit_vectors = normalize_vectors(sample)[0]
        centre = unit_vectors.mean(axis=0)
        rotation = cls.random(sample.shape[1], num_bits, seed).rotation
        centred = unit_vectors - centre
        for _ in range(_FIT_ITERATIONS):
            # Adding the previous rotation regularises directions that the sample leaves unconstrained.
            rotation = _nearest_rotation(
                centred.T @ np.sign(centred @ rotation) + rotation
            )
        return cls(centre, rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code, packed into a row of 64-bit words."""
        sign_bits = (normalize_vectors(vectors)[0] - self.centre) @ self.rotation > 0
        return np.packbits(sign_bits, axis=1, bitorder="little").view(np.uint64)

    def extents(self, vectors: np.ndarray) -> np.ndarray:
        """Return a two-row array of the L2 norms and the unit vectors' distances from the centre."""
        unit_vectors, norms = normalize_vectors(vectors)
        return np.stack([norms, np.linalg.norm(unit_vectors - self.centre, axis=1)])

    def radii(
        self,
        query_extents: np.ndarray,
        min_scores: np.ndarray,
        extent_ranges: np.ndarray,
        confidence: float,
    ) -> np.ndarray:
        """Return the Hamming search radius for each query.

        A vector whose inner product with the query is at least its ``min_scores`` entry falls within the radius with
        probability ``confidence``. ``query_extents`` is the output of ``extents``, and ``extent_ranges`` holds the
        minimum and maximum of each extent over the searched vectors. These bound the angle between the centred unit
        vectors, which determines the probability that a bit differs.
        """
        num_bits, (norms, centre_distances) = self.rotation.shape[1], query_extents
        if confidence == 1:
            return np.full(len(min_scores), num_bits)
        with np.errstate(all="ignore"):
            squared_chords = 2 - 2 * (
                min_scores / norms / extent_ranges[0, :, None]
            ).min(axis=0)
            max_angle_distances = np.sqrt(
                np.maximum(centre_distances**2 - squared_chords, 0)
            ).clip(*extent_ranges[1])
            cosines = (
                centre_distances**2 + max_angle_distances**2 - squared_chords
            ) / (2 * centre_distances * max_angle_distances)
        cosines = np.where(np.isfinite(cosines), cosines, -1).clip(-1, 1)
        # The first estimate holds for a random rotation, the second for vectors on the vertices of the code hypercube.
        mismatch_prob = np.maximum(np.arccos(cosines) / np.pi, (1 - cosines) / 2)
        margin = NormalDist().inv_cdf(confidence) * np.sqrt(
            num_bits * mismatch_prob * (1 - mismatch_prob)
        )
        return (
            np.ceil(num_bits * mismatch_prob + margin)
            .clip(0, num_bits)
            .astype(np.int64)
        )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
