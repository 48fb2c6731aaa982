"""Shared training utilities for the sequence taggers: bounded sampling, hashed feature indexing and an optimiser."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OVERSAMPLING_FACTOR = 8


def bounded_sample(
    df: DataFrame, sample_hash: Column, row_count: int, limit: int
) -> DataFrame:
    """Return up to ``limit`` distinct rows with the lowest values of the 64-bit ``sample_hash``.

    A map-side filter first drops rows whose hash is far above the expected cutoff for ``row_count`` rows. Without it,
    every task would send its own top ``limit`` rows to the single task that applies the global limit.
    """
    fraction = _OVERSAMPLING_FACTOR * limit / max(row_count, 1)
    return (
        df.where(sample_hash / F.lit(2.0**64) + 0.5 <= fraction)
        .distinct()
        .orderBy(sample_hash)
        .limit(limit)
    )


class FeatureIndexer:
    """Assigns indices to hashed features seen in at least ``min_examples`` training examples. All others map to 0."""

    def __init__(
        self, features: Sequence[np.ndarray], example_ids: np.ndarray, min_examples: int
    ):
        occurrences = pd.DataFrame(
            {
                "feature": np.concatenate(features),
                "example": np.tile(example_ids, len(features)),
            }
        )
        keys, example_counts = np.unique(
            occurrences.drop_duplicates()["feature"], return_counts=True
        )
        self._keys = pd.Index(keys[example_counts >= min_examples])

    def __len__(self) -> int:
        return len(self._keys) + 1

    def numbers(self, features: Sequence[np.ndarray]) -> list[np.ndarray]:
        return [self._keys.get_indexer(feature) + 1 for feature in features]

    def totals(
        self, feature_indices: Sequence[np.ndarray], weights: np.ndarray
    ) -> np.ndarray:
        """For each known feature, sum the weights of the words that have it."""
        totals = sum(
            np.bincount(indices, weights, len(self)) for indices in feature_indices
        ).astype(np.float64)
        totals[0] = 0
        return totals


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Run full-batch AdaGrad with momentum. Uses only gradients, since loopy inference provides no loss values."""
    weights = initial_weights.astype(np.float64)
    velocity = np.zeros(len(initial_weights))
    squared_grad_sum = np.ones(len(initial_weights))
    for _ in range(steps):
        gradient = gradient_fn(weights)
        squared_grad_sum += gradient**2
        velocity = 0.8 * velocity - learning_rate * gradient / np.sqrt(squared_grad_sum)
        weights += velocity
    return weights
