"""Small synthetic vector datasets for tests."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import with_conflicting_columns
from tickertone.sources.tables import create_local_dataframe


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``vec_id`` and ``embedding``, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
        )
    )


def make_clustered_vectors(
    seed: int, count: int, dimension: int, centres: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    assigned_centroids = rng.normal(size=(centres, dimension))[
        rng.integers(centres, size=count)
    ]
    return assigned_centroids + noise * rng.normal(size=(count, dimension))
