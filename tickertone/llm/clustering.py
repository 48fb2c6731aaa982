"""Lloyd's k-means in exact integer arithmetic, using n-simplex projection bounds to prune candidate centroids."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.batches import to_list_array, to_matrix, map_blocks
from tickertone.llm.simplex import Simplex, squared_distances
from tickertone.schemas import conform_to_schema, require_columns
from tickertone.sources.tables import create_local_dataframe
from tickertone.sources.workspace import materialize, staged

MAX_CENTROID_VALUES = 1 << 22
"""Maximum number of values across all centroids (32 MB), since every task receives a full copy."""

SCALE, PIVOTS = 256, 48
CENTROID_SCHEMA = {"cluster": "int", "centroid": "array<bigint>"}
_MAX_CHUNK_VALUES = 1 << 18


class ClusteringResult(NamedTuple):
    """Output of a k-means run.

    ``assignments`` has one row per vector: ``vec_id``, ``cluster``, the squared ``distance`` to its centroid, and the
    number of exact distance computations (``compared``). ``clusters`` has ``cluster``, ``centroid``, ``size`` and
    ``inertia``.
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors_df: DataFrame,
    clusters: int,
    dimension: int,
    steps: int = 5,
    scale: int = SCALE,
    seed: int = 2,
    pivots: int = PIVOTS,
) -> ClusteringResult:
    """Run k-means on vectors (``vec_id``, ``embedding``), quantising each component x to ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, numbered in that order. Each
    of the ``steps`` iterations assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and
    updates each non-empty cluster's centroid to the floor of its mean. A final assignment pass follows. Integer
    arithmetic makes the result independent of partitioning. Up to ``pivots`` pivots are chosen from the origin and the
    initial centroids; more pivots prune more distance computations.

    The quantised vectors and their apexes are staged in shared storage once. Each iteration reads them without a
    shuffle, and each task emits one partial sum per cluster, so skewed cluster sizes add no cost. Iteration stops early
    once no centroid changes, since further steps would have no effect.

    Vectors are dropped if they are null, have any length other than ``dimension``, or contain a null or non-finite
    value. With fewer vectors than clusters, each vector becomes a centroid, and empty input produces empty results.
    Duplicate rows are counted separately, null ids are kept but chosen last as initial centroids, and extra columns are
    dropped. A component large enough for squared distances to overflow 63 bits raises an error; use a smaller ``scale``
    to avoid it.
    """
    require_columns(vectors_df, ["vec_id", "embedding"], "embeddings")
    if (
        min(clusters, dimension, pivots, steps + 1) < 1
        or clusters * dimension > MAX_CENTROID_VALUES
    ):
        raise ValueError(
            f"sizes must be positive, and all centroids hold at most {MAX_CENTROID_VALUES:,} numbers"
        )
    spark = vectors_df.sparkSession
    points_df = _quantise_vectors(vectors_df, dimension, scale)
    centroids = _select_initial_centroids(points_df, clusters, seed, vectors_df.count())
    if not len(centroids):
        empty_df = points_df.limit(0).selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance", "0L AS compared"
        )
        return _summarize_clusters(
            empty_df, create_local_dataframe(spark, [], CENTROID_SCHEMA)
        )
    return _run_kmeans(points_df, centroids, steps, pivots)


def cluster_from_centroids(
    vectors_df: DataFrame,
    centroids_df: DataFrame,
    steps: int = 0,
    scale: int = SCALE,
    pivots: int = PIVOTS,
) -> ClusteringResult:
    """Run k-means like ``cluster_vectors``, starting from the ``clusters`` of an earlier run with the same ``scale``.

    With ``steps=0``, this only assigns vectors to the existing clusters. Otherwise the centroids are updated and keep
    their ids, so a resumed run exactly matches an uninterrupted one. Centroids must have contiguous ids from 0, equal
    lengths and no nulls. Anything else, including an empty centroid table, raises an error.
    """
    require_columns(vectors_df, ["vec_id", "embedding"], "embeddings")
    if min(pivots, steps + 1) < 1:
        raise ValueError("there must be a pivot, and steps cannot be negative")
    initial_centroids = _collect_centroids(centroids_df)
    return _run_kmeans(
        _quantise_vectors(vectors_df, initial_centroids.shape[1], scale),
        initial_centroids,
        steps,
        pivots,
    )


def _run_kmeans(
    points_df: DataFrame, centroids: np.ndarray, steps: int, pivots: int
) -> ClusteringResult:
    # Include the origin as a pivot: bounds are tight for centroids near the simplex base, and a cluster mean tends to
    # lie between its initial centroid and the origin.
    simplex = Simplex(np.vstack([np.zeros_like(centroids[0]), centroids]), pivots)

    def compute_apexes(block: pa.Array) -> pa.Array:
        return to_list_array(simplex.apexes(to_matrix(block, np.int64)))

    with staged(
        points_df.withColumn(
            "apex",
            map_blocks("point", compute_apexes, pa.list_(pa.float32()), "project"),
        )
    ) as projected_df:
        for _ in range(steps):
            centroids, previous_centroids = (
                _update_centroids(projected_df, simplex, centroids),
                centroids,
            )
            if np.array_equal(centroids, previous_centroids):
                break
        assignments_df = materialize(
            _assign_clusters(projected_df, simplex, centroids), "cluster-assignments"
        )
    return _summarize_clusters(
        assignments_df,
        create_local_dataframe(
            points_df.sparkSession, enumerate(centroids.tolist()), CENTROID_SCHEMA
        ),
    )


def find_nearest_centroids(
    points: np.ndarray,
    centroids: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid id, squared distance to it, and number of exact distance computations.

    A centroid is pruned if its lower bound exceeds the smallest upper bound or the best distance found so far.
    """
    nearest_ids = np.zeros(len(points), np.int32)
    comparison_counts = np.zeros(len(points), np.int64)
    best_distances = np.full(len(points), np.iinfo(np.int64).max)
    is_candidate = lower_bounds <= upper_bounds.min(axis=1, keepdims=True)
    for cluster_id in np.flatnonzero(is_candidate.any(axis=0)):
        indices = np.flatnonzero(
            is_candidate[:, cluster_id]
            & (lower_bounds[:, cluster_id] <= best_distances)
        )
        exact_distances = squared_distances(points[indices], centroids[cluster_id])
        is_closer = exact_distances < best_distances[indices]
        nearest_ids[indices[is_closer]], best_distances[indices[is_closer]] = (
            cluster_id,
            exact_distances[is_closer],
        )
        comparison_counts[indices] += 1
    return nearest_ids, best_distances, comparison_counts


def _collect_centroids(centroids_df: DataFrame) -> np.ndarray:
    require_columns(centroids_df, CENTROID_SCHEMA, "centroids")
    exploded_df = conform_to_schema(centroids_df, CENTROID_SCHEMA).select(
        "cluster", F.posexplode_outer("centroid").alias("place", "value")
    )
    sort_keys = [("cluster", "ascending"), ("place", "ascending")]
    table = exploded_df.limit(MAX_CENTROID_VALUES + 1).toArrow().sort_by(sort_keys)
    if not 0 < len(table) <= MAX_CENTROID_VALUES or any(
        column.null_count for column in table.columns
    ):
        raise ValueError(
            f"centroids must hold from 1 to {MAX_CENTROID_VALUES:,} numbers in all, and no null"
        )
    cluster_ids, positions, values = (
        column.to_numpy().astype(np.int64) for column in table.columns
    )
    dimension = int(positions.max()) + 1
    if len(table) % dimension or not np.array_equal(
        cluster_ids * dimension + positions, np.arange(len(table))
    ):
        raise ValueError(
            "centroids must be equally long and numbered from 0 without gaps or repeats"
        )
    if np.abs(values.astype(np.float64)).max() > _max_safe_coordinate(dimension):
        raise ValueError(
            f"centroids must lie within {_max_safe_coordinate(dimension):,} of zero"
        )
    return values.reshape(-1, dimension)


def _max_safe_coordinate(dimension: int) -> int:
    return math.isqrt(2**60 // dimension)


def _quantise_vectors(vectors_df: DataFrame, dimension: int, scale: int) -> DataFrame:
    max_coordinate = _max_safe_coordinate(dimension)
    embeddings_df = vectors_df.select(
        "vec_id", F.col("embedding").cast("array<double>")
    )
    is_valid = (F.size("embedding") == dimension) & F.forall(
        "embedding", lambda value: F.abs(value) < math.inf
    )
    is_in_range = (
        F.greatest(F.array_max("embedding"), -F.array_min("embedding")) * scale
        < max_coordinate
    )
    quantised = F.transform(
        "embedding", lambda value: F.floor(value * scale).cast("int")
    )
    overflow_error = F.raise_error(
        F.lit(
            f"scaled components must lie within {max_coordinate:,} of zero; choose a smaller scale"
        )
    )
    return embeddings_df.filter(is_valid).select(
        "vec_id",
        F.when(is_in_range, quantised).otherwise(overflow_error).alias("point"),
    )


def _select_initial_centroids(
    points_df: DataFrame, num_centroids: int, seed: int, row_count: int
) -> np.ndarray:
    """Return the points with the smallest seeded id hashes.

    Points are filtered by a hash threshold before sorting to reduce data transfer. The threshold is raised if too few
    points pass.
    """
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample_fraction = 16 * num_centroids / max(row_count, 1)
    while True:
        candidates_df = (
            points_df.filter(id_hash < f"{int(sample_fraction * 16**13):013x}")
            if sample_fraction < 1
            else points_df
        )
        centroids = (
            candidates_df.orderBy(id_hash.asc_nulls_last(), "point")
            .limit(num_centroids)
            .toArrow()["point"]
            .combine_chunks()
        )
        if len(centroids) == num_centroids or sample_fraction >= 1:
            return (
                to_matrix(centroids, np.int64)
                if len(centroids)
                else np.empty((0, 0), np.int64)
            )
        sample_fraction *= 16


def _iter_assignment_chunks(
    batches: Iterator[pa.RecordBatch], simplex: Simplex, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, tuple[np.ndarray, ...]]]:
    """Yield size-limited chunks of rows, each with its point matrix and ``find_nearest_centroids`` result."""
    centroid_apexes = simplex.apexes(centroids)
    chunk_size = max(64, _MAX_CHUNK_VALUES // max(centroids.shape))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            points = to_matrix(chunk["point"], np.int64)
            apexes = to_matrix(chunk["apex"], np.float32)
            yield chunk, points, find_nearest_centroids(
                points, centroids, *simplex.bounds(apexes, centroid_apexes)
            )


def _update_centroids(
    projected_df: DataFrame, simplex: Simplex, centroids: np.ndarray
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for _, points, (nearest_ids, _, _) in _iter_assignment_chunks(
            batches, simplex, centroids
        ):
            order = np.argsort(nearest_ids)
            cluster_ids, group_starts, counts = np.unique(
                nearest_ids[order], return_index=True, return_counts=True
            )
            sums[cluster_ids] += np.add.reduceat(points[order], group_starts)
            sizes[cluster_ids] += counts
        non_empty_ids = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cluster": non_empty_ids,
                "size": sizes[non_empty_ids],
                "sums": to_list_array(sums[non_empty_ids]),
            }
        )

    means = (
        projected_df.select("point", "apex")
        .mapInArrow(
            compute_partial_sums, "cluster bigint, size bigint, sums array<bigint>"
        )
        .select("cluster", "size", F.posexplode("sums").alias("place", "total"))
        .groupBy("cluster", "place")
        .agg(
            F.sum(F.col("total").cast("decimal(28)")).alias("total"),
            F.sum("size").alias("size"),
        )
        .selectExpr("cluster", "place", "(total - pmod(total, size)) DIV size AS mean")
        .toArrow()
    )
    updated_centroids = centroids.copy()
    updated_centroids[means["cluster"].to_numpy(), means["place"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return updated_centroids


def _assign_clusters(
    projected_df: DataFrame, simplex: Simplex, centroids: np.ndarray
) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, assignments in _iter_assignment_chunks(
            batches, simplex, centroids
        ):
            yield pa.record_batch(
                [chunk["vec_id"], *assignments],
                ["vec_id", "cluster", "distance", "compared"],
            )

    id_type = dict(projected_df.dtypes)["vec_id"]
    return projected_df.mapInArrow(
        assign, f"vec_id {id_type}, cluster int, distance bigint, compared bigint"
    )


def _summarize_clusters(
    assignments_df: DataFrame, centroids_df: DataFrame
) -> ClusteringResult:
    stats_df = assignments_df.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    return ClusteringResult(
        assignments_df, centroids_df.join(stats_df, "cluster", "left").fillna(0)
    )
