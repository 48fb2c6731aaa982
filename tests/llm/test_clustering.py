import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_row_counts
from tests.llm.vectors import make_clustered_vectors, create_embeddings_df
from tickertone.llm import queries
from tickertone.llm.clustering import (
    CENTROID_SCHEMA,
    cluster_from_centroids,
    cluster_vectors,
)
from tickertone.llm.simplex import Simplex
from tickertone.sources.tables import create_local_dataframe


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def pairwise_squared_distances(points, other_points):
    return np.square(points[:, None] - other_points).sum(axis=2)


def reference_kmeans(rows, num_clusters, steps=5):
    """Run brute-force k-means and return the (id, cluster, squared distance) rows and the centroids."""
    ids = [vec_id for vec_id, _ in rows]
    points = np.floor(256 * np.array([vector for _, vector in rows])).astype(int)
    order = sorted(
        range(len(ids)),
        key=lambda i: (ids[i] is None, sha256(f"2:{ids[i]}"), points[i].tolist()),
    )
    centroids = points[order[:num_clusters]]
    for _ in range(steps):
        labels = pairwise_squared_distances(points, centroids).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = (
                points[labels == cluster].sum(axis=0) // (labels == cluster).sum()
            )
    distances = pairwise_squared_distances(points, centroids)
    return (
        list(
            zip(ids, distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist())
        ),
        centroids.tolist(),
    )


def assert_matches_reference(clustering, rows, num_clusters):
    assignments, centroids = reference_kmeans(rows, num_clusters)
    actual = collect_row_counts(clustering.assignments.drop("compared"))
    assert sorted(actual.elements(), key=str) == sorted(assignments, key=str)
    cluster_dists = [
        [distance for _, cluster, distance in assignments if cluster == i]
        for i in range(len(centroids))
    ]
    expected_clusters = [
        (i, centroids[i], len(dists), sum(dists))
        for i, dists in enumerate(cluster_dists)
    ]
    assert sorted(clustering.clusters.collect()) == expected_clusters


@settings(max_examples=300)
@given(
    st.integers(0, 10_000),
    st.integers(1, 12),
    st.integers(1, 14),
    st.sampled_from([2, 300, 10**7]),
    st.booleans(),
)
def test_distance_bounds_hold_for_near_planar_and_distant_points(
    seed, dimension, pivots, max_coord, near_planar
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-max_coord, max_coord, (30, dimension))
    if near_planar:
        plane = rng.integers(-2, 3, (min(2, dimension), dimension))
        points = points[:, :2] @ plane + rng.integers(0, 2, points.shape)
    points[-3:] = 10**8 + rng.integers(0, 2, (3, dimension))
    simplex = Simplex(points[:15], pivots)
    lower, upper = simplex.bounds(simplex.apexes(points), simplex.apexes(points))
    assert (lower <= pairwise_squared_distances(points, points)).all() and (
        pairwise_squared_distances(points, points) <= upper
    ).all()


def test_distance_bounds_prune_most_comparisons_on_clustered_data(spark):
    rows = list(
        enumerate(make_clustered_vectors(1, 3000, 48, centres=12, noise=0.1).tolist())
    )
    clustering = cluster_vectors(
        create_embeddings_df(spark, rows).repartition(5), clusters=30, dimension=48
    )
    assert_matches_reference(clustering, rows, 30)
    assert clustering.assignments.agg({"compared": "avg"}).first()[0] < 30 / 5


@pytest.mark.parametrize("pivots", [1, 4])
def test_handles_ties_duplicates_and_empty_clusters_on_coarse_grid(spark, pivots):
    grid = np.random.default_rng(2).integers(-2, 2, (400, 3)) / 256
    rows = list(enumerate([*grid.tolist(), *[grid[0].tolist()] * 200]))
    clustering = cluster_vectors(
        create_embeddings_df(spark, rows), clusters=12, dimension=3, pivots=pivots
    )
    assert_matches_reference(clustering, rows, 12)
    assert clustering.clusters.filter("size = 0").count() > 0


def test_skips_invalid_vectors_and_keeps_duplicate_and_null_ids(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (None, [0.0, 0.0]),
        (2, [-3e5, 1e5]),
        (2, [0.25, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [0.5] * 100_000,
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        *[(vec_id, None) for vec_id in range(100, 2000)],
    ]
    for k in (2, 9):
        assert_matches_reference(
            cluster_vectors(create_embeddings_df(spark, rows), k, dimension=2),
            valid_rows,
            k,
        )


def test_handles_empty_input_and_rejects_values_too_large_for_exact_distances(spark):
    assignments_df, clusters_df = cluster_vectors(
        create_embeddings_df(spark, []), clusters=3, dimension=2
    )
    assert assignments_df.collect() == clusters_df.collect() == []
    with pytest.raises(Exception, match="choose a smaller scale"):
        cluster_vectors(
            create_embeddings_df(spark, [(1, [1e30, 0.0])]), clusters=3, dimension=2
        )


def test_query_matches_reference_kmeans_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    assignments, centroids = reference_kmeans(rows, 40)
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == i)
        for i in range(40)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert sorted(
        queries.vector_clusters(spark, sample_dir).drop("compared").collect()
    ) == sorted(expected)


def test_resumed_run_matches_uninterrupted_run_and_assigns_new_vectors(spark):
    vectors = make_clustered_vectors(7, 400, 8, centres=6, noise=0.8)
    rows = list(enumerate(vectors[:300].tolist()))
    new_rows = list(enumerate(vectors[300:].tolist()))
    centroids_df = create_local_dataframe(
        spark, enumerate(reference_kmeans(rows, 9, steps=3)[1]), CENTROID_SCHEMA
    )
    resumed = cluster_from_centroids(
        create_embeddings_df(spark, rows), centroids_df, steps=2
    )
    assert_matches_reference(resumed, rows, 9)

    distances = pairwise_squared_distances(
        np.floor(256 * vectors[300:]), np.array(reference_kmeans(rows, 9)[1])
    )
    assignments_df = cluster_from_centroids(
        create_embeddings_df(spark, [*new_rows, (900, None), (901, [1.0])]),
        resumed.clusters,
    ).assignments
    assert sorted(assignments_df.drop("compared").collect()) == list(
        zip(range(100), distances.argmin(1), distances.min(1))
    )


def test_stops_early_when_centroids_converge(spark):
    centroids_df = create_local_dataframe(
        spark, [(0, [0]), (1, [900])], CENTROID_SCHEMA
    )
    clusters_df = cluster_from_centroids(
        create_embeddings_df(spark, [(1, [1.0]), (2, [4.0])]), centroids_df, steps=10**9
    ).clusters
    assert sorted(clusters_df.collect()) == [(0, [256], 1, 0), (1, [1024], 1, 0)]


@pytest.mark.parametrize(
    "centroids",
    [
        [],
        [(0, [1]), (1, None)],
        [(0, [1, 2]), (1, [3])],
        [(0, [1]), (2, [3])],
        [(0, [2**40])],
    ],
)
def test_rejects_invalid_centroids(spark, centroids):
    with pytest.raises(ValueError, match="centroids must"):
        cluster_from_centroids(
            create_embeddings_df(spark, []),
            create_local_dataframe(spark, centroids, CENTROID_SCHEMA),
        )
