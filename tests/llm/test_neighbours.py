import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.vectors import make_clustered_vectors, create_embeddings_df
from tickertone.llm import queries
from tickertone.llm.batches import to_list_array
from tickertone.llm.binary_codes import Coder, normalize_vectors
from tickertone.llm.multi_index import MultiIndex
from tickertone.llm.neighbours import NeighbourIndex, _drop_excess_duplicates

RNG = np.random.default_rng(11)
VECTOR_DATASETS = {
    "without structure": RNG.normal(size=(3000, 64)),
    "clustered": make_clustered_vectors(1, 3000, 200, centres=40, noise=0.4),
    "in a narrow cone": 1 + 0.1 * RNG.normal(size=(3000, 32)),
    "of very different lengths": RNG.normal(size=(3000, 16))
    * RNG.lognormal(size=(3000, 1)),
    "a third near copies": np.vstack(
        [
            RNG.normal(size=(2000, 64)),
            make_clustered_vectors(2, 1000, 64, 1, noise=0.01),
        ]
    ),
}


def reference_neighbours(vectors, k):
    """Return exact top-k (query_id, rank, vec_id, score) rows by inner product for every 20th vector."""
    rows = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ][:k]
        rows += [
            (query_id, rank, i, pytest.approx(scores[i], rel=1e-12))
            for rank, i in enumerate(nearest, 1)
        ]
    return rows


def assert_high_recall(actual, vectors, k):
    actual, expected = sorted(actual), reference_neighbours(vectors, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [row.score for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], 1e-12
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


@settings(max_examples=60)
@given(
    st.integers(0, 1000),
    st.integers(1, 700),
    st.integers(1, 3),
    st.sampled_from([0.02, 0.2, 0.5]),
)
def test_probing_returns_exactly_the_codes_within_hamming_radius(
    seed, size, n_words, bit_density
):
    rng = np.random.default_rng(seed)
    codes, query_codes = (
        np.packbits(rng.random((n, 64 * n_words)) < bit_density, axis=1).view(np.uint64)
        for n in (size, 12)
    )
    distances = np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2, dtype=int)
    radii = np.array([0, 64 * n_words, *rng.choice(distances.ravel(), 10)])
    actual = [
        pair
        for batch in MultiIndex(codes).within(query_codes, radii)
        for pair in np.column_stack(batch).tolist()
    ]
    assert sorted(actual) == np.argwhere(distances <= radii[:, None]).tolist()


def test_learned_rotation_reduces_quantisation_error():
    vectors = VECTOR_DATASETS["clustered"]
    fitted_coder = Coder.fit(vectors[:1500], 64, seed=1)
    random_coder = Coder.random(200, 64, seed=1)
    held_out = normalize_vectors(vectors[1500:])[0] - fitted_coder.centre
    np.testing.assert_allclose(
        fitted_coder.rotation.T @ fitted_coder.rotation, np.eye(64), atol=1e-9
    )
    assert (
        np.abs(held_out @ fitted_coder.rotation).sum()
        > 1.5 * np.abs(held_out @ random_coder.rotation).sum()
    )


@pytest.mark.parametrize("kind", VECTOR_DATASETS)
def test_recall_against_brute_force_across_shards(spark, kind):
    vectors = VECTOR_DATASETS[kind]
    vectors_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = NeighbourIndex(vectors_df, fit_rows=500, shard_values=vectors.size // 4)
    assert index.shard_count > 2 and index.entries.count() == len(vectors)
    assert_high_recall(
        index.search(vectors_df.filter("vec_id % 20 = 0"), 10).collect(), vectors, 10
    )


def test_duplicates_span_shards_and_ties_break_by_id_regardless_of_partitioning(spark):
    vectors = np.vstack([RNG.integers(-3, 4, (400, 8)), np.full((800, 8), 3)]).astype(
        float
    )
    vectors_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    query_df = vectors_df.filter("vec_id % 20 = 0")
    index, other_index = (
        NeighbourIndex(vectors_df.repartition(n), shard_values=200 * 8) for n in (1, 7)
    )
    assert (
        max(size for _, size in index.entries.groupBy("shard").count().collect()) < 400
    )
    assert sorted(
        index.search(query_df, 5, confidence=1).collect()
    ) == reference_neighbours(vectors, 5)
    assert sorted(index.search(query_df, 5, 0.5).collect()) == sorted(
        other_index.search(query_df, 5, 0.5).collect()
    )


def test_drops_only_duplicates_that_cannot_reach_top_k():
    ids = np.random.default_rng(3).permutation(300)
    vectors = np.column_stack(
        [np.ones(300), np.where(ids < 290, ids % 2, ids) * 1e-300]
    )
    batch = pa.record_batch(
        {
            "vec_id": ids,
            "embedding": to_list_array(vectors),
            "code": to_list_array(np.zeros((300, 2), int)),
        }
    )
    assert sorted(_drop_excess_duplicates(batch, 5)["vec_id"].to_pylist()) == [
        *range(12),
        *range(290, 300),
    ]


def test_measured_recall_increases_with_confidence(spark):
    vectors_df = create_embeddings_df(
        spark, enumerate(VECTOR_DATASETS["without structure"][:600].tolist())
    )
    index = NeighbourIndex(vectors_df)
    assert (
        0
        < index.recall(vectors_df, 10, confidence=0.1)
        < 0.9
        < index.recall(vectors_df, 10)
    )


@pytest.mark.parametrize("scale", [1e-150, 1.0, 1e150])
def test_float64_ranks_vectors_indistinguishable_in_float32(spark, scale):
    rng = np.random.default_rng(5)
    vectors = scale * (rng.normal(size=32) + 1e-9 * rng.normal(size=(200, 32)))
    vectors_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = NeighbourIndex(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), 5, confidence=1
    )
    assert sorted(result_df.collect()) == reference_neighbours(vectors, 5)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.0, 1e-200]),
        (3, [3.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (4, [1.0] * 3),
        (5, [1.0] * 5000),
        (6, [-0.5] * 5000),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = create_embeddings_df(spark, rows)
    empty_df = create_embeddings_df(spark, [])
    index = NeighbourIndex(vectors_df)
    assert sorted(index.search(vectors_df, 20).collect()) == [
        *[
            (1, 1, 3, 3.0),
            (1, 2, 2, -2.0),
            (2, 1, 3, 0.0),
            (2, 2, 1, -2.0),
            (3, 1, 1, 3.0),
            (3, 2, 2, 0.0),
        ],
        *[(5, 1, 6, -2500.0), (6, 1, 5, -2500.0)],
    ]
    assert (
        index.search(empty_df, 20).collect()
        == NeighbourIndex(empty_df).search(vectors_df, 20).collect()
        == []
    )


def test_query_meets_recall_target_on_sample_data(spark, sample_dir):
    rows = sorted(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    assert [vec_id for vec_id, _ in rows] == list(range(len(rows)))
    assert_high_recall(
        queries.nearest_vectors(spark, sample_dir).collect(),
        np.array([row[1] for row in rows]),
        20,
    )


def test_saved_index_applies_updates_and_splits_shard_skewed_by_duplicates(
    spark, tmp_path
):
    vectors = make_clustered_vectors(5, 900, 16, centres=12, noise=0.5)
    path = f"{tmp_path}/index"
    vectors[400:] = vectors[20]
    stale_rows = [
        (i, (-vectors[i] if i < 50 else vectors[i]).tolist()) for i in range(400)
    ]
    initial_index = NeighbourIndex(
        create_embeddings_df(spark, [*stale_rows, (5000, (9 * vectors[0]).tolist())]),
        shard_values=3000,
    )
    assert initial_index.save(path) == 1

    changes = [
        *[(i, vectors[i].tolist()) for i in (*range(50), *range(400, 900))],
        (5000, None),
        (None, [1.0]),
    ]
    loaded_index = NeighbourIndex.load(spark, path)
    updated_index = loaded_index.updated(create_embeddings_df(spark, changes))
    before, after = (
        {row.vec_id: row for row in index.entries.collect()}
        for index in (loaded_index, updated_index)
    )
    assert sorted(after) == list(range(900)) and 5000 in before
    assert all(after[i].code == before[i].code for i in range(50, 400))
    assert (
        updated_index.shard_count
        > loaded_index.shard_count
        == initial_index.shard_count
        > 1
    )
    assert 16 * np.bincount([row.shard for row in after.values()]).max() <= 2 * 3000
    query_df = create_embeddings_df(
        spark, [(i, vectors[i].tolist()) for i in range(0, 900, 20)]
    )
    assert_high_recall(updated_index.search(query_df, 10).collect(), vectors, 10)


def test_empty_index_can_be_saved_and_populated_later(spark, tmp_path):
    NeighbourIndex(create_embeddings_df(spark, [])).save(f"{tmp_path}/index")
    vectors_df = create_embeddings_df(spark, [(1, [1.0, 2.0]), (2, [3.0, 1.0])])
    index = NeighbourIndex.load(spark, f"{tmp_path}/index").updated(vectors_df)
    assert sorted(index.search(vectors_df, 5).collect()) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]
