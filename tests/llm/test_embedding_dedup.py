import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.llm.corpus import (
    collect_row_counts,
    reference_connected_components,
    with_conflicting_columns,
)
from tickertone.llm import queries, queries_sql
from tickertone.llm.embedding_dedup import (
    cosine_upper_bounds,
    group_similar_embeddings,
    quantise,
    tile_count,
)
from tickertone.sources.tables import create_local_dataframe


def create_vectors_df(spark, rows):
    schema = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}
    return with_conflicting_columns(create_local_dataframe(spark, rows, schema))


def reference_embedding_groups(vectors, labels, threshold=0.93):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (
        vectors @ vectors.T / np.outer(norms, norms) >= threshold
    ) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    groups = reference_connected_components(len(vectors), np.argwhere(adjacency))
    return [
        (i, n_links, group, i == group)
        for i, (n_links, group) in enumerate(zip(adjacency.sum(axis=1), groups))
    ]


@pytest.mark.parametrize("dimension", [1, 3, 64, 1500])
def test_cosine_upper_bounds_are_valid_and_tight(dimension):
    rng = np.random.default_rng(dimension)
    vectors = np.concatenate(
        [rng.normal(size=(150, dimension)), rng.standard_cauchy((150, dimension))]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = (
        cosine_upper_bounds(quantise(unit_vectors), quantise(unit_vectors))
        - unit_vectors @ unit_vectors.T
    )
    assert quantise(unit_vectors).codes.dtype == np.int8
    assert slack.min() >= 0 and slack[:150, :150].max() < 0.03


@pytest.mark.parametrize("tile_rows", [17, 4096])
def test_links_match_brute_force_near_threshold(spark, tile_rows):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(12, 16))[rng.integers(0, 12, 300)] + 0.27 * rng.normal(
        size=(300, 16)
    )
    vectors[200:] = vectors[0]
    labels = rng.choice(3, 300, p=[0.7, 0.2, 0.1])
    result_df = group_similar_embeddings(
        create_vectors_df(spark, zip(range(300), vectors.tolist(), labels.tolist())),
        0.93,
        tile_rows,
    )
    assert sorted(result_df.collect()) == reference_embedding_groups(vectors, labels)


def test_tiles_spanning_multiple_matmul_blocks_find_all_links(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(400, 16))[
        rng.integers(0, 400, 2300)
    ] + 0.27 * rng.normal(size=(2300, 16))
    vectors_df = create_vectors_df(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    )
    assert sorted(
        group_similar_embeddings(vectors_df, tile_values=1200 * 16).collect()
    ) == reference_embedding_groups(vectors, np.ones(2300))


def test_tile_count_balances_parallelism_and_memory_limit(spark):
    shapes = [(10, 64), (40_000, 64), (1_000_000, 64), (10_000_000, 64), (4096, 4096)]
    counts = [
        tile_count(F.lit(size).cast("long"), F.lit(dimension), 4096, 1 << 22, 200)
        for size, dimension in shapes
    ]
    assert spark.range(1).select(F.array(*counts)).first()[0] == [1, 10, 20, 153, 4]


def test_full_precision_resolves_pairs_indistinguishable_in_int8(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 2)]
    rows += [
        (1 + label, [x, (1 - x**2) ** 0.5], label)
        for label, x in ((1, 0.93 + 1e-12), (2, 0.93 - 1e-12))
    ]
    assert [
        row.n_links
        for row in sorted(
            group_similar_embeddings(create_vectors_df(spark, rows)).collect()
        )
    ] == [1, 0, 1, 0]


def test_invalid_vectors_stay_unlinked_and_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)] + [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
    ]
    rows += [
        (14, [1.0, 1.0, 0.0], 1),
        (20, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
        *[(21, [1.0, 1.0], 1)] * 2,
    ]
    expected = {(i, 0, i, True): 1 for i in range(15)}
    expected |= {(20, 3, 20, True): 1, (None, 3, 20, False): 1, (21, 3, 20, False): 2}
    assert (
        collect_row_counts(group_similar_embeddings(create_vectors_df(spark, rows)))
        == expected
    )


def test_results_are_joined_back_without_shuffling_vectors(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [1.0, -0.0], 1),
        (3, [1.0, -0.0], 2),
        (4, [0.0, 1.0], 1),
    ]
    result_df = group_similar_embeddings(create_vectors_df(spark, rows))
    plan = result_df._jdf.queryExecution().executedPlan().toString().splitlines()
    exchanges_and_joins = [
        line for line in plan if "Exchange" in line or "Join" in line
    ]
    assert exchanges_and_joins and not any(
        "embedding" in line for line in exchanges_and_joins
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


def test_empty_table(spark):
    assert group_similar_embeddings(create_vectors_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    embeddings_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet").select(
        "vec_id", "embedding", "label"
    )
    _, vectors, labels = zip(*sorted(embeddings_df.collect()))
    result_df = queries.near_duplicate_vectors(spark, sample_dir)
    assert sorted(result_df.collect()) == reference_embedding_groups(
        np.array(vectors), labels
    )
    assert_same_rows(
        result_df, run_duckdb_sql(queries_sql.NEAR_DUPLICATE_VECTORS, sample_dir)
    )
