import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, reference_connected_components
from tickertone.llm.components import connected_components
from tickertone.llm.forest import UnionFind
from tickertone.llm.repeats import hash_records
from tickertone.sources.tables import create_local_dataframe

EDGE_SCHEMA = {"source": "bigint", "target": "bigint"}


def test_components_match_brute_force_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(120)]
    expected = reference_connected_components(400, edges)
    degenerate_edges = [(500, 500), (None, 501), (None, None), edges[0], edges[0][::-1]]
    actual = connected_components(
        create_local_dataframe(spark, edges + degenerate_edges, EDGE_SCHEMA)
    ).collect()
    assert sorted(actual) == sorted(
        {(node, expected[node]) for edge in edges for node in edge}
    )


def test_empty_edge_list_returns_no_components(spark):
    assert (
        connected_components(create_local_dataframe(spark, [], EDGE_SCHEMA)).count()
        == 0
    )


def test_union_find_matches_brute_force():
    edges = np.random.default_rng(2).integers(0, 300, (250, 2))
    union_find = UnionFind(300)
    for batch in np.array_split(edges, 4):
        union_find.link(*batch.T)
    assert union_find.roots.tolist() == reference_connected_components(300, edges)


def test_row_hashes_are_unique_for_duplicate_rows_and_independent_of_partitioning(
    spark,
):
    key = F.when(F.col("id") < 100, F.col("id"))
    df = spark.range(25_000).select(
        key.alias("key"), F.create_map(F.lit("a"), F.col("id") == 100).alias("facts")
    )
    hashed_df = hash_records(df, ["key"], seed=3)
    hash_counts = collect_row_counts(hashed_df.select("row_hash"))
    assert len(hash_counts) == hash_counts.total() == 25_000
    assert collect_row_counts(
        hashed_df.select("record.key", "record.facts.a")
    ) == collect_row_counts(df.select("key", "facts.a"))
    assert (
        collect_row_counts(
            hash_records(df.repartition(3), ["key"], seed=3).select("row_hash")
        )
        == hash_counts
    )
