import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, create_documents_df
from tickertone.llm import queries
from tickertone.llm.sharding import shuffle_into_shards, write_shards


def assert_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected_positions = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def get_sharded_order(df, **options):
    rows = shuffle_into_shards(df, 7, bucket_bytes=50_000, **options).collect()
    assert_balanced_and_contiguous(rows, 7)
    return [row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]


def test_order_is_random_and_depends_only_on_seed(spark):
    df = spark.range(3000).toDF("doc_id")
    baseline = get_sharded_order(df)
    reseeded = get_sharded_order(df, seed=1)
    assert (
        sorted(baseline) == list(range(3000))
        and get_sharded_order(df.repartition(3)) == baseline
    )
    for left, right in (
        (baseline, range(3000)),
        (baseline, reseeded),
        (baseline[1:], baseline[:-1]),
    ):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.07


def fisher_yates(rows, seed):
    """Shuffle rows with inside-out Fisher-Yates, using a Mersenne Twister to match Spark's shuffle()."""
    rng = np.random.RandomState([0, seed])
    shuffled = []
    for count, row in enumerate(rows, 1):
        bits = int(rng.randint(2**32, dtype=np.uint32)) >> 1
        swap_index = count * bits >> 31 if count.bit_count() == 1 else bits % count
        shuffled.append(row)
        shuffled[-1], shuffled[swap_index] = shuffled[swap_index], row
    return shuffled


def test_sharding_matches_reference_two_pass_shuffle(spark):
    seed = 5
    num_rows = 1000
    num_buckets = 4
    num_shards = 7
    hash_seed = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42)
    digests = [
        xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), hash_seed)
        for doc_id in range(num_rows)
    ]
    hashed = sorted(
        (int.from_bytes(digest, "big", signed=True), doc_id)
        for doc_id, digest in enumerate(digests)
    )
    buckets = [
        [doc_id for value, doc_id in hashed if value % num_buckets == bucket]
        for bucket in range(num_buckets)
    ]
    permuted = [
        doc_id
        for bucket, rows in enumerate(buckets)
        for doc_id in fisher_yates(rows, seed + bucket)
    ]
    shard_ids = [position * num_shards // num_rows for position in range(num_rows)]
    expected = [
        (permuted[position], shard, position - shard_ids.index(shard))
        for position, shard in enumerate(shard_ids)
    ]

    docs_df = spark.range(num_rows).toDF("doc_id")
    assert sorted(
        shuffle_into_shards(docs_df, num_shards, seed, bucket_bytes=40_000).collect()
    ) == sorted(expected)
    with pytest.raises(ValueError, match="raise bucket_bytes"):
        shuffle_into_shards(
            docs_df.withColumn("text", F.repeat(F.lit("x"), 20_000)),
            num_shards,
            bucket_bytes=1,
        )


def test_order_within_bucket_is_uncorrelated_with_hash(spark):
    sharded_df = shuffle_into_shards(spark.range(2000).toDF("doc_id"), 1, seed=5)
    assert (
        abs(sharded_df.agg(F.corr("slot", F.xxhash64(F.lit(5), "doc_id"))).first()[0])
        < 0.08
    )


def test_write_preserves_edge_case_rows_and_sorts_files_by_slot(spark, tmp_path):
    rows = [
        (None, None),
        (None, "a"),
        (1, ""),
        (1, "b"),
        *[(2, "same")] * 40,
        (3, "long " * 400_000),
    ]
    docs_df = create_documents_df(spark, rows)
    previously_sharded_df = docs_df.withColumns(
        {"shard": F.lit("old"), "SLOT": F.lit(-1)}
    )
    written_df = write_shards(
        previously_sharded_df, f"{tmp_path}/out", 4, seed=1, bucket_bytes=500_000
    )
    assert written_df.columns == [*docs_df.columns, "shard", "slot"]
    assert collect_row_counts(written_df.drop("shard", "slot")) == collect_row_counts(
        docs_df
    )
    assert_balanced_and_contiguous(written_df.collect(), 4)
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("out/shard=*/*.parquet")
    ]
    assert len(slots_per_file) >= 4 and all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs_df, f"{tmp_path}/out", 4)


def test_duplicate_rows_do_not_skew_buckets(spark):
    sharded_df = shuffle_into_shards(
        spark.range(8000).select(F.lit(1).alias("doc_id")), 2, bucket_bytes=140_000
    )
    sizes = collect_row_counts(sharded_df.select(F.spark_partition_id())).values()
    assert len(sizes) == 8 and max(sizes) < 1200


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    rows = write_shards(
        create_documents_df(spark, [(i, "a") for i in range(count)]),
        f"{tmp_path}/out",
        16,
    ).collect()
    assert len(rows) == count
    assert_balanced_and_contiguous(rows, 16)


def test_plan_shuffles_text_once_without_python_udfs(spark, sample_dir):
    sharded_df = shuffle_into_shards(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), 16, bucket_bytes=1 << 20
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.split("BroadcastExchange")[0].count("Exchange") == 1 and not re.search(
        "Python|Arrow", plan
    )


def test_query_lists_every_sample_document(spark, sample_dir):
    rows = queries.shuffled_documents(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    source_rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in source_rows
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
