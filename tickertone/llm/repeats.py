"""Seeded row hashing that distinguishes all rows, including exact duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.schemas import quoted
from tickertone.sources.workspace import materialize

_COPIES_PER_TASK = 10_000


def hash_records(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Return each row as a ``record`` struct with a uniform 64-bit ``row_hash`` for even partitioning.

    The hash depends only on row values, so partitioning is deterministic across task retries. Rows with unique
    ``keys`` are hashed by those keys. The rest are counted per distinct row and exploded again with copy numbers,
    so neither null keys nor heavily duplicated rows cause skew. No rows are dropped or added.
    """
    hashed = df.select(
        F.struct("*").alias("record"),
        F.xxhash64(F.lit(seed), *map(quoted, keys)).alias("row_hash"),
    )
    duplicate_hashes = materialize(
        hashed.groupBy("row_hash").count().filter("count > 1").select("row_hash"),
        "repeated-keys",
    )
    if duplicate_hashes.isEmpty():
        return hashed

    record_counts = (
        hashed.join(duplicate_hashes, "row_hash", "left_semi").groupBy("record").count()
    )
    last_copy = F.least(F.col("first_copy") + _COPIES_PER_TASK - 1, "count")
    rehashed = (
        record_counts.withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(1), "count", F.lit(_COPIES_PER_TASK))),
        )
        .withColumn("content", F.xxhash64(F.lit(seed), F.to_json("record")))
        .repartition("content", "first_copy")
        .withColumn("copy", F.explode(F.sequence("first_copy", last_copy)))
        .select("record", F.xxhash64("content", "copy").alias("row_hash"))
    )
    return rehashed.unionByName(hashed.join(duplicate_hashes, "row_hash", "left_anti"))
