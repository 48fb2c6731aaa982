"""Shuffle a corpus into a uniformly random order and write it as shards with equal row counts."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.repeats import hash_records
from tickertone.schemas import quoted, require_columns

SHUFFLE_MODE = "rows"
"""How shards are balanced: their row counts differ by at most one."""

_ROW_OVERHEAD_BYTES = 128
_MAX_SHUFFLE_PARTITIONS = 1 << 24


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 42,
    bucket_bytes: int = 32 << 20,
    id_column: str = "doc_id",
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` as Parquet partitioned by ``shard`` and return the written table.

    Each file is sorted by slot. Fails if the path already exists.
    """
    sharded = shuffle_into_shards(docs, num_shards, seed, bucket_bytes, id_column)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return (
        docs.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .select(*map(quoted, sharded.columns))
    )


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 42,
    bucket_bytes: int = 32 << 20,
    id_column: str = "doc_id",
) -> DataFrame:
    """Shuffle all rows, adding ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Uses a two-pass external shuffle. The first pass distributes rows by a seeded hash into buckets of about
    ``bucket_bytes``; the second loads each bucket and applies a Fisher-Yates shuffle. The concatenated buckets
    form a uniform permutation (Sandelius, 1962), which is split into equal ranges. A task needs about eight times
    ``bucket_bytes`` of memory. The order depends only on the rows and arguments, not on the input partitioning.

    Nulls in any column and duplicate ids or rows are preserved and distributed like other rows. With fewer rows than
    shards, some shards stay empty, and empty input gives empty output. A text longer than ``bucket_bytes`` is not
    split, so it enlarges its bucket. Input columns named ``shard`` or ``slot`` are replaced.
    """
    require_columns(docs, [id_column], "documents")
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    docs = docs.drop("shard", "slot")
    total_rows, total_bytes = docs.agg(
        F.count("*"), F.sum(_estimate_row_bytes(docs))
    ).first()
    num_buckets = max(1, math.ceil((total_bytes or 0) / bucket_bytes))
    if num_buckets > _MAX_SHUFFLE_PARTITIONS:
        raise ValueError(
            f"{num_buckets:,} buckets are more than Spark can shuffle into; raise bucket_bytes"
        )
    bucketed = hash_records(docs, [id_column], seed).withColumn(
        "bucket", F.pmod("row_hash", num_buckets).cast("int")
    )

    # There is one row per bucket, so Spark's partition limit bounds both the unpartitioned window and the broadcast.
    rows_before = (
        F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    ).alias("rows_before")
    offsets = bucketed.groupBy("bucket").count().select("bucket", rows_before)

    # Spark's shuffle() is Fisher-Yates, seeded with the given seed plus the partition id. Using the bucket number as
    # the partition id and sorting each bucket first makes the permutation deterministic across task retries.
    sorted_rows = F.array_sort(
        F.collect_list(F.struct("row_hash", "record")), _compare_row_hashes
    )
    sorted_buckets = (
        bucketed.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(sorted_rows.alias("rows"))
    )
    sharded = (
        sorted_buckets.select("bucket", F.shuffle("rows", seed).alias("rows"))
        .join(F.broadcast(offsets), "bucket")
        .select("rows_before", F.posexplode("rows").alias("place", "row"))
        .selectExpr("row.record", "rows_before + place AS position")
        .withColumn(
            "shard", F.expr(f"position * {num_shards} DIV {max(total_rows, 1)}")
        )
    )
    slot = F.expr(
        f"position - (shard * {total_rows} + {num_shards - 1}) DIV {num_shards}"
    )
    return sharded.select("record.*", F.col("shard").cast("int"), slot.alias("slot"))


def _compare_row_hashes(one: Column, other: Column) -> Column:
    return (
        F.when(one.row_hash < other.row_hash, -1)
        .when(one.row_hash > other.row_hash, 1)
        .otherwise(0)
    )


def _estimate_row_bytes(docs: DataFrame) -> Column:
    size = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(docs.columns)).cast("long")
    for name, dtype in docs.dtypes:
        if dtype in ("string", "binary"):
            size += F.coalesce(F.octet_length(quoted(name)), F.lit(0))
        elif "<" in dtype:
            size += F.coalesce(F.octet_length(F.to_json(quoted(name))), F.lit(0))
    return size
