"""File scans with a fixed split size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SPLIT_BYTES = 256 << 10
"""Minimum split size for text scoring. Smaller splits do not justify the task overhead."""

MIN_CHEAP_SCAN_SPLIT_BYTES = 16 << 20
"""Minimum split size for rows that only need parsing."""

WHOLE_FILE_SPLIT_BYTES = 1 << 40
"""Split size large enough to read each file in a single task."""


def compute_split_bytes(
    spark: SparkSession, total_bytes: int | None, min_split_bytes: int
) -> int:
    """Return a split size that spreads ``total_bytes``, if known, over all cores, capped at the session's maximum."""
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if total_bytes is None:
        return max_split_bytes
    return min(
        max_split_bytes,
        max(min_split_bytes, -(-total_bytes // spark.sparkContext.defaultParallelism)),
    )


def scan_with_fixed_splits(
    spark: SparkSession,
    split_bytes: int,
    scan: Callable[[SparkSession], DataFrame],
    packed: bool = False,
) -> DataFrame:
    """Scan files with one task per ``split_bytes`` of each file, regardless of cluster size at execution time.

    Spark recomputes split sizes for each job from the available cores. A scan keeps the configuration of the session
    that created it, so this one uses a dedicated session. If ``packed`` is true, small files may share a task.
    """
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            scan_session.conf.set(name, value)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    if packed:
        scan_session.conf.set("spark.sql.files.minPartitionNum", 1)
    else:
        scan_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    rows = scan(scan_session)
    # A union uses the session of its first input, which the optimiser then removes because it is empty.
    empty = (
        spark.range(1)
        .limit(0)
        .select(
            [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in rows.schema
            ]
        )
    )
    return empty.union(rows)
