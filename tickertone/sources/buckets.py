"""Read and write bucketed tables, so that repeated joins on the bucket keys avoid a shuffle.

Spark reads bucketing metadata only from its catalog. This module stores it in a JSON sidecar file and registers a
catalog entry only temporarily, while building a plan, so any session can read the table without a metastore.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickertone.schemas import to_ddl, quoted, require_columns
from tickertone.sources.files import create_once, qualify_path, read_text
from tickertone.sources.versions import (
    SUCCESS_MARKER_OPTIONS,
    new_attempt_path,
    next_version,
    list_committed_versions,
)


def write_bucketed(
    df: DataFrame, table_dir: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write a new table version with one sorted file per bucket. It becomes visible only once the write completes."""
    require_columns(df, keys, "bucketed table")
    spark = df.sparkSession
    # Qualify the path because the catalog resolves relative paths against the warehouse directory.
    path = qualify_path(
        spark, new_attempt_path(table_dir, next_version(spark, table_dir))
    )
    create_once(
        spark,
        f"{path}.json",
        json.dumps({"columns": dict(df.dtypes), "keys": keys, "buckets": num_buckets}),
    )
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path, **SUCCESS_MARKER_OPTIONS)


def read_bucketed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest committed table version, exposing its bucketing to the query planner."""
    versions = list_committed_versions(spark, table_dir)
    if not versions:
        raise LookupError(f"{table_dir} holds no bucketed table")
    path = versions[max(versions)]
    metadata = json.loads(read_text(spark, f"{path}.json"))
    keys = ", ".join(map(quoted, metadata["keys"]))
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(metadata['columns'])}) USING parquet"
            f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {metadata['buckets']} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).select("*")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files intact."""
    table_name = f"tickertone_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
