"""Reading and writing whole tables."""

import math
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.schemas import TABLES, Schema, to_ddl, quoted, require_columns
from tickertone.sources.csv_files import find_large_files, read_csv
from tickertone.sources.files import count_matches, row_group_count, size_in_bytes
from tickertone.sources.outputs import resolve_output_path, replacing
from tickertone.sources.splits import MIN_SPLIT_BYTES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``TABLES`` from ``<data_dir>/<name>.parquet``."""
    schema = TABLES[name]
    return read_parquet(
        spark, table_path(data_dir, name), schema, list(schema)
    ).selectExpr(*schema)


def read_parquet(
    spark: SparkSession, path: str, schema: Schema, required: Sequence[str]
) -> DataFrame:
    """Read Parquet, validate the required columns and cast columns to their types in ``schema``."""
    rows = spark.read.parquet(resolve_output_path(spark, path))
    require_columns(rows, required, path)
    # Skip nested columns: their fields are read by name, whereas a cast would bind them by position.
    casts = {
        name: F.col(name).cast(schema[name])
        for name, actual_type in rows.dtypes
        if schema.get(name, actual_type) != actual_type and "struct<" not in actual_type
    }
    return rows.withColumns(casts) if casts else rows


def read_files(
    spark: SparkSession,
    path: str,
    schema: Schema,
    required: Sequence[str],
    load_number: str | None = None,
    smallest_share: int = MIN_SPLIT_BYTES,
) -> DataFrame:
    """Read a path as Parquet if it or its files end in ``.parquet``, otherwise as CSV.

    If no file has the column named by ``load_number``, add it as a sort key that orders rows by file, then position.
    """
    path = resolve_output_path(spark, path)
    if not path.rstrip("/").endswith(".parquet") and not count_matches(
        spark, path, "*.parquet"
    ):
        return read_csv(spark, path, schema, required, load_number, smallest_share)
    rows = read_parquet(spark, path, schema, required)
    row_position = F.struct(
        F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id()
    )
    return (
        rows
        if load_number in (None, *rows.columns)
        else rows.withColumn(load_number, row_position)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write Parquet, replacing any existing output, and return the written table."""
    with replacing(path, rows, as_csv=False) as staging_path:
        rows.write.parquet(staging_path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        resolve_output_path(rows.sparkSession, path)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow lets Spark plan it without Python tasks."""
    columns = list(zip(*rows))
    if not columns:
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {quoted(name)}"
            for name, data_type in schema.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")
    return spark.createDataFrame(pa.table(dict(zip(schema, columns))), to_ddl(schema))


def repartition_if_needed(rows: DataFrame, unique_column: str) -> DataFrame:
    """Repartition before expensive per-row work if the file scan would leave most cores idle.

    This only happens when the entire input consists of a few Parquet row groups or compressed CSV files.
    """
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = [unquote(file) for file in rows.inputFiles()]
    if len(files) >= parallelism:
        return rows
    num_partitions = min(
        parallelism,
        math.ceil(sum(size_in_bytes(spark, file) for file in files) / MIN_SPLIT_BYTES),
    )
    large_file_sizes, range_bytes = find_large_files(
        spark, [file for file in files if not file.endswith(".parquet")]
    )
    num_scan_tasks = sum(
        (
            row_group_count(spark, file)
            if file.endswith(".parquet")
            else math.ceil(large_file_sizes.get(file, 1) / range_bytes)
        )
        for file in files
    )
    return (
        rows.repartition(num_partitions, unique_column)
        if num_partitions > 2 * num_scan_tasks > 0
        else rows
    )
