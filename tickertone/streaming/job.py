"""Base class, file sources and replay helpers for resumable streaming jobs."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.concurrency import run_concurrently
from tickertone.schemas import TABLES, to_ddl
from tickertone.sources.files import count_matches
from tickertone.sources.workspace import scratch_folder


class StreamJob(ABC):
    """Applies each micro-batch to tables in ``folder``, using the batch ID as the table version.

    After a restart, Spark retries the unfinished batch with the same rows and ID. A job reads only earlier
    versions and skips tables that have already committed this one, giving exactly-once results.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> DataFrame:
        """Merge a batch into the tables and return the changed output rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).foreachBatch(self.apply)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()


def read_landing_stream(
    spark: SparkSession,
    folders: Mapping[str, str],
    files_per_batch: Mapping[str, int] | None = None,
) -> DataFrame:
    """Stream Parquet files from each declared table's landing folder and union the streams."""
    streams = []
    for table, folder in folders.items():
        reader = spark.readStream.schema(to_ddl(TABLES[table]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch[table])
        streams.append(reader.parquet(folder))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def replay(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    arrival_column: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay historical tables through a new job in similarly sized batches and return its result.

    Batches are ordered by ``arrival_column``. The job stops after the first batch, then resumes from its checkpoint
    and processes the rest.
    """
    spark = job.spark
    first_filter, *remaining_filters = _delivery_filters(
        next(iter(tables.values())), arrival_column, num_batches
    )
    with scratch_folder(spark) as landing_folder:
        folders = {name: f"{landing_folder}/{name}" for name in tables}

        def write_batches(*filters: Column) -> dict[str, int]:
            """Write one batch per filter to the landing folders and return each table's total file count."""
            for predicate in filters:
                writers = {
                    name: rows.filter(predicate).write.mode("append")
                    for name, rows in tables.items()
                }
                run_concurrently(
                    spark,
                    *[
                        partial(writer.parquet, folders[name])
                        for name, writer in writers.items()
                    ],
                )
            return {
                name: count_matches(spark, folder, "part-*")
                for name, folder in folders.items()
            }

        initial_counts = write_batches(first_filter)
        job.catch_up(read_landing_stream(spark, folders))
        if remaining_filters:
            total_counts = write_batches(*remaining_filters)
            files_per_batch = {
                name: math.ceil(
                    (total_counts[name] - initial_counts[name]) / len(remaining_filters)
                )
                for name in tables
            }
            job.catch_up(read_landing_stream(spark, folders, files_per_batch))
    return job.result()


def _delivery_filters(
    rows: DataFrame, arrival_column: str, num_batches: int
) -> list[Column]:
    """Return filters that split ``arrival_column`` at its quantiles. Pushdown lets each skip most other rows."""
    quantiles = [i / num_batches for i in range(num_batches)]
    boundaries = (
        rows.agg(
            F.percentile_approx(F.col(arrival_column).cast("bigint"), quantiles, 100)
        ).first()[0]
        or []
    )
    boundary_filters = [
        F.col(arrival_column)
        >= F.lit(boundary).cast(rows.schema[arrival_column].dataType)
        for boundary in boundaries[1:]
    ]
    return [
        lower & ~upper
        for lower, upper in pairwise([F.lit(True), *boundary_filters, F.lit(False)])
    ]
